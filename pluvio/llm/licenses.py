"""Find licence statements by ordered signature rules.

A text is reduced to its words, so that a notice reads the same however it is
wrapped, indented or punctuated.  Rules are regular expressions over those
words, each with keywords, one of which stands in all that the rule can match.
Only texts that hold such a keyword are matched against the rule.  Matches are
intervals of the text.  One that lies within another is dropped ("general public
license" inside the Affero licence's name), and of equal ones the rule that comes
first in priority stays; matches that overlap only in part all count.
"""

from __future__ import annotations

import json
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.arrays import before_each, let
from pluvio.llm.tables import read_table

NOT_A_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases whose places are always counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licence families: label, keywords, and the name as a pattern over lower-case words.
# "v" stands for an optional "version"; versions keep their dots as spaces.
FAMILIES = [
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: v3| v 3| version 3| 3)?(?: 0)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license(?: v2 1| v 2 1| version 2 1| 2 1)"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public license(?: v3| v 3| version 3| 3)(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl-2.0", "library", r"(?:gnu )?library general public license(?: v2| version 2)?(?: 0)?"),
    ("gpl-3.0", "general", r"(?:gnu )?general public license(?: v3| v 3| version 3| 3)(?: 0)?"),
    ("gpl-2.0", "general", r"(?:gnu )?general public license(?: v2| v 2| version 2| 2)(?: 0)?"),
    ("gfdl", "documentation", r"gnu free documentation license(?: v?1 [123]| version 1 [123])?"),
    ("apache-2.0", "apache", r"apache (?:software )?license(?: v2| v 2| version 2| 2)(?: 0)?"),
    ("apache-1.1", "apache", r"apache (?:software )?license(?: v1| v 1| version 1| 1) 1"),
    ("apache", "apache", r"apache (?:software )?license"),
    ("mit", "mit", r"mit (?:open source |x11 )?licen[sc]e"),
    ("mit-0", "attribution", r"mit no attribution(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified|2 clause|two clause|freebsd) bsd licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(?:new|revised|modified|3 clause|three clause) bsd licen[sc]e"),
    ("bsd-4-clause", "bsd", r"(?:original|4 clause|four clause) bsd licen[sc]e"),
    ("bsd-0-clause", "clause 0bsd", r"(?:zero clause|0 clause|0bsd) (?:bsd )?licen[sc]e"),
    ("bsd", "bsd", r"bsd (?:style )?licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: v2| v 2| version 2| 2)(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: v1| v 1| version 1| 1) 1"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: v2| v 2| version 2| 2)(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: v1| v 1| version 1| 1)?(?: 0)?"),
    ("cddl-1.0", "distribution", r"common development and distribution license(?: v?1 [01]| version 1 [01])?"),
    ("eupl-1.2", "european", r"european union public licen[sc]e(?: v?1 2| version 1 2)?"),
    ("osl-3.0", "open", r"open software license(?: v?3 0| version 3 0)?"),
    ("afl-3.0", "academic", r"academic free license(?: v?3 0| version 3 0)?"),
    ("artistic-2.0", "artistic", r"artistic license(?: v?2 0| version 2 0| 2)?"),
    ("bsl-1.0", "boost", r"boost software license(?: v?1 0| version 1 0)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("ofl-1.1", "font", r"(?:sil )?open font license(?: v?1 [01]| version 1 [01])?"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database license(?: v?1 0| version 1 0)?"),
    ("odc-by-1.0", "commons", r"open data commons attribution license(?: v?1 0| version 1 0)?"),
    ("pddl-1.0", "domain", r"public domain dedication and license(?: v?1 0| version 1 0)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "want", r"do what the fuck you want to public license"),
    ("zlib", "zlib", r"zlib (?:libpng )?licen[sc]e"),
    ("python-2.0", "python psf", r"(?:python software foundation|psf|python) licen[sc]e(?: v?2| version 2)?(?: 0)?"),
    ("php-3.01", "php", r"php licen[sc]e(?: v?3 01| version 3 01)?"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("openrail", "rail openrail", r"(?:creativeml )?(?:open rail|openrail)(?: m| s)?(?: licen[sc]e)?"),
    ("busl-1.1", "business", r"business source license(?: v?1 1| version 1 1)?"),
    ("sspl-1.0", "server", r"server side public license(?: v?1| version 1)?"),
    ("elastic-2.0", "elastic", r"elastic license(?: v?2 0| version 2 0| 2)?"),
]

# Ways in which a notice grants a licence by name: suffix of the rule, words before, words after, confidence.
FORMS = [
    ("grant", r"(?:licensed|released|distributed|available|published|provided|covered) (?:under|by) (?:the )?(?:terms of )?(?:the )?", r"", 1.0),
    ("subject", r"(?:subject to|governed by|according to|under) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?", r"", 0.95),
    ("copy", r"(?:a copy of|see|read) (?:the )?", r"(?: for (?:more )?details)?", 0.9),
    ("name", r"", r"", 0.8),
]

# Creative Commons: the elements in their fixed order.
COMMONS = [
    ("cc-by-nc-nd", r"by nc nd", r"attribution non ?commercial no ?deriv(?:ative)?s?"),
    ("cc-by-nc-sa", r"by nc sa", r"attribution non ?commercial share ?alike"),
    ("cc-by-nc", r"by nc", r"attribution non ?commercial"),
    ("cc-by-nd", r"by nd", r"attribution no ?deriv(?:ative)?s?"),
    ("cc-by-sa", r"by sa", r"attribution share ?alike"),
    ("cc-by", r"by", r"attribution"),
]

# Texts and marks that identify a licence without its name: label, keywords, pattern, confidence.
MARKS = [
    ("mit", "granted", r"permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 1.0),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted", 1.0),
    ("bsd-3-clause", "endorse", r"neither the name of .{1,120}? may be used to endorse or promote products", 0.95),
    ("gpl-3.0", "foundation", r"general public license as published by the free software foundation (?:either )?version 3", 1.0),
    ("gpl-2.0", "foundation", r"general public license as published by the free software foundation (?:either )?version 2", 1.0),
    ("lgpl-3.0", "foundation", r"lesser general public license as published by the free software foundation (?:either )?version 3", 1.0),
    ("lgpl-2.1", "foundation", r"lesser general public license as published by the free software foundation (?:either )?version 2 1", 1.0),
    ("agpl-3.0", "foundation", r"affero general public license as published by the free software foundation (?:either )?version 3", 1.0),
    # "mit" alone is a common German word, so the identifier only counts in a licence expression.
    ("mit", "mit", r"(?:0|clause|only|later) (?:or|and) mit", 1.0),
    ("mit", "spdx", r"spdx license identifier mit", 1.0),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented", 1.0),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain", 1.0),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?", 0.9),
    ("cc0-1.0", "publicdomain", r"creativecommons org publicdomain zero 1 0", 1.0),
    ("public-domain", "domain", r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain", 0.9),
    ("gpl", "gpl gplv1 gplv2 gplv3", r"(?:gnu )?gpl(?:v[123])?(?: [123](?: 0)?)?(?: or later| only)?", 0.7),
    ("lgpl", "lgpl lgplv2 lgplv3", r"(?:gnu )?lgpl(?:v[23])?(?: [23](?: [01])?)?(?: or later| only)?", 0.7),
    ("agpl-3.0", "agpl agplv3", r"(?:gnu )?agpl(?:v3)?(?: 3(?: 0)?)?(?: or later| only)?", 0.7),
    ("apache-2.0", "apache", r"apache 2 0", 0.7),
    ("mpl-2.0", "mpl", r"mpl 2 0", 0.7),
    ("epl-2.0", "epl", r"epl 2 0", 0.7),
    ("bsd-2-clause", "bsd", r"bsd 2 clause", 0.7),
    ("bsd-3-clause", "bsd", r"bsd 3 clause", 0.7),
    ("bsl-1.0", "bsl", r"bsl 1 0", 0.7),
    ("wtfpl", "wtfpl", r"wtfpl", 0.7),
    ("proprietary", "proprietary", r"(?:proprietary and confidential|confidential and proprietary)", 0.9),
    ("proprietary", "reproduced", r"(?:may not be|no part of this .{1,40}? may be) reproduced", 0.9),
    ("proprietary", "permission consent", r"without (?:the )?(?:prior |express |written )+(?:permission|consent)", 0.6),
]


def rules() -> list[tuple[str, str, str, float]]:
    """All rules as (label, keywords, pattern, confidence), strongest first.

    Identifiers come before grants, grants before bare names, and within a form
    the families keep their order, longer names before the names they contain.
    """
    found = [(label, "spdx", rf"spdx license identifier {label.replace('-', ' ').replace('.', ' ')}(?: only| or later)?", 1.0) for label, *_ in FAMILIES + COMMONS]
    found += [mark for mark in MARKS if mark[3] == 1.0]
    for _, before, after, trust in FORMS:
        found += [(label, word, before + name + after, trust) for label, word, name in FAMILIES]
        for label, short, full in COMMONS:
            found.append((label, "cc", rf"{before}(?:a )?cc {short}(?: [1234] [05])?(?: international)?(?: licen[sc]e)?{after}", trust))
            found.append((label, "creative", rf"{before}(?:a )?creative commons {full}(?: [1234] [05])?(?: international)?(?: licen[sc]e)?{after}", trust))
    found += [(label, "creativecommons", rf"creativecommons org licenses {short}(?: [1234] [05])?", 0.95) for label, short, _ in COMMONS]
    return found + [mark for mark in MARKS if mark[3] < 1.0]


def spaced_words(text: Column) -> Column:
    """The words of a text (runs of ASCII letters, digits and non-ASCII characters), each with a space before and after."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), NOT_A_WORD, " ")), F.lit(" "))


def _word_count(spaced: Column) -> Column:
    """Words in a stretch that starts with a space and has one between words."""
    return F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))


def _starts(gaps: Column, phrase: str) -> Column:
    """Word positions of a phrase, from the stretches of text between its places."""
    length = phrase.count(" ") + 1

    def place(words: Column) -> Column:
        passed = before_each(F.transform(words, lambda n: n + length), lambda a, b: a + b)
        # The last stretch has no place behind it.
        return F.slice(F.zip_with(passed, words, lambda a, b: a + b), F.lit(1), F.size(words) - 1).cast("array<long>")

    return let(F.transform(gaps, _word_count), place)


def _keywords(spaced: Column) -> Column:
    """The rules' keywords that stand in a text, in lower case."""
    words = sorted({word for _, keywords, _, _ in rules() for word in keywords.split()})
    # Grouped by first letter, so that most words are passed over after one look at each letter.
    letters = "|".join(f"{first}(?:{'|'.join(w[1:] for w in group)})" for first, group in groupby(words, itemgetter(0)))
    found = F.regexp_extract_all(spaced, F.lit(f"(?i) (?:{letters})(?= )"), F.lit(0))
    return F.array_distinct(F.transform(found, lambda w: F.translate(F.ltrim(w), UPPER, LOWER)))


def _intervals(spaced: Column, rule: Column) -> Column:
    """Where a rule matches a text: ``start``, ``end`` (turned negative, so that longer ones sort first), ``priority``, ``label`` and ``trust``."""
    gaps, hits = F.split(spaced, rule["pattern"], -1), F.regexp_extract_all(spaced, rule["pattern"], F.lit(0))
    sizes = F.zip_with(F.transform(gaps, lambda g: F.length(g)), F.transform(hits, lambda h: F.length(h)), lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def place(found: Column) -> Column:
        passed = before_each(F.transform(found, lambda m: m["gap"] + m["hit"]), lambda a, b: a + b)
        return F.zip_with(passed, found, lambda at, m: F.struct(
            (at + m["gap"]).alias("start"), (-(at + m["gap"] + m["hit"])).alias("end"), rule["priority"].alias("priority"), rule["label"].alias("label"), rule["trust"].alias("trust")))

    return let(F.filter(sizes, lambda m: m["hit"].isNotNull()), place)


def _outermost(intervals: Column) -> Column:
    """The intervals that lie within no other, in order of their start; of equal ones the first in priority."""

    def sift(ordered: Column) -> Column:
        # In this order an interval lies within another exactly when one before it ends no earlier.
        reached = before_each(F.transform(ordered, lambda i: -i["end"]), lambda a, b: F.greatest(a, b))
        marked = F.zip_with(ordered, reached, lambda i, end: F.when(-i["end"] > end, i))
        return F.filter(marked, lambda i: i.isNotNull())

    return let(F.array_sort(intervals), sift)


def _detections(spaced: Column, keywords: Column) -> Column:
    """The matches of all rules that are within no other match, with their labels and the trust in them."""
    # The number in "2 clause bsd license" is no version of a licence named before it.
    table = [{"priority": i, "label": label, "words": words.split(), "pattern": f"(?i) {pattern}(?= )(?! clause bsd )", "trust": trust} for i, (label, words, pattern, trust) in enumerate(rules())]
    entries = F.from_json(F.lit(json.dumps(table)), "array<struct<priority: int, label: string, words: array<string>, pattern: string, trust: double>>")
    gated = F.filter(entries, lambda rule: F.arrays_overlap(keywords, rule["words"]) & F.rlike(spaced, rule["pattern"]))
    found = _outermost(F.flatten(F.transform(gated, lambda rule: _intervals(spaced, rule))))
    return F.when(F.size(keywords) > 0, found).otherwise(F.array().cast("array<struct<start: int, end: int, priority: int, label: string, trust: double>>"))


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, n_words, places`` and ``found``.

    ``places`` has the word positions of each fixed phrase, ``found`` the labels
    of the rules that matched, in order of their place and with the trust in each.  A text without a keyword
    is matched against no rule.  A NULL text is empty, and repeated rows each get
    a row.
    """
    spaced = docs.select(F.col(id_col).alias("id"), spaced_words(F.col(text_col)).alias("spaced"))
    gaps = F.struct(*[F.split("spaced", f"(?i) {phrase}(?= )", -1).alias(label) for phrase, label in PHRASES.items()])
    staged = spaced.select("id", "spaced", gaps.alias("gaps"), _keywords(F.col("spaced")).alias("keywords"))
    places = F.struct(*[_starts(F.col(f"gaps.`{label}`"), phrase).alias(label) for phrase, label in PHRASES.items()])
    n_words = F.greatest(_word_count(F.rtrim("spaced")), F.lit(0)).cast("long")
    return staged.select("id", n_words.alias("n_words"), places.alias("places"), _detections(F.col("spaced"), F.col("keywords")).alias("found"))


def scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence phrases and labels of every document, and where the phrases stand."""
    found = scan(read_table(spark, tables_dir, "documents"))
    starts = F.flatten(F.array(*[F.col(f"places.`{label}`") for label in PHRASES.values()]))
    base = F.array_sort(F.filter(F.array(*[F.when(F.size(f"places.`{label}`") > 0, F.lit(label)) for label in PHRASES.values()]), lambda x: x.isNotNull()))
    trust = F.coalesce(F.array_max(F.transform("found", lambda f: f["trust"])), F.lit(0.0))
    named = found.select("*", starts.alias("starts"), base.alias("base"), trust.alias("trust"))
    return named.select(
        F.col("id").alias("doc_id"), "n_words", F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"), F.array_max("starts").alias("last_word"), F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat("base", F.transform("found", lambda f: f["label"])))), ",").alias("labels"),
        F.when(F.size("starts") > 0, 1.0).otherwise(F.col("trust")).alias("score"),
    )
