"""Find personal data by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  Looser patterns find further candidates, such as numbers that only
look like a card's.  Three labelers vote on each candidate: its shape, a gazetteer
(domain endings, card issuers, calling codes, names of secrets) and the words
before it.  Expectation-maximisation estimates how reliable each labeler is from
how they agree over all documents.  A span classifier trained on the resulting
labels also sees the span's own form, and decides which candidates are added.
Spans of the fixed patterns always stay.  Everything that touches a text is a
DataFrame expression.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.arrays import before_each, let
from pluvio.llm.tables import read_table

# Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

# Fixed patterns.  Possessive repeats and the look at the character before a match
# leave the matches as they are, and keep the search linear on long runs.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

# Looser candidates: numbers of 7 to 19 digits, written-out addresses, and named secrets.
LOOSE = (
    r"(?<![0-9A-Za-z+.(-])[(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])"
    r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:[(\[] ?dot ?[)\]]|\.) ?[A-Za-z0-9-]{1,63}){1,4}"
    r"|(?i:token|password|passwd|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9_+/=-]{8,}"
)

# Gazetteer, as the beginnings or ends that the entries of each kind have.
GAZETTEER = {
    "email": r"(?i)[. )\]](?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|pl|it|nl|ch|at)$",
    "ip": r"^(?!0+\.|127\.|255\.|22[4-9]\.|2[34][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35|30[0-5]|36|38)",
    "phone": r"^(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|555",
    "secret": r"(?i)^(?:token|password|passwd|secret|api[_-]?key)",
}

# Words that announce each kind when they stand shortly before it.
CONTEXT = {
    "email": r"(?i)(?:e-?mail|mail|contact|write|address)",
    "ip": r"(?i)(?:\bip\b|host|server|address|login|from)",
    "card": r"(?i)(?:card|visa|master|amex|credit|debit|payment|iban)",
    "phone": r"(?i)(?:phone|tel|call|mobile|cell|fax|whatsapp)",
    "secret": r"(?i)(?:auth|key|access|login|bearer|config|export|env)",
}
CONTEXT_CHARS = 24
LABELERS = ("shape", "gazetteer", "context")
# What else the span classifier sees, apart for each kind: the length to a power of two, digits (20 at most), and the character before.
TRAITS = ("length", "digits", "after")

def _matches(text: Column, pattern: str, gate: Column) -> Column:
    """Each match of a pattern with the length and the end of the text between it and the match before."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("tail"), hit.alias("hit")))
    return F.when(gate, F.filter(pairs, lambda p: p["hit"].isNotNull())).otherwise(F.array().cast("array<struct<gap: int, tail: string, hit: string>>"))


def _placed(found: Column) -> Column:
    """Matches with their start and end in code points and the text shortly before them."""

    def before(found: Column, m: Column, i: Column) -> Column:
        """The text before a match, which may hold earlier matches: as many as fit, since each has two characters or more."""
        def further(acc: Column, back: Column) -> Column:
            earlier = F.get(found, i - back)
            return F.when((back > i) | (F.length(acc) >= CONTEXT_CHARS), acc).otherwise(F.concat(earlier["tail"], earlier["hit"], acc))

        near = F.aggregate(F.sequence(F.lit(1), F.lit(CONTEXT_CHARS // 2)), m["tail"], further)
        return F.when(m["gap"] >= CONTEXT_CHARS, m["tail"]).otherwise(F.right(near, F.lit(CONTEXT_CHARS)))

    def span(found: Column, ends: Column, m: Column, i: Column) -> Column:
        start = F.get(ends, i) + m["gap"]
        return F.struct(start.alias("start"), (start + F.length(m["hit"])).alias("end"), m["hit"].alias("hit"), before(found, m, i).alias("before"))

    def place(found: Column) -> Column:
        sizes = F.transform(found, lambda m: m["gap"] + F.length(m["hit"]))
        return let(before_each(sizes, lambda a, b: a + b), lambda ends: F.transform(found, lambda m, i: span(found, ends, m, i)))

    return let(found, place)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _sort_of(character: Column) -> Column:
    """0 for nothing or a blank, 1 for a colon or an equals sign, 2 for a letter or digit, 3 for any other character."""
    return F.when(character.isin("", " ", "\n", "\t"), 0).when(character.isin(":", "="), 1).when(character.rlike(r"[\p{L}\p{N}]"), 2).otherwise(3)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    size, doubled = F.length(digits), F.array(*[F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])

    def add(acc: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return acc + F.when((size - i) % 2 == 1, F.element_at(doubled, digit + 1)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    """The checks that a match of a fixed pattern must pass."""
    count = F.length(_digits(hit))
    if kind == "ip":
        return hit.rlike(IP_PARTS)
    if kind == "card":
        return F.when(count.between(14, 19), luhn(_digits(hit))).otherwise(False)
    return count.between(10, 15) if kind == "phone" else F.lit(True)


def _apart(loose: Column, base: Column) -> Column:
    """The ``loose`` spans that overlap no ``base`` span.

    All are put in order of their start.  As loose spans don't overlap each other, one is
    free if no base span before it ends after its start, and the next in order doesn't
    begin a base span before its end.
    """
    marked = lambda spans, is_base: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(is_base).alias("is_base"), s.alias("span")))

    def free(every: Column, covered: Column, item: Column, i: Column) -> Column:
        following = F.get(every, i + 1)
        cut_off = F.coalesce(following["is_base"] & (following["start"] < item["span"]["end"]), F.lit(False))
        return F.when(~item["is_base"] & (F.get(covered, i) <= item["start"]) & ~cut_off, item["span"])

    def sift(every: Column) -> Column:
        ends = F.transform(every, lambda item: F.when(item["is_base"], item["span"]["end"]).otherwise(0))
        return let(before_each(ends, lambda a, b: F.greatest(a, b)), lambda covered: F.filter(F.transform(every, lambda item, i: free(every, covered, item, i)), lambda s: s.isNotNull()))

    # Most texts have no loose spans or no others to compare them with.
    compare = (F.size(loose) > 0) & (F.size(base) > 0)
    return F.when(compare, let(F.array_sort(F.concat(marked(loose, False), marked(base, True))), sift)).otherwise(loose)


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, the ``base`` spans of the fixed patterns and the ``loose`` ones that overlap none of them.

    Spans have a kind, a start and end in code points and the three labelers'
    votes: 1 for personal data, 0 against, -1 for no opinion.
    """
    text = F.col("text")
    digit = text.rlike("[0-9]")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    gates = {"email": F.contains(text, F.lit("@")), "ip": digit, "card": digit, "phone": digit & F.contains(text, F.lit("+"))}
    patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
    found = rows.select("id", "text", *[_matches(text, patterns[k], gates[k]).alias(k) for k in patterns], _matches(text, LOOSE, digit | text.rlike(r"(?i)[(\[] ?at ?[)\]]|[=:]")).alias("loose"))

    def checked(kind: str) -> Column:
        """A pattern's own checks come after its matches are placed: a match that fails is dropped, not tried again."""
        return F.filter(_placed(F.col(kind)), lambda s: _valid(kind, s["hit"])).alias(kind)

    placed = found.select("id", *[checked(k) for k in patterns], _placed(F.col("loose")).alias("loose"))

    def vote(span: Column, kind: Column, shape: Column) -> Column:
        pick = lambda table, value: F.coalesce(*[F.when(kind == k, value.rlike(p)) for k, p in table.items()])
        plain = F.when(kind == "card", _digits(span["hit"])).otherwise(span["hit"])
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), kind.alias("kind"), shape.cast("int").alias("shape"),
            pick(GAZETTEER, plain).cast("int").alias("gazetteer"), F.when(pick(CONTEXT, span["before"]), 1).otherwise(-1).alias("context"),
            F.floor(F.log2(F.length(span["hit"]))).cast("int").alias("length"), F.least(F.length(_digits(span["hit"])), F.lit(20)).alias("digits"),
            _sort_of(F.right(span["before"], F.lit(1))).alias("after"),
        )

    def loose_kind(hit: Column) -> Column:
        number = hit.rlike(r"^[0-9(][0-9\x20().-]*$")
        return F.when(number, F.when(F.length(_digits(hit)) > 12, "card").otherwise("phone")).when(hit.rlike(r"(?i)^(?:token|password|passwd|secret|api[_-]?key)\s*[=:]"), "secret").otherwise("email")

    def loose_shape(hit: Column) -> Column:
        """Written as people write it: a card in fours or in one run, a phone number in groups, a secret with digits in it."""
        kind = loose_kind(hit)
        return (F.when(kind == "card", hit.rlike(r"^(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){2}[ -][0-9]{1,7})$"))
                .when(kind == "phone", hit.rlike(r"[0-9][ ().-]+[0-9]"))
                .when(kind == "secret", hit.rlike(r"[=:].*[0-9]")).otherwise(True))

    def certain(kind: str) -> Column:
        return F.transform(kind, lambda s: vote(s, F.lit(kind), F.lit(True)))

    base = F.flatten(F.array(*[certain(k) for k in patterns]))
    loose = F.transform("loose", lambda s: vote(s, loose_kind(s["hit"]), loose_shape(s["hit"])))
    voted = placed.select("id", base.alias("base"), loose.alias("loose"))
    return voted.select("id", "base", _apart(F.col("loose"), F.col("base")).alias("loose"))


def reliabilities(counts: dict[tuple, int], steps: int = 50) -> dict[tuple, float]:
    """Chance of personal data for each (kind, votes...), by expectation-maximisation over how often each occurs.

    Each kind has a share of true candidates, and each labeler a chance to vote
    for true ones and for false ones.  Labelers start out as better than a guess.
    """
    chance = {key: (1 + sum(v == 1 for v in key[1:])) / (2 + sum(v >= 0 for v in key[1:])) for key in counts}
    for _ in range(steps):
        share = {}
        for kind in {key[0] for key in counts}:
            own = [(n, chance[key]) for key, n in counts.items() if key[0] == kind]
            share[kind] = (1 + sum(n * p for n, p in own)) / (2 + sum(n for n, _ in own))
        right = []
        for labeler in range(1, 1 + len(LABELERS)):
            votes = [(n, chance[key], key[labeler]) for key, n in counts.items() if key[labeler] >= 0]
            hit = (4 + sum(n * p for n, p, v in votes if v == 1)) / (5 + sum(n * p for n, p, _ in votes))
            alarm = (1 + sum(n * (1 - p) for n, p, v in votes if v == 1)) / (5 + sum(n * (1 - p) for n, p, _ in votes))
            right.append((hit, alarm))
        for key in counts:
            yes, no = share[key[0]], 1 - share[key[0]]
            for (hit, alarm), vote in zip(right, key[1:], strict=True):
                if vote >= 0:
                    yes *= hit if vote else 1 - hit
                    no *= alarm if vote else 1 - alarm
            chance[key] = yes / (yes + no)
    return chance


def _features(key: tuple) -> list[str]:
    """The names of a span's features: its kind, the votes, and each trait together with the kind."""
    kind, votes, traits = key[0], key[1 : 1 + len(LABELERS)], key[1 + len(LABELERS) :]
    return [kind, *[f"{name}={vote}" for name, vote in zip(LABELERS, votes, strict=True)], *[f"{kind} {name}={value}" for name, value in zip(TRAITS, traits, strict=True)]]


def fit_classifier(counts: dict[tuple, int], chance: dict[tuple, float], steps: int = 300, rate: float = 2.0) -> dict[str, float]:
    """Logistic regression weights of spans' features, fitted to the estimated labels of all candidates.

    ``counts`` says how often each (kind, votes..., traits...) occurs, and ``chance`` how
    likely each (kind, votes...) is personal data.
    """
    keys = list(counts)
    names = {name: i for i, name in enumerate(sorted({f for key in keys for f in _features(key)}))}
    rows = np.array([[names[f] for f in _features(key)] for key in keys])
    share = np.array([counts[key] for key in keys], float) / sum(counts.values())
    label = np.array([chance[key[: 1 + len(LABELERS)]] for key in keys])
    weights = np.zeros(len(names))
    for _ in range(steps):
        error = share * (label - 1 / (1 + np.exp(-weights[rows].sum(axis=1))))
        weights += rate * np.bincount(rows.ravel(), np.repeat(error, rows.shape[1]), len(names))
    return {name: float(weights[i]) for name, i in names.items()}


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, its ``base`` spans and the ``added`` ones.

    The driver sees how often each combination of kind, votes and traits occurs, never
    a span.  A NULL text has no spans, repeated rows each get a row, and without
    candidates nothing is learned or added.
    """
    spans = candidates(docs, id_col, text_col)
    every = spans.select(F.explode(F.concat("base", "loose")).alias("s")).select("s.*")
    counts = {tuple(r[:-1]): r[-1] for r in every.groupBy("kind", *LABELERS, *TRAITS).count().collect()}
    if not counts:
        return spans.select("id", "base", F.slice("loose", 1, 0).alias("added"))
    votes: Counter = Counter()
    for key, n in counts.items():
        votes[key[: 1 + len(LABELERS)]] += n
    known = F.create_map(*[F.lit(x) for pair in fit_classifier(counts, reliabilities(votes)).items() for x in pair])

    def personal(span: Column) -> Column:
        vote = lambda name: F.concat(F.lit(f"{name}="), span[name].cast("string"))
        features = [span["kind"], *[vote(name) for name in LABELERS], *[F.concat(span["kind"], F.lit(" "), vote(name)) for name in TRAITS]]
        return sum((F.try_element_at(known, f) for f in features), F.lit(0.0)) >= 0

    return spans.select("id", "base", F.filter("loose", personal).alias("added"))


def _listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` by start and kind."""
    rank = lambda s: F.array_position(F.array(*[F.lit(k) for k in KINDS]), s["kind"])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the fixed patterns' spans, and all spans."""
    found = find(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"), *[count(k) for k in KINDS[:4]],
        F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), _listed(F.concat("base", "added")).alias("spans"),
    )
