"""Exact and near duplicates, and components, against plain recounts."""

import random

import xxhash
from pyspark.sql import functions as F

from pluvio.llm import identity, simhash
from pluvio.operators.components import connected_components
from tests import oracle

BLANKS = " \t\n\x0b\f\r"


def groups(pairs, nodes):
    """Smallest member of each node's component."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 240)] + [(300, 301), (301, 302), (302, 300)]
    pairs += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)] + [(7, 7), (None, 8)]
    found = dict(connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    real = [(a, b) for a, b in pairs if a is not None and a != b]
    want = groups(real, {n for p in real for n in p})
    assert set(found) == set(want)
    assert len({(found[n], want[n]) for n in want}) == len(set(want.values())) == len(set(found.values()))


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def norm(text):
    return "".join(c for c in text or "" if c not in BLANKS)


def expected_exact(rows):
    best = {}
    for i, t in rows:
        key = (-len(t or ""), i is None, i or 0)
        best[norm(t)] = min(best.get(norm(t), key), key)
    return {n: None if k[1] else k[2] for n, k in best.items()}


def test_exact_duplicates_of_odd_rows(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    keep = expected_exact(rows)
    # Small blocks give several rounds of pairing; 3 address bits force the hash to be replaced until it is one-to-one.
    for size, bits in ((identity.BLOCK_BYTES, 64), (4000, 64), (identity.BLOCK_BYTES, 4)):
        found = identity.exact_duplicates(odd_docs, size=size, address_bits=bits).collect()
        sizes = [norm(t) for _, t in rows]
        assert sorted((r.id or 0, r.keep_id or 0, r.group_size) for r in found) == sorted((i or 0, keep[norm(t)] or 0, sizes.count(norm(t))) for i, t in rows)


def test_exact_duplicates_match_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    sql = f"WITH documents AS (SELECT * FROM read_parquet('{folder}/documents.parquet')), {identity.EXACT_DUPLICATES_SQL.strip().removeprefix('WITH ')}"
    assert oracle.diff(identity.exact_duplicates_job(spark, folder), folder, sql) is None


def test_dropping_exact_duplicates(odd_docs, no_docs):
    left = identity.drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    # 'x' stays with its id rather than the row without one; the repeated row 8 stays once.
    assert sorted(r.doc_id for r in left.collect()) == [2, 5, 6, 7, 8, 9]
    assert identity.drop_exact_duplicates(no_docs).count() == 0


def plain_fingerprint(text, shingle=3):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + shingle] for i in range(len(words) - shingle + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_every_pair_within_the_radius_shares_a_key():
    rng = random.Random(1)
    for radius in (1, 2):
        masks = simhash.covering_masks(radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        for _ in range(500):
            flips = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(flips & m == 0 for m in masks)


def test_linked_fingerprints_connect_what_brute_force_connects(spark):
    rng = random.Random(5)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    prints = {0}
    for _ in range(40):
        base = rng.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(12)}
    prints = sorted(prints)
    frame = spark.createDataFrame([(signed(p),) for p in prints], "fp long")
    for radius in (1, 2):
        want = groups([(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if (a ^ b).bit_count() <= radius], prints)
        links = [(a % 2**64, b % 2**64) for a, b in simhash.linked_fingerprints(frame, radius).collect()]
        assert all((a ^ b).bit_count() <= radius for a, b in links)
        assert groups(links, prints) == want


def test_near_duplicates_against_brute_force(stored_docs, odd_docs, no_docs):
    for docs in (stored_docs, odd_docs):
        rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
        prints = [plain_fingerprint(t) for _, t in rows]
        linked = groups([(a, b) for a, _ in enumerate(rows) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2], range(len(rows)))
        least = {}
        for n, (i, _) in enumerate(rows):
            if i is not None:
                least[linked[n]] = min(i, least.get(linked[n], i))
        want = sorted((i or 0, prints[n], least.get(linked[n], 0)) for n, (i, _) in enumerate(rows))
        assert sorted((r.id or 0, r.fp % 2**64, r.component or 0) for r in simhash.near_duplicates(docs).collect()) == want
    assert simhash.near_duplicates(no_docs).count() == 0


def test_dropping_near_duplicates(odd_docs):
    left = simhash.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    ids = [r.doc_id for r in left.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and {1, 3, 8} <= set(ids) and not {2, 4, 5} & set(ids)
    assert left.where(F.col("mix") == "clash").count() == len(ids)
