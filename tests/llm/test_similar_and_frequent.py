"""Near copies by shared shingles, collocations and hard negatives, against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stationlab.llm import bits, collocations, hard_negatives, minhash

SCHEMA = "doc_id long, text string, lang string, node string, keys string"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return frozenset(" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: one large group of near copies, chains of edits, and odd rows."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(90)]
    rows = []
    for _ in range(120):  # each some edits away from the first, and often too far from each other
        own = list(base)
        for _ in range(rng.randint(0, 4)):
            own[rng.randrange(90)] = rng.choice(words)
        rows.append(" ".join(own))
    chain = [rng.choice(words) for _ in range(60)]
    for k in range(0, 40, 2):
        chain[k] = f"new{k}"
        rows.append(" ".join(chain))
    rows += [" ".join(rng.choice(words) for _ in range(40)) for _ in range(40)]
    rows += [None, "", " \t\n", "one", "One", "one two", "ONE two", "É é", "é é", "x " * 30_000, rows[0], rows[0].upper()]
    return rows


def test_groups_are_what_links_reach(spark, texts):
    rows = [(i, t, "en", "x", "y") for i, t in enumerate(texts)] + [(None, texts[0], None, "x", "y")]
    got = minhash.minhash_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    expected = {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == expected
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(0, False)] and len(got) == len(rows)


def test_estimate_stays_near_the_similarity():
    for shared in (300, 600, 900):
        a = [" ".join(f"w{i}" for i in range(1000)).encode()]
        b = [" ".join(f"w{i}" for i in range(1000 - shared, 2000 - shared)).encode()]
        packs = [minhash.packed(minhash.minima(*minhash.shingle_sets(t))) for t in (a, b)]
        assert abs(minhash.similarity(*packs)[0] - shared / (2000 - shared)) < 0.06


@pytest.mark.parametrize("min_count", [3, 8])
def test_phrases_are_those_of_a_full_count(spark, min_count):
    rng = random.Random(min_count)
    line = lambda: " ".join(rng.choice("a b C d é new york city the\tof big, end. x\ny".split(" ")) for _ in range(12))
    rows = [(i, line(), rng.choice(["en", "de", None]), "x", "y") for i in range(150)]
    rows += [(None, None, "en", "x", "y"), (7, "", "fr", "x", "y"), (8, "only once", "fr", "x", "y"), (9, "z z " * 5000, "en", "x", "y")]
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    expected = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inner = {p[i:i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if a >= f[p[i:i + k]]}
        scored = []
        for p, a in found.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        expected += [(lang, rank, p.decode(), -a, left, right, total[lang], -s)
                     for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:30], 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = collocations.collocations(docs, min_count, top=30).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and len(got) > 10


def test_hard_negatives_are_those_of_a_full_search(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(1500):
        v = centres[i % 12] + rng.normal(size=8) / 4
        rows.append((i, int(rng.integers(0, 3)), [float(x) for x in v / np.linalg.norm(v)], "x"))
    rows += [(2000 + i, i % 2, rows[0][2], "x") for i in range(300)]  # one vector shared by many, with ties
    odd = [(3000, None, rows[0][2], "x"), (3001, 1, None, "x"), (3002, 1, [None] * 8, "x"), (None, 1, rows[0][2], "x"),
           (3003, 1, [float("nan")] * 8, "x"), (3004, 1, [float("inf")] * 8, "x")]
    short = [(4000, 1, [0.5, 0.5], "x"), (4100, 2, [], "x")]
    ids = np.array([r[0] for r in rows + short])
    labels = np.array([r[1] for r in rows + short])
    m = np.floor(256 * np.array([r[2] + [0.0] * (8 - len(r[2])) for r in rows + short])).astype(int)
    expected = []
    for a in np.flatnonzero(ids % 50 == 0):
        s = m @ m[a]
        order = np.lexsort((ids, -s))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * s[p] <= 100 * s[i] <= 100 * s[p]][:5]
            expected += [(ids[a], ids[p], r, ids[i], s[p], s[i]) for r, i in enumerate(near, 1)]
    df = spark.createDataFrame(rows + odd + short, "vec_id long, label int, embedding array<double>, leaf string")
    got = hard_negatives.hard_negatives(df.repartition(3), "vec_id % 50 = 0").collect()
    assert sorted(map(tuple, got)) == sorted(expected) and len(got) > 100


def test_far_leaves_are_passed_over():
    rng = np.random.default_rng(5)
    m = np.floor(256 * (np.repeat(rng.normal(size=(20, 16)), 100, axis=0) + rng.normal(size=(2000, 16)) / 20))
    leaves = iter(range(1000))
    root = hard_negatives.grow(m, leaves)
    leaf, ranges = np.zeros(len(m), int), []
    hard_negatives.send_down(root, m, np.arange(len(m)), iter(range(1000)), leaf, ranges)
    for s in hard_negatives.splits(root):
        s.nearest, s.farthest = np.full((len(s.points),) * 2, np.inf), np.full((len(s.points),) * 2, -np.inf)
    for number, i, j, low, high in ranges:
        s = hard_negatives.splits(root)[number]
        s.nearest[i, j], s.farthest[i, j] = low, high
    near, far = np.zeros(10), np.full(10, 500.0)
    found = []
    hard_negatives.reachable(root, m[::200], np.arange(10), near, far, found)
    reached = {(leaf, q) for leaf, at in found for q in at}
    needed = {(leaf[i], q) for q in range(10) for i in np.flatnonzero(np.linalg.norm(m - m[200 * q], axis=1) <= 500)}
    assert needed <= reached and len(reached) < 10 * next(leaves) / 2


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert minhash.minhash_groups(docs).count() == 0
    assert collocations.collocations(docs).count() == 0
    rows = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(rows, "vec_id % 100 = 0").count() == 0


def test_bit_table_misses_no_hash(spark):
    rows = spark.range(5000).selectExpr("xxhash64(id) as h")
    table = bits.bits_of(rows, "h")
    assert bits.has(table, rows.toPandas()["h"].to_numpy().view(np.uint64)).all()
    assert bits.has(table, np.arange(10_000, dtype=np.uint64) << np.uint64(7)).mean() < 0.01
