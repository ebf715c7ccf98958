"""Toxicity, near copies, benchmark leaks, mixing and sharding, against plain Python versions."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from stationlab.llm import decontamination, mixing, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
VOCABULARY = ["stone", "river", "cloud", "leaf", "Ähre", "lamp", "copper", "wind", "glass", "road"]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) + str(rng.randrange(60)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with odd rows: nulls, empty and long texts, copies, repeated rows."""
    rng = random.Random(5)
    texts = [prose(rng, rng.choice([1, 2, 3, 30, 80, 200])) for _ in range(150)]
    texts += [None, None, "", " \n\t ", prose(rng, 6000)]
    texts += [texts[5]] * 20 + [texts[60].replace(" ", "\n"), texts[70] + " tail"]
    for k in range(25):  # near copies of one text
        words = texts[154].split()
        words[k * 7] = "changed"
        texts.append(" ".join(words))
    out = [(i, t, "en", rng.choice(["b", "a", "a", "a", "é", None]), 0, "x")
           for i, t in enumerate(texts)]
    return out + [out[3], out[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in low.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_are_the_components_of_all_pairs(docs, rows):
    fps = {i: plain_fingerprint(t) for i, t, *_ in rows}
    root = {i: i for i in fps}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(fps), 2):
        if (fps[a] ^ fps[b]).bit_count() <= 3:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    got = simhash.simhash_groups(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {
        i: (fps[i], find(i)) for i in fps}


def test_fingerprints_within_three_bits_share_a_search_key():
    import numpy as np

    rng, tables = random.Random(2), simhash.golay_tables()
    a = [rng.getrandbits(64) for _ in range(500)]
    b = [x ^ sum(1 << k for k in rng.sample(range(64), rng.randint(1, 3))) for x in a]
    keys = []
    for side in (a, b):
        row, key = simhash.search_keys(np.array(side, np.uint64), tables)
        found = defaultdict(set)
        for r, k in zip(row.tolist(), key.tolist()):
            found[r].add(k)
        keys.append(found)
    assert all(keys[0][i] & keys[1][i] for i in range(500))


def test_a_large_group_under_one_key_is_linked_whole():
    import numpy as np

    fps = np.array(sorted({x ^ y for x in (1 << np.arange(12)).tolist()
                           for y in (1 << np.arange(12, 24)).tolist()}), np.uint64)
    left, right = simhash.forest(np.zeros(len(fps), np.int64), fps)
    assert len(left) == len(fps) - 1
    assert len(set(left.tolist()) | set(right.tolist())) == len(fps)


def test_one_document_of_each_group_stays(docs, rows):
    groups = {r.doc_id: r.component_id for r in simhash.simhash_groups(docs).collect()}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_benchmark_items_are_found_as_by_comparing_all_shingles(spark):
    rng = random.Random(3)
    items = [(k, prose(rng, rng.choice([4, 5, 9, 20, 50, 300]))) for k in range(40)]
    items += [(99, None), (100, ""), (101, items[10][1])]
    texts = [prose(rng, rng.choice([3, 40, 900])) for _ in range(120)] + [None, ""]
    for k in range(0, 100, 2):
        item = items[rng.randrange(40)][1].split(" ")
        if k % 3 == 0 and len(item) > 60:
            item[30] = "changed"
        texts[k] = f"{texts[k]} {' '.join(item).upper() if k % 4 else ', '.join(item)}. {texts[k + 1]}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = set()
    for i, t in enumerate(texts):
        own = decontamination.shingles((t or "").encode())
        for k, item in items:
            wanted = decontamination.shingles((item or "").encode())
            if wanted and len(wanted & own) >= 0.8 * len(wanted):
                expected.add((i, k))
    got = [(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()]
    assert sorted(got) == sorted(expected) and len(expected) > 30
    clean = decontamination.drop_leaks(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {i for i, _ in expected}


def test_shards_are_contiguous_and_balanced(docs, rows):
    got = sharding.shard_by_bytes(docs, 7).collect()
    assert len(got) == len(rows)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got:
        assert r["size"] == len((r.text or "").encode()) + 16
        sizes[r.shard] += r["size"]
        slots[r.shard].append((r.slot, r.doc_id))
    target, longest = sum(sizes.values()) / 7, max(r["size"] for r in got)
    assert all(abs(s - target) <= longest for s in sizes.values())
    order = []
    for shard in sorted(slots):
        placed = sorted(slots[shard])
        assert [s for s, _ in placed] == list(range(len(placed)))
        order += [d for _, d in placed]
    assert order == sorted(order)


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(s for s in names if s in sizes)}
    target, left = {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in weight if s not in target]
        level = left / max(1, sum(weight[s] for s in free))
        full = [s for s in free if level * weight[s] > 2 * sizes[s]]
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]


def test_the_mix_meets_its_targets(docs, rows):
    sizes = defaultdict(int)
    for _, text, _, source, *_ in rows:
        sizes[source] += len((text or "").split())
    expected = plain_targets(sizes)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    source = {r[0]: r[3] for r in rows}
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"]
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(expected[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    for s in sizes:
        assert taken[s] == pytest.approx(expected[s], rel=0.01, abs=3)
    again = mixing.mix_sources(docs.repartition(3)).collect()
    key = lambda r: (r.doc_id, r.taken)
    assert sorted(map(key, got)) == sorted(map(key, again))


def test_shards_hold_the_sources_interleaved_as_in_the_mix(spark):
    rng = random.Random(7)
    texts = [(i, prose(rng, 20), "a" if i < 1000 else "b") for i in range(2000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs)
    taken = {r.doc_id: r.taken for r in mixed.collect()}
    words, slots = defaultdict(int), []
    for r in mixing.mix_in_order(mixed).collect():
        words[r.doc_id] += r.words
        slots.append(r.slot)
    assert slots == sorted(slots) and all(words[k] == n for k, n in taken.items())
    copies = mixing.apply_mix(docs)
    assert copies.count() == pytest.approx(sum(taken.values()) / 20, abs=2)
    sharded = sharding.shard_by_bytes(copies, 4, order=mixing.mix_order()).collect()
    share = sum(r.source == "a" for r in sharded) / len(sharded)
    for shard in range(4):
        own = [r.source == "a" for r in sharded if r.shard == shard]
        assert sum(own) / len(own) == pytest.approx(share, abs=0.05)


def test_any_stretch_of_the_schedule_holds_each_source_in_its_share(spark):
    sources = spark.createDataFrame([(0, 4000, 5000), (1, 900, 1500), (2, 700, 700)],
                                    "rank long, blocks long, quota long")
    slots = sorted(map(tuple, mixing.slot_schedule(sources).collect()))
    assert len(slots) == 7200
    for start in range(0, 7000, 500):
        share = sum(rank == 0 for _, rank, *_ in slots[start:start + 500]) / 500
        assert share == pytest.approx(5000 / 7200, abs=0.04)


def test_toxicity_is_learnt_and_scored_on_held_out_rows(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(1500):
        toxic, text = i % 6 == 0, prose(rng, rng.randint(5, 120)).split(" ")
        if toxic:  # made-up insults
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(["grubhead", "mudbrain"]))
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    rows += [(5000, None), (5001, ""), (None, "grubhead grubhead"), (7, rows[7][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    truth = dict(labels)
    labels = spark.createDataFrame(labels + [(9000, None), (None, 1)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels).collect()
    assert len(got) == len(rows)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert all((zlib.crc32(str(r.doc_id).encode()) % 5 == 0) == r.held_out
               for r in got if r.doc_id is not None)
    assert sum(r.predicted == truth[r.doc_id] for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 for r in got)
    unlearnt = toxicity.score_toxicity(docs, labels.limit(0)).agg({"score": "max"}).first()[0]
    assert unlearnt < 1e-6


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for df in (simhash.simhash_groups(no_docs), simhash.keep_one_of_each_group(no_docs),
               sharding.shard_by_bytes(no_docs, 4), mixing.mix_sources(no_docs),
               mixing.apply_mix(no_docs), toxicity.score_toxicity(no_docs, labels),
               decontamination.benchmark_leaks(no_docs, benchmark),
               decontamination.drop_leaks(no_docs, benchmark)):
        assert df.count() == 0


def test_the_pipeline_runs_on_odd_rows(spark):
    from corpus_pipeline import run

    out = run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert {"doc_id", "text", "size", "shard", "slot"} <= set(out.columns)
    assert out.count() > 500


def test_rows_that_share_an_id_or_have_none_are_told_apart(spark):
    """Made-up rows whose further columns are called like the operators' own."""
    rng = random.Random(9)
    texts = [prose(rng, 40) for _ in range(60)]
    rows = [(7 if k < 20 else None if k < 40 else k, t, "a", k, "p", "f", "t")
            for k, t in enumerate(texts)]
    rows += [(7, texts[0], "a", 60, "p", "f", "t"), (None, texts[45], "a", 61, "p", "f", "t"),
             (None, texts[30], "a", 62, "p", "f", "t")]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, row_key long, part string, from_key string, taken_id string")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert Counter(r.text for r in kept.collect()) == Counter(texts)
    assert {r.doc_id for r in kept.collect() if r.text == texts[45]} == {45}
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == [*docs.columns, "mix_slot"]
    times = Counter(r.row_key for r in mixed.collect())
    assert set(times.values()) <= {1, 2} and sum(times.values()) == pytest.approx(1.5 * len(rows), abs=1)
    assert len(times) == len(rows)
    sharded = sharding.shard_by_bytes(docs, 4)
    assert sharded.columns == [*docs.columns, "size", "shard", "slot"]
    assert sorted(map(str, sharded.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
