"""Repeated passages and bytes, quality rules, surrogates and chat repair, against plain versions."""

from __future__ import annotations

import itertools
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from stationlab.llm import chat, line_dedup, quality, suffix_dedup, surrogates

SCHEMA = "doc_id long, text string, kept string, runs string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with repeated lines, words and passages, and odd rows."""
    rng = random.Random(4)
    line = lambda: " ".join(rng.choice("ab é cd# ef gh IJ ! kl".split()) for _ in range(rng.randint(0, 9)))
    lines = [line() for _ in range(60)]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 14))) for _ in range(120)]
    shared = "A passage that several documents hold, with ümlauts, and more than fifty bytes long."
    for k in range(0, 120, 4):
        texts[k] += rng.choice(["", " ", "x", "yz"]) + shared[rng.randint(0, 9):] + lines[k // 4]
    texts += [None, "", " \n\n\n ", "word " * 4000, texts[3], texts[3], "one two\tthree\x0bfour five six"]
    return [(i, t, "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_later_copies_of_three_lines_go(docs, rows):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        lines, gone = (text or "").split("\n"), set()
        for k in range(len(lines) - 2):
            run = tuple(lines[k:k + 3])
            if "".join(run).strip(" "):
                gone |= {k, k + 1, k + 2} if run in seen else set()
                seen.add(run)
        kept = "\n".join(x for k, x in enumerate(lines) if k not in gone)
        expected[i] = (None if text is None else kept, len(gone))
    got = line_dedup.remove_repeated_lines(docs).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == expected and len(got) == len(rows)


def test_lines_are_removed_from_the_row_that_repeats_them(spark):
    """Made-up rows that share an id, or have none, and blank lines of every kind."""
    passage = "one\ntwo\nthree"
    rows = [(1, passage), (2, "a\nb\nc\nd"), (2, f"x\n{passage}"), (2, "short"), (None, "e\nf\ng"),
            (3, "e\nf\ng\nh"), (4, "\r\n\r\n \t\r\n-"), (5, "\r\n\r\n \t\r\n+")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text, r.n_removed) for r in got.collect()) == sorted([
        (1, passage, 0), (2, "a\nb\nc\nd", 0), (2, "x", 3), (2, "short", 0), (0, "e\nf\ng", 0),
        (3, "h", 3), (4, rows[6][1], 0), (5, rows[7][1], 0)])


def test_bytes_of_strings_that_an_earlier_document_holds_go(docs, rows):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        raw = (text or "").encode()
        own = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = set(itertools.chain(*(range(k, k + 50) for k, s in enumerate(own) if s in seen)))
        seen.update(own)
        spans = sum(k - 1 not in gone for k in gone)
        expected[i] = (len(raw), len(gone), spans, bytes(c for k, c in enumerate(raw) if k not in gone))
    got = suffix_dedup.remove_repeated_bytes(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected
    assert sum(e[1] for e in expected.values()) > 1000


def test_keys_of_a_text_do_not_depend_on_its_neighbours():
    rng = random.Random(9)
    texts = [rng.randbytes(rng.randint(0, 200)) for _ in range(40)]
    every = [suffix_dedup.stretches([t])[5] for t in texts]
    _, text, key = suffix_dedup.compared_keys(texts, suffix_dedup.stretches(texts), every)
    for i, t in enumerate(texts):
        own = suffix_dedup.compared_keys([t], suffix_dedup.stretches([t]), [every[i]])[2]
        assert list(key[text == i]) == list(own)
        assert len(own) == max(0, len(t) - 49)


def test_long_texts_are_compared_in_pieces(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PIECE_STARTS", 70)
    text = random.Random(8).randbytes(1000)
    held = [suffix_dedup.stretches(part) for _, part in suffix_dedup.parts([text])]
    assert sum(f[2].sum() for f in held) == len(text) - 49
    every = [np.concatenate([f[5] for f in held])]
    assert suffix_dedup.covered([text], every, [None], [None]).all()
    assert not suffix_dedup.covered([text], [None], every, [None]).any()
    keys = [suffix_dedup.compared_keys(part, f, every)[2]
            for (_, part), f in zip(suffix_dedup.parts([text]), held)]
    assert suffix_dedup.covered([text], [None], every, [np.concatenate(keys)]).all()


def test_quality_counts_match_plain_counts(docs, rows):
    for r in quality.judge_quality(docs).collect():
        text = rows[r.doc_id][1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(runs)
        covered = set(itertools.chain(*(range(k, k + 5) for k, x in enumerate(runs) if times[x] > 1)))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_surrogates_are_consistent_distinct_and_alike(spark):
    # All of these people, addresses and numbers are made up for the test.
    texts = ["Write to ann.lee@mail.example.com or call +1 (212) 555-0100.",
             "ANN.LEE@mail.example.com, (212) 555-0100, card 4000 1234 5678 9010.",
             "Mrs. Clara Stone met Herr Braun at 10.20.30.40; ssn 123-45-6789.", None, "", "nothing here"]
    texts += [f"call (212) 555-{k:04d}" for k in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "k").collect()}
    assert len(out) == len(texts) and out[3].text is None and out[5].text == texts[5]
    assert [out[k].n_replaced for k in range(3)] == [2, 3, 4]
    shape = lambda t: re.sub(r"\d", "9", t)
    assert shape(out[0].text).endswith("call +9 (999) 999-9999.") and "555-0100" not in out[0].text
    phone = re.search(r"\(\d+\) \d+-\d+", out[0].text)[0]
    assert phone in out[1].text
    email = re.search(r"\S+@\S+\.com", out[0].text)[0]
    assert email.lower() in out[1].text.lower() and email != "ann.lee@mail.example.com"
    assert re.match(r"Mrs\. [A-Z][a-z]+a? [A-Z][a-z]+ met Herr [A-Z][a-z]+ at ", out[2].text)
    assert len({out[k].text for k in range(6, len(texts))}) == 200


def test_names_and_telephone_numbers_are_replaced_whole(spark):
    # All of these people and numbers are made up for the test.
    names = ["Mrs. Anne-Marie Dupont", "Ms McDonald", "Dr. Juan Carlos Garcia", "Mr. J. Smith", "Mr O'Brien",
             "Mr. J.R.R. Talbot", "Dr. Ludwig van Beekhoven", "Prof. Dr. Hans Müller", "Mme d’Estrange",
             "Dr. Éüß", "Mr. John F Kenning"]
    numbers = ["+44 20 7946 0958", "+49 30 12345678", "+33 6 12 34 56 78", "+442079460958", "+44 (0)20 7946 0958",
               "+1 (212) 555-0100", "+34 612 345 678"]
    texts = [f"yesterday {x}'s friend left 12 notes" for x in names] + [f"call {x}, 12 times" for x in numbers]
    texts += ["Herr Braun Frau Stein", "a sum of 12 345 678"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "k").collect()}
    for k, name in enumerate(names):
        new = re.fullmatch(r"yesterday (.+)'s friend left 12 notes", out[k].text)[1]
        kept = {"Mrs", "Ms", "Dr", "Mr", "Prof", "Mme", "van", "d"}
        words = {w for w in re.findall(r"\w+", name) if len(w) > 1} - kept
        assert out[k].n_replaced == 1 and not words & set(re.findall(r"\w+", new)), (name, new)
    new = [re.fullmatch(r"call (.+), 12 times", out[len(names) + k].text)[1] for k in range(len(numbers))]
    for old, now in zip(numbers, new):
        assert re.sub(r"\d", "9", old) == re.sub(r"\d", "9", now) and old[-7:] != now[-7:]
        assert old[:2] == now[:2]
    digits = [re.sub(r"\D", "", x) for x in new]
    assert digits[0] == digits[3] == digits[4].replace("440", "44", 1)
    assert out[len(texts) - 2].n_replaced == 2 and out[len(texts) - 1].text == texts[-1]


def test_time_grows_with_the_length_of_an_entity(spark):
    # Made-up hexadecimal text and address.
    texts = ["key " + "0a1B" * 25_000 + " end", "to " + "ab.9" * 25_000 + "@example.org, now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    begun = time.monotonic()
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "k").collect()}
    assert time.monotonic() - begun < 60
    assert re.fullmatch(r"key (?!0a1B0a1B)([0-9][a-f][0-9][A-F]){25000} end", out[0])
    assert re.fullmatch(r"to (?!ab\.9ab)([a-z]{2}\.[0-9]){25000}@[a-z]{7}\.org, now", out[1])


def test_a_surname_alone_still_names_the_same_person(spark):
    # All of these people are made up for the test.
    texts = ["Mr. John Smith came. Later Mr. Smith left, and Dr. Ludwig van Beek met Dr. Beek."]
    texts += [f"Mr. {a}{b} Smith" for a in "BCDFG" for b in ("ob", "arl", "en", "im", "od", "us")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "k").collect()}
    found = re.fullmatch(r"Mr\. \w+ (?:\w\. )*(\w+) came\. Later Mr\. (\w+) left, "
                         r"and Dr\. \w+ van (\w+) met Dr\. (\w+)\.", out[0])
    assert found[1] == found[2] != "Smith" and found[3] == found[4] != "Beek"
    people = [out[k] for k in range(1, len(texts))] + [out[0].split(" came")[0]]
    assert len(set(people)) == len(texts) and all(p.endswith(f" {found[1]}") for p in people)


def least_cost(roles):
    """By trying every repair, shortest first in cost."""
    best = {chat.START: 0}
    for role in roles:
        now = {}
        for state, cost in best.items():
            for (a, b), (more, *_) in chat.MOVES[role].items():
                if a == state:
                    now[b] = min(now.get(b, 10**9), cost + more)
        best = now
    return min(c + chat.INSERT * len(chat.ENDINGS[s]) for s, c in best.items())


def test_repaired_chats_are_legal_and_cheapest(spark, monkeypatch):
    monkeypatch.setattr(chat, "CHUNK_TURNS", 4)  # so that conversations span chunks
    rng, turns = random.Random(6), []
    for conv in range(60):
        for turn in range(rng.randint(1, 14)):
            role = rng.choice(["user", "assistant", "assistant", "system", None, "Tool"])
            turns.append((conv, turn, role, rng.choice(["hi", "", None]), 1))
    turns += [(None, 0, "user", "x", 1), (61, None, "user", "x", 1), (62, 0, "user", "x", 1), (62, 0, "user", "x", 1)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, row int")
    found = defaultdict(list)
    for r in chat.format_chats(df).collect():
        found[r.conv_id].append(r)
    assert sum(map(len, found.values())) == len(turns)
    for conv, rows in found.items():
        rows.sort(key=lambda r: (r.turn is None, r.turn, not r.rendered.startswith("<|user"), r.rendered))
        text = "".join(r.rendered for r in rows)
        order = "".join(x[0] for x in re.findall(r"<\|(system|user|assistant)\|>", text))
        assert re.fullmatch(r"s?(ua)+", order), (conv, order)
        cost = 0
        for r in rows:
            role = {"system": 0, "user": 1, "assistant": 2}.get(r.role, -1)
            same = role >= 0 and chat.ROLES[role] == r.new_role
            cost += (r.action == "merge") * chat.MERGE + chat.INSERT * r.n_inserted + (
                0 if same else chat.RELABEL_UNKNOWN if role < 0 else chat.RELABEL)
        assert cost == least_cost([{"system": 0, "user": 1, "assistant": 2}.get(r.role, -1) for r in rows])


def test_no_chunk_of_a_conversation_is_too_long(spark, monkeypatch):
    monkeypatch.setattr(chat, "CHUNK_TURNS", 10)
    # Made-up turns: most without conversation id, or with numbers that repeat or are missing.
    turns = [(None, k % 3, "user", f"a{k}") for k in range(300)]
    turns += [(1, None, "user", f"b{k}") for k in range(95)] + [(2, k, "user", "c") for k in range(10)]
    keyed = spark.createDataFrame(turns, "conv long, turn long, role string, text string").selectExpr(
        "coalesce(conv, -1) conv", "coalesce(turn, 99) turn", "1 known", "text")
    chunks = defaultdict(list)
    for r in sorted(chat.in_chunks(keyed).collect(), key=lambda r: r.row_key):
        chunks[r.conv, r.chunk].append(r.turn)
    assert sorted(map(len, chunks.values())) == [5] + [10] * 40
    whole = [t for k in range(30) for t in chunks[-1, k]]
    assert whole == sorted(whole)
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert chat.format_chats(df).count() == len(turns)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for df in (line_dedup.remove_repeated_lines(none), suffix_dedup.remove_repeated_bytes(none),
               quality.judge_quality(none), surrogates.replace_personal_data(none, "k"),
               chat.format_chats(chats)):
        assert df.count() == 0
