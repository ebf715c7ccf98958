"""Quality rules applied as a short-circuit cascade, cheapest rejections first.

A document is kept if no rule rejects it, so the order of the rules changes the cost and never the
verdict. The cost of each rule and the share of rows it rejects are measured on a sample, and the
rules are put in the order of rejections per second. Each document is then tested until one rule
rejects it. Everything is built from Spark's own functions.

A word is a run free of ASCII white space. A null text is read as an empty one, which has no words
and fails. Repeated rows are judged alike. An empty table gives an empty result and leaves the rules
in their given order. Extra columns are ignored, or replaced if they are called like a result column.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.llm.landing import land, text_or_empty

# Character classes of regular expressions.
WHITE_SPACE = r"\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
CAPITALS = "A-Z"
WINDOW_WORDS = 5
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """`rejects` is true for a row that should go."""

    name: str
    rejects: Column


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def without(text: Column, characters: str) -> Column:
    return F.regexp_replace(text, f"[{characters}]+", "")


def count_of(text: Column, characters: str) -> Column:
    """How many of `characters` are in the text, in code points."""
    return (F.length(text) - F.length(without(text, characters))).cast("long")


def word_chars(text: Column) -> Column:
    return F.length(without(text, WHITE_SPACE)).cast("long")


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]+", -1), "")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return bind(lines_with_words(text),
                lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(words_column: Column) -> Column:
    """Words inside a five-word window that the text holds at least twice, the first included.

    Window hashes are compared as a set first; only a text with a repeat has its windows sorted.
    """
    n = WINDOW_WORDS
    starts = lambda w: F.sequence(F.lit(0), F.size(w) - n)
    hashes = lambda w: F.transform(starts(w), lambda i: F.xxhash64(*(w[i + k] for k in range(n))))

    def covered(h: Column) -> Column:
        order = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        ends = F.struct(F.lit(None).cast("long").alias("h"), F.lit(None).cast("int").alias("i"))

        def positions(s: Column) -> Column:
            after = F.concat(F.slice(s, 2, F.size(s)), F.array(ends))
            before = F.concat(F.array(ends), F.slice(s, 1, F.size(s) - 1))
            twice = F.zip_with(before, after, lambda a, b: F.struct(a["h"].alias("a"), b["h"].alias("b")))
            marked = F.zip_with(s, twice, lambda x, t: F.when(
                x["h"].eqNullSafe(t["a"]) | x["h"].eqNullSafe(t["b"]), x["i"]))
            return F.array_sort(F.filter(marked, lambda i: i.isNotNull()))

        def total(p: Column) -> Column:
            following = F.concat(F.slice(p, 2, F.size(p)), F.array(F.lit(2**31 - 1)))
            new = F.zip_with(p, following, lambda a, b: F.least(b - a, F.lit(n)))
            return F.aggregate(new, F.lit(0).cast("long"), lambda s, x: s + x)

        return bind(bind(order, positions), total)

    def count(h: Column) -> Column:
        repeats = F.size(F.array_distinct(h)) < F.size(h)
        return F.when(repeats, covered(h)).otherwise(F.lit(0).cast("long"))

    return bind(words_column, lambda w: F.when(F.size(w) > n, bind(hashes(w), count))
                .otherwise(F.lit(0).cast("long")))


def default_rules(text: Column, chars_in_words: Column) -> list[Rule]:
    """Rules on characters and lines for running prose in alphabetic scripts."""
    chars = F.greatest(chars_in_words, F.lit(1))
    return [
        Rule("symbols", count_of(text, SYMBOLS) > 0.04 * chars),
        Rule("shouting", count_of(text, CAPITALS) > 0.4 * chars),
        Rule("exclamations", count_of(text, "!?") > 0.06 * chars),
        Rule("duplicate lines", duplicate_lines(text)
             > F.greatest(F.lit(2.0), 0.3 * F.size(lines_with_words(text)))),
    ]


def in_cascade_order(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """`rules` by rejections per second on a sample of about `sample_rows` rows, best first."""
    rows = docs.count()
    if not rows:
        return list(rules)
    sample = land(docs.sample(min(1.0, sample_rows / rows), seed=7).repartition(1), "quality-sample")

    def measured(rejects: Column) -> tuple[float, int]:
        seconds, found = [], 0
        for _ in range(2):  # the first run also compiles
            began = time.perf_counter()
            found = sample.agg(F.count_if(rejects)).first()[0]
            seconds.append(time.perf_counter() - began)
        return min(seconds), found

    idle, _ = measured(F.length("text") < 0)
    rated = []
    for place, rule in enumerate(rules):
        seconds, rejected = measured(rule.rejects)
        rated.append((-rejected / max(seconds - idle, 1e-3), place))
    return [rules[place] for _, place in sorted(rated)]


def cascade(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects the row, or null; later rules are then not evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(rule.name)).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of each text, `base_failed`, and whether it is `kept`."""
    plain = docs.select("doc_id", text_or_empty().alias("text"))
    text = F.col("text")
    rules = in_cascade_order(plain.withColumn("word_chars", word_chars(text)), default_rules(text, F.col("word_chars")))
    counts = plain.select("doc_id", "text", bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"))).alias("of_words"))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counts.select("doc_id", "text", "of_words.*").withColumn("base_failed", base)
            .select("doc_id", "n_words", "word_chars",
                    count_of(text, SYMBOLS).alias("n_symbols"),
                    duplicate_lines(text).alias("n_dup_lines"), "n_repeat_words", "base_failed",
                    F.when(F.col("base_failed"), False).otherwise(cascade(rules).isNull())
                    .alias("kept")))
