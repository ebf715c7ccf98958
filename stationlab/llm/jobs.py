"""Whole jobs over a folder of corpus tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm import (
    chat,
    collocations,
    decontamination,
    line_dedup,
    minhash,
    mixing,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    surrogates,
    toxicity,
)
from stationlab.llm.landing import text_or_empty
from stationlab.sources.tables import read_table

SHARDS = 40


def run_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether its label was kept from the fitting."""
    return toxicity.score_toxicity(read_table(spark, sf_dir, "documents"),
                                   read_table(spark, sf_dir, "labels"))


def run_simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint, and the smallest document id of its near-duplicate group."""
    return simhash.simhash_groups(read_table(spark, sf_dir, "documents"))


def run_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of the item found."""
    return decontamination.benchmark_leaks(read_table(spark, sf_dir, "documents"),
                                           read_table(spark, sf_dir, "benchmark"))


def run_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"))


def run_balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's shard and its place there, with shards of nearly equal bytes."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", sharding.text_bytes().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"))
    return (sharding.shard_by_bytes(docs, SHARDS, F.col("size"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is kept."""
    return quality.judge_quality(read_table(spark, sf_dir, "documents"))


def run_surrogates(spark: SparkSession, sf_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced. Set a secret `key` to publish the result."""
    return surrogates.replace_personal_data(read_table(spark, sf_dir, "documents"), key)


def run_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or earlier lines, hold."""
    return line_dedup.remove_repeated_lines(read_table(spark, sf_dir, "documents"))


def run_chat_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every turn with its repaired role and its piece of the rendered conversation."""
    return chat.format_chats(read_table(spark, sf_dir, "conversations"))


def run_suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what is left."""
    return (suffix_dedup.remove_repeated_bytes(read_table(spark, sf_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans",
                    F.sha2("kept", 256).alias("kept_sha256")))


def run_minhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of shingles, and the smallest document id of its near-duplicate group."""
    return minhash.minhash_groups(read_table(spark, sf_dir, "documents"))


def run_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.collocations(read_table(spark, sf_dir, "documents"))
