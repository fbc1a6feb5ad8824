"""Jobs over the corpus tables: each reads whole tables and returns one result.

Every job takes the session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import license_scan, line_frequency, packing, phrase_index, repetition, sharding, simhash, substring_dedup
from demandcast.session import read_table


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repetition.with_quality(docs, carry=["doc_id"]).select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")],
        "quality.n_covered_words",
        "quality.longest_repeat",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words inside 13-word benchmark passages, the items they come from, and the verdict."""
    found = phrase_index.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the least id of its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document and its place in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def site_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that more than a tenth of its source's documents show."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_frequency.drop_boilerplate(docs, count_as="n_dropped")


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many bytes go because an earlier document has them, and a digest of the rest."""
    return substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard from 0 to 15 and a slot in it for every document, with nearly equal bytes in each shard."""
    found = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"))
    no_growth = F.lit(None).cast("int").alias("grown_shard")
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", no_growth)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the licence phrases in it, and the labels of all licences that it carries in words."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
