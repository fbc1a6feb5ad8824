"""Clean a document corpus and pack it for training, one stage after the other.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder of the input tables.  Its result is stored before the
next stage reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.llm import line_frequency, packing, phrase_index, repetition, simhash
from demandcast.session import new_run_dir, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    verdict = "_quality"
    return repetition.with_quality(docs, out=verdict).filter(f"{verdict}.kept").drop(verdict)


def drop_site_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out of the texts that a large share of their source's documents show."""
    return line_frequency.drop_boilerplate(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates; rows without an id stay."""
    groups = simhash.near_duplicates(docs)
    others = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark passages; rows without an id stay."""
    found = phrase_index.contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.filter("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 4096 ids, a row for each piece of a document, with its ids."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_site_lines),
    ("simhash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    root, docs = new_run_dir(spark, "corpus-pipeline"), read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
