"""The corpus pipeline: from raw documents to packed training sequences.

``run`` writes every stage's result as Parquet under the output root and reads
it again, so a lost executor costs one stage at most.

All stages but the last keep the columns of ``documents``, whatever they are called.
Documents with null or empty texts pass through: they are never toxic, have no
lines and add no words, though near-duplicate removal keeps one of them, as of any
group of equal texts.  Rows that share a doc_id are judged as one document when
lines and copies are counted, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakcast.llm import jobs, line_dedup, mixing, packing, simhash, toxicity
from peakcast.session import output_path, run_tag
from peakcast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the sentence model, trained on the labelled ones, finds clean."""
    return toxicity.drop_toxic(docs, jobs.toxicity_weights(spark, tables_dir, docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that an earlier line repeats."""
    cut = line_dedup.drop_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources holds them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return packing.pack_documents(docs, jobs.byte_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs, folder = read_table(spark, tables_dir, "documents"), output_path(spark, f"corpus/{run_tag()}")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
