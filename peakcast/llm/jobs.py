"""Runnable corpus jobs: each takes a session and the folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakcast.llm import (divergence, fill_middle, html_text, language_id, language_model, line_dedup, mixing, packing, quality,
                          simhash, sketches, token_counts, toxicity)
from peakcast.sources.tables import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_documents(spark, tables_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def repeated_lines_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of each document repeat an earlier line of the corpus."""
    return line_dedup.line_report(_documents(spark, tables_dir))


def held_out(buckets: int, bucket: int) -> Column:
    """Whether crc32 of the doc_id as text leaves ``bucket``; such rows are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % buckets == bucket, F.lit(False))


def toxicity_weights(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None):
    """Word weights learned from the labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(5, 0))
    return toxicity.train(_documents(spark, tables_dir) if docs is None else docs, labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being toxic, learned from other documents' labels, and its worst sentence."""
    weights = toxicity_weights(spark, tables_dir)
    scores = toxicity.score_documents(_documents(spark, tables_dir), weights)
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "worst_sentence", "sentence_score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    mix = mixing.mix_sources(_documents(spark, tables_dir))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_ranks() -> str:
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), encoding="ascii") as ranks:
        return ranks.read()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's pieces and their places in sequences of 1024 tokens."""
    return packing.pack_documents(_documents(spark, tables_dir), byte_ranks())


def token_totals(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Each document's exact token count and whether it exceeds ``limit``."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as model:
        counted = token_counts.count_tokens(_documents(spark, tables_dir), model.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality measures and whether the rules keep it."""
    return quality.apply_rules(_documents(spark, tables_dir))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's sketch, compared with an edited text's and its neighbour's."""
    return sketches.fingerprints(_documents(spark, tables_dir))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return html_text.extract(pages, html_text.learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log probability under a model of the documents not held out."""
    found = language_model.score_documents(_documents(spark, tables_dir), held_out(7, 2))
    return found.withColumn("held_out", held_out(7, 2))


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut and reordered to teach filling gaps, and whether it can be put together again."""
    made = fill_middle.fill_in_middle(_documents(spark, tables_dir))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sources of a language differ most in their words, and which words set each apart."""
    return divergence.source_divergence(_documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, by profiles of the documents that are not held out."""
    docs = _documents(spark, tables_dir)
    profiles = language_id.learn_profiles(docs.where(~held_out(3, 1)))
    return language_id.identify(docs, profiles).withColumn("held_out", held_out(3, 1))
