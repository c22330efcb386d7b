"""From raw documents to token ids: drop toxic text, keep what reads like good
text, drop near-duplicates, mix sources to target weights, encode.

Each stage works on everything that the one before it kept.  Between stages
the documents are written as Parquet and read again, so a failed stage starts
from the last written table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.llm import mixing, quality, sentencepiece, simhash, toxicity
from churnlab.llm.tables import read_table
from churnlab.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels table doesn't call toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn in proportion to how much they read like those labelled good."""
    return quality.resample(docs, quality.good_documents(read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints lie within three bits."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for: not at all, once or twice."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return sentencepiece.tokenized(docs, sentencepiece.default_model_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
