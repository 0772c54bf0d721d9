"""Turns a folder of raw documents into training tokens, stage by stage.

``run(spark, tables_dir)`` reads ``documents`` and applies STAGES in order.  Each stage is a function of the session,
the documents that its predecessor kept and the folder of input tables; all but the last return the columns of
``documents``.  Every stage's result is written to the cluster's shared work folder and read back, so a lost executor
never sets the run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkelt.llm import bpe, decontamination, line_templates, quality, simhash
from sparkelt.llm.common import stored
from sparkelt.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.good_documents(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes recurring boilerplate lines out of the texts."""
    return line_templates.without_boilerplate(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.group_representatives(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain benchmark items."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turns each text into token ids, and those back into text for inspection."""
    return bpe.with_tokens(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of every document that passes all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
