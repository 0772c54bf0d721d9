"""An exact histogram of document lengths in tokens, and what every context limit would keep of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkelt.llm.bpe import encoded_length, shared_codec
from sparkelt.llm.common import documents, prepared, stored

# Lengths are summed in blocks of this many, so that no task has to walk the whole histogram.
BLOCK = 4096


def suffix_sums(histogram: DataFrame) -> DataFrame:
    """Adds to (length, documents) the documents and tokens of all rows at least as long, and of all rows.

    Sums run within blocks of neighbouring lengths; a second, far shorter pass adds the totals of the later blocks.
    """
    blocks = histogram.withColumns({"block": F.floor(F.col("length") / BLOCK),
                                    "tokens": F.col("documents") * F.col("length")})
    totals = blocks.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    longest_first = Window.orderBy(F.desc("block"))
    later, everything = longest_first.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    totals = totals.select("block", F.sum("d").over(later).alias("later_documents"),
                           F.sum("t").over(later).alias("later_tokens"),
                           F.sum("d").over(everything).alias("all_documents"),
                           F.sum("t").over(everything).alias("all_tokens"))
    within = Window.partitionBy("block").orderBy(F.desc("length"))
    return blocks.join(totals, "block").select(
        "length", "documents", "all_documents", "all_tokens",
        (F.sum("documents").over(within) + F.coalesce("later_documents", F.lit(0))).alias("documents_from"),
        (F.sum("tokens").over(within) + F.coalesce("later_tokens", F.lit(0))).alias("tokens_from"))


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row for each length in tokens that a document of ``docs`` (text; other columns are ignored) has.

    length: the tokens of a document; documents: how many have that length.  Read as a context limit, the row also
    answers: documents_from and tokens_from, the documents at least that long and their tokens; tokens_kept, the
    tokens left when every document is cut at ``length``; share_within, the share of documents that fit, so the
    smallest length with a share of q or more is the q-quantile.  Null and empty texts have length 0; repeated rows
    count each time; an empty table gives no rows.
    """
    codec = shared_codec(docs.sparkSession, tokenizer)
    lengths = prepared(docs).select(encoded_length(F.col("text"), codec).alias("length"))
    histogram = stored(lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents")), "length-histogram")
    return suffix_sums(histogram).select(
        "length", "documents", "documents_from", "tokens_from",
        (F.col("all_tokens") - F.col("tokens_from") + F.col("documents_from") * F.col("length")).alias("tokens_kept"),
        ((F.col("all_documents") - F.col("documents_from") + F.col("documents")) / F.col("all_documents"))
        .alias("share_within"))


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length histogram of all documents, with totals for every context limit."""
    return length_histogram(documents(spark, tables_dir))
