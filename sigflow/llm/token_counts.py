"""How many tokens a corpus holds, in full and cut at any context length."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigflow.llm.tokens import encoder, read_ranks

# Lengths are summed in blocks of this many neighbours, then over the blocks.
_BLOCK = 4096


def length_histogram(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """`n_tokens, documents`: how many texts encode to each length.  A null text has no tokens."""
    ranks = read_ranks(tokenizer_dir)

    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        encode = encoder(ranks).encode
        return pd.Series([len(encode(t)) // 4 for t in texts], dtype="int64")

    return docs.select(n_tokens("text").alias("n_tokens")).groupBy("n_tokens").agg(
        F.count(F.lit(1)).alias("documents"))


def context_curve(histogram: DataFrame) -> DataFrame:
    """What each context length holds of the corpus, from sums over the histogram's longer lengths.

    One row for each length that occurs: `documents` of this length,
    `longer_documents`, `total_tokens` of the corpus, `truncated_tokens` left
    when every document is cut to this length, and `quantile`, the share of
    documents that fit whole.  Between two rows `truncated_tokens` grows by
    `longer_documents` a token, so the rows answer for every limit.  An empty
    corpus gives no rows.
    """
    sums = [F.sum("documents").alias("d"), F.sum(F.col("documents") * F.col("n_tokens")).alias("t")]
    block = F.floor(F.col("n_tokens") / _BLOCK).alias("block")
    # A row for every 4096 lengths: as many as the longest document asks for, whatever the corpus holds.
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = histogram.groupBy(block).agg(*sums).select(
        "block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_d"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_t"),
        F.sum("d").over(every).alias("total_documents"), F.sum("t").over(every).alias("total_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    rows = histogram.select("*", block).join(blocks, "block").select(
        "n_tokens", "documents", "total_documents", "total_tokens",
        (F.col("later_d") + F.coalesce(F.sum("documents").over(longer), F.lit(0))).alias("longer_documents"),
        (F.col("later_t") + F.coalesce(F.sum(F.col("documents") * F.col("n_tokens")).over(longer), F.lit(0)))
        .alias("longer_tokens"))
    return rows.select(
        "n_tokens", "documents", "longer_documents", "total_tokens",
        (F.col("total_tokens") - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer_documents"))
        .alias("truncated_tokens"),
        (1 - F.col("longer_documents") / F.col("total_documents")).alias("quantile"))


def at_limits(curve: DataFrame, limits: DataFrame) -> DataFrame:
    """`context_length, truncated_tokens, truncated_documents` for each `context_length` asked for.

    A limit below the shortest document cuts all of them.
    """
    first = curve.agg(F.min("n_tokens").alias("least"), (F.max("longer_documents") + F.max(
        F.struct("longer_documents", "documents")).getField("documents")).alias("all"))
    below = limits.join(curve, F.col("n_tokens") <= F.col("context_length"), "left").groupBy("context_length").agg(
        F.max(F.struct("n_tokens", "truncated_tokens", "longer_documents")).alias("row"))
    more = F.col("context_length") - F.col("row.n_tokens")
    return below.join(F.broadcast(first)).select(
        "context_length",
        F.coalesce(F.col("row.truncated_tokens") + more * F.col("row.longer_documents"),
                   F.col("context_length") * F.col("all")).alias("truncated_tokens"),
        F.coalesce("row.longer_documents", "all").alias("truncated_documents"))
