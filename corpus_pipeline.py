"""Raw documents to packed training sequences, stage by stage.

Each stage takes `(spark, docs, tables_dir)`, works on all that the one before
it kept, and but for the last returns the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigflow.llm import decontamination, language, line_dedup, near_duplicates, packing
from sigflow.llm.common import saved, small_side
from sigflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents teach; other languages, noise and texts without a letter go."""
    judged = saved(language.identify(_packed(docs), language.learn_profiles(docs)).drop("doc_id", "text"), "judged-languages")
    limits = language.score_limits(judged.select("doc.lang", "lang_pred", "score"))
    least = F.coalesce(*(F.when(F.col("lang_pred") == lang, limit) for lang, limit in limits.items()), F.lit(0.0))
    return judged.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= least)).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those with nothing left go."""
    cut = line_dedup.drop_repeated_lines(_packed(docs))
    left = cut.where((F.col("dropped_lines") == 0) | F.col("text").rlike(r"(?U)\S"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*(changed.get(name, F.col("doc").getField(name)).alias(name) for name in docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id; repeated rows count once.

    A document without a doc_id stays only where no other of its group has one.
    """
    groups = near_duplicates.near_duplicate_groups(docs.select(_key().alias("doc_id"), "text"))
    others = saved(groups.where("doc_id != component_id").select(F.col("doc_id").alias("doc_key"), F.col("component_id").alias("group")).distinct(),
                   "near-duplicates")
    members = saved(others.union(others.select("group", "group").distinct()), "group-members")
    named = docs.select(_key().alias("doc_key"), "doc_id").join(small_side(members, 16), "doc_key")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")
    kept = named.groupBy("group").agg(F.min(place).getField("doc_key").alias("doc_key"))
    dropped = saved(members.join(kept, ["group", "doc_key"], "leftanti").select("doc_key"), "dropped-documents")
    return _without(docs, dropped).dropDuplicates(["doc_id", "doc_key"]).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    found = decontamination.find_leaks(docs.select(_key().alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    leaks = saved(found.select(F.col("doc_id").alias("doc_key")).distinct(), "leaks")
    return _without(docs, leaks).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document and their places in sequences of 2048."""
    return packing.pack_documents(docs)


def _key() -> Column:
    """Tells documents apart whose doc_id is null or repeated."""
    return F.xxhash64("doc_id", "text")


def _packed(docs: DataFrame) -> DataFrame:
    """`doc_id, text`, and the whole row as `doc`, so that no column of a document meets one that a stage adds."""
    return docs.select("doc_id", "text", F.struct("*").alias("doc"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Packed documents, with their `doc_key`, but for those with a key in `dropped`."""
    return _packed(docs).withColumn("doc_key", _key()).join(small_side(dropped, 16), "doc_key", "leftanti")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each stage's rows are written before the next one reads them."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
