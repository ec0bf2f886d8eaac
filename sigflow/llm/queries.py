"""Each operator over its whole table: `(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigflow.llm import (decontamination, fill_in_middle, html_text, instruction_packing, language, lexical_search,
                         near_duplicates, packing, quality, token_counts, urls, warc)
from sigflow.llm.common import saved, work_folder
from sigflow.sources.tables import read_table

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that the documents hold in full and at any context length."""
    return token_counts.context_curve(saved(token_counts.length_histogram(read_table(spark, tables_dir, "documents")), "lengths"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from two thirds of the labelled ones; the rest are held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality.judge_quality(quality.text_statistics(read_table(spark, tables_dir, "documents")))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and by which rule."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), spark.createDataFrame(URL_RULES, urls.RULE_SCHEMA))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    folder = f"{work_folder(spark)}/warc-{uuid.uuid4().hex}"
    archives = warc.write_archives(warc.with_revisits(read_table(spark, tables_dir, "pages")), folder)
    return warc.read_archives(archives).select(
        "page_id", "payload_bytes", F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: nine tenths of three-word shingles in common."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


# The ranking of `ranked_documents`, straight from the tables.
RANKED_DOCUMENTS_SQL = r"""
WITH lower_case AS (
  SELECT 'documents' AS source, doc_id AS id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
  UNION ALL
  SELECT 'benchmark', item_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FROM benchmark
), terms AS (
  SELECT source, id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM lower_case
), found AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE source = 'documents' GROUP BY ALL),
lengths AS (SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n FROM found GROUP BY doc_id),
corpus AS (SELECT count(*) AS documents, CAST(sum(n) AS BIGINT) AS all_terms FROM lengths),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1))) AS BIGINT) AS weight
  FROM found, corpus GROUP BY term, documents
), scores AS (
  SELECT item_id, doc_id,
         CAST(sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * documents) // all_terms)))) AS BIGINT) AS score
  FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE source = 'benchmark')
  JOIN found USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each item of the benchmark best."""
    return lexical_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with checksums of the example and of the text rebuilt from it."""
    examples = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    restored = examples.withColumn("restored", fill_in_middle.original_text("output", "form"))
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2("restored", 256).alias("restored_sha256"))


def packed_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of up to 2048 tokens and 64 documents."""
    return instruction_packing.pack_examples(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
