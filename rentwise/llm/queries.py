"""The corpus operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm import (decontamination, html_text, language, language_model, licenses, lines, mixing, quality,
                          set_similarity, sharding, simhash)
from rentwise.llm.common import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbol and repetition counts of every document, and whether it is kept."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """All documents in shards whose row counts differ by at most one (the law ``rows``)."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(docs, n_shards, [F.col("doc_id"), F.col("text_crc32")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from each document, repeats counted, and where it first does."""
    sized = mixing.sized(read_table(spark, data_dir, "documents"))
    targets, pieces = mixing.mix(sized)
    taken = pieces.groupBy(F.col("doc_id").alias("t_doc"), F.col("source").alias("t_source")).agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    targets = targets.withColumnRenamed("source", "s_source")
    return (
        sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
        .join(targets, F.col("source").eqNullSafe(F.col("s_source")))
        .join(taken, F.col("doc_id").eqNullSafe(F.col("t_doc")) & F.col("source").eqNullSafe(F.col("t_source")), "left")
        .select("doc_id", "source", "size", "source_size", "target",
                F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot")
    )


def common_line_removal(spark: SparkSession, data_dir: str, n_batches: int = 4) -> DataFrame:
    """All documents without their common lines: line counts and a digest of the kept text.

    The files of the table are added in ``n_batches`` batches, as daily deliveries would be.
    """
    files = sorted(read_table(spark, data_dir, "documents").inputFiles())
    batches = [spark.read.parquet(*part) for i in range(n_batches) if (part := files[i::n_batches])]
    return lines.drop_common_lines(batches).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share four fifths of their four-word shingles with others, in groups."""
    return set_similarity.similar_documents(read_table(spark, data_dir, "documents"), shingle_words=4)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model trained on nine tenths of them.

    The checksum of the doc_id decides which tenth is held out.
    """
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    docs = read_table(spark, data_dir, "documents")
    return language_model.score_texts(docs.select("doc_id", "text", (checksum % 10 == 0).alias("held_out")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses every document names or quotes, and where."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).drop("spans")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain a benchmark item, and which one."""
    return decontamination.contaminated(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    docs = read_table(spark, data_dir, "documents")
    return language.identify(docs.select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"),
    )).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    texts = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
