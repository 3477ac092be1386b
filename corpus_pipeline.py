"""From raw documents to the shards of a training corpus.

``STAGES`` lists the steps in order. Each takes the session, the documents that the previous
step left (``doc_id``, ``text``, ``lang``, ``source`` and any other columns) and the data
folder, and returns a DataFrame. Every row is a document of its own, also if its doc_id is
missing or repeated: the first step gives it a key, which the last one drops. Null and empty
texts leave in the first step, as they have no language; an empty table passes through all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm import decontamination, language, mixing, sharding, simhash
from rentwise.llm.common import ROW_KEY, read_table, with_row_keys, without, written

SHARDS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    docs = with_row_keys(docs)
    judged = language.identify(docs.select(
        F.col(ROW_KEY).alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host")))
    return without(docs, judged.filter(~F.col("kept")).select("id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest doc_id."""
    docs = with_row_keys(docs)
    # Ordered by doc_id, missing ones last; the key tells rows with the same doc_id apart.
    row = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.col(ROW_KEY).alias("key"))
    groups = simhash.near_duplicate_groups(docs.select(row.alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    return without(docs, groups.filter("doc_id.key <> component_id.key").select("doc_id.key"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    docs = with_row_keys(docs)
    leaks = decontamination.contaminated(
        docs.select(F.col(ROW_KEY).alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return without(docs, leaks.select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources reach their target weights."""
    return mixing.mixed_documents(with_row_keys(docs), key=ROW_KEY)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the ``shard`` of every document and its ``slot`` there."""
    return sharding.assign_shards(docs.drop(ROW_KEY), SHARDS, [F.col("doc_id"), F.xxhash64("text")])


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, writing the result of each as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
