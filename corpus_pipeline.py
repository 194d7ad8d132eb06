"""Prepare a corpus of documents for training, stage by stage.

Each stage takes the documents that the one before kept. Its result is written
as Parquet and read again, so that no stage recomputes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lcalens.llm.decontamination import contaminated_documents
from lcalens.llm.jaccard_join import similar_documents
from lcalens.llm.mixing import mix_sources
from lcalens.llm.repetition import judge_repetition
from lcalens.llm.sharding import shard_by_size
from lcalens.llm.tables import written
from lcalens.runtime import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and don't mostly repeat themselves."""
    return judge_repetition(docs.select(*COLUMNS)).filter("kept").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares most runs of five words.

    Documents without an id stay; rows that repeat an id and text count as one document.
    """
    # An id may stand for several texts, of which only some have near copies.
    keyed = docs.select(*COLUMNS, F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")).alias("key"))
    groups = similar_documents(keyed, id_col="key").filter("key is not null").select("key", "component_id").distinct()
    members = groups.join(keyed.select("key", "doc_id").distinct(), "key")
    # Joined by key, so that the members of a large group are spread over all tasks.
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "key"))["key"].alias("key"))
    dropped = members.join(first.select("key"), "key", "left_anti").select("key")
    return keyed.join(dropped, "key", "left_anti").select(*COLUMNS).dropDuplicates(["doc_id", "text"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item. Answers of fewer than four words, such as "yes", are no evidence."""
    # A struct is never null itself, so documents without an id are matched too.
    keyed = docs.select(*COLUMNS, F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    found = contaminated_documents(keyed, spark.read.parquet(table_path(sf_dir, "benchmark")), id_col="key", shortest=4)
    return keyed.join(found.select("key").distinct(), "key", "left_anti").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    mixed = mix_sources(docs.select(*COLUMNS)).filter("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with one of 16 shards of nearly equal bytes, and their place in it."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    return shard_by_size(docs.select(*COLUMNS), size, F.xxhash64("doc_id", "text"), ties=["doc_id"])


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder of corpus tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
