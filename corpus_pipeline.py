"""From raw documents to token ids: four stages, each over all that the one
before kept. Each takes (spark, docs, folder of tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.llm.dedup import near_duplicates
from ctrkit.llm.mixing import mix
from ctrkit.llm.quality import judge
from ctrkit.llm.queries import encode_table
from ctrkit.session import scratch_path


def free_name(docs: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as keep it apart from the table's columns."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def row_key(docs: DataFrame) -> Column:
    """A 128-bit digest of all columns: the same for equal rows only, and never null,
    whatever the row's id is."""
    return F.md5(F.to_json(F.struct(*(F.col(f"`{name}`").alias(str(i)) for i, name in enumerate(docs.columns)))))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules. Equal rows have the same verdict."""
    key = free_name(docs, "_row")
    rows = docs.withColumn(key, row_key(docs))
    labels = (spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
              .join(rows.select("doc_id", F.col(key).alias("_id")), "doc_id").select("_id", "quality"))
    kept = judge(rows.select(F.col(key).alias("_id"), "text"), labels, id_col="_id").where("kept")
    return rows.join(kept.select(F.col("_id").alias(key)), key, "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id; rows
    without an id come last. Of equal rows one stays."""
    key = free_name(docs, "_row")
    rows = docs.withColumn(key, row_key(docs))
    groups = (near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"))
              .select(F.col("doc_id").alias("_id"), "component_id").distinct())
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_id"))
    kept = (rows.select(F.col(key).alias("_id"), "doc_id").join(groups, "_id")
            .groupBy("component_id").agg(first.alias("first")).select(F.col("first._id").alias(key)))
    return rows.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken. Equal rows
    are taken as often as the mix takes all of them together."""
    key, times, copy = (free_name(docs, name) for name in ("_row", "_times", "_copy"))
    rows = docs.withColumn(key, row_key(docs))
    taken = (mix(rows.select(F.col(key).alias("_id"), "text", "source"), id_col="_id").where("taken > 0")
             .groupBy(F.col("_id").alias(key)).agg(F.sum(F.col("taken") / F.col("size")).cast("int").alias(times)))
    return (rows.dropDuplicates([key]).join(taken, key)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).select(docs.columns))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the digest of the text that they decode to."""
    return encode_table(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn, each result written to the shared folder before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
