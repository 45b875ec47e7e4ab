"""Token ids of a corpus in compact files, written and read in parallel.

A folder holds ``blocks`` and ``frequencies``, both Parquet, so any store that
Spark writes to will do and a lost task leaves nothing half written. A block is
a run of whole documents in order of their ids: its shard and place there, the
documents' ids and lengths, and their token ids under the range coder. All
blocks share the frequency table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrkit.llm.range_coder import FrequencyTable, decode_block, encode_block
from ctrkit.llm.rows import ROWS_AT_ONCE, map_column
from ctrkit.llm.units import tokenizer_cache
from ctrkit.session import scratch_path

BLOCK_TOKENS = 1 << 18  # a block ends with the document that reaches this
_PLAIN = "shard int, first bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary"


def _tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Blocks of plain ids, in order of document ids."""
    def run(batches):
        cache, shard, first = tokenizer_cache(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)
        doc_ids, parts = [], []

        def block():
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "first": first, "doc_ids": doc_ids, "lengths": [len(part) + 1 for part in parts],
                "ids": np.concatenate([x for part in parts for x in (part, end)]).astype("<u4").tobytes()}],
                pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                           ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())]))

        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                for doc_id, ids in zip(part.column(0).to_pylist(), cache.ids_of(part.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    parts.append(ids)
                    size += len(ids) + 1
                    if size >= BLOCK_TOKENS:
                        yield block()
                        first, size, doc_ids, parts = first + size, 0, [], []
        if doc_ids:
            yield block()

    return (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(run, _PLAIN))


def _counts(blocks: DataFrame) -> DataFrame:
    """How often each id occurs; each task adds up its own blocks first."""
    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                found[:len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    return blocks.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def _table(frequencies: DataFrame) -> FrequencyTable:
    """The shared table; at most one row for each id of the vocabulary."""
    rows = frequencies.collect()
    counts = np.zeros(max((row.id for row in rows), default=0) + 1, np.int64)
    for row in rows:
        counts[row.id] = row.n
    return FrequencyTable(counts)


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes all documents' ids, each followed by ``end_id``, to a new folder.

    Null texts count as empty and have the end id alone. Documents with equal or
    null ids keep a place each. An empty table gives files without blocks.
    """
    spark = docs.sparkSession
    plain_path = scratch_path(spark, "token-ids")
    _tokenized(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")),
               tokenizer_path, end_id).write.parquet(plain_path)
    plain = spark.read.schema(_PLAIN).parquet(plain_path)
    _counts(plain).coalesce(1).write.parquet(f"{path}/frequencies")
    table = _table(spark.read.parquet(f"{path}/frequencies"))

    def make():
        return lambda blocks: [(encode_block(np.frombuffer(ids, "<u4"), table),) for ids in blocks]

    map_column(plain, "ids", make, "payload binary").write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it)
    and ``ids``, packed as little-endian unsigned 32-bit integers."""
    table = _table(spark.read.parquet(f"{path}/frequencies"))
    blocks = spark.read.parquet(f"{path}/blocks")
    n = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, x: total + x)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (blocks.groupBy("shard").agg(F.sum(n).alias("n"))  # one row for each written shard
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")))

    def make():
        def run(payloads, lengths):
            out = []
            for payload, sizes in zip(payloads, lengths):
                ids, stops = decode_block(payload, table).astype("<u4"), np.cumsum(sizes)
                out.append(([int(stop - size) for stop, size in zip(stops, sizes)],
                            [ids[stop - size:stop].tobytes() for stop, size in zip(stops, sizes)]))
            return out
        return run

    decoded = map_column(blocks, ["payload", "lengths"], make, "places array<bigint>, ids array<binary>")
    return (decoded.join(F.broadcast(shards), "shard")
            .select("first", "shard_start", F.inline(F.arrays_zip("doc_ids", "places", "ids")))
            .select(F.col("doc_ids").alias("doc_id"), (F.col("shard_start") + F.col("first") + F.col("places"))
                    .alias("start"), "ids"))
