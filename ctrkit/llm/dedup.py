"""Near-duplicate documents by min-max hashing.

Documents with equal shingle sets form a class, and only one of each class goes
on. Its min-max signature is cut into bands; documents that share a band may be
alike. Within a band, every document is first compared with the smallest one, on
the full sets. That joins most groups of copies. Where a band still holds several
groups, its documents are compared across groups: first by sketches, in blocks,
then on the full sets. Pairs inside one group need no test, since they could join
nothing, so large groups of copies cost no more than their size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ctrkit.llm.components import components
from ctrkit.llm.rows import map_column, map_texts
from ctrkit.llm.shingles import BINS, band_keys, likely_pairs, shingle_set, similar, sketch
from ctrkit.session import materialize

PERCENT = 75
MARGIN = 0.075  # four deviations of a sketch's estimate
BLOCK = 1000  # documents of a band compared at once


def _signatures(docs: DataFrame) -> DataFrame:
    def make():
        def row(text):
            shingles = shingle_set(text)
            if not len(shingles):
                return 0, None, None
            return len(shingles), xxhash.xxh128_digest(shingles.tobytes()), band_keys(shingles).tolist()
        return lambda texts: list(map(row, texts))

    return map_texts(docs, make, "n_shingles bigint, set_key binary, bands array<bigint>")


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Shingles and sketches of the wanted documents (doc_id)."""
    def make():
        def row(text):
            shingles = shingle_set(text)
            return shingles.tobytes(), sketch(shingles).tobytes()
        return lambda texts: list(map(row, texts))

    return materialize(map_texts(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), make,
                                 "shingles binary, sketch binary"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def make():
        def run(left, right):
            return [(similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent),)
                    for x, y in zip(left, right)]
        return run

    side = lambda key, name: sets.select(F.col("doc_id").alias(key), F.col("shingles").alias(name))
    both = pairs.join(side("b", "_right"), "b").join(side("a", "_left"), "a").select("a", "b", "_left", "_right")
    return materialize(map_column(both, ["_left", "_right"], make, "alike boolean")
                       .where("alike").select("a", "b"))


def _across_groups(members: DataFrame, groups: DataFrame, sets: DataFrame, bands: DataFrame,
                   percent: int) -> DataFrame:
    """Pairs of documents that share a band, belong to different groups and are
    alike by their sketches. A pair that shares several bands comes from the first."""
    grouped = members.join(groups, members.doc_id == groups.node, "left") \
        .select("band", "doc_id", F.coalesce("label", "doc_id").alias("label"))
    mixed = grouped.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")) \
        .where("low < high").drop("low", "high")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.col("_other")
    placed = (grouped.join(mixed, "band").withColumn("_block", block)
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("band", F.least("_block", other).alias("low"), F.greatest("_block", other).alias("high"),
                      "_block", "doc_id", "label")
              .join(sets.select("doc_id", "sketch"), "doc_id").join(bands, "doc_id")
              .select("band", "low", "high", "_block", "doc_id", "label", "sketch", "bands"))
    least = percent / 100 - MARGIN

    def pairs(key, rows):
        band, low, high = key
        blocks = np.array([row[0] for row in rows])
        ids, labels = (np.array([row[i] for row in rows]) for i in (1, 2))
        sketches = np.frombuffer(b"".join(row[3] for row in rows), np.uint8).reshape(-1, BINS)
        keys = np.array([row[4] for row in rows])
        left, right = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
        if not len(left) or not len(right):
            return []
        x, y = likely_pairs(sketches[left], sketches[right], least)
        x, y = left[x], right[y]
        apart = (labels[x] != labels[y]) & ((ids[x] < ids[y]) | (low != high))
        x, y = x[apart], y[apart]
        shared = keys[x] == keys[y]
        first = keys[x, shared.argmax(1)] == band
        return [(min(a, b), max(a, b)) for a, b in zip(ids[x[first]].tolist(), ids[y[first]].tolist())]

    kind = sets.schema["doc_id"].dataType
    arrow = to_arrow_type(kind)

    def batch_of(found):
        return pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], arrow) for i in (0, 1)], ["a", "b"])

    def run(batches):
        key, group = None, []
        for batch in batches:
            out = []
            for *at, a, b, c, d, e in zip(*(column.to_pylist() for column in batch.columns)):
                if at != key:
                    out += pairs(key, group) if group else []
                    key, group = at, []
                group.append((a, b, c, d, e))
            yield batch_of(out)
        yield batch_of(pairs(key, group) if group else [])

    return (placed.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
            .mapInArrow(run, f"a {kind.simpleString()}, b {kind.simpleString()}"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id it is linked with, directly or through others) and ``kept``.

    Two documents are linked if 100 * shared shingles >= ``percent`` * all shingles of
    both. Texts without words, or null, are linked with nothing. Rows with a null id
    are kept and never linked; repeated ids count as one document for links. Ids are
    whole numbers or strings.
    """
    text_ids = docs.schema["doc_id"].dataType.simpleString() == "string"
    docs = docs.select(F.col("doc_id").cast("string" if text_ids else "bigint").alias("doc_id"), "text")
    signed = materialize(_signatures(docs))
    classes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
               .agg(F.min("doc_id").alias("class_id"), F.first("bands").alias("bands")))
    classes = materialize(classes)
    one_each = classes.select(F.col("class_id").alias("doc_id"), "bands")
    banded = one_each.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = materialize(banded.join(shared.drop("n"), "band"))
    sets = _full_sets(docs, members.select("doc_id").distinct())

    to_hub = members.where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _confirmed(to_hub, sets, percent)
    rest = _across_groups(members, components(links), sets, one_each, percent)
    links = links.union(_confirmed(rest.join(to_hub, ["a", "b"], "left_anti"), sets, percent))

    groups = components(links)
    class_groups = classes.join(groups, F.col("class_id") == F.col("node"), "left") \
        .select(F.col("set_key").alias("_key"), F.coalesce("label", "class_id").alias("_group"))
    return (signed.join(class_groups, F.col("set_key") == F.col("_key"), "left")
            .select("doc_id", "n_shingles", F.coalesce("_group", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
