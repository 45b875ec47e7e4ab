"""Compact codes for vectors: product quantization in whole numbers.

A vector is cut into equal parts, and each part is coded by the nearest entry
of a codebook that a few rounds of k-means fit to all rows. To find the nearest
entry, a part's cell in a grid is looked up first. A cell's list holds the
entries that can be nearest somewhere in its box: those whose least distance to
the box is within the smallest of all entries' greatest distances. Lists are
remembered by cell, and only the entries on a part's list are measured.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.operators.joins import checked_broadcast
from ctrkit.session import materialize

SCALE = 1024  # whole units of a component of 1
LARGEST = 1 << 20  # components from here on would overflow squared distances
CELL_WIDTH = 32  # in whole units
REMEMBERED_CELLS = 20_000
ROWS_AT_ONCE = 1000


class CellLists:
    """The codebook entries worth measuring, by grid cell."""

    def __init__(self, codebook: np.ndarray, width: int = CELL_WIDTH, remembered: int = REMEMBERED_CELLS):
        self.codebook, self.width, self.remembered = codebook, width, remembered
        self.lists: dict[bytes, np.ndarray] = {}

    def _make(self, cells: np.ndarray) -> list[np.ndarray]:
        least = np.zeros((len(cells), len(self.codebook)), np.int64)
        greatest = np.zeros_like(least)
        for column, entry in zip(cells.T, self.codebook.T):
            found, which = np.unique(column, return_inverse=True)  # few sides are shared by many cells
            to_low = entry[None, :] - found[:, None] * self.width
            to_high = to_low - self.width + 1
            outside = np.where(to_low < 0, to_low, np.maximum(to_high, 0))
            least += (outside * outside)[which]
            greatest += np.maximum(to_low * to_low, to_high * to_high)[which]
        return [np.flatnonzero(row) for row in least <= greatest.min(1)[:, None]]

    def of(self, parts: np.ndarray) -> list[np.ndarray]:
        """Each part's list, in ascending order of entries."""
        cells = parts // self.width
        keys = [cell.tobytes() for cell in cells]
        new = {key: i for i, key in enumerate(keys) if key not in self.lists}
        made = dict(zip(new, self._make(cells[list(new.values())]))) if new else {}
        found = [made[key] if key in made else self.lists[key] for key in keys]
        if len(self.lists) + len(made) > self.remembered:
            self.lists = {}
        self.lists |= made
        return found

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, the first of equally near ones, and its squared distance."""
        lists = self.of(parts)
        sizes = np.array(list(map(len, lists)))
        entries, rows = np.concatenate(lists), np.repeat(np.arange(len(parts)), sizes)
        away = self.codebook[entries] - parts[rows]
        distances = np.einsum("ij,ij->i", away, away)
        starts = np.cumsum(sizes) - sizes
        best = np.minimum.reduceat(distances, starts)
        hits = np.flatnonzero(distances == best[rows])
        return entries[hits[np.unique(rows[hits], return_index=True)[1]]], best


def _parts(column: pa.Array, n_parts: int) -> np.ndarray:
    """Rows x parts x components of a column of equally long lists."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), n_parts, -1)


def _by_rows(batches, function):
    """The function's result for each small slice of the batches."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield function(batch.slice(at, ROWS_AT_ONCE))


def whole_vectors(table: DataFrame, vector_col: str, n_parts: int) -> DataFrame:
    """The table with its vectors as whole units (rounded down), without unusable rows."""
    vector = F.col(vector_col)
    usable = (F.size(vector) > 0) & (F.size(vector) % n_parts == 0) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST / SCALE))  # NaN is above every number
    return table.where(vector.isNotNull() & usable).withColumn(
        vector_col, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")))


def _smallest(vectors: DataFrame, n: int) -> list[list[int]]:
    """The vectors with the n smallest ids."""
    order = F.col("_id").asc_nulls_last(), F.col("_vector")
    return [row[0] for row in vectors.orderBy(*order).limit(n).select("_vector").collect()]


def fit_codebooks(vectors: DataFrame, start: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks (part x entry x component) after some rounds of k-means over all
    rows of one column of whole vectors. An entry without parts stays as it is."""
    books = start
    n_parts, n_entries, width = books.shape
    for _ in range(rounds):
        def sums(batches, books=books):
            cells = list(map(CellLists, books))
            total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)

            def add(batch):
                parts = _parts(batch.column(0), n_parts)
                for i in range(n_parts):
                    entries, _ = cells[i].nearest(parts[:, i])
                    np.add.at(total[i], entries, parts[:, i])
                    count[i] += np.bincount(entries, minlength=n_entries)

            for _ in _by_rows(batches, add):
                pass
            part, entry = np.nonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(count[part, entry]),
                 pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

        found = (vectors.mapInArrow(sums, "part bigint, entry bigint, n bigint, total array<bigint>")
                 .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(
                     *(F.sum(F.col("total")[i]) for i in range(width))).alias("total")))
        books = books.copy()
        for row in found.collect():  # one row at most for each entry
            books[row.part, row.entry] = np.array(row.total) // row.n
    return books


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", n_parts: int = 4, n_entries: int = 256, rounds: int = 4) -> DataFrame:
    """One row per usable vector: id, ``code`` (two hex digits for each part),
    ``error`` (squared distance to what the code stands for, in whole units),
    ``label_error`` (the sum over equal labels, nulls together) and
    ``codebooks_sha256``.

    Codebooks start as the vectors with the smallest ids (null ids last, ties by
    vector). Rows are left out if the vector is null or empty, holds a null, NaN,
    infinite or very large (1,024 or more) component, cannot be cut into equal
    parts, or has another length than the vector with the smallest id. Repeated
    rows count each. An empty table gives an empty result.
    """
    if not 0 < n_entries <= 256:
        raise ValueError("two hex digits number at most 256 entries")
    vectors = whole_vectors(table.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_vector"),
                                         F.col(label_col).alias("_label")), "_vector", n_parts)
    head = _smallest(vectors, 1) or [[0] * n_parts]
    vectors = vectors.where(F.size("_vector") == len(head[0]))
    start = np.array(_smallest(vectors, n_entries) or head, np.int64)
    books = fit_codebooks(vectors.select("_vector"), np.ascontiguousarray(
        start.reshape(len(start), n_parts, -1).transpose(1, 0, 2)), rounds)

    def encode(batches):
        cells = list(map(CellLists, books))

        def coded(batch):
            parts = _parts(batch.column(2), n_parts)
            entries, errors = zip(*(cells[i].nearest(parts[:, i]) for i in range(n_parts)))
            codes = [code.tobytes().hex() for code in np.stack(entries, 1).astype(np.uint8)]
            return pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(sum(errors))],
                ["_id", "_label", "code", "error"])

        return _by_rows(batches, coded)

    kinds = {field.name: field.dataType.simpleString() for field in vectors.schema.fields}
    rows = materialize(vectors.select("_id", "_label", "_vector").mapInArrow(
        encode, f"_id {kinds['_id']}, _label {kinds['_label']}, code string, error bigint"))
    labels = checked_broadcast(rows.groupBy(F.col("_label").alias("_of")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(labels, F.col("_label").eqNullSafe(F.col("_of"))).select(
        F.col("_id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
