"""Codes of small made-up vectors, against plain k-means with every distance."""

import hashlib

import numpy as np
import pytest

from ctrkit.llm.vector_codes import CellLists, compress_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, _id int"


def plain_codes(rows, n_entries, rounds, n_parts=4):
    """(id, code, error, label_error, digest) by measuring every entry."""
    rows = sorted(rows)
    parts = np.array([[int(np.floor(1024 * float(np.float32(x)))) for x in vector] for _, vector, _ in rows]
                     ).reshape(len(rows), n_parts, -1)
    books = [parts[:n_entries, i].copy() for i in range(n_parts)]

    def assign(i):
        distances = ((parts[:, i, None, :] - books[i][None]) ** 2).sum(2)
        return distances.argmin(1), distances.min(1)

    for _ in range(rounds):
        for i in range(n_parts):
            entry, _ = assign(i)
            for k in set(entry.tolist()):
                books[i][k] = parts[entry == k, i].sum(0) // (entry == k).sum()
    entries, errors = zip(*map(assign, range(n_parts)))
    error = sum(errors)
    of_label = {label: sum(int(e) for e, row in zip(error, rows) if row[2] == label) for _, _, label in rows}
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    return [(row[0], "".join(f"{entry[i]:02x}" for entry in entries), int(error[i]), of_label[row[2]], digest)
            for i, row in enumerate(rows)]


@pytest.mark.parametrize("n_entries", [3, 256])
def test_codes_equal_plain_kmeans(spark, n_entries):
    draw = np.random.default_rng(1)
    rows = [(i, (draw.normal(size=8) * draw.choice([0.01, 0.1, 1])).tolist(), [None, 1, 2][i % 3]) for i in range(300)]
    rows += [(300 + i, rows[7][1], 1) for i in range(50)]  # a group of copies
    odd = [(-1, None, 1), (-2, [None] + [0.0] * 7, 1), (-3, [float("nan")] * 8, 1), (-4, [float("-inf")] * 8, 1),
           (900, [0.5] * 12, 1), (901, [], None), (902, [0.5] * 7, None), (903, [1e30] * 8, 2)]
    table = spark.createDataFrame([(*row, "mine", 5) for row in rows + odd], SCHEMA).repartition(5)
    found = compress_vectors(table, n_entries=n_entries)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_codes(rows, n_entries, 4)


def test_unusable_tables(spark):
    for rows in ([], [(1, None, None, "", 0)]):
        assert compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect() == []
    same = spark.createDataFrame([(None, [0.25] * 4, None, "", 0)] * 3, SCHEMA)
    assert [(r.vec_id, r.code, r.error) for r in compress_vectors(same).collect()] == [(None, "00000000", 0)] * 3


def test_lists_leave_entries_out_but_never_the_nearest():
    draw = np.random.default_rng(2)
    book, parts = draw.integers(-500, 500, (256, 3)), draw.integers(-600, 600, (5000, 3))
    cells = CellLists(book, remembered=300)
    entries, distances = cells.nearest(parts)
    every = ((parts[:, None, :] - book[None]) ** 2).sum(2)
    assert (entries == every.argmin(1)).all() and (distances == every.min(1)).all()
    assert np.mean(list(map(len, cells.of(parts)))) < 20
