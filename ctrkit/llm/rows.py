"""Applying Python functions to a column of texts, in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 500


def _values(column: pa.Array) -> list:
    """The column's values; lists of numbers stay packed as NumPy arrays."""
    if not (pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type)):
        return column.to_pylist()
    numbers, starts = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
    return [numbers[a:b] if valid else None
            for a, b, valid in zip(starts, starts[1:], column.is_valid().to_pylist())]


def map_column(df: DataFrame, columns: str | list[str], make: Callable[[], Callable], schema: str) -> DataFrame:
    """The frame without ``columns``, with the function's results in their place.

    ``make`` builds the function inside the worker. The function takes a list of
    values for each column (lists of integers as NumPy arrays) and returns one tuple per row; ``schema`` names the
    tuples' members.
    """
    columns = [columns] if isinstance(columns, str) else columns
    kept = [field for field in df.schema.fields if field.name not in columns]
    out = StructType(kept + StructType.fromDDL(schema).fields)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds = to_arrow_schema(out)
        function = make()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                values = [_values(column) for column in part.columns[len(kept):]]
                results = zip(*function(*values), strict=True)
                yield pa.RecordBatch.from_arrays(
                    part.columns[:len(kept)] + [pa.array(column, kind.type) for column, kind in
                                                zip(results, list(kinds)[len(kept):], strict=True)], out.names)

    return df.select(*(field.name for field in kept), *columns).mapInArrow(run, out)


def map_texts(docs: DataFrame, make: Callable[[], Callable], schema: str, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """One row per document: its id and the function's results for its text. Only
    these two columns are read, whatever others there are."""
    return map_column(docs.select(F.col(id_col), F.col(text_col).alias("_text")), "_text", make, schema)
