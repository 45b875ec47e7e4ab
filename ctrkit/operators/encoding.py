"""Mean-target encoding: replace the age, gender and geo buckets of a row by
the click rates of its groups in the lookup tables.

Lookups are equality joins: a row whose key is null or missing from a table
is dropped (a pair lookup can fail even when each part was seen alone). The
tables are small rollups of a materialised cube whose row count was checked,
so all four joins are broadcast hash joins in one stage, with no shuffle of
the encoded rows. Past the size bound they fall back to shuffle joins.

Note: a training row's own click is part of its rates (the tables are built
from the same rows); holdout metrics on such features are optimistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.operators.joins import MAX_BROADCAST_ROWS
from ctrkit.operators.rates import CTR_TABLES, lookup_tables
from ctrkit.session import materialize

FEATURES = ["age_ctr", "gender_ctr", "geo_ctr", "age_gender_ctr"]
# Lookup order; it also names the first failing lookup of a dropped row.
LOOKUP_ORDER = ["age", "gender", "geo", "age_gender"]


class RateLookups:
    """The four lookup tables of one cube, with a checked broadcast decision.

    The cube is checkpointed once; every table rolled up from it has at most
    as many rows as the cube, so one count bounds all four.
    """

    def __init__(self, cube: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, saved: bool = False):
        self.cube = cube if saved else materialize(cube)
        self.broadcast = self.cube.limit(max_rows + 1).count() <= max_rows
        self.tables = lookup_tables(self.cube)

    def table(self, name: str) -> DataFrame:
        t = self.tables[name]
        return F.broadcast(t) if self.broadcast else t


def tables_from_long(long_tables: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> dict[str, DataFrame]:
    """Lookup tables from a long table (``ctr_table, age, gender, geo, ctr``),
    such as a published snapshot. Rows whose key is null match nothing.
    Broadcast only after a checked row count."""
    saved = materialize(long_tables)
    small = saved.limit(max_rows + 1).count() <= max_rows
    out = {}
    for name, keys in CTR_TABLES.items():
        t = saved.where(F.col("ctr_table") == name)
        for k in keys:
            t = t.where(F.col(k).isNotNull())
        t = t.select(*keys, F.col("ctr").alias(f"{name}_ctr")).dropDuplicates(keys)
        out[name] = F.broadcast(t) if small else t
    return out


def attach_rates(rows: DataFrame, tables, how: str = "inner") -> DataFrame:
    """Join the four lookups onto ``rows``, dropping rows with a failed lookup; with
    ``how="left"`` they stay, and its rate is null.

    ``tables`` is a ``RateLookups`` or a dict of the four tables.
    """
    get = tables.table if isinstance(tables, RateLookups) else tables.__getitem__
    out = rows
    for name in LOOKUP_ORDER:
        out = out.join(get(name), CTR_TABLES[name], how)
    return out


def first_failed_lookup(rows: DataFrame, tables) -> DataFrame:
    """Adds ``reason``: the first lookup (age, gender, geo, age_gender) that
    fails for the row, or null when all four succeed. Left joins against
    the broadcast tables, so rows are never shuffled."""
    out = attach_rates(rows, tables, "left")
    reason = None
    for name in LOOKUP_ORDER:
        miss = F.col(f"{name}_ctr").isNull()
        reason = F.when(miss, F.lit(name)) if reason is None else reason.when(miss, F.lit(name))
    return out.withColumn("reason", reason)
