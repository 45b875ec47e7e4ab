"""Click rates of training impressions: product filter, segment list and the
four CTR lookup tables (age, gender, age x gender, geo).

Rates are plain ratios with no smoothing: ``ctr = sum(clk) / count(*)``.
``sum`` skips null clicks while ``count(*)`` counts their rows, so this is not
``avg(clk)``. Click values other than 0 and 1 are summed as they are.

All four tables are marginals of one small cube keyed by (age, gender, geo):
the impressions are aggregated once (partial aggregation on the map side,
one shuffle of at most a few thousand keys per task) and the tables are
rolled up from the cube.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The four lookup tables: name and key columns, in publishing order.
CTR_TABLES = {
    "age": ["age"],
    "gender": ["gender"],
    "age_gender": ["age", "gender"],
    "geo": ["geo"],
}
KEY_COLUMNS = ["age", "gender", "geo"]


def _clicks(c="clk"):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def product_clicks(impressions: DataFrame) -> DataFrame:
    """``name, n_imp, clicks`` per product name (exact text; null is one
    group). A hot product collapses in the map-side partial aggregate."""
    return impressions.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_imp"), _clicks().alias("clicks"))


def clicked_products(impressions: DataFrame) -> DataFrame:
    """``name, clicks`` for products with a non-null name and clicks > 0."""
    return (product_clicks(impressions)
            .where(F.col("name").isNotNull() & (F.col("clicks") > 0))
            .select("name", "clicks"))


def keep_clicked_products(impressions: DataFrame) -> DataFrame:
    """All impressions of products clicked at least once (null names drop).

    Expressed as a left-semi join; the optimizer turns the clicked set into a
    broadcast when its measured size allows, and otherwise shuffles both
    sides on ``name`` with adaptive skew splitting for a hot product.
    """
    clicked = clicked_products(impressions).select("name")
    return impressions.join(clicked, "name", "left_semi").select(*impressions.columns)


def distinct_subcategories(clicked_rows: DataFrame) -> DataFrame:
    """The segment list: distinct ``subcat`` (exact text, null kept)."""
    return clicked_rows.select("subcat").distinct()


def ctr_cube(rows: DataFrame) -> DataFrame:
    """``age, gender, geo, imp, clk`` per observed key triple: the finest
    grain all four lookup tables roll up from."""
    return rows.groupBy(*KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("imp"), _clicks().alias("clk"))


def with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "ctr", F.when(F.col("imp") > 0, F.col("clk") / F.col("imp")).otherwise(F.lit(0.0)))


def ctr_table_from_cube(cube: DataFrame, table: str) -> DataFrame:
    keys = CTR_TABLES[table]
    rolled = cube.groupBy(*keys).agg(F.sum("imp").alias("imp"), F.sum("clk").alias("clk"))
    return with_rate(rolled).select(*keys, "imp", "clk", "ctr")


def ctr_by(rows: DataFrame, table: str) -> DataFrame:
    """One CTR lookup table (``age``, ``gender``, ``age_gender`` or ``geo``)
    over ``rows``; a null key forms its own row."""
    return ctr_table_from_cube(ctr_cube(rows), table)


def ctr_tables_long(cube: DataFrame, *by: str) -> DataFrame:
    """All four tables as one long table ``ctr_table, age, gender, geo, imp,
    clk, ctr``; key columns a table does not use are null. With columns ``by``,
    which then come first, each of their values has tables of its own.

    One grouping-sets aggregate over the cube; ``grouping_id`` tells the
    tables apart, since keys themselves can be null.
    """
    sets = {
        # grouping_id bit order follows (age, gender, geo): 1 = aggregated away
        0b011: "age", 0b101: "gender", 0b001: "age_gender", 0b110: "geo",
    }
    rolled = (cube.groupingSets([[*by, *keys] for keys in CTR_TABLES.values()], *by, "age", "gender", "geo")
              .agg(F.sum("imp").alias("imp"), F.sum("clk").alias("clk"),
                   F.grouping_id().alias("gid")))
    name = None
    for gid, t in sets.items():
        name = (F.when(F.col("gid") == gid, F.lit(t)) if name is None
                else name.when(F.col("gid") == gid, F.lit(t)))
    return with_rate(rolled).select(*by, name.alias("ctr_table"), "age", "gender", "geo",
                                    "imp", "clk", "ctr")


def lookup_tables(cube: DataFrame) -> dict[str, DataFrame]:
    """The four lookup tables rolled up from a cube, each with its key
    columns and the rate renamed for the feature it produces."""
    return {
        table: ctr_table_from_cube(cube, table).select(*keys, F.col("ctr").alias(f"{table}_ctr"))
        for table, keys in CTR_TABLES.items()
    }
