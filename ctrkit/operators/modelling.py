"""One elastic-net logistic click model per segment, fitted for all
segments in one grouped job.

The rows of a (segment, scope) row set are first aggregated in Spark to
their distinct feature vectors with row and click counts (map-side
partial aggregation, so a hot segment is reduced on every task before the
shuffle). The features are click rates looked up from small tables, so a
segment has at most a few thousand distinct vectors however many rows it
holds. Each row set's vectors then go to one grouped pandas task that
fits the whole penalty path (see ``ctrkit.functions.glm``).
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.functions import glm
from ctrkit.operators.segments import FEATURES
from ctrkit.session import materialize

# The grouped fit and its solver travel with the job (pickled by value), so
# executors need no copy of this package.
cloudpickle.register_pickle_by_value(glm)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATH_SCHEMA = (
    "subcat string, scope string, n bigint, k int, lambda double, lambda_max double, "
    "deviance double, chosen boolean, intercept double"
)


def weights_of(features: list[str]) -> list[str]:
    """The columns that hold the features' weights."""
    return [f"w_{feature}" for feature in features]


WEIGHTS = weights_of(FEATURES)


def vector_counts(scoped: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """``subcat, scope``, the features, and rows ``n`` and clicks ``c`` per distinct vector."""
    return scoped.groupBy("subcat", "scope", *features).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("clk")).cast("bigint").alias("c"))


def _path_frame(subcat, scope, path: glm.Path, features: list[str]) -> pd.DataFrame:
    chosen = path.chosen()
    return pd.DataFrame({
        "subcat": subcat, "scope": scope, "n": path.n,
        "k": [p.k for p in path.points],
        "lambda": [p.lam for p in path.points],
        "lambda_max": path.lam_max,
        "deviance": [p.deviance for p in path.points],
        "chosen": [p.k == chosen for p in path.points],
        "intercept": [p.intercept for p in path.points],
        **{name: [float(p.weights[i]) for p in path.points] for i, name in enumerate(weights_of(features))},
    })


def fit_paths(scoped: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """The penalty path of every (segment, scope) row set in ``scoped``
    (``subcat, scope``, the features, ``clk``; labels 0/1, both
    classes present). One row per set and path point, ``chosen`` marking
    the selected point."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        path = glm.fit_path(pdf[features].to_numpy(float), pdf["n"].to_numpy(float), pdf["c"].to_numpy(float))
        return _path_frame(pdf["subcat"].iloc[0], pdf["scope"].iloc[0], path, features)

    vectors = materialize(vector_counts(scoped, features))
    # Fits are CPU-bound but carry little data, so adaptive execution would
    # coalesce them into one task; an explicit repartition on the group
    # keys keeps one task per core (the grouping reuses it, no extra shuffle).
    sc = vectors.sparkSession.sparkContext
    parts = max(1, int(sc.defaultParallelism) * 2)
    return (vectors.repartition(parts, "subcat", "scope")
           .groupBy("subcat", "scope").applyInPandas(
               fit, ", ".join([PATH_SCHEMA, *(f"{name} double" for name in weights_of(features))])))


def chosen_fits(paths: DataFrame) -> DataFrame:
    """``subcat, scope, n, lambda_max, lambda, intercept, w_*`` at the chosen
    point of each path."""
    return paths.where("chosen").drop("k", "deviance", "chosen")
