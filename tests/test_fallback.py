"""The closest model scores each row, and no row is lost."""

import math

from pyspark.sql import functions as F

from ctrkit.plans.fallback import fallback_scores, level_models, score_with_fallback_models
from ctrkit.plans.retraining import calibrated_scores

MODEL = "segment string, model struct<intercept: double, w_agectr: double, w_genctr: double, w_geoctr: double>"


def test_first_level_with_a_model(spark):
    # Made-up models; one category bears the name of a subcategory.
    models = spark.createDataFrame([("subcat:Tents", (1.0, 0.0, 0.0, 0.0)), ("cat:Toys", (2.0, 0.0, 0.0, 1.0)),
                                    ("cat:Tents", (9.0, 0.0, 0.0, 0.0))], MODEL)
    rows = spark.createDataFrame([(1, "Camping", "Tents"), (2, "Toys", "Kites"), (3, None, "Kites"), (4, "Toys", None),
                                  (5, "Toys", "tents"), (5, "Toys", "tents")], "i int, cat string, subcat string")
    rows = rows.select("*", *(F.lit(0.5).alias(f"{key}_ctr") for key in ("age", "gender", "geo")))
    levels = {1: ("subcat", 1.0), 2: ("cat", 2.5), 3: (None, None), 4: ("cat", 2.5), 5: ("cat", 2.5)}
    found = fallback_scores(rows, models).collect()
    assert sorted(row.i for row in found) == [1, 2, 3, 4, 5, 5]
    for row in found:
        level, odds = levels[row.i]
        assert row.level == level
        assert row.score is None if odds is None else math.isclose(row.score, 1 / (1 + math.exp(-odds)))
    everyone = models.union(spark.createDataFrame([("all:", (0.0, 0.0, 0.0, 0.0))], MODEL))
    assert fallback_scores(rows, everyone).where("level = 'all'").collect()[0].i == 3


def test_no_rows_no_models(spark):
    empty = spark.createDataFrame([], "imp_id string, cat string, subcat string, age_ctr double, gender_ctr double, "
                                      "geo_ctr double, clk int")
    assert level_models(empty).count() == 0


def test_subcategory_scores_are_those_of_the_plain_models(spark, odd_dir):
    scored = score_with_fallback_models(spark, odd_dir)
    own = {row.imp_id: row.score for row in scored.where("level = 'subcat'").collect()}
    plain = {row.imp_id: row.score for row in calibrated_scores(spark, odd_dir).collect()}
    assert own.keys() == plain.keys()
    assert all(math.isclose(own[i], plain[i], abs_tol=1e-6) for i in own)
    assert scored.where("level = 'all' or level = 'cat'").count() > 0
