"""Models on several feature sets are judged on the same rows, and the base set's
models are those of the plain training run."""

import math

from ctrkit.plans.feature_sets import FEATURE_SETS, PAST_ONLY, compare_feature_sets, rows_of_sets
from ctrkit.plans.model_queries import out_of_time_evaluation


def test_base_set_equals_the_plain_run(spark, odd_dir):
    found = compare_feature_sets(spark, odd_dir).collect()
    sets = {name: {row.subcat: row for row in found if row.feature_set == name} for name in [*FEATURE_SETS, *PAST_ONLY]}
    assert len(found) == sum(map(len, sets.values())) and sets["base"]
    for rows in sets.values():
        assert {k: (r.n_test, r.n_clicks) for k, r in rows.items()} == {
            k: (r.n_test, r.n_clicks) for k, r in sets["base"].items()}
    plain = {row.subcat: row for row in out_of_time_evaluation(spark, odd_dir).collect()}
    assert plain and plain.keys() == {k for k, r in sets["base"].items() if r.status == "ok" and r.n_test}
    for subcat, row in plain.items():
        auc = sets["base"][subcat].auc
        assert row.auc is auc is None or math.isclose(row.auc, auc, abs_tol=1e-9)


def test_missing_rates_are_constant(spark):
    rows = spark.createDataFrame([("f:1", "Tents", 0.1, 0.2, 0.3, 1), ("f:2", None, 0.1, 0.2, 0.3, 1)],
                                 "imp_id string, subcat string, age_ctr double, gender_ctr double, geo_ctr double, clk int")
    found = rows_of_sets(rows, {"no_age": FEATURE_SETS["no_age"]}).collect()
    assert [row.asDict() for row in found] == [{
        "subcat": "no_age:Tents", "src_file": "f", "line_no": 1, "clk": 1, "age_ctr": 0.0, "gender_ctr": 0.2,
        "geo_ctr": 0.3, "age_gender_ctr": 0.0}]
