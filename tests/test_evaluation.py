"""Threshold metrics, AUC, the AUC gate and the best-F1 rule on rows built
here, including ties and one-class segments."""

from ctrkit.operators import evaluation as EV


def _counts(spark, rows):
    df = spark.createDataFrame(rows, "subcat string, score double, clk int")
    return EV.score_counts(df)


def test_best_f1_prefers_the_higher_threshold(spark):
    rows = [("a", 0.9, 1), ("a", 0.7, 0), ("a", 0.5, 0), ("a", 0.3, 1)]
    best = EV.best_f1_point(EV.curve(_counts(spark, rows))).collect()
    assert len(best) == 1
    assert best[0]["threshold"] == 0.9 and abs(best[0]["f1"] - 2 / 3) < 1e-12


def test_auc_counts_ties_half_and_nulls_one_class(spark):
    rows = [("a", 0.5, 1), ("a", 0.5, 0), ("a", 0.8, 1), ("a", 0.2, 0),
            ("b", 0.4, 1), ("b", 0.6, 1)]
    got = {r["subcat"]: r for r in EV.auc(_counts(spark, rows)).collect()}
    # pairs: (0.5,0.5) half, (0.5,0.2) win, (0.8,0.5) win, (0.8,0.2) win -> 3.5 / 4
    assert abs(got["a"]["auc"] - 0.875) < 1e-12
    assert got["b"]["auc"] is None and got["b"]["n_neg"] == 0


def test_gate_cut_off(spark):
    df = spark.createDataFrame([("a", 0.09), ("b", 0.1), ("c", None)], "subcat string, auc double")
    got = {r["subcat"]: r["passed"] for r in EV.auc_gate(df).collect()}
    assert got == {"a": False, "b": True, "c": False}


def test_binned_auc_within_one_percent(spark):
    import random
    rnd = random.Random(7)
    rows = [("s", rnd.random() ** 2, int(rnd.random() < 0.3)) for _ in range(3000)]
    counts = _counts(spark, rows)
    exact = EV.auc(counts).first()["auc"]
    approx = EV.binned_auc(counts).first()["auc"]
    assert abs(approx - exact) / exact <= 0.01


def test_auc_of_billions_of_clicks(spark):
    counts = spark.createDataFrame([("a", 0.2, 0, 5 * 10**9), ("a", 0.8, 5 * 10**9, 0)],
                                   "subcat string, score double, pos bigint, neg bigint")
    assert EV.auc(counts).first()["auc"] == 1.0
