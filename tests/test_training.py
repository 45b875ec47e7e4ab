"""The per-segment training report against a brute-force restatement on
raw rows with pandas and NumPy: gates, positional folds, the holdout fit,
pairwise AUC, the best-F1 point and the refit on all rows."""

import numpy as np
import pandas as pd
import pytest

from ctrkit.functions import glm
from ctrkit.plans import model_queries as MQ

FEATURES = ["agectr", "genctr", "geoctr"]


def _fit(rows):
    path = glm.fit_path(rows[FEATURES].to_numpy(float), np.ones(len(rows)),
                        rows["clk"].to_numpy(float))
    return path.points[path.chosen()]


def _expected(root):
    rows = pd.read_parquet(f"{root}/train_sample_rows.parquet")
    segments = pd.read_parquet(f"{root}/segment_list.parquet")["subcat"].tolist()
    return _expected_report(rows.rename(columns={"psubcat": "subcat"}), segments, ["row_no"])


def _expected_report(rows, segments, order):
    out = {}
    for seg in segments:
        r = rows[(rows["subcat"] == seg) & rows["clk"].isin([0, 1])].sort_values(order)
        n = len(r)
        if n < 60:
            out[seg] = ("too_few_rows", n, None)
            continue
        cut = int(np.floor(0.75 * n))
        train, valid = r.iloc[:cut], r.iloc[cut:]
        if train["clk"].nunique() < 2 or valid["clk"].nunique() < 2:
            out[seg] = ("single_class", n, None)
            continue
        pt = _fit(train)
        s = 1 / (1 + np.exp(-(pt.intercept + valid[FEATURES].to_numpy(float) @ pt.weights)))
        y = valid["clk"].to_numpy()
        pos, neg = s[y == 1], s[y == 0]
        auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) \
            / (len(pos) * len(neg))
        if auc < 0.1:
            out[seg] = ("low_auc", n, None)
            continue
        best = None
        for t in sorted(set(s), reverse=True):
            pred = s >= t
            tp = int((pred & (y == 1)).sum()); fp = int((pred & (y == 0)).sum())
            fn = int((~pred & (y == 1)).sum()); tn = int((~pred & (y == 0)).sum())
            f1 = 2 * tp / (2 * tp + fp + fn)
            if best is None or f1 > best[0]:
                best = (f1, (tp + tn) / len(y), tp / (tp + fp) if tp + fp else None, tp / (tp + fn))
        full = _fit(r)
        out[seg] = ("ok", n, (full.intercept, *full.weights, auc, best[1], best[2], best[3], best[0]))
    return out


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_report_matches_brute_force(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    got = {r["subcat"]: r for r in MQ.train_segment_models(spark, root).collect()}
    want = _expected(root)
    assert set(got) == set(want)
    for seg, (status, n, nums) in want.items():
        r = got[seg]
        assert (r["status"], r["n_rows"]) == (status, n), seg
        cols = ["intercept", "w_agectr", "w_genctr", "w_geoctr", "auc", "accuracy",
                "precision", "recall", "f1"]
        if nums is None:
            assert all(r[c] is None for c in cols)
        else:
            for c, v in zip(cols, nums):
                assert r[c] == pytest.approx(v, rel=1e-6, abs=1e-6), (seg, c)


def _published_expected(small_dir):
    from ctrkit.plans.log_sql import BUILD_TRAINING_SET, DISTINCT_SUBCATEGORIES
    from tests.compare import duck
    con = duck(small_dir)
    built = con.execute(f"SELECT * FROM ({BUILD_TRAINING_SET})").df()
    # Segments are the subcategories of clicked products before sampling.
    segments = [r[0] for r in con.execute(f"SELECT * FROM ({DISTINCT_SUBCATEGORIES})").fetchall()
                if r[0] is not None]
    built = built.rename(columns={"age_ctr": "agectr", "gender_ctr": "genctr", "geo_ctr": "geoctr"})
    built["src_file"] = built["imp_id"].str.rsplit(":", n=1).str[0]
    built["line_no"] = built["imp_id"].str.rsplit(":", n=1).str[1].astype(int)
    return _expected_report(built, segments, ["src_file", "line_no"])


def test_train_and_publish_matches_brute_force(spark, small_dir):
    want = _published_expected(small_dir)
    got = {r["subcat"]: r for r in MQ.train_and_publish(spark, small_dir).collect()}
    assert set(got) == set(want)
    cols = ["intercept", "w_agectr", "w_genctr", "w_geoctr", "auc", "accuracy",
            "precision", "recall", "f1"]
    for seg, (status, n, nums) in want.items():
        assert (got[seg]["status"], got[seg]["n_rows"]) == (status, n), seg
        if nums is not None:
            for c, v in zip(cols, nums):
                assert got[seg][c] == pytest.approx(v, rel=1e-6, abs=1e-6), (seg, c)


def test_out_of_time_evaluation_matches_brute_force(spark, small_dir):
    from ctrkit.plans.log_sql import BUILD_TEST_SET
    from tests.compare import duck
    models = {k: v[2] for k, v in _published_expected(small_dir).items() if v[0] == "ok"}
    test = duck(small_dir).execute(f"SELECT * FROM ({BUILD_TEST_SET})").df()
    want = {}
    for seg, nums in models.items():
        t = test[(test["subcat"] == seg) & test["clk"].isin([0, 1])]
        if len(t) == 0:
            continue
        x = t[["age_ctr", "gender_ctr", "geo_ctr"]].to_numpy(float)
        s = 1 / (1 + np.exp(-(nums[0] + x @ np.array(nums[1:4]))))
        y = t["clk"].to_numpy()
        pos, neg = s[y == 1], s[y == 0]
        auc = None
        if len(pos) and len(neg):
            auc = ((pos[:, None] > neg[None, :]).sum()
                   + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
        want[seg] = (len(t), int(y.sum()), auc, s.mean(), y.mean())
    got = {r["subcat"]: r for r in MQ.out_of_time_evaluation(spark, small_dir).collect()}
    assert set(got) == set(want)
    for seg, (n, k, auc, mean_score, rate) in want.items():
        r = got[seg]
        assert (r["n_test"], r["n_clicks"]) == (n, k)
        assert r["mean_score"] == pytest.approx(mean_score, rel=1e-6)
        assert r["click_rate"] == pytest.approx(rate, rel=1e-9)
        assert (r["auc"] is None) == (auc is None)
        if auc is not None:
            assert r["auc"] == pytest.approx(auc, rel=1e-6, abs=1e-9)


def _folds(root):
    rows = pd.read_parquet(f"{root}/train_sample_rows.parquet").rename(columns={"psubcat": "subcat"})
    segments = pd.read_parquet(f"{root}/segment_list.parquet")["subcat"].tolist()
    out = {}
    for seg in segments:
        r = rows[(rows["subcat"] == seg) & rows["clk"].isin([0, 1])].sort_values("row_no")
        if len(r) < 60:
            continue
        cut = int(np.floor(0.75 * len(r)))
        train, valid = r.iloc[:cut], r.iloc[cut:]
        if train["clk"].nunique() == 2 and valid["clk"].nunique() == 2:
            out[seg] = (train, r)
    return out


def test_paths_and_fits_match_raw_row_fits(spark, odd_dir):
    folds = _folds(odd_dir)
    path = {(r["subcat"], r["k"]): r for r in MQ.lambda_search(spark, odd_dir).collect()}
    fits = {r["subcat"]: r for r in MQ.fit_segment_models(spark, odd_dir).collect()}
    assert set(fits) == set(folds)
    for seg, (train, _) in folds.items():
        p = glm.fit_path(train[FEATURES].to_numpy(float), np.ones(len(train)),
                         train["clk"].to_numpy(float))
        for k in (0, 37, 99):
            r = path[(seg, k)]
            assert r["lambda"] == pytest.approx(p.points[k].lam, rel=1e-9)
            assert r["deviance"] == pytest.approx(p.points[k].deviance, rel=1e-9)
            assert r["chosen"] == (k == p.chosen())
        best = p.points[p.chosen()]
        f = fits[seg]
        assert f["n_train"] == len(train) and f["lambda_max"] == pytest.approx(p.lam_max, rel=1e-9)
        assert [f["intercept"], f["w_agectr"], f["w_genctr"], f["w_geoctr"]] == pytest.approx(
            [best.intercept, *best.weights], rel=1e-6, abs=1e-6)


def test_refit_and_model_file_match_the_report(spark, odd_dir):
    report = {r["subcat"]: r for r in MQ.train_segment_models(spark, odd_dir).collect()}
    refit = {r["subcat"]: r for r in MQ.refit_coefficients(spark, odd_dir).collect()}
    assert set(refit) == {s for s, r in report.items() if r["status"] == "ok"}
    for seg, r in refit.items():
        assert r["n_rows"] == report[seg]["n_rows"]
        assert r["intercept"] == pytest.approx(report[seg]["intercept"], rel=1e-9)
    members = {r["subcat"]: r for r in MQ.write_model_json_query(spark, odd_dir).collect()}
    assert set(members) == set(report)
    for seg, m in members.items():
        assert m["has_model"] == (report[seg]["status"] == "ok")
        for c in ("intercept", "w_geoctr", "auc", "f1"):
            assert m[c] == (report[seg][c] if report[seg][c] is None else pytest.approx(report[seg][c]))


def test_export_bundle_counts(spark, odd_dir):
    from ctrkit.plans import log_sql
    from tests.compare import duck
    con = duck(odd_dir)
    want = {f"{t}_ctr": con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
            for t, sql in [("age", log_sql.CTR_BY_AGE), ("gender", log_sql.CTR_BY_GENDER),
                           ("age_gender", log_sql.CTR_BY_AGE_GENDER), ("geo", log_sql.CTR_BY_GEO)]}
    want["model"] = con.execute("SELECT count(*) FROM segment_list").fetchone()[0]
    got = {r["artifact"]: r["n_rows"] for r in MQ.export_bundle(spark, odd_dir).collect()}
    assert got == want
