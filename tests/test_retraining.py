"""Weekly runs: deliveries by run day, and models judged beside the earlier ones."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ctrkit.plans import model_queries as MQ
from ctrkit.plans import retraining as R
from ctrkit.sources import files


@pytest.fixture(scope="module")
def weekly(spark, data_dir):
    dest = os.path.join(tempfile.mkdtemp(prefix="ctrkit-weekly-", dir="/tmp"), "runs")
    folder = os.path.join(data_dir, "sf0.01")
    return dest, folder, R.weekly_retraining(spark, folder, dest, ("2024-01-16", "2024-01-23")).toPandas()


def test_runs_are_judged_beside_the_earlier_models(spark, weekly):
    dest, folder, rows = weekly
    first, second = (rows[rows.run_day.astype(str) == day].set_index("subcat") for day in ("2024-01-16", "2024-01-23"))
    assert first.stale_auc.isna().all() and second.stale_auc.notna().any()
    assert (second.auc.notna() <= (second.status == "ok")).all()
    same = MQ.out_of_time_evaluation(spark, folder).where("auc is not null").collect()
    assert same and {row.subcat: row.auc for row in same} == pytest.approx(second.auc.dropna().to_dict())


def test_deliveries_lie_under_their_run_day(spark, weekly, monkeypatch):
    dest, folder, _ = weekly
    now = R.latest_run(spark, dest)
    assert "/2024-01-23/" in now
    assert set(files.list_names(spark, now)) >= {"age_ctr", "gender_ctr", "age_gender_ctr", "geo_ctr", "model"}

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(MQ, "write_model_json", fail)
    with pytest.raises(OSError):
        R.retrain(spark, R.landed(spark, folder), dest, "2024-01-23")
    assert R.latest_run(spark, dest) == now


def test_calibration_lowers_scores_and_keeps_their_order(spark, data_dir):
    rows = R.calibrated_scores(spark, os.path.join(data_dir, "sf0.01"))
    rate = F.col("calibrated_score") / (1 - F.col("calibrated_score")) / (F.col("score") / (1 - F.col("score")))
    low, high, n = rows.agg(F.min(rate), F.max(rate), F.count("*")).first()
    assert n > 0 and 0 < low <= 1 and high == pytest.approx(low)
