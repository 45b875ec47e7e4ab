"""Every query with a reference SQL statement returns the same rows as that
SQL run on DuckDB, on the small tables with nulls, repeats and dirty lines."""

import pytest

from ctrkit.plans import log_queries as LQ
from ctrkit.plans import model_queries as MQ
from ctrkit.plans.log_sql import LOG_SQL
from ctrkit.plans.model_sql import MODEL_SQL
from tests.compare import diff, duck

QUERIES = {
    "scan_impression_logs": LQ.scan_impression_logs,
    "validate_log_records": LQ.validate_log_records,
    "reject_summary": LQ.reject_summary,
    "decode_strict": LQ.decode_strict,
    "decode_lenient": LQ.decode_lenient,
    "one_hot_anomalies": LQ.one_hot_anomalies,
    "redelivery_report": LQ.redelivery_report,
    "late_arrivals_report": LQ.late_arrivals_report,
    "ingest_impression_lines": LQ.ingest_impression_lines,
    "split_by_date": LQ.split_by_date,
    "product_clicks": LQ.product_clicks,
    "clicked_products": LQ.clicked_products,
    "keep_clicked_products": LQ.keep_clicked_products,
    "distinct_subcategories": LQ.distinct_subcategories,
    "ctr_by_age": LQ.ctr_by_age,
    "ctr_by_gender": LQ.ctr_by_gender,
    "ctr_by_age_gender": LQ.ctr_by_age_gender,
    "ctr_by_geo": LQ.ctr_by_geo,
    "ctr_tables_all": LQ.ctr_tables_all,
    "ctr_tables_roundtrip": LQ.ctr_tables_roundtrip,
    "global_totals": LQ.global_totals,
    "attach_ctr_features": LQ.attach_ctr_features,
    "downsample_negatives": LQ.downsample_negatives_query,
    "sampling_audit": LQ.sampling_audit_query,
    "build_training_set": LQ.build_training_set,
    "build_test_set": LQ.build_test_set,
    "unseen_key_drops": LQ.unseen_key_drops,
    "encode_with_published_ctr": LQ.encode_with_published_ctr,
    "train_test_ctr_shift": LQ.train_test_ctr_shift,
    "ctr_snapshot_drift": LQ.ctr_snapshot_drift,
    "daily_segment_ctr": LQ.daily_segment_ctr,
    "weekly_ctr_backfill": LQ.weekly_ctr_backfill,
    "restate_weekly_ctr": LQ.restate_weekly_ctr,
    "point_in_time_training_set": LQ.point_in_time_training_set,
    "unify_subcategory_names": LQ.unify_subcategory_names,
    "preprocess_impression_logs": LQ.preprocess_impression_logs_query,
    "select_listed_segments": MQ.select_listed_segments,
    "label_hygiene": MQ.label_hygiene_query,
    "segment_size_gate": MQ.segment_size_gate,
    "holdout_split": MQ.holdout_split_query,
    "standardize_features": MQ.standardize_features,
    "score_impressions": MQ.score_impressions,
    "threshold_metrics": MQ.threshold_metrics,
    "segment_auc": MQ.segment_auc,
    "auc_gate": MQ.auc_gate,
    "best_f1_point": MQ.best_f1_point,
    "read_training_set": MQ.read_training_set,
    "segment_list_roundtrip": MQ.segment_list_roundtrip,
    "parse_model_exports": MQ.parse_model_exports,
    "score_with_published_models": MQ.score_with_published_models,
    "daily_score_calibration": MQ.daily_score_calibration,
    "recommend_subcategories": MQ.recommend_subcategories,
    "targeting_replay": MQ.targeting_replay,
    "model_coefficient_drift": MQ.model_coefficient_drift,
}
SQL = {**LOG_SQL, **MODEL_SQL}


def test_every_statement_has_a_query():
    assert set(SQL) == set(QUERIES)


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, odd_dir, con, name):
    df = QUERIES[name](spark, odd_dir)
    got = [tuple(r) for r in df.collect()]
    want = con.execute(f"SELECT {', '.join(df.columns)} FROM ({SQL[name]})").fetchall()
    only_spark, only_sql, n_spark, n_sql = diff(got, want, places=6)
    assert (n_spark, n_sql) == (0, 0), (only_spark, only_sql)
