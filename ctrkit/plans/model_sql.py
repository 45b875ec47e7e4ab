"""Reference SQL (DuckDB dialect) stating what the model-side queries return.

Each constant is a complete query over the tables registered as views under
their own names (``train_sample_rows``, ``segment_list``, ``model_exports``,
``imp_log_lines``, ``ctr_snapshots``). They restate the rules
independently (AUC, for one, as a count over click/non-click pairs) and are
used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from ctrkit.plans.log_sql import ENCODE_WITH_PUBLISHED_CTR, TEST_IMP

LABELLED = """
SELECT psubcat AS subcat, row_no, agectr, genctr, geoctr, clk
FROM train_sample_rows
WHERE clk IN (0, 1) AND psubcat IN (SELECT subcat FROM segment_list)
"""

SELECT_LISTED_SEGMENTS = """
SELECT row_no, psubcat, clk FROM train_sample_rows
WHERE psubcat IN (SELECT subcat FROM segment_list)
"""

LABEL_HYGIENE = """
SELECT psubcat, count(*) AS n_rows,
       count(*) FILTER (WHERE clk IS NULL) AS n_null_label,
       count(*) FILTER (WHERE clk IS NOT NULL AND clk NOT IN (0, 1)) AS n_other_label,
       count(*) FILTER (WHERE clk = 1) AS n_clicks
FROM train_sample_rows GROUP BY psubcat
"""

SEGMENT_SIZE_GATE = f"""
SELECT s.subcat, CAST(count(l.row_no) AS BIGINT) AS n_rows, count(l.row_no) >= 60 AS eligible
FROM segment_list s LEFT JOIN ({LABELLED}) l ON l.subcat = s.subcat
GROUP BY s.subcat
"""

FOLDED = f"""
SELECT l.*, CASE WHEN row_number() OVER (PARTITION BY l.subcat ORDER BY l.row_no)
                      <= floor(0.75 * g.n_rows) THEN 'train' ELSE 'valid' END AS fold
FROM ({LABELLED}) l JOIN ({SEGMENT_SIZE_GATE}) g ON g.subcat = l.subcat
WHERE g.eligible
"""

HOLDOUT_SPLIT = f"SELECT row_no, subcat, fold FROM ({FOLDED})"


def _moments(scope: str, where: str) -> str:
    cols = ", ".join(f"avg({f}) AS mean_{f}, stddev_samp({f}) AS sd_{f}"
                     for f in ("agectr", "genctr", "geoctr"))
    return f"SELECT subcat, '{scope}' AS scope, count(*) AS n, {cols} FROM ({FOLDED}) {where} GROUP BY subcat"


STANDARDIZE_FEATURES = f"{_moments('train', "WHERE fold = 'train'")} UNION ALL {_moments('all', '')}"

FITTABLE = f"""
SELECT subcat FROM ({FOLDED}) GROUP BY subcat
HAVING bool_or(fold = 'train' AND clk = 1) AND bool_or(fold = 'train' AND clk = 0)
   AND bool_or(fold = 'valid' AND clk = 1) AND bool_or(fold = 'valid' AND clk = 0)
"""

SCORE_IMPRESSIONS = f"""
SELECT row_no, subcat, clk, 1.0 / (1.0 + exp(-(-4.0 + 10.0 * agectr + 10.0 * genctr + 10.0 * geoctr))) AS score
FROM ({FOLDED}) WHERE fold = 'valid' AND subcat IN ({FITTABLE})
"""

THRESHOLD_METRICS = f"""
WITH s AS ({SCORE_IMPRESSIONS}),
t AS (SELECT DISTINCT subcat, score AS threshold FROM s),
c AS (
  SELECT t.subcat, t.threshold,
         CAST(count(*) FILTER (WHERE s.score >= t.threshold AND s.clk = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE s.score >= t.threshold AND s.clk = 0) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE s.score < t.threshold AND s.clk = 0) AS BIGINT) AS tn,
         CAST(count(*) FILTER (WHERE s.score < t.threshold AND s.clk = 1) AS BIGINT) AS fn
  FROM t JOIN s ON s.subcat = t.subcat GROUP BY t.subcat, t.threshold)
SELECT subcat, threshold, tp, fp, tn, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

SEGMENT_AUC = f"""
WITH s AS ({SCORE_IMPRESSIONS}),
n AS (SELECT subcat, count(*) FILTER (WHERE clk = 1) AS n_pos, count(*) FILTER (WHERE clk = 0) AS n_neg
      FROM s GROUP BY subcat),
p AS (SELECT a.subcat, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS wins
      FROM s a JOIN s b ON a.subcat = b.subcat AND a.clk = 1 AND b.clk = 0 GROUP BY a.subcat)
SELECT n.subcat, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc
FROM n LEFT JOIN p ON p.subcat = n.subcat
"""

AUC_GATE = f"SELECT subcat, auc, coalesce(auc >= 0.1, false) AS passed FROM ({SEGMENT_AUC})"

BEST_F1_POINT = f"""
SELECT subcat, threshold, f1, accuracy, precision, recall FROM (
  SELECT *, row_number() OVER (PARTITION BY subcat ORDER BY f1 DESC, threshold DESC) AS r
  FROM ({THRESHOLD_METRICS}) WHERE f1 IS NOT NULL) WHERE r = 1
"""

READ_TRAINING_SET = "SELECT * FROM train_sample_rows"

SEGMENT_LIST_ROUNDTRIP = "SELECT subcat FROM segment_list"

PARSE_MODEL_EXPORTS = """
WITH d AS (SELECT DISTINCT run_day, model_json FROM model_exports),
e AS (SELECT run_day, unnest(map_entries(CAST(model_json::JSON AS MAP(VARCHAR, JSON)))) AS kv FROM d)
SELECT run_day, kv.key AS subcat,
       coalesce(json_type(kv.value -> 'coefficients') NOT IN ('NULL'), false) AS has_model,
       CAST(kv.value -> 'coefficients' ->> 'Intercept' AS DOUBLE) AS intercept,
       CAST(kv.value -> 'coefficients' ->> 'agectr' AS DOUBLE) AS w_agectr,
       CAST(kv.value -> 'coefficients' ->> 'genctr' AS DOUBLE) AS w_genctr,
       CAST(kv.value -> 'coefficients' ->> 'geoctr' AS DOUBLE) AS w_geoctr,
       CAST(kv.value -> 'metrics' ->> 'auc' AS DOUBLE) AS auc,
       CAST(kv.value -> 'metrics' ->> 'accuracy' AS DOUBLE) AS accuracy,
       CAST(kv.value -> 'metrics' ->> 'precision' AS DOUBLE) AS precision,
       CAST(kv.value -> 'metrics' ->> 'recall' AS DOUBLE) AS recall,
       CAST(kv.value -> 'metrics' ->> 'f1' AS DOUBLE) AS f1
FROM e
"""

SCORE_WITH_PUBLISHED_MODELS = f"""
SELECT e.imp_id, e.subcat,
       1.0 / (1.0 + exp(-(m.intercept + m.w_agectr * e.age_ctr + m.w_genctr * e.gender_ctr
                          + m.w_geoctr * e.geo_ctr))) AS score
FROM ({ENCODE_WITH_PUBLISHED_CTR}) e
JOIN (SELECT DISTINCT subcat, intercept, w_agectr, w_genctr, w_geoctr FROM ({PARSE_MODEL_EXPORTS})
      WHERE run_day = DATE '2024-01-15' AND has_model) m ON m.subcat = e.subcat
"""

DAILY_SCORE_CALIBRATION = f"""
SELECT i.day, s.subcat, count(*) AS n_rows, CAST(sum(i.clk) AS BIGINT) AS n_clicks,
       avg(s.score) AS mean_score, sum(i.clk) / count(*) AS click_rate,
       avg(s.score) - sum(i.clk) / count(*) AS score_gap
FROM ({SCORE_WITH_PUBLISHED_MODELS}) s JOIN ({TEST_IMP}) i ON i.imp_id = s.imp_id
WHERE i.clk IN (0, 1)
GROUP BY i.day, s.subcat
"""

# Query name -> reference SQL.
_RUN = "run_day = DATE '2024-01-15'"


def _rates_of(table: str) -> str:
    return (f"SELECT DISTINCT {table}, ctr AS {table}_ctr FROM ctr_snapshots "
            f"WHERE {_RUN} AND ctr_table = '{table}' AND {table} IS NOT NULL")


RECOMMEND_SUBCATEGORIES = f"""
WITH s AS (
  SELECT a.age, g.gender, o.geo, m.subcat,
         1.0 / (1.0 + exp(-(m.intercept + m.w_agectr * a.age_ctr + m.w_genctr * g.gender_ctr
                            + m.w_geoctr * o.geo_ctr))) AS score
  FROM ({_rates_of('age')}) a, ({_rates_of('gender')}) g, ({_rates_of('geo')}) o,
       (SELECT DISTINCT subcat, intercept, w_agectr, w_genctr, w_geoctr FROM ({PARSE_MODEL_EXPORTS})
        WHERE {_RUN} AND has_model) m)
SELECT *, CAST(rank() OVER (PARTITION BY age, gender, geo ORDER BY score DESC) AS INTEGER) AS rank FROM s
"""

TARGETING_REPLAY = f"""
SELECT r.rank, count(*) AS imp, CAST(coalesce(sum(e.clk), 0) AS BIGINT) AS clk,
       coalesce(sum(e.clk), 0) / count(*) AS ctr
FROM ({ENCODE_WITH_PUBLISHED_CTR}) e JOIN ({TEST_IMP}) i ON i.imp_id = e.imp_id
LEFT JOIN ({RECOMMEND_SUBCATEGORIES}) r
  ON r.age = i.age AND r.gender = i.gender AND r.geo = i.geo AND r.subcat = i.subcat
GROUP BY r.rank
"""

MODEL_COEFFICIENT_DRIFT = f"""
WITH m AS (SELECT DISTINCT run_day, subcat, unnest([
             {', '.join(f"struct_pack(measure := '{name}', value := {name})" for name in (
                 'intercept', 'w_agectr', 'w_genctr', 'w_geoctr', 'auc', 'accuracy', 'precision', 'recall', 'f1'))}]) AS x
           FROM ({PARSE_MODEL_EXPORTS}) WHERE has_model),
d AS (SELECT run_day, subcat, x.measure AS measure, x.value AS value,
             (SELECT max(p.run_day) FROM m p WHERE p.subcat = m.subcat AND p.run_day < m.run_day) AS prev_run_day FROM m)
SELECT d.*, p.x.value AS prev_value, d.value - p.x.value AS delta
FROM d LEFT JOIN m p ON p.subcat = d.subcat AND p.run_day = d.prev_run_day AND p.x.measure = d.measure
"""

MODEL_SQL = {
    "select_listed_segments": SELECT_LISTED_SEGMENTS,
    "label_hygiene": LABEL_HYGIENE,
    "segment_size_gate": SEGMENT_SIZE_GATE,
    "holdout_split": HOLDOUT_SPLIT,
    "standardize_features": STANDARDIZE_FEATURES,
    "score_impressions": SCORE_IMPRESSIONS,
    "threshold_metrics": THRESHOLD_METRICS,
    "segment_auc": SEGMENT_AUC,
    "auc_gate": AUC_GATE,
    "best_f1_point": BEST_F1_POINT,
    "read_training_set": READ_TRAINING_SET,
    "segment_list_roundtrip": SEGMENT_LIST_ROUNDTRIP,
    "parse_model_exports": PARSE_MODEL_EXPORTS,
    "score_with_published_models": SCORE_WITH_PUBLISHED_MODELS,
    "daily_score_calibration": DAILY_SCORE_CALIBRATION,
    "recommend_subcategories": RECOMMEND_SUBCATEGORIES,
    "targeting_replay": TARGETING_REPLAY,
    "model_coefficient_drift": MODEL_COEFFICIENT_DRIFT,
}
