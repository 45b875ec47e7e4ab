"""Reference SQL (DuckDB dialect) stating what each log-side query returns.

Each constant is a complete query over the landed tables registered as
views under their own names (``imp_log_lines``, ``ctr_snapshots``). They are
independent restatements of the rules, used by the tests to check the Spark
jobs; they are not used by the jobs.
"""

from __future__ import annotations

BLANKS = "' ' || chr(9) || chr(13)"
INT_RE = "'[+-]?[0-9]+'"
VALID_RE = "'[^,]*,[^,]*,[^,]*(,[+-]?[0-9]+){67},[^,]*,[^,]*'"
TRAIN = "DATE '2024-01-08' AND DATE '2024-01-22'"
TEST = "DATE '2024-01-23' AND DATE '2024-01-29'"


def _block(first_pos: int, width: int, base: int) -> str:
    # f is the 1-based field list; 0-based field p is f[p + 1].
    return (f"CAST(list_sum(list_transform(range(1, {width + 1}), lambda k: "
            f"(k - 1 + {base}) * TRY_CAST(f[{first_pos} + k] AS BIGINT))) AS INTEGER)")


def _lenient_block(first_pos: int, width: int) -> str:
    ok = (f"list_bool_and(list_transform(range(1, {width + 1}), lambda k: "
          f"coalesce(regexp_full_match(trim(f[{first_pos} + k], {BLANKS}), {INT_RE}), false)))")
    val = (f"list_sum(list_transform(range(1, {width + 1}), lambda k: "
           f"k * TRY_CAST(trim(f[{first_pos} + k], {BLANKS}) AS BIGINT)))")
    return f"CASE WHEN {ok} THEN CAST({val} AS INTEGER) END"


CLK = (f"CASE WHEN regexp_full_match(trim(f[72], {BLANKS}), {INT_RE}) "
       f"THEN TRY_CAST(trim(f[72], {BLANKS}) AS INTEGER) END")

REASON = (f"CASE WHEN len(f) <> 72 THEN 'width' "
          f"WHEN NOT regexp_full_match(line, {VALID_RE}) THEN 'slot' END")

CURRENT_LINES = """
SELECT src_file || ':' || CAST(line_no AS VARCHAR) AS imp_id,
       CAST(strptime(regexp_extract(src_file, '([0-9]{8})[0-9]{2}/[^/]*$', 1), '%Y%m%d') AS DATE) AS day,
       src_file, line_no, max(landed_at) AS landed_at, arg_max(line, landed_at) AS line,
       string_split(arg_max(line, landed_at), ',') AS f
FROM imp_log_lines GROUP BY src_file, line_no
"""

VALIDATED = f"SELECT *, {REASON} AS reject_reason FROM ({CURRENT_LINES})"

IMPRESSIONS = f"""
SELECT imp_id, day, nullif(f[1], '') AS name, nullif(f[2], '') AS cat, nullif(f[3], '') AS subcat,
       {_block(3, 13, 1)} AS age, {_block(16, 3, 1)} AS gender, {_block(19, 51, 1)} AS geo,
       {CLK} AS clk
FROM ({VALIDATED}) WHERE reject_reason IS NULL
"""

TRAIN_IMP = f"SELECT * FROM ({IMPRESSIONS}) WHERE day BETWEEN {TRAIN}"
TEST_IMP = f"SELECT * FROM ({IMPRESSIONS}) WHERE day BETWEEN {TEST}"

SCAN_IMPRESSION_LOGS = f"""
SELECT imp_id, day, f AS fields, CAST(len(f) AS INTEGER) AS n_fields
FROM ({CURRENT_LINES}) WHERE day BETWEEN {TRAIN}
"""

VALIDATE_LOG_RECORDS = f"""
SELECT imp_id, day, reject_reason IS NULL AS valid, reject_reason FROM ({VALIDATED})
"""

REJECT_SUMMARY = f"""
SELECT day, reject_reason, count(*) AS n_lines,
       count(*) / any_value(day_lines) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY day) AS day_lines FROM ({VALIDATED}))
WHERE reject_reason IS NOT NULL GROUP BY day, reject_reason
"""

DECODE_STRICT = f"""
SELECT imp_id, reject_reason IS NULL AS valid,
       CASE WHEN reject_reason IS NULL THEN nullif(f[1], '') END AS name,
       CASE WHEN reject_reason IS NULL THEN nullif(f[3], '') END AS subcat,
       CASE WHEN reject_reason IS NULL THEN {_block(3, 13, 0)} END AS age,
       CASE WHEN reject_reason IS NULL THEN {_block(16, 3, 0)} END AS gender,
       CASE WHEN reject_reason IS NULL THEN {_block(19, 51, 0)} END AS geo,
       CASE WHEN reject_reason IS NULL THEN {CLK} END AS clk
FROM ({VALIDATED})
"""

DECODE_LENIENT = f"""
SELECT imp_id, nullif(f[1], '') AS name, nullif(f[2], '') AS cat, nullif(f[3], '') AS subcat,
       {_lenient_block(3, 13)} AS age, {_lenient_block(16, 3)} AS gender,
       {_lenient_block(19, 51)} AS geo, {CLK} AS clk
FROM ({CURRENT_LINES})
"""


def _anomaly(block: str, first_pos: int, width: int) -> str:
    slots = f"list_transform(range(1, {width + 1}), lambda k: TRY_CAST(f[{first_pos} + k] AS BIGINT))"
    return f"""
SELECT imp_id, '{block}' AS block,
       CAST(len(list_filter({slots}, lambda v: v <> 0)) AS INTEGER) AS n_set,
       {_block(first_pos, width, 0)} AS strict_bucket, {_block(first_pos, width, 1)} AS lenient_bucket,
       len(list_filter({slots}, lambda v: v = 1)) = 1
         AND len(list_filter({slots}, lambda v: v = 0)) = {width - 1} AS clean
FROM ({VALIDATED}) WHERE reject_reason IS NULL
"""


ONE_HOT_ANOMALIES = f"""
SELECT imp_id, block, n_set, strict_bucket, lenient_bucket FROM (
  {_anomaly('age', 3, 13)} UNION ALL {_anomaly('gender', 16, 3)} UNION ALL {_anomaly('geo', 19, 51)}
) WHERE NOT clean
"""

REDELIVERY_REPORT = """
WITH rows AS (SELECT DISTINCT src_file, line_no, landed_at, line FROM imp_log_lines),
files AS (
  SELECT src_file, count(DISTINCT landed_at) AS n, min(landed_at) AS first_at, max(landed_at) AS last_at
  FROM rows GROUP BY src_file HAVING count(DISTINCT landed_at) >= 2),
a AS (SELECT r.src_file, r.line_no, r.line FROM rows r JOIN files f
      ON r.src_file = f.src_file AND r.landed_at = f.first_at),
b AS (SELECT r.src_file, r.line_no, r.line FROM rows r JOIN files f
      ON r.src_file = f.src_file AND r.landed_at = f.last_at),
changed AS (
  SELECT coalesce(a.src_file, b.src_file) AS src_file, count(*) AS n
  FROM a FULL OUTER JOIN b ON a.src_file = b.src_file AND a.line_no = b.line_no
  WHERE a.line IS DISTINCT FROM b.line GROUP BY 1)
SELECT f.src_file, CAST(f.n AS INTEGER) AS n_landings, f.first_at AS first_landed_at,
       f.last_at AS last_landed_at,
       (SELECT count(*) FROM a WHERE a.src_file = f.src_file) AS lines_first,
       (SELECT count(*) FROM b WHERE b.src_file = f.src_file) AS lines_last,
       coalesce(c.n, 0) AS lines_changed
FROM files f LEFT JOIN changed c ON f.src_file = c.src_file
"""

LATE_ARRIVALS_REPORT = f"""
WITH files AS (
  SELECT src_file, min(landed_at) AS first_at,
         CAST(strptime(regexp_extract(src_file, '([0-9]{{8}})[0-9]{{2}}/[^/]*$', 1), '%Y%m%d') AS DATE) AS day
  FROM imp_log_lines GROUP BY src_file),
d AS (SELECT *, (epoch_us(first_at) - epoch_us(CAST(day + 1 AS TIMESTAMP))) / 3.6e9 AS delay FROM files),
cur AS (SELECT src_file, count(*) AS n_lines FROM ({CURRENT_LINES}) GROUP BY src_file)
SELECT day, count(*) AS n_files, count(*) FILTER (WHERE delay > 24) AS n_late_files,
       CAST(coalesce(sum(n_lines) FILTER (WHERE delay > 24), 0) AS BIGINT) AS n_late_lines,
       max(delay) AS max_delay_hours
FROM d JOIN cur USING (src_file) GROUP BY day
"""

INGEST_IMPRESSION_LINES = IMPRESSIONS

SPLIT_BY_DATE = f"""
SELECT imp_id, day, CASE WHEN day BETWEEN {TRAIN} THEN 'train' ELSE 'test' END AS period
FROM ({IMPRESSIONS}) WHERE day BETWEEN {TRAIN} OR day BETWEEN {TEST}
"""

PRODUCT_CLICKS = f"""
SELECT name, count(*) AS n_imp, CAST(coalesce(sum(clk), 0) AS BIGINT) AS clicks
FROM ({TRAIN_IMP}) GROUP BY name
"""

CLICKED_PRODUCTS = f"SELECT name, clicks FROM ({PRODUCT_CLICKS}) WHERE name IS NOT NULL AND clicks > 0"

KEEP_CLICKED_PRODUCTS = f"""
SELECT imp_id, day, name, cat, subcat, age, gender, geo, clk FROM ({TRAIN_IMP})
WHERE name IN (SELECT name FROM ({CLICKED_PRODUCTS}))
"""

DISTINCT_SUBCATEGORIES = f"SELECT DISTINCT subcat FROM ({KEEP_CLICKED_PRODUCTS})"


def _ctr(keys: str, src: str = KEEP_CLICKED_PRODUCTS) -> str:
    return f"""
SELECT {keys}, count(*) AS imp, CAST(coalesce(sum(clk), 0) AS BIGINT) AS clk,
       coalesce(sum(clk), 0) / count(*) AS ctr
FROM ({src}) GROUP BY {keys}
"""


CTR_BY_AGE = _ctr("age")
CTR_BY_GENDER = _ctr("gender")
CTR_BY_AGE_GENDER = _ctr("age, gender")
CTR_BY_GEO = _ctr("geo")


def _long(src: str) -> str:
    return f"""
SELECT 'age' AS ctr_table, age, CAST(NULL AS INTEGER) AS gender, CAST(NULL AS INTEGER) AS geo, imp, clk, ctr FROM ({_ctr('age', src)})
UNION ALL SELECT 'gender', NULL, gender, NULL, imp, clk, ctr FROM ({_ctr('gender', src)})
UNION ALL SELECT 'age_gender', age, gender, NULL, imp, clk, ctr FROM ({_ctr('age, gender', src)})
UNION ALL SELECT 'geo', NULL, NULL, geo, imp, clk, ctr FROM ({_ctr('geo', src)})
"""


CTR_TABLES_ALL = _long(KEEP_CLICKED_PRODUCTS)
CTR_TABLES_ROUNDTRIP = CTR_TABLES_ALL


def _encode(src: str) -> str:
    return f"""
SELECT s.*, a.ctr AS age_ctr, g.ctr AS gender_ctr, o.ctr AS geo_ctr, ag.ctr AS age_gender_ctr
FROM ({src}) s
JOIN ({CTR_BY_AGE}) a ON s.age = a.age
JOIN ({CTR_BY_GENDER}) g ON s.gender = g.gender
JOIN ({CTR_BY_GEO}) o ON s.geo = o.geo
JOIN ({CTR_BY_AGE_GENDER}) ag ON s.age = ag.age AND s.gender = ag.gender
"""


ENCODED = _encode(KEEP_CLICKED_PRODUCTS)

ATTACH_CTR_FEATURES = f"""
SELECT imp_id, subcat, age_ctr, gender_ctr, geo_ctr, age_gender_ctr, clk FROM ({ENCODED})
"""

GLOBAL_TOTALS = f"""
SELECT count(*) AS total_imp, CAST(coalesce(sum(clk), 0) AS BIGINT) AS total_clk,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE coalesce(sum(clk), 0) / count(*) END AS overall_ctr
FROM ({ENCODED})
"""

DRAW = "CAST('0x' || substr(md5('42:' || imp_id), 1, 8) AS BIGINT) / 4294967296e0"
BOUND = f"""(SELECT CASE WHEN count(*) = 0 THEN 0 ELSE 2.5 * coalesce(sum(clk), 0) / count(*) END
            FROM ({KEEP_CLICKED_PRODUCTS}))"""

DOWNSAMPLE_NEGATIVES = f"""
SELECT imp_id, clk FROM ({KEEP_CLICKED_PRODUCTS})
WHERE clk IS NOT DISTINCT FROM 1 OR {DRAW} < {BOUND}
"""

SAMPLING_AUDIT = f"""
SELECT subcat, count(*) FILTER (WHERE clk IS NOT DISTINCT FROM 1) AS n_clicks,
       count(*) FILTER (WHERE clk IS DISTINCT FROM 1) AS n_other,
       count(*) FILTER (WHERE clk IS DISTINCT FROM 1 AND {DRAW} < {BOUND}) AS n_other_kept,
       least(1.0, {BOUND}) AS keep_rate
FROM ({KEEP_CLICKED_PRODUCTS}) GROUP BY subcat
"""

BUILD_TRAINING_SET = f"""
SELECT imp_id, name, cat, subcat, age_ctr, gender_ctr, geo_ctr, clk FROM ({ENCODED})
WHERE clk IS NOT DISTINCT FROM 1 OR {DRAW} < {BOUND}
"""

BUILD_TEST_SET = f"""
SELECT imp_id, name, cat, subcat, age_ctr, gender_ctr, geo_ctr, age_gender_ctr, clk
FROM ({_encode(TEST_IMP)})
"""

UNSEEN_KEY_DROPS = f"""
WITH t AS (
  SELECT CASE WHEN a.ctr IS NULL THEN 'age' WHEN g.ctr IS NULL THEN 'gender'
              WHEN o.ctr IS NULL THEN 'geo' WHEN ag.ctr IS NULL THEN 'age_gender' END AS reason
  FROM ({TEST_IMP}) s
  LEFT JOIN ({CTR_BY_AGE}) a ON s.age = a.age
  LEFT JOIN ({CTR_BY_GENDER}) g ON s.gender = g.gender
  LEFT JOIN ({CTR_BY_GEO}) o ON s.geo = o.geo
  LEFT JOIN ({CTR_BY_AGE_GENDER}) ag ON s.age = ag.age AND s.gender = ag.gender)
SELECT reason, count(*) AS n_rows, count(*) / (SELECT count(*) FROM t) AS share
FROM t WHERE reason IS NOT NULL GROUP BY reason
"""

SNAP = """(SELECT DISTINCT ctr_table, age, gender, geo, ctr FROM ctr_snapshots
          WHERE run_day = DATE '2024-01-15')"""

ENCODE_WITH_PUBLISHED_CTR = f"""
SELECT s.imp_id, s.subcat, a.ctr AS age_ctr, g.ctr AS gender_ctr, o.ctr AS geo_ctr,
       ag.ctr AS age_gender_ctr, s.clk
FROM ({TEST_IMP}) s
JOIN (SELECT * FROM {SNAP} WHERE ctr_table = 'age') a ON s.age = a.age
JOIN (SELECT * FROM {SNAP} WHERE ctr_table = 'gender') g ON s.gender = g.gender
JOIN (SELECT * FROM {SNAP} WHERE ctr_table = 'geo') o ON s.geo = o.geo
JOIN (SELECT * FROM {SNAP} WHERE ctr_table = 'age_gender') ag
  ON s.age = ag.age AND s.gender = ag.gender
"""

TRAIN_TEST_CTR_SHIFT = f"""
SELECT coalesce(a.ctr_table, b.ctr_table) AS ctr_table, coalesce(a.age, b.age) AS age,
       coalesce(a.gender, b.gender) AS gender, coalesce(a.geo, b.geo) AS geo,
       a.imp AS train_imp, a.ctr AS train_ctr, b.imp AS test_imp, b.ctr AS test_ctr
FROM ({CTR_TABLES_ALL}) a FULL OUTER JOIN ({_long(TEST_IMP)}) b
  ON a.ctr_table = b.ctr_table AND a.age IS NOT DISTINCT FROM b.age
 AND a.gender IS NOT DISTINCT FROM b.gender AND a.geo IS NOT DISTINCT FROM b.geo
"""

CTR_SNAPSHOT_DRIFT = """
WITH s AS (SELECT DISTINCT run_day, ctr_table, age, gender, geo, ctr FROM ctr_snapshots),
w AS (SELECT *, lag(run_day) OVER k AS prev_run_day, lag(ctr) OVER k AS prev_ctr FROM s
      WINDOW k AS (PARTITION BY ctr_table, age, gender, geo ORDER BY run_day))
SELECT run_day, ctr_table, age, gender, geo, ctr, prev_run_day, prev_ctr, ctr - prev_ctr AS delta FROM w
"""

DAILY_SEGMENT_CTR = f"""
SELECT day, subcat, count(*) AS imp, CAST(coalesce(sum(clk), 0) AS BIGINT) AS clk,
       coalesce(sum(clk), 0) / count(*) AS ctr
FROM ({IMPRESSIONS}) GROUP BY day, subcat
"""


def _window_long(run_day: str) -> str:
    imp = (f"SELECT * FROM ({IMPRESSIONS}) WHERE day BETWEEN DATE '{run_day}' - 15 "
           f"AND DATE '{run_day}' - 1")
    clicked = (f"SELECT name FROM ({imp}) WHERE name IS NOT NULL GROUP BY name "
               f"HAVING coalesce(sum(clk), 0) > 0")
    keep = f"SELECT * FROM ({imp}) WHERE name IN ({clicked})"
    return f"SELECT DATE '{run_day}' AS run_day, * FROM ({_long(keep)})"


WEEKLY_CTR_BACKFILL = " UNION ALL ".join(
    f"({_window_long(r)})" for r in ("2024-01-16", "2024-01-23", "2024-01-30"))



def _restated(run_day: str) -> str:
    now = _window_long(run_day)
    then = now.replace("FROM imp_log_lines", f"""FROM (
        SELECT * FROM imp_log_lines WHERE landed_at < CAST(DATE '{run_day}' + 1 AS TIMESTAMP))""")
    keys = ["run_day", "ctr_table", "age", "gender", "geo"]
    return f"""
SELECT {', '.join(f'coalesce(t.{k}, n.{k}) AS {k}' for k in keys)},
       t.imp AS then_imp, t.clk AS then_clk, t.ctr AS then_ctr, n.imp AS now_imp, n.clk AS now_clk, n.ctr AS now_ctr
FROM ({then}) t FULL JOIN ({now}) n ON {' AND '.join(
        f"coalesce(CAST(t.{k} AS VARCHAR), '-') = coalesce(CAST(n.{k} AS VARCHAR), '-')" for k in keys)}
"""


RESTATE_WEEKLY_CTR = " UNION ALL ".join(
    f"({_restated(r)})" for r in ("2024-01-16", "2024-01-23", "2024-01-30"))


def _past_rates(key: str) -> str:
    return (f"SELECT run_day, {key}, coalesce(sum(clk), 0) / count(*) AS ctr FROM past "
            f"WHERE {key} IS NOT NULL GROUP BY run_day, {key}")


POINT_IN_TIME_TRAINING_SET = f"""
WITH imp AS MATERIALIZED ({IMPRESSIONS}),
kept AS (SELECT * FROM imp WHERE imp_id IN (SELECT imp_id FROM ({DOWNSAMPLE_NEGATIVES}))),
seen AS (SELECT r.run_day, i.* FROM (SELECT DISTINCT day AS run_day FROM kept) r
         JOIN imp i ON i.day BETWEEN r.run_day - 15 AND r.run_day - 1),
past AS (SELECT s.* FROM seen s JOIN (SELECT run_day, name FROM seen GROUP BY run_day, name HAVING sum(clk) > 0) c
         ON c.run_day = s.run_day AND c.name = s.name)
SELECT k.imp_id, k.name, k.cat, k.subcat, a.ctr AS age_ctr, g.ctr AS gender_ctr, o.ctr AS geo_ctr, k.clk
FROM kept k
JOIN ({_past_rates('age')}) a ON a.run_day = k.day AND a.age = k.age
JOIN ({_past_rates('gender')}) g ON g.run_day = k.day AND g.gender = k.gender
JOIN ({_past_rates('geo')}) o ON o.run_day = k.day AND o.geo = k.geo
"""

UNIFY_SUBCATEGORY_NAMES = f"""
WITH s AS (SELECT subcat, CAST(sum(n) AS BIGINT) AS imp, bool_or(listed) AS listed FROM (
             SELECT subcat, 1 AS n, false AS listed FROM ({IMPRESSIONS}) WHERE subcat IS NOT NULL
             UNION ALL SELECT subcat, 0, true FROM segment_list) GROUP BY subcat)
SELECT subcat, first_value(subcat) OVER (PARTITION BY lower(trim(subcat, ' ')) ORDER BY imp DESC, encode(subcat))
       AS unified, imp, listed FROM s
"""

PREPROCESS_IMPRESSION_LOGS = f"""
SELECT 'segment_list' AS dataset, (SELECT count(*) FROM ({DISTINCT_SUBCATEGORIES})) AS n_rows
UNION ALL SELECT 'age_ctr', (SELECT count(*) FROM ({CTR_BY_AGE}))
UNION ALL SELECT 'gender_ctr', (SELECT count(*) FROM ({CTR_BY_GENDER}))
UNION ALL SELECT 'age_gender_ctr', (SELECT count(*) FROM ({CTR_BY_AGE_GENDER}))
UNION ALL SELECT 'geo_ctr', (SELECT count(*) FROM ({CTR_BY_GEO}))
UNION ALL SELECT 'training_set', (SELECT count(*) FROM ({BUILD_TRAINING_SET}))
UNION ALL SELECT 'test_set', (SELECT count(*) FROM ({BUILD_TEST_SET}))
UNION ALL SELECT 'rejects', (SELECT count(*) FROM ({VALIDATED})
                             WHERE reject_reason IS NOT NULL AND day BETWEEN DATE '2024-01-08' AND DATE '2024-01-29')
"""

# Query name -> reference SQL.
LOG_SQL = {
    "scan_impression_logs": SCAN_IMPRESSION_LOGS,
    "validate_log_records": VALIDATE_LOG_RECORDS,
    "reject_summary": REJECT_SUMMARY,
    "decode_strict": DECODE_STRICT,
    "decode_lenient": DECODE_LENIENT,
    "one_hot_anomalies": ONE_HOT_ANOMALIES,
    "redelivery_report": REDELIVERY_REPORT,
    "late_arrivals_report": LATE_ARRIVALS_REPORT,
    "ingest_impression_lines": INGEST_IMPRESSION_LINES,
    "split_by_date": SPLIT_BY_DATE,
    "product_clicks": PRODUCT_CLICKS,
    "clicked_products": CLICKED_PRODUCTS,
    "keep_clicked_products": KEEP_CLICKED_PRODUCTS,
    "distinct_subcategories": DISTINCT_SUBCATEGORIES,
    "ctr_by_age": CTR_BY_AGE,
    "ctr_by_gender": CTR_BY_GENDER,
    "ctr_by_age_gender": CTR_BY_AGE_GENDER,
    "ctr_by_geo": CTR_BY_GEO,
    "ctr_tables_all": CTR_TABLES_ALL,
    "ctr_tables_roundtrip": CTR_TABLES_ROUNDTRIP,
    "global_totals": GLOBAL_TOTALS,
    "attach_ctr_features": ATTACH_CTR_FEATURES,
    "downsample_negatives": DOWNSAMPLE_NEGATIVES,
    "sampling_audit": SAMPLING_AUDIT,
    "build_training_set": BUILD_TRAINING_SET,
    "build_test_set": BUILD_TEST_SET,
    "unseen_key_drops": UNSEEN_KEY_DROPS,
    "encode_with_published_ctr": ENCODE_WITH_PUBLISHED_CTR,
    "train_test_ctr_shift": TRAIN_TEST_CTR_SHIFT,
    "ctr_snapshot_drift": CTR_SNAPSHOT_DRIFT,
    "daily_segment_ctr": DAILY_SEGMENT_CTR,
    "weekly_ctr_backfill": WEEKLY_CTR_BACKFILL,
    "restate_weekly_ctr": RESTATE_WEEKLY_CTR,
    "point_in_time_training_set": POINT_IN_TIME_TRAINING_SET,
    "unify_subcategory_names": UNIFY_SUBCATEGORY_NAMES,
    "preprocess_impression_logs": PREPROCESS_IMPRESSION_LOGS,
}
