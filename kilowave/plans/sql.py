"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement reads the landed tables registered as views under their own
names (``feed_points``, ``feed_batches``, ``areas``, ``holidays``,
``model_bundles``, ``tuning_trials``) and is an independent, brute-force
statement of the job's result.  The test suite runs them in DuckDB and
compares with the Spark jobs; timestamps are naive UTC on both sides.
"""

# Shared common table expressions: the observation store and the hourly panel.
_OBSERVATIONS_CTE = r"""
lines AS (
    SELECT DISTINCT * FROM feed_points
),
trimmed AS (
    SELECT *, regexp_replace(ts_text, '^\s+|\s+$', '', 'g') AS t FROM lines
),
parsed AS (
    SELECT batch_id, line_no, area, feed, psr_code, coalesce(column_label, chr(0)) AS label_key,
           CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS value,
           CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN (try_strptime(regexp_replace(replace(t, ' ', 'T'), 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
                      AT TIME ZONE 'UTC')
           END AS ts
    FROM trimmed
),
valid AS (SELECT * FROM parsed WHERE ts IS NOT NULL),
per_label AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id, area, feed, psr_code, ts, label_key
                                     ORDER BY line_no DESC) AS rn
        FROM valid) WHERE rn = 1
),
labels AS (
    SELECT batch_id, feed, psr_code, count(DISTINCT label_key) AS n_columns
    FROM valid GROUP BY batch_id, feed, psr_code
),
collapsed AS (
    SELECT p.batch_id, p.area, p.feed, p.psr_code, p.ts, min(p.line_no) AS line_no, any_value(l.n_columns) AS n_columns,
           CASE WHEN any_value(l.n_columns) >= 2 THEN coalesce(sum(p.value), 0) ELSE max(p.value) END AS value
    FROM per_label p JOIN labels l
      ON p.batch_id = l.batch_id AND p.feed = l.feed AND p.psr_code IS NOT DISTINCT FROM l.psr_code
    GROUP BY p.batch_id, p.area, p.feed, p.psr_code, p.ts
),
mapped AS (
    SELECT c.*, b.fetched_at,
           CASE WHEN c.feed = 'day_ahead_price' THEN 'price'
                WHEN c.feed = 'load_forecast' THEN 'load_forecast'
                WHEN c.feed = 'actual_load' THEN 'actual_load'
                WHEN c.feed = 'generation_forecast' AND c.psr_code = 'B19' THEN 'wind_onshore'
                WHEN c.feed = 'generation_forecast' AND c.psr_code = 'B18' THEN 'wind_offshore'
                WHEN c.feed = 'generation_forecast' AND c.psr_code = 'B16' THEN 'solar'
           END AS series
    FROM collapsed c LEFT JOIN feed_batches b ON c.batch_id = b.batch_id
),
obs AS (
    SELECT area, series, ts, value, batch_id, line_no, fetched_at FROM (
        SELECT *, row_number() OVER (PARTITION BY area, series, ts
                                     ORDER BY fetched_at DESC NULLS LAST, batch_id DESC, line_no DESC) AS rn
        FROM mapped WHERE series IS NOT NULL) WHERE rn = 1
)"""

_PANEL_CTE = _OBSERVATIONS_CTE + r""",
hourly AS (
    SELECT area, series, date_trunc('hour', ts) AS h, avg(value) AS v FROM obs GROUP BY ALL
),
spans AS (SELECT area, series, min(h) AS lo, max(h) AS hi FROM hourly GROUP BY ALL),
grid AS (SELECT DISTINCT area, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM spans),
wide AS (
    SELECT area, h AS ts,
           max(v) FILTER (WHERE series = 'price') AS price,
           max(v) FILTER (WHERE series = 'load_forecast') AS load_forecast,
           max(v) FILTER (WHERE series = 'actual_load') AS actual_load,
           max(v) FILTER (WHERE series = 'wind_onshore') AS wind_onshore,
           max(v) FILTER (WHERE series = 'wind_offshore') AS wind_offshore,
           max(v) FILTER (WHERE series = 'solar') AS solar
    FROM hourly GROUP BY ALL
),
panel AS (
    SELECT g.area, g.ts, w.price, w.load_forecast, w.actual_load, w.wind_onshore, w.wind_offshore, w.solar
    FROM grid g LEFT JOIN wide w ON g.area = w.area AND g.ts = w.ts
),
ffill AS (
    SELECT area, ts,
           last_value(price IGNORE NULLS) OVER w AS price,
           last_value(load_forecast IGNORE NULLS) OVER w AS load_forecast,
           last_value(actual_load IGNORE NULLS) OVER w AS actual_load,
           last_value(wind_onshore IGNORE NULLS) OVER w AS wind_onshore,
           last_value(wind_offshore IGNORE NULLS) OVER w AS wind_offshore,
           last_value(solar IGNORE NULLS) OVER w AS solar
    FROM panel
    WINDOW w AS (PARTITION BY area ORDER BY ts ROWS BETWEEN 24 PRECEDING AND CURRENT ROW)
),
clean AS (
    SELECT * FROM ffill
    WHERE price IS NOT NULL AND load_forecast IS NOT NULL AND actual_load IS NOT NULL
      AND wind_onshore IS NOT NULL AND wind_offshore IS NOT NULL AND solar IS NOT NULL
)"""

OBSERVATIONS_SQL = "WITH " + _OBSERVATIONS_CTE + "\nSELECT * FROM obs"

HOURLY_PANEL_SQL = "WITH " + _PANEL_CTE + "\nSELECT * FROM panel"

FORWARD_FILL_SQL = "WITH " + _PANEL_CTE + "\nSELECT * FROM ffill"

DROP_MISSING_SQL = "WITH " + _PANEL_CTE + """
SELECT * FROM panel
WHERE price IS NOT NULL AND load_forecast IS NOT NULL AND actual_load IS NOT NULL
  AND wind_onshore IS NOT NULL AND wind_offshore IS NOT NULL AND solar IS NOT NULL"""

FILL_ZERO_SQL = "WITH " + _PANEL_CTE + """
SELECT area, ts, coalesce(price, 0) AS price, coalesce(load_forecast, 0) AS load_forecast,
       coalesce(actual_load, 0) AS actual_load, coalesce(wind_onshore, 0) AS wind_onshore,
       coalesce(wind_offshore, 0) AS wind_offshore, coalesce(solar, 0) AS solar
FROM panel"""

CLEAN_PANEL_SQL = "WITH " + _PANEL_CTE + """
SELECT c.*, CASE WHEN c.ts <= timezone(a.tz, TIMESTAMP '2023-12-31 00:00:00') AT TIME ZONE 'UTC' THEN 'train'
                 WHEN c.ts <= timezone(a.tz, TIMESTAMP '2024-06-30 00:00:00') AT TIME ZONE 'UTC' THEN 'val'
                 ELSE 'test' END AS split
FROM clean c JOIN areas a ON c.area = a.area"""

PERSISTENCE_REPORT_SQL = "WITH " + _PANEL_CTE + """,
scored AS (
    SELECT area, price AS prediction, lead(price, 24) OVER (PARTITION BY area ORDER BY ts) AS label FROM clean
)
SELECT area, count(*) AS rows, avg(abs(label - prediction)) AS mae,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
       1 - avg((label - prediction) * (label - prediction)) / nullif(var_pop(label), 0) AS r2
FROM scored WHERE label IS NOT NULL GROUP BY area"""

LAST_TIMESTAMP_SQL = "WITH " + _OBSERVATIONS_CTE + """
SELECT area, series, max(ts) AS last_ts FROM obs GROUP BY area, series"""

SCAN_SERIES_SQL = "WITH " + _OBSERVATIONS_CTE + """
SELECT area, ts, value FROM obs WHERE series = 'price'"""

SCAN_RANGE_SQL = "WITH " + _OBSERVATIONS_CTE + """
SELECT ts, value FROM obs
WHERE area = 'NL-MAIN' AND series = 'price' AND ts >= TIMESTAMP '2024-06-01' AND ts < TIMESTAMP '2024-07-01'"""

SANITIZE_NONFINITE_SQL = """
SELECT area, feed, count(*) AS lines, count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(value)) AS n_nan,
       count(*) FILTER (WHERE value = 'inf'::DOUBLE) AS n_pos_inf,
       count(*) FILTER (WHERE value = '-inf'::DOUBLE) AS n_neg_inf
FROM feed_points GROUP BY area, feed"""

FETCH_REPORT_SQL = """
WITH landed AS (SELECT batch_id, count(DISTINCT line_no) AS n FROM feed_points GROUP BY batch_id)
SELECT b.area, b.feed, count(*) AS batches,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'partial') AS partial,
       count(*) FILTER (WHERE job = 'retry') AS retried,
       coalesce(sum(n_points), 0) AS reported,
       coalesce(sum(l.n), 0) AS landed,
       count(*) FILTER (WHERE job = 'correction') AS late_corrections
FROM feed_batches b LEFT JOIN landed l ON b.batch_id = l.batch_id
GROUP BY b.area, b.feed"""

_TRIALS_CTE = """
scored AS (
    SELECT DISTINCT study, trial, rmse, params FROM tuning_trials WHERE state = 'COMPLETE' AND rmse IS NOT NULL
)"""

TUNING_HISTORY_SQL = "WITH " + _TRIALS_CTE + """
SELECT study, trial, rmse,
       min(rmse) OVER (PARTITION BY study ORDER BY trial ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far
FROM scored"""

BEST_TRIAL_SQL = "WITH " + _TRIALS_CTE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY study ORDER BY rmse, trial) AS rn FROM scored)
SELECT study, trial, rmse, params FROM ranked WHERE rn = 1"""

MODEL_CATALOG_SQL = """
SELECT model_name, model_kind, horizon_h, len(features) AS n_features,
       coalesce(json_valid(params_json) AND ltrim(params_json) LIKE '{%', false) AS params_ok, saved_at
FROM model_bundles
WHERE has_model_file AND has_engine_file AND has_feature_file AND features IS NOT NULL AND len(features) > 0"""

INGEST_FEED_FILES_SQL = OBSERVATIONS_SQL
BUILD_HOURLY_PANEL_SQL = HOURLY_PANEL_SQL

_FREQUENCY_CTE = _OBSERVATIONS_CTE + r""",
gaps AS (
    SELECT area, series,
           epoch(ts) - epoch(lag(ts) OVER (PARTITION BY area, series ORDER BY ts)) AS gap
    FROM obs
),
gap_counts AS (
    SELECT area, series, gap, count(*) AS n FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
),
freq AS (
    SELECT s.area, s.series,
           coalesce((SELECT g.gap FROM gap_counts g WHERE g.area = s.area AND g.series = s.series
                     ORDER BY g.n DESC, g.gap LIMIT 1), 3600)::BIGINT AS step_s
    FROM (SELECT DISTINCT area, series FROM obs) s
)"""

INFER_FREQUENCY_SQL = "WITH " + _FREQUENCY_CTE + "\nSELECT area, series, step_s FROM freq"

COVERAGE_SQL = "WITH " + _FREQUENCY_CTE + """,
stored AS (
    SELECT area, series, count(DISTINCT ts) AS stored FROM obs
    WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2025-01-01' GROUP BY ALL
)
SELECT f.area, f.series,
       ceil((epoch(TIMESTAMP '2025-01-01') - epoch(TIMESTAMP '2024-01-01')) / f.step_s)::BIGINT AS expected,
       coalesce(s.stored, 0) AS stored,
       coalesce(s.stored, 0) / ceil((epoch(TIMESTAMP '2025-01-01') - epoch(TIMESTAMP '2024-01-01')) / f.step_s)
           AS coverage
FROM freq f LEFT JOIN stored s ON f.area = s.area AND f.series = s.series"""

MISSING_RANGES_SQL = "WITH " + _FREQUENCY_CTE + """,
grid AS (
    SELECT area, series,
           unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01' - INTERVAL 1 MICROSECOND,
                                  to_seconds(step_s))) AS ts
    FROM freq
),
missing AS (
    SELECT g.area, g.series, g.ts FROM grid g
    WHERE NOT EXISTS (SELECT 1 FROM obs o WHERE o.area = g.area AND o.series = g.series AND o.ts = g.ts)
),
marked AS (
    SELECT *, CASE WHEN epoch(ts) - epoch(lag(ts) OVER (PARTITION BY area, series ORDER BY ts)) <= 3600
                   THEN 0 ELSE 1 END AS brk
    FROM missing
),
islands AS (
    SELECT *, sum(brk) OVER (PARTITION BY area, series ORDER BY ts ROWS UNBOUNDED PRECEDING) AS isl FROM marked
)
SELECT area, series, min(ts) AS gap_start, max(ts) + INTERVAL 1 HOUR AS gap_end, count(*) AS n_missing
FROM islands GROUP BY area, series, isl"""

DATA_FRESHNESS_SQL = "WITH " + _OBSERVATIONS_CTE + """
SELECT area, series, max(ts) AS newest_ts,
       (epoch(TIMESTAMP '2025-01-01') - epoch(max(ts))) / 60.0 AS minutes,
       (epoch(TIMESTAMP '2025-01-01') - epoch(max(ts))) / 60.0 > 65 AS stale
FROM obs WHERE ts <= TIMESTAMP '2025-01-01' GROUP BY area, series"""

_CLEAN_LOCAL_CTE = _PANEL_CTE + """,
clean_local AS (
    SELECT c.area, c.ts, a.country, timezone(a.tz, c.ts AT TIME ZONE 'UTC') AS lt
    FROM clean c JOIN areas a ON c.area = a.area
)"""

CALENDAR_PARTS_SQL = "WITH " + _CLEAN_LOCAL_CTE + """
SELECT area, ts, hour(lt)::INT AS hour, isodow(lt)::INT - 1 AS day_of_week, month(lt)::INT AS month,
       dayofyear(lt)::INT AS day_of_year, quarter(lt)::INT AS quarter,
       CASE WHEN isodow(lt) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM clean_local"""

HOLIDAY_FLAGS_SQL = "WITH " + _CLEAN_LOCAL_CTE + """,
days AS (SELECT DISTINCT country, holiday_date FROM holidays WHERE kind = 'national')
SELECT c.area, c.ts,
       CASE WHEN EXISTS (SELECT 1 FROM days d WHERE d.country = c.country AND d.holiday_date = c.lt::DATE)
            THEN 1 ELSE 0 END AS is_holiday,
       CASE WHEN EXISTS (SELECT 1 FROM days d WHERE d.country = c.country
                         AND d.holiday_date = (timezone(a.tz, (c.ts + INTERVAL 24 HOUR) AT TIME ZONE 'UTC'))::DATE)
            THEN 1 ELSE 0 END AS is_pre_holiday,
       CASE WHEN EXISTS (SELECT 1 FROM days d WHERE d.country = c.country
                         AND d.holiday_date = (timezone(a.tz, (c.ts - INTERVAL 24 HOUR) AT TIME ZONE 'UTC'))::DATE)
            THEN 1 ELSE 0 END AS is_post_holiday
FROM clean_local c JOIN areas a ON c.area = a.area"""

LAG_FEATURES_SQL = "WITH " + _PANEL_CTE + """
SELECT area, ts, coalesce(price, 0) AS price_lag_0,
       coalesce(lag(price, 1) OVER w, 0) AS price_lag_1,
       coalesce(lag(price, 24) OVER w, 0) AS price_lag_24,
       coalesce(lag(price, 168) OVER w, 0) AS price_lag_168
FROM clean WINDOW w AS (PARTITION BY area ORDER BY ts)"""

SPLIT_SUMMARY_SQL = "WITH " + _PANEL_CTE + """,
tagged AS (
    SELECT c.area, c.ts,
           CASE WHEN c.ts <= timezone(a.tz, TIMESTAMP '2023-12-31 00:00:00') AT TIME ZONE 'UTC' THEN 'train'
                WHEN c.ts <= timezone(a.tz, TIMESTAMP '2024-06-30 00:00:00') AT TIME ZONE 'UTC' THEN 'val'
                ELSE 'test' END AS split
    FROM clean c JOIN areas a ON c.area = a.area
)
SELECT area, split, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows FROM tagged GROUP BY area, split"""

_PANEL_COLUMNS = ("price", "load_forecast", "actual_load", "wind_onshore", "wind_offshore", "solar")


def _interpolated(c: str, limit: int = 24) -> str:
    """One panel column linearly interpolated in row position, at most ``limit`` rows into a gap."""
    return f"""CASE WHEN {c} IS NOT NULL THEN {c}
            WHEN {c}_pi IS NULL THEN NULL
            WHEN pos - {c}_pi > {limit} THEN NULL
            WHEN {c}_ni IS NULL THEN {c}_pv
            ELSE {c}_pv + ({c}_nv - {c}_pv) * (pos - {c}_pi) / ({c}_ni - {c}_pi) END AS {c}"""


def _neighbours(c: str) -> str:
    """Previous and next non-NULL value and row position of one panel column."""
    return f"""last_value(CASE WHEN {c} IS NOT NULL THEN {c} END IGNORE NULLS) OVER back AS {c}_pv,
           last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER back AS {c}_pi,
           first_value(CASE WHEN {c} IS NOT NULL THEN {c} END IGNORE NULLS) OVER ahead AS {c}_nv,
           first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER ahead AS {c}_ni"""


INTERPOLATE_LINEAR_SQL = "WITH " + _PANEL_CTE + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY ts) AS pos FROM panel),
around AS (
    SELECT area, ts, pos, """ + ", ".join(_PANEL_COLUMNS) + """,
           """ + ",\n           ".join(_neighbours(c) for c in _PANEL_COLUMNS) + """
    FROM numbered
    WINDOW back AS (PARTITION BY area ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           ahead AS (PARTITION BY area ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT area, ts,
       """ + ",\n       ".join(_interpolated(c) for c in _PANEL_COLUMNS) + """
FROM around"""

OUTLIERS_IQR_SQL = "WITH " + _PANEL_CTE + """,
q AS (
    SELECT area, quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.75) AS p75
    FROM panel WHERE price IS NOT NULL GROUP BY area
)
SELECT p.area, p.ts, p.price AS value,
       coalesce(p.price < q.p25 - 3 * (q.p75 - q.p25) OR p.price > q.p75 + 3 * (q.p75 - q.p25), false) AS is_outlier
FROM panel p LEFT JOIN q ON p.area = q.area"""

_TRAINING_POSITIONS_CTE = _PANEL_CTE + """,
labelled AS (
    SELECT area, ts, lead(price, 24) OVER (PARTITION BY area ORDER BY ts) AS label FROM clean
),
positions AS (
    SELECT area, ts, row_number() OVER (PARTITION BY area ORDER BY ts) - 1 AS pos,
           count(*) OVER (PARTITION BY area) AS n
    FROM labelled WHERE label IS NOT NULL
),
folds AS (SELECT unnest(range(1, 6)) AS fold)"""

CV_FOLDS_FIXED_SQL = "WITH " + _TRAINING_POSITIONS_CTE + """,
bounds AS (
    SELECT p.*, f.fold, (p.n - 168) // 5 AS step FROM positions p CROSS JOIN folds f
)
SELECT area, fold::INT AS fold, ts,
       CASE WHEN pos < fold * step THEN 'train' ELSE 'test' END AS role
FROM bounds
WHERE step >= 1 AND pos < fold * step + 168"""

CV_FOLDS_EQUAL_SQL = "WITH " + _TRAINING_POSITIONS_CTE + """,
bounds AS (
    SELECT p.*, f.fold, p.n // 6 AS size FROM positions p CROSS JOIN folds f
)
SELECT area, fold::INT AS fold, ts,
       CASE WHEN pos < n - (5 - fold + 1) * size THEN 'train' ELSE 'test' END AS role
FROM bounds
WHERE size >= 1 AND pos < n - (5 - fold + 1) * size + size"""

_RESIDUALS_CTE = _PANEL_CTE + """,
lagged AS (
    SELECT c.area, c.ts, c.price AS price_lag_0,
           coalesce(lag(c.price, 168) OVER w, 0) AS price_lag_168,
           lead(c.price, 24) OVER w AS label,
           CASE WHEN c.ts <= timezone(a.tz, TIMESTAMP '2023-12-31 00:00:00') AT TIME ZONE 'UTC' THEN 'train'
                WHEN c.ts <= timezone(a.tz, TIMESTAMP '2024-06-30 00:00:00') AT TIME ZONE 'UTC' THEN 'val'
                ELSE 'test' END AS split
    FROM clean c JOIN areas a ON c.area = a.area
    WINDOW w AS (PARTITION BY c.area ORDER BY c.ts)
),
residuals AS (
    SELECT area, 'persistence_24h' AS model, ts, split, label, price_lag_0 AS prediction,
           label - price_lag_0 AS residual
    FROM lagged WHERE label IS NOT NULL
    UNION ALL
    SELECT area, 'persistence_168h' AS model, ts, split, label, price_lag_168 AS prediction,
           label - price_lag_168 AS residual
    FROM lagged WHERE label IS NOT NULL
)"""

RESIDUAL_TABLE_SQL = "WITH " + _RESIDUALS_CTE + "\nSELECT * FROM residuals"

FORECAST_METRICS_SQL = "WITH " + _RESIDUALS_CTE + """,
pairs AS (SELECT *, label - prediction AS e FROM residuals WHERE label IS NOT NULL AND prediction IS NOT NULL)
SELECT area, model, split, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       100 * avg(abs(e / label)) FILTER (WHERE label <> 0) AS mape,
       count(*) FILTER (WHERE label = 0) AS n_zero_actuals,
       1 - avg(e * e) / nullif(var_pop(label), 0) AS r2
FROM pairs GROUP BY area, model, split"""

ERROR_BY_HOUR_SQL = "WITH " + _RESIDUALS_CTE + """
SELECT r.area, r.model, hour(timezone(a.tz, r.ts AT TIME ZONE 'UTC'))::INT AS hour,
       avg(abs(r.residual)) AS mae, count(*) AS rows
FROM residuals r JOIN areas a ON r.area = a.area
GROUP BY ALL"""

PREDICTION_PROFILE_SQL = "WITH " + _RESIDUALS_CTE + """
SELECT area, model, avg(prediction) AS mean, stddev_pop(prediction) AS std, min(prediction) AS min,
       max(prediction) AS max, count(DISTINCT prediction) AS n_distinct
FROM residuals WHERE prediction IS NOT NULL GROUP BY area, model"""

DESCRIBE_COLUMNS_SQL = "WITH " + _PANEL_CTE + """,
long AS (UNPIVOT panel ON """ + ", ".join(_PANEL_COLUMNS) + """ INTO NAME "column" VALUE v),
present AS (SELECT DISTINCT area FROM panel),
names AS (SELECT unnest(['""" + "', '".join(_PANEL_COLUMNS) + """']) AS "column"),
stats AS (
    SELECT area, "column", count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
           quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS p75,
           max(v) AS max
    FROM long GROUP BY area, "column"
)
SELECT p.area, n."column", coalesce(s.n, 0) AS n, s.mean, s.std, s.min, s.p25, s.median, s.p75, s.max
FROM present p CROSS JOIN names n LEFT JOIN stats s ON s.area = p.area AND s."column" = n."column\""""

LAG_ALIGNMENT_AUDIT_SQL = "WITH " + _PANEL_CTE + """,
pairs AS (
    SELECT area, epoch(ts) - epoch(lag(ts, 168) OVER (PARTITION BY area ORDER BY ts)) AS span FROM clean
)
SELECT area, count(span) AS checked, count(*) FILTER (WHERE span <> 168 * 3600) AS misaligned,
       CASE WHEN count(span) > 0 THEN 1 - (count(*) FILTER (WHERE span <> 168 * 3600)) / count(span) END
           AS aligned_share
FROM pairs GROUP BY area"""

LOCALIZE_TIME_SQL = "WITH " + _OBSERVATIONS_CTE + """,
local AS (
    SELECT o.area, o.series, o.ts, timezone(a.tz, o.ts AT TIME ZONE 'UTC') AS local_ts
    FROM obs o JOIN areas a ON o.area = a.area
),
offsets AS (SELECT *, ((epoch(local_ts) - epoch(ts)) / 60)::INT AS utc_offset_min FROM local)
SELECT area, series, ts, local_ts, utc_offset_min,
       strftime(local_ts, '%Y-%m-%dT%H:%M:%S') || CASE WHEN utc_offset_min < 0 THEN '-' ELSE '+' END
           || lpad((abs(utc_offset_min) // 60)::VARCHAR, 2, '0') || ':'
           || lpad((abs(utc_offset_min) % 60)::VARCHAR, 2, '0') AS iso_text
FROM offsets"""
