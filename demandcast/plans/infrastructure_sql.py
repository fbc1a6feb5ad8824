"""Reference SQL (DuckDB dialect) for the request-count jobs.

Each constant states, over the raw ``request_counts`` table, what one job
returns.  Tests run them in DuckDB and compare with the Spark jobs.
"""

# Current value per (balancer, timestamp): latest received_at, then the
# largest value, NULL (and NaN) lowest.
_CURRENT = """
cur AS (
  SELECT balancer, timestamp, v AS value, received_at, n_rows FROM (
    SELECT balancer, timestamp, received_at,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
           count(*) OVER (PARTITION BY balancer, timestamp) AS n_rows,
           row_number() OVER (PARTITION BY balancer, timestamp
                              ORDER BY received_at DESC, v DESC NULLS LAST) AS rn
    FROM request_counts) WHERE rn = 1)"""

# 5-minute grid anchored at each balancer's first timestamp; off-grid rows dropped.
_GRID = """
first_ts AS (SELECT balancer, min(timestamp) AS f FROM cur GROUP BY balancer),
on_grid AS (
  SELECT c.balancer, c.timestamp AS ts, c.value
  FROM cur c JOIN first_ts USING (balancer)
  WHERE date_diff('microsecond', first_ts.f, c.timestamp) % 300000000 = 0),
bounds AS (SELECT balancer, min(ts) AS a, max(ts) AS z FROM on_grid GROUP BY balancer),
slots AS (SELECT balancer, unnest(generate_series(a, z, INTERVAL 5 MINUTE)) AS ts FROM bounds),
grid AS (
  SELECT s.balancer, s.ts, o.value, o.ts IS NOT NULL AS is_observed,
         row_number() OVER (PARTITION BY s.balancer ORDER BY s.ts) - 1 AS i
  FROM slots s LEFT JOIN on_grid o ON s.balancer = o.balancer AND s.ts = o.ts)"""

# Linear interpolation over position; leading NULLs stay, trailing carry forward.
_FILLED = """
links AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN i END IGNORE NULLS) OVER wp AS i0,
    last_value(value IGNORE NULLS) OVER wp AS a,
    first_value(CASE WHEN value IS NOT NULL THEN i END IGNORE NULLS) OVER wf AS i1,
    first_value(value IGNORE NULLS) OVER wf AS b
  FROM grid
  WINDOW wp AS (PARTITION BY balancer ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wf AS (PARTITION BY balancer ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
filled AS (
  SELECT balancer, ts, value IS NULL AS is_imputed,
    CASE WHEN value IS NOT NULL THEN value
         WHEN a IS NULL THEN NULL
         WHEN b IS NULL THEN a
         ELSE a + (b - a) * (i - i0) / (i1 - i0) END AS value
  FROM links)"""

_HOURLY = """
hourly AS (
  SELECT balancer, time_bucket(INTERVAL 1 HOUR, ts) AS ts, coalesce(sum(value), 0)::DOUBLE AS y
  FROM filled GROUP BY ALL)"""

_SPLIT = """
split AS (
  SELECT balancer, ts, y, is_test,
         max(CASE WHEN NOT is_test THEN ts END) OVER (PARTITION BY balancer) AS origin
  FROM (SELECT *, row_number() OVER (PARTITION BY balancer ORDER BY ts DESC) <= 48 AS is_test
        FROM hourly))"""

_NAIVE = """
naive AS (
  SELECT s.balancer, h::INTEGER AS h, s.origin + h * INTERVAL 1 HOUR AS ts, s.y AS yhat
  FROM split s, range(1, 49) r(h)
  WHERE s.ts = s.origin)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


INGEST_REQUEST_COUNTS = _with(_CURRENT) + "SELECT balancer, timestamp, value, received_at, n_rows::BIGINT AS n_rows FROM cur"

REQUEST_GRID_5MIN = _with(_CURRENT, _GRID) + "SELECT balancer, ts, value, is_observed FROM grid"

REQUEST_GRID_INTERPOLATED = _with(_CURRENT, _GRID, _FILLED) + "SELECT balancer, ts, value, is_imputed FROM filled"

HOURLY_REQUEST_TOTALS = _with(_CURRENT, _GRID, _FILLED, _HOURLY) + "SELECT balancer, ts, y FROM hourly"

SERIES_EXTENT_REQUESTS = _with(_CURRENT, _GRID) + """
SELECT r.balancer, count(*)::BIGINT AS n_rows, count(DISTINCT r.timestamp)::BIGINT AS n_timestamps,
       count(*) FILTER (WHERE r.value IS NULL OR isnan(r.value))::BIGINT AS n_null,
       min(r.timestamp) AS first_ts, max(r.timestamp) AS last_ts,
       coalesce(any_value(g.n_grid), 0)::BIGINT AS n_grid
FROM request_counts r
LEFT JOIN (SELECT balancer, count(*) AS n_grid FROM grid GROUP BY balancer) g USING (balancer)
GROUP BY r.balancer"""

DESCRIBE_HOURLY_REQUESTS = _with(_CURRENT, _GRID, _FILLED, _HOURLY) + """
SELECT balancer, count(y)::BIGINT AS count, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min,
       quantile_cont(y, 0.25) AS q25, quantile_cont(y, 0.5) AS q50, quantile_cont(y, 0.75) AS q75,
       max(y) AS max
FROM hourly GROUP BY balancer"""

HOLDOUT_SPLIT_REQUESTS = _with(_CURRENT, _GRID, _FILLED, _HOURLY, _SPLIT) + "SELECT balancer, ts, y, is_test, origin FROM split"

NAIVE_FORECAST_REQUESTS = _with(_CURRENT, _GRID, _FILLED, _HOURLY, _SPLIT, _NAIVE) + "SELECT balancer, h, ts, yhat FROM naive"

BASELINE_SCORES_INFRASTRUCTURE = _with(_CURRENT, _GRID, _FILLED, _HOURLY, _SPLIT, _NAIVE) + """
SELECT a.balancer, count(n.yhat)::BIGINT AS n,
  CASE WHEN count(n.yhat) = count(*) THEN avg(abs(a.y - n.yhat)) END AS mae,
  CASE WHEN count(n.yhat) = count(*) THEN sqrt(avg((a.y - n.yhat) * (a.y - n.yhat))) END AS rmse,
  CASE WHEN count(n.yhat) = count(*) THEN 100 * avg(abs(a.y - n.yhat) / greatest(abs(a.y), 0.001)) END AS mape
FROM split a LEFT JOIN naive n ON a.balancer = n.balancer AND a.ts = n.ts
WHERE a.is_test AND a.origin IS NOT NULL
GROUP BY a.balancer"""

FUTURE_TIMESTAMPS = _with(_CURRENT, _GRID, _FILLED, _HOURLY) + """
SELECT balancer, h::INTEGER AS h, origin, origin + h * INTERVAL 1 HOUR AS ts
FROM (SELECT balancer, max(ts) AS origin FROM hourly GROUP BY balancer), range(1, 49) r(h)"""

LATE_REQUEST_ROWS = """
SELECT balancer, timestamp, value, received_at,
       floor(date_diff('microsecond', time_bucket(INTERVAL 1 HOUR, timestamp) + INTERVAL 1 HOUR, received_at) / 1e6)::BIGINT AS lateness
FROM request_counts
WHERE date_diff('microsecond', time_bucket(INTERVAL 1 HOUR, timestamp) + INTERVAL 1 HOUR, received_at) > 7200000000"""
