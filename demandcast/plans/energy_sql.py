"""Reference SQL (DuckDB dialect) for the household power jobs, over ``power_readings``."""

from demandcast.plans.feature_sql import direct_pairs, feature_names, feature_select

_MEASURES = [
    "global_active_power", "global_reactive_power", "voltage", "global_intensity",
    "sub_metering_1", "sub_metering_2", "sub_metering_3",
]
_LAGS, _WIDTHS, _CAL = (1, 2, 3, 6, 12, 24, 48, 168), (6, 24), ("hour", "dow", "is_weekend")
_NAMES = feature_names(_LAGS, _WIDTHS, _CAL)


def _value(m: str) -> str:
    return f"CASE WHEN trim({m}) IN ('?', '') THEN NULL ELSE try_cast(trim({m}) AS DOUBLE) END"


def _bad(m: str) -> str:
    return f"({m} IS NOT NULL AND trim({m}) NOT IN ('?', '') AND try_cast(trim({m}) AS DOUBLE) IS NULL)"


_TS = "try_strptime(trim(date) || ' ' || trim(time), '%d/%m/%Y %H:%M:%S')"

_PARSED = f"""
parsed AS (
  SELECT meter, {_TS} AS ts, {', '.join(f'{_value(m)} AS {m}' for m in _MEASURES)}
  FROM power_readings
  WHERE {_TS} IS NOT NULL AND NOT ({' OR '.join(_bad(m) for m in _MEASURES)}))"""

_HOURLY = """
hourly AS (
  SELECT meter, time_bucket(INTERVAL 1 HOUR, ts) AS ts, avg(global_active_power) AS y,
         count(global_active_power)::BIGINT AS n_readings
  FROM parsed GROUP BY ALL HAVING count(global_active_power) > 0)"""

_RECENT = """
kept AS (SELECT meter, ts, y FROM (
           SELECT *, row_number() OVER (PARTITION BY meter ORDER BY ts DESC) AS rn FROM hourly) WHERE rn <= 2160),
bounds AS (SELECT meter, min(ts) AS a, max(ts) AS z FROM kept GROUP BY meter),
slots AS (SELECT meter, unnest(generate_series(a, z, INTERVAL 1 HOUR)) AS ts FROM bounds),
grid AS (SELECT s.meter, s.ts, k.y AS value, row_number() OVER (PARTITION BY s.meter ORDER BY s.ts) - 1 AS i
         FROM slots s LEFT JOIN kept k ON s.meter = k.meter AND s.ts = k.ts),
links AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN i END IGNORE NULLS) OVER wp AS i0,
    last_value(value IGNORE NULLS) OVER wp AS a,
    first_value(CASE WHEN value IS NOT NULL THEN i END IGNORE NULLS) OVER wf AS i1,
    first_value(value IGNORE NULLS) OVER wf AS b
  FROM grid
  WINDOW wp AS (PARTITION BY meter ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wf AS (PARTITION BY meter ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
recent AS (
  SELECT meter, ts, value IS NULL AS is_imputed,
    CASE WHEN value IS NOT NULL THEN value WHEN a IS NULL THEN NULL WHEN b IS NULL THEN a
         ELSE a + (b - a) * (i - i0) / (i1 - i0) END AS y
  FROM links)"""

_SPLIT = """
split AS (SELECT meter, ts, y, is_imputed, is_test,
                 max(CASE WHEN NOT is_test THEN ts END) OVER (PARTITION BY meter) AS origin
          FROM (SELECT *, row_number() OVER (PARTITION BY meter ORDER BY ts DESC) <= 48 AS is_test FROM recent))"""

_SNAIVE = """
snaive AS (
  SELECT o.meter, r.h::INTEGER AS h, o.origin + r.h * INTERVAL 1 HOUR AS ts, s.y AS yhat
  FROM (SELECT DISTINCT meter, origin FROM split WHERE origin IS NOT NULL) o CROSS JOIN range(1, 49) r(h)
  LEFT JOIN split s ON s.meter = o.meter AND NOT s.is_test
       AND s.ts = o.origin + (r.h - 24 * ceil(r.h / 24.0)::INTEGER) * INTERVAL 1 HOUR)"""

_FT = f"""
ft AS ({feature_select('recent', ['meter'], _LAGS, _WIDTHS, _CAL)})"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


INGEST_POWER_READINGS = _with(_PARSED) + "SELECT * FROM parsed"

POWER_VALID_MINUTES = _with(_PARSED) + "SELECT meter, ts, global_active_power AS y FROM parsed WHERE global_active_power IS NOT NULL"

HOURLY_POWER_MEAN = _with(_PARSED, _HOURLY) + "SELECT meter, ts, y, n_readings FROM hourly"

RECENT_POWER_HOURS = _with(_PARSED, _HOURLY, _RECENT) + "SELECT meter, ts, y, is_imputed FROM recent"

SERIES_EXTENT_POWER = _with(_PARSED, _HOURLY) + """
SELECT p.meter, count(*)::BIGINT AS n_rows, count(global_active_power)::BIGINT AS n_valid,
       min(CASE WHEN global_active_power IS NOT NULL THEN p.ts END) AS first_ts,
       max(CASE WHEN global_active_power IS NOT NULL THEN p.ts END) AS last_ts,
       coalesce(any_value(h.n_hours), 0)::BIGINT AS n_hours
FROM parsed p LEFT JOIN (SELECT meter, count(*) AS n_hours FROM hourly GROUP BY meter) h USING (meter)
GROUP BY p.meter"""

DESCRIBE_HOURLY_POWER = _with(_PARSED, _HOURLY) + """
SELECT meter, count(y)::BIGINT AS count, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min,
       quantile_cont(y, 0.25) AS q25, quantile_cont(y, 0.5) AS q50, quantile_cont(y, 0.75) AS q75, max(y) AS max
FROM hourly GROUP BY meter"""

HOLDOUT_SPLIT_POWER = _with(_PARSED, _HOURLY, _RECENT, _SPLIT) + "SELECT meter, ts, y, is_imputed, is_test, origin FROM split"

SAME_HOUR_YESTERDAY_POWER = _with(_PARSED, _HOURLY, _RECENT) + """
SELECT a.meter, a.ts, a.y, b.y AS y_prev
FROM recent a LEFT JOIN recent b ON a.meter = b.meter AND b.ts = a.ts - INTERVAL 24 HOUR"""

SEASONAL_NAIVE_ENERGY = _with(_PARSED, _HOURLY, _RECENT, _SPLIT, _SNAIVE) + "SELECT meter, h, ts, yhat FROM snaive"

BASELINE_SCORES_ENERGY = _with(_PARSED, _HOURLY, _RECENT, _SPLIT, _SNAIVE) + """
SELECT a.meter, count(f.yhat)::BIGINT AS n,
  CASE WHEN count(f.yhat) = count(*) THEN avg(abs(a.y - f.yhat)) END AS mae,
  CASE WHEN count(f.yhat) = count(*) THEN sqrt(avg((a.y - f.yhat) * (a.y - f.yhat))) END AS rmse,
  CASE WHEN count(f.yhat) = count(*) AND sum(abs(a.y)) <> 0 THEN 100 * sum(abs(a.y - f.yhat)) / sum(abs(a.y)) END AS wape
FROM split a LEFT JOIN snaive f ON a.meter = f.meter AND a.ts = f.ts
WHERE a.is_test AND a.origin IS NOT NULL
GROUP BY a.meter"""

FEATURE_TABLE_ENERGY = _with(_PARSED, _HOURLY, _RECENT, _FT) + "SELECT * FROM ft"

DIRECT_TRAINING_SET_ENERGY = _with(_PARSED, _HOURLY, _RECENT, _FT, direct_pairs("ft", ["meter"], _NAMES, 48, strict=True))

ORIGIN_FEATURE_ROWS = _with(_PARSED, _HOURLY, _RECENT, _SPLIT, _FT) + f"""
SELECT f.meter, f.ts, {', '.join('f.' + n for n in _NAMES)}
FROM ft f JOIN (SELECT DISTINCT meter, origin FROM split WHERE origin IS NOT NULL) o
  ON f.meter = o.meter AND f.ts = o.origin"""
