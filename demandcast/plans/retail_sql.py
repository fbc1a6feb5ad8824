"""Reference SQL (DuckDB dialect) for the retail jobs, over ``retail_lines``."""

from demandcast.plans.feature_sql import direct_pairs, feature_names, feature_select

_LAGS, _WIDTHS, _CAL = (1, 2, 3, 7, 14, 21, 28), (7, 14), ("dow", "is_weekend", "month", "day")
_NAMES = feature_names(_LAGS, _WIDTHS, _CAL)

_KEPT = """
kept AS (SELECT * FROM retail_lines
         WHERE NOT starts_with(invoice, 'C') AND quantity > 0 AND price > 0 AND NOT isnan(price))"""

_DAILY = """
span AS (SELECT greatest(min(date_trunc('day', invoice_date)), TIMESTAMP '2010-01-01') AS a,
                least(max(date_trunc('day', invoice_date)), TIMESTAMP '2011-11-30') AS z FROM kept),
days AS (SELECT unnest(generate_series(a, z, INTERVAL 1 DAY)) AS ts FROM span),
tot AS (SELECT date_trunc('day', invoice_date)::TIMESTAMP AS ts, sum(quantity)::DOUBLE AS y FROM kept GROUP BY 1),
daily AS (SELECT days.ts, coalesce(tot.y, 0)::DOUBLE AS y FROM days LEFT JOIN tot USING (ts))"""

_SPLIT = """
split AS (SELECT ts, y, is_test, max(CASE WHEN NOT is_test THEN ts END) OVER () AS origin
          FROM (SELECT *, row_number() OVER (ORDER BY ts DESC) <= 14 AS is_test FROM daily))"""

_SNAIVE = """
snaive AS (
  SELECT r.h::INTEGER AS h, o.origin + r.h * INTERVAL 1 DAY AS ts, s.y AS yhat
  FROM (SELECT DISTINCT origin FROM split WHERE origin IS NOT NULL) o CROSS JOIN range(1, 15) r(h)
  LEFT JOIN split s ON s.ts = o.origin + (r.h - 7 * ceil(r.h / 7.0)::INTEGER) * INTERVAL 1 DAY AND NOT s.is_test)"""


def _by(key: str) -> str:
    return f"""
days AS (SELECT unnest(generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2011-11-30', INTERVAL 1 DAY)) AS ts),
inrange AS (SELECT * FROM kept WHERE invoice_date >= TIMESTAMP '2010-01-01' AND invoice_date < TIMESTAMP '2011-12-01'),
tot AS (SELECT {key}, date_trunc('day', invoice_date)::TIMESTAMP AS ts, sum(quantity)::DOUBLE AS y FROM inrange GROUP BY ALL),
keys AS (SELECT DISTINCT {key} FROM inrange),
daily AS (SELECT k.{key}, d.ts, coalesce(t.y, 0)::DOUBLE AS y
          FROM keys k CROSS JOIN days d LEFT JOIN tot t ON t.{key} = k.{key} AND t.ts = d.ts)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_ALL_COLS = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"

COMBINE_RETAIL_EXTRACTS = f"SELECT {_ALL_COLS} FROM retail_lines"

CLEAN_RETAIL_LINES = _with(_KEPT) + f"SELECT {_ALL_COLS}, sheet FROM kept"

DROP_CANCELLATIONS = f"SELECT {_ALL_COLS}, sheet FROM retail_lines WHERE NOT starts_with(invoice, 'C')"

KEEP_POSITIVE_LINES = f"SELECT {_ALL_COLS}, sheet FROM retail_lines WHERE quantity > 0 AND price > 0 AND NOT isnan(price)"

DAILY_UNITS_SOLD = _with(_KEPT, _DAILY) + "SELECT ts, y FROM daily"

DAILY_UNITS_BY_STOCK_CODE = _with(_KEPT, _by("stock_code")) + "SELECT stock_code, ts, y FROM daily"

DAILY_UNITS_BY_COUNTRY = _with(_KEPT, _by("country")) + "SELECT country, ts, y FROM daily"

DESCRIBE_DAILY_UNITS = _with(_KEPT, _DAILY) + """
SELECT count(y)::BIGINT AS count, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min,
       quantile_cont(y, 0.25) AS q25, quantile_cont(y, 0.5) AS q50, quantile_cont(y, 0.75) AS q75, max(y) AS max
FROM daily"""

SEASONAL_NAIVE_RETAIL = _with(_KEPT, _DAILY, _SPLIT, _SNAIVE) + "SELECT h, ts, yhat FROM snaive"

SEASONAL_NAIVE_REFERENCE_MODE = _with(_KEPT, _DAILY, _SPLIT) + """
SELECT r.h::INTEGER AS h, o.origin + r.h * INTERVAL 1 DAY AS ts, s.y AS yhat
FROM (SELECT DISTINCT origin FROM split WHERE origin IS NOT NULL) o CROSS JOIN range(1, 15) r(h)
LEFT JOIN split s ON s.ts = o.origin + (r.h - 7) * INTERVAL 1 DAY"""

_SCORE = """
SELECT count(f.yhat)::BIGINT AS n,
  CASE WHEN count(f.yhat) = count(*) THEN avg(abs(a.y - f.yhat)) END AS mae,
  CASE WHEN count(f.yhat) = count(*) THEN sqrt(avg((a.y - f.yhat) * (a.y - f.yhat))) END AS rmse,
  CASE WHEN count(f.yhat) = count(*) AND sum(abs(a.y)) <> 0 THEN 100 * sum(abs(a.y - f.yhat)) / sum(abs(a.y)) END AS wape
FROM split a LEFT JOIN snaive f ON a.ts = f.ts
WHERE a.is_test AND a.origin IS NOT NULL"""

BASELINE_SCORES_RETAIL = _with(_KEPT, _DAILY, _SPLIT, _SNAIVE) + _SCORE


def _weekly_scores(key: str) -> str:
    return _with(_KEPT, _by(key)) + f""",
split AS (SELECT {key}, ts, y, is_test,
                 max(CASE WHEN NOT is_test THEN ts END) OVER (PARTITION BY {key}) AS origin
          FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY ts DESC) <= 14 AS is_test FROM daily)),
snaive AS (
  SELECT o.{key}, o.origin + r.h * INTERVAL 1 DAY AS ts, s.y AS yhat
  FROM (SELECT DISTINCT {key}, origin FROM split WHERE origin IS NOT NULL) o CROSS JOIN range(1, 15) r(h)
  LEFT JOIN split s ON s.{key} = o.{key} AND NOT s.is_test
       AND s.ts = o.origin + (r.h - 7 * ceil(r.h / 7.0)::INTEGER) * INTERVAL 1 DAY)
SELECT a.{key}, count(f.yhat)::BIGINT AS n,
  CASE WHEN count(f.yhat) = count(*) THEN avg(abs(a.y - f.yhat)) END AS mae,
  CASE WHEN count(f.yhat) = count(*) THEN sqrt(avg((a.y - f.yhat) * (a.y - f.yhat))) END AS rmse,
  CASE WHEN count(f.yhat) = count(*) AND sum(abs(a.y)) <> 0 THEN 100 * sum(abs(a.y - f.yhat)) / sum(abs(a.y)) END AS wape
FROM split a LEFT JOIN snaive f ON a.{key} = f.{key} AND a.ts = f.ts
WHERE a.is_test AND a.origin IS NOT NULL
GROUP BY a.{key}"""


BASELINE_SCORES_BY_STOCK_CODE = _weekly_scores("stock_code")

BASELINE_SCORES_BY_COUNTRY = _weekly_scores("country")

_FT = f"""
ft AS ({feature_select('daily', [], _LAGS, _WIDTHS, _CAL)})"""

FEATURE_TABLE_RETAIL = _with(_KEPT, _DAILY, _FT) + "SELECT * FROM ft"

DIRECT_TRAINING_SET_RETAIL = _with(_KEPT, _DAILY, _FT, direct_pairs("ft", [], _NAMES, 14, strict=True))

DIRECT_TRAINING_SET_REFERENCE_MODE = _with(_KEPT, _DAILY, _FT, direct_pairs("ft", [], _NAMES, 14, strict=False))
