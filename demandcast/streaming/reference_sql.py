"""Reference SQL (DuckDB dialect) for the final tables of the streaming and merge jobs."""

from demandcast.plans import energy_sql, infrastructure_sql

# Final hourly totals from on-time rows only (late: more than 2 hours after the hour ends).
STREAM_HOURLY_REQUESTS = """
WITH r AS (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
                  time_bucket(INTERVAL 1 HOUR, timestamp) AS hour FROM request_counts),
on_time AS (SELECT * FROM r WHERE date_diff('microsecond', hour + INTERVAL 1 HOUR, received_at) <= 7200000000),
win AS (SELECT balancer, timestamp, hour, v FROM (
          SELECT *, row_number() OVER (PARTITION BY balancer, timestamp ORDER BY received_at DESC, v DESC NULLS LAST) AS rn
          FROM on_time) WHERE rn = 1)
SELECT balancer, hour, coalesce(sum(v), 0)::DOUBLE AS y, count(*)::BIGINT AS n_slots FROM win GROUP BY ALL"""

STREAM_HOURLY_POWER = energy_sql.HOURLY_POWER_MEAN

UPSERT_REQUEST_CORRECTIONS = (
    "SELECT balancer, timestamp, value, received_at FROM (" + infrastructure_sql.INGEST_REQUEST_COUNTS + ")"
)

# Each day's rows come from the last extract (in sheet order) that has any line on that day.
UPSERT_DAILY_UNITS = """
WITH kept AS (SELECT * FROM retail_lines
              WHERE NOT starts_with(invoice, 'C') AND quantity > 0 AND price > 0 AND NOT isnan(price)),
covered AS (SELECT DISTINCT sheet, date_trunc('day', invoice_date)::DATE AS day FROM retail_lines WHERE invoice_date IS NOT NULL),
winner AS (SELECT day, max(sheet) AS sheet FROM covered GROUP BY day),
tot AS (SELECT sheet, stock_code, date_trunc('day', invoice_date)::DATE AS day, sum(quantity)::BIGINT AS units
        FROM kept GROUP BY ALL)
SELECT stock_code, day, units FROM tot JOIN winner USING (sheet, day)"""
