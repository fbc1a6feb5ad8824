"""Reference SQL (DuckDB dialect) for the event-count check, over ``events``."""

EVENTS_HOURLY_SEASONAL_NAIVE = """
WITH counts AS (
  SELECT event_type, time_bucket(INTERVAL 1 HOUR, ts) AS ts, count(*)::DOUBLE AS y
  FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
spans AS (SELECT event_type, min(ts) AS a, max(ts) AS z FROM counts GROUP BY event_type),
grid AS (SELECT event_type, unnest(generate_series(a, z, INTERVAL 1 HOUR)) AS ts FROM spans),
hourly AS (SELECT g.event_type, g.ts, coalesce(c.y, 0) AS y
           FROM grid g LEFT JOIN counts c ON c.event_type = g.event_type AND c.ts = g.ts),
split AS (SELECT event_type, ts, y, is_test, max(CASE WHEN NOT is_test THEN ts END) OVER (PARTITION BY event_type) AS origin
          FROM (SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY ts DESC) <= 48 AS is_test FROM hourly)),
snaive AS (
  SELECT o.event_type, o.origin + r.h * INTERVAL 1 HOUR AS ts, s.y AS yhat
  FROM (SELECT DISTINCT event_type, origin FROM split WHERE origin IS NOT NULL) o CROSS JOIN range(1, 49) r(h)
  LEFT JOIN split s ON s.event_type = o.event_type AND NOT s.is_test
       AND s.ts = o.origin + (r.h - 24 * ceil(r.h / 24.0)::INTEGER) * INTERVAL 1 HOUR)
SELECT a.event_type, count(f.yhat)::BIGINT AS n,
  CASE WHEN count(f.yhat) = count(*) THEN avg(abs(a.y - f.yhat)) END AS mae,
  CASE WHEN count(f.yhat) = count(*) THEN sqrt(avg((a.y - f.yhat) * (a.y - f.yhat))) END AS rmse,
  CASE WHEN count(f.yhat) = count(*) AND sum(abs(a.y)) <> 0 THEN 100 * sum(abs(a.y - f.yhat)) / sum(abs(a.y)) END AS wape
FROM split a LEFT JOIN snaive f ON a.event_type = f.event_type AND a.ts = f.ts
WHERE a.is_test AND a.origin IS NOT NULL
GROUP BY a.event_type"""
