"""Reference SQL (DuckDB dialect) for scoring submitted forecasts."""

from demandcast.plans.infrastructure_sql import (
    _CURRENT,
    _FILLED,
    _GRID,
    _HOURLY,
    _NAIVE,
    _SPLIT,
    _with,
)

_ALIGNED = """
cur_fc AS (
  SELECT balancer, model, ts, yhat FROM (
    SELECT *, row_number() OVER (PARTITION BY balancer, model, ts ORDER BY submitted_at DESC, forecast_id DESC) AS rn
    FROM submitted_forecasts) WHERE rn = 1),
test AS (SELECT balancer, ts, y FROM split WHERE is_test),
pairs AS (SELECT DISTINCT balancer, model FROM cur_fc),
aligned AS (
  SELECT t.balancer, p.model, t.ts, t.y, f.yhat
  FROM test t JOIN pairs p ON t.balancer = p.balancer
  LEFT JOIN cur_fc f ON f.balancer = t.balancer AND f.model = p.model AND f.ts = t.ts)"""

_BOARD = """
board AS (
  SELECT u.balancer, u.model, coalesce(s.n, 0)::BIGINT AS n, u.n_unmatched, s.mae, s.rmse, s.mape, s.wape
  FROM (SELECT f.balancer, f.model, count(*) FILTER (WHERE t.ts IS NULL)::BIGINT AS n_unmatched
        FROM cur_fc f LEFT JOIN test t ON f.balancer = t.balancer AND f.ts = t.ts GROUP BY ALL) u
  LEFT JOIN (
    SELECT balancer, model, count(yhat) AS n,
      CASE WHEN count(yhat) = count(*) THEN avg(abs(y - yhat)) END AS mae,
      CASE WHEN count(yhat) = count(*) THEN sqrt(avg((y - yhat) * (y - yhat))) END AS rmse,
      CASE WHEN count(yhat) = count(*) THEN 100 * avg(abs(y - yhat) / greatest(abs(y), 0.001)) END AS mape,
      CASE WHEN count(yhat) = count(*) AND sum(abs(y)) <> 0 THEN 100 * sum(abs(y - yhat)) / sum(abs(y)) END AS wape
    FROM aligned GROUP BY ALL) s
  ON u.balancer = s.balancer AND u.model = s.model)"""

_BASE = (_CURRENT, _GRID, _FILLED, _HOURLY, _SPLIT)

ALIGN_SUBMITTED_FORECASTS = _with(*_BASE, _ALIGNED) + "SELECT balancer, model, ts, y, yhat FROM aligned"

SCOREBOARD_SUBMITTED = _with(*_BASE, _ALIGNED, _BOARD) + "SELECT * FROM board"

BEST_MODEL_SUBMITTED = _with(*_BASE, _NAIVE, _ALIGNED, _BOARD) + """,
naive_scores AS (
  SELECT a.balancer, CASE WHEN count(n.yhat) = count(*) THEN avg(abs(a.y - n.yhat)) END AS naive_mae
  FROM split a LEFT JOIN naive n ON a.balancer = n.balancer AND a.ts = n.ts
  WHERE a.is_test AND a.origin IS NOT NULL GROUP BY a.balancer),
best AS (
  SELECT balancer, model AS best_model, mae AS best_mae FROM (
    SELECT *, row_number() OVER (PARTITION BY balancer ORDER BY mae, model) AS rn FROM board WHERE mae IS NOT NULL)
  WHERE rn = 1)
SELECT b.balancer, best.best_model, best.best_mae, ns.naive_mae,
       CASE WHEN ns.naive_mae IS NOT NULL AND ns.naive_mae <> 0 THEN 1 - best.best_mae / ns.naive_mae END AS skill
FROM (SELECT DISTINCT balancer FROM board) b
LEFT JOIN best ON best.balancer = b.balancer
LEFT JOIN naive_scores ns ON ns.balancer = b.balancer"""
