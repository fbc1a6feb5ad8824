"""SQL (DuckDB dialect) text for feature tables and training sets.

Shared by the reference SQL of the three workloads; each workload turns
these into named constants beside its jobs.
"""

from __future__ import annotations

_CAL = {
    "hour": "hour({ts})::INTEGER",
    "dow": "(isodow({ts}) - 1)::INTEGER",
    "is_weekend": "(isodow({ts}) >= 6)::INTEGER",
    "month": "month({ts})::INTEGER",
    "day": "day({ts})::INTEGER",
}


def feature_names(lags, widths, calendar) -> list[str]:
    """Feature column names in table order."""
    out = [f"lag_{k}" for k in lags]
    for w in widths:
        out += [f"roll_mean_{w}", f"roll_std_{w}"]
    return out + list(calendar)


def feature_select(source: str, keys: list[str], lags, widths, calendar) -> str:
    """``SELECT keys, ts, y, features FROM source`` over row-based windows."""
    part = f"PARTITION BY {', '.join(keys)} " if keys else ""
    order = f"({part}ORDER BY ts)"
    cols = [f"lag(y, {k}) OVER {order} AS lag_{k}" for k in lags]
    for w in widths:
        frame = f"({part}ORDER BY ts ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"
        full = f"count(y) OVER {frame} = {w}"
        cols.append(f"CASE WHEN {full} THEN avg(y) OVER {frame} END AS roll_mean_{w}")
        cols.append(f"CASE WHEN {full} THEN stddev_samp(y) OVER {frame} END AS roll_std_{w}")
    cols += [_CAL[c].format(ts="ts") + f" AS {c}" for c in calendar]
    key_cols = "".join(f"{k}, " for k in keys)
    return f"SELECT {key_cols}ts, y::DOUBLE AS y, {', '.join(cols)} FROM {source}"


def direct_pairs(source: str, keys: list[str], names: list[str], horizon: int, strict: bool) -> str:
    """Features at ``t`` with ``y`` ``h`` rows later; ``source`` is a feature table."""
    part = f"PARTITION BY {', '.join(keys)} " if keys else ""
    key_cols = "".join(f"a.{k}, " for k in keys)
    join_keys = "".join(f"a.{k} = b.{k} AND " for k in keys)
    feats = ", ".join(f"a.{n}" for n in names)
    not_null = " AND ".join(f"a.{n} IS NOT NULL" for n in names)
    keep = f" AND a.after - r.h >= {horizon}" if strict else ""
    return f"""
    pos AS (SELECT *, row_number() OVER ({part}ORDER BY ts) AS rn,
                      row_number() OVER ({part}ORDER BY ts DESC) - 1 AS after FROM {source})
    SELECT {key_cols}a.ts, r.h::INTEGER AS h, {feats}, b.y AS target
    FROM pos a CROSS JOIN range(1, {horizon + 1}) r(h)
    JOIN pos b ON {join_keys}b.rn = a.rn + r.h
    WHERE a.after >= {horizon}{keep} AND {not_null} AND b.y IS NOT NULL"""
