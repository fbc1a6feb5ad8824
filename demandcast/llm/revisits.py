"""Resolve not-modified revisits in a web archive to the response that they stand for.

A revisit says that a page had not changed since an earlier capture.  It is
joined, as of its time, to the latest earlier full response of the same
canonical URL.  When the validators agree, the response's headers, updated by
those that a not-modified answer may change, are the headers of the revisit.

The join runs in slices of time.  Each slice starts with the latest response
of all slices before it, so even a URL with a large share of all captures is
split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 64
#: Headers that describe the stored body or one connection; a revisit never changes them.
KEPT_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

CAPTURE_COLUMNS = ("capture_id", "url", "captured_at", "status", "headers")


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port and fragment, and with a path."""
    clean = F.regexp_replace(F.trim(url), "#.*$", "")
    parts = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)(.*)$"
    site = F.lower(F.regexp_extract(clean, parts, 1))
    site = F.regexp_replace(F.regexp_replace(site, "^(http://.*):80$", "$1"), "^(https://.*):443$", "$1")
    rest = F.regexp_extract(clean, parts, 2)
    return F.when(site == "", clean).otherwise(F.concat(site, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))))


def _lower_names(headers: Column) -> Column:
    """Header names in lower case; of names that differ in case alone, the last counts."""
    pairs = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    return F.aggregate(
        pairs,
        F.create_map().cast("map<string,string>"),
        lambda done, e: F.map_concat(F.map_filter(done, lambda k, _: k != F.lower(e.key)), F.create_map(F.lower(e.key), e.value)),
    )


def _agree(own: Column, other: Column) -> Column:
    """Whether the validators of a revisit and a response agree; null if they share none."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    return F.coalesce(tag(own) == tag(other), own["last-modified"] == other["last-modified"])


def resolve_revisits(captures: DataFrame, slices: int = SLICES) -> DataFrame:
    """One row for each revisit (status 304) with the response it stands for and the headers it has.

    ``captures`` needs ``capture_id``, ``url``, ``captured_at``, ``status`` and
    ``headers``, a map; other columns are ignored.  Full responses have status
    200.  A response counts as earlier if its time is less; of several at one
    time the greatest ``capture_id`` is the latest.

    ``outcome`` is ``resolved``, ``no_response`` without an earlier response,
    ``changed`` if an entity tag, or else the date of the last change, differs,
    or ``no_validator`` if the two share neither.  ``response_id`` is null
    without an earlier response, and ``merged_headers`` unless resolved.
    Captures without URL or time match nothing.
    """
    at = F.unix_micros(F.col("captured_at").cast("timestamp"))
    rows = captures.filter(F.col("status").isin(200, 304)).select(
        "capture_id", canonical_url(F.col("url")).alias("url"), at.alias("at"), (F.col("status") == 304).alias("revisit"), _lower_names(F.col("headers")).alias("headers")
    )
    bounds = []
    if slices > 1:
        shares = F.array(*[F.lit(k / slices) for k in range(1, slices)])
        bounds = rows.agg(F.percentile_approx("at", shares, F.lit(10 * slices))).first()[0] or []
    later = F.size(F.filter(F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<bigint>"), lambda b: b <= F.col("at")))
    rows = rows.withColumn("slice", later)

    response = F.when(~F.col("revisit"), F.struct("at", "capture_id", "headers"))
    order = F.when(~F.col("revisit"), F.struct("at", "capture_id"))
    placed = rows.filter("url IS NOT NULL AND at IS NOT NULL")
    # At most one row for each URL and slice, so this window stays small for any URL.
    ends = placed.groupBy("url", "slice").agg(F.max_by(response, order).alias("response"))
    before = Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("url", "slice", F.last("response", ignorenulls=True).over(before).alias("response"))
    known = placed.select("url", "slice", response.alias("response")).union(carried).filter("response IS NOT NULL")
    events = rows.filter("revisit").select("url", "slice", "at", "capture_id", "headers", F.lit(None).cast(known.schema["response"].dataType).alias("response"))
    events = events.union(known.select("url", "slice", "response.at", F.lit(None), F.lit(None), "response"))
    earlier = Window.partitionBy("url", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max_by("response", F.when(F.col("response").isNotNull(), F.struct("response.at", "response.capture_id"))).over(earlier)
    found = events.withColumn("latest", F.when(F.col("url").isNotNull() & F.col("at").isNotNull(), latest)).filter("response IS NULL")

    agree = _agree(F.col("headers"), F.col("latest.headers"))
    outcome = F.when(F.col("latest").isNull(), "no_response").when(agree.isNull(), "no_validator").when(agree, "resolved").otherwise("changed")
    updates = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("latest.headers", lambda name, _: ~F.map_contains_key(updates, name)), updates)
    return found.select(
        "capture_id",
        "url",
        F.timestamp_micros("at").alias("captured_at"),
        F.col("latest.capture_id").alias("response_id"),
        outcome.alias("outcome"),
        F.when(outcome == "resolved", merged).alias("merged_headers"),
    )
