"""Resolution of not-modified revisits in web archives.

A crawler that asks for a page again and hears "not modified" (304) stores a revisit
record without content. It stands for the latest earlier full response (200) of the
same canonical URL, provided the validators agree: the entity tag if both records have
one, else the last-modified date if both have one. The revisit's headers then update those of the full response,
except the ones that describe the stored content or one connection.

The as-of join sees each URL's records in time slices. The latest full response of
every slice, a small table, is carried forward to the slices after it, so a URL that
makes up a third of all captures is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 3600
# Header fields that a not-modified reply may not change in a stored response.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: str | Column) -> Column:
    """A URL without fragment and default port, scheme and host in lower case, and
    ``/`` for an empty path. Other text is returned without its fragment."""
    url = F.regexp_replace(url, "(?s)#.*$", "")
    root = F.lower(F.regexp_extract(url, r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substr(url, F.length(root) + 1)
    root = F.regexp_replace(root, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    path = F.when((root != "") & ~rest.startswith("/"), F.concat(F.lit("/"), rest)).otherwise(rest)
    return F.concat(root, path)


def _lower_names(headers: Column) -> Column:
    """Headers with lower-case names. Of names that differ in case only, the first counts."""
    entries = F.coalesce(F.map_entries(headers), F.expr("CAST(array() AS array<struct<key:string,value:string>>)"))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    values = F.transform(names, lambda n: F.get(F.filter(entries, lambda e: F.lower(e["key"]) == n), F.lit(0))["value"])
    return F.map_from_arrays(names, values)


def resolve_revisits(captures: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``record_id, url, source_id, outcome, headers, body`` of every revisit.

    ``captures`` has ``record_id``, ``url``, ``captured_at`` (timestamp), ``status``,
    ``headers`` (map) and ``body``. ``outcome`` is ``resolved``, ``changed`` (the validators
    differ) or ``missing`` (no earlier full response); only resolved revisits get a source and a body.
    At equal times the smaller record id is earlier. Records without URL or time are never a source.
    A revisit that is repeated is resolved each time; of full responses with one id, one counts.
    """
    rows = captures.select(
        "record_id",
        canonical_url("url").alias("url"),
        "captured_at",
        "status",
        F.floor(F.col("captured_at").cast("double") / slice_seconds).alias("slice"),
        _lower_names(F.col("headers")).alias("headers"),
        "body",
    )
    at = F.struct("captured_at", "record_id")
    full = (F.col("status") == 200) & F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    points = rows.filter("status IN (200, 304)").select("url", "slice", "record_id", "captured_at", F.when(full, at).alias("full"))
    before = Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = points.groupBy("url", "slice").agg(F.max("full").alias("last"))
    carried = carried.select("url", "slice", F.max("last").over(before).alias("carried"))
    within = Window.partitionBy("url", "slice").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = points.withColumn("own", F.max("full").over(within)).filter("full IS NULL")
    found = found.join(carried, ["url", "slice"], "left")
    found = found.groupBy("record_id").agg(F.max(F.coalesce("own", "carried")["record_id"]).alias("source_id"))

    # revisits without a source keep their own id in the key, which spreads them over the tasks
    sources = rows.filter(full).select(
        F.struct(F.lit(True).alias("found"), F.col("record_id").alias("id")).alias("source"),
        F.col("headers").alias("stored"),
        F.col("body").alias("content"),
    ).dropDuplicates(["source"])
    source = F.struct(F.col("source_id").isNotNull().alias("found"), F.coalesce("source_id", "record_id").alias("id"))
    revisits = rows.filter("status = 304").drop("body", "status", "slice", "captured_at")
    joined = revisits.join(found, "record_id", "left").withColumn("source", source).join(sources, "source", "left")
    tags = [F.regexp_replace(F.col(h)["etag"], "^W/", "") for h in ("headers", "stored")]
    dates = [F.col(h)["last-modified"] for h in ("headers", "stored")]
    agrees = F.coalesce(tags[0] == tags[1], dates[0] == dates[1], F.lit(True))
    outcome = F.when(F.col("source_id").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    update = F.map_filter("headers", lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter("stored", lambda name, _: ~F.map_contains_key(update, name))
    joined = joined.withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    return joined.select(
        "record_id",
        "url",
        F.when(resolved, F.col("source_id")).alias("source_id"),
        "outcome",
        F.when(resolved, F.map_concat(kept, update)).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("content")).alias("body"),
    )
