"""URL verdicts from host and path rules, extended by a path-template tree.

Listed rules judge the URLs they fit. For the rest, a tree of path templates is grown
per host, level by level, over whole paths. A segment keeps its text if the share of
blocked URLs among its labelled ones differs from its siblings' beyond chance, or if it
has enough URLs for the number of its siblings; other segments (numbers, slugs) become
the wildcard ``*``. Siblings with enough URLs whose labels do not differ are merged
into one branch, ``+``. A template is rejected when the share of blocked URLs among its
labelled ones, smoothed by one URL of each kind, is high enough. The rules' own
verdicts are the labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import ascii_lower, read_corpus, stored

ALLOW, BLOCK = "allow", "block"
SUPPORT = 5  # URLs that a segment needs to keep its text without labels that differ
CHANCE = 0.05
REJECT_PURITY = 0.8


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, else ``NULL``.
    Of equally long rules the later text wins."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(len(r.text)).alias("size"), F.lit(r.text).alias("text"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    nothing = F.lit(None).cast("struct<size:int,text:string,verdict:string>")
    return F.greatest(nothing, nothing, *fits)


def _differs() -> Column:
    """Whether a segment's blocked share is one that its siblings' share would give with
    a probability below ``CHANCE`` for any of them (Chernoff's bound)."""
    share = F.col("bad") / F.nullif(F.col("known"), F.lit(0))
    others = (F.col("all_bad") - F.col("bad") + 1) / (F.col("all_known") - F.col("known") + 2)
    gain = F.when(share > 0, share * F.log(share / others)).otherwise(0.0)
    gain += F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - others))).otherwise(0.0)
    return (F.col("known") > 0) & (F.col("known") * gain > F.log(F.col("siblings") / CHANCE))


def _grow(urls: DataFrame, depth: int) -> DataFrame:
    """Extend every template by one segment; ``open`` tells whether it can grow further.

    Groups of fewer than ``SUPPORT`` URLs cannot branch, so the rest of their paths
    becomes wildcards at once.
    """
    urls = urls.withColumn("segment", F.get("segments", F.lit(depth)))
    below = urls.filter("segment IS NOT NULL").groupBy("host", "template", "segment")
    children = below.agg(
        F.count(F.lit(1)).alias("n"), F.count("bad").alias("known"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
    )
    parents = children.groupBy("host", "template").agg(
        F.sum("n").alias("all_n"),
        F.sum("known").alias("all_known"),
        F.sum("bad").alias("all_bad"),
        F.count(F.lit(1)).alias("siblings"),
    )
    judged = children.join(parents, ["host", "template"]).withColumn("differs", F.coalesce(_differs(), F.lit(False)))
    supported = F.col("n") >= F.greatest(F.lit(float(SUPPORT)), F.sqrt("siblings"))
    name = F.when(F.col("differs") | (F.col("known") == 0), F.col("segment")).otherwise("+")
    names = judged.filter(F.col("differs") | supported).select("host", "template", "segment", name.alias("name"))
    small = parents.filter(F.col("all_n") < SUPPORT).select("host", "template", F.lit(True).alias("small"))
    grown = urls.join(names, ["host", "template", "segment"], "left").join(small, ["host", "template"], "left")
    left = F.size("segments") - depth
    step = (
        F.when(left <= 0, "")
        .when(F.col("small"), F.repeat(F.lit("/*"), left))
        .otherwise(F.concat(F.lit("/"), F.coalesce("name", F.lit("*"))))
    )
    return grown.select(
        *(c for c in urls.columns if c not in ("segment", "template", "open")),
        F.concat("template", step).alias("template"),
        ((left > 1) & F.col("small").isNull()).alias("open"),
    )


def url_verdicts(pages: DataFrame, rules: Sequence[UrlRule] = DEFAULT_RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` of every URL.

    ``rule`` is the text of the rule that decided, ``NULL`` where the template did.
    ``purity`` is the template's smoothed share of blocked URLs; a template without
    labelled URLs has 0.5 and is allowed. A URL that is ``NULL`` or has no ``://`` has an
    empty host and path. Repeated rows are judged each and count each.
    """
    host, path = F.col("host"), F.col("path")
    urls = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    urls = urls.withColumn("found", matching_rule(host, path, rules))
    split = F.filter(F.split(path, "/"), lambda s: s != "")
    urls = urls.select(
        *urls.columns,
        (F.col("found.verdict") == BLOCK).cast("int").alias("bad"),
        split.alias("segments"),
        F.lit("").alias("template"),
    )
    grown = stored(_grow(urls, 0), "url-templates")
    urls, depth = grown.filter("NOT open"), 1
    while not (left := grown.filter("open")).isEmpty():
        grown = stored(_grow(left, depth), "url-templates")
        urls, depth = urls.unionByName(grown.filter("NOT open")), depth + 1
    known = urls.groupBy("host", "template").agg(
        ((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.count("bad") + 2)).alias("purity")
    )
    judged = F.when(F.col("purity") >= REJECT_PURITY, BLOCK).otherwise(ALLOW)
    return urls.join(known, ["host", "template"]).select(
        "page_id",
        "host",
        "path",
        F.col("found.text").alias("rule"),
        F.coalesce(F.col("found.verdict"), judged).alias("verdict"),
        "template",
        "purity",
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages to keep, judged by their URLs alone."""
    return url_verdicts(read_corpus(spark, tables_dir, "pages"))
