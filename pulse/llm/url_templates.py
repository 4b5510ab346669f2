"""Allow or block web pages by rules for known places and learned path templates.

Rules name hosts, with all their subdomains, and the start of a path.  They judge the
urls they fit, and what they say labels the data for the rest.  For each host the labelled
and unlabelled paths form a tree of segments.  Segments with numbers become wildcards, and
so do the children of a node that say nothing of their own: a child keeps its name only if
its share of blocked urls differs from its siblings' beyond chance, on this host or on all
together.  The leaves are path templates, and a template is blocked if its labelled urls are,
smoothed by the same template on other hosts and then by its host.

Urls are counted by host and template before they are compared, so a host with a third of
all pages is a matter of as many rows as it has templates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulse.functions.storage import materialize

#: (verdict, place), a place being a host and the start of a path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Labelled urls that the smoothing prior counts for.
PRIOR_URLS = 5.0
#: Standard errors by which a branch must differ from its siblings to keep its name.
DISTINCT = 3.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Lower-case host of a url; empty for null and where there is no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a url, without query and fragment; empty for null and without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits a url, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        of_host, slash, start = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{of_host}"))
        fits = fits & F.startswith(path, F.lit(slash + start))
        one = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, one).otherwise(found)
    return found


def judge_urls(
    pages: DataFrame, url_column: str = "url", rules: Sequence[tuple[str, str]] = RULES
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template`` and ``verdict`` to every page.

    ``verdict`` is ``allow`` or ``block``: the rule's where one fits, else that of the
    path template.  Hosts without labelled urls are judged by the same templates elsewhere,
    then by the whole collection's share of blocked urls, and allowed if no url has a label.
    """
    # Packed, the input's columns can't clash with those used here.
    row = F.struct(*[F.col(f"`{name}`") for name in pages.columns]).alias("row")
    url = F.col(url_column)
    read = pages.select(row, host_of(url).alias("host"), path_of(url).alias("path"))
    read = read.withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules))
    read = read.withColumn("shape", _shape(F.col("path")))
    templates = path_templates(
        read.groupBy("host", "shape").agg(
            F.count("matched").alias("labelled"),
            F.count_if(F.col("matched.verdict") == "block").alias("blocked"),
        )
    )
    learned = F.when(F.col("purity") > 0.5, "block").otherwise("allow")
    added = ("host", "path", "rule", "template", "verdict")
    return read.join(templates, ["host", "shape"]).select(
        *[F.col("row")[name].alias(name) for name in pages.columns if name not in added],
        "host",
        "path",
        F.col("matched.rule").alias("rule"),
        "template",
        F.coalesce("matched.verdict", learned).alias("verdict"),
    )


def _shape(path: Column) -> Column:
    """The path's segments with numbers replaced."""
    return F.split(F.regexp_replace(F.regexp_replace(path, "^/", ""), "[0-9]+", "*"), "/", -1)


def path_templates(counts: DataFrame) -> DataFrame:
    """Template and smoothed share of blocked urls for each ``(host, shape)``.

    ``counts`` has ``(host, shape, labelled, blocked)``, with a shape's segments as an
    array.  Returns ``(host, shape, template, purity)``.

    The tree grows by a segment at a time, as long as a template still has urls of both
    labels.  A template's share on a host is smoothed by its share on all hosts, this by that
    of the template without its last segment, and so on up to the share of the host.  Hosts
    with one label only say nothing about paths, so they don't count for other hosts.
    """
    everywhere = F.broadcast(counts.agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b")))  # one row
    overall = F.coalesce(F.try_divide("b", "n"), F.lit(0.0))
    hosts = counts.groupBy("host").agg(
        F.sum("labelled").alias("labelled_host"), F.sum("blocked").alias("blocked_host")
    )
    told = F.col("blocked_host").between(1, F.col("labelled_host") - 1).cast("long")
    rows = counts.join(hosts, "host").crossJoin(everywhere).select(
        *["host", "shape", "labelled", "blocked"],
        (F.col("labelled") * told).alias("told"),
        (F.col("blocked") * told).alias("told_blocked"),
        _smoothed("blocked_host", "labelled_host", overall).alias("prior"),
        F.lit("").alias("template"),
        F.lit(True).alias("open"),
    )
    rows, level = materialize(rows), 0
    while not rows.where("open").isEmpty():
        level += 1
        rows = materialize(_grow(rows, level))

    # The prior is the same for all urls of a template on one host.
    known = rows.groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"), F.max("prior").alias("prior")
    )
    known = known.select("host", "template", _smoothed("blocked", "labelled", F.col("prior")).alias("purity"))
    return rows.select("host", "shape", "template").join(known, ["host", "template"])


def _smoothed(blocked: str, labelled: str, prior: Column) -> Column:
    return (F.col(blocked) + PRIOR_URLS * prior) / (F.col(labelled) + PRIOR_URLS)


def _grow(rows: DataFrame, level: int) -> DataFrame:
    """Add the next segment to the open templates: its name, or a wildcard if it says nothing.

    A segment keeps its name if labels tell it from its siblings, on the host itself or on
    all hosts together.
    """
    columns = rows.columns
    at = rows.where("open").withColumn("segment", F.get("shape", F.lit(level - 1)))
    here = _telling(at, ["host", "template"], "labelled", "blocked").withColumnRenamed("telling", "here")
    anywhere = _telling(at, ["template"], "told", "told_blocked").withColumnRenamed("telling", "anywhere")
    named = at.join(here, ["host", "template", "segment"], "left").join(anywhere, ["template", "segment"], "left")
    known = F.coalesce("here", F.lit(False)) | F.coalesce("anywhere", F.lit(False))
    part = F.when(known, F.col("segment")).otherwise("*")
    longer = named.withColumn("template", F.concat("template", F.lit("/"), part)).select(*columns)
    ends = longer.groupBy("template").agg(
        F.sum("labelled").alias("n"),
        F.sum("blocked").alias("b"),
        F.sum("told").alias("told_n"),
        F.sum("told_blocked").alias("told_b"),
    )
    mixed = F.col("b").between(1, F.col("n") - 1)
    more = F.size("shape") > level
    grown = longer.join(ends, "template").withColumn("open", more & mixed)
    grown = grown.withColumn("prior", _smoothed("told_b", "told_n", F.col("prior")))
    rest = F.when(more & ~mixed, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))
    return rows.where("NOT open").unionByName(grown.withColumn("template", rest).select(*columns))


def _telling(at: DataFrame, node: list[str], labelled: str, blocked: str) -> DataFrame:
    """Segments of each node whose share of blocked urls differs from their siblings' beyond chance."""
    branches = at.groupBy(*node, "segment").agg(F.sum(labelled).alias("n"), F.sum(blocked).alias("b"))
    whole = branches.groupBy(*node).agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    others_n, others_b = F.col("all_n") - F.col("n"), F.col("all_b") - F.col("b")
    mean = (F.col("all_b") + 1) / (F.col("all_n") + 2)
    chance = F.sqrt(mean * (1 - mean) * (F.try_divide(F.lit(1), "n") + F.try_divide(F.lit(1), others_n)))
    distance = F.abs(F.try_divide("b", "n") - F.try_divide(others_b, others_n))
    # Null, so false, where the segment or its siblings have no labels.
    telling = F.coalesce(distance > DISTINCT * chance, F.lit(False))
    return branches.join(whole, node).where(telling).select(*node, "segment", F.lit(True).alias("telling"))
