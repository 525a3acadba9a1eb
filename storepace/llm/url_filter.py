"""URL filtering by fixed rules and learned path templates.

Per host, the path segments form a tree. Segments that are rare among
their siblings (article numbers, slugs) become one wildcard branch,
sibling branches whose labels don't tell them apart are merged, and a url whose
branch is mostly labelled bad is blocked. Only DataFrame operations run.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepace.llm.scratch import Scratch


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains below a path."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; null without one."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        name = F.when(fits, F.lit(r.host + r.path)).otherwise(name)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    return name, verdict


def path_templates(urls: DataFrame, scratch: Scratch, min_share: float = 0.02, min_rows: int = 5) -> DataFrame:
    """Add ``template``: the path with its variable segments as ``*``.

    A segment stays literal if, among the urls of its host with the same
    template above it, it has ``min_share`` of the rows and ``min_rows`` at
    least, or if it has that share under the same template at all hosts (so
    that small hosts keep what is common, such as a language). That bounds
    the literal branches of a node by 2 / ``min_share``, however many urls
    there are. The tree grows until no template has ``min_rows`` urls that go
    on below it; what is left of a path there is one ``*``. Each level is
    stored and only urls that go on reach the next.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    urls = urls.withColumns({"_segments": segments, "template": F.lit("")})
    level, ended = 0, []
    while True:
        at = urls.withColumn("_segment", F.get("_segments", F.lit(level)))
        children = at.groupBy("host", "template", "_segment").agg(F.count(F.lit(1)).alias("n"))
        parents = children.groupBy("host", "template").agg(F.sum("n").alias("total"))
        everywhere = children.groupBy("template", "_segment").agg(F.sum("n").alias("all_n"))
        common = (
            everywhere.where(F.col("all_n") >= min_rows)
            .join(parents.groupBy("template").agg(F.sum("total").alias("all_total")), "template")
            .where(F.col("all_n") >= min_share * F.col("all_total"))
            .select("template", "_segment", F.lit(True).alias("common"))
        )
        frequent = (F.col("n") >= min_rows) & (F.col("n") >= min_share * F.col("total"))
        literal = (
            children.join(parents, ["host", "template"])
            .join(common, ["template", "_segment"], "left")
            .where(frequent | F.col("common"))
            .select("host", "template", "_segment", F.lit(True).alias("_literal"))
        )
        segment = F.when(F.col("_literal"), F.col("_segment")).otherwise("*")
        grown = at.join(literal, ["host", "template", "_segment"], "left").withColumn("template", F.concat("template", F.lit("/"), segment))
        grown = scratch.save(grown.drop("_segment", "_literal"), f"level_{level}")
        level += 1
        longer = F.size("_segments") > level
        splits = grown.where(longer).groupBy("template").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_rows)
        splits = scratch.save(splits.select("template", F.lit(True).alias("_splits")), f"splits_{level}")
        marked = grown.join(splits, "template", "left").withColumn("_on", longer & F.coalesce("_splits", F.lit(False)))
        rest = F.when(longer, F.concat("template", F.lit("/*"))).otherwise(F.col("template"))
        ended.append(marked.where(~F.col("_on")).withColumn("template", rest).drop("_segments", "_splits", "_on"))
        if splits.isEmpty():
            return reduce(DataFrame.unionByName, ended)
        urls = marked.where("_on").drop("_splits", "_on")


GROUPS = "array<struct<n:bigint,b:bigint,prior:double,members:array<string>>>"


def merge_alike(siblings: Column, z: float = 1.96) -> Column:
    """Groups of labelled branches whose shares of bad urls don't differ significantly.

    ``siblings`` are in order of their share. Each joins the group before it
    unless a test of two proportions (one bad and one good url added to both,
    so that it holds for few labels) tells the two apart.
    """

    def rate(s: Column) -> tuple[Column, Column]:
        share = (s["b"] + 1) / (s["n"] + 2)
        return share, share * (1 - share) / (s["n"] + 2)

    def add(groups: Column, s: Column) -> Column:
        last = F.try_element_at(groups, F.lit(-1))
        (p, p_error), (q, q_error) = rate(last), rate(s)
        member = F.array(s["template"])
        alone = F.struct(s["n"].alias("n"), s["b"].alias("b"), s["prior"].alias("prior"), member.alias("members"))
        joined = F.struct(
            (last["n"] + s["n"]).alias("n"),
            (last["b"] + s["b"]).alias("b"),
            (last["prior"] + s["prior"]).alias("prior"),
            F.concat(last["members"], member).alias("members"),
        )
        before = F.slice(groups, 1, F.greatest(F.size(groups) - 1, F.lit(0)))
        alike = (p - q) * (p - q) <= z * z * (p_error + q_error)
        return F.when(alike, F.concat(before, F.array(joined))).otherwise(F.concat(groups, F.array(alone)))

    return F.aggregate(siblings, F.array().cast(GROUPS), add)


def branch_purity(urls: DataFrame, weight: float = 4.0) -> DataFrame:
    """Smoothed share of bad urls of each (``host``, ``template``).

    ``bad`` is 1, 0 or null (no label). Branches of one node with labels are
    merged where these don't tell them apart, and judged by their pooled
    labels. Few labels lean on the same template at all hosts, and that on
    the share among all labels, each counting as ``weight`` labelled urls; a
    branch without labels is judged by these alone.
    """
    counts = urls.groupBy("host", "template").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("b"))
    everywhere = counts.groupBy("template").agg(F.sum("n").alias("tn"), F.sum("b").alias("tb"))
    overall = counts.agg(((F.sum("b") + 1) / (F.sum("n") + 2)).alias("rate"))  # one row
    shared = everywhere.join(F.broadcast(overall)).select(
        "template", ((F.col("tb") + weight * F.col("rate")) / (F.col("tn") + weight)).alias("prior")
    )
    branches = counts.join(shared, "template")
    sibling = F.struct((F.col("b") / F.col("n")).alias("share"), "template", "n", "b", "prior")
    merged = (
        branches.where("n > 0")
        .groupBy("host", F.regexp_replace("template", "/[^/]*$", "").alias("parent"))
        .agg(F.sort_array(F.collect_list(sibling)).alias("siblings"))  # a node has few branches
        .select("host", F.explode(merge_alike(F.col("siblings"))).alias("g"))
        .select(
            "host",
            F.explode("g.members").alias("template"),
            ((F.col("g.b") + weight * F.col("g.prior") / F.size("g.members")) / (F.col("g.n") + weight)).alias("pooled"),
        )
    )
    return branches.join(merged, ["host", "template"], "left").select("host", "template", F.coalesce("pooled", "prior").alias("purity"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The longest fitting rule decides; the urls it decides are the labelled
    rows from which the templates learn to judge all others. A null url or
    one without ``://`` has an empty host and path and is judged like any
    other branch; repeated rows are each judged; no pages give no rows.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumns({"rule": rule, "ruled": verdict}).withColumn("bad", (F.col("ruled") == "block").cast("int"))
    scratch = Scratch(pages.sparkSession, "url-filter")
    urls = path_templates(scratch.save(urls, "urls"), scratch)
    return urls.join(branch_purity(urls), ["host", "template"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(F.col("purity") >= threshold, "block").otherwise("allow")).alias("verdict"),
        "template",
        "purity",
    )
