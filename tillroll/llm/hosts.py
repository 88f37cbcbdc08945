"""URL rules, and link-graph propagation for the pages that no rule covers.

Hosts are linked by the absolute links of their pages and, both ways, with their parent domain.
Trust starts at pages that rules allow and follows links forward; distrust starts at pages that
rules block and follows links backward, since linking to bad hosts speaks against a host. Both are
personalised PageRank, computed together over aggregated host edges until no host's scores move. A host is blocked when its
distrust exceeds its trust times a threshold; both are in pages. Equal rows count as pages of their own.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

_AUTHORITY = "^[^/?#]*"
_EDGES = 500_000  # in one partition of the graph
_ROUNDS = 8  # between checkpoints, each followed by a look at what still moves


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.char_length(url))), F.lit(""))


def host_of(url: Column) -> Column:
    host = F.regexp_extract(_rest(url), _AUTHORITY, 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(_rest(url), _AUTHORITY + "([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits, else NULL. A rule is a host, a slash and the start of a
    path; it fits the host and its subdomains. ``rules`` is a short list, tested in turn."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def host_edges(pages: DataFrame, host: str, html: str) -> DataFrame:
    """(source, target, weight) between different hosts: absolute links of pages, and one edge each way
    between a host and its parent domain."""
    link = F.explode(F.regexp_extract_all(
        F.col(html), F.lit("(?i)(?:href|src)\\s*=\\s*[\"']?((?:https?:)?//[^\\s\"'>/?#]+)"), 1))
    linked = pages.select(F.col(host).alias("source"), link.alias("_url")).select(
        "source", host_of(F.concat(F.lit("x:"), F.regexp_replace("_url", "^https?:", ""))).alias("target"))
    links = linked.filter((F.col("source") != F.col("target")) & (F.col("source") != "")).groupBy(
        "source", "target").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    # Each host with all its parent domains: blog.a.org, a.org, org.
    labels = F.split("name", "\\.")
    chain = (pages.select(F.col(host).alias("name")).filter("name <> ''").distinct()
             .withColumn("_at", F.explode(F.sequence(F.lit(1), F.size(labels))))
             .select(F.array_join(F.slice(labels, F.col("_at"), F.size(labels)), ".").alias("source")).distinct())
    parents = chain.filter(F.instr("source", ".") > 0).select(
        "source", F.regexp_replace("source", "^[^.]*\\.", "").alias("target"), F.lit(1.0).alias("weight"))
    return links.unionByName(parents).unionByName(
        parents.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight"))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """(host, trust, distrust) that ``seeds`` (host, trust, distrust) lead to. Rounds go on until the last few
    changed no score of any host by more than ``tolerance`` of it. A total over all hosts would not do: it
    hardly shows hosts far from every seed.

    The edges are read once. The graph of hosts is small beside their pages, and about a hundred rounds pass over
    it, so it is kept in as few partitions as its size needs."""
    edges = edges.checkpoint()
    parts = 1 + edges.count() // _EDGES
    out = edges.groupBy("source").agg(F.sum("weight").alias("_out"))
    into = edges.groupBy("target").agg(F.sum("weight").alias("_in"))
    shares = edges.join(out, "source").join(into, "target")
    moves = shares.select(F.col("source").alias("from"), F.col("target").alias("host"),
                          (F.col("weight") / F.col("_out")).alias("_t"), F.lit(0.0).alias("_d")).unionByName(
        shares.select(F.col("target").alias("from"), F.col("source").alias("host"), F.lit(0.0).alias("_t"),
                      (F.col("weight") / F.col("_in")).alias("_d"))).groupBy("from", "host").agg(
        F.sum("_t").alias("_t"), F.sum("_d").alias("_d")).coalesce(parts).checkpoint()
    start = state = seeds.coalesce(parts).checkpoint()
    again = start.select("host", ((1 - damping) * F.col("trust")).alias("trust"),
                         ((1 - damping) * F.col("distrust")).alias("distrust"))
    while True:
        before = state.select("host", F.col("trust").alias("_t"), F.col("distrust").alias("_d"))
        for _ in range(_ROUNDS):
            moved = moves.join(state.withColumnRenamed("host", "from"), "from").select(
                "host", (damping * F.col("trust") * F.col("_t")).alias("trust"),
                (damping * F.col("distrust") * F.col("_d")).alias("distrust"))
            state = moved.unionByName(again).groupBy("host").agg(
                F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")).coalesce(parts)
        state = state.checkpoint()
        moving = [F.abs(F.col(now) - F.coalesce(F.col(then), F.lit(0.0))) > tolerance * F.col(now)
                  for now, then in (("trust", "_t"), ("distrust", "_d"))]
        if state.join(before, "host", "left").filter(moving[0] | moving[1]).isEmpty():
            return state


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", html: str = "html",
          threshold: float = 2.0) -> DataFrame:
    """``pages`` without ``html``, with host, path, rule and verdict (allow or block). Pages without a
    host and hosts that neither trust nor distrust reaches are allowed."""
    checkpoint_dir(pages.sparkSession)
    read = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).withColumn(
        "_rule", matching_rule(F.col("host"), F.col("path"), rules))
    seeds = read.filter("_rule IS NOT NULL").groupBy("host").agg(
        F.count_if(F.col("_rule.verdict") == "allow").cast("double").alias("trust"),
        F.count_if(F.col("_rule.verdict") == "block").cast("double").alias("distrust"))
    scores = propagate(host_edges(read.select("host", html), "host", html), seeds).select(
        F.col("host").alias("_host"), (F.col("distrust") > threshold * F.col("trust")).alias("_bad"))
    return read.drop(html).join(scores, F.col("host") == F.col("_host"), "left").withColumns({
        "rule": F.col("_rule.rule"),
        "verdict": F.coalesce(F.col("_rule.verdict"), F.when(F.col("_bad"), "block").otherwise("allow"))}
    ).drop("_rule", "_host", "_bad")
