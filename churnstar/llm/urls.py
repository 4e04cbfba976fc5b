"""Judge URLs by host and path rules, as a range join over sorted keys.

A host read backwards, label by label, turns "this host and its subdomains" into
an interval of keys: ``net.`` up to ``net/``.  Intervals are nested or apart.
URLs and the ends of intervals are sorted together and swept once: the rule in
force at a key is the innermost interval still open there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnstar.operators.keys import ordered_scan


def split_url(url: str) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    value = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(value, r"(?s)\A.*?://([^/?#]*)", 1), upper, lower)
    return host, F.regexp_extract(value, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``: subdomains follow their domain."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def active_rules(rules: DataFrame) -> DataFrame:
    """The stack of open intervals at each of their ends: rows (path, key, top).

    ``rules`` has path, host, key and rule.  From ``key`` on, up to the next row of the
    same path, ``top`` is the innermost rule open, null if none.  An interval that
    closes uncovers the one around it: the longest key among the rules that are a prefix.
    """
    # "/" is the character after ".", so it closes the interval that "." opens.
    closing = F.expr("concat(substr(key, 1, length(key) - 1), '/')")
    outer = (rules.select("path", "key", F.explode(F.expr(
        "transform(sequence(1, size(split(key, '[.]')) - 1), i -> concat(substring_index(key, '.', i), '.'))"))
        .alias("around"))
        .where("around != key")
        .join(rules.select("path", F.col("key").alias("around"), "rule"), ["path", "around"])
        .groupBy("path", "key").agg(F.max_by("rule", F.length("around")).alias("outer")))
    opened = rules.select("path", "key", F.col("rule").alias("top"))
    closed = rules.join(outer, ["path", "key"], "left").select("path", closing.alias("key"), F.col("outer").alias("top"))
    return opened.union(closed)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``row`` (the page's columns), ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains if the
    URL's path starts with the rule's; the one with the longest host and path wins, among
    equals the longer host.  A repeated rule counts once, and ``block`` wins over ``allow``.  Without a
    fitting rule, ``rule`` is null and the verdict is ``default``.  A null URL has
    an empty host and path, which no rule fits.
    """
    known = (rules.where("host IS NOT NULL AND host != ''")
             .groupBy(F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"))
             .agg(F.max("verdict").alias("verdict"))
             .withColumn("key", host_key(F.col("host")))
             .withColumn("rule", F.struct(
                 (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
                 F.concat("host", "path").alias("name"), "verdict")))
    host, path = split_url(url)
    named = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"),
                         host.alias("host"), path.alias("path"))
    # Distinct addresses are judged once, so a page repeated without end is one key.
    address = named.where("host != ''").select("host", "path").distinct()
    # As many values at most as the longest rule has characters.
    sizes = [r["n"] for r in known.select(F.length("path").alias("n")).distinct().collect()]
    begins = F.filter(F.array(*map(F.lit, sizes)).cast("array<int>"), lambda n: n <= F.length("path"))
    asked = address.select("host", "path", F.explode(begins).alias("n")).select(
        F.col("path").substr(F.lit(1), F.col("n")).alias("start"), host_key(F.col("host")).alias("key"),
        F.lit(None).cast(ends_type(known)).alias("open"), "host", F.col("path").alias("rest"))
    ends = active_rules(known).select(F.col("path").alias("start"), "key", F.struct("top").alias("open"),
                                      F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("rest"))
    # Nulls sort first: at equal keys an interval's end comes before the hosts that meet it.
    swept = ordered_scan(ends.unionByName(asked), ["start"], ["key", "host", "rest"], [("last_before", "open", "now")])
    best = (swept.where("host IS NOT NULL AND now.top IS NOT NULL").groupBy("host", F.col("rest").alias("path"))
            .agg(F.max("now.top").alias("best")))
    return named.join(best, ["host", "path"], "left").select(
        "row", "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def ends_type(known: DataFrame) -> str:
    return f"struct<top:{known.schema['rule'].dataType.simpleString()}>"
