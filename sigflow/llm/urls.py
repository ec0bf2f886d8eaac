"""URL allow and block rules, matched by one sorted sweep over hosts and rules."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigflow.llm.common import saved

RULE_SCHEMA = "host string, path string, action string"


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to a slash, question mark or hash, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(_rest(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column) -> Column:
    """The labels of a host from the right, each with a dot behind it: a domain's subdomains share its key's start."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """`host, rules` for each distinct `host`: the rules of the host itself and of the domains above it.

    As keys, a domain and its subdomains form an interval, and intervals nest.
    Hosts and rules are sorted together and swept once.  The stack of open
    intervals has one place for each number of labels; an interval that has
    ended no longer begins the key at hand and is passed over.  Each task sweeps
    a range of keys and takes over what the ranges before it left open, a row for
    each range.
    """
    labels = F.when(F.col("host") == "", 0).otherwise(F.size(F.split("host", r"\.")))
    starts = rules.groupBy("host").agg(F.collect_set(F.struct("host", "path", "action")).alias("rules")).select(
        _key(F.col("host")).alias("key"), F.lit(0).alias("is_host"), "host", labels.alias("depth"), "rules")
    depths = [r["depth"] for r in starts.select("depth").distinct().collect()]  # 128 at most: so many labels has a name
    events = starts.unionByName(hosts.select("host", _key(F.col("host")).alias("key"), F.lit(1).alias("is_host")),
                                allowMissingColumns=True)
    events = saved(events.repartitionByRange("key", "is_host").withColumn("range", F.spark_partition_id()), "url-sweep")

    opened = lambda depth: F.when(F.col("depth") == depth, F.struct("key", "rules"))
    sweep = Window.partitionBy("range").orderBy("key", "is_host")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    left_open = events.groupBy("range").agg(F.lit(1).alias("_"), *(
        F.max_by(opened(d), F.when(F.col("depth") == d, F.col("key"))).alias(f"last{d}") for d in depths))
    left_open = left_open.select("range", *(F.last(f"last{d}", ignorenulls=True).over(earlier).alias(f"before{d}") for d in depths))
    stack = F.array(*(F.coalesce(f"here{d}", f"before{d}") for d in depths)) if depths else F.array().cast(
        "array<struct<key:string,rules:array<struct<host:string,path:string,action:string>>>>")
    swept = events.select("*", *(F.last(opened(d), ignorenulls=True).over(sweep).alias(f"here{d}") for d in depths))
    return swept.where("is_host = 1").join(F.broadcast(left_open), "range").select("host", F.flatten(F.transform(
        F.filter(stack, lambda s: F.coalesce(F.startswith(F.col("key"), s["key"]), F.lit(False))), lambda s: s["rules"])).alias("rules"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """`page_id, host, path, rule, verdict` for each page's `url`.

    A rule `host, path, action` fits its host and all subdomains if the url's
    path starts with its own.  The longest fitting rule decides; of equally long
    ones, the last in alphabetical order, and `block` before `allow`.  Urls that
    no rule fits get the default verdict and a null rule; a null url, or one
    without `://`, has an empty host and path.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = saved(rules_of_hosts(urls.select("host").distinct(), rules), "url-rules")
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(
        F.length(F.concat(r["host"], r["path"])).alias("length"), F.concat(r["host"], r["path"]).alias("rule"), r["action"].alias("action"))))
    return urls.join(known, "host").withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit(default)).alias("verdict"))
