"""Allow and block rules on hosts and path prefixes, matched by a sorted sweep.

A rule ``(host, path)`` fits a url whose host is the rule's host or one of its
subdomains and whose path starts with the rule's path.  Host names are written
in reverse label order, so a rule becomes an interval of sorted keys: it opens
at its key and closes after the last key that starts with it.  Urls and interval
bounds are sorted together; every bound carries the stack of rules that are
active from there on, and each url takes the stack of the nearest bound before
it.  The longest rule wins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import read_table

#: Parts that the urls below one host are dealt into, so that a host with a
#: large share of all urls is swept by many tasks.
PARTS = 64

#: (host, path, verdict): the rules of the page report.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_part(url: Column, pattern: str) -> Column:
    """First group of ``pattern`` in what follows the first ``://``; else empty."""
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url)))
    return F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))


def reversed_host(labels: Column) -> Column:
    """Canonical host key: labels from the top-level domain down."""
    return F.array_join(F.reverse(labels), ".")


def _bounds(rules: DataFrame) -> DataFrame:
    """Interval bounds per host, each with the stack of rules active after it."""
    key = F.encode("rule_path", "utf-8")
    rules = rules.select("host_key", "rule", "verdict", "rule_path", key.alias("opens"))
    spans = (rules.withColumn("above", F.explode(F.transform(
        F.sequence(F.lit(0), F.length("rule_path")),
        lambda n: F.substring(F.col("rule_path"), F.lit(1), n)))))
    outer = rules.select(F.col("host_key").alias("h"), F.col("rule_path").alias("p"),
                         F.struct(F.length("rule_path").alias("depth"), "rule",
                                  "verdict").alias("active"))
    stacks = (spans.join(outer, (F.col("h") == F.col("host_key")) & (F.col("p") == F.col("above")))
              .groupBy("host_key", "opens", "rule_path")
              .agg(F.array_sort(F.collect_set("active")).alias("stack")))
    own = F.filter("stack", lambda r: r.depth < F.length("rule_path"))
    closes = F.concat("opens", F.lit(bytearray(b"\xff")))  # no UTF-8 text sorts after it
    return (stacks.select("host_key", F.col("opens").alias("key"), "stack")
            .unionAll(stacks.select("host_key", closes, own)))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               parts: int = PARTS) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``rules`` has host, path and verdict; rules without a host are ignored.  Of two
    equal rules with different verdicts, ``block`` holds.  A null url, or one without
    ``://``, has an empty host and path and gets the default verdict.  Repeated rows
    stay; columns of ``urls`` named like a result column are replaced.
    """
    rules = (rules.where("host <> ''").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select(F.split("host", r"\.").alias("labels"), F.col("path").alias("rule_path"),
                     F.concat("host", "path").alias("rule"), "verdict"))
    levels = rules.agg(F.max(F.size("labels"))).first()[0] or 0
    bounds = _bounds(rules.withColumn("host_key", reversed_host(F.col("labels"))))
    urls = urls.drop("host", "path", "rule", "verdict").withColumns({
        "host": F.translate(url_part(F.col(url), "^([^/?#]*)"),
                            string.ascii_uppercase, string.ascii_lowercase),
        "path": url_part(F.col(url), "^[^/?#]*([^?#]*)")})

    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(levels, 1)))),
                          lambda n: reversed_host(F.slice(labels, -n, n)))
    points = (urls.select("host", "path").distinct().where("host <> ''")
              .select("host", "path", F.explode(parents).alias("host_key"))
              .join(bounds.select("host_key").distinct(), "host_key", "left_semi")
              .select("host_key", F.encode("path", "utf-8").alias("key"),
                      F.pmod(F.xxhash64("host", "path"), F.lit(parts)).alias("part"),
                      "host", "path"))
    events = (bounds.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")))
              .unionByName(points, allowMissingColumns=True))
    sweep = Window.partitionBy("host_key", "part").orderBy("key", F.col("host").isNotNull())
    active = F.last("stack", ignorenulls=True).over(sweep)
    top = F.element_at("active", -1)
    judged = (events.withColumn("active", active).where("host is not null and size(active) > 0")
              .groupBy("host", "path")
              .agg(F.max(F.struct(F.length(top.rule), top.rule.alias("rule"),
                                  top.verdict.alias("verdict"))).alias("best"))
              .select("host", "path", "best.rule", "best.verdict"))
    joined = urls.join(judged, ["host", "path"], "left")
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the longest rule that fits its url."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


#: DuckDB SQL for the same verdicts: every rule against every page.
PAGE_URL_VERDICTS_SQL = """
WITH parts AS (
  SELECT page_id, CASE WHEN strpos(url, '://') > 0
                       THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages),
urls AS (
  SELECT page_id,
         translate(regexp_extract(rest, '^([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM parts),
rules(h, p, v) AS (VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
  ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
best AS (
  SELECT page_id, max_by(h || p, length(h || p)) AS rule, max_by(v, length(h || p)) AS verdict
  FROM urls JOIN rules ON (host = h OR suffix(host, '.' || h)) AND starts_with(path, p)
  GROUP BY page_id)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN best USING (page_id)
"""
