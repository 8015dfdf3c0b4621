"""Allow and block rules for urls.

A rule names a host and the start of a path, and holds for that host and all
its subdomains.  Each url is expanded into the host suffixes and path folders
that a rule could name.  Expansions and rules meet in an equi-join on a short
prefix of their digests; the full digest and the rule's whole path then confirm
the match, and the longest rule wins.

Defined results: a url that is null or has no ``://`` has an empty host and
path and gets the default verdict, as does every url when there are no rules.
Repeated rows are judged each.  Of repeated rules, the smaller verdict in
alphabetical order counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH_PREFIX = 8  # hex digits of the join key


def url_host(url) -> F.Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def url_path(url) -> F.Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _hashed(df: DataFrame, name: str) -> DataFrame:
    digest = F.sha2(F.col(name), 256)
    return df.withColumn("digest", digest).withColumn("short", F.substring(digest, 1, HASH_PREFIX))


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url",
               keep: tuple[str, ...] = (), default: str = "allow") -> DataFrame:
    """Columns ``keep`` of each row with its ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.
    """
    rules = rules.select("host", "path", "verdict").withColumn(
        "folder", F.regexp_extract("path", r"^([\s\S]*/)?", 0))
    # No rule has more host labels or path folders than these, so urls need no
    # longer expansions.
    most = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"),
                     F.max(F.size(F.split("folder", "/")) - 1).alias("folders")).first()
    keyed_rules = _hashed(rules.withColumn("key", F.concat("host", "folder")), "key").select(
        "short", "digest", "verdict", F.concat("host", "path").alias("rule"),
        F.col("path").alias("rule_path"), F.length("host").alias("host_length"))

    parts = urls.select(*[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)],
                        url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    expanded = (
        parts.select("host", "path").distinct()
        .withColumn("labels", F.least(F.size(F.split("host", r"\.")), F.lit(most.labels or 0)))
        .withColumn("folders", F.least(F.size(F.split("path", "/")) - 1, F.lit(most.folders or 0)))
        .filter("labels > 0")
        .withColumn("suffix", F.explode(F.expr(
            "transform(sequence(1, labels), n -> substring_index(host, '.', -n))")))
        .withColumn("folder", F.explode(F.expr(
            "transform(sequence(0, folders), n -> if(n = 0, '', substring_index(path, '/', n) || '/'))")))
        .withColumn("key", F.concat("suffix", "folder")))
    found = (
        _hashed(expanded, "key").select("host", "path", "short", F.col("digest").alias("url_digest"))
        .join(keyed_rules, "short")
        .filter((F.col("digest") == F.col("url_digest")) & F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path")
        .agg(F.min(F.struct(-F.length("rule"), -F.col("host_length"), "rule", "verdict")).alias("best")))
    return (parts.join(found, ["host", "path"], "left")
            .select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], "host", "path",
                    F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
