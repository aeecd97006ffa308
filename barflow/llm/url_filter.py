"""Allow and block rules for URLs, looked up by hashed host and path expressions.

A rule names a host and the beginning of a path. Every URL is expanded into all
expressions that a fitting rule could have: each suffix of its host, at label
borders, with each beginning of its path that ends in a slash. These meet the
rules on a short hash prefix; the full digest then confirms the match. The
longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules as host and path; paths end in a slash.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

#: Words of a host name that mark unwanted sites where no rule fits.
UNWANTED = r"(^|[.-])(bets?|betting|casino|poker|porn|sex|xxx|warez|torrents?|pills)([.-]|$)"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SHORT = 8


def url_host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_expressions(host: str, path: str) -> Column:
    """All host suffixes with all path beginnings that end in a slash; none for a path without a leading slash."""
    return F.expr(f"""
        flatten(transform(sequence(1, size(split({host}, '[.]'))), i ->
            transform(filter(sequence(1, length({path})), n -> substring({path}, n, 1) = '/' and startswith({path}, '/')), n ->
                concat(substring_index({host}, '.', -i), substring({path}, 1, n)))))""")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` holds (rule, verdict), each rule a lower-case host and a path that
    ends in a slash. It fits its host and all subdomains. Of rules of equal
    length the first in the alphabet wins. Where none fits, rule is null, and
    the verdict is ``block`` if the host name holds an unwanted word, else
    ``allow``. A null URL, or one without ``://``, has an empty host and path.
    Repeated rows are judged alike; other columns are not read.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    asked = urls.select("host", "path").distinct().select("host", "path", F.explode(url_expressions("host", "path")).alias("expression"))
    asked = asked.withColumn("digest", F.sha2("expression", 256))
    listed = rules.dropDuplicates(["rule"]).select("rule", F.col("verdict").alias("decision"), F.sha2("rule", 256).alias("rule_digest"))
    short = F.substring("digest", 1, _SHORT) == F.substring("rule_digest", 1, _SHORT)
    fits = asked.join(listed, short & (F.col("digest") == F.col("rule_digest")))
    best = fits.groupBy("host", "path").agg(F.min(F.struct(-F.length("rule"), "rule", "decision")).alias("best"))
    default = F.when(F.col("host").rlike(UNWANTED), "block").otherwise("allow")
    return urls.join(best, ["host", "path"], "left").select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.decision", default).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = ", ".join(f"('{rule}', '{verdict}')" for rule, verdict in RULES)
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), spark.sql(f"SELECT * FROM VALUES {rules} AS t(rule, verdict)"))
