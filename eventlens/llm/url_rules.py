"""Allow and block rules for URLs, found through their rarest literal token.

A rule is a regular expression over host and path with the literal tokens that a
matching URL must contain. Each rule is indexed under the one that is rarest in
the URLs at hand; a URL's tokens fetch the candidate rules, and only those run
their expressions. Rules without a sure token are candidates for every URL.

Rules for odd input: a URL that is null or has no ``://`` has an empty host and
path, which only token-free rules can match; equal URLs are judged once; an empty
rule list leaves the default verdict; other columns pass through, and columns
named like the results are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = r"[A-Za-z0-9\u0080-￿]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words in a host or path that mark gambling, pill shops and ad trackers.
BLOCKED_WORDS = ["ads", "adserver", "bets", "betting", "casino", "doubleclick", "pills", "poker", "porn", "tracker", "viagra", "xxx"]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z as a-z."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def prefix_rules(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules (action, host, path prefix) for a host and all its subdomains; the longest wins."""
    rows = spark.createDataFrame(rules, "action string, host string, path string")
    name = F.concat("host", "path")
    return rows.select(
        name.alias("rule"),
        "action",
        F.lit(1).alias("tier"),
        F.concat(F.lit(r"^(?:[^/]*\.)?"), F.regexp_replace(name, r"([^A-Za-z0-9/\u0080-￿])", r"\\$1")).alias("pattern"),
        F.regexp_extract_all(F.regexp_replace(name, TOKEN + "$", ""), F.lit(TOKEN), F.lit(0)).alias("tokens"),
    )


def word_rules(spark: SparkSession, words: list[str], action: str = "block") -> DataFrame:
    """Rules for whole words anywhere in host or path; they count only where no prefix rule fits."""
    rows = spark.createDataFrame([(w,) for w in words], "rule string")
    edge = r"[^A-Za-z0-9\u0080-￿]"
    pattern = F.concat(F.lit(f"(?:^|{edge})"), F.col("rule"), F.lit(f"(?:{edge}|$)"))
    return rows.select("rule", F.lit(action).alias("action"), F.lit(0).alias("tier"), pattern.alias("pattern"), F.array("rule").alias("tokens"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the prefix rule that decided), ``word_rule`` and ``verdict``."""
    added = {"host", "path", "rule", "word_rule", "verdict"}
    rest = [c for c in pages.columns if c not in added]
    pages = pages.select(*rest, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = pages.select("host", "path").distinct()
    whole = F.concat("host", "path")
    tokens = urls.select("host", "path", F.explode(F.array_union(F.array(F.lit("")), F.regexp_extract_all(whole, F.lit(TOKEN), F.lit(0)))).alias("token"))
    named = rules.withColumn("token", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))))
    uses = tokens.join(named.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    index = (
        named.join(uses, "token", "left")
        .groupBy("rule", "action", "tier", "pattern")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"].alias("token"))
    )
    fits = tokens.join(index, "token").where(F.expr("concat(host, path) rlike pattern"))
    best = fits.groupBy("host", "path").agg(F.max(F.struct("tier", F.length("rule").alias("length"), "rule", "action")).alias("_best_rule"))
    judged = pages.join(best, ["host", "path"], "left")
    return judged.select(
        *rest,
        "host",
        "path",
        F.when(F.col("_best_rule.tier") == 1, F.col("_best_rule.rule")).alias("rule"),
        F.when(F.col("_best_rule.tier") == 0, F.col("_best_rule.rule")).alias("word_rule"),
        F.coalesce("_best_rule.action", F.lit(default)).alias("verdict"),
    )
