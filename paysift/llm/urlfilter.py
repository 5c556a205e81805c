"""Allow and block rules for URLs, matched by hash on any number of rules and URLs.

A rule names a host and a path prefix.  Each URL is expanded into every host
suffix and path prefix that a rule could be written as; the expansions meet the
rules in an equi-join on a short hash prefix, full digests confirm the match, and
the most specific matching rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.components import written

DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """Text between the first :// and the next /, ? or #, with A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Text after the host, up to ? or #; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """One row per page: id, host, path, rule, verdict.

    ``rules`` has the columns host, path and verdict.  A rule fits its host and
    all subdomains when the URL's path starts with the rule's path.  Of several
    the longest wins, then the one with the longer host, then block before allow.
    Without a fitting rule ``rule`` is null and the verdict is ``default``.  A null
    URL, or one without ://, has an empty host and path and fits no rule.
    Rules with a null in any column are ignored; other columns of pages too.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null")
    rules = rules.select(
        F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length"),
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_length"),
    )
    named = rules.select("rule", "verdict", "host_length", _digest(F.col("rule")).alias("digest"))
    named = named.withColumn("short", F.substring("digest", 1, 8))
    # A URL is expanded only into the forms that some rule has.  Host names have at most 127
    # labels and rule paths are short, so the distinct forms are few however many rules there are.
    forms = [tuple(r) for r in rules.select("labels", "path_length").distinct().collect()]
    forms = forms or [(0, 0)]
    forms = F.arrays_zip(F.lit([f[0] for f in forms]).alias("labels"), F.lit([f[1] for f in forms]).alias("path_length"))

    urls = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"))
    urls = urls.withColumns({"host": url_host(F.col("_url")), "path": url_path(F.col("_url"))})
    distinct = urls.where("host <> ''").select("host", "path").distinct()
    expanded = (
        distinct.select("host", "path", F.explode(forms).alias("form"))
        .where("size(split(host, '\\\\.')) >= form.labels and length(path) >= form.path_length")
        .select("host", "path", F.expr("concat(substring_index(host, '.', -form.labels), left(path, form.path_length))").alias("expression"))
        .withColumn("digest", _digest(F.col("expression")))
        .withColumn("short", F.substring("digest", 1, 8))
    )
    best = (
        expanded.alias("u").join(named.alias("r"), "short").where("u.digest = r.digest")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", F.col("verdict"), "rule")).alias("best"))
    )
    # Written first, so that a host and path of very many pages is not joined in one task.
    return urls.join(written(best, "best-rules"), ["host", "path"], "left").select(
        F.col("_id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
