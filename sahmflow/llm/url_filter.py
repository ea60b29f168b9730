"""Allow or block web pages by host rules and by a list of canonical URLs.

A URL's canonical form is its host and path: no scheme, query or fragment, the
host in lower case and no slash at the end. A blocked Bloom filter of the
listed URLs clears most pages without a shuffle. Those that may be listed are
joined with the list itself, which removes the filter's false positives.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sahmflow.llm.bloom import build_filter, with_possible

#: Scheme, host and path of a URL; the path ends before a query or fragment.
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without one."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path without a slash at the end; null where there is no host."""
    host = url_host(url)
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), "/+$", "")))


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    own_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
    return own_host & F.col("path").startswith(slash + path)


def filter_urls(
    pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per page: ``id_col``, host, path, rule, verdict and listed.

    ``rules`` are (host/path, "allow" or "block"). A rule fits its host and all
    subdomains where the URL's path starts with the rule's, and the longest
    fitting rule decides. Other pages are blocked when ``listed``, a table with
    column ``url``, holds a URL of the same canonical form.

    Null URLs and those without ``://`` have an empty host and path, fit no
    rule, are never listed and thus allowed. Repeated pages come back
    repeated. Null or repeated entries of the list change nothing, and an
    empty list blocks nothing.
    """
    known = listed.select(canonical_url(F.col("url")).alias("known")).where("known IS NOT NULL").distinct()
    judged = pages.select(
        F.col(id_col).alias("page"),
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
        canonical_url(F.col(url_col)).alias("canonical"),
    )
    possible = with_possible(judged, F.col("canonical"), build_filter(known, "known"), "possible")
    hits = possible.where("possible").join(known, F.col("canonical") == F.col("known"), "left")
    checked = hits.withColumn("listed", F.col("known").isNotNull()).drop("known").union(
        possible.where("NOT possible").withColumn("listed", F.lit(False))
    )
    fitting = F.lit(None).cast("string")
    verdict = F.when(F.col("listed"), "block").otherwise("allow")
    for rule, decision in sorted(rules, key=lambda pair: len(pair[0])):
        fitting = F.when(_fits(rule), rule).otherwise(fitting)
        verdict = F.when(_fits(rule), decision).otherwise(verdict)
    return checked.select(
        F.col("page").alias(id_col), "host", "path", fitting.alias("rule"), verdict.alias("verdict"), "listed"
    )
