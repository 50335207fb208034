"""Rule-based URL filtering that also blocks the aliases of blocked URLs.

A blocked page is often reachable through other URLs that redirect to it or declare it canonical.
These links form a graph in which each connected component represents one page. A block on any URL
propagates to the whole component, but never overrides an explicit allow rule.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators.graph import connected_components
from gridlake.operators.joins import broadcast_if_small, join_groups, join_salted
from gridlake.storage import materialize, materialize_step

ALLOW, BLOCK = "allow", "block"

# Maximum number of labels in a domain name, and therefore in a rule.
_MAX_DOMAIN_LABELS = 127

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ATTR_EQUALS_PATTERN = r"""\s*=\s*["']?"""
_TARGET_PATTERN = r"""([^"'\s>]+)"""
_CANONICAL_LINK_PATTERN = rf"(?i)<link(?=[^<>]*\srel{_ATTR_EQUALS_PATTERN}canonical\b)[^<>]*\shref{_ATTR_EQUALS_PATTERN}{_TARGET_PATTERN}"
_META_REFRESH_PATTERN = rf"(?i)<meta(?=[^<>]*\shttp-equiv{_ATTR_EQUALS_PATTERN}refresh\b)[^<>]*?[;,]\s*url{_ATTR_EQUALS_PATTERN}{_TARGET_PATTERN}"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a rules DataFrame from pairs such as `("block", "example.com/ads/")`."""
    pairs = F.lit([list(pair) for pair in rules]).cast("array<array<string>>")
    exploded = spark.range(1, numPartitions=1).select(F.explode(pairs).alias("pair"))
    return exploded.selectExpr("pair[0] AS verdict", "pair[1] AS rule")


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Return the `page_id`, `host`, `path`, matched `rule` and `verdict` for each page's `url`.

    `rules` has a `verdict` and a `rule`, which is a host followed by a path prefix. A rule matches
    URLs on that host or its subdomains whose path starts with the prefix. The longest matching
    rule applies, and allow takes precedence on ties. `links` has the `url` and `target` of each
    redirect or canonical link; see `extract_declared_links`. Its URLs need not appear in `pages`
    and are compared without scheme or fragment. A page with no matching rule is blocked if links
    connect it to a blocked address; `blocked_alias` is the first such address in sort order.

    A URL that is null or has no `://` gets an empty host and path, has no links and is allowed.
    URLs can be any length. Incomplete rules and links are ignored, as are all other columns.
    Duplicate pages are preserved, empty `pages` gives no rows, and empty `rules` allows everything.
    """
    parsed_pages = pages.select(
        "page_id",
        _host(F.col("url")).alias("host"),
        _part(F.col("url"), 2).alias("path"),
        _address(F.col("url")).alias("address"),
    )
    verdicts = materialize_step(
        partial(_resolve_verdicts, parsed_pages.select("address"), rules, links)
    )
    inherited_verdict = F.when(F.col("cause").isNull(), ALLOW).otherwise(BLOCK)
    return join_salted(
        parsed_pages, verdicts, "address", spread_by="page_id", how="left"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", inherited_verdict).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("cause")).alias("blocked_alias"),
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return the `url` and absolute `target` of each canonical link and meta refresh in `html`."""
    matches = [
        F.regexp_extract_all("html", F.lit(pattern), 1)
        for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
    ]
    raw_links = pages.select("url", F.explode(F.concat(*matches)).alias("target"))
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    return raw_links.select("url", _resolve_url(F.col("url"), target).alias("target"))


def _resolve_verdicts(
    addresses: DataFrame, rules: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each `address` that has a `rule` and `verdict`, or a blocked alias as its `cause`."""
    edges = links.select(
        _address(F.col("url")).alias("a"), _address(F.col("target")).alias("b")
    )
    components = connected_components(edges)
    members = components.selectExpr("node AS address", "component").union(
        components.selectExpr("component", "component").distinct()
    )
    rule_matches = materialize(
        _apply_rules(addresses.union(members.select("address")), rules)
    )
    blocked = members.join(
        rule_matches.filter(F.col("verdict") == BLOCK).hint("merge"), "address"
    )
    causes = blocked.groupBy("component").agg(F.expr("min(address) AS cause"))
    aliases = join_groups(members, causes.hint("merge"), ["component"]).drop(
        "component"
    )
    return rule_matches.join(aliases, "address", "full")


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _host(url: Column) -> Column:
    return _ascii_lower(_part(url, 1))


def _address(url: Column) -> Column:
    """Normalize a URL to its host, path and query; null if it has no host."""
    return F.when(
        _part(url, 1) != "", F.concat(_host(url), _part(url, 2), _part(url, 3))
    )


def _resolve_url(base: Column, target: Column) -> Column:
    origin = F.regexp_extract(base, r"^[^:]*://[^/?#]*", 0)
    base_dir = F.concat(F.regexp_replace(_part(base, 2), r"/[^/]*$", ""), F.lit("/"))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(
            target.startswith("//"),
            F.concat(F.regexp_extract(base, "^[^:]*:", 0), target),
        )
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.startswith("?"), F.concat(origin, _part(base, 2), target))
        .when(target.startswith("#"), base)
        .otherwise(F.concat(origin, _remove_dot_segments(F.concat(base_dir, target))))
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the `.` and `..` segments of an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, r"/[^/]*$", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    return F.aggregate(F.split(F.substr(path, F.lit(2)), "/"), F.lit(""), apply_segment)


def _apply_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best rule for each matched `address`, joining on its host and parent domains."""
    parsed_rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "rule",
        "verdict",
        _ascii_lower(F.substring_index("rule", "/", 1)).alias("domain"),
        F.regexp_extract("rule", "(?s)/.*", 0).alias("prefix"),
    )
    parsed_addresses = addresses.select(
        "address",
        F.regexp_extract("address", "^[^/?]*", 0).alias("host"),
        F.regexp_extract("address", "^[^/?]*([^?]*)", 1).alias("path"),
    )
    label_counts_sql = (
        f"sequence(1, least(size(split(host, '[.]')), {_MAX_DOMAIN_LABELS}))"
    )
    domains = F.expr(
        f"transform({label_counts_sql}, n -> substring_index(host, '.', -n))"
    )
    suffixes = parsed_addresses.withColumn("domain", F.explode(domains))
    domain_matches = suffixes.join(broadcast_if_small(parsed_rules), "domain")
    return (
        domain_matches.filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("address")
        .agg(F.expr("min(struct(-length(rule), verdict, rule)) AS best"))
        .select("address", "best.rule", "best.verdict")
    )
