"""Allow or block pages by URL rules, propagating blocks to every alias.

A blocked site stays reachable through shorteners, mirrors and moved domains. Redirects and
canonical links group such URLs into connected components, and a block on any URL applies to its
whole component, except for URLs that a rule explicitly allows. Everything runs as DataFrame
operations; each page's HTML is reduced to its alias targets during the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescreen.functions.columns import named
from rarescreen.llm import urls
from rarescreen.llm.components import connected_components
from rarescreen.llm.corpus import stored, text_or_empty
from rarescreen.runtime import create_small_table

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rule table for ``apply_url_rules`` from a short list of (action, host, path)."""
    return create_small_table(spark, rules, "action string, host string, path string")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str | None = "html",
) -> DataFrame:
    """Return an allow or block verdict for every row of ``pages``.

    ``rules`` can be any size and has ``action``, ``host`` and ``path``. A rule matches URLs on its
    host and all subdomains by path prefix. The longest match wins, and allow wins ties. Rules
    without a host or with another action are ignored. Aliases come from the canonical links and
    refresh tags in ``html_col``, and from the crawler's ``redirects`` (``url``, ``location``).
    URLs that appear only as link targets are also matched against the rules and propagate blocks.

    Returns the id, ``host``, ``path``, the directly matched ``rule`` or null, the ``verdict``,
    ``alias_group`` (the minimum URL in the component) and, for inherited blocks, the originating
    rule as ``inherited_rule``. A null URL or one without ``://`` has an empty host and path,
    no aliases, and is allowed. Null HTML declares no aliases. Duplicate rows are preserved.
    """
    url = named(url_col).cast("string")
    targets = urls.extract_aliases(named(html_col) if html_col else F.lit(""))
    page_urls = pages.select(
        named(id_col).alias("id"),
        urls.normalize_url(url).alias("address"),
        targets.alias("targets"),
    )
    page_urls = stored(page_urls, "page-addresses")
    groups = connected_components(_build_alias_edges(page_urls, redirects)).toDF(
        "address", "alias_group"
    )

    addresses = (
        page_urls.select("address")
        .union(groups.select("address"))
        .union(groups.select("alias_group"))
    )
    matches = stored(_match_best_rules(addresses, rules), "ruled-addresses")

    # Hint sort-merge joins: URLs compress so well that Spark would try to broadcast large tables.
    def with_alias_group(df: DataFrame) -> DataFrame:
        joined = df.join(groups.hint("merge"), "address", "left")
        return joined.withColumn("alias_group", F.coalesce("alias_group", "address"))

    blocked = with_alias_group(matches.filter(F.col("action") == BLOCK)).groupBy(
        "alias_group"
    )
    blocked = stored(blocked.agg(F.min("rule").alias("group_rule")), "blocked-groups")
    group_verdict = F.when(F.col("group_rule").isNull(), ALLOW).otherwise(BLOCK)
    return (
        with_alias_group(page_urls)
        .join(blocked.hint("merge"), "alias_group", "left")
        .join(matches.hint("merge"), "address", "left")
        .select(
            F.col("id").alias(id_col),
            urls.extract_host(F.col("address")).alias("host"),
            urls.extract_path(F.col("address")).alias("path"),
            "rule",
            F.coalesce("action", group_verdict).alias("verdict"),
            "alias_group",
            F.when(F.col("rule").isNull(), F.col("group_rule")).alias("inherited_rule"),
        )
    )


def _build_alias_edges(page_urls: DataFrame, redirects: DataFrame | None) -> DataFrame:
    edges = page_urls.select("address", F.explode("targets").alias("target"))
    if redirects is not None:
        edges = edges.union(
            redirects.select(urls.normalize_url(F.col("url")), "location")
        )
    resolved = edges.withColumn(
        "target", urls.resolve_url(F.col("address"), F.col("target"))
    )
    return stored(
        resolved.withColumn("target", urls.normalize_url(F.col("target"))), "aliases"
    )


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``action`` for each matched ``address``."""
    valid_rules = rules.filter(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        "action",
        urls.extract_host(F.concat(F.lit("://"), "host")).alias("domain"),
        text_or_empty("path").alias("prefix"),
    )
    candidates = addresses.withColumn(
        "host", urls.extract_host(F.col("address"))
    ).select(
        "address",
        urls.extract_path(F.col("address")).alias("path"),
        F.explode(urls.parent_domains(F.col("host"))).alias("domain"),
    )
    # Look up each path once per distinct prefix length in its domain, regardless of rule count.
    prefix_lengths = valid_rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        (-F.length(rule)).alias("shortness"), "action", rule.alias("rule")
    )
    return (
        candidates.join(stored(prefix_lengths, "rule-lengths"), "domain")
        .withColumn("prefix", F.left("path", "length"))
        .join(valid_rules, ["domain", "prefix"])
        .groupBy("address")
        .agg(F.min(precedence).alias("best"))
        .select("address", "best.action", "best.rule")
    )
