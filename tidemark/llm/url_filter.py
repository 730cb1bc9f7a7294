"""Apply allow and block rules to URLs, and propagate blocks to their aliases.

Redirects, ``<meta http-equiv="refresh">`` and ``<link rel="canonical">`` each mark two URLs as the same page. The
connected components of these links are the alias groups. If a rule blocks any URL in a group, crawled or not,
the whole group is blocked, except for URLs that a rule explicitly allows.
"""

import html
import re
from collections.abc import Sequence
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.url_rules import (
    ALLOW,
    BLOCK,
    UrlRule,
    create_rules_df,
    with_best_rule,
)
from tidemark.llm.urls import normalize_url, extract_host, extract_path
from tidemark.operators.components import component_representatives
from tidemark.operators.skew import salted_lookup_join
from tidemark.sources.scratch import ScratchTable, materialize

# Comments and scripts are matched only to skip the tags inside them.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*+))"
)
_REFRESH_TARGET_PATTERN = r"""(?is)\A[\s\d.]*+[;,]\s*+(?:url\s*+=\s*+)?['"]?([^'"]*)"""


def evaluate_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    redirects: DataFrame | None = None,
) -> DataFrame:
    """Return one row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``.

    ``rules`` may be a DataFrame of any size with the columns ``verdict``, ``host`` and ``path``. ``redirects`` adds
    optional crawler redirects from ``url`` to ``target``. The longest matching rule applies, and allow wins ties. An
    unmatched page is allowed unless an alias is blocked, in which case ``blocked_alias`` is the smallest such URL.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed. Null or empty HTML
    yields no links. Null ids and duplicate rows are preserved, extra columns are ignored, and empty input gives
    an empty result.
    """
    url = F.col("url")
    rules = (
        rules
        if isinstance(rules, DataFrame)
        else create_rules_df(pages.sparkSession, rules)
    )
    page_key = F.struct(
        "page_id", F.monotonically_increasing_id().alias("number")
    ).alias("page")
    crawled = ScratchTable(
        pages.select(
            page_key, url, _extract_alias_targets(F.col("html")).alias("targets")
        ),
        "urls",
    )
    raw_links = crawled.rows.select(url, F.explode("targets").alias("target"))
    links = raw_links.select(
        url, F.arrow_udf(_resolve_urls, "string")(url, "target").alias("target")
    )
    links = ScratchTable(
        links if redirects is None else links.union(redirects.select("url", "target")),
        "aliases",
    )

    linked_urls = links.rows.select(F.explode(F.array("url", "target")).alias("url"))
    all_urls = with_best_rule(
        crawled.rows.drop("targets").unionByName(linked_urls, allowMissingColumns=True),
        rules,
    )
    evaluated_urls = ScratchTable(
        all_urls.withColumn("address", normalize_url(url)), "ruled"
    )
    blocked = _find_blocked_addresses(evaluated_urls.rows, links.rows)
    crawled.free()
    links.free()

    blocked_alias = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
    return salted_lookup_join(
        evaluated_urls.rows.filter(F.col("page").isNotNull()),
        blocked,
        ["address"],
        total=crawled.count,
    ).select(
        "page.page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        F.col("rule.name").alias("rule"),
        F.coalesce(
            "rule.verdict", F.when(blocked_alias.isNotNull(), BLOCK), F.lit(ALLOW)
        ).alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )


def _find_blocked_addresses(evaluated_urls: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``address`` whose alias group has a blocked URL, with the smallest such URL as ``blocked_alias``."""
    edges = links.select(
        normalize_url(F.col("url")).alias("node"),
        normalize_url(F.col("target")).alias("other"),
    )
    representatives = component_representatives(
        edges.filter(F.col("node") != F.col("other"))
    )
    alias_groups = representatives.rows.withColumnRenamed("node", "address")
    blocked = evaluated_urls.filter(
        (F.col("rule.verdict") == BLOCK) & F.col("address").isNotNull()
    )
    blocked = blocked.groupBy("address").agg(F.min("url").alias("blocked_alias"))
    blocked_groups = (
        blocked.join(alias_groups, "address")
        .groupBy("leader")
        .agg(F.min("blocked_alias").alias("blocked_alias"))
    )
    propagated = salted_lookup_join(
        alias_groups, blocked_groups, ["leader"], "inner", total=representatives.count
    ).drop("leader")
    addresses = materialize(
        propagated.unionByName(blocked.join(alias_groups, "address", "left_anti")),
        "blocked",
    )
    representatives.free()
    return addresses


def _extract_alias_targets(page_html: Column) -> Column:
    """Extract the unresolved canonical and meta refresh URLs from a page's HTML."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        is_refresh = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_url = F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )
        return F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )

    tags = F.array_remove(
        F.regexp_extract_all(page_html, F.lit(_LINK_OR_META_PATTERN), 1), ""
    )
    return F.filter(F.transform(tags, extract_target), lambda target: target != "")


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(
        tag, rf"""(?i)[\s"']{name}\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+)""", 1
    )
    return F.regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")


def _resolve_urls(bases: pa.Array, targets: pa.Array) -> pa.Array:
    def resolve_url(base: str | None, target: str) -> str | None:
        try:
            return urljoin(base or "", _unescape_attribute(target).strip())
        except ValueError:
            return None

    return pa.array(
        map(resolve_url, bases.to_pylist(), targets.to_pylist()), pa.string()
    )


def _unescape_attribute(value: str) -> str:
    """Unescape only HTML entities that end in a semicolon, so that ``&copy=1`` stays a query parameter."""
    return re.sub(r"&#?\w+;", lambda match: html.unescape(match[0]), value)
