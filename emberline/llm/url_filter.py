"""Apply URL allow and block rules, propagating blocks across redirects and canonical links."""

from __future__ import annotations

import html
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.steps import materialise
from emberline.llm.urls import canonical_url, extract_host, extract_path
from emberline.operators.components import find_connected_components
from emberline.operators.joins import lookup_join, skew_join
from emberline.session import collect_bounded

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "action string, host string, path string"

_MAX_HOST_LABELS = 127
_RULE_ENTRY_TYPE = (
    "struct<length:int,allows:boolean,rule:string,path:string,action:string>"
)
_ALIAS_PREFILTER = r"(?i)<(?:link|meta)\s[^<>]*(?:canonical|refresh)"
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"
_CANONICAL_LINK = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref\s*=\s*["']?\s*([^"'\s<>]+)"""
_META_REFRESH = (
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)"""
    r"""[^<>]*\scontent\s*=\s*["']?[\s\d.]*[;,]\s*url\s*=\s*["']?([^"'\s<>]+)"""
)


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Extract each page's first canonical link and first meta refresh as (`source`, `target`) rows.

    Relative targets are resolved against the page's `url`. Comments and scripts are ignored.
    """
    markup = F.regexp_replace("html", _COMMENT_OR_SCRIPT, "")
    links = [
        F.regexp_extract("markup", pattern, 1)
        for pattern in (_CANONICAL_LINK, _META_REFRESH)
    ]
    return (
        pages.where(F.col("url").isNotNull() & F.col("html").rlike(_ALIAS_PREFILTER))
        .select(F.make_valid_utf8("url").alias("source"), markup.alias("markup"))
        .select("source", F.explode(F.array_remove(F.array(*links), "")).alias("link"))
        .select(
            "source",
            F.arrow_udf(_resolve_links, "string")("source", "link").alias("target"),
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page, returning `page_id`, `host`, `path`, `rule`, `verdict` and the reason.

    `rules` follows `RULES_SCHEMA`. A rule matches by path prefix on its host and all subdomains.
    The longest match takes precedence, with ties resolved in favour of allow rules.

    Redirects (`source`, `target`) and links from `extract_aliases` form an undirected graph whose
    connected components are the alias groups. A page with no matching rule is blocked if a rule
    blocks any URL in its group, crawled or not; that URL is reported in `blocked_alias`. Explicitly
    allowed pages stay allowed. `alias_class` is the group's first canonical URL in sort order.

    A URL that is null or has no `://` has an empty host and path, and is allowed. Null HTML
    yields no aliases, and long HTML is searched in full. Rules or redirects with a null field are
    ignored. Every row gets a verdict, including duplicates. Other columns are ignored, and empty
    input produces an empty result.
    """
    rule_tables = _group_rules_by_host(rules)
    links = extract_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    endpoints = [
        canonical_url(F.col(name)).alias(name) for name in ("source", "target")
    ]
    alias_groups = _build_alias_groups(
        materialise(links.select(*endpoints)), rule_tables
    )

    page_urls = pages.select(
        "page_id", "url", canonical_url(F.col("url")).alias("node")
    )
    joined = lookup_join(_with_rule(page_urls, rule_tables), alias_groups, ["node"])
    inherited_block = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce(
            "action", F.when(inherited_block.isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        inherited_block.alias("blocked_alias"),
        F.coalesce("alias_class", "node").alias("alias_class"),
    )


def _resolve_links(sources: pa.Array, links: pa.Array) -> pa.Array:
    def resolve(source: str, link: str) -> str | None:
        try:
            return urljoin(source, html.unescape(link))
        except ValueError:
            return None

    return pa.array(map(resolve, sources.to_pylist(), links.to_pylist()), pa.string())


def _group_rules_by_host(rules: DataFrame) -> dict[int, DataFrame]:
    """Group rules by host and return one lookup table per hostname label count."""
    action = F.col("action")
    validated_action = F.when(action.isin(ALLOW, BLOCK), action).otherwise(
        F.raise_error(F.concat(F.lit("A rule must allow or block, not "), action))
    )
    host = extract_host(F.concat(F.lit("://"), "host"))
    rule_name = F.concat(host, "path")
    precedence = [
        F.length(rule_name).alias("length"),
        (action == ALLOW).alias("allows"),
    ]
    entry = F.struct(
        *precedence, rule_name.alias("rule"), "path", validated_action.alias("action")
    )
    host_rules = materialise(
        rules.dropna(subset=["action", "host", "path"])
        .groupBy(host.alias("suffix"))
        .agg(F.collect_set(entry).alias("rules"))
        .withColumn("n_labels", F.size(F.split("suffix", r"\.")))
    )
    label_counts = collect_bounded(
        host_rules.select("n_labels").distinct(), _MAX_HOST_LABELS, "host lengths"
    )
    return {
        n: host_rules.where(F.col("n_labels") == n).drop("n_labels")
        for (n,) in sorted(label_counts)
    }


def _with_rule(df: DataFrame, rule_tables: dict[int, DataFrame]) -> DataFrame:
    """Add the `host` and `path` of each `url`, plus the best matching `rule` and its `action`."""

    def matches_path(entry: Column) -> Column:
        return F.col("path").startswith(entry.path)

    url = F.col("url")
    null_rule = F.lit(None).cast(_RULE_ENTRY_TYPE)
    df = df.withColumns(
        {"host": extract_host(url), "path": extract_path(url), "best": null_rule}
    )
    for n_labels, host_rules in rule_tables.items():
        keyed = df.withColumn("suffix", F.substring_index("host", ".", -n_labels))
        df = (
            lookup_join(keyed, host_rules, ["suffix"])
            .withColumn(
                "best", F.greatest("best", F.array_max(F.filter("rules", matches_path)))
            )
            .drop("suffix", "rules")
        )
    return df.select("*", "best.rule", "best.action").drop("best")


def _build_alias_groups(
    links: DataFrame, rule_tables: dict[int, DataFrame]
) -> DataFrame:
    """Map each linked URL (`node`) to its `alias_class` and the group's first `blocked_alias`."""
    edges = links.where("source != target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    components = find_connected_components(edges)
    nodes = components.union(components.select("low", "low").distinct()).toDF(
        "url", "alias_class"
    )
    blocked_groups = (
        _with_rule(nodes, rule_tables)
        .where(F.col("action") == BLOCK)
        .groupBy("alias_class")
        .agg(F.min("url").alias("blocked_alias"))
    )
    annotated_nodes = skew_join(nodes, blocked_groups, ["alias_class"], "left")
    return materialise(annotated_nodes.withColumnRenamed("url", "node"))
