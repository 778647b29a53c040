"""URL filtering with static rules and a tree of path templates learned for each host."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    translate,
    try_divide,
    when,
    zip_with,
)

from quotelake.llm.rows import unwrap_rows, wrap_rows
from quotelake.scaling.keyed import join_lookup
from quotelake.workspace import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
ANY_SEGMENT, ANY_REST = "*", "**"

_URL = r"://([^/?#]*)([^?#]*)"
_HEXADECIMAL_ID = r"\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTree:
    """Parameters for building and scoring a host's template tree.

    A segment with fewer than ``min_pages`` pages under its parent becomes a wildcard. Branches
    merge if their bad-page rates are within ``max_deviations`` standard errors of the pooled rate.
    A node's rate is smoothed towards its parent's with a prior weight of ``prior_pages``, and a
    template is blocked at or above ``min_purity``. Beyond ``max_depth`` segments, a node is
    expanded only while it has at least ``min_pages`` pages and both labels; otherwise the
    remaining path collapses to a single wildcard.
    """

    min_pages: int = 5
    max_deviations: float = 2.5
    prior_pages: float = 4.0
    min_purity: float = 0.7
    max_depth: int = 6


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to pages.

    ``pages`` needs a ``url`` and a boolean ``bad``, which is null for unlabelled pages. The longest
    matching rule applies, with ties broken by rule order. If no rule matches, a page is blocked
    when its template's ``purity`` (the smoothed bad-page rate) reaches ``config.min_purity``.
    Without labels, only rules can block a page. Duplicate rows are counted separately.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased,
    and the path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        coalesce(regexp_extract("url", _URL, group), lit("")) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    df = wrap_rows(pages, host=host, path=path).withColumn(
        "segments", _normalize_path_segments()
    )
    df = join_lookup(df, _infer_templates(df, config), ["host", "segments"])

    rule = _match_longest_rule(rules)
    learned_verdict = when(col("purity") >= config.min_purity, BLOCK).otherwise(ALLOW)
    return unwrap_rows(
        df,
        host=col("host"),
        path=col("path"),
        rule=rule[0],
        verdict=coalesce(rule[1], learned_verdict),
        template=coalesce(nullif("template", lit("")), lit("/")),
        purity=col("purity"),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the text and verdict of the longest matching rule, or null if none matches."""
    dotted_host = concat(lit("."), "host")
    case_expr = when(lit(False), lit(["", ""]))
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        matches = dotted_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        case_expr = case_expr.when(matches, lit([str(rule), rule.verdict]))
    return case_expr


def _normalize_path_segments() -> Column:
    """Split the lowercased path into segments, replacing hex ids and numbers with placeholders."""
    path = regexp_replace(lower("path"), _HEXADECIMAL_ID, "{id}")
    return array_remove(split(regexp_replace(path, "[0-9]+", "{n}"), "/"), "")


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _smoothed_bad_rate(prior: Column, config: TemplateTree) -> Column:
    smoothed_bad = col("bad") + config.prior_pages * prior
    return coalesce(
        try_divide(smoothed_bad, col("labelled") + config.prior_pages), prior
    )


def _infer_templates(df: DataFrame, config: TemplateTree) -> DataFrame:
    """Infer ``template`` and ``purity`` for each host's ``segments``, one tree level at a time."""
    paths = broadcast_if_small(
        df.groupBy("host", "segments").agg(
            F.count("*").alias("pages"),
            F.count("row.bad").alias("labelled"),
            count_if("row.bad").alias("bad"),
        )
    )
    totals = paths.agg(*_sum_counts()).na.fill(0).first()
    prior = lit(totals.bad / max(totals.labelled, 1))
    roots = paths.groupBy("host", lit("").alias("template")).agg(*_sum_counts())
    roots = roots.select(
        "host", "template", _smoothed_bad_rate(prior, config).alias("purity")
    )

    paths = join_lookup(paths, broadcast_if_small(roots), ["host"])
    paths = paths.withColumn("rest", col("segments"))
    for depth in count():
        paths = broadcast_if_small(paths)
        if paths.filter(size("rest") > 0).isEmpty():
            return broadcast_if_small(
                paths.select("host", "segments", "template", "purity")
            )
        if depth >= config.max_depth:
            paths = broadcast_if_small(_compress_paths(paths, config))
        paths = paths.withColumn("segment", get("rest", 0))
        join_keys = ["host", "template", "segment"]
        paths = join_lookup(
            paths, _build_child_nodes(paths, config), join_keys, "left"
        ).select(
            "host",
            "segments",
            *_COUNT_COLUMNS,
            F.slice("rest", 2, size("rest")).alias("rest"),
            concat_ws("/", "template", "child").alias("template"),
            coalesce("child_purity", "purity").alias("purity"),
        )


def _compress_paths(paths: DataFrame, config: TemplateTree) -> DataFrame:
    """Collapse ``rest`` to a single wildcard for nodes that are too small or lack mixed labels.

    For other nodes, merge the common path prefix into one segment so it takes a single tree level.
    """
    node_keys = ["host", "template"]
    suffix = when(size("rest") > 0, col("rest"))
    can_split = (col("pages") >= config.min_pages) & col("bad").between(
        1, col("labelled") - 1
    )
    # The common prefix of the lexicographic min and max paths is common to all paths.
    matches = zip_with("least", "greatest", lambda a, b: a.eqNullSafe(b))
    prefix_length = array_position(array_append(matches, False), False).cast("int") - 1
    strides = (
        paths.groupBy(*node_keys)
        .agg(
            *_sum_counts(),
            F.min(suffix).alias("least"),
            F.max(suffix).alias("greatest"),
        )
        .filter(can_split)
        .select(*node_keys, greatest(prefix_length, lit(1)).alias("stride"))
    )
    stride = col("stride")
    prefix = array_join(F.slice("rest", 1, stride), "/")
    merged = concat(array(prefix), F.slice("rest", stride + 1, size("rest")))
    compressed = when(size("rest") > 0, coalesce(merged, lit([ANY_REST])))
    paths = join_lookup(paths, broadcast_if_small(strides), node_keys, "left")
    return paths.withColumn("rest", coalesce(compressed, "rest")).drop("stride")


def _build_child_nodes(paths: DataFrame, config: TemplateTree) -> DataFrame:
    """Map each segment to its ``child`` node and ``child_purity``."""
    parent_keys = ["host", "template"]
    bad = col("bad")
    labelled = col("labelled")
    singleton_pool = concat(lit("/"), "segment")
    # Don't pool mixed-label branches that have children, which may still separate the labels.
    is_mixed = col("goes_on") & (
        greatest(bad, labelled - bad) < config.min_purity * labelled
    )
    pool = (
        when(col("pages") < config.min_pages, ANY_SEGMENT)
        .when(is_mixed, singleton_pool)
        .when(2 * bad > labelled, BLOCK)
        .otherwise(ALLOW)
    )
    branches = (
        paths.filter(isnotnull("segment"))
        .groupBy(*parent_keys, "purity", "segment")
        .agg(*_sum_counts(), F.max(size("rest") > 1).alias("goes_on"))
        .withColumn("pool", pool)
    )

    node_keys = [*parent_keys, "pool"]
    pooled_rate = col("share")
    pools = branches.groupBy(*node_keys).agg(
        try_divide(F.sum(bad), F.sum(labelled)).alias("share")
    )
    std_error = sqrt(labelled * pooled_rate * (1 - pooled_rate))
    is_outlier = (col("pool") != ANY_SEGMENT) & (
        F.abs(bad - labelled * pooled_rate) > config.max_deviations * std_error
    )
    branches = join_lookup(branches, broadcast_if_small(pools), node_keys)
    final_pool = when(is_outlier, singleton_pool).otherwise(col("pool"))
    branches = broadcast_if_small(branches.withColumn("pool", final_pool))

    # Name a merged node after its first member plus the count of other members, e.g. "de#3".
    name = when(col("pool") == ANY_SEGMENT, ANY_SEGMENT).otherwise(
        concat_ws("#", "first", nullif(col("members") - 1, lit(0)))
    )
    nodes = (
        branches.groupBy(*node_keys, "purity")
        .agg(
            *_sum_counts(),
            F.min("segment").alias("first"),
            F.count("*").alias("members"),
        )
        .select(
            *node_keys,
            name.alias("child"),
            _smoothed_bad_rate(col("purity"), config).alias("child_purity"),
        )
    )
    children = join_lookup(branches, nodes, node_keys)
    return broadcast_if_small(
        children.select(*parent_keys, "segment", "child", "child_purity")
    )
