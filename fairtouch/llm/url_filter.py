"""URL classification with explicit rules and a learned path template tree, using DataFrame operations.

Numbers and long hexadecimal ids in path segments are replaced with placeholders, then each host's
tree is built top-down. Under each node, branches that are rare, or whose share of bad pages doesn't
differ significantly from their siblings', merge into the wildcard ``*``. The rest are bucketed by
that share and merged within each bucket. Merged branches pool their subtrees at the next level.
A template is blocked if its share of bad pages, smoothed toward its host's, reaches a threshold.

The tree is built from counts per host and path shape, so a large host costs no more than a small one.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    format_string,
    get,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from fairtouch.llm.frames import unique_column_name, lookup_join
from fairtouch.runtime import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Bounded quantifiers keep matching linear in the path length.
_HEX_ID = r"(?i)\b(?=[a-f-]{0,15}[0-9])[0-9a-f-]{16,128}+\b"
_BANDS = 4


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased authority after the first ``://``, or an empty string."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path without the query or fragment, or an empty string if there is none."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    *,
    purity: float = 0.7,
    prior_pages: float = 4.0,
    min_labels: int = 5,
    significance: float = 3.0,
    levels: int = 6,
) -> DataFrame:
    """Classify each row as allowed or blocked based on its ``url``.

    Adds ``host``, ``path``, ``rule``, ``template``, ``bad_share`` and ``verdict``. The longest
    matching rule applies, and block rules win ties. Unmatched pages are blocked if ``bad_share``
    is at least ``purity``. The tree is trained on rule verdicts, falling back to ``is_bad``, which
    is null for unlabelled pages. ``prior_pages`` is the smoothing pseudocount. A branch is
    significant if it has at least ``min_labels`` labels and an absolute z-score above
    ``significance``. The tree is at most ``levels`` deep; the last level holds the rest of the path.

    URLs that are null or lack ``://`` are classified normally, with an empty host and path.
    Rows are not deduplicated. If there are no labels, nothing is blocked.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    parsed_col = unique_column_name(pages, "parsed")
    host = url_host(col("url"))
    path = url_path(col("url"))
    pages = pages.withColumn(parsed_col, struct(host.alias("host"), path.alias("path")))
    host = col(parsed_col)["host"]
    path = col(parsed_col)["path"]
    rule = _match_longest_rule(host, path, rules)
    shape = _normalize_path_segments(path, levels)

    label = coalesce(rule["verdict"] == BLOCK, is_bad)
    shapes, metrics = materialize_with_metrics(
        pages.select(host.alias("host"), shape.alias("shape"), label.alias("label"))
        .groupBy("host", "shape")
        .agg(count("label").alias("labels"), count_if("label").alias("bad"))
        .withColumn("template", lit("")),
        depth=zeroifnull(F.max(size("shape"))),
        bad_share=zeroifnull(F.sum("bad") / (F.sum("labels") + prior_pages)),
    )
    for level in range(metrics["depth"]):
        shapes = materialize(_extend_templates(shapes, level, min_labels, significance))
    scored_shapes = _with_bad_share(shapes, metrics["bad_share"], prior_pages)

    learned_col = unique_column_name(pages, "learned")
    template_lookup = scored_shapes.select(
        struct("host", "shape"), struct("template", "bad_share")
    )
    bad_share = col(learned_col)["bad_share"]
    output_columns = {
        "host": host,
        "path": path,
        "rule": rule["name"],
        "template": col(learned_col)["template"],
        "bad_share": bad_share,
        "verdict": coalesce(
            rule["verdict"], when(bad_share >= purity, BLOCK).otherwise(ALLOW)
        ),
    }
    join_key = struct(host.alias("host"), shape.alias("shape"))
    return (
        lookup_join(pages, join_key, template_lookup, learned_col)
        .withColumns(output_columns)
        .drop(parsed_col, learned_col)
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none match."""
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (len(r.host + r.path), r.verdict), reverse=True
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        matched_rule = matched_rule.when(
            is_match, struct(name.alias("name"), verdict.alias("verdict"))
        )
    return matched_rule


def _normalize_path_segments(path: Column, levels: int) -> Column:
    """Split a path into segments, replacing ids and numbers with placeholders."""
    normalized = regexp_replace(regexp_replace(path, _HEX_ID, "{id}"), "[0-9]+", "{n}")
    return array_remove(split(btrim(normalized, lit("/")), "/+", levels), "")


def _count_labels(shapes: DataFrame, key: Column) -> DataFrame:
    """Sum the ``labels`` and ``bad`` counts per key."""
    sums = struct(F.sum("labels").alias("labels"), F.sum("bad").alias("bad"))
    return shapes.groupBy(key.alias("key")).agg(sums)


def _extend_templates(
    shapes: DataFrame, level: int, min_labels: int, significance: float
) -> DataFrame:
    """Append each shape's merged branch at this level to its ``template``."""
    shapes = shapes.withColumn("segment", get("shape", level))
    node_key = struct("host", "template")
    edge_key = struct("host", "template", "segment")
    branches = materialize(
        shapes.dropna(subset="segment")
        .groupBy("host", "template", "segment")
        .agg(F.sum("labels").alias("labels"), F.sum("bad").alias("bad"))
    )
    supported = branches.filter(col("labels") >= max(min_labels, 1))
    supported = lookup_join(
        supported, node_key, _count_labels(branches, node_key), "node"
    )

    branch_share = expr("bad / labels")
    pooled_share = expr("node.bad / node.labels")
    variance = pooled_share * (1 - pooled_share) * expr("1 / labels - 1 / node.labels")
    is_significant = F.pow(branch_share - pooled_share, 2) > significance**2 * variance
    band = least(floor(branch_share * _BANDS), lit(_BANDS - 1)).alias("band")
    retained_branches = materialize(
        supported.filter(is_significant | expr("labels = node.labels")).select(
            edge_key.alias("edge"), struct(node_key.alias("node"), band).alias("group")
        )
    )
    first = F.min("edge.segment")
    last = F.max("edge.segment")
    separator = when(count("*") > 2, "|...|").otherwise("|")
    branch_name = when(first == last, first).otherwise(
        format_string("(%s%s%s)", first, separator, last)
    )
    named_branches = lookup_join(
        retained_branches,
        col("group"),
        retained_branches.groupBy("group").agg(branch_name),
        "branch",
    )

    joined = lookup_join(
        shapes, edge_key, named_branches.select("edge", "branch"), "branch"
    )
    next_segment = when(col("segment").isNotNull(), coalesce("branch", lit("*")))
    template = concat_ws("/", "template", next_segment)
    return joined.withColumn("template", template).drop("segment", "branch")


def _with_bad_share(
    shapes: DataFrame, global_share: float, prior_pages: float
) -> DataFrame:
    """Add the share of bad pages in each shape's template, smoothed toward its host's."""

    def smooth_share(counts: Column, prior: Column) -> Column:
        return (counts["bad"] + prior_pages * prior) / (counts["labels"] + prior_pages)

    host = col("host")
    template_key = struct("host", "template")
    with_counts = lookup_join(
        shapes, template_key, _count_labels(shapes, template_key), "in_template"
    )
    with_counts = lookup_join(with_counts, host, _count_labels(shapes, host), "in_host")
    host_share = smooth_share(col("in_host"), lit(global_share))
    return with_counts.withColumn(
        "bad_share", smooth_share(col("in_template"), host_share)
    )
