"""Filter URLs using explicit rules and path templates learned from labelled pages.

Each host's paths form a tree, which is generalised top-down, one level per pass:

1. Numbers and identifiers within a segment are normalised to ``{n}`` and ``{id}``.
2. A branch keeps its literal segment only if it has no siblings, or if its bad-page rate differs
   significantly from theirs. All other branches, including rare ones, are merged into ``*`` along
   with their subtrees, so ``/*/print`` is learned from the pages of all sections.
3. A template is blocked if its smoothed bad-page rate reaches a threshold.

The tree is built from counts per distinct normalised path, and every join is skew-safe, so a single
host may account for any fraction of the URLs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.llm.columns import skew_safe_left_join
from hitmill.operators.reuse import add_optimizer_barrier
from hitmill.sources.scratch import materialize, materialize_with_metrics

# UUIDs and hexadecimal digests.
_IDENTIFIER_PATTERN = (
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{16,}"
)
_COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """A rule to ``allow`` or ``block`` the prefix ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for learning and classifying path templates.

    To keep its literal segment, a branch needs at least ``min_urls`` URLs and a z-score of at least
    ``min_z`` against its siblings. The tree has ``levels`` levels; the last treats the remainder of
    the path as one segment. A template's bad-page rate is smoothed with ``prior_labels``
    pseudo-counts at the overall rate, and the template is blocked at or above ``min_purity``.
    """

    min_urls: int = 5
    min_z: float = 3.0
    levels: int = 6
    prior_labels: float = 2.0
    min_purity: float = 0.8


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if there is no match.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify pages with columns ``page_id``, ``url`` and the label ``bad`` (null if unknown).

    Adds ``host``, ``path``, the learned ``template`` and its ``purity``, ``rule`` (the longest
    match in ``rules``, or null) and ``verdict`` (``allow`` or ``block``). The verdict comes from
    the matching rule, falling back to the template. Block rules win ties between rules of equal
    length. ``pages`` is scanned three times, so materialize it first if its labels are expensive
    to compute.

    A null or malformed URL gets an empty host and path. A template with no labelled pages has a
    null purity and is allowed. Rows are not deduplicated, and long paths are not truncated.
    """
    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    join_keys = {"host": F.col("host"), "shape": _normalize_path(F.col("path"))}
    path_counts = parsed.groupBy(
        *[key.alias(name) for name, key in join_keys.items()]
    ).agg(
        F.count("*").alias("urls"),
        F.count("bad").alias("labelled"),
        F.count_if("bad").alias("bad"),
    )
    scored = skew_safe_left_join(
        parsed,
        _learn_templates(path_counts, settings),
        join_keys,
        F.struct("page_id", "url"),
    )
    matched_rule = _match_longest_rule(rules)
    template_verdict = F.when(
        F.col("purity") >= settings.min_purity, "block"
    ).otherwise("allow")
    return scored.withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": F.coalesce(matched_rule["verdict"], template_verdict),
        }
    )


def _normalize_path(path: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be 'allow' or 'block'")
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict == "allow")
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )


def _learn_templates(path_counts: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return ``host, shape, template, purity`` for each normalised path (``shape``)."""
    segments = F.expr(
        f"slice(split(shape, '/', {settings.levels + 1}), 2, {settings.levels})"
    )
    paths, metrics = materialize_with_metrics(
        path_counts.withColumns({"segments": segments, "template": F.lit("")}),
        "paths",
        depth=F.expr("coalesce(max(size(segments)), 0)"),
        bad_share=F.expr("coalesce(try_divide(sum(bad), sum(labelled)), 0)"),
    )
    for level in range(metrics["depth"]):
        paths = materialize(_extend_templates(paths, level, settings), "paths")
    prior_bad = settings.prior_labels * metrics["bad_share"]
    purity = (F.sum("bad") + prior_bad) / (F.sum("labelled") + settings.prior_labels)
    templates = paths.groupBy("host", "template").agg(
        F.when(F.sum("labelled") > 0, purity).alias("purity")
    )
    path_templates = paths.select("host", "shape", "template")
    return skew_safe_left_join(
        path_templates,
        templates,
        _identity_column_map("host", "template"),
        F.col("shape"),
    )


def _extend_templates(
    paths: DataFrame, level: int, settings: TemplateSettings
) -> DataFrame:
    """Append each path's segment at ``level``, or a wildcard, to its template."""
    paths = paths.withColumn("segment", F.get("segments", level))
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    branches = add_optimizer_barrier(
        paths.filter("segment IS NOT NULL")
        .groupBy("host", "template", "segment")
        .agg(*sums)
    )
    parents = branches.groupBy("host", "template").agg(F.struct(*sums).alias("parent"))
    frequent_branches = branches.filter(F.col("urls") >= settings.min_urls)
    # Two-proportion z-test of each branch against its pooled siblings.
    pooled_rate = F.expr("try_divide(parent.bad, parent.labelled)")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.expr("labelled * (1 - try_divide(labelled, parent.labelled))")
    )
    deviation = F.abs(F.col("bad") - pooled_rate * F.col("labelled"))
    is_significant = (variance > 0) & (deviation >= settings.min_z * F.sqrt(variance))
    literal_branches = (
        skew_safe_left_join(
            frequent_branches,
            parents,
            _identity_column_map("host", "template"),
            F.col("segment"),
        )
        .filter(is_significant | F.expr("urls = parent.urls"))
        .selectExpr("host", "template", "segment", "segment AS name")
    )
    suffix_expr = "IF(segment IS NULL, '', concat('/', IF(segment = '', '', coalesce(name, '*'))))"
    return (
        skew_safe_left_join(
            paths,
            literal_branches,
            _identity_column_map("host", "template", "segment"),
            F.col("shape"),
        )
        .withColumn("template", F.expr(f"concat(template, {suffix_expr})"))
        .drop("segment", "name")
    )


def _identity_column_map(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}
