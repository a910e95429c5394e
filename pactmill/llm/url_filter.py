"""Classify URLs without fetching them, using hand-written rules and learned path templates.

The paths of a host form a tree, which is generalised from the root down. Numbers and long hex
ids become placeholders, and rare segments become a wildcard. Frequent segments with similar label
distributions are merged into one branch, so that their subtrees pool their label counts. A
template is blocked if its bad-label rate, smoothed towards its host's, reaches a purity threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.llm.urls import url_host, url_path
from pactmill.scale.joins import skew_join
from pactmill.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

# Parts of a path that vary from page to page, and their placeholders.
_VARIABLE_PARTS = (
    (r"(?<!\p{Alnum})\p{XDigit}{8}(?:-?\p{XDigit}{4}){2,14}(?!\p{Alnum})", "{id}"),
    (r"[0-9]+", "{n}"),
)

_COUNTS = ("urls", "labelled", "bad")

# Outlier siblings are merged if their bad-label rates round to the same multiple of 1 / this value.
_PURITY_STEPS = 5


class Rule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path, as in ``example.org/es/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for learning and scoring path templates.

    A segment with fewer than ``min_support`` URLs becomes a wildcard. A branch is typical if its
    bad-label rate is within ``max_z`` standard errors of the sibling median. Segments beyond
    ``max_depth`` collapse into one wildcard. ``prior_weight`` is the smoothing pseudo-count, and a
    template is blocked if its smoothed bad-label rate is at least ``min_purity``.
    """

    min_support: int = 5
    max_z: float = 2.58
    max_depth: int = 6
    prior_weight: float = 4.0
    min_purity: float = 0.7


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify every row of ``(page_id, url, is_bad)``, where ``is_bad`` is null if unlabelled.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.
    The longest matching rule sets the verdict, with ties broken by rule order; if none matches,
    the template does. URLs that are null or have no ``://`` are grouped under an empty host and
    path. Duplicate rows are each counted and returned. Without bad labels no template is blocked.
    """
    parts = url_host("url").alias("host"), url_path("url").alias("path")
    normalised_path = _normalise_path(F.col("path"), settings.max_depth)
    urls = stage(
        pages.select("page_id", *parts, "is_bad").withColumn("shape", normalised_path)
    )
    path_counts = urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    templates = stage(
        _with_purity(_with_templates(path_counts, settings), settings.prior_weight)
    )
    template_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    matched_rule = _longest_matching_rule(rules)
    return skew_join(urls, templates, ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        F.coalesce(matched_rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _normalise_path(path: Column, max_depth: int) -> Column:
    """Replace the variable parts of a path with placeholders and drop empty segments."""
    for pattern, placeholder in _VARIABLE_PARTS:
        path = F.regexp_replace(path, pattern, placeholder)
    path = F.btrim(F.regexp_replace(path, "//+", "/"), F.lit("/"))
    return F.regexp_replace(path, f"(?s)^((?:[^/]++/){{{max_depth}}}).+", "$1**")


def _with_templates(path_counts: DataFrame, settings: TreeSettings) -> DataFrame:
    """Build each normalised path's ``template`` top-down, appending one branch per tree level."""
    segments = F.array_remove(F.split("shape", "/"), "")
    frontier = stage(path_counts.withColumn("template", F.lit("")))
    completed = frontier.where(F.size(segments) == 0).withColumn("template", F.lit("/"))
    for depth in range(frontier.agg(F.max(F.size(segments))).first()[0] or 0):
        level = frontier.where(F.size(segments) > depth).withColumn(
            "segment", segments[depth]
        )
        branches = stage(_merge_branches(level, settings))
        joined = skew_join(level, branches, ["host", "template", "segment"], "left")
        next_template = F.concat_ws("/", "template", F.coalesce("branch", F.lit("*")))
        frontier = stage(
            joined.withColumn("template", next_template).select(frontier.columns)
        )
        completed = completed.union(frontier.where(F.size(segments) == depth + 1))
    return completed


def _merge_branches(level: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each frequent segment to its ``branch``. Merged branches are named ``{first..last}``."""
    parent_keys = ["host", "template"]
    frequent = _totals(level, *parent_keys, "segment").where(
        F.col("urls") >= settings.min_support
    )
    children = stage(frequent.withColumn("share", F.try_divide("bad", "labelled")))
    medians = children.groupBy(*parent_keys).agg(
        F.percentile_approx("share", 0.5).alias("typical")
    )

    pooled_rate = (F.col("share") + F.col("typical")) / 2
    std_error = F.sqrt(F.try_divide(2 * pooled_rate * (1 - pooled_rate), "labelled"))
    is_typical = F.abs(F.col("share") - F.col("typical")) <= settings.max_z * std_error
    # Unlabelled siblings get a null ``kind``, so they form a separate branch.
    rate_bin = F.when(is_typical, -1).otherwise(
        F.round(_PURITY_STEPS * F.col("share")).cast("int")
    )
    with_medians = skew_join(children, medians, parent_keys)
    binned = stage(with_medians.select(*parent_keys, "segment", rate_bin.alias("kind")))

    first, last = F.min("segment"), F.max("segment")
    branch_name = F.when(first == last, first).otherwise(
        F.format_string("{%s..%s}", first, last)
    )
    branches = binned.groupBy(*parent_keys, "kind").agg(branch_name.alias("branch"))
    return skew_join(binned, branches, [*parent_keys, "kind"]).drop("kind")


def _with_purity(path_counts: DataFrame, prior_weight: float) -> DataFrame:
    """Smooth each template's bad-label rate towards its host's, and the host's towards zero."""

    def smooth_rate(prior: Column | float) -> Column:
        return (F.col("bad") + prior_weight * prior) / (
            F.col("labelled") + prior_weight
        )

    hosts = _totals(path_counts, "host").select(
        "host", smooth_rate(0.0).alias("host_share")
    )
    templates = skew_join(
        stage(_totals(path_counts, "host", "template")), hosts, ["host"]
    )
    purity = templates.select(
        "host", "template", smooth_rate(F.col("host_share")).alias("purity")
    )
    return skew_join(
        path_counts.select("host", "shape", "template"),
        stage(purity),
        ["host", "template"],
    )


def _totals(df: DataFrame, *group_keys: str) -> DataFrame:
    return df.groupBy(*group_keys).agg(
        *(F.sum(column).alias(column) for column in _COUNTS)
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return ``(rule, verdict)`` of the longest rule matching ``host`` and ``path``, or null."""

    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        name = F.lit(rule.name).alias("rule")
        verdict = F.lit(rule.verdict).alias("verdict")
        return F.when(
            host_matches & F.col("path").startswith(rule.path), F.struct(name, verdict)
        )

    no_rule = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(
        *map(match_rule, sorted(rules, key=lambda rule: -len(rule.name))), no_rule
    )
