"""URL filtering with allow/block rules and a per-host tree of path templates, using only built-in Spark functions."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from filingtone.functions.arrays import collection_literal
from filingtone.functions.cells import named
from filingtone.operators.joins import lookup_join
from filingtone.workspace import materialize_table

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HEX_ID = r"^(?=[a-fA-F-]*+[0-9])(?=[0-9-]*+[a-fA-F])[0-9a-fA-F-]{16,}+\z"
_COUNT_COLUMNS = ("n_pages", "n_labelled", "n_bad")
_RATE_BANDS = 5


class Rule(NamedTuple):
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to ``/``, ``?`` or ``#``, lower-casing A-Z. Empty if there is no match."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rules_array = collection_literal(
        [rule._asdict() for rule in ranked_rules],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_url(rule: Column) -> Column:
        in_domain = concat(lit("."), "host").endswith(concat(lit("."), rule.host))
        return in_domain & col("path").startswith(rule.path)

    return get(F.filter(rules_array, matches_url), 0)


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


@dataclass(frozen=True)
class TemplateTree:
    """A per-host prefix tree of URL paths, where each node is the template of a path prefix.

    Numbers and long hexadecimal ids are replaced with placeholders by pattern. A segment that occurs in fewer than
    ``min_pages`` pages under a node becomes a wildcard, regardless of host size.

    Sibling branches with at least ``min_labels`` labels are merged, along with their subtrees, if their bad-page
    rates are within ``max_z`` standard errors of the siblings' pooled rate, or deviate further in the same direction
    and fall in the same of five equal-width rate bands. A template's purity is its bad-page rate smoothed with
    ``prior_labels`` pseudo-counts at the global rate. A labelled template is rejected if its purity is at least
    ``min_purity``.
    """

    min_pages: int = 5
    min_labels: int = 3
    max_z: float = 2.0
    prior_labels: float = 10.0
    min_purity: float = 0.6

    def shape(self, path: Column) -> Column:
        """Split a path into non-empty segments, replacing hexadecimal ids and numbers with placeholders."""
        return transform(
            array_remove(split(path, "/"), ""),
            lambda segment: regexp_replace(
                regexp_replace(segment, _HEX_ID, "{id}"), "[0-9]+", "{n}"
            ),
        )

    def _branches(self, segments: DataFrame) -> DataFrame:
        """Map each frequent ``segment`` under a node to its ``branch``. Merged segments share a name like ``{a|+2}``."""
        node_keys = ["origin", "level"]
        children = materialize_table(
            _sum_counts(segments, *node_keys, "segment").filter(
                col("n_pages") >= self.min_pages
            )
        )
        pooled_df = children.groupBy(*node_keys).agg(
            try_divide(F.sum("n_bad"), F.sum("n_labelled")).alias("pooled")
        )

        pooled_rate = col("pooled")
        n_labelled = col("n_labelled")
        bad_rate = try_divide("n_bad", n_labelled)
        z_score = try_divide(
            (bad_rate - pooled_rate) * sqrt(n_labelled),
            sqrt(pooled_rate * (1 - pooled_rate)),
        )
        rate_band = greatest(ceil(bad_rate * _RATE_BANDS), lit(1))
        merge_key = struct(
            when(n_labelled < self.min_labels, col("segment"))
            .otherwise("")
            .alias("alone"),
            when(F.abs(z_score) > self.max_z, signum(z_score) * rate_band)
            .otherwise(0)
            .alias("band"),
        )
        children = lookup_join(children, pooled_df, node_keys).withColumn(
            "kind", merge_key
        )

        first_segment = F.min("segment")
        n_others = count("*") - 1
        branch = when(
            n_others > 0, format_string("{%s|+%d}", first_segment, n_others)
        ).otherwise(first_segment)
        branches = children.groupBy(*node_keys, "kind").agg(branch.alias("branch"))
        return lookup_join(children, branches, [*node_keys, "kind"]).select(
            *node_keys, "segment", "branch"
        )

    def _revise(self, steps: DataFrame) -> DataFrame:
        """Recompute each segment's ``step`` under its current template prefix, for all levels in one aggregation.

        ``moved`` flags a non-leaf step that changed. ``joined`` flags a step at which a path was just merged with
        others. Such paths may merge further, so their deeper steps are cleared to keep them in one node for this pass.
        """
        prefix_window = (
            Window.partitionBy("path_id")
            .orderBy("level")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        steps = steps.withColumn(
            "step", when(F.max("joined").over(prefix_window), "").otherwise(col("step"))
        )
        # Identify the node by a 128-bit rolling hash to avoid repeating a long template on every segment row.
        hashes = (
            bit_xor(xxhash64(lit(salt), "level", "step"))
            .over(prefix_window)
            .alias(salt)
            for salt in ("a", "b")
        )
        segments = steps.withColumn("origin", struct("site", *hashes))
        assigned_df = lookup_join(
            segments, self._branches(segments), ["origin", "level", "segment"], "left"
        )
        new_step = coalesce("branch", lit("*"))
        prefix_changed = (new_step != col("step")) & (col("level") < col("last_level"))
        is_merged = prefix_changed & (col("step") != "")
        return assigned_df.withColumns(
            {"moved": prefix_changed, "joined": is_merged, "step": new_step}
        ).drop("origin", "branch")

    def _templates(self, paths: DataFrame) -> DataFrame:
        """Compute the ``template`` for each ``path_id`` with at least one segment.

        Each step is initialised to its segment, and each host is iterated until it converges. The result matches
        building the tree top-down level by level, but only merging and wildcard pooling require another pass; depth
        and branching don't.
        """
        location_cols = xxhash64("host").alias("site"), (size("shape") - 1).alias(
            "last_level"
        )
        segments = paths.select(
            "path_id",
            *location_cols,
            *_COUNT_COLUMNS,
            posexplode("shape").alias("level", "segment"),
        )
        steps = materialize_table(
            self._revise(segments.selectExpr("*", "segment AS step", "false AS joined"))
        )
        converged_dfs = []
        while not steps.filter("moved").isEmpty():
            flagged_df = lookup_join(
                steps,
                steps.groupBy("site").agg(F.max("moved").alias("again")),
                ["site"],
            )
            converged_dfs.append(flagged_df.filter("NOT again").drop("again"))
            steps = materialize_table(
                self._revise(flagged_df.filter("again").drop("again"))
            )
        ordered_steps = sort_array(collect_list(struct("level", "step")))["step"]
        template = concat_ws("/", lit(""), ordered_steps).alias("template")
        return (
            reduce(DataFrame.unionByName, converged_dfs, steps)
            .groupBy("path_id")
            .agg(template)
        )

    def fit(self, pages: DataFrame) -> DataFrame:
        """Compute ``template``, ``purity`` and ``rejected`` per ``host`` and ``shape`` from boolean ``bad`` labels."""
        count_exprs = count("*"), count("bad"), count_if("bad")
        paths = (
            pages.groupBy("host", "shape")
            .agg(*count_exprs)
            .toDF("host", "shape", *_COUNT_COLUMNS)
        )
        paths = materialize_table(
            paths.withColumn("path_id", monotonically_increasing_id())
        )
        prior_rate = paths.agg(try_divide(F.sum("n_bad"), F.sum("n_labelled"))).first()[
            0
        ]

        paths = materialize_table(
            paths.join(self._templates(paths), "path_id", "left").fillna("", "template")
        )
        n_bad = col("n_bad")
        n_labelled = col("n_labelled")
        purity = try_divide(
            n_bad + self.prior_labels * (prior_rate or 0),
            n_labelled + self.prior_labels,
        )
        is_rejected = (n_labelled > 0) & (purity >= self.min_purity)
        templates = _sum_counts(paths, "host", "template").withColumns(
            {"purity": purity, "rejected": is_rejected}
        )
        return lookup_join(
            paths.select("host", "shape", "template"),
            templates.drop(*_COUNT_COLUMNS),
            ["host", "template"],
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    bad_col: str = "bad",
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each row.

    The longest matching rule takes precedence; ties go to the longer host, then to a block rule. If no rule matches,
    a page is blocked when ``tree``, fitted on all pages, rejects its template. ``bad_col`` is true for known bad
    pages, false for known good pages, and null for unlabelled pages.

    A null URL or one without ``://`` has an empty host and path, and long URLs are not truncated. Duplicate rows are
    each counted and get the same verdict, and ids may be null. Without labels the tree blocks nothing. Other columns
    are ignored, and empty input produces no rows.
    """
    url = named(url_col)
    parsed_df = pages.select(
        named(id_col),
        extract_host(url),
        extract_path(url),
        named(bad_col).cast("boolean"),
    )
    parsed_df = parsed_df.toDF("page_id", "host", "path", "bad")
    parsed_df = materialize_table(
        parsed_df.withColumn("shape", tree.shape(col("path")))
    )
    scored_df = lookup_join(
        parsed_df, tree.fit(parsed_df), ["host", "shape"], "left"
    ).withColumn("fit", _longest_matching_rule(rules))
    rule = concat("fit.host", "fit.path").alias("rule")
    verdict = coalesce(
        "fit.verdict", when(col("rejected"), "block").otherwise("allow")
    ).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", rule, verdict, "template", "purity"
    )
