"""Judging URLs by hand-kept rules and by a tree of path templates per host. Built-in functions only.

The tree is grown from fork to fork until every path has ended, on counts per distinct path shape:

1. Segments that vary from page to page become wildcards: numbers and hexadecimal ids by their look, and any other
   segment because it is rare under its parent.
2. Sibling branches whose shares of bad labels do not differ significantly are merged, subtrees and all.
3. A template is rejected if its smoothed share of bad labels is high enough.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    format_string,
    get,
    lag,
    lit,
    nullifzero,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    unhex,
    when,
)

from tallyhouse.llm.frames import deduplicate_by_key, materialize
from tallyhouse.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
HEX_ID_PATTERN = (
    r"(?<=/)(?=[A-Fa-f-]*[0-9])(?=[0-9-]*[A-Fa-f])[0-9A-Fa-f-]{16,}+(?![^/.])"
)
# Siblings are pooled by their share of bad labels before they are compared, so a parent may have any number of them.
RATE_BINS = 20
PARENT_KEY = ["host", "template"]


class Rule(NamedTuple):
    """A verdict for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """How templates are formed and judged.

    A segment seen on fewer than ``min_pages`` pages under its parent is a wildcard. Branches with at least
    ``min_labels`` labels merge unless a two-proportion test tells them apart by ``critical_z``. The tree is as deep
    as the paths; if ``levels`` is set, the last takes the whole rest of a path as one segment. Purity is the share of
    bad labels after adding ``smoothing`` labels of each kind, and a template is rejected from ``reject_purity`` on.
    """

    min_pages: int = 5
    min_labels: int = 10
    critical_z: float = 1.96
    levels: int | None = None
    smoothing: float = 1.0
    reject_purity: float = 0.8


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.select("page_id", host.alias("host"), path.alias("path"))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """The name and verdict of the longest fitting rule; of equally long ones, the first listed."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    dotted_host = concat(lit("."), "host")
    rulings = [
        when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*rulings, lit(None).cast("struct<rule: string, verdict: string>"))


def _normalize_path() -> Column:
    """The path without empty segments, and with wildcards for ids and numbers."""
    shape = regexp_replace(
        regexp_replace("path", HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return btrim(regexp_replace(shape, "/+", "/"), lit("/"))


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _name_merged_branches(branches: DataFrame, critical_z: float) -> DataFrame:
    """For each parent and ``bin``, the ``name`` of its branches: ``{blog+2}`` stands for blog and two siblings."""
    bins = (
        branches.filter(col("bin").isNotNull())
        .groupBy(*PARENT_KEY, "bin")
        .agg(
            *_sum_columns("labelled", "bad"),
            F.min("segment").alias("first"),
            F.count("*").alias("branches"),
        )
    )
    by_rate = Window.partitionBy(*PARENT_KEY).orderBy("bin")
    bad, labelled = col("bad"), col("labelled")
    other_bad = lag(bad).over(by_rate)
    other_labelled = lag(labelled).over(by_rate)
    pooled = (bad + other_bad) / (labelled + other_labelled)
    error = sqrt(pooled * (1 - pooled) * (1 / labelled + 1 / other_labelled))
    bins = bins.withColumn(
        "differs", bad / labelled - other_bad / other_labelled > critical_z * error
    )
    bins = bins.withColumn("group", count_if("differs").over(by_rate))

    group = Window.partitionBy(*PARENT_KEY, "group")
    first = F.min("first").over(group)
    others = F.sum("branches").over(group) - 1
    name = when(others > 0, format_string("{%s+%d}", first, others)).otherwise(first)
    return bins.select(*PARENT_KEY, "bin", name.alias("name"))


def _segments_after(count: Column | int) -> Column:
    return F.slice("segments", count + 1, size("segments"))


def _consume_common_prefix(shapes: DataFrame, min_pages: int) -> DataFrame:
    """Move ``segments`` into the ``template`` for as many levels as its parent has just one branch.

    Nothing can merge there, so a stem of any length is taken in one pass.
    """
    # A digest stands for the parent, whose template would otherwise be repeated for every segment.
    shapes = shapes.withColumn("parent", unhex(sha2(concat(*PARENT_KEY), 256)))
    step = when(col("pages") >= min_pages, col("segment")).otherwise("*")
    levels = (
        shapes.select(
            "parent", "pages", posexplode("segments").alias("level", "segment")
        )
        .groupBy("parent", "level", "segment")
        .agg(*_sum_columns("pages"))
        .groupBy("parent", "level")
        .agg(F.min(step).alias("step"), (F.min(step) != F.max(step)).alias("forks"))
    )
    steps = sort_array(collect_list(struct("level", "step")))["step"]
    length = coalesce(F.min(when(col("forks"), col("level"))), F.max("level") + 1)
    stems = levels.groupBy("parent").agg(F.slice(steps, 1, length).alias("stem"))

    template = concat_ws("/", "template", F.slice("stem", 1, size("segments")))
    moved = salted_join(shapes, stems, ["parent"], "shape")
    moved = moved.withColumns(
        {"template": template, "segments": _segments_after(size("stem"))}
    )
    return materialize(moved.drop("parent", "stem"), "url-shapes")


def _extend_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move the first of every shape's ``segments`` into its ``template``."""
    shapes = shapes.withColumns(
        {"segment": get("segments", 0), "segments": _segments_after(1)}
    )
    rate_bin = floor(try_divide(RATE_BINS * col("bad"), "labelled"))
    branches = (
        shapes.filter(col("segment").isNotNull())
        .groupBy(*PARENT_KEY, "segment")
        .agg(*_sum_columns("pages", "labelled", "bad"))
        .filter(col("pages") >= settings.min_pages)
        .withColumn("bin", when(col("labelled") >= settings.min_labels, rate_bin))
    )
    branches = materialize(branches, "url-branches")
    names = _name_merged_branches(branches, settings.critical_z)
    named = salted_join(
        branches, names, [*PARENT_KEY, "bin"], "segment", keep_unmatched=True
    )
    named = named.select(
        *PARENT_KEY, "segment", coalesce("name", "segment").alias("name")
    )

    step = when(col("segment").isNotNull(), coalesce("name", lit("*")))
    grown = salted_join(
        shapes, named, [*PARENT_KEY, "segment"], "shape", keep_unmatched=True
    )
    grown = grown.withColumn("template", concat_ws("/", "template", step))
    return materialize(grown.drop("segment", "name"), "url-shapes")


def _learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """For each ``host`` and ``shape``, its ``template`` and that template's ``purity``."""
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    shapes = shapes.withColumns(
        {"segments": split("shape", "/", settings.levels or -1), "template": lit("")}
    )
    shapes = materialize(shapes, "url-shapes")
    goes_on = size("segments") > 0
    ended = []
    while not shapes.filter(goes_on).isEmpty():
        ended.append(shapes.filter(~goes_on))
        shapes = _extend_templates(
            _consume_common_prefix(shapes.filter(goes_on), settings.min_pages), settings
        )
    shapes = reduce(DataFrame.unionByName, ended, shapes)
    purity = (F.sum("bad") + settings.smoothing) / nullifzero(
        F.sum("labelled") + 2 * settings.smoothing
    )
    purities = materialize(
        shapes.groupBy(*PARENT_KEY).agg(purity.alias("purity")), "url-templates"
    )
    return salted_join(
        shapes.select(*PARENT_KEY, "shape"), purities, PARENT_KEY, "shape"
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    labels: DataFrame | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Allow or block every row of ``page_id`` and ``url``: by the longest fitting rule, else by its template.

    The templates learn from the rules' verdicts, and where no rule fits, from ``labels`` (``page_id``, ``is_bad``).
    Returns one row per page: ``page_id``, ``host``, ``path``, the ``rule`` or null, ``verdict``, ``template`` and its
    ``purity``. A template without labels has purity one half.

    The host follows the first ``://``, with A-Z lower-cased, and the path ends at ``?`` or ``#``. Both are empty if
    the URL is null, empty or lacks ``://``. Long URLs count in full. A null label is no label. Rows without an id are
    left out, and rows that share an id count once, with the greatest URL or label.
    """
    urls = _parse_urls(deduplicate_by_key(pages, "page_id", "url")).withColumns(
        {"ruling": _match_longest_rule(rules), "shape": _normalize_path()}
    )
    is_bad = col("ruling.verdict") == BLOCK
    if labels is not None:
        urls = urls.join(
            deduplicate_by_key(labels, "page_id", "is_bad"), "page_id", "left"
        )
        is_bad = coalesce(is_bad, col("is_bad").cast("boolean"))
    urls = materialize(urls.withColumn("is_bad", is_bad), "urls")

    learned = when(col("purity") >= settings.reject_purity, BLOCK).otherwise(ALLOW)
    verdict = coalesce("ruling.verdict", learned).alias("verdict")
    judged = salted_join(
        urls, _learn_templates(urls, settings), ["host", "shape"], "page_id"
    )
    return judged.select(
        "page_id", "host", "path", "ruling.rule", verdict, "template", "purity"
    )


def label_by_keywords(pages: DataFrame, words: Sequence[str]) -> DataFrame:
    """Starting labels for a crawl that nobody has reviewed: bad where the URL holds one of ``words``, else none."""
    pattern = f"(?i)(?<![a-z])({'|'.join(map(re.escape, words))})(?![a-z])"
    return pages.filter(col("url").rlike(pattern)).select(
        "page_id", lit(True).alias("is_bad")
    )
