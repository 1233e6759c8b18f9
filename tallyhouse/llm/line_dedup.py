"""Removing passages that repeat anywhere in a corpus, by overlapping windows of lines. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.frames import deduplicate_by_key, materialize
from tallyhouse.operators.joins import salted_join

# Two independent 64-bit hashes name a window: one would collide among the windows of a large corpus.
WINDOW_KEY = ["hash_a", "hash_b"]
RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed", "removed_spans")


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_line_windows(documents: DataFrame, window_lines: int) -> DataFrame:
    """The key and the place of every window that holds more than white space."""
    count = greatest(size("lines") - window_lines + 1, lit(0))
    shifted = [
        F.slice("lines", no + 1, count).alias(f"line_{no}")
        for no in range(window_lines)
    ]
    lines = [col(f"window.line_{no}") for no in range(window_lines)]
    return (
        documents.select("doc_id", _split_lines().alias("lines"))
        .select("doc_id", posexplode(arrays_zip(*shifted)).alias("line", "window"))
        .filter(concat(*lines).rlike(r"\S"))
        .select(
            *(xxhash64(lit(name), *lines).alias(name) for name in WINDOW_KEY),
            "doc_id",
            "line",
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Per document, the sorted first lines of its windows that occurred before."""
    place = struct("doc_id", "line")
    firsts = windows.groupBy(*WINDOW_KEY).agg(
        F.min(place).alias("first"), F.count("*").alias("occurrences")
    )
    repeated = materialize(
        firsts.filter(col("occurrences") > 1).drop("occurrences"), "repeated-windows"
    )
    later = salted_join(windows, repeated, WINDOW_KEY, "doc_id").filter(
        place != col("first")
    )
    return later.groupBy("doc_id").agg(
        sort_array(collect_list("line")).alias("repeats")
    )


def _merge_spans(repeats: Column, window_lines: int) -> Column:
    """The windows that start at the sorted lines ``repeats``, with those that overlap or touch joined up."""

    def apart(earlier: Column, later: Column) -> Column:
        return coalesce(later - earlier > window_lines, lit(True))

    firsts = F.filter(repeats, lambda line, index: apart(get(repeats, index - 1), line))
    lasts = F.filter(repeats, lambda line, index: apart(line, get(repeats, index + 1)))
    return zip_with(
        firsts,
        lasts,
        lambda first, last: struct(
            first.alias("start"), (last + window_lines).alias("end")
        ),
    )


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(size(lines)))
    return flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
    )


def remove_repeated_lines(
    documents: DataFrame, window_lines: int = 3, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Remove every line that lies in a window of ``window_lines`` consecutive lines that occurred before.

    "Before" means in a document with a smaller ``doc_id``, or further up in the same one. Lines end at line feeds
    and compare exactly. Windows of nothing but white space are layout, and never count as repeats.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_lines`` before removal, ``n_removed``,
    ``removed_spans`` (lines from 0, ends excluded), and the input columns named in ``carry``.

    A null text stays null and has no lines. A text with fewer lines than a window, such as an empty one, stays as it
    is; one that loses every line becomes empty. Long texts count in full. Rows without an id are left out, and rows
    that share an id count once, with the greatest text.
    """
    if window_lines < 1 or set(carry) & set(RESULT_COLUMNS):
        raise ValueError(
            f"window_lines must be positive, and carry must name none of {RESULT_COLUMNS}"
        )
    documents = deduplicate_by_key(documents, "doc_id", "text", *carry)
    repeats = _find_duplicate_windows(
        materialize(_hash_line_windows(documents, window_lines), "line-windows")
    )
    spans = repeats.select(
        "doc_id", _merge_spans(col("repeats"), window_lines).alias("removed_spans")
    )

    joined = documents.join(spans, "doc_id", "left").withColumns(
        {"text": _split_lines(), "removed_spans": coalesce("removed_spans", array())}
    )
    lines = col("text")
    removed = col("removed_spans")
    return joined.select(
        "doc_id",
        array_join(_lines_outside_spans(lines, removed), "\n").alias("text"),
        coalesce(array_size(lines), lit(0)).alias("n_lines"),
        aggregate(
            removed, lit(0), lambda total, span: total + span["end"] - span["start"]
        ).alias("n_removed"),
        removed,
        *carry,
    )
