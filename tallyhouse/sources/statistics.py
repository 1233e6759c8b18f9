"""Collect dataset statistics at write time so that readers do not need an extra scan.

They are stored in ``_statistics.json``, a sidecar file that Spark's readers ignore, and are valid only for the exact
files they were computed from.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import LINE_NO
from tallyhouse.operators.sequences import LineRange, line_range_aggregate
from tallyhouse.operators.statistics import Summary, column_moments
from tallyhouse.sources.datasets import COLUMNAR_FORMATS, infer_format, write_to_paths
from tallyhouse.sources.storage import (
    Report,
    get_file_metadata,
    find_document,
    write_document,
)

STATISTICS_FILE = "_statistics.json"


@dataclass(frozen=True)
class DatasetStatistics:
    """Precomputed statistics for a dataset; empty by default."""

    lines: LineRange | None = None
    summaries: dict[str, Summary] = field(default_factory=dict)


def write_with_statistics(
    df: DataFrame,
    path: str,
    columns: Sequence[str] = (),
    copy_paths: Sequence[str] = (),
) -> Report:
    """Write ``df`` to ``path`` and any ``copy_paths``, storing its line number range and summaries of ``columns``.

    Statistics require ``line_no``. They are skipped for CSV and JSON, whose readers parse and cache all rows anyway.
    """
    if infer_format(path) not in COLUMNAR_FORMATS or LINE_NO not in df.columns:
        return write_to_paths(df, [path, *copy_paths])
    moments = {
        f"moments_{i}": column_moments(df, name) for i, name in enumerate(columns)
    }
    metrics = write_to_paths(
        df, [path, *copy_paths], {"lines": line_range_aggregate(), **moments}
    )
    stats = {
        "files": get_file_metadata(df.sparkSession, path),
        "lines": metrics["lines"].asDict(),
        "summaries": {
            name: asdict(Summary.of_parts([metrics[key]]))
            for name, key in zip(columns, moments)
        },
    }
    write_document(df.sparkSession, f"{path}/{STATISTICS_FILE}", stats)
    return {"rows": metrics["rows"]}


def read_statistics(spark: SparkSession, path: str) -> DatasetStatistics:
    """Read the statistics stored at ``path`` by ``write_with_statistics``.

    Return empty statistics if none exist or if a file has since been added, modified or removed.
    """
    stats = find_document(spark, f"{path}/{STATISTICS_FILE}")
    if stats is None or stats.get("files") != get_file_metadata(spark, path):
        return DatasetStatistics()
    summaries = {name: Summary(**fields) for name, fields in stats["summaries"].items()}
    return DatasetStatistics(LineRange(**stats["lines"]), summaries)
