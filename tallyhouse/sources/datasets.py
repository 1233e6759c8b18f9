"""Read and write CSV, JSON, Parquet and ORC datasets, inferring the format from the path suffix.

Each write stores the schema in ``_schema.json``, a sidecar file that Spark's readers ignore. Downstream jobs
therefore get the same column names, order and types without a schema inference pass.
"""

from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import partial
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tallyhouse.execution import ObservedMetrics, cached, run_concurrently
from tallyhouse.functions.columns import quoted
from tallyhouse.sources.storage import (
    Report,
    qualify_path,
    find_document,
    list_names,
    write_document,
)

FORMAT_BY_SUFFIX = {
    ".csv": "csv",
    ".json": "json",
    ".jsonl": "json",
    ".parquet": "parquet",
    ".orc": "orc",
}
COMPRESSION_SUFFIXES = {
    ".gz": {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"},
    ".bz2": {"compression": "bzip2"},
}
FORMATS = ("csv", "json", "parquet", "orc")
COLUMNAR_FORMATS = ("parquet", "orc")
SCHEMA_FILE = "_schema.json"

# When included in the read schema, this column captures the raw text of each corrupt record.
CORRUPT_RECORD_COLUMN = "_broken_line"
READ_OPTIONS = {
    # With column pruning, detecting a wrong field count would depend on which columns a query selects.
    "csv": {
        "header": "true",
        "escape": '"',
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
        "columnPruning": "false",
    },
    "json": {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN},
    "parquet": {},
    "orc": {},
}
# By default, the text formats truncate timestamps to milliseconds.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
WRITE_OPTIONS = {
    "csv": {
        **TIMESTAMP_FORMAT_OPTIONS,
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": TIMESTAMP_FORMAT_OPTIONS,
    "parquet": {"compression": "snappy"},
    "orc": {"compression": "snappy"},
}


def infer_format(path: str, accepted: Collection[str] = FORMATS) -> str:
    """Infer the file format from the path suffix. Raise ``ValueError`` if it is not in ``accepted``."""
    file_path = PurePosixPath(path.lower())
    if file_path.suffix in COMPRESSION_SUFFIXES:
        file_path = file_path.with_suffix("")
    file_format = FORMAT_BY_SUFFIX.get(file_path.suffix)
    if file_format not in accepted:
        suffixes = ", ".join(
            suffix for suffix, fmt in FORMAT_BY_SUFFIX.items() if fmt in accepted
        )
        raise ValueError(
            f"Unsupported file format: {path!r} must end in one of {suffixes}"
        )
    return file_format


def read_stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema stored by ``write_dataset``, or None if there is no schema file."""
    schema_json = find_document(spark, f"{path}/{SCHEMA_FILE}")
    return StructType.fromJson(schema_json) if schema_json else None


def write_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    write_document(spark, f"{path}/{SCHEMA_FILE}", schema.jsonValue())


def _is_json_array(spark: SparkSession, path: str) -> bool:
    lines_df = spark.read.text(path).filter(col("value").rlike(r"[^\s\uFEFF]"))
    return lines_df.select(col("value").rlike(r"^[\s\uFEFF]*\[\s*([{\]]|$)")).take(
        1
    ) == [(True,)]


def should_read_multiline(
    spark: SparkSession, path: str, file_format: str, multi_line: bool = False
) -> bool:
    """Return whether records may span multiple lines, which requires each file to be read by a single task.

    This is safe for our own CSV output, which is correctly quoted and has task-sized files. In source files, an
    unbalanced quote would consume the rest of the file, so each line is a record unless ``multi_line`` is set.
    """
    if read_stored_schema(spark, path):
        return file_format == "csv"
    return _is_json_array(spark, path) if file_format == "json" else multi_line


def get_read_options(
    spark: SparkSession, path: str, file_format: str, multi_line: bool = False
) -> dict[str, str]:
    """Return the reader options for the files at ``path``."""
    if file_format not in ("csv", "json"):
        return {}
    return READ_OPTIONS[file_format] | {
        "multiLine": str(
            should_read_multiline(spark, path, file_format, multi_line)
        ).lower()
    }


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer_types: bool = False,
    multi_line: bool = False,
    file_format: str | None = None,
) -> DataFrame:
    """Read a file or a directory of files.

    Use ``schema`` if given, falling back to the stored schema and then to the files' own. Without a schema, CSV
    columns are strings; ``infer_types`` enables type inference. JSON may be JSON Lines or one array per file.
    """
    file_format = file_format or infer_format(path)
    reader = spark.read.format(file_format).options(
        **get_read_options(spark, path, file_format, multi_line)
    )
    if file_format == "csv" and infer_types:
        return reader.option("inferSchema", "true").load(path)
    return reader.load(path, schema=schema or read_stored_schema(spark, path))


def cache_if_text_format(df: DataFrame, path: str) -> AbstractContextManager[DataFrame]:
    """Cache CSV or JSON input for multiple passes; columnar files are cheap to reread."""
    return nullcontext(df) if infer_format(path) in COLUMNAR_FORMATS else cached(df)


def _check_safe_to_overwrite(df: DataFrame, path: str) -> None:
    """Prevent accidental data loss by raising if ``path`` contains non-Spark output or is an input of ``df``."""
    names = list_names(df.sparkSession, path)
    if not names:
        return
    if unexpected := [
        name
        for name in names
        if not (name.startswith(("part-", "_", ".")) or "=" in name)
    ]:
        raise FileExistsError(
            f"{path} is not replaced, since {unexpected[0]!r} is not the output of a Spark job"
        )
    output_dir = qualify_path(df.sparkSession, path)
    if any(
        PurePosixPath(unquote(input_file)).is_relative_to(output_dir)
        for input_file in df.inputFiles()
    ):
        raise FileExistsError(f"{path} is not replaced, since it is also the input")


def _get_write_options(path: str, file_format: str) -> dict[str, str]:
    """Return the writer options. The last path suffix sets the compression codec for text formats only."""
    if file_format in COLUMNAR_FORMATS:
        return WRITE_OPTIONS[file_format]
    return WRITE_OPTIONS[file_format] | COMPRESSION_SUFFIXES.get(
        PurePosixPath(path.lower()).suffix, {}
    )


def write_dataset(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
    rebalance: bool = True,
) -> Report:
    """Write ``df``, overwriting previous output. Return the row count as ``rows``, plus any ``totals`` aggregates.

    Partitioned output is rebalanced first: a small partition becomes one file, and a skewed one is split across
    tasks. Disable ``rebalance`` to skip the shuffle when each task already holds only a few partitions.
    """
    file_format = infer_format(path)
    _check_safe_to_overwrite(df, path)
    if partition_by and rebalance:
        df = df.hint("rebalance", *map(quoted, partition_by))
    observed = ObservedMetrics(df, {"rows": count("*"), **(totals or {})})
    writer = observed.rows.write.format(file_format).options(
        **_get_write_options(path, file_format)
    )
    writer.save(
        path,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        partitionOverwriteMode="static",
    )
    write_schema(df.sparkSession, path, df.schema)
    return observed.values()


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, truncating its lineage in a way that survives executor loss."""
    write_dataset(df, path)
    return read_dataset(df.sparkSession, path)


def write_to_paths(
    df: DataFrame, paths: Sequence[str], totals: Mapping[str, Column] | None = None
) -> Report:
    """Compute ``df`` once, write it to the first path, which should be columnar, and copy it to the others."""
    spark = df.sparkSession
    primary_path, *copy_paths = paths
    metrics = write_dataset(df, primary_path, totals=totals)
    run_concurrently(
        spark,
        *(partial(convert_dataset, spark, primary_path, path) for path in copy_paths),
    )
    return metrics


def convert_dataset(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    partition_by: Sequence[str] = (),
    infer_types: bool = False,
    multi_line: bool = False,
) -> Report:
    """Copy a dataset, converting it to the format inferred from ``output_path``."""
    df = read_dataset(spark, input_path, infer_types=infer_types, multi_line=multi_line)
    return write_dataset(df, output_path, partition_by)
