"""Ingest raw source files with nonstandard column names, loose types, corrupt records and missing line numbers.

Data is never silently dropped or fabricated. Values are read as strings and cast here, so ``12.0`` and ``"14"`` are
valid integers. Values that fail to cast become null and are counted. Corrupt records are excluded from the output.
"""

import logging
import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    left,
    lit,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.execution import ObservedMetrics
from tallyhouse.functions.columns import LINE_NO, column
from tallyhouse.functions.numbers import parse_number, parse_bigint
from tallyhouse.functions.times import parse_iso_or_epoch_date
from tallyhouse.sources.datasets import (
    CORRUPT_RECORD_COLUMN,
    COLUMNAR_FORMATS,
    infer_format,
    read_dataset,
    should_read_multiline,
    write_schema,
    read_stored_schema,
    write_dataset,
)
from tallyhouse.sources.line_numbers import (
    READ_ORDER_COLUMN,
    file_position_columns,
    with_line_numbers,
)
from tallyhouse.sources.storage import Report
from tallyhouse.sources.tables import SCHEMAS, SOURCE_COLUMN_NAMES, table_path

log = logging.getLogger(__name__)

# String representations of non-finite doubles, as written by Spark and other JVM programs.
NON_FINITE = ("NaN", "Infinity", "-Infinity")
REJECTED_FILE = "rejected.parquet"
REJECTED_LINES = "rejectedLines"
MISFIT_CELLS = "misfitCells"
UNNUMBERED_LINES_KEY = "unnumberedLines"


class ControlTotalError(RuntimeError):
    """Raised when a loaded table's control totals do not reconcile with its source files."""


def is_valid_record() -> Column:
    """Return a predicate that is true for records that were parsed successfully."""
    return col(CORRUPT_RECORD_COLUMN).isNull()


def _cast_from_string(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_bigint(text).try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return when(text.isin(*NON_FINITE), text.cast(data_type)).otherwise(
            parse_number(text)
        )
    return (
        parse_iso_or_epoch_date(text)
        if isinstance(data_type, DateType)
        else text.try_cast(data_type)
    )


def map_header_to_columns(feed: str, header: list[str]) -> list[str]:
    """Map header names to the feed's column names, ignoring case and underscores (e.g. 'ApplicantIncome')."""
    by_source_name = {
        source_name: name
        for name, source_name in SOURCE_COLUMN_NAMES.get(feed, {}).items()
    }
    by_normalized_name = {
        name.replace("_", ""): name for name in StructType.fromDDL(SCHEMAS[feed]).names
    }
    # Spark appends the column index to CSV header names that differ only in case.
    return [
        by_source_name.get(name.rstrip(string.digits))
        or by_normalized_name.get(name.lower().replace("_", ""), name)
        for name in header
    ]


def _scan_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | None,
    multi_line: bool,
) -> DataFrame:
    """Read all records, capturing the raw text of corrupt ones in ``CORRUPT_RECORD_COLUMN``."""
    read = partial(
        read_dataset, spark, path, multi_line=multi_line, file_format=file_format
    )
    if file_format in COLUMNAR_FORMATS or read_stored_schema(spark, path):
        return read().withColumn(CORRUPT_RECORD_COLUMN, lit(None).cast("string"))
    schema = (
        schema
        or read().drop(CORRUPT_RECORD_COLUMN).schema
        or StructType().add(LINE_NO, "string")
    )
    # Spark disallows queries that reference only the corrupt record column, such as a count of it,
    # so add a no-op dependency on a data column.
    empty_string = left(concat_ws("", column(schema[0].name).cast("string")), lit(0))
    raw_df = read(
        StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())])
    )
    return raw_df.withColumn(
        CORRUPT_RECORD_COLUMN, concat(CORRUPT_RECORD_COLUMN, empty_string)
    )


def _build_json_schema(feed: str, schema: StructType) -> StructType:
    """Build a read schema with both target and source column names, typing all non-struct fields as strings."""
    types = {
        field.name: (
            field.dataType if isinstance(field.dataType, StructType) else StringType()
        )
        for field in schema
    }
    for name, source_name in SOURCE_COLUMN_NAMES.get(feed, {}).items():
        types[source_name] = types[name]
    return StructType([StructField(*field) for field in types.items()])


@dataclass
class Delivery:
    """A raw scan of source files, with a target schema (``columns``) and target-to-source column map (``sources``).

    Quoted CSV values may contain line breaks only if ``multi_line`` is set.
    """

    path: str
    file_format: str
    multi_line: bool
    scan: DataFrame
    columns: StructType
    sources: dict[str, list[str]]
    _counts: Mapping[str, int] | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, multi_line: bool = False
    ) -> "Delivery":
        """Open files with an arbitrary schema, preserving their column names and types."""
        raw_df = _scan_files(spark, path, infer_format(path), None, multi_line)
        raw_types = {
            field.name: field.dataType
            for field in raw_df.drop(CORRUPT_RECORD_COLUMN).schema
        }
        types = (raw_types if LINE_NO in raw_types else {LINE_NO: None} | raw_types) | {
            LINE_NO: LongType()
        }
        schema = StructType([StructField(*field) for field in types.items()])
        return cls(
            path,
            infer_format(path),
            multi_line,
            raw_df,
            schema,
            {LINE_NO: []} | {name: [name] for name in raw_types},
        )

    @classmethod
    def of_feed(
        cls,
        spark: SparkSession,
        feed: str,
        path: str,
        multi_line: bool = False,
        file_format: str | None = None,
    ) -> "Delivery":
        """Open files and map them to the feed's table schema. JSON records may omit any field."""
        if feed not in SCHEMAS:
            raise ValueError(
                f"Unknown feed {feed!r}: expected one of {', '.join(SCHEMAS)}"
            )
        schema = StructType.fromDDL(SCHEMAS[feed])
        file_format = file_format or infer_format(path)
        # Spark rejects a read schema with column names that differ only in case.
        json_schema = _build_json_schema(feed, schema)
        use_schema = file_format == "json" and len(
            {name.lower() for name in json_schema.names}
        ) == len(json_schema)
        raw_df = _scan_files(
            spark, path, file_format, json_schema if use_schema else None, multi_line
        )
        targets = dict(zip(raw_df.columns, map_header_to_columns(feed, raw_df.columns)))
        sources = {
            name: [source for source in targets if targets[source] == name]
            for name in schema.names
        }
        if missing_columns := [
            name for name in schema.names if name != LINE_NO and not sources[name]
        ]:
            raise ValueError(
                f"{path} lacks these columns of {feed}: {', '.join(missing_columns)}"
            )
        return cls(path, file_format, multi_line, raw_df, schema, sources)

    def raw(self, name: str) -> Column:
        """Return a target column's source values before casting."""
        return coalesce(*map(column, self.sources[name]), lit(None))

    def _delivered_types(self, name: str) -> set[DataType]:
        return {self.scan.schema[source].dataType for source in self.sources[name]}

    @cached_property
    def _converted(self) -> dict[str, Column]:
        def cast_column(name: str, data_type: DataType) -> Column:
            is_string = StringType() in self._delivered_types(name)
            return (
                _cast_from_string(self.raw(name), data_type)
                if is_string
                else self.raw(name).try_cast(data_type)
            )

        return {
            field.name: cast_column(field.name, field.dataType)
            for field in self.columns
        }

    def _typed(self, raw_df: DataFrame, *extra_columns: Column) -> DataFrame:
        typed_columns = (expr.alias(name) for name, expr in self._converted.items())
        return raw_df.filter(is_valid_record()).select(*typed_columns, *extra_columns)

    def _counters(self) -> dict[str, Column]:
        """Build aggregates that count corrupt records, missing line numbers and cast failures per column."""
        counters = {REJECTED_LINES: count(CORRUPT_RECORD_COLUMN)}
        if LINE_NO in self.sources:
            counters[UNNUMBERED_LINES_KEY] = count_if(
                is_valid_record() & self._converted[LINE_NO].isNull()
            )
        for name in (
            field.name
            for field in self.columns
            if self._delivered_types(field.name) - {field.dataType}
        ):
            cast_failed = self._converted[name].isNull() & (
                trim(self.raw(name).cast("string")) != ""
            )
            counters[name] = count_if(is_valid_record() & cast_failed)
        return counters

    def _faults(self) -> Report:
        cast_failures = {
            name: self._counts[name] for name in self.sources if self._counts.get(name)
        }
        return {
            REJECTED_LINES: self._counts[REJECTED_LINES],
            MISFIT_CELLS: cast_failures,
        }

    def _note(self, counts: Mapping[str, int]) -> None:
        self._counts = counts
        if any(self._faults().values()):
            log.warning("%s has faults: %s", self.path, self._faults())

    def inspect(self, **totals: Column) -> Report:
        """Return corrupt record and per-column cast failure counts, plus any ``totals`` computed in the same pass.

        Previously computed counts are reused when no ``totals`` are requested.
        """
        if totals or self._counts is None:
            aggregates = (
                expr.alias(name) for name, expr in (self._counters() | totals).items()
            )
            self._note(self.scan.agg(*aggregates).first().asDict())
        return {name: self._counts[name] for name in totals} | self._faults()

    def count_delivered(self) -> int:
        """Count source records, including corrupt ones. Line-delimited files are counted without parsing."""
        spark = self.scan.sparkSession
        if self.file_format in COLUMNAR_FORMATS or should_read_multiline(
            spark, self.path, self.file_format, self.multi_line
        ):
            return self.scan.count()
        counts_df = (
            spark.read.text(self.path)
            .filter(col("value").rlike(r"\S"))
            .groupBy("_metadata.file_path")
            .count()
        )
        return (
            counts_df.agg(F.sum(col("count") - int(self.file_format == "csv"))).first()[
                0
            ]
            or 0
        )

    def rows(self) -> DataFrame:
        """Return the typed rows without landing them in storage, logging any data quality issues."""
        self.inspect()
        if not self._counts.get(UNNUMBERED_LINES_KEY):
            return self._typed(self.scan)
        # Stale data from an earlier delivery at the same path may still be cached.
        self.scan.sparkSession.catalog.refreshByPath(self.path)
        return with_line_numbers(
            self._typed(self.scan, *file_position_columns()).persist()
        )

    def land(self, path: str, rejected_path: str, numbered: bool = True) -> Report:
        """Parse the files once, write the typed rows to ``path`` and quarantine corrupt records.

        If ``numbered`` is set, store file positions so that ``read_with_line_numbers`` can assign line numbers.
        """
        observed = ObservedMetrics(self.scan, self._counters())
        df = (
            self._typed(observed.rows, *file_position_columns())
            if numbered
            else self._typed(observed.rows).drop(LINE_NO)
        )
        metrics = write_dataset(df, path)
        self._note(observed.values())
        if numbered and not self._counts.get(UNNUMBERED_LINES_KEY):
            write_schema(df.sparkSession, path, self.columns)
        self.set_aside(rejected_path)
        return metrics | self._faults()

    def set_aside(self, rejected_path: str) -> None:
        """Quarantine corrupt records with their file path and raw text, skipping the rescan if none were counted."""
        corrupt_df = self.scan.filter(
            ~is_valid_record() & lit(self.inspect()[REJECTED_LINES] > 0)
        )
        write_dataset(
            corrupt_df.select(
                "_metadata.file_path", col(CORRUPT_RECORD_COLUMN).alias("line")
            ),
            rejected_path,
        )


def read_with_line_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Read any dataset with a ``line_no`` on every row."""
    if infer_format(path) in COLUMNAR_FORMATS or read_stored_schema(spark, path):
        df = read_dataset(spark, path)
        if READ_ORDER_COLUMN in df.columns:
            return with_line_numbers(df)
        if LINE_NO in df.columns:
            return df.withColumn(LINE_NO, col(LINE_NO).cast("bigint"))
    return Delivery.open(spark, path).rows()


def read_order_delivery(spark: SparkSession, path: str) -> Delivery:
    """Open an order file. Raw JSON from the trading system uses the order schema; other files keep their own."""
    return (
        Delivery.of_feed(spark, "trade_orders", path)
        if _is_raw_json(spark, path)
        else Delivery.open(spark, path)
    )


def _is_raw_json(spark: SparkSession, path: str) -> bool:
    return infer_format(path) == "json" and not read_stored_schema(spark, path)


def read_orders(spark: SparkSession, path: str, declared: bool = True) -> DataFrame:
    """Read an order file with the order table's column names and a ``line_no`` on every row.

    If ``declared`` is set, raw JSON from the trading system is read with the order schema. Otherwise, types are
    inferred from the file, as type validation requires. Missing columns are added as nulls.
    """
    if declared and _is_raw_json(spark, path):
        return read_order_delivery(spark, path).rows()
    rename_map = {
        source_name: name
        for name, source_name in SOURCE_COLUMN_NAMES["trade_orders"].items()
    }
    orders_df = read_with_line_numbers(spark, path).withColumnsRenamed(rename_map)
    missing = (
        field
        for field in StructType.fromDDL(SCHEMAS["trade_orders"])
        if field.name not in orders_df.columns
    )
    return orders_df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing}
    )


def read_feed(spark: SparkSession, feed: str, path: str) -> DataFrame:
    """Read source files in any supported format and conform them to the feed's table schema."""
    return Delivery.of_feed(spark, feed, path).rows()


def land_feed(
    spark: SparkSession,
    feed: str,
    input_path: str,
    data_dir: str,
    multi_line: bool = False,
) -> Report:
    """Load files in any supported format into the feed's table in ``data_dir`` and quarantine corrupt records."""
    delivery = Delivery.of_feed(spark, feed, input_path, multi_line)
    report = (
        write_dataset(delivery.rows(), table_path(data_dir, feed)) | delivery.inspect()
    )
    delivery.set_aside(table_path(f"{data_dir}/rejected", feed))
    return report
