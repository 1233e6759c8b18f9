"""Profile a table's types, missing values, statistics, duplicates and PII for use by downstream stages."""

from collections import defaultdict
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnan,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from tallyhouse.execution import run_concurrently, create_small_dataframe
from tallyhouse.functions.columns import LINE_NO, column, data_columns, numeric_columns
from tallyhouse.functions.numbers import (
    INTEGER_PATTERN,
    is_finite,
    to_finite_double,
    parse_number,
)
from tallyhouse.operators.cells import cells
from tallyhouse.operators.counting import tally, tally_with_duplicates
from tallyhouse.operators.dedupe import empty_text_as_null, row_hash
from tallyhouse.operators.outliers import outlier_conditions, sigma_bounds
from tallyhouse.operators.pii import (
    WIDE_PII_KEYWORDS,
    free_text_conditions,
    is_pii_name,
)
from tallyhouse.operators.statistics import (
    Summary,
    approx_quartiles,
    moments,
    summarize,
)

NUMERIC_TYPES = ("integer", "double")

# Labels used for types and statistics in profile reports.
TYPE_LABELS = {
    "boolean": "BooleanType()",
    "integer": "IntegerType()",
    "double": "DoubleType()",
    "string": "StringType()",
}
STATISTIC_LABELS = {
    "count": "count",
    "minimum": "min",
    "maximum": "max",
    "mean": "avg",
    "stddev": "stddev",
    "q1": "q1",
    "median": "median",
    "q3": "q3",
}

# Log2 sizes of the HyperLogLog sketches that estimate distinct values (0.8% error) and distinct rows (0.3%).
VALUE_SKETCH_BITS = 14
ROW_SKETCH_BITS = 17


@dataclass(frozen=True)
class ColumnProfile:
    """A column profile. ``data_type`` is the most common type and may be 'null'; ``value_type`` ignores nulls."""

    name: str
    data_type: str
    value_type: str
    null_count: int
    is_pii: bool
    numbers: Summary
    outlier_count: int | None = None


@dataclass(frozen=True)
class Profile:
    """A table profile. Counts that were not computed are None."""

    row_count: int
    duplicate_count: int | None
    columns: tuple[ColumnProfile, ...]

    @property
    def pii_columns(self) -> list[str]:
        return [profile.name for profile in self.columns if profile.is_pii]

    @property
    def incomplete_columns(self) -> list[str]:
        return [profile.name for profile in self.columns if profile.null_count]

    @property
    def summaries(self) -> dict[str, Summary]:
        """Summary statistics for the numeric columns."""
        return {
            profile.name: profile.numbers
            for profile in self.columns
            if profile.value_type in NUMERIC_TYPES
        }

    def to_document(self) -> dict[str, Any]:
        return {
            "rowCount": self.row_count,
            "columnCount": len(self.columns),
            "columns": [c.name for c in self.columns],
            "schema": {
                c.name: TYPE_LABELS.get(c.data_type, c.data_type) for c in self.columns
            },
            "valueTypes": {c.name: c.value_type for c in self.columns},
            "nullCounts": {c.name: c.null_count for c in self.columns},
            "duplicateCount": self.duplicate_count,
            "piiColumns": self.pii_columns,
            "numericStats": {
                c.name: {
                    label: getattr(c.numbers, field)
                    for field, label in STATISTIC_LABELS.items()
                }
                for c in self.columns
            },
            "outlierCounts": {
                c.name: c.outlier_count
                for c in self.columns
                if c.outlier_count is not None
            },
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "Profile":
        type_by_label = {label: data_type for data_type, label in TYPE_LABELS.items()}
        column_profiles = tuple(
            ColumnProfile(
                name,
                type_by_label.get(document["schema"][name], document["schema"][name]),
                document["valueTypes"][name],
                document["nullCounts"][name],
                name in document["piiColumns"],
                Summary(
                    **{
                        field: document["numericStats"][name][label]
                        for field, label in STATISTIC_LABELS.items()
                    }
                ),
                document["outlierCounts"].get(name),
            )
            for name in document["columns"]
        )
        return cls(document["rowCount"], document["duplicateCount"], column_profiles)


def preview_table(
    df: DataFrame, sample_size: int, row_count: int | None = None
) -> dict[str, Any]:
    """Return the table's dimensions and sample rows for manual review. Pass ``row_count`` to avoid a full scan."""
    return {
        "rowCount": df.count() if row_count is None else row_count,
        "columnCount": len(df.columns),
        "sampleRows": [row.asDict() for row in df.take(sample_size)],
    }


def _most_common_type(type_stats: list[Row]) -> str:
    return (
        min(type_stats, key=lambda row: (-row.cells, row.first_line)).kind
        if type_stats
        else "null"
    )


def _profile_text_columns(df: DataFrame) -> tuple[ColumnProfile, ...]:
    columns = data_columns(df)
    text = F.col("text")
    inferred_type = (
        when(text.isNull() | (text == ""), "null")
        .when(text.rlike(INTEGER_PATTERN), "integer")
        .when(F.col("value").isNotNull(), "double")
        .otherwise("string")
    )
    type_stats_df = (
        cells(df, columns, "string", keep=[LINE_NO])
        .withColumns({"text": F.col("value"), "value": parse_number(F.col("value"))})
        .groupBy("column_no", inferred_type.alias("kind"))
        .agg(count("*").alias("cells"), F.min(LINE_NO).alias("first_line"), *moments())
    )
    stats_by_column = defaultdict(list)
    for row in type_stats_df.collect():
        stats_by_column[columns[row.column_no]].append(row)
    return tuple(
        ColumnProfile(
            name,
            data_type=_most_common_type(stats_by_column[name]),
            value_type=_most_common_type(
                [row for row in stats_by_column[name] if row.kind != "null"]
            ),
            null_count=sum(
                row.cells for row in stats_by_column[name] if row.kind == "null"
            ),
            is_pii=is_pii_name(name),
            numbers=Summary.of_parts(stats_by_column[name]),
        )
        for name in columns
    )


def profile_string_table(df: DataFrame, duplicates: bool = True) -> Profile:
    """Profile a table of string columns, such as a raw CSV file, without sampling.

    A column's type is the most common type inferred from its values, with ties broken by the lowest ``line_no``.
    Counting ``duplicates`` is the only step whose shuffle grows with the table size.
    """
    count_fn = tally_with_duplicates if duplicates else tally
    row_counts, column_profiles = run_concurrently(
        df.sparkSession,
        lambda: count_fn(empty_text_as_null(df), {}),
        lambda: _profile_text_columns(df),
    )
    return Profile(row_counts.rows, row_counts.duplicates, column_profiles)


def _type_name(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "integer"
    return "double" if isinstance(data_type, FractionalType) else data_type.typeName()


def is_missing(df: DataFrame, name: str, infinite_too: bool = True) -> Column:
    """Check whether a value is null, an empty string, NaN or (by default) infinite. Zero and spaces are not missing."""
    col = column(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, StringType):
        return col.isNull() | (col == "")
    if isinstance(data_type, FractionalType):
        return col.isNull() | (~is_finite(col) if infinite_too else isnan(col))
    return col.isNull()


def profile_typed_table(
    df: DataFrame,
    duplicates: bool = True,
    quartiles: bool = True,
    outliers: bool = True,
) -> Profile:
    """Profile a table with typed columns, without sampling.

    A column is flagged as PII if its name matches a keyword or any value looks like free text. The three flags
    enable optional metrics: ``duplicates`` requires a shuffle of row hashes, ``quartiles`` requires a pass over
    the numeric columns, and ``outliers`` are counted in the same pass as missing values.
    """
    columns = data_columns(df)
    summaries = summarize(df, numeric_columns(df), quartiles)
    conditions = {
        ("free_text", name): condition
        for name, condition in free_text_conditions(df).items()
    }
    conditions |= {("null", name): column(name).isNull() for name in columns}
    conditions |= {("missing", name): is_missing(df, name) for name in columns}
    if outliers:
        outlier_checks = outlier_conditions(sigma_bounds(summaries, sample=False))
        conditions |= {
            ("outlier", name): condition for name, condition in outlier_checks.items()
        }
    count_fn = tally_with_duplicates if duplicates else tally
    row_counts = count_fn(df, conditions)

    def build_column_profile(name: str) -> ColumnProfile:
        value_type = _type_name(df.schema[name].dataType)
        return ColumnProfile(
            name,
            data_type=(
                "null"
                if 2 * row_counts.counts["null", name] > row_counts.rows
                else value_type
            ),
            value_type=value_type,
            null_count=row_counts.counts["missing", name],
            is_pii=is_pii_name(name, WIDE_PII_KEYWORDS)
            or row_counts.counts.get(("free_text", name), 0) > 0,
            numbers=summaries.get(name, Summary()),
            outlier_count=row_counts.counts.get(("outlier", name)),
        )

    return Profile(
        row_counts.rows,
        row_counts.duplicates,
        tuple(map(build_column_profile, columns)),
    )


def _approx_distinct_count(hash_column: str, sketch_bits: int) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(hash_column, sketch_bits))


def profile_table_approx(df: DataFrame) -> DataFrame:
    """Count non-missing values and estimate distinct counts and quartiles in one scan that shuffles only sketches."""
    columns = data_columns(df)
    numeric_names = numeric_columns(df)
    # Use a separate projection because sketch aggregates would evaluate their inputs outside whole-stage codegen.
    input_exprs = [row_hash(df).alias("row")]
    agg_exprs = {"rows": _approx_distinct_count("row", ROW_SKETCH_BITS)}
    for i, name in enumerate(columns):
        input_exprs.append(
            when(~is_missing(df, name), xxhash64(column(name))).alias(f"hash_{i}")
        )
        agg_exprs["values", name] = count(f"hash_{i}")
        agg_exprs["distinct", name] = _approx_distinct_count(
            f"hash_{i}", VALUE_SKETCH_BITS
        )
        if name in numeric_names:
            input_exprs.append(to_finite_double(df, name).alias(f"number_{i}"))
            agg_exprs["quartiles", name] = approx_quartiles(F.col(f"number_{i}"))
    metrics = dict(
        zip(agg_exprs, df.select(*input_exprs).agg(*agg_exprs.values()).first())
    )
    profile_rows = [
        (
            name,
            metrics["values", name],
            min(metrics["distinct", name], metrics["values", name]),
        )
        + (*(metrics.get(("quartiles", name)) or (None, None, None)), metrics["rows"])
        for name in columns
    ]
    schema = """
        column_name string, value_count bigint, distinct_estimate bigint, q1 double, median double, q3 double,
        distinct_rows_estimate bigint"""
    return create_small_dataframe(df.sparkSession, profile_rows, schema)
