"""Loan application ingestion and analysis. Duplicate applications are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.execution import cached
from tallyhouse.operators.cleaning import (
    cast_to_doubles,
    fill_with_medians,
    clean_text_columns,
)
from tallyhouse.operators.statistics import summarize
from tallyhouse.sources.datasets import (
    CORRUPT_RECORD_COLUMN,
    read_dataset,
    write_dataset,
)
from tallyhouse.sources.deliveries import (
    REJECTED_LINES,
    is_valid_record,
    map_header_to_columns,
)
from tallyhouse.sources.storage import Report, checkpoint_dataframe

HIGH_MONTHLY_INCOME_THRESHOLD = 10_000

APPLICANT_CATEGORICAL_COLUMNS = (
    "gender",
    "married",
    "dependents",
    "education",
    "self_employed",
    "property_area",
)
CATEGORICAL_COLUMNS = (*APPLICANT_CATEGORICAL_COLUMNS, "loan_status")
NUMERIC_COLUMNS = (
    "applicant_income",
    "coapplicant_income",
    "loan_amount",
    "loan_amount_term",
    "credit_history",
)


def approval_by_credit_history(applications: DataFrame) -> DataFrame:
    """Return the share of each loan status by credit history, along with the overall approval rate."""
    count = col("application_count")
    status = col("loan_status")
    status_counts = checkpoint_dataframe(
        applications.select("loan_id", "credit_history", "loan_status")
        .distinct()
        .groupBy("credit_history", "loan_status")
        .agg(F.count("*").alias("application_count"))
    )
    approval_rate = status_counts.agg(
        F.sum(when(status == "Y", count).otherwise(0)) / F.sum(count) * 100
    )
    decision_counts = status_counts.filter(status.isNotNull())
    history_totals = decision_counts.groupBy("credit_history").agg(
        F.sum(count).alias("history_count")
    )
    return decision_counts.join(history_totals, "credit_history").select(
        *decision_counts.columns,
        (count / col("history_count")).alias("share"),
        approval_rate.scalar().alias("approval_rate_pct"),
    )


def high_income_applicants(
    applications: DataFrame, threshold: int = HIGH_MONTHLY_INCOME_THRESHOLD
) -> DataFrame:
    """Return applications whose combined monthly income exceeds the threshold. Both incomes must be non-null."""
    total_income = col("applicant_income").cast("bigint") + col("coapplicant_income")
    return (
        applications.filter(total_income > threshold)
        .distinct()
        .withColumn("total_income", total_income)
    )


def read_applications(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read applications from CSV with schema inference, mapping the header to the table's column names.

    ID and categorical columns are read as strings even if all their values look numeric. The raw text of a malformed
    record is stored in ``CORRUPT_RECORD_COLUMN``.
    """
    inferred_schema = read_dataset(
        spark, path, infer_types=True, multi_line=multi_line
    ).schema
    fields = [
        StructField(
            name,
            (
                StringType()
                if name in ("loan_id", *CATEGORICAL_COLUMNS)
                else field.dataType
            ),
        )
        for name, field in zip(
            map_header_to_columns("loan_applications", inferred_schema.names),
            inferred_schema,
        )
    ]
    return read_dataset(
        spark,
        path,
        StructType(fields).add(CORRUPT_RECORD_COLUMN, "string"),
        multi_line=multi_line,
    )


def load_applications(
    spark: SparkSession, input_path: str, output_path: str, multi_line: bool = False
) -> Report:
    """Load loan applications from CSV, impute missing values with UNKNOWN or the median, and write the result.

    Malformed records are counted and dropped, since imputing them would fabricate applications.
    """
    with cached(read_applications(spark, input_path, multi_line)) as raw_df:
        with cached(
            cast_to_doubles(
                raw_df.filter(is_valid_record()).drop(CORRUPT_RECORD_COLUMN),
                NUMERIC_COLUMNS,
            ).distinct()
        ) as applications:
            imputed_df = fill_with_medians(
                applications, summarize(applications, NUMERIC_COLUMNS, quartiles=True)
            )
            write_metrics = write_dataset(
                clean_text_columns(imputed_df, CATEGORICAL_COLUMNS), output_path
            )
        return write_metrics | {
            REJECTED_LINES: raw_df.filter(~is_valid_record()).count()
        }
