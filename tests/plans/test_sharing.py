from datetime import date

import pytest

from tallyhouse.plans.warehouse import sharing
from tallyhouse.plans.warehouse.registration import register_and_verify
from tallyhouse.sources.datasets import write_dataset
from tests.support.frames import collect_sorted

# Synthetic personal data.
ROWS = [(i, f"person{i}@example.com", date(2026, 1, 20 + i)) for i in range(7)]


@pytest.fixture
def source(spark, frame, tmp_path, schema_name):
    write_dataset(
        frame("no int, Email string, seen date", ROWS), f"{tmp_path}/people.parquet"
    )
    report = register_and_verify(spark, f"{tmp_path}/people.parquet", schema_name)
    assert (report["rowCount"], len(report["sampleRows"])) == (7, 5)
    return report["table"]


def test_publish_overwrites_previous_share_and_preserves_source(
    spark, source, schema_name
):
    target = f"{schema_name}.shared"
    date_filter = sharing.within_last_days("seen", 30, date(2026, 2, 24))
    assert sharing.share_table(spark, source, target, column_numbers="all")[
        "columns"
    ] == ["no", "Email", "seen"]
    assert sharing.share_table(spark, source, target, column_numbers="3, 0, 1, 9")[
        "columns"
    ] == ["seen", "no"]
    report = sharing.share_table(
        spark, source, target, row_filter=date_filter, date_column="seen"
    )
    assert (report["rowCount"], report["firstDate"], report["lastDate"]) == (
        2,
        date(2026, 1, 25),
        date(2026, 1, 26),
    )
    sharing.share_table(spark, source, target, columns=["no"], row_filter=date_filter)
    assert collect_sorted(spark.table(target)) == [(5,), (6,)]
    assert collect_sorted(spark.table(source)) == ROWS


def test_failed_publish_preserves_previous_share(spark, source, schema_name):
    sharing.share_table(spark, source, f"{schema_name}.shared")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        sharing.share_table(
            spark, source, f"{schema_name}.shared", row_filter="1 / no > 0"
        )
    assert collect_sorted(spark.table(f"{schema_name}.shared")) == ROWS
    assert len(spark.catalog.listTables(schema_name)) == 2


def test_hidden_column_is_excluded_from_data_files(spark, source, schema_name):
    sharing.share_table(
        spark,
        source,
        f"{schema_name}.shared",
        columns=["no", "email"],
        hidden=["EMAIL", "ssn"],
    )
    assert spark.read.parquet(
        *spark.table(f"{schema_name}.shared").inputFiles()
    ).columns == ["no"]


def test_publish_does_not_overwrite_non_share_table(spark, source):
    with pytest.raises(ValueError, match="not a published share"):
        sharing.publish(spark.range(1), source, sharing.SharePolicy())
    assert collect_sorted(spark.table(source)) == ROWS


def test_column_selection_raises_when_no_positions_match(spark, source):
    with pytest.raises(ValueError, match="names none"):
        sharing.get_columns_by_position(spark, source, "8,9")
