import math

import pytest

from tallyhouse.plans.warehouse.registration import register_and_verify
from tallyhouse.sources.datasets import read_dataset, write_dataset
from tests.support.frames import collect_sorted

SCHEMA = "line_no bigint, order_status string, order_price double"
EDGE_CASE_ORDERS = [
    (1, "FILLED", 10.0),
    (1, "FILLED", 10.0),
    (2, "FILLED", 40.0),
    (3, "FILLED", math.nan),
    (4, " filled", None),
    (5, "", 3.0),
    (None, None, None),
]
EDGE_CASE_SUMMARY = [(None, 2, 3.0), (" filled", 1, None), ("FILLED", 4, 20.0)]


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
@pytest.mark.parametrize(
    "orders, summary",
    [(EDGE_CASE_ORDERS, EDGE_CASE_SUMMARY), ([], [])],
    ids=["odd", "empty"],
)
def test_count_and_summary_share_a_scan(
    spark, frame, tmp_path, schema_name, passes_over, file_format, orders, summary
):
    path = f"{tmp_path}/orders.{file_format}"
    summary_path = f"{tmp_path}/summary.parquet"
    write_dataset(frame(SCHEMA, orders), path)
    report = register_and_verify(spark, path, schema_name, summary_path=summary_path)
    # The second scan fetches the sample rows.
    assert passes_over(path) <= 2
    assert (report["rowCount"], len(report["sampleRows"])) == (
        len(orders),
        min(5, len(orders)),
    )
    assert collect_sorted(read_dataset(spark, summary_path)) == summary


def test_row_count_includes_malformed_lines_with_or_without_summary(
    spark, tmp_path, schema_name
):
    path = tmp_path / "orders.csv"
    path.mkdir()
    # Synthetic data: a valid line, one with too few fields, a blank line and one with too many fields.
    (path / "delivery.csv").write_text(
        "line_no,order_status,order_price\n1,FILLED,5\n2\n\n3,FILLED,7,extra\n"
    )
    report = register_and_verify(spark, str(path), schema_name)
    assert report["rowCount"] == 3
    assert (
        register_and_verify(
            spark, str(path), schema_name, summary_path=f"{tmp_path}/summary.parquet"
        )
        == report
    )
