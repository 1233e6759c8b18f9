import json

import pandas as pd
import pytest

from tallyhouse.sources import deliveries
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.tables import SOURCE_COLUMN_NAMES, load_table, table_path
from tests.support.frames import dataframes_equal, collect_sorted


def test_line_numbers_are_sequential_across_files_and_splits(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", "1500")
    source_dir = tmp_path / "prices.csv"
    source_dir.mkdir()
    for name, positions in {"b": range(901, 1001), "a": range(1, 901)}.items():
        (source_dir / f"{name}.csv").write_text(
            "place\n" + "".join(f"{position}\n" for position in positions)
        )
    assert collect_sorted(
        deliveries.read_with_line_numbers(spark, str(source_dir))
    ) == [(i, str(i)) for i in range(1, 1001)]


def test_read_orders_conforms_source_fields_to_table_schema(spark, tiny_dir, tmp_path):
    orders = [
        {"timestamp": "2026-02-18 09:15:00", "exchange": "NSE", "order_price": 10},
        {"quantity": 5},
    ]
    (tmp_path / "orders.json").write_text(json.dumps(orders, indent=2))
    orders_df = deliveries.read_orders(spark, f"{tmp_path}/orders.json")
    assert orders_df.dtypes == load_table(spark, tiny_dir, "trade_orders").dtypes
    assert collect_sorted(
        orders_df.select(
            "line_no", "order_timestamp", "exchange_code", "order_price", "quantity"
        )
    ) == [
        (1, "2026-02-18 09:15:00", "NSE", 10.0, None),
        (2, None, None, None, 5),
    ]


@pytest.mark.parametrize(
    "feed, suffix", [("audit_findings", "csv"), ("bank_transactions", "parquet")]
)
def test_land_feed_loads_source_file_into_table(
    spark, tiny_dir, tmp_path, feed, suffix
):
    table_pdf = pd.read_parquet(
        table_path(tiny_dir, feed), dtype_backend="pyarrow"
    ).sort_values("line_no")
    source_pdf = table_pdf.drop(columns="line_no").rename(
        columns=lambda name: SOURCE_COLUMN_NAMES[feed].get(name, name.upper())
    )
    getattr(source_pdf, f"to_{suffix}")(tmp_path / f"delivery.{suffix}", index=False)
    deliveries.land_feed(
        spark, feed, f"{tmp_path}/delivery.{suffix}", f"{tmp_path}/data"
    )
    assert dataframes_equal(
        load_table(spark, f"{tmp_path}/data", feed), load_table(spark, tiny_dir, feed)
    )


def test_read_feed_rejects_file_with_missing_columns(spark, tmp_path):
    (tmp_path / "watchlist.csv").write_text("Symbol\nA\n")
    with pytest.raises(ValueError, match="lacks these columns of watchlist: company"):
        deliveries.read_feed(spark, "watchlist", f"{tmp_path}/watchlist.csv")


# Synthetic JSON record, intentionally truncated.
TRUNCATED_JSON = '{"line_no": 5, "symbol": "A", "quant'


def land_orders(spark, base_dir, lines):
    (base_dir / "orders.json").write_text("\n".join(lines))
    landed_path = f"{base_dir}/landed.parquet"
    rejected_path = f"{base_dir}/rejected.parquet"
    report = deliveries.read_order_delivery(spark, f"{base_dir}/orders.json").land(
        landed_path, rejected_path
    )
    return (
        report,
        deliveries.read_orders(spark, landed_path),
        collect_sorted(read_dataset(spark, rejected_path).select("line")),
    )


@pytest.mark.parametrize("place", [0, 3])
@pytest.mark.parametrize(
    "own, numbers",
    [([9, 7, 3], [9, 7, 3]), ([None] * 3, [1, 2, 3]), ([7, None, 2], [7, 9, 2])],
)
def test_malformed_line_is_rejected_without_affecting_line_numbers(
    spark, tmp_path, place, own, numbers
):
    lines = [
        json.dumps({"line_no": line_no, "quantity": quantity})
        for quantity, line_no in enumerate(own)
    ]
    report, orders_df, rejected_rows = land_orders(
        spark, tmp_path, [*lines[:place], TRUNCATED_JSON, *lines[place:]]
    )
    assert (report["rows"], report["rejectedLines"], rejected_rows) == (
        3,
        1,
        [(TRUNCATED_JSON,)],
    )
    assert collect_sorted(orders_df.select("quantity", "line_no")) == list(
        enumerate(numbers)
    )
    assert dataframes_equal(
        deliveries.read_orders(spark, f"{tmp_path}/orders.json"), orders_df
    )


def test_parses_mixed_numeric_formats_and_counts_cast_failures(spark, tmp_path):
    raw_values = [
        "12.0",
        '"14"',
        "1.5e1",
        '" 16 "',
        "1.5",
        '"many"',
        "3000000000",
        "null",
        '""',
    ]
    lines = [f'{{"quantity": {value}, "order_price": {value}}}' for value in raw_values]
    report, orders_df, _ = land_orders(spark, tmp_path, lines)
    assert [row.quantity for row in orders_df.orderBy("line_no").collect()] == [
        12,
        14,
        15,
        16,
    ] + [None] * 5
    assert report["misfitCells"] == {"quantity": 3, "order_price": 1}


def test_casts_whole_number_decimals_to_integers(spark, tmp_path):
    (tmp_path / "loans.csv").write_text(
        "Loan_ID,Gender,Married,Dependents,Education,Self_Employed,ApplicantIncome,CoapplicantIncome,"
        "LoanAmount,Loan_Amount_Term,Credit_History,Property_Area,Loan_Status\n"
        "001,Male,Yes,0,Graduate,No,4583,1508.0,128.0,360.0,1.0,Urban,Y\n002,Male,cut off for the test\n"
    )
    report = deliveries.land_feed(
        spark, "loan_applications", f"{tmp_path}/loans.csv", f"{tmp_path}/data"
    )
    assert report == {"rows": 1, "rejectedLines": 1, "misfitCells": {}}
    assert collect_sorted(load_table(spark, f"{tmp_path}/data", "loan_applications"))[
        0
    ][6:11] == (4583, 1508, 128.0, 360, 1)
