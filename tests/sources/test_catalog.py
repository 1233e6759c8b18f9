import pytest

from tallyhouse.sources import catalog
from tallyhouse.sources.datasets import FORMATS, read_dataset, write_dataset
from tests.support.frames import collect_sorted


@pytest.mark.parametrize("file_format", FORMATS)
def test_dataset_is_registered_as_external_table(
    spark, frame, tmp_path, schema_name, file_format
):
    rows = [(1, 'two\n"lines"', 2025), (2, None, 2026)]
    path = f"{tmp_path}/Trade-Orders.{file_format}"
    write_dataset(frame("no int, remark string, year int", rows), path, ["year"])
    table = catalog.register_table(spark, path, schema_name)
    assert table == f"{schema_name}.trade_orders_{file_format}"
    assert collect_sorted(spark.table(table)) == rows
    assert catalog.browse_catalog(spark)["schemas"][schema_name] == [
        f"trade_orders_{file_format}"
    ]

    catalog.drop_table(spark, table)
    assert catalog.list_tables(spark, schema_name) == []
    assert collect_sorted(read_dataset(spark, path)) == rows


def test_existing_table_is_replaced_only_when_requested(spark, tmp_path, schema_name):
    for name in ("old", "new"):
        write_dataset(spark.range(1).toDF(name), f"{tmp_path}/{name}.parquet")
        table = catalog.register_table(
            spark, f"{tmp_path}/{name}.parquet", schema_name, "orders"
        )
    assert spark.table(table).columns == ["old"]
    catalog.register_table(
        spark, f"{tmp_path}/new.parquet", schema_name, "orders", replace=True
    )
    assert spark.table(table).columns == ["new"]


def test_drop_table_rejects_managed_table(spark, schema_name):
    catalog.create_schema(spark, schema_name)
    spark.range(1).write.saveAsTable(f"{schema_name}.orders")
    with pytest.raises(ValueError, match="would delete its data"):
        catalog.drop_table(spark, f"{schema_name}.orders")
