import json
from statistics import mean, stdev

import pytest

from tallyhouse.plans.orders import capping, expected, job, queries, trading
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.deliveries import read_orders
from tallyhouse.sources.tables import load_table
from tests.support.compare import assert_matches_sql
from tests.support.frames import collect_sorted

# A valid synthetic order in the trading system's source format.
ORDER = {
    "order_id": "ORD1",
    "symbol": "A",
    "timestamp": "2026-02-18 09:15:00",
    "order_type": "LIMIT",
    "side": "BUY",
    "quantity": 10,
    "order_price": 100.0,
    "execution_price": 101.0,
    "executed_quantity": 10,
    "order_status": "FILLED",
    "exchange": "NSE",
    "order_time": "2026-02-18 09:15:00",
    "execution_time": "2026-02-18 09:15:10",
    "trader_id": "TRD9551",
    "volume": 500,
}


@pytest.fixture
def order_file(tmp_path):
    """Return a function that writes a JSON file with one order per dict of field overrides."""

    def write_orders(*overrides):
        (tmp_path / "orders.json").write_text(
            json.dumps([ORDER | override for override in overrides])
        )
        return f"{tmp_path}/orders.json"

    return write_orders


def run_repair_job(spark, input_path, output_dir):
    job.check_stage(spark, input_path, f"{output_dir}/quality.json")
    fixes = job.repair_stage(
        spark, f"{output_dir}/quality.json", input_path, str(output_dir)
    )["fixes"]
    repaired_df = read_dataset(spark, f"{output_dir}/{job.FINAL_ORDERS_PARQUET}")
    return (
        collect_sorted(
            repaired_df.select("line_no", "executed_quantity", "execution_price")
        ),
        fixes,
    )


def test_job_resumed_after_each_stage_produces_expected_orders(
    spark, awkward_dir, tmp_path
):
    source = f"{tmp_path}/orders.json"
    output = f"{tmp_path}/out"
    load_table(spark, awkward_dir, "trade_orders").write.json(source)
    for stage in ("land", "profile", "dedupe", "mask", "etl", "check", "repair"):
        assert (
            list(job.run_order_job(spark, source, output, stop_after=stage))[-1]
            == stage
        )
    assert_matches_sql(
        job.read_final_orders(spark, output),
        expected.ORDERS_AFTER_ALL_STAGES,
        awkward_dir,
    )
    assert (
        tmp_path
        / "out"
        / job.FINAL_FOLDER
        / job.FINAL_ORDERS_PARQUET
        / "order_month=2026-01"
    ).is_dir()


def test_complete_orders_skip_cleaning_and_are_not_deduplicated_after_masking(
    spark, order_file, tmp_path
):
    reports = job.run_order_job(
        spark, order_file({}, {"trader_id": "TRD0007"}), f"{tmp_path}/out"
    )
    assert reports["etl"]["steps"] == ["ETL_TRANSFORM"]
    assert reports["mask"] == {
        "rowsProcessed": 2,
        "columnsMasked": ["order_id", "side", "trader_id"],
    }
    final_df = job.read_final_orders(spark, f"{tmp_path}/out")
    assert collect_sorted(final_df.select("row_id", "trader_id")) == [
        (1, "TRD****"),
        (2, "TRD****"),
    ]
    assert "TRD9551" not in json.dumps(reports)


def test_outliers_are_counted_in_same_scan_as_nulls_and_duplicates(
    spark, order_file, tmp_path, passes_over
):
    valid_orders = [{"order_id": f"ORD{i}"} for i in range(40)]
    source = order_file(
        *valid_orders, {"volume": 90_000}, {"volume": 90_000}, dict.fromkeys(ORDER)
    )
    job.run_order_job(spark, source, str(tmp_path), stop_after="land")
    landing_path = f"{tmp_path}/0_landed/orders.parquet"
    baseline_scans = passes_over(landing_path)
    profile = job.profile_stage(spark, landing_path, f"{tmp_path}/with.json")[
        "dataProfile"
    ]
    scans_with_outliers = passes_over(landing_path) - baseline_scans
    job.profile_stage(spark, landing_path, f"{tmp_path}/without.json", outliers=False)
    assert passes_over(landing_path) - baseline_scans == 2 * scans_with_outliers
    assert (
        profile["outlierCounts"]["volume"],
        profile["nullCounts"]["volume"],
        profile["duplicateCount"],
    ) == (2, 1, 1)


def test_stages_reuse_metrics_from_earlier_writes(
    spark, order_file, tmp_path, passes_over
):
    volumes = [*range(500, 530), 90_000]
    reports = job.run_order_job(
        spark, order_file(*({"volume": volume} for volume in volumes)), str(tmp_path)
    )
    assert passes_over(f"{tmp_path}/3_mask") == 1
    assert passes_over(f"{tmp_path}/4_etl") == 3
    assert reports["check"]["checks"]["Statistical Outliers"]["findings"] == {
        "volume": 1
    }
    last_row = collect_sorted(
        job.read_final_orders(spark, str(tmp_path)).select("row_id", "volume")
    )[-1]
    assert last_row == pytest.approx(
        (31, mean(volumes) + 3 * stdev(volumes)), rel=1e-12
    )


def test_row_id_assignment_does_not_recount_orders(
    spark, order_file, tmp_path, passes_over
):
    source = order_file(
        {}, {}, dict.fromkeys(ORDER), dict.fromkeys(ORDER), {"order_id": "ORD2"}
    )
    job.run_order_job(spark, source, str(tmp_path), stop_after="etl")
    assert passes_over(f"{tmp_path}/3_mask") == 2
    numbered_df = read_dataset(spark, f"{tmp_path}/4_etl/orders.parquet")
    assert collect_sorted(numbered_df.select("line_no", "row_id")) == [
        (1, 1),
        (3, 2),
        (5, 3),
    ]


def test_repairs_are_applied_only_for_failed_checks(spark, order_file, tmp_path):
    passing_orders = [
        {"order_status": "CANCELLED", "executed_quantity": 12},
        {"execution_price": 50.0},
    ]
    assert run_repair_job(spark, order_file(*passing_orders), tmp_path) == (
        [(1, 12.0, 101.0), (2, 10.0, 50.0)],
        [],
    )

    repaired_rows, fixes = run_repair_job(
        spark,
        order_file(
            *passing_orders, {"executed_quantity": 11, "execution_price": 200.0}
        ),
        tmp_path,
    )
    assert repaired_rows == [(1, 10.0, 101.0), (2, 10.0, 95.0), (3, 10.0, 105.0)]
    assert len(fixes) == 2


def test_repair_casts_column_that_fails_type_check(spark, order_file, tmp_path):
    repaired_rows, fixes = run_repair_job(
        spark,
        order_file({"executed_quantity": "7"}, {"executed_quantity": "many"}),
        tmp_path,
    )
    assert repaired_rows == [(1, 7.0, 101.0), (2, None, 101.0)]
    assert fixes == ["Converted 'executed_quantity' to numbers"]


def test_field_absent_from_all_orders_counts_as_missing(spark, tmp_path):
    pending_order = {
        name: value for name, value in ORDER.items() if name != "execution_price"
    }
    (tmp_path / "orders.jsonl").write_text(json.dumps(pending_order))
    quality_report = job.check_stage(
        spark, f"{tmp_path}/orders.jsonl", f"{tmp_path}/quality.json"
    )
    assert quality_report["checks"]["Completeness"]["findings"] == {
        "execution_price": 1
    }


def test_check_stage_rejects_untyped_file_format(spark, tmp_path):
    with pytest.raises(ValueError, match="must end in one of .json, .jsonl, .parquet"):
        job.check_stage(spark, "orders.csv", f"{tmp_path}/quality.json")


def test_overall_execution_metrics_weight_distinct_orders_equally(
    spark, order_file, tmp_path
):
    bse_order = {
        "exchange": "BSE",
        "execution_price": 107.0,
        "execution_time": "2026-02-18 09:15:40",
    }
    pending_order = {
        "order_status": "PENDING",
        "execution_price": None,
        "execution_time": None,
    }
    orders = read_orders(
        spark, order_file({}, {}, {"order_id": "ORD2"}, bse_order, pending_order)
    )
    metrics = trading.measure_execution(orders, f"{tmp_path}/venues.parquet")
    assert metrics == pytest.approx(
        {"fillRatePct": 75.0, "avgSlippage": 3.0, "avgDelaySeconds": 20.0}
    )


@pytest.mark.parametrize(
    "cap", [capping.cap_at_estimated_fences, capping.cap_repeatedly]
)
def test_capping_writes_all_orders_and_preserves_nulls(
    spark, awkward_dir, tmp_path, cap
):
    orders = load_table(spark, awkward_dir, "trade_orders")
    caps = cap(orders, f"{tmp_path}/capped.parquet").collect()
    upper_bound = min(row.upper_bound for row in caps if row.column_name == "volume")
    before = dict(orders.select("line_no", "volume").collect())
    after = dict(
        read_dataset(spark, f"{tmp_path}/capped.parquet")
        .select("line_no", "volume")
        .collect()
    )
    assert after == {
        line_no: volume and min(volume, upper_bound)
        for line_no, volume in before.items()
    }


@pytest.mark.parametrize(
    "query", [queries.trade_dedupe, queries.trade_pii_mask, queries.trade_etl_transform]
)
def test_standalone_stage_writes_orders_as_gzipped_json(spark, tiny_dir, query):
    files = query(spark, tiny_dir).inputFiles()
    assert files and all(name.endswith(".json.gz") for name in files)
