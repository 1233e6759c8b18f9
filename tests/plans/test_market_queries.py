import pytest

from tallyhouse.plans.market import expected, queries
from tests.support.compare import assert_matches_sql


def test_repair_log_matches_expected_sql(spark, data_dir):
    """Compare mean + stddev: when large values cancel, the mean is only accurate relative to the standard deviation."""
    fixes = queries.market_repair_log(spark, data_dir)
    expected_sql = (
        f"SELECT * REPLACE (mean + stddev AS mean) FROM ({expected.REPAIR_LOG})"
    )
    assert_matches_sql(
        fixes.withColumn("mean", fixes["mean"] + fixes["stddev"]),
        expected_sql,
        data_dir,
    )
