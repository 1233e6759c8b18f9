from datetime import date, datetime

import pytest

from tallyhouse.functions import times
from tests.support.frames import apply


@pytest.fixture(autouse=True)
def far_from_utc(set_conf):
    set_conf("spark.sql.session.timeZone", "America/New_York")


def test_parse_date_requires_valid_date_without_extra_characters(spark):
    assert (
        apply(spark, times.parse_date, "string", ["2024-02-29", "2024-2-29"])
        == [date(2024, 2, 29)] * 2
    )
    invalid = [
        "2023-02-29",
        " 2024-01-05",
        "2024-01-05\n",
        "2024/01/05",
        "2024-01",
        "2024-01-05 10:00:00",
        "0000-01-01",
    ]
    assert apply(spark, times.parse_date, "string", invalid) == [None] * len(invalid)


def test_parse_year_first_date_accepts_only_supported_formats(spark):
    valid = [" 2024-1-5", "2024/01/05", "2024/1/5 23:59:59 "]
    assert (
        apply(spark, times.parse_year_first_date, "string", valid)
        == [date(2024, 1, 5)] * 3
    )
    invalid = [
        "05-01-2024",
        "1/5/2024",
        "2024-1/5",
        "2024-01-05 24:00:00",
        "2024-01-05T10:00:00",
        "2024/02/30",
    ]
    assert apply(spark, times.parse_year_first_date, "string", invalid) == [None] * len(
        invalid
    )


def test_parse_time_requires_full_valid_timestamp(spark):
    # This local time does not exist in New York because it falls in the daylight saving time gap.
    assert apply(spark, times.parse_time, "string", ["2026-03-08 02:30:00"]) == [
        datetime(2026, 3, 8, 2, 30)
    ]
    invalid = [
        "2026-3-8 2:30:00",
        "2026-03-08 24:00:00",
        "2026-03-08 02:60:00",
        "2026-03-08 02:30:60",
        "2026-03-08",
    ]
    assert apply(spark, times.parse_time, "string", invalid) == [None] * len(invalid)


def test_from_epoch_converts_seconds_to_utc(spark):
    timestamps = apply(spark, times.from_epoch, "bigint", [-1, 4_102_444_800, 2**62])
    assert timestamps == [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2100, 1, 1),
        None,
    ]
