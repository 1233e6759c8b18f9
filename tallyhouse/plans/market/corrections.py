"""Report rule violations in raw price files for vendor correction, and standardize dates."""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode_outer, least, when

from tallyhouse.functions.columns import LINE_NO, column, data_columns
from tallyhouse.functions.numbers import parse_number
from tallyhouse.functions.times import parse_date, parse_year_first_date
from tallyhouse.operators.profiling import is_missing
from tallyhouse.plans.market.history import PRICES, VALUES
from tallyhouse.plans.market.roles import Roles
from tallyhouse.sources.datasets import read_dataset, write_dataset
from tallyhouse.sources.storage import Report

log = logging.getLogger(__name__)


def rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row per input line and violated rule. Price rules only apply to values that parse as numbers."""
    missing = {name: is_missing(bars, name) for name in data_columns(bars)}
    parsed = {name: col(f"_{name}") for name in VALUES}
    high = parsed["high_price"]
    low = parsed["low_price"]
    close = parsed["close_price"]
    rules = {
        "missing_value": reduce(or_, missing.values()),
        "not_numeric": reduce(
            or_, (~missing[name] & parsed[name].isNull() for name in VALUES)
        ),
        "invalid_date": ~missing["trading_date"]
        & parse_date(col("trading_date")).isNull(),
        "high_below_low": high < low,
        "close_outside_range": high.isNotNull()
        & low.isNotNull()
        & ~close.between(low, high),
        "negative_price": least(*(parsed[name] for name in PRICES)) < 0,
        "negative_volume": parsed["volume"] < 0,
    }
    violated_rule = explode_outer(
        array(*(when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    return (
        bars.withColumns({f"_{name}": parse_number(col(name)) for name in VALUES})
        .select(LINE_NO, violated_rule.alias("rule"), "symbol", "trading_date")
        .filter(col("rule").isNotNull())
    )


def standardize_dates(bars: DataFrame) -> DataFrame:
    """Format dates as yyyy-MM-dd, flag modified rows in ``was_changed``, and drop bars without a parseable date.

    Year-last dates are not parsed because their day and month order is ambiguous.
    """
    date_col = Roles.of(bars).date
    if date_col is None:
        raise ValueError("The price file has no date column to mend")
    iso_date = parse_year_first_date(column(date_col)).cast("string")
    return bars.withColumns(
        {date_col: iso_date, "was_changed": iso_date != column(date_col)}
    ).filter(column(date_col).isNotNull())


def repair_dates(spark: SparkSession, input_path: str, output_path: str) -> Report:
    """Write a price file with standardized dates, and report the final, changed and removed row counts."""
    bars = read_dataset(spark, input_path)
    write_metrics = write_dataset(
        standardize_dates(bars),
        output_path,
        totals={"changed": count_if("was_changed")},
    )
    report = {
        "finalRows": write_metrics["rows"],
        "changedRows": write_metrics["changed"],
        "removedRows": bars.count() - write_metrics["rows"],
    }
    log.info("Repaired dates: %s", report)
    return report
