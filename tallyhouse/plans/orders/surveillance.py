"""Screen executed orders for signs of market manipulation. Duplicate rows count as one order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, struct, when

from tallyhouse.functions.columns import LINE_NO
from tallyhouse.functions.times import parse_time
from tallyhouse.operators.dedupe import COPY_COUNT_COLUMN, deduplicate_with_counts
from tallyhouse.operators.sequences import with_forward_fill
from tallyhouse.sources.storage import checkpoint_dataframe


def _get_distinct_trades(orders: DataFrame) -> DataFrame:
    executed_at = parse_time(col("execution_time"))
    is_trade = (
        (col("trader_id") != "")
        & (col("symbol") != "")
        & col("side").isin("BUY", "SELL")
        & col("order_status").isin("FILLED", "PARTIAL")
        & (col("executed_quantity") > 0)
        & executed_at.isNotNull()
    )
    trade_columns = (
        "trader_id",
        "symbol",
        "side",
        "executed_quantity",
        executed_at.alias("executed_at"),
    )
    return deduplicate_with_counts(orders.filter(is_trade), *trade_columns).drop(
        COPY_COUNT_COLUMN
    )


def find_round_trips(orders: DataFrame) -> DataFrame:
    """Match each reversing trade to the latest prior opposite-side trade for the same trader, symbol and day."""
    trades = checkpoint_dataframe(_get_distinct_trades(orders)).withColumn(
        "day", col("executed_at").cast("date")
    )
    trade_struct = struct(LINE_NO, "executed_at", "executed_quantity")
    is_buy = col("side") == "BUY"
    fill_columns = {
        "last_buy": when(is_buy, trade_struct),
        "last_sell": when(~is_buy, trade_struct),
    }
    return (
        with_forward_fill(
            trades,
            fill_columns,
            ["trader_id", "symbol", "day"],
            ["executed_at", LINE_NO],
        )
        .withColumn("opener", when(is_buy, col("last_sell")).otherwise(col("last_buy")))
        .filter(col("opener").isNotNull())
        .select(
            LINE_NO,
            "trader_id",
            "symbol",
            "side",
            col("opener.line_no").alias("opener_line_no"),
            (col("executed_at") - col("opener.executed_at"))
            .cast("bigint")
            .alias("gap_seconds"),
            least("executed_quantity", "opener.executed_quantity").alias(
                "matched_quantity"
            ),
        )
    )
