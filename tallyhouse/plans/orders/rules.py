"""Row-level order validation rules, shared by the batch checks and the streaming job.

Each function returns conditions that are true when an order violates a rule. Null and non-finite values are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.numbers import to_finite_double

MEASURE_COLUMNS = (
    "quantity",
    "order_price",
    "execution_price",
    "executed_quantity",
    "volume",
)
CATEGORICAL_COLUMNS = ("symbol", "order_type", "side", "order_status", "exchange_code")

# Valid codes from the trading system.
ORDER_STATUSES = ("FILLED", "PARTIAL", "CANCELLED", "PENDING")
ORDER_TYPES = ("LIMIT", "MARKET", "STOP")

# Allowed execution price range, as multiples of the order price.
PRICE_FLOOR, PRICE_CEILING = 0.95, 1.05

OVER_EXECUTED = "more executed than ordered"
OFF_MARKET = "an execution price over 5% above the order price"


def invalid_value_conditions(orders: DataFrame) -> dict[str, Column]:
    return {
        "a negative quantity": to_finite_double(orders, "quantity") < 0,
        "an order price that is not positive": to_finite_double(orders, "order_price")
        <= 0,
        "a negative execution price": to_finite_double(orders, "execution_price") < 0,
    }


def invalid_code_conditions() -> dict[str, Column]:
    return {
        "an unknown order status": ~col("order_status").isin(*ORDER_STATUSES),
        "an unknown order type": ~col("order_type").isin(*ORDER_TYPES),
    }


def execution_mismatch_conditions(orders: DataFrame) -> dict[str, Column]:
    """Return conditions that flag executions inconsistent with the order quantity or price."""
    ordered_qty = to_finite_double(orders, "quantity")
    executed_qty = to_finite_double(orders, "executed_quantity")
    order_price = to_finite_double(orders, "order_price")
    execution_price = to_finite_double(orders, "execution_price")
    return {
        OVER_EXECUTED: (col("order_status") != "CANCELLED")
        & (executed_qty > ordered_qty),
        OFF_MARKET: (order_price > 0) & (execution_price > order_price * PRICE_CEILING),
    }
