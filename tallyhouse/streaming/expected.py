"""DuckDB reference queries for the final output of each stream. They share no code with the Spark jobs."""

from collections.abc import Callable

from tallyhouse import sql_text as sql
from tallyhouse.plans.banking.expected import LINE_AMOUNT
from tallyhouse.plans.orders.expected import OFF_MARKET, OVER_EXECUTED


def _extract_integer(field: str, as_type: str) -> str:
    is_integer = f"json_type(message, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, TRY_CAST(message ->> '{field}' AS {as_type}), NULL) AS {field}"


def _extract_number(field: str) -> str:
    is_number = f"json_type(message, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    value = sql.finite(f"TRY_CAST(message ->> '{field}' AS DOUBLE)")
    return f"if({is_number}, {value}, NULL) AS {field}"


def _build_accepted_orders_sql(extract_int: Callable[[str, str], str]) -> str:
    return f"""
        SELECT message_no, received_at, message ->> 'order_id' AS order_id, message ->> 'symbol' AS symbol,
               message ->> 'timestamp' AS order_timestamp, message ->> 'order_type' AS order_type,
               message ->> 'side' AS side, {extract_int("quantity", "INT")}, {_extract_number("order_price")},
               {_extract_number("execution_price")}, {extract_int("executed_quantity", "INT")},
               message ->> 'order_status' AS order_status, message ->> 'exchange' AS exchange_code,
               message ->> 'order_time' AS order_time, message ->> 'execution_time' AS execution_time,
               message ->> 'trader_id' AS trader_id, {extract_int("volume", "BIGINT")}
        FROM (SELECT DISTINCT message_no, received_at, if(json_valid(payload), payload, NULL) AS message
              FROM order_messages)
        WHERE json_type(message, '$.order_id') = 'VARCHAR' AND json_type(message, '$.symbol') = 'VARCHAR'
          AND order_id <> '' AND symbol <> ''"""


ACCEPTED_ORDERS = _build_accepted_orders_sql(_extract_integer)

CHECKED_ORDERS = f"""
    SELECT message_no, {sql.half_mask("order_id")} AS order_id, symbol, {sql.half_mask("side")} AS side,
           {sql.half_mask("trader_id")} AS trader_id, execution_price - order_price AS slippage,
           (quantity < 0 OR order_price <= 0 OR execution_price < 0) IS TRUE AS bad_value,
           (order_status NOT IN ('FILLED', 'PARTIAL', 'CANCELLED', 'PENDING')
            OR order_type NOT IN ('LIMIT', 'MARKET', 'STOP')) IS TRUE AS bad_code,
           ({OVER_EXECUTED}) IS TRUE AS over_executed, ({OFF_MARKET}) IS TRUE AS off_market
    FROM ({_build_accepted_orders_sql(lambda field, _: _extract_number(field))})"""

ORDER_STATES = f"""
    SELECT symbol, order_id, message_no AS last_message_no, count(*) OVER same_order AS message_count, order_status,
           quantity, executed_quantity, execution_price
    FROM ({ACCEPTED_ORDERS})
    WINDOW same_order AS (PARTITION BY symbol, order_id)
    QUALIFY message_no = max(message_no) OVER same_order"""

MINUTE_STATISTICS = f"""
    SELECT symbol, date_trunc('minute', {sql.parse_timestamp("order_timestamp")}) AS minute_start,
           count(*) AS message_count, count(*) FILTER (order_status = 'FILLED') AS filled_count,
           filled_count / message_count * 100 AS fill_rate_pct, coalesce(sum(volume), 0)::BIGINT AS total_volume
    FROM ({ACCEPTED_ORDERS}) WHERE minute_start IS NOT NULL GROUP BY symbol, minute_start"""

HIGH_RISK_ALERTS = """
    SELECT line_no, location_id, sector_score, money_value, inherent_risk, control_risk, detection_risk, audit_risk
    FROM audit_findings WHERE risk = 1"""

LARGE_TRANSACTION_RECORDS = f"""
    SELECT account_no, count(*) AS large_count, sum(amount) AS large_total, max(amount) AS largest_amount,
           min(txn_date) AS first_date, max(txn_date) AS last_date
    FROM (SELECT *, {LINE_AMOUNT} AS amount FROM bank_transactions) WHERE amount > 1000000 GROUP BY account_no"""
