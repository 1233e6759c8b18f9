"""DuckDB reference SQL for the model query results that need no training. It shares no code with the Spark jobs."""

from tallyhouse import sql_text as sql
from tallyhouse.plans.orders.expected import DISTINCT_ORDERS, histograms_sql

AMOUNT_COLUMNS = ("quantity", "executed_quantity", "volume")
TIMESTAMP_COLUMNS = ("order_timestamp", "order_time", "execution_time")
CATEGORICAL_COLUMNS = ("exchange_code", "order_status", "order_type", "side", "symbol")

PRICED_ORDERS_SQL = f"""
    SELECT *, CASE WHEN (line_no % 20 + 20) % 20 <= 13 THEN 'train'
                   WHEN (line_no % 20 + 20) % 20 <= 16 THEN 'validation' ELSE 'test' END AS split
    FROM ({DISTINCT_ORDERS}) WHERE {sql.finite("execution_price")} > 0"""


def _minmax_sql(name: str) -> str:
    minimum = f"min({name}::DOUBLE) OVER ()"
    maximum = f"max({name}::DOUBLE) OVER ()"
    return f"{sql.round_half_up(f'({name} - {minimum}) / nullif({maximum} - {minimum}, 0)', 4)} AS {name}_minmax"


def _time_parts_sql(name: str) -> str:
    timestamp = sql.parse_timestamp(name)
    return f"""hour({timestamp})::INT AS {name}_hour, (isodow({timestamp}) - 1)::INT AS {name}_day,
               month({timestamp})::INT AS {name}_month"""


def _category_code_sql(name: str) -> str:
    return f"(dense_rank() OVER (ORDER BY {sql.normalize_label(name)}) - 1)::INT AS {name}_encoded"


FEATURE_ROWS_SQL = f"""
    SELECT line_no, split, execution_price, {", ".join(AMOUNT_COLUMNS)}, {sql.render_each(AMOUNT_COLUMNS, _minmax_sql)},
           {sql.render_each(TIMESTAMP_COLUMNS, _time_parts_sql)}, {sql.render_each(CATEGORICAL_COLUMNS, _category_code_sql)}
    FROM ({PRICED_ORDERS_SQL})"""

CANDIDATE_FEATURES = [
    "order_price",
    *(f"{name}{suffix}" for name in AMOUNT_COLUMNS for suffix in ("", "_minmax")),
    *(
        f"{name}_{part}"
        for name in TIMESTAMP_COLUMNS
        for part in ("hour", "day", "month")
    ),
    *(f"{name}_encoded" for name in CATEGORICAL_COLUMNS),
]

LEAKAGE_SCREEN_SQL = f"""
    WITH candidates AS (
        SELECT COLUMNS(* EXCLUDE (line_no, split))::DOUBLE
        FROM ({FEATURE_ROWS_SQL})
        JOIN (SELECT line_no, {sql.finite("order_price")} AS order_price FROM trade_orders) USING (line_no)),
    points AS (
        SELECT feature, x, execution_price AS y
        FROM candidates UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (execution_price))))),
    measured AS (
        SELECT feature, count(x) AS pair_count,
               if(min(x) < max(x) AND min(y) < max(y), abs(corr(x, y)), NULL) AS abs_correlation
        FROM (SELECT unnest({CANDIDATE_FEATURES}) AS feature) LEFT JOIN points USING (feature)
        GROUP BY feature)
    SELECT *, (abs_correlation > 0.95) IS TRUE AS is_leak,
           (row_number() OVER (ORDER BY round(abs_correlation, 6) DESC NULLS LAST, feature))::INT AS rank,
           rank <= 10 AS in_top_ten
    FROM measured"""

BASELINE_RESIDUALS_SQL = f"""
    WITH priced AS MATERIALIZED ({PRICED_ORDERS_SQL}),
    train AS (FROM priced WHERE split = 'train')
    SELECT execution_price AS actual,
           execution_price - coalesce(
               (SELECT avg(execution_price) FROM train WHERE train.symbol IS NOT DISTINCT FROM priced.symbol),
               (SELECT avg(execution_price) FROM train)) AS residual
    FROM priced WHERE split = 'test'"""

BASELINE_ERRORS_SQL = f"""
    SELECT count(*) AS test_rows, sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae,
           1 - avg(residual * residual) / nullif(var_pop(actual), 0) AS r2, mae / avg(actual) * 100 AS error_pct,
           max(abs(residual)) AS max_error, min(abs(residual)) AS min_error,
           avg(100 - abs(residual) / actual * 100) AS mean_accuracy_pct
    FROM ({BASELINE_RESIDUALS_SQL})"""

RESIDUAL_CELLS_SQL = f"SELECT 'residual' AS column_name, residual AS x FROM ({BASELINE_RESIDUALS_SQL}) WHERE x IS NOT NULL"

RESIDUAL_HISTOGRAM_SQL = (
    f"SELECT * EXCLUDE (column_name) FROM ({histograms_sql(RESIDUAL_CELLS_SQL, 30)})"
)

ACCOUNT_OUTCOMES_SQL = """
    SELECT account_id, count(*) FILTER (days_after <= 0) AS prior_entries,
           (count(*) FILTER (days_after BETWEEN 1 AND 90) = 0)::INT AS went_quiet
    FROM (SELECT DISTINCT entry_id, account_id, posted_timestamp::DATE - DATE '2025-11-22' AS days_after
          FROM ledger_entries)
    SEMI JOIN accounts USING (account_id) GROUP BY account_id HAVING prior_entries > 0"""
