"""DuckDB reference SQL for the expected warehouse query results. Shares no code with the Spark jobs."""

from tallyhouse import sql_text as sql
from tallyhouse.plans.market.expected import FINAL_BARS


def _column_metadata_sql(table: str) -> str:
    return f"""
        SELECT table_name, column_name, ordinal_position::INT AS position, data_type,
               (SELECT count(*) FROM {table}) AS row_count
        FROM information_schema.columns WHERE table_name = '{table}'"""


def _unpivot_table_sql(table: str) -> str:
    """Build SQL to unpivot values as strings with column metadata. An empty table yields one null per column."""
    unpivot_sql = f"(SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))"
    return f"SELECT * FROM ({_column_metadata_sql(table)}) LEFT JOIN (FROM {unpivot_sql}) USING (column_name)"


CATALOG_INVENTORY = f"""
    SELECT table_name, column_name, position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
           row_count, {sql.is_pii_column_name("column_name")} AS is_pii
    FROM ({sql.union_all(("accounts", "ledger_entries", "kyc_customers", "loan_applications"), _column_metadata_sql)})"""

PII_COLUMN_SCAN = f"""
    SELECT table_name, column_name, {sql.is_pii_column_name("column_name", "patient", "person")} AS by_name,
           count(*) FILTER (data_type = 'VARCHAR' AND {sql.is_free_text("cell")}) AS long_text_count,
           by_name OR long_text_count > 0 AS is_pii
    FROM ({sql.union_all(("kyc_customers", "accounts", "ledger_entries", "bank_transactions"), _unpivot_table_sql)})
    GROUP BY table_name, column_name"""

MISSING_VALUES = f"""
    SELECT table_name, column_name, count(*) AS missing_count,
           {sql.round_half_up("100 * missing_count / row_count", 2)} AS missing_pct,
           (row_number() OVER (PARTITION BY table_name ORDER BY missing_count DESC, column_name))::INT AS rank
    FROM ({sql.union_all(("trade_orders", "kyc_customers", "loan_applications"), _unpivot_table_sql)})
    WHERE row_count > 0 AND (cell IS NULL OR cell = '' OR (data_type = 'DOUBLE' AND cell IN ('nan', '-nan')))
    GROUP BY table_name, column_name, row_count"""

RECENT_FINAL_BARS = f"""
    SELECT symbol, trading_date, open_price, high_price, low_price, close_price, volume, intraday_range,
           volume_category, is_positive_daily_return, is_positive_price_change, is_positive_price_change_pct
    FROM ({FINAL_BARS}) WHERE year >= 2023"""

PARTNER_ORDERS = """
    SELECT order_id, symbol, quantity, execution_price, exchange_code, order_time
    FROM trade_orders WHERE exchange_code IN ('NSE', 'BSE') AND order_status = 'FILLED'"""

AUDITED_TRANSACTIONS = """
    SELECT line_no, txn_date, value_date, withdrawal_amt, deposit_amt
    FROM bank_transactions WHERE year(txn_date) >= 2024 AND coalesce(withdrawal_amt, deposit_amt) IS NOT NULL"""

CUSTOMERS_WITHOUT_PII = """
    SELECT customer_id, city, home_state, pin_code, country, occupation, marital_status, education, credit_score,
           account_balance, credit_default, housing_loan, personal_loan, kyc_status, account_type,
           account_opened_date, last_transaction_date
    FROM kyc_customers"""

RECENT_ACCOUNTS = """
    SELECT account_id, account_type, account_status, branch_code, current_balance, last_transaction_date
    FROM accounts WHERE last_transaction_date >= DATE '2026-01-21'"""
