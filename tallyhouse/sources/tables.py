"""Feed schemas and readers for a data directory that stores each feed as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

ORDER_FIELDS = """
    order_id string, symbol string, order_timestamp string, order_type string, side string, quantity int,
    order_price double, execution_price double, executed_quantity int, order_status string,
    exchange_code string, order_time string, execution_time string, trader_id string, volume bigint"""

STATEMENT_FIELDS = """
    line_no bigint, account_no string, txn_date date, transaction_details string, chq_no string, value_date date,
    withdrawal_amt double, deposit_amt double, balance_amt double"""

# Table-to-source column mappings per feed, for names that differ by more than case and underscores.
SOURCE_COLUMN_NAMES = {
    "trade_orders": {"order_timestamp": "timestamp", "exchange_code": "exchange"},
    "market_bars": {
        "trading_date": "date",
        "open_price": "open",
        "high_price": "high",
        "low_price": "low",
        "close_price": "close",
    },
    "kyc_customers": {"national_id": "aadhaar", "tax_id": "pan", "home_state": "state"},
    "bank_transactions": {
        "account_no": "Account No",
        "txn_date": "DATE",
        "transaction_details": "TRANSACTION DETAILS",
        "chq_no": "CHQ.NO.",
        "value_date": "VALUE DATE",
        "withdrawal_amt": "WITHDRAWAL AMT",
        "deposit_amt": "DEPOSIT AMT",
        "balance_amt": "BALANCE AMT",
    },
    "audit_findings": {
        "prob_district": "PROB",
        "loss_history": "History",
        "prob_history": "Prob",
    },
}
SOURCE_COLUMN_NAMES["reviewed_transactions"] = SOURCE_COLUMN_NAMES["bank_transactions"]

SCHEMAS = {
    "trade_orders": f"line_no bigint, {ORDER_FIELDS}",
    "order_messages": "message_no bigint, received_at timestamp_ntz, message_key string, payload string",
    "market_bars": """
        line_no bigint, symbol string, trading_date string, open_price string, high_price string,
        low_price string, close_price string, volume string""",
    "chart_responses": """
        response_id bigint, symbol string, fetched_at timestamp_ntz, bar_interval string,
        chart struct<
            result: array<struct<
                timestamp: array<bigint>,
                indicators: struct<quote: array<struct<
                    open: array<double>, high: array<double>, low: array<double>, close: array<double>,
                    volume: array<bigint>>>>>>,
            error: string>""",
    "watchlist": "symbol string, company string",
    "accounts": """
        account_id string, account_number string, customer_id string, account_type string,
        account_status string, opening_date date, branch_code string, currency string, current_balance double,
        available_balance double, overdraft_limit double, interest_rate double, last_transaction_date date""",
    "ledger_entries": """
        entry_id string, account_id string, transaction_date date, value_date date, transaction_type string,
        debit_amount double, credit_amount double, balance double, description string, reference_number string,
        branch_code string, posted_by string, posted_timestamp timestamp_ntz""",
    "kyc_customers": """
        customer_id string, account_number string, first_name string, last_name string, email string,
        phone string, national_id string, tax_id string, date_of_birth date, address string, city string,
        home_state string, pin_code string, country string, occupation string, annual_income bigint,
        marital_status string, education string, credit_score int, account_balance double,
        credit_default string, housing_loan string, personal_loan string, kyc_status string,
        account_type string, account_opened_date date, last_transaction_date date""",
    "bank_transactions": STATEMENT_FIELDS,
    "reviewed_transactions": f"{STATEMENT_FIELDS}, is_fraud int",
    "loan_applications": """
        loan_id string, gender string, married string, dependents string, education string,
        self_employed string, applicant_income int, coapplicant_income int, loan_amount double,
        loan_amount_term int, credit_history int, property_area string, loan_status string""",
    "audit_findings": """
        line_no bigint, sector_score double, location_id bigint, para_a double, score_a double, risk_a double,
        para_b double, score_b double, risk_b double, total double, numbers int, risk_c double,
        money_value double, score_mv double, risk_d double, district_loss int, prob_district double,
        risk_e double, loss_history int, prob_history double, risk_f double, score double, inherent_risk double,
        control_risk double, detection_risk double, audit_risk double, risk int""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a feed from ``data_dir``, stored as either a single Parquet file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
