"""Data sharing policies agreed with each external recipient."""

from tallyhouse.plans.warehouse.sharing import SharePolicy

MODELLING_TEAM_POLICY = SharePolicy(
    columns=(
        "symbol",
        "trading_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "intraday_range",
        "volume_category",
        "is_positive_daily_return",
        "is_positive_price_change",
        "is_positive_price_change_pct",
    ),
    row_filter="year >= 2023",
)

TRADING_PARTNER_POLICY = SharePolicy(
    columns=(
        "order_id",
        "symbol",
        "quantity",
        "execution_price",
        "exchange_code",
        "order_time",
    ),
    row_filter="exchange_code IN ('NSE', 'BSE') AND order_status = 'FILLED'",
)

AUDITOR_POLICY = SharePolicy(
    columns=("line_no", "txn_date", "value_date", "withdrawal_amt", "deposit_amt"),
    row_filter="txn_date >= DATE '2024-01-01' AND (withdrawal_amt IS NOT NULL OR deposit_amt IS NOT NULL)",
)

NO_PII_POLICY = SharePolicy(
    hidden=(
        "account_number",
        "first_name",
        "last_name",
        "email",
        "phone",
        "national_id",
        "tax_id",
        "date_of_birth",
        "address",
        "annual_income",
        "ssn",
        "credit_card",
    )
)
