"""Reference DuckDB SQL for the expected results of the banking queries. It shares no code with the Spark jobs."""

from tallyhouse import sql_text as sql

ENTRIES = "(SELECT DISTINCT * FROM ledger_entries)"
APPLICATIONS = "(SELECT DISTINCT * FROM loan_applications)"

IS_HIGH_VALUE = (
    f"({sql.finite('debit_amount')} > 100000 OR {sql.finite('credit_amount')} > 100000)"
)
IS_CREDIT_RISK = "(credit_score < 650 OR credit_default = 'yes')"
DEBIT_CREDIT_TOTALS = f"{sql.finite_sum('debit_amount')} AS total_debits, {sql.finite_sum('credit_amount')} AS total_credits"
DEBIT_PAISE = f"coalesce({sql.to_paise('debit_amount')}, 0)"
CREDIT_PAISE = f"coalesce({sql.to_paise('credit_amount')}, 0)"

ACTIVE_ACCOUNT_ENTRIES = f"""
    SELECT entry.*, account.* EXCLUDE (account_id) RENAME (branch_code AS account_branch_code)
    FROM {ENTRIES} entry JOIN accounts account ON entry.account_id = account.account_id
    WHERE account_status = 'ACTIVE'"""

LEDGER_ACCOUNT_TOTALS = f"""
    SELECT account_id, count(*) AS entry_count, {DEBIT_CREDIT_TOTALS},
           last(balance ORDER BY entry_id) FILTER (isfinite(balance)) AS last_balance
    FROM {ENTRIES} WHERE account_id IS NOT NULL GROUP BY account_id"""

BALANCE_MISMATCHES = f"""
    SELECT entry_id, account_id, {sql.to_paise("balance")} AS stored_paise,
           ({sql.to_paise("current_balance")}
            + sum({CREDIT_PAISE} - {DEBIT_PAISE}) OVER (PARTITION BY account_id ORDER BY entry_id)
           )::BIGINT AS expected_paise,
           stored_paise - expected_paise AS difference_paise
    FROM {ENTRIES} JOIN accounts USING (account_id)
    QUALIFY difference_paise <> 0"""

UNBALANCED_POSTINGS = f"""
    SELECT reference_number, count(*) AS entry_count, sum({DEBIT_PAISE})::BIGINT AS debit_paise,
           sum({CREDIT_PAISE})::BIGINT AS credit_paise, debit_paise - credit_paise AS difference_paise
    FROM {ENTRIES} GROUP BY reference_number HAVING difference_paise <> 0"""

HIGH_VALUE_ENTRIES = f"SELECT * FROM {ENTRIES} WHERE {IS_HIGH_VALUE}"

EXPORT_CONTROL_TOTALS = f"""
    SELECT *
    FROM (SELECT count(*) AS total_accounts, count(*) FILTER (account_status = 'ACTIVE') AS active_accounts,
                 {sql.finite_sum("current_balance")} AS total_balance,
                 avg({sql.finite("current_balance")}) AS avg_balance
          FROM accounts)
    POSITIONAL JOIN (SELECT count(*) AS total_entries, {DEBIT_CREDIT_TOTALS} FROM {ENTRIES})"""

STATEMENT_ACCOUNT_TOTALS = f"""
    SELECT account_no, count(*) AS line_count, {sql.finite_sum("deposit_amt")} AS total_deposits,
           {sql.finite_sum("withdrawal_amt")} AS total_withdrawals,
           last(balance_amt ORDER BY line_no) FILTER (isfinite(balance_amt)) AS last_balance,
           (SELECT {sql.finite_sum("deposit_amt")} FROM bank_transactions) AS all_deposits
    FROM bank_transactions WHERE account_no IS NOT NULL GROUP BY account_no"""

LINE_AMOUNT = f"greatest({sql.finite('withdrawal_amt')}, {sql.finite('deposit_amt')})"

LARGE_TRANSACTIONS = f"""
    SELECT line_no, account_no, txn_date, transaction_details, withdrawal_amt, deposit_amt,
           ({sql.finite("withdrawal_amt")} > 100000) IS TRUE AS large_withdrawal,
           ({LINE_AMOUNT} > 1000000) IS TRUE AS aml_reportable
    FROM bank_transactions WHERE large_withdrawal OR aml_reportable"""

TRANSACTION_VELOCITY = f"""
    SELECT line_no, account_no, txn_date, count(*) OVER seven_days AS count_7d,
           coalesce(sum({sql.finite("withdrawal_amt")}) OVER seven_days, 0) AS withdrawn_7d,
           coalesce(sum({sql.finite("deposit_amt")}) OVER seven_days, 0) AS deposited_7d
    FROM bank_transactions WHERE account_no IS NOT NULL AND txn_date IS NOT NULL
    WINDOW seven_days AS (
        PARTITION BY account_no ORDER BY txn_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

BALANCE_JUMPS = f"""
    SELECT line_no, account_no, txn_date,
           lag({sql.to_paise("balance_amt")}) OVER (PARTITION BY account_no ORDER BY line_no) AS previous_paise,
           {sql.to_paise("balance_amt")} AS balance_paise, balance_paise - previous_paise AS change_paise
    FROM bank_transactions WHERE account_no IS NOT NULL AND isfinite(balance_amt)
    QUALIFY abs(change_paise) > 10000000"""

SCREENED_CUSTOMERS = f"""
    SELECT customer_id, first_name, annual_income, credit_score, (kyc_status = 'VERIFIED') IS TRUE AS is_verified,
           (annual_income > 1000000) IS TRUE AS is_high_value, {IS_CREDIT_RISK} IS TRUE AS is_risky
    FROM kyc_customers WHERE is_verified OR is_high_value OR is_risky"""

RISKY_CUSTOMER_ACTIVITY = f"""
    WITH held AS (
        SELECT customer_id, account_id, overdraft_limit
        FROM kyc_customers LEFT JOIN (FROM accounts WHERE account_status = 'ACTIVE') USING (customer_id)
        WHERE {IS_CREDIT_RISK})
    SELECT *
    FROM (SELECT customer_id, count(account_id) AS active_accounts,
                 {sql.finite_sum("overdraft_limit")} AS total_overdraft_limit
          FROM held GROUP BY customer_id)
    JOIN (SELECT customer_id, count(entry_id) AS entry_count, {DEBIT_CREDIT_TOTALS},
                 count(*) FILTER ({IS_HIGH_VALUE}) AS high_value_entries
          FROM held LEFT JOIN {ENTRIES} USING (account_id) GROUP BY customer_id) USING (customer_id)"""

PII_COLUMN_NAMES = "account_number first_name last_name email phone national_id tax_id date_of_birth address pin_code"

MASKED_CUSTOMERS = f"""
    SELECT {sql.star_replace(PII_COLUMN_NAMES.split(), lambda name: sql.half_mask(f"{name}::VARCHAR"))} FROM kyc_customers"""

EXPORTED_CUSTOMERS = """
    SELECT unnest(['csv', 'json', 'parquet']) AS file_format, *
    FROM (SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END FROM kyc_customers)"""

APPROVAL_BY_CREDIT_HISTORY = f"""
    SELECT credit_history, loan_status, count(*) AS application_count,
           count(*) / sum(count(*)) OVER (PARTITION BY credit_history) AS share,
           (SELECT count(*) FILTER (loan_status = 'Y') / count(*) * 100 FROM {APPLICATIONS}) AS approval_rate_pct
    FROM {APPLICATIONS} WHERE credit_history IS NOT NULL AND loan_status IS NOT NULL
    GROUP BY credit_history, loan_status"""

HIGH_INCOME_APPLICATIONS = f"""
    SELECT *, applicant_income::BIGINT + coapplicant_income AS total_income FROM {APPLICATIONS}
    WHERE total_income > 10000"""

AUDIT_COLUMN_STATISTICS = f"""
    WITH cells AS (
        SELECT column_name, {sql.finite("cell")} AS x
        FROM (SELECT COLUMNS(*)::DOUBLE FROM audit_findings) UNPIVOT (cell FOR column_name IN (COLUMNS(*))))
    SELECT column_name, count(x) AS value_count, line_count - count(x) AS missing_count,
           {sql.round_half_up("100 * missing_count / nullif(line_count, 0)", 2)} AS missing_pct, avg(x) AS mean,
           stddev_samp(x) AS stddev, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT column_name, (SELECT count(*) FROM audit_findings) AS line_count FROM (DESCRIBE audit_findings))
    LEFT JOIN cells USING (column_name)
    WHERE column_name <> 'line_no' GROUP BY column_name, line_count"""

RISK_SUMMARY = f"""
    SELECT risk, count(*) AS audit_count, avg({sql.finite("audit_risk")}) AS avg_audit_risk,
           avg({sql.finite("inherent_risk")}) AS avg_inherent_risk,
           avg({sql.finite("control_risk")}) AS avg_control_risk
    FROM audit_findings WHERE risk IS NOT NULL GROUP BY risk"""

HIGH_RISK_LOCATIONS = """
    SELECT location_id, count(risk) AS audit_count, avg(risk) AS mean_risk
    FROM audit_findings WHERE location_id IS NOT NULL GROUP BY location_id HAVING mean_risk > 0.5"""

RISK_IDENTITY_BREAKS = f"""
    SELECT line_no, location_id,
           CASE WHEN stored_risk IS NULL OR computed_risk IS NULL THEN 'incomplete'
                WHEN abs(stored_risk - computed_risk) > 0.001 THEN 'mismatch' END AS finding,
           stored_risk, computed_risk
    FROM (SELECT *, {sql.finite("audit_risk")} AS stored_risk,
                 {sql.render_each(("inherent_risk", "control_risk", "detection_risk"), sql.finite, " * ")} AS computed_risk
          FROM audit_findings)
    WHERE finding IS NOT NULL"""

MONTHLY_CASH_FLOW = f"""
    WITH lines AS (
        SELECT line_no, account_no, date_trunc('month', txn_date)::DATE AS month, {sql.to_paise("deposit_amt")} AS paid_in,
               {sql.to_paise("withdrawal_amt")} AS paid_out, {sql.to_paise("balance_amt")} AS balance
        FROM bank_transactions WHERE account_no IS NOT NULL AND txn_date IS NOT NULL),
    months AS (
        SELECT account_no, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
        FROM lines GROUP BY account_no),
    totals AS (
        SELECT months.account_no, month_start, count(line_no) AS line_count,
               coalesce(sum(paid_in), 0)::BIGINT AS inflow_paise, coalesce(sum(paid_out), 0)::BIGINT AS outflow_paise,
               inflow_paise - outflow_paise AS net_paise,
               max(max(line_no) FILTER (balance IS NOT NULL))
                   OVER (PARTITION BY months.account_no ORDER BY month_start) AS closing_line
        FROM months LEFT JOIN lines ON lines.account_no = months.account_no AND month = month_start
        GROUP BY months.account_no, month_start)
    SELECT totals.* EXCLUDE (closing_line), balance AS closing_paise
    FROM totals LEFT JOIN lines ON line_no = closing_line"""
