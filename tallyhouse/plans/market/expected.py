"""DuckDB SQL for the expected results of the market queries. Shares no code with the Spark jobs."""

from tallyhouse import sql_text as sql

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
NUMERIC_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = ("symbol", "trading_date", *NUMERIC_COLUMNS)
SIGNED_COLUMNS = ("daily_return", "price_change", "price_change_pct")
SIGN_SPLIT_COLUMNS = tuple(
    f"{side}_value_{name}" for name in SIGNED_COLUMNS for side in ("positive", "neg")
)
SIGN_FLAG_COLUMNS = tuple(f"is_positive_{name}" for name in SIGNED_COLUMNS)

PARSED_TRADING_DATE = sql.parse_date("trading_date")
VOLUME_CLASS = "CASE WHEN volume < 1000000 THEN 'LOW' WHEN volume < 10000000 THEN 'MEDIUM' ELSE 'HIGH' END"

PRICED_QUOTES = """
    SELECT response_id, fetched_at, bar_interval, (place - 1)::INT AS position, symbol,
           make_timestamp(seconds * 1000000) AS moment, quote.open[place] AS open_price,
           quote.high[place] AS high_price, quote.low[place] AS low_price, quote.close[place] AS close_price,
           quote.volume[place] AS volume
    FROM (SELECT *, chart.result[1].indicators.quote[1] AS quote, unnest(chart.result[1].timestamp) AS seconds,
                 generate_subscripts(chart.result[1].timestamp, 1) AS place
          FROM chart_responses)
    WHERE seconds IS NOT NULL AND close_price IS NOT NULL"""

DAILY_BARS = f"""
    SELECT response_id, position, symbol, moment::DATE AS trading_date, {", ".join(NUMERIC_COLUMNS)}
    FROM ({PRICED_QUOTES}) WHERE bar_interval = '1d'"""

MINUTE_TICKS = f"""
    SELECT response_id, (row_number() OVER (PARTITION BY response_id ORDER BY position))::INT AS tick_no, symbol,
           moment::VARCHAR AS tick_time, close_price AS price, coalesce(volume, 0) AS volume
    FROM ({PRICED_QUOTES}) WHERE bar_interval = '1m'"""

RAW_BARS = f"""SELECT {sql.star_replace(BAR_COLUMNS, lambda name: f"nullif({name}, '')")} FROM market_bars"""

DISTINCT_BARS = f"SELECT min(line_no) AS line_no, {', '.join(BAR_COLUMNS)} FROM ({RAW_BARS}) GROUP BY ALL"

PRICE_FILE_PROFILE = f"""
    WITH cells AS (
        SELECT line_no, column_name, {sql.parse_numeric("cell")} AS number,
               CASE WHEN cell IS NULL THEN 'null' WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *') THEN 'integer'
                    WHEN number IS NOT NULL THEN 'double' ELSE 'string' END AS kind
        FROM ({RAW_BARS}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(BAR_COLUMNS)}))),
    winners AS (
        SELECT column_name, kind AS inferred_type FROM cells GROUP BY column_name, kind
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, min(line_no)) = 1)
    SELECT column_name, inferred_type, count(*) FILTER (kind = 'null') AS null_count, min(number) AS min_value,
           max(number) AS max_value, avg(number) AS mean, stddev_pop(number) AS stddev,
           {sql.is_pii_column_name("column_name")} AS is_pii, count(*) AS row_count,
           count(*) - (SELECT count(*) FROM ({DISTINCT_BARS})) AS duplicate_count
    FROM cells JOIN winners USING (column_name) GROUP BY column_name, inferred_type"""


def typed_bars_sql(bars_sql: str) -> str:
    """Build SQL that parses prices and volume, defaulting invalid values to 0, and adds the parsed date as ``dated``."""
    return f"""
        SELECT line_no, symbol, trading_date, {PARSED_TRADING_DATE} AS dated,
               {sql.render_each(PRICE_COLUMNS, lambda name: f"coalesce({sql.parse_numeric(name)}, 0) AS {name}")},
               coalesce({sql.parse_bigint("volume")}, 0) AS volume
        FROM ({bars_sql})"""


TRANSFORMED_BARS = f"""
    SELECT line_no, {", ".join(BAR_COLUMNS)},
           CASE WHEN symbol IS NOT NULL AND dated IS NOT NULL AND earlier > 0
                THEN {sql.round_half_up("(close_price - earlier) / earlier * 100", 4)} ELSE 0 END AS daily_return,
           {sql.round_half_up("high_price - low_price", 2)} AS intraday_range,
           {sql.round_half_up("close_price - open_price", 2)} AS price_change,
           CASE WHEN open_price > 0 THEN {sql.round_half_up("(close_price - open_price) / open_price * 100", 4)}
                ELSE 0 END AS price_change_pct,
           {VOLUME_CLASS} AS volume_category, year(dated)::INT AS year, month(dated)::INT AS month,
           day(dated)::INT AS day, dayname(dated) AS day_of_week
    FROM (SELECT *, lag(close_price) OVER (PARTITION BY symbol, dated IS NULL ORDER BY dated, line_no) AS earlier
          FROM ({typed_bars_sql(DISTINCT_BARS)}))"""


def issue_counts_sql(
    bars_sql: str, derived_cols: tuple[str, ...], zero_is_missing: bool
) -> str:
    """Build SQL for the seven quality checks. ``derived_cols`` lists the return and price change columns."""
    numeric_cols = (
        *NUMERIC_COLUMNS,
        "intraday_range",
        "year",
        "month",
        "day",
        *derived_cols,
    )
    string_cols = ("symbol", "trading_date", "volume_category", "day_of_week")
    missing_conditions = [f"{name} IS NULL" for name in numeric_cols + string_cols] + [
        f"{name} = 0" for name in numeric_cols if zero_is_missing
    ]
    price_cols_sql = ", ".join(name for name in numeric_cols if "price" in name)

    def outlier_count_sql(name: str) -> str:
        threshold = f"(SELECT 3 * stddev_pop({name}) FROM bars HAVING min({name}) < max({name}))"
        return f"count(*) FILTER (abs({name} - (SELECT avg({name}) FROM bars)) > {threshold})"

    check_queries = {
        "Completeness": f"SELECT {sql.render_each(missing_conditions, lambda condition: f'count(*) FILTER ({condition})', ' + ')} FROM bars",
        "Data Types": "SELECT 0",
        "Business Rules": f"""
            SELECT count(*) FROM bars
            WHERE high_price < low_price OR close_price NOT BETWEEN low_price AND high_price
               OR least(volume, {price_cols_sql}) < 0""",
        "Duplicates": "SELECT sum(copies - 1) FROM (SELECT count(*) AS copies FROM bars GROUP BY symbol, trading_date)",
        "Consistency": "SELECT count(*) FROM bars WHERE year IS NULL",
        "Statistical Outliers": f"SELECT {sql.render_each(numeric_cols, outlier_count_sql, ' + ')} FROM bars",
        "Data Distribution": """
            SELECT count(*) FROM (SELECT count(*) AS held FROM bars GROUP BY GROUPING SETS (symbol, volume_category))
            WHERE 5 * held > (SELECT 4 * count(*) FROM bars)""",
    }
    return f"""
        WITH bars AS MATERIALIZED ({bars_sql})
        SELECT *, if(issue_count = 0, 'PASS', 'FAIL') AS status, (SELECT count(*) FROM bars) AS total_records,
               round(100 * avg((issue_count = 0)::INT) OVER (), 1) AS quality_score
        FROM ({sql.union_issue_counts(check_queries)})"""


BAR_QUALITY = issue_counts_sql(TRANSFORMED_BARS, SIGNED_COLUMNS, zero_is_missing=True)


def _sign_columns_sql(name: str) -> str:
    return f"""({name} >= 0)::INT AS is_positive_{name}, greatest({name}, 0) AS positive_value_{name},
               greatest(0 - {name}, 0) AS neg_value_{name}"""


def _conditional_cap_sql(name: str) -> str:
    return f"if((SELECT needed FROM capping), {sql.three_sigma_cap(name, 'split')}, {name}::DOUBLE)"


REPAIR_STEPS = f"""
    WITH split AS MATERIALIZED (
        SELECT * EXCLUDE ({", ".join(SIGNED_COLUMNS)})
                 REPLACE (greatest(high_price, low_price) AS high_price, least(high_price, low_price) AS low_price,
                          list_sort([low_price, close_price, high_price])[2] AS close_price),
               {sql.render_each(SIGNED_COLUMNS, _sign_columns_sql)}
        FROM ({TRANSFORMED_BARS})),
    capping AS MATERIALIZED (
        SELECT status = 'FAIL' AS needed FROM ({BAR_QUALITY}) WHERE check_name = 'Statistical Outliers')"""

FINAL_BARS = f"""
    {REPAIR_STEPS}
    SELECT * REPLACE (make_date(year, month, day) AS trading_date)
    FROM (SELECT {sql.star_replace((*NUMERIC_COLUMNS, "intraday_range", *SIGN_SPLIT_COLUMNS), _conditional_cap_sql)} FROM split)
    WHERE year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, year, month, day ORDER BY line_no) = 1"""


def _fix_log_sql(
    fix: str,
    name: str,
    condition: str,
    table: str = "bars",
    stats_sql: str = "NULL, NULL",
) -> str:
    return f"SELECT '{fix}', '{name}', count(*) FILTER ({condition}), {stats_sql} FROM {table}"


def _cap_log_sql(name: str) -> str:
    return _fix_log_sql(
        "cap",
        name,
        f"{name} <> {_conditional_cap_sql(name)}",
        "split",
        f"avg({name}), stddev_samp({name})",
    )


REPAIR_LOG = f"""
    {REPAIR_STEPS}, bars AS MATERIALIZED ({TRANSFORMED_BARS})
    SELECT 'drop_duplicate' AS fix, 'trading_date' AS column_name,
           count(*) - count(DISTINCT (symbol, year, month, day)) AS row_count, NULL AS mean, NULL AS stddev
    FROM bars WHERE year IS NOT NULL
    UNION ALL {_fix_log_sql("drop_invalid", "trading_date", "year IS NULL")}
    UNION ALL {_fix_log_sql("swap", "high_price", "high_price < low_price")}
    UNION ALL {_fix_log_sql("clamp", "close_price", "close_price <> list_sort([low_price, close_price, high_price])[2]")}
    UNION ALL {sql.union_all(SIGNED_COLUMNS, lambda name: _fix_log_sql("split_positive", name, f"{name} >= 0"))}
    UNION ALL {sql.union_all(SIGNED_COLUMNS, lambda name: _fix_log_sql("split_negative", name, f"{name} < 0"))}
    UNION ALL {sql.union_all((*NUMERIC_COLUMNS, "intraday_range", *SIGN_SPLIT_COLUMNS), _cap_log_sql)}"""

PRICE_HISTORY = f"""
    SELECT * EXCLUDE (line_no)
    FROM (SELECT line_no, symbol, {PARSED_TRADING_DATE} AS trading_date,
                 {sql.render_each(PRICE_COLUMNS, lambda name: f"{sql.parse_numeric(name)} AS {name}")},
                 {sql.parse_bigint("volume")} AS volume
          FROM market_bars)
    WHERE symbol <> '' AND trading_date IS NOT NULL AND close_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trading_date ORDER BY line_no) = 1"""

REFRESHED_HISTORY = f"""
    WITH updates AS (
        SELECT symbol, moment::DATE AS trading_date, {", ".join(NUMERIC_COLUMNS)} FROM ({PRICED_QUOTES})
        WHERE bar_interval = '1d'
        QUALIFY row_number() OVER (
            PARTITION BY symbol, trading_date ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1),
    history AS ({PRICE_HISTORY})
    SELECT *, 'kept' AS origin FROM history ANTI JOIN updates USING (symbol, trading_date)
    UNION ALL SELECT *, 'updated' FROM updates SEMI JOIN history USING (symbol, trading_date)
    UNION ALL SELECT *, 'inserted' FROM updates ANTI JOIN history USING (symbol, trading_date)"""

CLOSE_RETURNS = f"""
    SELECT symbol, trading_date, close_price,
           lag(close_price) OVER (PARTITION BY symbol ORDER BY trading_date) AS previous_close,
           close_price / nullif(previous_close, 0) - 1 AS daily_return
    FROM ({PRICE_HISTORY})"""

POSITIVE_CLOSES = f"""
    SELECT symbol, trading_date, close_price, close_price / lag(close_price) OVER by_date AS growth,
           max(close_price) OVER by_date AS peak, row_number() OVER by_date AS bar_no
    FROM ({PRICE_HISTORY}) WHERE close_price > 0 WINDOW by_date AS (PARTITION BY symbol ORDER BY trading_date)"""

SYMBOL_RISKS = f"""
    SELECT symbol, count(*) AS bar_count, avg(growth - 1) AS mean_return,
           stddev_samp(growth - 1) * sqrt(252) AS volatility, -quantile_cont(growth - 1, 0.05) AS value_at_risk,
           max(1 - close_price / peak) AS max_drawdown
    FROM ({POSITIVE_CLOSES}) GROUP BY symbol"""

TREND_BACKTEST = f"""
    WITH signals AS (
        SELECT *, if(bar_no >= 20, avg(close_price) OVER (by_date ROWS 19 PRECEDING), NULL) AS short_average,
               if(bar_no >= 50, avg(close_price) OVER (by_date ROWS 49 PRECEDING), NULL) AS long_average,
               (short_average > long_average * (1 + 1e-9)) IS TRUE AS signal
        FROM ({POSITIVE_CLOSES}) WINDOW by_date AS (PARTITION BY symbol ORDER BY trading_date))
    SELECT symbol, trading_date, close_price, short_average, long_average, signal,
           exp(sum(if(is_held, ln(growth), 0)) OVER so_far) AS strategy_value,
           close_price / first(close_price) OVER so_far AS hold_value
    FROM (SELECT *, lag(signal) OVER (PARTITION BY symbol ORDER BY trading_date) AS is_held FROM signals)
    WINDOW so_far AS (PARTITION BY symbol ORDER BY trading_date)"""

SYMBOL_HISTORY = f"""
    SELECT line_no, symbol, {PARSED_TRADING_DATE} AS trading_date, {sql.render_each(PRICE_COLUMNS, lambda name: f"{sql.parse_numeric(name)} AS {name}")},
           {sql.parse_bigint("volume")} AS volume
    FROM market_bars WHERE symbol = 'PUGIBA.XN' AND year({PARSED_TRADING_DATE}) BETWEEN 2023 AND 2025"""

MONTHLY_INVENTORY = f"""
    SELECT year(dated)::INT AS year, month(dated)::INT AS month, count(*) AS bar_count,
           count(DISTINCT nullif(symbol, '')) AS symbol_count, min(dated) AS start_date, max(dated) AS end_date
    FROM (SELECT symbol, {PARSED_TRADING_DATE} AS dated FROM market_bars) GROUP BY ALL"""

WATCHLIST_COVERAGE = f"""
    SELECT symbol, company, count(line_no) AS bar_count, count(DISTINCT {PARSED_TRADING_DATE}) AS day_count,
           min({PARSED_TRADING_DATE}) AS start_date, max({PARSED_TRADING_DATE}) AS end_date
    FROM watchlist LEFT JOIN market_bars USING (symbol) GROUP BY symbol, company"""

RULE_VIOLATIONS = f"""
    WITH verdicts AS (
        SELECT line_no, symbol, trading_date, {sql.render_each(NUMERIC_COLUMNS, lambda name: f"{sql.parse_numeric(name)} AS n_{name}")},
               {sql.render_each(BAR_COLUMNS, lambda name: f"coalesce({name}, '') = ''", " OR ")} AS missing_value,
               {sql.render_each(NUMERIC_COLUMNS, lambda name: f"({name} <> '' AND n_{name} IS NULL)", " OR ")} AS not_numeric,
               trading_date <> '' AND {PARSED_TRADING_DATE} IS NULL AS invalid_date,
               n_high_price < n_low_price AS high_below_low,
               n_high_price + n_low_price IS NOT NULL
                   AND (n_close_price < n_low_price OR n_close_price > n_high_price) AS close_outside_range,
               {sql.render_each(PRICE_COLUMNS, lambda name: f"n_{name} < 0", " OR ")} AS negative_price,
               n_volume < 0 AS negative_volume
        FROM market_bars)
    SELECT line_no, rule, symbol, trading_date
    FROM verdicts UNPIVOT (is_broken FOR rule IN (
        missing_value, not_numeric, invalid_date, high_below_low, close_outside_range, negative_price, negative_volume))
    WHERE is_broken"""

YEAR_FIRST_DATE_PATTERN = "([0-9]{4}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2})( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"

BARS_WITH_STANDARD_DATES = f"""
    SELECT line_no, symbol, standard AS trading_date, {", ".join(NUMERIC_COLUMNS)}, standard <> original AS was_changed
    FROM (SELECT * RENAME (trading_date AS original),
                 replace(regexp_extract(trim(trading_date, ' '), '^{YEAR_FIRST_DATE_PATTERN}$', 1), '/', '-') AS dashed,
                 {sql.parse_date("dashed")}::VARCHAR AS standard
          FROM market_bars)
    WHERE standard IS NOT NULL"""
