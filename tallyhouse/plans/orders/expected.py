"""DuckDB reference SQL for the expected results of the order queries. Shares no code with the Spark jobs."""

from tallyhouse import sql_text as sql

NUMERIC_COLUMNS = (
    "quantity",
    "order_price",
    "execution_price",
    "executed_quantity",
    "volume",
)
CATEGORICAL_COLUMNS = ("symbol", "order_type", "side", "order_status", "exchange_code")
STRING_COLUMNS = (
    *CATEGORICAL_COLUMNS,
    "order_id",
    "order_timestamp",
    "order_time",
    "execution_time",
    "trader_id",
)

RAW_ORDERS = "SELECT * FROM trade_orders"
DISTINCT_ORDERS = (
    "SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM trade_orders GROUP BY ALL"
)
DUPLICATE_COUNT = (
    f"SELECT (SELECT count(*) FROM trade_orders) - count(*) FROM ({DISTINCT_ORDERS})"
)

FINITE_VALUES = f"""
    SELECT * FROM (SELECT {sql.render_each(NUMERIC_COLUMNS, lambda name: f"{sql.finite(name)} AS {name}")} FROM trade_orders)
    UNPIVOT (x FOR column_name IN ({", ".join(NUMERIC_COLUMNS)}))"""


def _raw_statistic_sql(aggregate: str, name: str) -> str:
    """Build a scalar subquery that aggregates a raw order column's finite values, aliased as ``x``."""
    return (
        f"(SELECT {aggregate} FROM (SELECT {sql.finite(name)} AS x FROM trade_orders))"
    )


def _is_pii_sql(name: str) -> str:
    by_name = sql.is_pii_column_name(f"'{name}'", "patient", "person")
    by_content = (
        f"EXISTS (SELECT 1 FROM trade_orders WHERE {sql.is_free_text(name)})"
        if name in STRING_COLUMNS
        else "false"
    )
    return f"({by_name} OR {by_content})"


def _column_profile_sql(name: str) -> str:
    value_type = (
        "string"
        if name in STRING_COLUMNS
        else "double" if name.endswith("price") else "integer"
    )
    x = sql.finite(name) if name in NUMERIC_COLUMNS else "NULL::DOUBLE"
    value_or_null = x if name in NUMERIC_COLUMNS else f"nullif({name}, '')"
    return f"""
        SELECT '{name}' AS column_name, if(2 * count({name}) < count(*), 'null', '{value_type}') AS data_type,
               count(*) - count({value_or_null}) AS null_count, min({x}) AS min_value, max({x}) AS max_value,
               avg({x}) AS mean, stddev_pop({x}) AS stddev, quantile_cont({x}, 0.25) AS q1,
               quantile_cont({x}, 0.5) AS median, quantile_cont({x}, 0.75) AS q3, {_is_pii_sql(name)} AS is_pii,
               count(*) AS row_count
        FROM trade_orders HAVING count(*) > 0"""


ORDER_PROFILE = f"SELECT *, ({DUPLICATE_COUNT}) AS duplicate_count FROM ({sql.union_all(NUMERIC_COLUMNS + STRING_COLUMNS, _column_profile_sql)})"

STEP_PLAN_WITHOUT_REASONS = f"""
    WITH profile AS MATERIALIZED ({ORDER_PROFILE}),
    outliers AS (
        SELECT column_name, count(*) FILTER (abs(x - mean) > 3 * stddev) AS outside
        FROM ({FINITE_VALUES}) JOIN profile USING (column_name)
        GROUP BY column_name HAVING outside > 0 AND count(*) > 10
        ORDER BY list_position({list(NUMERIC_COLUMNS)}, column_name) LIMIT 1),
    steps (place, process, finding) AS (VALUES
        (1, 'DATA_PROFILING', (SELECT count(*) FROM trade_orders)),
        (2, 'DEDUPLICATION', ({DUPLICATE_COUNT})),
        (3, 'ETL_CLEAN', (SELECT count(*) FROM profile WHERE null_count > 0)),
        (4, 'ETL_TRANSFORM', coalesce((SELECT outside FROM outliers), 0)),
        (5, 'PII_MASKING', (SELECT count(*) FROM profile WHERE is_pii)),
        (6, 'QUALITY_CHECK', NULL),
        (7, 'FINAL_PROCESSING', NULL))
    SELECT process, (row_number() OVER (ORDER BY place))::INT AS priority,
           process <> 'DEDUPLICATION' OR finding > 0 AS required, finding
    FROM steps WHERE (process <> 'ETL_CLEAN' OR finding > 0) AND EXISTS (FROM trade_orders)"""


def masked_orders_sql(orders_sql: str) -> str:
    masked_cols = sql.star_replace(
        STRING_COLUMNS,
        lambda name: f"if({_is_pii_sql(name)}, {sql.half_mask(name)}, {name})",
    )
    return f"SELECT {masked_cols} FROM ({orders_sql})"


def _clean_column_sql(name: str) -> str:
    if name in STRING_COLUMNS:
        return sql.normalize_label(name)
    q1 = "quantile_cont(x, 0.25)"
    q3 = "quantile_cont(x, 0.75)"
    imputed = f"coalesce({sql.finite(name)}, {_raw_statistic_sql('quantile_cont(x, 0.5)', name)}, 0)"
    iqr_bounds = (f"{q1} - 1.5 * ({q3} - {q1})", f"{q3} + 1.5 * ({q3} - {q1})")
    return sql.clamp(
        imputed, *(_raw_statistic_sql(bound, name) for bound in iqr_bounds)
    )


def cleaned_orders_sql(orders_sql: str) -> str:
    return f"SELECT {sql.star_replace(NUMERIC_COLUMNS + STRING_COLUMNS, _clean_column_sql)} FROM ({orders_sql})"


def _scaled_columns_sql(name: str) -> str:
    x = sql.finite(name)
    mean = f"{name}_raw.mean"
    minimum = f"{name}_raw.low"
    return f"""
        {sql.round_half_up(f"({x} - {mean}) / nullif({name}_raw.deviation, 0)", 4)} AS {name}_zscore,
        {sql.round_half_up(f"({x} - {minimum}) / nullif({name}_raw.high - {minimum}, 0)", 4)} AS {name}_minmax,
        CASE WHEN {x} < 0.5 * {mean} THEN 'LOW' WHEN {x} < 1.5 * {mean} THEN 'MEDIUM'
             WHEN {x} + {mean} IS NOT NULL THEN 'HIGH' END AS {name}_category"""


def enriched_orders_sql(orders_sql: str) -> str:
    stats_struct = "{mean: avg(x), deviation: stddev_pop(x), low: min(x), high: max(x)}"
    return f"""
        SELECT * EXCLUDE ({sql.render_each(NUMERIC_COLUMNS, lambda name: f"{name}_raw")}), {sql.render_each(NUMERIC_COLUMNS, _scaled_columns_sql)},
               row_number() OVER (ORDER BY line_no) AS row_id
        FROM (SELECT *, {sql.render_each(NUMERIC_COLUMNS, lambda name: f"{_raw_statistic_sql(stats_struct, name)} AS {name}_raw")}
              FROM ({orders_sql}))"""


OVER_EXECUTED = "order_status <> 'CANCELLED' AND executed_quantity > quantity"
OFF_MARKET = "order_price > 0 AND execution_price > 1.05 * order_price"


def issue_counts_sql(orders_sql: str) -> str:
    """Build a query that runs the eight quality checks on the result of ``orders_sql``."""

    def is_outlier_sql(name: str) -> str:
        threshold = f"(SELECT 3 * stddev_samp({name}) FROM checked HAVING min({name}) < max({name}))"
        return f"abs({name} - (SELECT avg({name}) FROM checked)) > {threshold}"

    def count_violations_sql(*conditions: str) -> str:
        return f"SELECT {sql.render_each(conditions, lambda condition: f'count(*) FILTER ({condition})', ' + ')} FROM checked"

    count_queries = {
        "Completeness": count_violations_sql(
            *(f"{name} IS NULL" for name in NUMERIC_COLUMNS + STRING_COLUMNS)
        ),
        "Data Types": "SELECT 0",
        "Business Rules": count_violations_sql(
            "quantity < 0", "order_price <= 0", "execution_price < 0"
        ),
        "Duplicates": "SELECT (SELECT count(*) FROM given) - count(*) FROM (SELECT DISTINCT * FROM given)",
        "Consistency": count_violations_sql(
            "order_status NOT IN ('FILLED', 'PARTIAL', 'CANCELLED', 'PENDING')",
            "order_type NOT IN ('LIMIT', 'MARKET', 'STOP')",
        ),
        "Statistical Outliers": count_violations_sql(
            *map(is_outlier_sql, NUMERIC_COLUMNS)
        ),
        "Referential Integrity": count_violations_sql(OVER_EXECUTED, OFF_MARKET),
        "Data Distribution": """
            SELECT count(*) FROM (SELECT count(*) AS held FROM given GROUP BY order_status)
            WHERE 5 * held > (SELECT 4 * count(*) FROM given)""",
    }
    return f"""
        WITH given AS MATERIALIZED (SELECT * EXCLUDE (line_no) FROM ({orders_sql})),
        checked AS MATERIALIZED (SELECT {sql.star_replace(NUMERIC_COLUMNS, sql.finite)} FROM given)
        SELECT *, if(issue_count = 0, 'PASS', 'FAIL') AS status, (SELECT count(*) FROM given) AS total_records,
               100 * avg((issue_count = 0)::INT) OVER () AS quality_score
        FROM ({sql.union_issue_counts(count_queries)})"""


def repaired_orders_sql(orders_sql: str) -> str:
    clamped_price = sql.clamp(
        "execution_price", "0.95 * order_price", "1.05 * order_price"
    )
    return f"""
        WITH faulty AS MATERIALIZED (SELECT {sql.star_replace(NUMERIC_COLUMNS, sql.finite)} FROM ({orders_sql}))
        SELECT * REPLACE (
            if(EXISTS (FROM faulty WHERE {OVER_EXECUTED}) AND executed_quantity > quantity,
               quantity, executed_quantity) AS executed_quantity,
            if(EXISTS (FROM faulty WHERE {OFF_MARKET}) AND order_price > 0,
               {clamped_price}, execution_price) AS execution_price)
        FROM (SELECT {sql.star_replace(NUMERIC_COLUMNS, lambda name: sql.three_sigma_cap(name, "faulty"))} FROM faulty)"""


MASKED_ORDERS = masked_orders_sql(RAW_ORDERS)
CLEANED_ORDERS = cleaned_orders_sql(RAW_ORDERS)
SCALED_ORDERS = f"SELECT * EXCLUDE ({', '.join(NUMERIC_COLUMNS + STRING_COLUMNS)}) FROM ({enriched_orders_sql(RAW_ORDERS)})"
ORDER_QUALITY = issue_counts_sql(RAW_ORDERS)
REPAIRED_ORDERS = repaired_orders_sql(RAW_ORDERS)

HAS_MISSING_VALUES = f"(SELECT bool_or(null_count > 0) FROM ({ORDER_PROFILE}))"

ORDERS_TO_ENRICH = f"""
    SELECT * FROM ({cleaned_orders_sql(masked_orders_sql(DISTINCT_ORDERS))}) WHERE {HAS_MISSING_VALUES}
    UNION ALL SELECT * FROM ({masked_orders_sql(DISTINCT_ORDERS)}) WHERE NOT {HAS_MISSING_VALUES}"""

ORDERS_AFTER_ALL_STAGES = repaired_orders_sql(enriched_orders_sql(ORDERS_TO_ENRICH))

QUALITY_BEFORE_AND_AFTER = f"""
    SELECT check_name, old.issue_count AS issues_before, new.issue_count AS issues_after, old.status AS status_before,
           new.status AS status_after, old.quality_score AS score_before, new.quality_score AS score_after,
           score_after - score_before AS improvement
    FROM ({ORDER_QUALITY}) old JOIN ({issue_counts_sql(REPAIRED_ORDERS)}) new USING (check_name)"""


def histograms_sql(values_sql: str, num_bins: int) -> str:
    """Build a query for an equal-width histogram of ``x`` per ``column_name`` in ``values_sql``."""
    return f"""
        WITH cells AS MATERIALIZED ({values_sql}),
        spans AS (
            SELECT column_name, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo, max(x) + margin AS hi
            FROM cells GROUP BY column_name),
        hits AS (
            SELECT column_name, least(floor({num_bins} * (x - lo) / (hi - lo)), {num_bins - 1}) AS bin, count(*) AS hit_count
            FROM cells JOIN spans USING (column_name) GROUP BY ALL)
        SELECT column_name, bin::INT AS bin, lo + bin * (hi - lo) / {num_bins} AS lower_edge,
               lo + (bin + 1) * (hi - lo) / {num_bins} AS upper_edge, coalesce(hit_count, 0) AS row_count
        FROM (SELECT *, unnest(range({num_bins})) AS bin FROM spans) LEFT JOIN hits USING (column_name, bin)"""


ORDER_HISTOGRAMS = histograms_sql(FINITE_VALUES, 50)


def _correlations_sql(a: str) -> str:
    return sql.union_all(
        NUMERIC_COLUMNS,
        lambda b: f"""
            SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
                   if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
            FROM (SELECT {sql.finite(a)} AS x, {sql.finite(b)} AS y FROM trade_orders) WHERE x + y IS NOT NULL""",
    )


CORRELATION_MATRIX = sql.union_all(NUMERIC_COLUMNS, _correlations_sql)

CATEGORY_SHARES = f"""
    SELECT column_name, value, count(*) AS row_count,
           100 * row_count / (SELECT count(*) FROM trade_orders) AS share_pct,
           5 * row_count > (SELECT 4 * count(*) FROM trade_orders) AS is_skewed
    FROM trade_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(CATEGORICAL_COLUMNS)}))
    GROUP BY column_name, value"""

DUPLICATE_KEYS = """
    SELECT symbol, order_id, count(*) AS row_count, count(DISTINCT version) AS version_count,
           min(line_no) AS kept_line_no, first(order_status ORDER BY line_no) AS kept_status
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (line_no))) AS version FROM trade_orders)
    GROUP BY symbol, order_id HAVING count(*) > 1"""

EXECUTION_QUALITY = f"""
    SELECT exchange_code, order_type, count(*) AS order_count,
           count(*) FILTER (order_status = 'FILLED') AS filled_count,
           count(*) FILTER (order_status = 'CANCELLED') AS cancelled_count,
           filled_count / order_count * 100 AS fill_rate_pct,
           avg(execution_price - order_price)
               FILTER ({sql.finite("execution_price")} > 0 AND {sql.finite("order_price")} > 0) AS avg_slippage,
           avg(epoch({sql.parse_timestamp("execution_time")}) - epoch({sql.parse_timestamp("order_time")})) AS avg_delay_seconds
    FROM ({DISTINCT_ORDERS}) GROUP BY exchange_code, order_type"""

VOLUME_BY_SYMBOL = f"""
    SELECT symbol, count(*) AS order_count, coalesce(sum(volume), 0)::BIGINT AS total_volume
    FROM ({DISTINCT_ORDERS}) WHERE symbol IS NOT NULL GROUP BY symbol"""

ROUND_TRIPS = f"""
    WITH trades AS (
        SELECT *, {sql.parse_timestamp("execution_time")} AS moment, moment::DATE AS day FROM ({DISTINCT_ORDERS})
        WHERE trader_id <> '' AND symbol <> '' AND side IN ('BUY', 'SELL') AND order_status IN ('FILLED', 'PARTIAL')
          AND executed_quantity > 0)
    SELECT trade.line_no, trader_id, symbol, trade.side, opener.line_no AS opener_line_no,
           date_diff('second', opener.moment, trade.moment) AS gap_seconds,
           least(trade.executed_quantity, opener.executed_quantity) AS matched_quantity
    FROM trades trade JOIN trades opener USING (trader_id, symbol, day)
    WHERE opener.side <> trade.side AND (opener.moment, opener.line_no) < (trade.moment, trade.line_no)
    QUALIFY row_number() OVER (PARTITION BY trade.line_no ORDER BY opener.moment DESC, opener.line_no DESC) = 1"""
