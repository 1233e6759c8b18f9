"""DuckDB SQL equivalents of the column expressions, used as building blocks by the ``expected`` modules."""

from collections.abc import Callable, Iterable, Mapping


def render_each(
    names: Iterable[str], template: Callable[[str], str], separator: str = ", "
) -> str:
    return separator.join(map(template, names))


def star_replace(columns: Iterable[str], template: Callable[[str], str]) -> str:
    """Build a ``* REPLACE`` select list that replaces each of ``columns`` with its rendered expression."""
    return f"* REPLACE ({render_each(columns, lambda name: f'{template(name)} AS {name}')})"


def union_all(names: Iterable[str], template: Callable[[str], str]) -> str:
    """Render one query per name and combine them with UNION ALL."""
    return render_each(names, lambda name: f"({template(name)})", " UNION ALL ")


def union_issue_counts(count_queries: Mapping[str, str]) -> str:
    """Build a query returning ``check_name`` and ``issue_count`` from one scalar subquery per check."""
    value_rows = render_each(
        count_queries,
        lambda name: f"('{name}', coalesce(({count_queries[name]}), 0)::BIGINT)",
    )
    return f"SELECT * FROM (VALUES {value_rows}) AS counts (check_name, issue_count)"


def finite(value: str) -> str:
    return f"(CASE WHEN isfinite({value}::DOUBLE) THEN {value}::DOUBLE END)"


def finite_sum(value: str) -> str:
    return f"coalesce(fsum({finite(value)}), 0)"


def parse_numeric(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    number = finite(f"TRY_CAST(trim({text}, ' ') AS DOUBLE)")
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN {number} END)"


def parse_bigint(text: str) -> str:
    return f"TRY_CAST(trunc({parse_numeric(text)}) AS BIGINT)"


def _to_decimal(value: str) -> str:
    """Cast a double to decimal via its string representation, so 1.005 is an exact tie when rounding."""
    return f"TRY_CAST(({value})::VARCHAR AS DECIMAL(38, 20))"


def round_half_up(value: str, scale: int) -> str:
    return f"coalesce(round({_to_decimal(value)}, {scale})::DOUBLE, {value})"


def to_paise(rupees: str) -> str:
    return f"TRY_CAST(round({_to_decimal(finite(rupees))}, 2) * 100 AS BIGINT)"


def clamp(value: str, lower: str, upper: str) -> str:
    return f"(CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END)"


def three_sigma_cap(column: str, relation: str) -> str:
    """Clamp a column of ``relation`` to within three sample standard deviations of its mean."""
    return clamp(
        column,
        *(
            f"(SELECT avg({column}) {sign} 3 * stddev_samp({column}) FROM {relation})"
            for sign in "-+"
        ),
    )


def parse_date(text: str) -> str:
    matches_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND {text} NOT LIKE '0000%'"
    return f"(CASE WHEN {matches_format} THEN TRY_CAST({text} AS DATE) END)"


def parse_timestamp(text: str) -> str:
    timestamp = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"(CASE WHEN length({text}) = 19 AND {timestamp}::VARCHAR = {text} THEN {timestamp} END)"


def normalize_label(text: str) -> str:
    return f"coalesce(nullif(trim({text}, ' '), ''), 'UNKNOWN')"


def half_mask(text: str) -> str:
    return f"substr({text}, 1, length({text}) // 2) || repeat('*', (length({text}) + 1) // 2)"


def is_free_text(text: str) -> str:
    return rf"(length({text}) > 20 AND regexp_matches({text}, '\p{{L}}'))"


def is_pii_column_name(name: str, *extra_keywords: str) -> str:
    pattern = "|".join(
        [
            "id|name|email|phone|address|ssn|account|trader|customer|user",
            *extra_keywords,
        ]
    )
    return f"regexp_matches(lower({name}), '{pattern}')"
