"""Column helpers shared by the warehouse, quality checks, reports and ingestion."""

from shopstar.functions.columns import (
    blank_to_null,
    date_from_key,
    date_key,
    day_name,
    file_drop_date,
    format_money,
    full_name,
    key_year_month,
    money_mean,
    month_name,
    normalize_key,
    parse_bigint,
    parse_int,
    parse_money,
    parse_timestamp,
    plain_money,
    ratio_round,
    round_money,
    strip_ws,
    timestamp_literal,
    week_number,
    year_month,
)

__all__ = [
    "blank_to_null",
    "date_from_key",
    "date_key",
    "day_name",
    "file_drop_date",
    "format_money",
    "full_name",
    "key_year_month",
    "money_mean",
    "month_name",
    "normalize_key",
    "parse_bigint",
    "parse_int",
    "parse_money",
    "parse_timestamp",
    "plain_money",
    "ratio_round",
    "round_money",
    "strip_ws",
    "timestamp_literal",
    "week_number",
    "year_month",
]
