"""Column expressions shared by the operators: text, money and time."""

from tillpoint.functions.money import null_to_sentinel, pct, revenue, round_money, round_ratio, sentinel_to_null
from tillpoint.functions.text import strip_text, strip_title, title_case
from tillpoint.functions.time import (
    DEFAULT_AS_OF,
    date_lit,
    days_inactive,
    event_time,
    from_event_time,
    month_index,
    month_text,
    parse_date,
    parse_timestamp,
    timestamp_text,
    ts_ntz,
    whole_days,
)

__all__ = [
    "DEFAULT_AS_OF", "date_lit", "days_inactive", "event_time", "from_event_time", "month_index",
    "month_text", "null_to_sentinel", "parse_date", "parse_timestamp", "pct", "revenue", "round_money",
    "round_ratio", "sentinel_to_null", "strip_text", "strip_title", "timestamp_text", "title_case",
    "ts_ntz", "whole_days",
]
