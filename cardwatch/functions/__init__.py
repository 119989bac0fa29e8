"""Column expressions used across the warehouse jobs."""

from cardwatch.functions.columns import (
    attrs_differ,
    changed_attributes,
    change_time,
    decimal_amount,
    expired,
    file_date_from_name,
    full_name,
    parse_time,
    shift_seconds,
    strip_key,
    truncate_to_day,
    ts_lit,
)
