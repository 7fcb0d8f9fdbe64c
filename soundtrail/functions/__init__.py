"""Column expressions shared by the operators (no Python UDFs)."""

from soundtrail.functions.columns import (
    digits_to_int,
    half_up_rate,
    ip_to_number,
    is_valid_ipv4,
    java_split,
    local_date,
    not_blank,
)

__all__ = [
    "digits_to_int",
    "half_up_rate",
    "ip_to_number",
    "is_valid_ipv4",
    "java_split",
    "local_date",
    "not_blank",
]
