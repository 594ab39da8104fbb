"""Column expressions shared by the operators (all JVM-side built-ins)."""

from runledger.functions.expressions import (
    app_name_key,
    clean_text,
    epoch_ms_to_timestamp,
    is_one_json_object,
    job_status,
    metric_or_zero,
    parse_bool_text,
    parse_epoch_or_iso,
    parse_int_text,
    strip_space,
    to_mib,
    to_seconds,
    zero_if_null,
)

__all__ = [
    "app_name_key",
    "clean_text",
    "epoch_ms_to_timestamp",
    "is_one_json_object",
    "job_status",
    "metric_or_zero",
    "parse_bool_text",
    "parse_epoch_or_iso",
    "parse_int_text",
    "strip_space",
    "to_mib",
    "to_seconds",
    "zero_if_null",
]
