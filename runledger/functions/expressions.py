"""Scalar column expressions.

Each function returns a ``Column`` built only from ``pyspark.sql.functions``
so it stays inside whole-stage code generation.  None of them uses a Python
UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# White space trimmed from application names: Unicode white space plus the
# ASCII information separators, so names padded by any common tool compare equal.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


_NUMBER = r"^[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?$"
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:.*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """NULL becomes 'unknown', a line feed becomes a space, a carriage return is removed."""
    return F.coalesce(F.translate(_col(c), "\n\r", " "), F.lit(UNKNOWN))


def app_name_key(c: Column | str) -> Column:
    """Grouping form of an application name: trimmed, lower-cased, 'unknown' if NULL or empty."""
    trimmed = F.lower(strip_space(c))
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(UNKNOWN)).otherwise(trimmed)


def metric_or_zero(c: Column | str) -> Column:
    """A nested metric, 0 when the field or any parent struct is NULL."""
    return F.coalesce(_col(c), F.lit(0).cast("bigint"))


zero_if_null = metric_or_zero


def strip_space(c: Column | str) -> Column:
    """Text without white space at both ends."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


#: Keeps the JSON reader from accepting {'a':1} and {"a":NaN}, which other readers refuse.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_json_object(c: Column | str, options: dict[str, str] | None = None) -> Column:
    """True if the text is one complete JSON object and nothing else; its fields may be of any kind.

    The JSON reader stops after the first value and ignores the rest. So the text is read as the first
    element of an array whose second element is a hash of the text: only a text that is a single value
    leaves that element in its place.
    """

    def whole(text: Column) -> Column:
        mark = F.xxhash64(text).cast("string")
        parts = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", _STRICT | (options or {}))
        return text.startswith("{") & text.endswith("}") & F.exists(F.array(parts), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1)) == mark))

    # As elements of arrays, the stripped text and its parts are computed once for all their uses.
    return F.coalesce(F.exists(F.array(strip_space(c)), whole), F.lit(False))


#: The first and last millisecond of the years 1 to 9999.
_FIRST_MS, _LAST_MS = -62135596800000, 253402300799999


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp; NULL outside the years 1 to 9999."""
    ms = _col(c)
    return F.when(ms.between(_FIRST_MS, _LAST_MS), F.timestamp_millis(ms))


def job_status(result: Column | str) -> Column:
    """'SUCCEEDED' when the job result is exactly 'JobSucceeded', else 'FAILED' (NULL included)."""
    r = _col(result)
    return F.when(r.eqNullSafe(F.lit("JobSucceeded")), F.lit("SUCCEEDED")).otherwise(F.lit("FAILED"))


def parse_int_text(c: Column | str, type_name: str = "bigint") -> Column:
    """An integer from JSON text: optionally signed digits, anything else (or overflow) NULL.

    ``from_json`` hands numbers and strings alike over as text, so a JSON
    integer and a digit string both qualify while a fraction, a boolean or
    'n/a' give NULL.
    """
    s = _col(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast(type_name))


def parse_bool_text(c: Column | str) -> Column:
    """JSON true/false or the text 'true'/'false' in any case; anything else NULL."""
    s = F.lower(_col(c))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def parse_epoch_or_iso(c: Column | str) -> Column:
    """A time given as epoch milliseconds (a number in any notation) or as ISO text with a full date.

    ISO text with 'Z' or an offset is that instant; without a zone it is read
    in the session zone, which the library pins to UTC.  Anything else, and
    any time outside the years 1 to 9999, is NULL.
    """
    s = _col(c)
    millis = s.try_cast("decimal(38,6)").try_cast("bigint")
    return F.when(s.rlike(_NUMBER), epoch_ms_to_timestamp(millis)).when(s.rlike(_ISO_TIME), s.try_cast("timestamp"))


def to_seconds(ms: Column | str) -> Column:
    """Milliseconds to fractional seconds, as a double without rounding."""
    return _col(ms).cast("double") / F.lit(1000.0)


def to_mib(nbytes: Column | str) -> Column:
    """Bytes to MiB, as a double without rounding."""
    return _col(nbytes).cast("double") / F.lit(1048576.0)
