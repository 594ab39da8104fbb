"""Column expressions that locate pattern matches inside texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES = "array<struct<start:int,end:int,value:string>>"


def find_all(text: Column, pattern: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """All matches from left to right without overlap: start, exclusive end (both in characters) and value.

    Spark returns the matches and, by splitting, the gaps between them, but no positions; these follow from
    adding up the lengths. A null text has no matches. The pattern must not match the empty text.
    With ``wanted``, only matches for which it is true are listed.
    """
    gaps = F.split(text, pattern)
    pieces = F.filter(
        F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), gaps, lambda m, g: F.struct(m.alias("m"), g.alias("g"))),
        lambda x: x["m"].isNotNull(),
    )

    def add(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.length(x["g"])
        end = start + F.length(x["m"])
        match = F.struct(start.alias("start"), end.alias("end"), x["m"].alias("value"))
        found = F.concat(seen["found"], F.array(match))
        return F.struct(end.alias("at"), (F.when(wanted(match), found).otherwise(seen["found"]) if wanted else found).alias("found"))

    none = F.array().cast(MATCHES)
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, add, lambda seen: seen["found"])).otherwise(none)
