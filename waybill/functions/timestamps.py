"""RFC 3339 date-time recognition and conversion to UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 ``date-time``: full-date "T" full-time, with optional fraction and
# a "Z" or numeric offset; "T" and "Z" may be lower case.
RFC3339_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"([Zz]|[+-]([01][0-9]|2[0-3]):[0-5][0-9])$"
)


def rfc3339_to_timestamp(text: Column) -> Column:
    """``text`` as a UTC instant, or NULL unless it is a valid RFC 3339 date-time.

    The pattern gate rejects forms a plain cast would accept (``'2026'``);
    parsing then rejects impossible dates and times such as Feb 30 or 25:00.
    The offset is subtracted separately, as Spark's parser stops at 18 hours.
    Fractions beyond microseconds are truncated.
    """
    clock = F.regexp_replace(F.regexp_replace(F.upper(text), r"(Z|[+-][0-9:]{5})$", "Z"), r"(\.[0-9]{6})[0-9]+", "$1")
    offset = F.right(text, F.lit(6))
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 5, 2).try_cast("int")
    minutes = F.when(text.rlike("[Zz]$"), 0).when(offset.startswith("-"), minutes).otherwise(-minutes)
    parsed = F.try_to_timestamp(clock, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.when(text.rlike(RFC3339_PATTERN), F.timestamp_add("MINUTE", minutes, parsed))


def is_rfc3339(text: Column) -> Column:
    return rfc3339_to_timestamp(text).isNotNull()
