"""Clock, sector and timestamp parsing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitlane.functions.text import _col, decimal_numeral

_PART = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
# one to three signed numerals separated by colons
_CLOCK = rf"^{_PART}(:{_PART}){{0,2}}$"


def clock_seconds(c) -> Column:
    """Seconds from a race clock.

    Two colons read as ``H:M:S``, one as ``M:S``, none as a plain number; a decimal
    comma counts as a point. Each part is a signed decimal numeral folded as
    ``(H * 60 + M) * 60 + S``, so ``-1:59.999`` is -60 + 59.999 = -0.001 and minutes
    above 59 are fine. Zero, junk and other colon counts are null.

    The parts are counted from the end, where an absent one is zero, rather than folded by a
    higher-order function, which Spark would interpret for every row.
    """
    text = F.replace(_col(c), F.lit(","), F.lit("."))
    parts = F.split(text, ":")

    def part(from_end: int) -> Column:
        return F.try_element_at(parts, F.lit(-from_end)).try_cast("double")

    value = (F.coalesce(part(3), F.lit(0.0)) * 60 + F.coalesce(part(2), F.lit(0.0))) * 60 + part(1)
    return F.when(text.rlike(_CLOCK), F.nullif(value, F.lit(0.0)))


def sector_seconds(c) -> Column:
    """A sector cell as a number: a comma counts as the decimal point, zero is kept."""
    return decimal_numeral(F.replace(_col(c), F.lit(","), F.lit(".")))


def point_decimal(c) -> Column:
    """A plain decimal numeral with a point; decimal commas and words such as ``n/a`` are null."""
    return decimal_numeral(c)


_US_12H = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)$"
_US_24H = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"
_ISO_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def weather_timestamp(c) -> Column:
    """UTC timestamp from the weather clock spellings.

    Accepted: ``M/D/YYYY h:mm:ss AM|PM``, ``M/D/YYYY H:mm:ss`` (month, day and hour with
    one or two digits) and ``YYYY-MM-DDTHH:MM:SSZ``. Anything else is null.
    """
    c = _col(c)
    # the clock is UTC whatever the session time zone: parse it with an explicit offset
    utc = F.concat(c, F.lit(" +0000"))
    return (
        F.when(c.rlike(_US_12H), F.try_to_timestamp(utc, F.lit("M/d/yyyy h:mm:ss a Z")))
        .when(c.rlike(_US_24H), F.try_to_timestamp(utc, F.lit("M/d/yyyy H:mm:ss Z")))
        .when(c.rlike(_ISO_Z), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    )
