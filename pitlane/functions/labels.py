"""Number formatting for chart labels and commentary.

Lap times are differences of clock readings, so a value such as 88.635 may be held as
88.63499999999999 or 88.63500000000001. Values are therefore first rounded to 6 places,
removing that noise, and then rounded half to even at the printed precision as the
double they are (88.635 is stored just below the half and prints as 88.63, like printf).
A null value gives a null label rather than the text ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitlane.functions.text import _col

NOISE_PLACES = 6


def _round_half_even(c: Column, places: int) -> Column:
    scale = float(10**places)
    return F.bround(F.round(c, NOISE_PLACES) * scale, 0) / scale


def fixed(c, places: int, suffix: str = "") -> Column:
    """``c`` rounded half to even and printed with ``places`` decimals, no grouping.

    A negative value keeps its minus sign even when it rounds to zero (``-0.001`` at one
    place is ``-0.0``), as printf-style formatting does.
    """
    c = _col(c)
    text = F.format_string(f"%.{places}f", F.abs(_round_half_even(c, places)))
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(c.isNotNull(), F.concat(sign, text, F.lit(suffix)))


def signed_fixed(c, places: int, suffix: str = "") -> Column:
    """As ``fixed`` with an explicit sign: ``+0.75s``, ``-0.50s``, zero as ``+0.00s``."""
    c = _col(c)
    r = _round_half_even(c, places)
    body = F.format_string(f"%.{places}f", F.abs(r))
    sign = F.when(r < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.when(c.isNotNull(), F.concat(sign, body, F.lit(suffix)))
