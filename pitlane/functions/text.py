"""Text cleaning and numeral parsing as column expressions.

Every function takes and returns a ``Column`` so that the work stays inside the
JVM and whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional sign, digits with an optional fraction, or a bare fraction.
NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

_ANY_SPACE = r"(?U)\s+"
# Unicode white space (the White_Space property): tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_cell(c) -> Column:
    """Remove every double quote, trim white space at both ends, and map empty text to null.

    Trimming looks each end up in the list of white space, so it is left out for text that
    begins and ends with a visible ASCII character, as nearly every cell does.
    """
    text = F.replace(_col(c), F.lit('"'), F.lit(""))
    bare = text.between("!", "~") & F.right(text, F.lit(1)).between("!", "~")
    return F.when(bare, text).otherwise(F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit("")))


def decimal_numeral(c) -> Column:
    """The value of a plain decimal numeral as a double; anything else is null.

    Spark's own cast accepts forms such as ``7F``, ``1d`` or ``NaN``; the regular
    expression guard rejects them.
    """
    c = _col(c)
    return F.when(c.rlike(NUMERAL), c.try_cast("double"))


def whole_numeral(c) -> Column:
    """A numeral whose value is whole as a bigint (``007`` and ``7.0`` give 7); else null."""
    v = decimal_numeral(c)
    return F.when(v == F.floor(v), v).try_cast("bigint")


def _title_char(chars: Column, ch: Column, i: Column) -> Column:
    prev = F.element_at(chars, i)  # 1-based: the element before index i (0-based)
    after_word = (i > 0) & (prev.rlike(r"^[\p{L}']$"))
    return F.when(ch.rlike(r"^\p{L}$"), F.when(after_word, F.lower(ch)).otherwise(F.upper(ch))).otherwise(ch)


def title_case(c) -> Column:
    """Title-case names: a letter right after a letter or an apostrophe is lower case,
    every other letter upper case (``JEAN-LUC mcKAY`` gives ``Jean-Luc Mckay``)."""
    chars = F.split(_col(c), "")
    return F.array_join(F.transform(chars, lambda ch, i: _title_char(chars, ch, i)), "")


def name_key(c) -> Column:
    """Loose name key: lower-cased with all white space removed."""
    return F.regexp_replace(F.lower(_col(c)), _ANY_SPACE, "")


def file_name_key(c) -> Column:
    """Loose key of an image file name: extension dropped, lower-cased, underscores and
    white space removed (``ADA_KELRIDGE.JPG`` gives ``adakelridge``)."""
    stem = F.regexp_replace(_col(c), r"\.[^.]*$", "")
    return F.regexp_replace(F.lower(stem), r"(?U)[_\s]+", "")
