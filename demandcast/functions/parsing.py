"""Strict parsing of raw text cells.

Raw cells arrive as text. A cell is trimmed of ASCII spaces, then:

* a date parses only as ``YYYY-MM-DD`` naming a real calendar day;
* an integer parses only as an optional sign and ASCII digits that fit in
  32 bits (leading zeros allowed).

Anything else (other layouts, impossible days, decimals, exponents,
full-width digits, junk, empty text) becomes null, and the row stays.
All of it is built-in Spark expressions, so it runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted before conversion: ISO day, and a signed run of ASCII digits.
# ``\z`` is the very end; ``$`` would let a final line break through.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Trim leading and trailing ASCII spaces (Spark's ``trim`` removes only U+0020)."""
    return F.trim(_col(c))


def parse_date(c: Column | str) -> Column:
    """Strict ``YYYY-MM-DD`` date; null when the text is anything else or no real day."""
    s = trim_spaces(c)
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def parse_int(c: Column | str) -> Column:
    """Strict 32-bit integer; null for decimals, exponents, other digits or overflow."""
    s = trim_spaces(c)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))
