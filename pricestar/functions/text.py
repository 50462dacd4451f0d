"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricestar.model import COUNTRY_TOKEN, MISSING_TOKENS

# One whitespace character as Python's ``str.isspace`` sees it: Java's Unicode
# White_Space class plus the separators U+001C..U+001F.
WHITESPACE = r"[\s\x{1c}-\x{1f}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when a raw feed value is null or exactly a missing-value token."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The raw value, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace, Unicode separators included."""
    return F.regexp_replace(_col(c), rf"(?U)\A{WHITESPACE}+|{WHITESPACE}+\z", "")


def clean_commodity(c: Column | str, token: str = COUNTRY_TOKEN) -> Column:
    """Delete every case-sensitive ``token`` with the whitespace around it, then strip.

    There is no word boundary: ``'Rice Kenya white'`` becomes ``'Ricewhite'`` and a
    bare token becomes the empty name.
    """
    c, quoted = _col(c), r"\Q" + token + r"\E"
    removed = F.regexp_replace(c, rf"(?U){WHITESPACE}*{quoted}{WHITESPACE}*", "")
    # Most names have no token and visible ASCII characters at both ends, so no pattern needs to search them.
    clean = ~c.contains(token) & F.substring(c, 1, 1).between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(clean, c).otherwise(strip_whitespace(removed))
