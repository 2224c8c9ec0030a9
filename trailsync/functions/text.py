"""Column expressions over SQL text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailsync.schema import SQL_TEXT_LIMIT

# The whitespace that follows UNLOCK and gets deleted: U+0009 to U+000D, space,
# U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000 and
# U+FEFF. U+0085 is deliberately absent. Java's own \s would miss the Unicode
# spaces, so the class is spelled out.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}\x{FEFF}]"
)

UNLOCK = "UNLOCK"


def truncate_text(col: Column | str, limit: int = SQL_TEXT_LIMIT) -> Column:
    """First ``limit`` code points; Spark's substring counts code points, so a
    multi-byte character is never split. NULL stays NULL."""
    return F.substring(_c(col), 1, limit)


def replace_nul(col: Column | str) -> Column:
    """Every U+0000 becomes '?'; the length in code points is unchanged."""
    return F.translate(_c(col), "\u0000", "?")


def strip_after_unlock(col: Column | str) -> Column:
    """Delete the whitespace run directly after every upper-case UNLOCK.

    There is no word boundary ('XUNLOCK  a' becomes 'XUNLOCKa') and lower case
    is untouched. NUL is not whitespace.
    """
    return F.regexp_replace(_c(col), UNLOCK + WHITESPACE_CLASS + "+", UNLOCK)


def clean_sql_text(col: Column | str) -> Column:
    """The cleaning the append replica applies: NUL to '?', then the whitespace
    after UNLOCK removed. Idempotent."""
    return strip_after_unlock(replace_nul(col))


def ignoring_case(col: Column | str) -> Column:
    """Text in lower case, by Unicode's default mapping of single characters: no locale, and a final sigma is no letter of its own."""
    return F.lower(F.translate(_c(col), "Σ", "σ"))


def char_length(col: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_c(col))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
