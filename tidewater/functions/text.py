"""Text expressions that follow Python's string semantics with Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space: the Unicode White_Space
# set plus the ASCII information separators U+001C..U+001F.
UNICODE_SPACE = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# The same characters as a plain string, for trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(text) -> Column:
    """Remove leading and trailing white space (Unicode), like Python's ``str.strip()``."""
    return F.btrim(_c(text), F.lit(WHITESPACE_CHARS))


def python_title(text) -> Column:
    """Python ``str.title()``: each run of letters gets an upper-case first letter, the rest lower case.

    Built from ``split`` at letter/non-letter boundaries (kept in the pieces), ``initcap``-style
    casing of each piece and ``array_join``; it stays a native expression.
    """
    t = _c(text)
    # Split just before each letter run so that every piece starts with its letters.
    pieces = F.split(t, r"(?<=[^\p{L}])(?=\p{L})")
    cased = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(t.isNull(), None).otherwise(F.array_join(cased, ""))
