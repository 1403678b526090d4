"""String normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text and case stay.

    ``btrim`` with an explicit character set runs inside whole-stage codegen,
    unlike a regular expression, and handles multi-byte characters.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITESPACE))
