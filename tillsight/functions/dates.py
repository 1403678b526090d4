"""Parsing of invoice date text into wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted layouts of invoice date text: 'M/d/yyyy H:mm' with one or
# two digit month, day and hour, and 'yyyy-MM-dd HH:mm:ss'.
US_LAYOUT = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
ISO_LAYOUT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def parse_invoice_ts(col: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` the text denotes, or null.

    The text must match one layout exactly. It is then cast, with the parts of
    the first layout put in the order of the second, so impossible dates
    (30 February, month 13, hour 25, second 60) give null and no session time
    zone is ever applied. Filters repeat this expression for every line, so it
    reads the text once for each layout and once more to cast it.
    """
    text = F.col(col) if isinstance(col, str) else col
    reordered = F.regexp_replace(text, US_LAYOUT, "$3-$1-$2 $4:$5:00")
    known = F.when(text.rlike(US_LAYOUT), reordered).when(text.rlike(ISO_LAYOUT), text)
    return known.try_cast("timestamp_ntz")
