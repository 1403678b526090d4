"""Calendar attributes of a sales day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date_col: Column | str = "date") -> dict[str, Column]:
    """Weekday (Monday 0), month, ISO-8601 week and weekend flag of a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    dow = F.weekday(d)
    return {
        "day_of_week": dow,
        "month": F.month(d),
        "week_of_year": F.weekofyear(d),
        "is_weekend": (dow >= 5).cast("int"),
    }
