"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The white space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return. Other Unicode white space is part of a word.
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

# A hot key's rows are dealt to this many shares; a share number is one bit of a long.
SALTS = 64


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often it is used.

    Inside higher-order functions a plain reference to an expression is
    evaluated again for every element; a lambda variable is not.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Array of the words of a text."""
    return F.array_remove(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def id_key(column: str = "doc_id") -> Column:
    """A row's id as text, with a name for null.

    Joins and groupings on it share one exchange, which null-safe comparisons
    of the id itself would not.
    """
    return F.coalesce(F.col(column).cast("string"), F.lit("null"))


def salt(*keys: Column) -> Column:
    """A share number from 0 to ``SALTS`` - 1 that depends only on ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(SALTS)).cast("int")


def salts_seen(salt_column: str = "salt") -> Column:
    """Aggregate: the share numbers of a group's rows, one bit each."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col(salt_column)))


def per_salt(groups: DataFrame, seen: str = "seen") -> DataFrame:
    """One row per group and share number in ``seen``, which gives way to ``salt``.

    Joined on group key and salt, a hot group meets its rows in many tasks,
    and a small one is not repeated more often than it has rows.
    """
    numbers = F.filter(
        F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda s: F.getbit(F.col(seen), s) == 1
    )
    return groups.withColumn("salt", F.explode(numbers)).drop(seen)
