"""Line-first quality rules.

Rules for navigation, symbol clutter, shouting and boilerplate look at one
line at a time, or at a run of lines where a menu has one entry a line. Lines that break a rule are removed, and a document that
loses too much of its text that way is rejected. Documents that are too short
or repeat themselves are rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.columns import WHITE_SPACE, bind, text_of, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LOST_PERCENT = 50
BOILERPLATE_PERCENT = 33
# Vertical bar, middle dot, bullet and angle quotation marks separate menu entries.
MENU_SEPARATORS = "|\u00b7\u2022\u00bb\u203a"
# A menu with one entry a line has this many lines at least, each with at most so
# many characters and without one of these marks at its end.
MENU_LINES = 8
ENTRY_CHARS = 30
END_PUNCTUATION = ".!?:;,)\"'\u2026\u201d\u2019"

# Phrases of site furniture. A line that they make up much of is not prose; a
# long line that mentions one of them is.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "enable javascript",
    "privacy policy",
    "terms of service",
    "terms of use",
    "subscribe to our newsletter",
    "lorem ipsum",
)
# What belongs to a phrase: the notice before "all rights reserved", and the
# other words of placeholder text.
COPYRIGHT_NOTICE = r"(?:copyright|\(c\)|\u00a9).{0,80}?all rights reserved"
PLACEHOLDER = (
    "lorem ipsum dolor sit amet consectetur adipiscing adipisicing elit sed do eiusmod tempor "
    "incididunt ut labore et dolore magna aliqua enim ad minim veniam quis nostrud exercitation "
    "ullamco laboris nisi aliquip ex ea commodo consequat duis aute irure in reprehenderit "
    "voluptate velit esse cillum eu fugiat nulla pariatur excepteur sint occaecat cupidatat non "
    "proident sunt culpa qui officia deserunt mollit anim id est laborum"
).split()


def _joined_hashes(hashes: Column, distance: int) -> Column:
    """Hash of each element with the one ``distance`` further on."""

    def joined(h: Column) -> Column:
        n = F.greatest(F.size(h) - distance, F.lit(0))
        return F.zip_with(
            F.slice(h, 1, n), F.slice(h, 1 + distance, n), lambda a, b: F.xxhash64(a, b)
        )

    return bind(hashes, joined)


def _covered(windows: Column) -> Column:
    """Words in windows whose hash occurs more than once, given that some hash does."""

    def repeated(s: Column) -> Column:
        same = lambda e, j: F.coalesce(F.get(s, j)["hash"] == e["hash"], F.lit(False))
        return F.filter(s, lambda e, j: same(e, j - 1) | same(e, j + 1))

    def total(p: Column) -> Column:
        steps = F.zip_with(
            F.slice(p, 1, F.size(p) - 1),
            F.slice(p, 2, F.size(p) - 1),
            lambda a, b: F.least(b - a, F.lit(WINDOW)),
        )
        return F.aggregate(steps, F.lit(WINDOW), lambda acc, x: acc + x)

    placed = F.zip_with(
        windows,
        F.sequence(F.lit(0), F.size(windows) - 1),
        lambda h, i: F.struct(h.alias("hash"), i.alias("at")),
    )
    starts = F.transform(bind(F.sort_array(placed), repeated), lambda e: e["at"])
    return bind(F.sort_array(starts), total)


def window_hashes(words: Column) -> Column:
    """A 64-bit hash of every eight-word window."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for distance in (1, 2, 4):
        hashes = _joined_hashes(hashes, distance)
    return hashes


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs at least twice.

    Sorting keeps the work near linear in the length of the text, and texts
    without a repeated window skip it.
    """
    unique = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(unique, F.lit(0)).otherwise(_covered(windows))


def _has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE)) != ""


def _symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[{SYMBOLS}]"))


def _mostly_boilerplate(line: Column) -> Column:
    """Whether site furniture makes up a large share of a line."""

    def share(words: str) -> Column:
        rest = F.regexp_replace(line, F.lit(f"(?i){words}"), F.lit(""))
        lost = F.char_length(line) - F.char_length(rest)
        return 100 * lost >= BOILERPLATE_PERCENT * F.char_length(F.btrim(line, F.lit(WHITE_SPACE)))

    phrases = share("|".join((COPYRIGHT_NOTICE, *BOILERPLATE)))
    placeholder = line.rlike("(?i)lorem ipsum") & share(rf"\b(?:{'|'.join(PLACEHOLDER)})\b")
    return line.rlike("(?i)" + "|".join(BOILERPLATE)) & (phrases | placeholder)


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, symbol clutter, shouting or boilerplate."""
    navigation = F.regexp_count(line, F.lit(f"[{MENU_SEPARATORS}]")) >= 3
    clutter = _symbols(line) * 10 > F.char_length(line)
    marks = F.regexp_count(line, F.lit("!"))
    shouting = (marks >= 6) & (marks * 20 > F.char_length(line))
    return navigation | clutter | shouting | _mostly_boilerplate(line)


def _menu_entry(line: Column) -> Column:
    """Whether a line is a few words without punctuation at their end."""
    words = F.btrim(line, F.lit(WHITE_SPACE))
    short = (words != "") & (F.char_length(words) <= ENTRY_CHARS)
    return short & ~words.rlike(rf"\s\S+\s+\S+\s|[{END_PUNCTUATION}]\z")


def _kept_lines(lines: Column) -> Column:
    """The lines that pass: none of a menu with one entry a line, and no failing one."""

    def passing(entries: Column) -> Column:
        # A line is in a menu if it lies in MENU_LINES entries in a row.
        menu = F.lit("1" * MENU_LINES)
        around = lambda i: F.substring(entries, i + 1, F.lit(2 * MENU_LINES - 1))
        return F.filter(lines, lambda line, i: ~F.contains(around(i), menu) & ~line_fails(line))

    margin = F.lit("0" * (MENU_LINES - 1))
    marks = F.transform(lines, lambda line: F.when(_menu_entry(line), "1").otherwise("0"))
    menus = bind(F.concat(margin, F.array_join(marks, ""), margin), passing)
    few = F.size(lines) < MENU_LINES
    return F.when(few, F.filter(lines, lambda line: ~line_fails(line))).otherwise(menus)


def _line_measures(lines: Column) -> Column:
    return F.struct(
        F.array_join(_kept_lines(lines), "\n").alias("clean_text"),
        bind(F.filter(lines, _has_word), lambda w: F.size(w) - F.size(F.array_distinct(w)))
        .cast("long")
        .alias("n_dup_lines"),
    )


def score_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its measures, verdict and cleaned text.

    Columns: ``row`` (all input columns), n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, lost_chars, kept, clean_text.
    A null or empty text has no words and is rejected. Every row is judged on
    its own: repeated rows get equal verdicts.
    """
    text = F.col("text")
    scored = (
        docs.select(F.struct("*").alias("row"), text_of().alias("text"))
        .select("row", "text", words_of(text).alias("words"))
        .select(
            "row",
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            _symbols(text).cast("long").alias("n_symbols"),
            bind(window_hashes(F.col("words")), repeated_words)
            .cast("long")
            .alias("n_repeat_words"),
            F.char_length(text).cast("long").alias("n_text"),
            bind(F.split(text, "\n"), _line_measures).alias("lines"),
        )
        .select("*", "lines.n_dup_lines", "lines.clean_text")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    lost = F.col("n_text") - F.char_length("clean_text")
    return scored.select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        lost.alias("lost_chars"),
        (~failed & (100 * lost <= MAX_LOST_PERCENT * F.col("n_text"))).alias("kept"),
        "clean_text",
    )
