"""Line-first cleaning: remove bad lines, then reject documents that lose too much text.

Everything is built from column expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.textblocks import WORD

SYMBOLS = r"[#*$%&|<>]"
#: Separators between menu entries; a line with two or more of them is navigation.
SEPARATORS = r"[|»›•·]"
#: Phrases of lines that belong to the page and not to its text, in lower case.
BOILERPLATE = (
    "all rights reserved", "licensed under", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "accept cookies", "enable javascript", "sign up for", "subscribe to our", "click here", "powered by",
)
#: Doubled marks, as in shouting and markup left-overs.
MARKED = r"[!?]{2,}|[#*$%&|<>]{2,}"
LONE_SHARE = 4
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept")


def clean_lines(
    docs: DataFrame, *, text_col: str = "text", window: int = 5, least_words: int = 10,
    most_repeated_percent: int = 20, least_left_percent: int = 50,
) -> DataFrame:
    """All columns, the measures below, `clean_text` and `kept`.

    A line fails as navigation, as boilerplate, or when it has a doubled mark for every
    three words or fewer.  `clean_text` has the other lines.  A document is kept if they
    hold at least `least_left_percent` of its characters in words, and `base_failed` is
    false.  A lone boilerplate line doesn't count as lost while it is at most `LONE_SHARE`
    times as long as the rest (a text with a licence line is no page furniture).

    Measures: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines with a word, equal
    to an earlier one), `n_repeat_words` (words in runs of `window` words that occur twice
    or more in the text) and `base_failed` (too few words, or too many repeated ones).
    Null and empty texts have no words and fail; columns with these names are replaced.
    """
    given = [c for c in docs.columns if c not in MEASURES]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(*given, _let(text, lambda text: _measures(text, window)).alias("_found"))
    words, repeated = F.col("_found.n_words"), F.col("_found.n_repeat_words")
    failed = (words < least_words) | (100 * repeated > most_repeated_percent * words)
    chars, left_chars = F.col("_found.word_chars"), F.col("_found.left_chars")
    left = 100 * left_chars >= least_left_percent * (chars - F.col("_found.forgiven"))
    found = {"base_failed": failed, "kept": ~failed & left}
    return rows.select(*given, *(found.get(name, F.col(f"_found.{name}")).alias(name) for name in MEASURES))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used.

    Unlike a column of an earlier select, it stays computed once when Spark moves a filter
    on the result below that select.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _measures(text: Column, window: int) -> Column:
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        F.struct(words.alias("words"), lines.alias("lines"), _cleaned(text).alias("clean")),
        lambda of: F.struct(
            F.size(of["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(of["words"], "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(of["lines"]) - F.size(F.array_distinct(of["lines"]))).cast("long").alias("n_dup_lines"),
            _repeated_words(of["words"], window).cast("long").alias("n_repeat_words"),
            of["clean"].alias("clean_text"),
            _word_chars(of["clean"]).alias("left_chars"),
            F.when(_boilerplate(text), _forgiven(text, _word_chars(of["clean"]))).otherwise(0).alias("forgiven"),
        ),
    )


def _word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))


def _forgiven(text: Column, left: Column) -> Column:
    """Characters in words of the only line that fails, if it is boilerplate and not too long for the rest."""
    failed = F.filter(F.split(text, "\n"), _line_fails)
    chars = lambda lines: _word_chars(F.get(lines, F.lit(0)))
    lone = lambda lines: (F.size(lines) == 1) & ~_furniture(F.get(lines, F.lit(0))) & (chars(lines) <= LONE_SHARE * left)
    return _let(failed, lambda lines: F.when(lone(lines), chars(lines)).otherwise(0))


def _cleaned(text: Column) -> Column:
    """The text without its bad lines; texts without any mark of one are left as they are."""
    lines = F.filter(F.split(text, "\n"), lambda line: ~_line_fails(line))
    suspect = text.rlike(f"{SEPARATORS}|{MARKED}") | _boilerplate(text)
    return F.when(suspect, F.array_join(lines, "\n")).otherwise(text)


def _boilerplate(text: Column) -> Column:
    found = lambda lower: F.exists(F.array(*map(F.lit, BOILERPLATE)), lambda phrase: F.contains(lower, phrase))
    return _let(F.lower(text), found)


def _furniture(line: Column) -> Column:
    """Whether a line is navigation or mostly marks."""
    marked = 3 * F.regexp_count(line, F.lit(MARKED)) >= F.regexp_count(line, F.lit(WORD))
    navigation = F.regexp_count(line, F.lit(SEPARATORS)) >= 2
    return navigation | marked


def _line_fails(line: Column) -> Column:
    return line.rlike(WORD) & (_furniture(line) | _boilerplate(line))


def _repeated_words(words: Column, window: int) -> Column:
    """Words inside runs that occur more than once.

    Runs are compared by 64-bit hashes.  Most texts repeat none, which shows in the number
    of distinct hashes; only for the others are the runs sorted to find those with an equal
    neighbour, and the words that these cover counted.
    """
    starts = F.sequence(F.lit(1), F.size(words) - window + 1)
    runs = F.transform(starts, lambda k: F.xxhash64(F.slice(words, k, F.lit(window))))

    def covered(runs: Column) -> Column:
        by_code = F.sort_array(F.transform(runs, lambda code, k: F.struct(code.alias("code"), k.alias("k"))))
        return _let(by_code, lambda rows: _let(F.sort_array(_twice(rows)), fresh))

    def _twice(rows: Column) -> Column:
        code = lambda k: F.get(rows, k)["code"]
        equal = lambda row, k: F.coalesce(code(k - 1) == row["code"], F.lit(False)) | F.coalesce(code(k + 1) == row["code"], F.lit(False))
        return F.transform(F.filter(rows, equal), lambda row: row["k"])

    def fresh(at: Column) -> Column:
        new = F.transform(at, lambda k, i: F.least(F.lit(window), F.coalesce(k - F.get(at, i - 1), F.lit(window))))
        return F.aggregate(new, F.lit(0), lambda total, count: total + count)

    some = _let(runs, lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(0))
    return F.when(F.size(words) > window, some).otherwise(0)
