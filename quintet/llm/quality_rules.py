"""Line-first document cleaning.

Each line is judged by itself first: lines of symbols, navigation bars, shouted
or endlessly repeated text, notices that sites print on every page and lines
without any sentence mark fail and are removed, unless a sentence runs on over a
line break. A document is rejected when it is
too short, repeats itself, or loses too much of its text with its failed lines.

Everything is a DataFrame expression over one row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words besides the space: tab, line feed, vertical tab, form feed, carriage return.
OTHER_SPACE = "\t\n\x0b\f\r"
NOT_BLANK = r"[^ \t-\r]"
SYMBOLS = "#*$%&|<>"
#: Marks between the entries of a navigation bar.
BAR_MARKS = "|»›•·"
#: Phrases of the notices that sites print on every page, in lower case.
NOTICES = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "use cookies", "uses cookies",
    "accept cookies", "accept all cookies", "cookie policy", "cookie settings", "enable javascript", "click here",
    "subscribe to our", "sign up for our", "log in to", "read more", "share this", "lorem ipsum",
)
#: Marks that end sentences or parts of them, also in Arabic, Urdu, Hindi, Armenian, Ethiopic and Chinese.
SENTENCE_MARK = r"[.!?:;…؟؛۔।॥։።。！？；]"
#: How a line begins that may continue the one before: with a small letter, or one of a script without capitals.
RUNS_ON = r"^[ \t]*[\p{Ll}\p{Lo}]"
#: Characters from which on a line may have been broken for its length.
WRAPPED_CHARS = 40
WINDOW = 8


def _without(text: Column, chars: str, instead: str = "") -> Column:
    for c in chars:
        text = F.replace(text, F.lit(c), F.lit(instead))
    return text


def _count(text: Column, chars: str) -> Column:
    """Occurrences of any of ``chars``."""
    return F.length(text) - F.length(_without(text, chars))


def passing_lines(lines: Column, notice_words: int = 30) -> Column:
    """The lines that read like running text. A notice is only looked for in lines
    of at most ``notice_words`` words."""

    def passes(e: Column) -> Column:
        line, words = e["line"], e["words"]
        kinds = F.size(F.array_distinct(F.split(line, " ")))
        notice = F.lit(False)
        for phrase in NOTICES:
            notice = notice | e["small"].contains(phrase)
        return ~(
            (~line.rlike(SENTENCE_MARK) & ~(e["broken"] & (F.length(line) >= WRAPPED_CHARS)))
            | (e["symbols"] * 10 > F.length(line))
            | ((e["bars"] >= 3) & (e["bars"] * 5 >= words))
            | ((words >= 5) & (line == F.upper(line)) & (line != e["small"]))
            # Running text has ever fewer new words as it goes on, but more than twice the root of all.
            | ((words >= 15) & (kinds * kinds < 4 * words))
            | ((words <= notice_words) & notice)
        )

    counted = F.transform(
        lines,
        lambda x, i: F.struct(
            x.alias("line"), (_count(x, " ") + 1).alias("words"), _count(x, SYMBOLS).alias("symbols"),
            _count(x, BAR_MARKS).alias("bars"), F.lower(x).alias("small"),
            (((i > 0) & x.rlike(RUNS_ON)) | F.coalesce(F.get(lines, i + 1).rlike(RUNS_ON), F.lit(False))).alias("broken"),
        ),
    )
    return F.transform(F.filter(counted, passes), lambda e: e["line"])


def _paired(step: int) -> Column:
    return F.transform("word_hashes", lambda h, i: F.xxhash64(h, F.get("word_hashes", i + step)))


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``, the words covered by windows whose hash occurs twice
    or more: equal hashes are neighbours after sorting, and overlapping windows
    count each word once. Each array is a column of its own, since a lambda would
    compute an expression anew for each element."""

    def twin(e: Column, i: Column) -> Column:
        before, after = F.get("ranked", i - 1)["h"], F.get("ranked", i + 1)["h"]
        return F.coalesce(before == e["h"], F.lit(False)) | F.coalesce(after == e["h"], F.lit(False))

    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ranked = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    df = df.withColumn("ranked", F.when(repeats, ranked))
    df = df.withColumn("starts", F.array_sort(F.transform(F.filter("ranked", twin), lambda e: e["at"])))
    steps = F.transform(
        "starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1), s + WINDOW) - s)
    )
    return df.withColumn(
        "n_repeat_words",
        F.coalesce(F.aggregate(steps, F.lit(0), lambda total, step: total + step), F.lit(0)).cast("long"),
    )


def with_verdict(
    docs: DataFrame, text_col: str = "text", min_words: int = 20, max_repeated: int = 30, max_lost: int = 50
) -> DataFrame:
    """One row per input row: ``row`` (the input as a struct, so that no column
    name can clash), the measures, ``base_failed``, ``kept`` and ``clean_text``.

    A document fails the base checks with fewer than ``min_words`` words or more
    than ``max_repeated`` percent of its words in repeated 8-word windows, and is
    rejected besides when failed lines hold more than ``max_lost`` percent of its
    characters. Windows are compared by 64-bit hashes within a document. A null
    text has no words and is rejected; repeated rows are judged alike.
    """
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    df = docs.select(F.struct("*").alias("row")).select("row", text.alias("body"))
    df = df.withColumn("words", F.filter(F.split(_without(F.col("body"), OTHER_SPACE, " "), " "), lambda w: w != ""))
    df = df.withColumn("lines", F.filter(F.split("body", "\n"), lambda x: x.rlike(NOT_BLANK)))
    n = F.size("words")
    df = df.select(
        "row",
        "lines",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("body"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(n > WINDOW, F.transform("words", lambda w: F.xxhash64(w))).alias("word_hashes"),
        passing_lines(F.col("lines")).alias("passed"),
    )
    # Hashes of 2, 4 and then 8 words, each from two of the size before.
    for step in (1, 2, 4):
        df = df.withColumn(
            "word_hashes", _paired(step)
        )
    df = df.withColumn("windows", F.slice("word_hashes", F.lit(1), F.size("word_hashes") - (WINDOW - 1)))
    df = _with_repeated_words(df)

    def chars(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0), lambda total, x: total + F.length(x))

    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")
    )
    df = df.withColumn("base_failed", base_failed)
    left = 100 * chars(F.col("passed")) >= (100 - max_lost) * chars(F.col("lines"))
    return df.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & left).alias("kept"),
        F.array_join("passed", "\n").alias("clean_text"),
    )


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures and the verdict of every document."""
    return with_verdict(docs, text_col).select(
        F.col("row")[id_col].alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept",
    )


def cleaned_documents(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """The kept documents with the columns of ``docs``: their text without the
    failed lines and, where ``length_col`` is named, its new length."""
    new = {text_col: F.col("clean_text")} | ({length_col: F.length("clean_text").cast("long")} if length_col else {})
    # The row number keeps the optimizer from moving the filter below the columns that
    # the verdict is made of, where each use of a column would compute it again.
    judged = with_verdict(docs, text_col).withColumn("number", F.monotonically_increasing_id())
    return judged.where("kept and number >= 0").select(
        *[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns]
    )
