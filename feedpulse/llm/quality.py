"""Line-first cleaning of documents, with statistics of each whole text.

Each line of a text is judged by itself: it must hold the end of a sentence, must not read like
a menu or a run of symbols, and must not be a stock phrase. Lines that fail are removed, and a
document that loses too much of its text that way is rejected, as is one that is short or
repeats itself. Everything here is a column expression over one row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a row that count as repeated when found twice.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A document may lose this share of its characters to line rules.
MAX_LOST_SHARE = 0.5

_SENTENCE_END = r"""[.!?…。！？]["'”’»)\]]*(?:\s|$)"""
_MENU_MARKS = r"[^|>»•·]+"
_PLAIN = r"""[\p{L}\p{N}\s.,;:?'"()-]+"""
_STOCK_PHRASES = (
    r"(?i)all rights reserved|licen[sc]ed under|released under|terms of (?:use|service)|privacy policy"
    r"|(?:use|accept)\w* cookies|enable javascript|subscribe to our|click here"
)


def _count(text: Column, others: str) -> Column:
    """Characters left when runs matching ``others`` are taken out."""
    return F.length(F.regexp_replace(text, others, ""))


def keeps_line(line: Column) -> Column:
    """Whether a line passes the punctuation, menu, symbol and stock-phrase rules. Blank lines pass."""
    size = F.length(line)
    good = (
        line.rlike(_SENTENCE_END)
        & (_count(line, _MENU_MARKS) * 20 <= size)
        & (_count(line, _PLAIN) * 10 <= size)
        & ~line.rlike(_STOCK_PHRASES)
    )
    return good | ~line.rlike(WORD)


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at the ascending ``starts``."""
    step = lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n"))
    return F.aggregate(starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")), step, lambda acc: acc["n"])


def quality(docs: DataFrame) -> DataFrame:
    """Add word statistics, the cleaned text and the verdict to ``docs`` (needs ``text``; null counts as empty).

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier
    one), ``n_repeat_words`` (words in windows of eight that occur twice or more), ``base_failed``
    (too short or too repetitive), ``clean_text`` and ``kept``. Columns of these names that
    ``docs`` already has are replaced; every row stays.
    """
    own = docs.columns
    texts = docs.select(F.struct(*own).alias("_row"), F.coalesce("text", F.lit("")).alias("_text"))
    split = texts.select(
        "*",
        F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD)).alias("_lines"),
    )
    hashed = split.select(
        "_row", "_text", "_lines",
        F.size("_words").alias("_n"),
        F.length(F.array_join("_words", "")).alias("_chars"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
        F.filter("_lines", keeps_line).alias("_good"),
    )
    window = lambda h, i: F.xxhash64(h, *(F.get("_hashes", i + k) for k in range(1, WINDOW)))
    windows = hashed.withColumn(
        "_windows", F.transform(F.slice("_hashes", 1, F.greatest(F.lit(0), F.col("_n") - (WINDOW - 1))), window)
    ).drop("_hashes")
    # only texts with a repeated window need its places
    ordered = windows.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("_windows")
    twice = lambda x, k: (x["h"] == F.get("_sorted", k - 1)["h"]) | (x["h"] == F.get("_sorted", k + 1)["h"])
    repeated = F.sort_array(F.transform(F.filter("_sorted", lambda x, k: F.coalesce(twice(x, k), F.lit(False))), lambda x: x["i"]))
    found = F.struct(
        F.col("_n").cast("long").alias("n_words"),
        F.col("_chars").cast("long").alias("word_chars"),
        _count(F.col("_text"), r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(repeated), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array_join("_good", "\n").alias("clean_text"),
        F.length(F.array_join("_lines", "\n")).alias("_size"),
    )
    # a filter on the results would be copied below the steps above and repeat them; it can't pass a generator
    measured = ordered.select("_row", F.inline(F.array(found)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    stays = F.length("clean_text") >= (1 - MAX_LOST_SHARE) * F.col("_size")
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "base_failed", "kept"]
    judged = measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & stays)
    return judged.select(*(F.col("_row")[c].alias(c) for c in own if c not in added), *added)
