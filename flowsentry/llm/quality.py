"""Line-first cleaning of web text, in built-in column functions only.

Every line is judged by itself: it has to end like a sentence, must not be
navigation (menus, link lists, symbol runs) and must not be boilerplate
(cookie and script notices, licences).  Failing lines go; a document that
loses too much of its text with them is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

SPACES = r"[ \t\n\x0B\f\r]+"
SYMBOLS = "[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_LOST_PERCENT = 30

# How a sentence ends: its mark, then any closing quotes or brackets.
SENTENCE_END = r"[.!?…。！？:;][\"'”’»)\]]{0,2}$"
# A line without such an end is text too if sentences or clauses end within it.
SENTENCE_WITHIN = r"\p{L}[.,;:!?] \p{L}.*\p{L} \p{L}+ \p{L}+ \p{L}"
# Menus and decoration: separators between words, or marks stuck to them, again and again.
NAVIGATION = (r"[|»›•·>][^|»›•·>]{0,40}[|»›•·>][^|»›•·>]{0,40}[|»›•·>]"
              r"|[#*$%&<>]{2}.{0,40}?[#*$%&<>]{2}.{0,40}?[#*$%&<>]{2}|!!.{0,40}?!!.{0,40}?!!")
# Phrases of the notices that surround a page's text, in lower case.
BOILERPLATE = ["enable javascript", "requires javascript", "use cookies", "accept cookies", "cookie policy",
               "cookie settings", "privacy policy", "terms of use", "terms of service", "terms and conditions",
               "all rights reserved", "lorem ipsum", "subscribe to our", "click here", "licensed under",
               "spdx-license", "©"]


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def repeated_window_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more among ``words``.

    Windows are sorted as one number each, hash above and place below, so a
    document of n words takes n log n steps; the hash keeps at least 40 bits.
    """
    shift = lambda x, bits: F.call_function("shiftleft", x, bits)

    def count(w: Column, bits: Column) -> Column:
        numbered = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: shift(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), bits).bitwiseOR(i.cast("long")))
        return let(F.sort_array(numbered), lambda s: let(shift(F.lit(1).cast("long"), bits) - 1, lambda places: covered(
            s, places)))

    def covered(s: Column, mask: Column) -> Column:
        # neighbours in order that differ only in their place are the same window
        same = F.filter(F.sequence(F.lit(0), F.greatest(F.size(s) - 2, F.lit(0))),
                        lambda i: F.get(s, i).bitwiseXOR(F.get(s, i + 1)).between(F.lit(0), mask))
        found = F.flatten(F.transform(same, lambda i: F.array(F.get(s, i).bitwiseAND(mask),
                                                              F.get(s, i + 1).bitwiseAND(mask))))
        # each place covers three words, or as many as there are before the next
        return let(F.sort_array(F.array_distinct(found)), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(3)), F.lit(3))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    return let(words, lambda w: let(F.length(F.bin(F.size(w))), lambda bits: count(w, bits)))


def keep_line(line: Column) -> Column:
    """Whether a line is text of its page."""
    low, notice = F.lower(line), F.lit(False)
    for phrase in BOILERPLATE:
        notice = notice | low.contains(phrase)
    ends = F.right(F.rtrim(line), F.lit(3)).rlike(SENTENCE_END) | line.rlike(SENTENCE_WITHIN)
    return ends & ~line.rlike(NAVIGATION) & ~notice


def clean_lines(docs: DataFrame, text: str = "text", into: str = "clean_text") -> DataFrame:
    """Add the text's passing lines, joined by line feeds; null texts stay null."""
    return docs.withColumn(into, F.array_join(F.filter(F.split(F.col(text), "\n"), keep_line), "\n"))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures of each document and whether it is kept; one row per input row.

    ``kept`` is false for texts with few words or mostly repeated ones, and
    for those whose failing lines hold more than ``MOST_LOST_PERCENT`` of
    their characters.  Null texts have no words.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = clean_lines(rows).select("key", "text", words_of(F.col("text")).alias("words"),
                                    F.array_join(words_of(F.col("clean_text")), "").alias("clean"))
    has_word = lambda line: line.rlike(r"[^ \t\n\x0B\f\r]")
    lines = F.filter(F.split("text", "\n"), has_word)
    measured = rows.select(
        F.col("key").alias(key), F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"), F.length("clean").alias("clean_chars"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    enough = 100 * F.col("clean_chars") >= (100 - MOST_LOST_PERCENT) * F.col("word_chars")
    return measured.withColumn("base_failed", failed).select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & enough).alias("kept"), "clean_chars")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document of the corpus."""
    return judge(read_table(spark, data_dir, "documents"))
