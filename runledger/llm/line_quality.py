"""Clean texts line by line, and reject documents that lose too much or repeat themselves.

Web pages mix prose with menus, tables of links, cookie notices and symbol noise. Judging whole documents
would throw out the prose or keep the noise. So each line is judged first, failing lines are removed, and
only a document that loses more than its allowed share of text goes as a whole.

All of it runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"
WINDOW = 8
#: Phrases of notices and page furniture, matched in any letter case.
BOILERPLATE = [
    "accept all cookies",
    "all rights reserved",
    "click here",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "read more",
    "share this",
    "sign in",
    "subscribe to",
    "terms of use",
    "this site uses cookies",
]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _share(line: Column, other: str, most: float) -> Column:
    """Whether more than this share of a line's characters is left after removing runs of ``other``."""
    return F.length(F.regexp_replace(line, other, "")) > most * F.length(line)


def line_fails(line: Column) -> Column:
    """Whether a line is noise: symbols or separators, shouting, a stuttered word, a menu entry, or a notice."""
    symbols = _share(line, r"[^#*$%&|<>{}\[\]~^=_\\/]+", 0.08)
    exclaimed = _share(line, r"[^!?]+", 0.06)
    menu = ~line.rlike(r"""[.!?:;,…"'”’)»。！？][ \t-\r]*$""") & ~line.rlike(r"[^ \t-\r][ \t-\r]+[^ \t-\r]+[ \t-\r]+[^ \t-\r]")
    stutter = line.rlike(r"(?<![^ \t-\r])([^ \t-\r]++)(?:[ \t-\r]+\1(?![^ \t-\r])){3}")
    notice = (F.length(line) < 300) & line.rlike(r"(?i)\b(?:" + "|".join(BOILERPLATE) + r")\b")
    return symbols | exclaimed | menu | notice | stutter


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in windows of eight words that occur twice or more in the text.

    Windows are compared by a 64-bit hash. Most texts repeat none; only the others are sorted.
    """
    at = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])
    last = F.size("words") - WINDOW
    hashes = F.when(last > 0, F.transform(F.sequence(F.lit(0), last), at)).otherwise(F.array().cast("array<bigint>"))
    pairs = F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    ranked = F.when(repeats, pairs).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))
    same = lambda p, j: (F.get("ranked", j - 1)["h"] == p["h"]) | (F.get("ranked", j + 1)["h"] == p["h"])
    starts = F.sort_array(F.transform(F.filter("ranked", same), lambda p: p["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + s + WINDOW - F.greatest(s, a["end"])).alias("n"), (s + WINDOW).alias("end")),
        lambda a: a["n"].cast("long"),
    )
    return docs.withColumn("hashes", hashes).withColumn("ranked", ranked).withColumn("n_repeat_words", covered).drop("hashes", "ranked")


def judge_documents(
    docs: DataFrame, text_col: str = "text", least_words: int = 20, most_repeated: float = 0.3, most_lost: float = 0.5
) -> DataFrame:
    """All rows of ``docs`` as the struct ``row``, with their cleaned text, measures and verdict.

    ``clean_text`` has the lines that pass. ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` describe the whole text. ``base_failed`` marks texts of fewer than ``least_words``
    words or with over ``most_repeated`` of them in repeated windows. ``kept`` is false for these, and where
    failing lines hold more than ``most_lost`` of the characters.

    A null text counts as empty: its measures are 0, it is not kept, and ``clean_text`` is null. Repeated
    rows are judged one by one, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    split = docs.select(F.struct("*").alias("row")).withColumn("words", _words(text))
    split = _repeated_words(split).withColumn("lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]")))
    split = split.withColumn("passing", F.filter("lines", lambda x: ~line_fails(x)))
    n_words = F.size("words").cast("long")
    length = lambda lines: F.length(F.array_join(lines, ""))
    measured = split.select(
        "row",
        F.when(F.col("row").getField(text_col).isNotNull(), F.array_join("passing", "\n")).alias("clean_text"),
        n_words.alias("n_words"),
        length("words").cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        (length("passing") < (1 - most_lost) * length("lines")).alias("lost"),
    )
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~F.col("lost")).drop("lost")
