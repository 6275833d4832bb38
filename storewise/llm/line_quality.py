"""Quality rules: per-text statistics and cross-document line frequency.

Lines are normalised and hashed, and the distinct texts that hold a line are counted per
host.  Lines in more than a share of a host's texts are boilerplate, on small hosts a larger
share so that a few near copies don't count as such.  They are removed from the text, and a
document of which little else is left is rejected.  Copies of one text count once, so a popular document
doesn't turn its own lines into boilerplate.  Everything is a DataFrame expression.

Defined cases: a NULL text has no words and fails the base rules; a NULL host is a host of
its own; repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.llm.tables import let, text_key

MIN_WORDS = 50
_SPACE = r"[ \t-\r]+"


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))


# A line that only numbers a page, as in "- 3 -", "Page 3" or "3 of 10".
_PAGE = (r"^[^\p{L}\p{N}]*(?:(?:page|seite|página|pagina|p|s)[. ]+[0-9]+(?: ?(?:/|of|von|de|sur|di) ?[0-9]+)?"
         r"|[0-9]+ ?(?:/|of|von|de|sur|di) ?[0-9]+|[-–—|]+ ?[0-9]+ ?[-–—|]+)[^\p{L}\p{N}]*$")


def _line_key(line: Column) -> Column:
    """Hash of a line without regard to case and spacing; all page numbers are one line."""
    return F.xxhash64(F.regexp_replace(F.trim(F.regexp_replace(F.lower(line), _SPACE, " ")), _PAGE, "page"))


def repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text."""
    def repeated(h: Column) -> Column:
        def covered(s: Column) -> Column:
            def again(x: Column, i: Column) -> Column:
                return (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])

            at = F.transform(F.filter(s, lambda x, i: F.coalesce(again(x, i), F.lit(False))), lambda x: x["i"])
            return F.size(F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(i, i + 1, i + 2)))))

        in_order = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(in_order, covered))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    return F.when(F.size(words) < 3, 0).otherwise(let(windows, repeated))


def text_statistics(docs: DataFrame, *others: Column) -> DataFrame:
    """(doc_id, text_hash, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) and
    ``others`` per row."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, _SPACE), "")
    return docs.select(
        "doc_id", text_key(F.col("text")).alias("text_hash"),
        F.length(F.regexp_replace(text, _SPACE, "")).cast("long").alias("word_chars"),
        (F.size(F.split(text, r"[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"),
                                      repeated_words(w).cast("long").alias("repeated"))).alias("_words"),
        F.struct(F.lit(0).alias("_none"), *others).alias("_others"),
    ).select("doc_id", "text_hash", F.col("_words.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
             F.col("_words.repeated").alias("n_repeat_words"), "_others.*").drop("_none")


def boilerplate_lines(docs: DataFrame, host: str, max_share: float, min_texts: int) -> DataFrame:
    """(doc_id, host, text_hash, boilerplate): keys of the lines that are boilerplate on the
    document's host; only documents with such lines are listed."""
    texts = docs.select("doc_id", F.col(host).alias("host"), text_key(F.col("text")).alias("text_hash"), "text")
    lines = texts.select("doc_id", "host", "text_hash", F.explode(_lines(F.col("text"))).alias("line")).select(
        "doc_id", "host", "text_hash", _line_key(F.col("line")).alias("line"))
    size = texts.select("host", "text_hash").distinct().groupBy("host").agg(F.count("text_hash").alias("texts"))
    common = (
        lines.select("host", "text_hash", "line").distinct()
        .groupBy("host", "line").agg(F.count("text_hash").alias("uses")).where(F.col("uses") >= min_texts)
        .join(size.withColumnRenamed("host", "_host"), F.col("host").eqNullSafe(F.col("_host")))
        .where(F.col("uses") > F.greatest(max_share * F.col("texts"), F.least(F.sqrt("texts"), F.lit(19))))
        .select("_host", F.col("line").alias("_line"))
    )
    shared = F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line"))
    return lines.join(common, shared).groupBy("doc_id", "host", "text_hash").agg(F.collect_set("line").alias("boilerplate"))


def quality_rules(docs: DataFrame, host: str = "source", max_share: float = 0.05, min_texts: int = 3,
                  min_left: float = 0.3) -> DataFrame:
    """Statistics, ``base_failed``, ``kept`` and the ``text`` without boilerplate lines for every
    row of ``docs`` (doc_id, text, host).

    The base rules ask for 50 words and for at most half the words in repeated windows.  A
    line is boilerplate if at least ``min_texts`` texts and more than ``max_share`` of its
    host's texts hold it, and more than the square root of their number on hosts below 400; a document is depleted if less than ``min_left`` of its line
    characters remain without such lines.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = boilerplate_lines(docs, host, max_share, min_texts).select(
        F.col("doc_id").alias("_id"), F.col("host").alias("_host"), F.col("text_hash").alias("_hash"), "boilerplate")
    same = (F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("_of").eqNullSafe(F.col("_host"))
            & (F.col("text_hash") == F.col("_hash")))

    def chars(text: Column) -> Column:
        return F.aggregate(_lines(text), F.lit(0), lambda n, line: n + F.length(line))

    left = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("boilerplate", _line_key(line))), "\n")
    depleted = chars(F.col("left")) < min_left * chars(F.col("text"))
    return (
        text_statistics(docs, F.col("text"), F.col(host).alias("_of")).join(found, same, "left")
        .withColumn("left", F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(left))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                (~failed & ~(F.col("boilerplate").isNotNull() & F.coalesce(depleted, F.lit(False)))).alias("kept"),
                F.col("left").alias("text"))
    )
