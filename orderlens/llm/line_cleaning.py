"""Line-first text cleaning with DataFrame functions only.

Every line is judged by itself: decorative punctuation, navigation bars and
boilerplate notices go. A document is rejected when too little of it is left,
or when it is too short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
# Runs such as "$$$" or "!!" that no sentence needs.
DECORATION = r"[#*$%&<>=~^_]{2,}|[!?]{2,}"
# Marks that part the entries of menus and breadcrumbs.
SEPARATORS = r"\s[|»›•·]\s|\s>\s"
BOILERPLATE = (
    r"(?i)\ball rights reserved\b|\blicensed under\b|\bterms of (?:use|service)\b|\bprivacy policy\b"
    r"|\b(?:accept|uses?) cookies\b|\benable javascript\b|\bsign up for our newsletter\b|\blorem ipsum\b"
)
WINDOW = 8


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def _failed_rule(line: Column) -> Column:
    """The first rule a line breaks, or null. Each rule weighs its marks or
    phrases against the line's words, so one in a long line does no harm."""
    n_words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    return (
        F.when(F.regexp_count(line, F.lit(DECORATION)) * 4 > n_words, F.lit("punctuation"))
        .when(F.regexp_count(line, F.lit(SEPARATORS)) * 5 > n_words, F.lit("navigation"))
        .when(F.regexp_count(line, F.lit(BOILERPLATE)) * 16 > n_words, F.lit("boilerplate"))
    )


def _count_rule(rule: str) -> Column:
    return F.size(F.filter("judged", lambda x: x["rule"] == rule)).cast("long")


def _repeated_windows(docs: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words inside any run of eight words that the text
    holds at least twice. Only texts with such runs pay for the sorting."""
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    # Each step reads the one before more than once. Spark then computes that
    # column a single time per text, not again for every element of a lambda.
    windows = F.when(
        F.size("hashes") > WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("hashes") - WINDOW + 1), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))),
    )
    ordered = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    repeated = F.array_sort(
        F.transform(
            F.filter(
                F.transform(
                    "ordered",
                    lambda x, k: F.struct(
                        x["i"].alias("i"),
                        (
                            F.coalesce(F.get("ordered", k - 1)["h"] == x["h"], F.lit(False))
                            | F.coalesce(F.get("ordered", k + 1)["h"] == x["h"], F.lit(False))
                        ).alias("twice"),
                    ),
                ),
                lambda x: x["twice"],
            ),
            lambda x: x["i"],
        )
    )
    covered = F.aggregate(
        F.transform(
            "repeated",
            lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("repeated", k + 1) - p, F.lit(WINDOW))),
        ),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return (
        docs.withColumn("hashes", hashes)
        .withColumn("windows", windows)
        .withColumn("ordered", ordered)
        .withColumn("repeated", repeated)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
    )


def clean_lines(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_lost_percent: int = 50,
    keep_source: bool = False,
) -> DataFrame:
    """Judges each text line by line and then as a whole.

    Returns doc_id, cleaned_text (the lines that passed, in order), counts of
    the removed lines per rule and of the text's words, symbols, repeated lines
    and repeated words, base_failed (fewer than ``min_words`` words or more
    than ``max_repeat_percent`` of them repeated) and kept (not base_failed,
    and at most ``max_lost_percent`` of the visible characters removed).

    Needs doc_id and text; other columns are ignored, or with ``keep_source``
    returned in a struct named source, with doc_id. A null or empty text has
    no words and is not kept. Repeated rows are judged alike.
    """
    text = F.coalesce("text", F.lit(""))
    source = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("source")] if keep_source else []
    carried = ["source"] if keep_source else []
    docs = docs.select("doc_id", text.alias("text"), *source).withColumns(
        {
            "words": _words(F.col("text")),
            "judged": F.transform(F.split("text", "\n"), lambda l: F.struct(l.alias("line"), _failed_rule(l).alias("rule"))),
        }
    )
    docs = _repeated_windows(docs)
    filled = F.filter(F.transform("judged", lambda x: x["line"]), lambda l: l.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumns(
        {
            "lines": filled,
            "cleaned_text": F.array_join(
                F.transform(F.filter("judged", lambda x: x["rule"].isNull()), lambda x: x["line"]), "\n"
            ),
            "n_words": F.size("words").cast("long"),
            "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
        }
    )
    removed = {
        f"n_{rule}_lines": _count_rule(rule)
        for rule in ("punctuation", "navigation", "boilerplate")
    }
    visible_left = F.char_length(F.regexp_replace("cleaned_text", SPACE + "+", ""))
    measured = {
        "cleaned_text": F.col("cleaned_text"),
        "n_words": F.col("n_words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.col("n_repeat_words"),
        "lost_chars": F.when(F.forall("judged", lambda x: x["rule"].isNull()), F.lit(0).cast("long")).otherwise(
            F.col("word_chars") - visible_left
        ),
        **removed,
    }
    # A generator keeps later filters on these columns above it; pushed below,
    # a filter would repeat all the work on the text once more.
    docs = docs.select("doc_id", *carried, F.inline(F.array(F.struct(*[value.alias(name) for name, value in measured.items()]))))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    docs = docs.withColumn("base_failed", base_failed)
    kept = ~F.col("base_failed") & (100 * F.col("lost_chars") <= max_lost_percent * F.col("word_chars"))
    return docs.select(
        "doc_id",
        "cleaned_text",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        *removed,
        "lost_chars",
        "base_failed",
        kept.alias("kept"),
        *carried,
    )
