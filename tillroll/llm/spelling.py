"""Spelling variants: words one edit apart, found with a permuterm index.

Each word gets an end mark and is rotated in every way, so that any one of its
characters comes last. Words that differ in that character alone share all
that precedes it, and a word that lacks it is that prefix itself. With the
rotations sorted, all words one edit apart at one place thus lie side by side
in a group that holds at most one word for each character, and one more. A
scan of the groups finds every neighbour without comparing all words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "\0"  # marks the end of a word, so words must not hold it
MIN_LENGTH = 6  # shorter words have too many neighbours that are words of their own
MIN_COUNT = 5
RATIO = 5  # how much more frequent the form of a misspelt word is


def words(docs: DataFrame, least_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id, word`` for each run of at least ``least_length`` Latin letters in ``docs(doc_id, text)``.

    A-Z become lower case, accented letters stay as they are. Null and empty
    texts have no words; repeated rows count again.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(rf"[a-zÀ-ÿ]{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def rotations(vocabulary: DataFrame) -> DataFrame:
    """``prefix, last, word, n``: each rotation of ``vocabulary(word, n)``, cut before its last character and whole.

    ``last`` is the character cut off; it is empty where the whole rotation is
    the prefix, for words that have one character more at this place.
    """
    place = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    head = F.substring("word", F.lit(1), F.col("at"))
    rotated = vocabulary.select("word", "n", place).withColumn(
        "rotation", F.concat(F.substring("word", F.col("at") + 1, F.length("word")), F.lit(END), head)
    )
    whole = F.struct(F.col("rotation").alias("prefix"), F.lit("").alias("last"))
    cut = F.struct(F.substring("rotation", F.lit(1), F.length("rotation") - 1).alias("prefix"), F.right("rotation", F.lit(1)).alias("last"))
    both = F.when(F.col("at") > 0, F.array(whole, cut)).otherwise(F.array(whole))
    return rotated.select(F.inline(both), "word", "n")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n``: how many words of ``vocabulary(word, n)`` are one edit away, and the most frequent.

    ``near`` is the first of equally frequent ones in code-point order. Words
    without a neighbour are left out. Words must be distinct.
    """
    ranked = Window.partitionBy("prefix").orderBy(F.desc("n"), "word")
    group = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("order"), F.col("word").alias("near"))
    # A letter added to a run of equal ones gives one word at several places; only the first of them counts.
    fresh = (F.col("last") != "") & (F.col("last") != F.right("prefix", F.lit(1)))
    shorter = F.max(F.when(F.col("last") == "", 1).otherwise(0)).over(group)
    scanned = rotations(vocabulary).select(
        "word",
        F.count("*").over(group).alias("members"),
        F.when(F.col("last") == "", F.count_if(fresh).over(group))
        .otherwise(F.count("*").over(group) - 1 - shorter + F.when(fresh, shorter).otherwise(0)).alias("found"),
        F.when(F.row_number().over(ranked) == 1, F.nth_value(entry, 2).over(group)).otherwise(F.first(entry).over(group)).alias("best"),
    )
    return scanned.where("members > 1").groupBy("word").agg(F.sum("found").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms(word, form)``, following forms to the last one; each round doubles the steps taken."""
    paths, moved = staged(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "forms"), True
    while moved:
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        paths = staged(
            paths.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")),
            "forms",
        )
        moved = not paths.where("open").isEmpty()
    return paths.drop("open")


def spelling_variants(
    found: DataFrame, least_length: int = MIN_LENGTH, least_count: int = MIN_COUNT, ratio: float = RATIO
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each frequent word among the occurrences ``found(word)``.

    ``n`` counts the occurrences and ``n_near`` the other frequent words that
    differ by one inserted, deleted or replaced character. ``form`` is the
    most frequent of these if it occurs at least ``ratio`` times as often as
    the word, else null; ``root`` is where following the forms ends, the word
    itself if it has none. Nulls and words shorter than ``least_length`` or
    rarer than ``least_count`` are left out; no words give no rows.
    """
    counted = found.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    vocabulary = staged(counted, "vocabulary")
    close: Column = F.col("near_n") >= ratio * F.col("n")
    judged = staged(
        vocabulary.join(near_words(vocabulary), "word", "left").select(
            "word", F.when(close, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(close, F.col("near_n")).alias("form_n"),
        ),
        "variants",
    )
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
