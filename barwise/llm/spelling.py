"""Spelling variants of words, found by permuterm rotations.

A word and a mark at its end are written as a ring and read from every letter on, which brings any
letter of the word to the end. Words that differ in one letter have rotations that agree in all but
that last letter, and a word with one letter more has a rotation that continues one of the shorter
word's. So after sorting, neighbours stand together in the group of one prefix. A group holds the
words that differ in one place, at most one for each letter of the alphabet and one without it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import run_dir
from barwise.sources import sinks

#: Letters from A to Z and of the Latin-1 block, with its two signs for times and division.
LETTER = "[A-Za-zÀ-ÿ]"
MARK = "$"
MIN_LENGTH, MIN_COUNT, RATIO = 7, 2, 10


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_in(docs: DataFrame, shortest: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, word) for each run of at least ``shortest`` letters in ``text``, A to Z lower-cased; null texts have none."""
    found = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"{LETTER}{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word"))


def rotations(words: DataFrame) -> DataFrame:
    """Each word of (word, n) under the prefixes where its neighbours are.

    ``whole`` rows stand under a full rotation, where words with one letter more are; the others under
    a rotation without its last letter. Dropping either of two equal letters side by side gives the
    same word, so only the first of them is ``longer``, for words that lack it.
    """
    at = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    placed = words.select("word", "n", F.length("word").alias("size"), at)
    head, tail = F.col("word").substr(F.lit(1), F.col("at")), F.col("word").substr(F.col("at") + 1, F.col("size"))
    rest = F.col("word").substr(F.col("at") + 2, F.col("size"))
    letter, before = F.col("word").substr(F.col("at") + 1, F.lit(1)), F.col("word").substr(F.col("at"), F.lit(1))
    first = (F.col("at") == 0) | (letter != before)
    kinds = F.array(F.struct(F.concat(tail, F.lit(MARK), head).alias("prefix"), F.lit(True).alias("whole"), F.lit(False).alias("longer")),
                    F.struct(F.concat(rest, F.lit(MARK), head).alias("prefix"), F.lit(False).alias("whole"), first.alias("longer")))
    # nothing can be left out after the last letter
    kinds = F.when(F.col("at") < F.col("size"), kinds).otherwise(F.slice(kinds, 1, 1))
    return placed.select("word", "n", F.inline(kinds))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, best) of the words of (word, n) with others one insertion, deletion or replacement away.

    ``best`` is the most frequent of them, the first in code-point order on a tie, as (less, word) with
    ``less`` the negative count.
    """
    group = Window.partitionBy("prefix")
    name = F.struct((-F.col("n")).alias("less"), "word")
    whole, longer, same = F.col("whole"), F.col("longer"), ~F.col("whole")
    near = rotations(words).withColumn("members", F.count("*").over(group)).where("members > 1")
    in_order = group.orderBy("whole", F.desc("n"), "word")
    near = near.withColumns({
        "n_same": F.count_if(same).over(group), "n_longer": F.count_if(longer).over(group),
        "shorter": F.min(F.when(whole, name)).over(group), "best_longer": F.min(F.when(longer, name)).over(group),
        "best_same": F.min(F.when(same, name)).over(group), "next": F.lead(F.when(same, name)).over(in_order)})
    replaced = F.when(F.col("best_same.word") == F.col("word"), F.col("next")).otherwise(F.col("best_same"))
    shorter = F.when(longer, F.col("shorter"))
    count = F.when(whole, F.col("n_longer")).otherwise(F.col("n_same") - 1 + shorter.isNotNull().cast("int"))
    best = F.when(whole, F.col("best_longer")).otherwise(F.least(replaced, shorter))
    return near.select("word", count.alias("near"), best.alias("best")).where("near > 0").groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) of the words of (word, form): where their forms lead in the end. Forms must not run in a circle."""
    folder = run_dir(forms.sparkSession, "spelling-roots")
    known = sinks.write_and_read(forms.select("word", F.col("form").alias("root")), folder)
    while True:
        further = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if known.join(further, "root", "left_semi").isEmpty():
            return known
        known = sinks.write_and_read(known.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), folder)


def variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Per frequent word: word, n, n_near, form, form_n, root.

    ``words`` has a row (word) for each occurrence; null words and other columns do not count. Words of
    at least ``MIN_LENGTH`` letters that occur ``MIN_COUNT`` times take part. Two are near if one
    inserted, deleted or replaced letter makes them equal. ``form`` is the most frequent near word if it
    occurs ``ratio`` times as often, else null, and ``root`` where forms lead from word to word.
    """
    counted = words.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)
    counted = sinks.write_and_read(counted, run_dir(words.sparkSession, "spelling-words"))
    near = counted.join(neighbours(counted), "word", "left")
    is_form = -F.col("best.less") >= ratio * F.col("n")
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"),
                       F.when(is_form, -F.col("best.less")).alias("form_n"))
    near = sinks.write_and_read(near, run_dir(words.sparkSession, "spelling-neighbours"))
    return near.join(roots(near.where("form IS NOT NULL")), "word", "left").withColumn("root", F.coalesce("root", "word"))
