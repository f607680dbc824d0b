"""Spelling variants: words one edit apart, found by permuted rotations, and the form each belongs to.

A word is closed by an end mark and rotated. Skipping one character and starting behind it leaves the rest of
the word as a text that every word with another character in that place shares. A word that lacks the character
altogether has this text as one of its own rotations. So all neighbours of a word meet under shared
rotations, without any pair being tried. Words under one rotation differ only in the skipped character,
so there are at most as many as there are characters, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import plain_text, slices, split_words
from tillroll.session import run_dir
from tillroll.sinks.staging import stage

#: Bytes of text that are split into words at a time.
SLICE_BYTES = 2 << 20
#: Closes a word; no word may contain it.
END = "\x00"
#: What words are made of: Latin letters with and without accents.
LETTERS = "A-Za-zÀ-ÿ"


def _count(batches: Iterator[pa.RecordBatch], least_length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"], SLICE_BYTES):
            words = split_words(pc.replace_substring_regex(plain_text(batch["text"][part]), f"[^{LETTERS}]+", " "), lower=True)
            long = pc.greater_equal(pc.utf8_length(words.vocabulary), least_length).to_numpy(zero_copy_only=False)
            n = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield pa.RecordBatch.from_arrays([words.vocabulary.filter(pa.array(long)).cast(pa.string()), pa.array(n[long])], ["word", "n"])


def word_counts(docs: DataFrame, least_length: int = 5, least: int = 3) -> DataFrame:
    """How often each word of at least ``least_length`` characters occurs, if ``least`` times or more.

    Words are runs of Latin letters in ``text``, with A-Z lower-cased; a null text has none.
    """
    counted = docs.select(F.col("text").cast("string")).mapInArrow(lambda rows: _count(rows, least_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _rotations(words: DataFrame) -> DataFrame:
    """Every rotation of every word, whole (``skipped`` empty) and with each of its characters skipped."""
    size = F.length("word")
    at = F.explode(F.sequence(F.lit(0), size)).alias("_at")
    turned = words.select("n", "word", at)
    before, after = F.expr("substring(word, 1, _at)"), F.expr("substring(word, _at + 1)")
    whole = F.struct(F.concat(after, F.lit(END), before).alias("rotation"), F.lit("").alias("skipped"))
    rest = F.expr("substring(word, _at + 2)")
    holed = F.struct(F.concat(rest, F.lit(END), before).alias("rotation"), F.expr("substring(word, _at + 1, 1)").alias("skipped"))
    both = F.when(F.col("_at") < F.length("word"), F.array(whole, holed)).otherwise(F.array(whole))
    return turned.select("n", F.explode(both).alias("_r")).select("_r.rotation", "_r.skipped", "n")


def near_words(words: DataFrame) -> DataFrame:
    """For each word with neighbours: how many there are (``n_near``), and the most frequent one.

    Neighbours differ by one inserted, deleted or replaced character. ``words`` holds distinct ``word``
    values with their counts ``n``. The most frequent neighbour (at a tie the first in code-point order)
    comes as ``near`` and ``near_n``.
    """
    groups = _rotations(words).groupBy("rotation").agg(F.collect_list(F.struct("skipped", "n")).alias("_found"))
    groups = groups.filter(F.size("_found") > 1)
    parts = F.split("rotation", END)
    groups = groups.select(
        F.transform("_found", lambda m: F.struct(
            (-m["n"]).alias("order"), F.concat(parts[1], m["skipped"], parts[0]).alias("word"), m["skipped"].alias("skipped"),
        )).alias("_found"),
        # A repeated letter can be dropped in several places with one result. Only the first place counts.
        F.substring(parts[1], -1, 1).alias("_previous"),
    )

    def meets(a, b):
        """Whether two words of a group are counted as neighbours here."""
        repeated = ((a["skipped"] == "") & (b["skipped"] == F.col("_previous"))) | ((b["skipped"] == "") & (a["skipped"] == F.col("_previous")))
        return (a["skipped"] != b["skipped"]) & ~repeated

    each = groups.select(F.explode("_found").alias("_word"), "_found", "_previous").select(
        "_word.word", F.filter("_found", lambda other: meets(F.col("_word"), other)).alias("_near")
    )
    return each.filter(F.size("_near") > 0).groupBy("word").agg(
        F.sum(F.size("_near")).alias("n_near"), F.min(F.array_min(F.transform("_near", lambda m: F.struct(m["order"], m["word"])))).alias("_best")
    ).select("word", "n_near", F.col("_best.word").alias("near"), (-F.col("_best.order")).alias("near_n"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """Follow (``word``, ``form``) to the last form; each round doubles the steps taken."""
    roots, turn = stage(forms.select("word", F.col("form").alias("root")), f"{folder}/roots-0"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = roots.join(further, "root", "left")
        turn += 1
        longer = stage(joined.select("word", F.coalesce("_next", "root").alias("root"), F.isnotnull("_next").alias("_moved")), f"{folder}/roots-{turn}")
        if longer.filter("_moved").isEmpty():
            return roots
        roots = longer.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = 2, folder: str | None = None) -> DataFrame:
    """Each word with the more frequent spelling it is a variant of, and the root of that chain.

    A word's ``form`` is its most frequent neighbour, if that occurs at least ``ratio`` times as often, else
    null. ``root`` is the last word of the chain of forms, or the word itself. A chain gets more frequent
    with every step, so it never turns back, and its length is bounded by the logarithm of the largest count.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``; an empty table gives none.
    """
    folder = folder or run_dir(words.sparkSession, "spelling")
    words = stage(words.select("word", "n"), f"{folder}/words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    near = stage(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"),
    ), f"{folder}/near")
    roots = _roots(near.filter("form IS NOT NULL"), folder)
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
