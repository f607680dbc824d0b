"""Words that occur together far more often than apart, found by prefix-free parsing.

Texts are cut into chunks at trigger words, chosen by their content alone, so a passage that many
documents share is cut the same way in each of them. Neighbouring chunks overlap by one word less than the
longest phrase, and a phrase belongs to the chunk in which it starts: it is whole there and counted once.
Spark counts equal chunks first; phrases are then counted inside distinct chunks, times the chunk's count.

A phrase can be frequent only if each pair of neighbouring words in it is. Pairs are therefore counted
first, by hash, and the frequent ones go into a bitmap of fixed size. Only phrases made of pairs in the
bitmap are written out and counted as text. The bitmap may let rare phrases through, which the exact counts
then drop; it never holds a frequent one back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import Ragged, hash_words, plain_text, slices, split_words
from tillroll.session import run_dir
from tillroll.sinks.staging import stage

#: One distinct word in so many starts a chunk.
TRIGGER = 32
#: ... and a chunk without a trigger ends after so many words.
LONGEST_CHUNK = 4096
#: Bits of the bitmap of frequent pairs, 8 MB. When more pairs are frequent, more rare phrases are counted in vain.
BITMAP_BITS = 26
#: Phrases of a language are ranked in so many parts before the best of all are.
PARTS = 64
#: Stands for every run of characters that no phrase crosses.
BREAK = "."
_BREAKS = r"[.,;:!?\x0A-\x0D]+"


def _chunk_starts(codes: np.ndarray, bounds: np.ndarray, trigger: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks start, and where the part of each ends that phrases are counted from."""
    first = np.zeros(len(codes) + 1, bool)
    first[:-1] = trigger[codes]
    first[bounds] = True
    starts = np.flatnonzero(first)
    sizes = np.diff(starts)
    parts = np.maximum(-(-sizes // LONGEST_CHUNK), 1)  # long stretches without a trigger are cut by length
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts[:-1], parts) + within * LONGEST_CHUNK
    return starts, np.append(starts[1:], len(codes))


def _chunks(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    overlap = longest - 1
    for batch in batches:
        for part in slices(batch["text"]):
            texts = pc.replace_substring_regex(plain_text(batch["text"][part]), _BREAKS, f" {BREAK} ")
            # Breaks after the last word make the overlap of a text's last chunk.
            after = pa.scalar(f" {BREAK}" * overlap, pa.large_string())
            words = split_words(pc.binary_join_element_wise(texts, after, pa.scalar("", pa.large_string())), lower=True)
            starts, ends = _chunk_starts(words.codes, words.bounds, hash_words(words.vocabulary) % TRIGGER == 0)
            owner = np.searchsorted(words.bounds, starts, side="right") - 1
            sizes = np.minimum(ends + overlap, words.bounds[owner + 1]) - starts
            flat = Ragged(words.codes, starts, sizes).take(np.arange(len(starts)))
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, words.vocabulary.cast(pa.string()).take(pa.array(flat)))
            yield pa.RecordBatch.from_arrays(
                [batch["lang"][part].take(pa.array(owner)), pc.binary_join(lists, " ")], ["lang", "chunk"]
            )


def _tokens(batch: pa.RecordBatch, overlap: int):
    """Words of a batch of chunks: codes, vocabulary, which are words, which may start a phrase, chunk of each."""
    words = split_words(batch["chunk"])
    chunk = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    real = ~pc.equal(words.vocabulary, BREAK).to_numpy(zero_copy_only=False)[words.codes]
    starts = real & (np.arange(len(words.codes)) < words.bounds[1:][chunk] - overlap)
    return words, chunk, real, starts


def _pair_hashes(words, chunk: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """A hash of each word with the next one and the language (the last word of all has none)."""
    hashed = hash_words(words.vocabulary).view(np.uint64)[words.codes]
    mixed = hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashed[1:] + languages.view(np.uint64)[chunk[:-1]]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _languages(batch: pa.RecordBatch) -> np.ndarray:
    encoded = batch["lang"].dictionary_encode()
    return hash_words(encoded.dictionary)[encoded.indices.to_numpy()]


def _count_pairs(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, chunk, real, starts = _tokens(batch, longest - 1)
        pairs = _pair_hashes(words, chunk, _languages(batch))[starts[:-1] & real[1:]]
        times = batch["times"].to_numpy()[chunk[:-1][starts[:-1] & real[1:]]]
        found, which = np.unique(pairs, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(np.bincount(which, times, len(found)).astype(np.int64))], ["pair", "n"]
        )


def _bitmap(pairs: DataFrame) -> np.ndarray:
    """The pairs as bits: at most 2^20 rows of 64 bits reach the driver, however many pairs there are."""
    bit = F.pmod(F.col("pair"), F.lit(1 << BITMAP_BITS))
    rows = pairs.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(pair, {1 << BITMAP_BITS}) & 63 as int))")).alias("bits")
    ).toArrow()
    bits = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def _count_phrases(batches: Iterator[pa.RecordBatch], longest: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, chunk, real, starts = _tokens(batch, longest - 1)
        hashes = _pair_hashes(words, chunk, _languages(batch)) & np.uint64((1 << BITMAP_BITS) - 1)
        linked = np.zeros(len(words.codes), bool)
        linked[:-1] = real[:-1] & real[1:] & ((frequent[(hashes >> np.uint64(6)).astype(np.int64)] >> (hashes & np.uint64(63))) & np.uint64(1)).astype(bool)
        languages = batch["lang"].dictionary_encode()
        times, vocabulary = batch["times"].to_numpy(), words.vocabulary
        at, label = np.flatnonzero(starts), languages.indices.to_numpy()[chunk[starts]]
        text, language = None, None
        for size in range(1, longest + 1):
            if size > 1:  # phrases of this size go on from those a word shorter
                on = linked[at + size - 2]
                at, label = at[on], which[on]
            found, which = np.unique(label * len(vocabulary) + words.codes[at + size - 1], return_inverse=True)
            last = vocabulary.take(pa.array(found % len(vocabulary)))
            before = pa.array(found // len(vocabulary))
            text = last if text is None else pc.binary_join_element_wise(text.take(before), last, pa.scalar(" ", last.type))
            language = (languages.dictionary if language is None else language).take(before)
            n = np.bincount(which, times[chunk[at]], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [language.cast(pa.string()), text.cast(pa.string()), pa.array(np.full(len(found), size, np.int32)), pa.array(n)],
                ["lang", "phrase", "words", "n"],
            )


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, folder: str | None = None) -> DataFrame:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences per language, and every word.

    ``docs`` has ``text`` and ``lang``; a null text counts as empty and a null language as ``und``.
    A-Z are lower-cased. Phrases do not cross ``.,;:!?`` or the end of a line. An empty table gives no
    rows. Returns ``lang``, ``phrase`` (words joined by a space), ``words`` and ``n``, written under ``folder``.
    """
    folder = folder or run_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("string"))
    chunks = texts.mapInArrow(lambda rows: _chunks(rows, longest), "lang string, chunk string")
    chunks = stage(chunks.groupBy("lang", "chunk").agg(F.count(F.lit(1)).alias("times")), f"{folder}/chunks")
    pairs = chunks.mapInArrow(lambda rows: _count_pairs(rows, longest), "pair long, n long")
    frequent = _bitmap(pairs.groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))
    phrases = chunks.mapInArrow(
        lambda rows: _count_phrases(rows, longest, frequent), "lang string, phrase string, words int, n long"
    )
    counted = phrases.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return stage(counted.filter((F.col("n") >= least) | (F.col("words") == 1)), f"{folder}/phrases")


def _slice(phrase: Column, start: Column, size: Column) -> Column:
    """``size`` words of a phrase from word ``start`` (from 1) on."""
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def collocations(phrases: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language among counted phrases of two words or more.

    A phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r`` times, scores
    ``floor(1000000 * a * a / (l * r))``; the cut with the lowest score counts, the first one at a tie. A phrase
    that lies inside a longer one at least half as frequent is left out. Equal scores rank by ``a``, then by
    phrase. ``n`` is the number of words of the language. Scores are computed exactly.
    """
    frequent = phrases.filter(F.col("n") >= least)
    known = frequent.select("lang", F.col("phrase").alias("_part"), F.col("n").alias("_n"))
    candidates = frequent.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("_first", _slice(F.col("phrase"), F.lit(1), F.col("k")))
    cuts = cuts.withColumn("_rest", _slice(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k")))
    cuts = cuts.join(known.select("lang", F.col("_part").alias("_first"), F.col("_n").alias("l")), ["lang", "_first"])
    cuts = cuts.join(known.select("lang", F.col("_part").alias("_rest"), F.col("_n").alias("r")), ["lang", "_rest"])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")}
    cuts = cuts.withColumn("_above", wide["a"] * wide["a"] * 1_000_000).withColumn("_below", wide["l"] * wide["r"])
    scored = cuts.withColumn("score", F.expr("_above div _below")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("_cut")
    )
    longer = candidates.filter("words > 2").withColumn("_size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    longer = longer.withColumn("_start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("_size") + 1)))
    inside = longer.groupBy("lang", _slice(F.col("phrase"), F.col("_start"), F.col("_size")).alias("phrase")).agg(
        F.max("a").alias("_longer")
    )
    free = scored.join(inside, ["lang", "phrase"], "left").filter("_longer IS NULL OR 100 * _longer < 50 * a")
    order = [F.desc("_cut.score"), F.desc("a"), "phrase"]
    # Ranked in parts first, so that one language with most of the phrases is no task of its own.
    best = free.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for by in (["lang", "_part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long")
        best = best.withColumn("rank", rank).filter(F.col("rank") <= top)
    sizes = phrases.filter("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")
