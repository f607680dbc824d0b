"""Near-duplicate documents by banded MinHash with odd sketches, confirmed on full shingle sets.

Documents with equal shingle sets are one class from the start. Each class has MinHash samples. They
are cut into bands, and classes that agree in a band are candidates. The samples are also folded
into a bitmap in which every sample flips one bit: the exclusive or of two bitmaps counts the
samples that differ, which tells candidates that cannot be similar enough from the rest without
their texts. The rest are compared on their full sets.

A band may hold a large share of all documents. So every member is first compared with the smallest
one only. Pairs between other members matter only where that left a band in several components. Then
each member outside the largest one is compared with its nearest candidates in other components. Links
found unite components, and turns with more candidates follow until none is left out.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.words import Words, hash_words, slices, split_words
from tillroll.session import run_dir
from tillroll.sinks.staging import stage

SHINGLE_WORDS = 5
#: Similarity from which documents are linked, in percent of the union of their sets.
LEAST_PERCENT = 75
BANDS, ROWS = 32, 4
#: 64-bit words of a bitmap.
SKETCH_WORDS = 8
#: Candidates whose estimated similarity is lower are not compared; far below what chance makes of 0.75.
LEAST_ESTIMATE = 0.55
#: Members of a band whose sketches are compared with each other at a time.
BLOCK_MEMBERS = 4000
#: Candidates that a member first gets from a band, and how many times more in each later turn.
NEAREST, WIDER = 2, 8
#: Share of compared pairs that must be links for such a turn to follow; otherwise all candidates do.
FRUITFUL = 0.01
#: Shingles of the texts that are compared in one bucket, about.
BUCKET_SHINGLES = 1 << 19

_DRAWN = np.random.default_rng(11)
_FACTORS = _DRAWN.integers(1 << 31, size=BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACES = _DRAWN.integers(1 << 62, size=SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """The set of each text, as sorted hashes of its shingles; a shorter text is one shingle."""
    hashes = hash_words(words.vocabulary).view(np.uint64)[words.codes]
    n = len(hashes) - SHINGLE_WORDS + 1
    rolled = np.zeros(max(n, 0), np.uint64)
    for i in range(SHINGLE_WORDS if n > 0 else 0):
        rolled += hashes[i : i + n] * _PLACES[i]
    rolled = _mix(rolled)
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(rolled[a : b - SHINGLE_WORDS + 1])
        elif b > a:
            yield _mix((hashes[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.array([b - a], np.uint64) * _PLACES[-1])
        else:
            yield hashes[:0]


def sketch(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The band keys and the odd sketch of a non-empty set."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max)
    short = (own >> np.uint64(32)).astype(np.uint32)  # processors multiply several of these at once
    for start in range(0, len(own), 1024):
        np.minimum(least, (_FACTORS[:, None] * short[start : start + 1024]).min(axis=1), out=least)
    numbered = _mix(least.astype(np.uint64) + np.arange(len(least), dtype=np.uint64) * _PLACES[0])
    bands = _mix((numbered.reshape(BANDS, ROWS) * _PLACES[:ROWS]).sum(axis=1))
    bits = np.bincount((numbered % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return bands.view(np.int64), np.packbits(bits.astype(np.uint8)).view(np.int64)


def _most_bits(estimate: float) -> int:
    """Bits in which two sketches may differ if their sets are estimated to be at least so similar."""
    n = 64 * SKETCH_WORDS
    return int(n / 2 * (1 - (1 - 2 / n) ** (2 * len(_FACTORS) * (1 - estimate))))


def _sketches(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                sizes, keys, bands, bits = [], [], [], []
                for own in shingle_sets(split_words(batch["text"][part], lower=True)):
                    sizes.append(len(own))
                    keys.append((own.sum(), _mix(own).sum()))
                    found = sketch(own) if len(own) else (None, None)
                    bands.append(found[0])
                    bits.append(found[1])
                low, high = (pa.array(np.array(k, np.uint64).view(np.int64)) for k in zip(*keys, strict=True))
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][part], pa.array(sizes, pa.int64()), low, high, pa.array(bands, longs), pa.array(bits, longs)],
                    ["id", "n_shingles", "low", "high", "bands", "bits"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_shingles bigint, low bigint, high bigint, bands array<bigint>, bits array<bigint>")


def _linked(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compare the pairs of a bucket on the full sets of its texts, each made once."""

    def run(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        sets = []
        for batch in texts.to_batches():
            for part in slices(batch["text"], 1 << 20):
                sets.extend(shingle_sets(split_words(batch["text"][part], lower=True)))
        # An id may stand for several texts; each of them counts.
        places = pd.DataFrame({"id": texts["id"].to_pandas(), "place": np.arange(len(sets))})
        found = pairs.select(["a", "b"]).to_pandas()
        for c in "ab":
            found = found.merge(places.rename(columns={"id": c, "place": f"in_{c}"}), on=c)
        similar = np.zeros(len(found), bool)
        for i, (x, y) in enumerate(zip(found["in_a"], found["in_b"], strict=True)):
            one, other = sets[x], sets[y]
            both = len(np.intersect1d(one, other, assume_unique=True))
            similar[i] = 100 * both >= percent * (len(one) + len(other) - both)
        linked = found.loc[similar, ["a", "b"]]
        return pa.table({c: pa.array(linked[c], pairs.schema.field(c).type) for c in "ab"})

    return run


def _confirmed(pairs: DataFrame, sizes: DataFrame, docs: DataFrame, folder: str, percent: int) -> tuple[DataFrame, DataFrame]:
    """The distinct pairs (``a``, ``b``), and those of them whose full sets are similar enough.

    Pairs are dealt to buckets by their first member, and by both where that one is in very many. So a
    text is sent once to each of a few buckets, however many pairs it is in.
    """
    pairs = stage(pairs.distinct(), f"{folder}/pairs")
    weighed = pairs.join(sizes.select(F.col("node").alias("b"), "n_shingles"), "b")
    loads = stage(weighed.groupBy("a").agg(F.sum("n_shingles").alias("load")), f"{folder}/loads")
    total = loads.agg(F.sum("load")).first()[0]
    if total is None:
        return pairs, pairs
    share = F.pmod(F.xxhash64("b"), F.ceil(F.col("load") / BUCKET_SHINGLES))
    bucket = F.pmod(F.xxhash64("a", share), F.lit(total // BUCKET_SHINGLES + 1))
    dealt = stage(pairs.join(loads, "a").select(bucket.alias("bucket"), "a", "b"), f"{folder}/dealt")
    one, other = (dealt.select(F.col("bucket").alias("place"), F.col(c).alias("id")) for c in "ab")
    texts = docs.join(one.unionByName(other).distinct(), "id").select("place", "id", "text")
    kind = docs.schema["id"].dataType.simpleString()
    found = texts.groupBy("place").cogroup(dealt.groupBy("bucket")).applyInArrow(_linked(percent), f"a {kind}, b {kind}")
    return pairs, stage(found.distinct(), f"{folder}/links")


def _remaining_pairs(members: DataFrame, most_bits: int, nearest: int) -> DataFrame:
    """Candidate pairs between the components that share a band; ``members``: band, node, bits, component.

    A member gets its ``nearest`` candidates of each block; ``more`` tells whether it has others.
    """
    sizes = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    split = sizes.groupBy("band").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("n").alias("members"), F.max_by("component", F.struct("n", "component")).alias("largest")
    ).filter("parts > 1")
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    own = members.join(split, "band").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    columns = ["band", "node", "bits", "component"]
    seeking = own.filter("component <> largest").select(*columns, F.col("block").alias("i"), F.explode(every).alias("j"), F.lit(True).alias("seeks"))
    rest = own.select(*columns, F.explode(every).alias("i"), F.col("block").alias("j"), F.lit(False).alias("seeks"))

    def compare(table: pa.Table) -> pa.Table:
        seeks = table["seeks"].to_numpy()
        # Unsigned, as NumPy counts the bits of a negative number's absolute value.
        bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)
        component = table["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        nodes = table["node"].combine_chunks()
        # Of equally near candidates the same ones are taken in every band.
        order = pd.util.hash_array(nodes.to_numpy(zero_copy_only=False), categorize=False) >> np.uint64(16)
        mine, others = np.flatnonzero(seeks), np.flatnonzero(~seeks)
        a, b, more = [], [], []
        for i in mine:
            differ = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.uint64)
            chosen = np.flatnonzero((differ <= most_bits) & (component[others] != component[i]))
            left = len(chosen) > nearest
            if left:
                rank = (differ[chosen] << np.uint64(48)) + order[others[chosen]]
                chosen = chosen[np.argpartition(rank, nearest - 1)[:nearest]]
            a.append(np.full(len(chosen), i))
            b.append(others[chosen])
            more.append(np.full(len(chosen), left))
        pairs = {c: nodes.take(pa.array(np.concatenate(x) if x else [], pa.int64())) for c, x in (("a", a), ("b", b))}
        return pa.table(pairs | {"more": pa.array(np.concatenate(more) if more else [], pa.bool_())})

    kind = members.schema["node"].dataType.simpleString()
    found = seeking.unionByName(rest).groupBy("band", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}, more boolean")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "more")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = LEAST_PERCENT, least_estimate: float = LEAST_ESTIMATE
) -> DataFrame:
    """One row per document with the component of documents it is linked to, directly or through others.

    Returns the id column, ``n_shingles`` (size of the set of five-word shingles, A-Z in lower case),
    ``component_id`` (the smallest id reached, the document's own included) and ``kept``, true for the
    document with that id. Texts without words have no shingles and are linked with nothing. Rows
    without an id are linked with nothing and kept. Rows that repeat an id count as one document.
    """
    folder = run_dir(docs.sparkSession, "near-dedup")
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    known = stage(_sketches(rows), f"{folder}/sketches")
    filled = known.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    key = ["n_shingles", "low", "high"]
    classes = stage(
        filled.groupBy(*key).agg(F.min("id").alias("node"), F.first("bands").alias("bands"), F.first("bits").alias("bits")), f"{folder}/classes"
    )
    most_bits = _most_bits(least_estimate)
    bands = classes.select("node", "bits", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("band", "a")
    bands = stage(bands.join(shared, "band"), f"{folder}/bands")
    firsts = bands.select("a").distinct().join(classes.select(F.col("node").alias("a"), F.col("bits").alias("first")), "a")
    pairs = bands.filter("a <> node").select("a", F.col("node").alias("b"), "bits").distinct().join(firsts, "a")
    differ = F.aggregate(F.zip_with("bits", "first", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    tried, links = _confirmed(pairs.filter(differ <= most_bits).select("a", "b"), classes, rows, f"{folder}/first", percent)

    # Equal sets are linked; so are equal ids with different texts, being one document.
    equal = filled.join(classes.select(*key, "node"), key).filter("id <> node").select(F.col("id").alias("a"), F.col("node").alias("b"))
    parts = components(links.unionByName(equal), f"{folder}/components")
    nearest, left = NEAREST, True  # the last turn leaves no candidate out
    while left:
        turn = f"{folder}/nearest-{nearest}"
        members = bands.join(parts, "node", "left").select("band", "node", "bits", F.coalesce("component", "node").alias("component"))
        near = stage(_remaining_pairs(members, most_bits, nearest), f"{turn}/candidates")
        left = not near.filter("more").isEmpty()
        pairs, links = _confirmed(near.select("a", "b").distinct().join(tried, ["a", "b"], "left_anti"), classes, rows, turn, percent)
        united = links.count()
        if united:
            parts = components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links), f"{turn}/components")
        tried, nearest = tried.unionByName(pairs), nearest * WIDER if united > FRUITFUL * pairs.count() else sys.maxsize
    found = known.join(parts, known["id"] == parts["node"], "left")
    component = F.coalesce("component", "id")
    return found.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )
