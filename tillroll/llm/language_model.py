"""Scores of texts under a probabilistic suffix tree of words, learned from the corpus itself.

The tree's root is the distribution of single words. A deeper state is a context of one or more
preceding words; it is kept only if the words that follow it diverge enough from those that follow
its longest kept suffix. A word is scored in the state of the longest kept suffix of its history;
words that a state does not list get their probability from the suffix state, scaled so that every
state's distribution sums to one. All words that training never saw are one event, whose
probability is estimated from the words seen once and twice.

The tree grows with the corpus and stays distributed. Texts are dealt into blocks. Each block sends
its distinct words and runs of words to the buckets of their hashes, where they are counted, and gets
back those that are known; it is scored with them. Blocks and buckets exchange whole lists of hashes,
which take far less room than a row for each. A run of three or more words is counted only if both
shorter runs in it are frequent, as it cannot be so otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import Words, hash_words, slices, split_words
from tillroll.session import run_dir
from tillroll.sinks.staging import stage

#: Bytes of text in a block.
BLOCK_BYTES = 16 << 20
#: Bytes of text in which runs are looked for at a time.
SLICE_BYTES = 2 << 20
#: Runs are counted in so many buckets, or in as many as there are blocks.
BUCKETS = 256
#: Words before a word that may form its context.
DEPTH = 2
#: A state lists a next word if the two occur together so often.
LEAST_COUNT = 5

#: The key under which the ends of texts are counted; an end also stands before each first word.
_END = 0


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands in the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _before(values: np.ndarray, first: object) -> np.ndarray:
    """For each token, the value of the token before it."""
    return np.concatenate([np.array([first], values.dtype), values[:-1]])


def _follow(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The key of a run, from those of the run without its last token and of the run without its first."""
    x = context.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) + suffix.view(np.uint64)).view(np.int64)


def _runs(words: Words, length: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Keys of the runs of 1 to ``length`` tokens that end at each token, which of them lie in one text, and the ends.

    Tokens are each text's words, then its end. The end of the text before stands for a text's start.
    """
    ends = words.bounds[1:] + np.arange(len(words.bounds) - 1)
    tokens = np.full(len(words.codes) + len(ends), _END, np.int64)
    is_end = np.zeros(len(tokens), bool)
    is_end[ends] = True
    tokens[~is_end] = hash_words(words.vocabulary)[words.codes]
    keys, whole = [tokens], [np.ones(len(tokens), bool)]
    for n in range(2, length + 1):
        keys.append(_follow(_before(keys[-1], _END), keys[-1]))
        whole.append(whole[0] if n == 2 else _before(whole[-1] & ~is_end, False))
    return keys, whole, is_end


def _learned(chunk: pa.RecordBatch, part: slice, words: Words) -> np.ndarray:
    """For each token, 1 if its text is learned from."""
    return np.repeat(chunk["learned"][part].to_numpy(zero_copy_only=False).astype(np.int8), np.diff(words.bounds) + 1)


def _sum(found: list[pa.Table], by: list[str]) -> pa.Table:
    """The tables as one, with ``n`` summed for equal ``by``."""
    return pa.concat_tables(found).group_by(by, use_threads=False).aggregate([("n", "sum")]).rename_columns([*by, "n"])


def _done(tables: list[pa.Table]) -> pa.Table:
    """The tables as one; memory that is free by now goes back to the system, as the next group may be another worker's."""
    pa.default_memory_pool().release_unused()
    return pa.concat_tables(tables)


def _lists(group: np.ndarray, columns: dict[str, pa.Array]) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """The distinct groups in order, and the values of each column as one list per group."""
    # Narrow numbers are sorted by radix.
    order = np.argsort(group.astype(np.min_scalar_type(int(group.max(initial=0)))), kind="stable")
    groups, starts = np.unique(group[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    return groups, {name: pa.ListArray.from_arrays(offsets, values.take(pa.array(order))) for name, values in columns.items()}


def _flat(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """The values of all lists of a column one after the other."""
    return pc.list_flatten(table[name]).to_numpy(**({} if isinstance(table, pa.Table) else {"zero_copy_only": False}))


def _send(block: int, length: int, runs: pa.Table, buckets: int) -> pa.Table:
    """A row for each bucket with its share of a block's runs, which have their ``key`` or what it is made from."""
    keys = runs["key"].to_numpy() if "key" in runs.column_names else _follow(runs["context"].to_numpy(), runs["suffix"].to_numpy())
    where, lists = _lists(keys % buckets, {c: runs[c].combine_chunks() for c in runs.column_names})
    none = pa.nulls(len(where), pa.list_(pa.int64()))
    return pa.table({
        "bucket": where, "length": np.full(len(where), length, np.int32), "block": np.full(len(where), block, np.int64),
        **{c: lists.get(c, none) for c in ("key", "n", "context", "suffix")},
    })


_SENT = "bucket bigint, length int, block bigint, key array<bigint>, n array<bigint>, context array<bigint>, suffix array<bigint>"


def _ask(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """The distinct words and pairs of a block, and how often its learned texts hold them."""

    def run(table: pa.Table) -> pa.Table:
        found = {1: [], 2: []}
        for chunk in table.to_batches():
            for part in slices(chunk["text"], SLICE_BYTES):
                words = split_words(chunk["text"][part], lower=True)
                learned = _learned(chunk, part, words)
                single, pairs = _runs(words, 2)[0]
                found[1].append(_sum([pa.table({"key": single, "n": learned})], ["key"]))
                found[2].append(pa.table({"key": pairs, "n": learned}))  # few repeat in a slice
        block = table["block"][0].as_py()
        return _done([_send(block, length, _sum(found.pop(length), ["key"]), buckets) for length in (1, 2)])

    return run


def _count(least: int) -> Callable[[pa.Table], pa.Table]:
    """For each block, which of its runs in a bucket are known, and how often all blocks together hold them.

    Known are words that were learned from and longer runs with ``least`` occurrences. One of the blocks
    that hold a run is its ``home``; context and suffix are null elsewhere.
    """

    def run(table: pa.Table) -> pa.Table:
        out = []
        for length in pc.unique(table["length"]).to_pylist():
            part = table.filter(pc.equal(table["length"], length))
            made = part["key"].null_count == len(part)
            keys = _follow(_flat(part, "context"), _flat(part, "suffix")) if made else _flat(part, "key")
            order = np.argsort(keys)
            keys = keys[order]
            home = np.append(True, keys[1:] != keys[:-1])
            starts = np.flatnonzero(home)
            times = np.repeat(np.add.reduceat(_flat(part, "n")[order], starts), np.diff(np.append(starts, len(keys))))
            kept = np.flatnonzero(times >= (1 if length == 1 else least))
            block = np.repeat(part["block"].to_numpy(), pc.list_value_length(part["n"]).to_numpy())[order][kept]
            columns = {"key": pa.array(keys[kept]), "n": pa.array(times[kept]), "home": pa.array(home[kept])}
            if made:
                columns |= {c: pa.array(_flat(part, c)[order][kept], mask=~home[kept]) for c in ("context", "suffix")}
            blocks, lists = _lists(block, columns)
            none = pa.nulls(len(blocks), pa.list_(pa.int64()))
            out.append(pa.table({
                "bucket": np.full(len(blocks), table["bucket"][0].as_py()), "length": np.full(len(blocks), length, np.int32), "block": blocks,
                **{c: lists.get(c, none) for c in ("key", "n", "context", "suffix")}, "home": lists["home"],
            }))
        return _done(out)

    return run


def _known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each known run once, from its home."""
    for batch in batches:
        home = pc.list_flatten(batch["home"])
        length = np.repeat(batch["length"].to_numpy(), pc.list_value_length(batch["key"]).to_numpy())
        none = pa.nulls(len(home), pa.int64())
        columns = [pc.list_flatten(batch[c]) for c in ("key", "n", "context", "suffix")]
        columns = [c if len(c) else none for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array(length), *columns], ["length", "key", "n", "context", "suffix"]).filter(home)


def _extend(length: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Runs of ``length`` tokens whose two shorter runs are frequent, named by the keys of both.

    The frequent pairs come with them, each from its home.
    """

    def run(table: pa.Table, frequent: pa.Table) -> pa.Table:
        known = _flat(frequent, "key")
        order = np.argsort(known)
        known, times, home = known[order], _flat(frequent, "n")[order], _flat(frequent, "home")[order].astype(bool)
        found, names = {2: [], length: []}, ["context", "suffix"]
        for chunk in table.to_batches():
            for part in slices(chunk["text"], SLICE_BYTES):
                words = split_words(chunk["text"][part], lower=True)
                learned = _learned(chunk, part, words)
                keys, whole, _ = _runs(words, length)
                at, seen = _find(known, keys[length - 2])
                seen &= whole[length - 2]
                chosen = [(length, np.flatnonzero(seen & _before(seen, False) & whole[length - 1]), learned)]
                if length == 3 and len(known):
                    # Their number is known: it is sent once.
                    first = np.flatnonzero(seen & home[at])
                    first = first[np.unique(at[first], return_index=True)[1]]
                    home[at[first]] = False
                    chosen.append((2, first, times[at]))
                for n, used, count in chosen:
                    found[n].append(pa.table({
                        "context": _before(keys[n - 2], _END)[used], "suffix": keys[n - 2][used], "n": count[used],
                    }))
        block = table["block"][0].as_py() if len(table) else 0
        empty = _send(block, length, pa.table({c: pa.array([], pa.int64()) for c in [*names, "n"]}), buckets)
        return _done([empty, *(_send(block, n, _sum(found.pop(n), names), buckets) for n in (2, length) if found.get(n))])

    return run


def _weigh(asked: pa.Table, states: pa.Table) -> pa.Table:
    """The states among the runs of each block in a bucket, with their weights."""
    order = np.argsort(states["key"].to_numpy())
    known, weights = (states[c].to_numpy()[order] for c in ("key", "weight"))
    keys = _flat(asked, "key")
    at, seen = _find(known, keys)
    block = np.repeat(asked["block"].to_numpy(), pc.list_value_length(asked["key"]).to_numpy())
    blocks, lists = _lists(block[seen], {"key": pa.array(keys[seen]), "weight": pa.array(weights[at[seen]], pa.float64())})
    return pa.table({"block": pa.array(blocks, pa.int64()), **lists})


def _grow(grams: DataFrame, counts: DataFrame, before: DataFrame, total: int) -> tuple[DataFrame, DataFrame]:
    """Keep the contexts whose next words diverge from those of their suffix.

    ``grams`` has the ``key``, ``context``, ``suffix`` and ``n`` of frequent runs, ``counts`` the ``n`` of
    each context, and ``before`` the chance ``p`` of each suffix's last word. Returns the states
    (``context``, ``weight`` of the suffix state) and the chance of each run's last word.
    """
    own = grams.join(before.select(F.col("key").alias("suffix"), F.col("p").alias("before")), "suffix")
    often = F.col("n") - 0.5
    sums = own.groupBy("context").agg(
        F.count("n").alias("listed"), F.sum(often).alias("often"), F.sum("before").alias("before"),
        F.sum(often * F.log(often / F.col("before"))).alias("gain"),
    )
    times = counts.select(F.col("key").alias("context"), F.col("n").alias("times"))
    rest = 1 - F.col("often") / F.col("times")
    rest_before = F.greatest(1 - F.col("before"), F.lit(1e-12))
    gain = F.col("gain") - F.col("often") * F.log("times") + F.col("times") * rest * F.log(rest / rest_before)
    kept = sums.join(times, "context").filter(gain > 0.5 * (F.col("listed") + 1) * float(np.log(total)))
    states = kept.select("context", "times", (rest / rest_before).alias("weight"))
    chances = own.join(states, "context", "left").select("key", F.coalesce(often / F.col("times"), "before").alias("p"))
    return states.select("context", "weight"), chances


def score_texts(
    docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", depth: int = DEPTH,
    least_count: int = LEAST_COUNT, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every whole text, learning from the rows where ``learn`` is true.

    A text's tokens are its words, A-Z in lower case, and one end. Returns the id column,
    ``learned`` (boolean), ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) over single tokens) and ``score``
    (log10 of the text's probability under the tree). A null text is an empty one: its end alone is
    scored. Null ids stay null, repeated rows count and are scored each. Without any row to learn
    from, every token is the one unseen event and all scores are 0.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "language-model")
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    rows = docs.select(docs[id_column].alias("id"), F.coalesce(learn, F.lit(False)).alias("learned"), text.alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    blocks = size // block_bytes + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))

    buckets = max(BUCKETS, blocks)
    counted = f"{_SENT}, home array<boolean>"
    known_runs = "length int, key bigint, n bigint, context bigint, suffix bigint"
    asked = dealt.groupBy("block").applyInArrow(_ask(buckets), _SENT)
    found = stage(asked.groupBy("bucket").applyInArrow(_count(least_count), counted), f"{folder}/found")
    known = stage(found.mapInArrow(_known, known_runs), f"{folder}/known")
    single = known.filter("length = 1")
    total, distinct, once, twice = single.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    discount = once / (once + 2 * twice) if once and twice else 0.5

    counts, frequent, grams = known.select("length", "key", "n"), found.filter("length = 2"), {}
    for length in range(3, max(depth, 2) + 2):
        longer = dealt.groupBy("block").cogroup(frequent.select("block", "key", "n", "home").groupBy("block"))
        longer = longer.applyInArrow(_extend(length, buckets), _SENT)
        longer = stage(longer.groupBy("bucket").applyInArrow(_count(least_count), counted), f"{folder}/found-{length}")
        runs = stage(longer.mapInArrow(_known, known_runs), f"{folder}/known-{length}")
        for n in {2, length} if length == 3 else {length}:
            grams[n] = runs.filter(F.col("length") == n).drop("length")
        frequent = longer.filter(F.col("length") == length)
        found = found.unionByName(frequent)
        counts = counts.unionByName(runs.filter(F.col("length") == length).select("length", "key", "n"))

    chances, states = single.select("key", ((F.col("n") - discount) / max(total, 1)).alias("p")), []
    for length in range(2, max(depth, 1) + 2):
        kept, chances = _grow(grams[length], counts.filter(F.col("length") == length - 1), chances, max(total, 2))
        chances = stage(chances, f"{folder}/chances-{length}")
        states.append(kept.select(F.pmod("context", F.lit(buckets)).alias("bucket"), F.col("context").alias("key"), "weight"))
    states = reduce(DataFrame.unionByName, states)
    weights = found.filter(F.col("length") <= depth).select("bucket", "block", "key").groupBy("bucket").cogroup(states.groupBy("bucket"))
    weights = stage(weights.applyInArrow(_weigh, "block bigint, key array<bigint>, weight array<double>"), f"{folder}/weights")

    def score(table: pa.Table, tree: pa.Table) -> pa.Table:
        runs, states = tree.filter(pc.is_valid(tree["n"])), tree.filter(pc.is_valid(tree["weight"]))
        order = np.argsort(_flat(runs, "key"))
        known, times = (_flat(runs, c)[order] for c in ("key", "n"))
        weights = np.full(len(known), np.nan)
        weights[_find(known, _flat(states, "key"))[0]] = _flat(states, "weight")

        def look_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """How often each run occurs, and its weight if it is a state (else not a number)."""
            at, seen = _find(known, keys)
            if not len(known):
                return np.zeros(len(keys), np.int64), np.full(len(keys), np.nan)
            return np.where(seen, times[at], 0), np.where(seen, weights[at], np.nan)

        out = []
        for chunk in table.to_batches():
            for part in slices(chunk["text"], SLICE_BYTES):
                words = split_words(chunk["text"][part], lower=True)
                keys, whole, is_end = _runs(words, depth + 1)
                place = np.full(len(is_end), len(words.vocabulary))
                place[~is_end] = words.codes
                c, weight = look_up(np.append(hash_words(words.vocabulary), _END))
                base = np.log10((c + 0.5) / (total + 0.5 * (distinct + 1)))[place]
                unseen = discount * distinct / total if total else 1.0
                value = np.log10(np.where(c > 0, (c - discount) / max(total, 1), unseen))[place]
                n, state, first = c[place], weight[place], (c[-1], weight[-1])
                for key, within in zip(keys[1:], whole[1:], strict=True):
                    context, scale = _before(n, first[0]), _before(state, first[1])
                    used = np.flatnonzero(within & (context > 0) & (n > 0))
                    n, state, first = np.zeros(len(key), np.int64), np.full(len(key), np.nan), (0, np.nan)
                    n[used], state[used] = look_up(key[used])
                    kept = np.flatnonzero(within & ~np.isnan(scale))
                    listed = np.log10(np.maximum(n[kept] - 0.5, 0.5) / context[kept])
                    value[kept] = np.where(n[kept] > 0, listed, np.log10(scale[kept]) + value[kept])
                starts = np.concatenate([[0], np.flatnonzero(is_end)[:-1] + 1])
                sums = [np.add.reduceat(x, starts) for x in ((c > 0)[place].astype(np.int64), base, value)]
                out.append(pa.table({
                    "id": chunk["id"][part], "learned": chunk["learned"][part], "n_tokens": np.diff(words.bounds) + 1,
                    "n_known": sums[0], "train_tokens": np.full(len(starts), total), "base_score": sums[1], "score": sums[2],
                }))
        return _done(out)

    answers = found.select("block", "key", "n").unionByName(weights, allowMissingColumns=True)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
    return scored.withColumnRenamed("id", id_column)
