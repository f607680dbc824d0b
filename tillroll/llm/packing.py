"""Best-fit packing of tokenized documents into sequences of a fixed number of tokens.

Documents and gaps are matched in bulk-synchronous rounds. Spark sorts the pieces of documents by
length, longest first, so that a round is one run of pieces of equal length. All pieces of a round
look for their successor among the gaps, the smallest gap that holds them; pieces that want the
same gap are told apart by rank; the gaps shrink and the next round begins. Pieces of equal length
are interchangeable, and so are sequences with equal gaps, so both are held as runs (at most one
round for each length up to the limit, whatever the number of documents), and one last pass gives
every piece the place that its rank has in its run.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bpe import BytePairs, TextEncoder
from tillroll.operators.keys import dense_key
from tillroll.session import run_dir
from tillroll.sinks.staging import stage

SEQUENCE_TOKENS = 4096
#: The id that is put after the last token of every document.
END_ID = 1


def token_pieces(
    docs: DataFrame, vocabulary_json: str, limit: int = SEQUENCE_TOKENS, end_id: int = END_ID,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The pieces of every document: its token ids and ``end_id``, cut only where longer than ``limit``.

    Returns the id column, ``piece`` (from 0), ``start`` (ids of the document before the piece),
    ``length`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers). A null or
    empty text is one piece that holds ``end_id`` alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(BytePairs(shared.value).encode_words)
        end = np.array([end_id], "<u4")
        for batch in batches:
            found = []
            for row, ids in enumerate(encode(batch["text"])):
                ids = np.concatenate([ids, end])
                for piece, start in enumerate(range(0, len(ids), limit)):
                    own = ids[start : start + limit]
                    found.append((row, piece, start, len(own), zlib.crc32(own.tobytes())))
            row, piece, start, length, crc = np.array(found, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc)],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def best_fit_runs(counts: dict[int, int], limit: int) -> np.ndarray:
    """Match runs of pieces to runs of sequences; ``counts`` has the number of pieces of each length.

    Each row of the result places a run of pieces: (rank of the first, length, pieces in each
    sequence, first sequence, offset of the first piece). Ranks count from 0, longest pieces first.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences: first, how many
    present = 0  # bit g is set while there is a sequence with gap g
    opened = rank = 0
    runs = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            above = present >> length
            if above:
                gap = length + (above & -above).bit_length() - 1
                first, many = gaps[gap].pop()
            else:  # no gap holds a piece of this length: open as many sequences as it fills
                gap, first = limit, opened
                many = -(-left // (limit // length))
                opened += many
            each = min(gap // length, left)
            used = min(many, left // each)
            runs.append((rank, length, each, first, limit - gap))
            rank += used * each
            left -= used * each
            for g, run in ((gap - each * length, (first, used)), (gap, (first + used, many - used))):
                if g and run[1]:
                    gaps.setdefault(g, []).append(run)
                    present |= 1 << g
            if not gaps.get(gap):
                present &= ~(1 << gap)
    return np.array(runs, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS, length_column: str = "length") -> DataFrame:
    """Give every piece a sequence and a place in it, in as few sequences as best fit finds.

    Adds ``sequence_id`` and ``offset`` (long). Lengths must lie between 1 and ``limit``; repeated
    rows are packed as often as they occur. An empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = stage(pieces, f"{run_dir(spark, 'packing')}/pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy(length_column).agg(F.count(F.lit(1))).collect()}
    runs = best_fit_runs(counts, limit)
    others = [c for c in pieces.columns if c != length_column]
    ranked = dense_key(pieces, [F.col(length_column).desc(), *others], "_rank")
    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["_rank"].to_numpy(zero_copy_only=False) - 1
            first, length, each, sequence, offset = runs[np.searchsorted(runs[:, 0], rank, side="right") - 1].T
            nth = rank - first
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in schema.names[:-2]), pa.array(sequence + nth // each), pa.array(offset + nth % each * length)],
                schema.names,
            )

    return ranked.mapInArrow(place, schema)
