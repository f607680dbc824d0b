"""Shards of near equal size, made by a k-d tree over the metadata of documents.

The tree begins with all documents. A node is split across its widest dimension (source, language
or text length, each against its range over all documents) at the weighted median, with the bytes
of the documents as weights, until every leaf holds the bytes of one shard. All nodes of a level are
split at the same time from sums over a bounded number of steps of each dimension. Documents that
lie on one step are told apart by a hash of the text, so equal texts share a shard, unless a group
of them is too heavy for that; such a group is spread by its documents' ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.keys import dense_key
from tillroll.session import run_dir
from tillroll.sinks.staging import stage

#: Steps into which a dimension, or the documents on one of its steps, are divided to find a median.
STEPS = 4096
#: Bytes that every document counts beside its text.
OVERHEAD_BYTES = 8
#: A group of equal texts is spread over shards once it has more than this share of a shard.
HEAVY_SHARE = 1 / 8


def _ordinal(name: str) -> Column:
    """A number that follows the order of a string by its first eight bytes, null first."""
    first = F.rpad(F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary"), 8, F.lit(b"\0"))
    return F.conv(F.hex(F.substring(first, 1, 8)), 16, 10).cast("double")


def _cuts(points: DataFrame, dims: list[str], lower_share: Column) -> DataFrame:
    """Where each node is split: ``node``, ``dim``, ``step``, and ``last``, the last tie of the lower side.

    ``lower_share`` is the share of a node's bytes that its lower side is to hold. The sums that
    pass through windows have at most ``STEPS`` rows for each node and dimension.
    """
    by_step = points.select("node", "size", F.posexplode(F.array(*dims)).alias("dim", "step"))
    sums = by_step.groupBy("node", "dim", "step").agg(F.sum("size").alias("bytes"))
    spread = sums.groupBy("node", "dim").agg((F.max("step") - F.min("step")).alias("width"), F.sum("bytes").alias("all"))
    widest = spread.groupBy("node").agg(F.max_by(F.struct("dim", "all"), F.struct("width", "dim")).alias("w")).select("node", "w.*")
    running = F.sum("bytes").over(Window.partitionBy("node").orderBy("step"))
    reached = (
        sums.join(F.broadcast(widest), ["node", "dim"]).withColumn("target", F.col("all") * lower_share)
        .withColumn("before", running - F.col("bytes")).filter(F.col("before") + F.col("bytes") >= F.col("target"))
        .groupBy("node").agg(F.min(F.struct("step", "dim", (F.col("target") - F.col("before")).alias("missing"))).alias("m"))
        .select("node", "m.*")
    )
    on_step = points.join(F.broadcast(reached), "node").filter(F.element_at(F.array(*dims), F.col("dim") + 1) == F.col("step"))
    ties = on_step.groupBy("node", "dim", "step", "missing", "tie").agg(F.sum("size").alias("bytes")).unionByName(
        reached.select("*", F.lit(-1).alias("tie"), F.lit(0).cast("bigint").alias("bytes"))
    )
    running = F.sum("bytes").over(Window.partitionBy("node").orderBy("tie"))
    return ties.withColumn("short", F.abs(running - F.col("missing"))).groupBy("node", "dim", "step").agg(
        F.min(F.struct("short", "tie"))["tie"].alias("last")
    )


def kd_shards(
    docs: DataFrame, shards: int = 24, id_column: str = "doc_id", text_column: str = "text",
    categories: tuple[str, ...] = ("source", "lang"), steps: int = STEPS,
) -> DataFrame:
    """Put every document into one of ``shards`` shards whose sizes in bytes are near equal.

    Returns the id column, ``size`` (bytes of the text in UTF-8, none for null, plus 8), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard, by id). Null metadata and null
    texts are values of their own; repeated rows are each placed. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "sharding")
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    names = [c for c in categories if c in docs.columns]
    points = stage(
        docs.select(
            docs[id_column].alias("id"), (F.octet_length(text) + OVERHEAD_BYTES).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content"),
            *(_ordinal(c).alias(f"d{i}") for i, c in enumerate(names)),
        ).withColumn(f"d{len(names)}", F.log2("size")),
        f"{folder}/points",
    )
    dims = [f"d{i}" for i in range(len(names) + 1)]
    total = points.agg(F.sum("size"), *(f(d) for d in dims for f in (F.min, F.max))).first()
    if total[0] is None:
        return points.select(
            F.col("id").alias(id_column), "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot")
        )
    share = total[0] / shards
    groups = points.groupBy("content").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("copies"), *(F.min(d).alias(f"own_{d}") for d in dims)
    ).filter("copies > 1")
    # At most shards / HEAVY_SHARE groups can be heavy.
    heavy = F.broadcast(groups.filter(F.col("bytes") > share * HEAVY_SHARE).select("content"))
    spread = points.join(heavy, "content", "left_semi").withColumn("tie", F.xxhash64("content", "id"))
    # Equal texts take the place of one of them, whatever their own metadata say.
    whole = points.join(heavy, "content", "left_anti").join(groups, "content", "left").select(
        *(c for c in points.columns if c not in dims), *(F.coalesce(f"own_{d}", d).alias(d) for d in dims), F.col("content").alias("tie")
    )
    placed = whole.unionByName(spread)
    scaled = [
        F.floor((F.col(d) - low) / max(high - low, 1e-9) * (steps - 1)).cast("int").alias(d)
        for d, low, high in zip(dims, total[1::2], total[2::2], strict=True)
    ]
    placed = stage(
        placed.select("id", "size", "text_crc32", *scaled, F.pmod("tie", F.lit(steps)).cast("int").alias("tie"), F.lit(0).alias("node")),
        f"{folder}/steps",
    )

    nodes = {0: (0, shards)}  # node -> its first shard, and how many it holds
    while split := {node: many // 2 for node, (_, many) in nodes.items() if many > 1}:
        lower_share = F.create_map(*(F.lit(x) for node, k in split.items() for x in (node, k / nodes[node][1])))[F.col("node")]
        cuts = stage(_cuts(placed.filter(F.col("node").isin(list(split))), dims, lower_share), f"{folder}/cuts-{min(split)}")
        at = F.element_at(F.array(*dims), F.col("dim") + 1)
        upper = (at > F.col("step")) | ((at == F.col("step")) & (F.col("tie") > F.col("last")))
        child = F.col("node") * 2 + F.when(upper, 2).otherwise(1)
        placed = placed.join(F.broadcast(cuts), "node", "left").select(
            "id", "size", "text_crc32", *dims, "tie", F.when(F.col("step").isNull(), F.col("node")).otherwise(child).alias("node")
        )
        for node, k in split.items():
            first, many = nodes.pop(node)
            nodes |= {2 * node + 1: (first, k), 2 * node + 2: (first + k, many - k)}

    shard = F.create_map(*(F.lit(x) for n, (first, _) in nodes.items() for x in (n, first)))[F.col("node")]
    numbered = dense_key(placed.select("id", "size", "text_crc32", shard.alias("shard")), ["shard", "id", "text_crc32"], "position")
    firsts = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    return numbered.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
