"""Sharding a corpus by a k-d tree over document metadata.

The tree is fitted on one narrow row per document and applied as a lookup on
the document's own columns, so texts never move.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.llm.weighted_cuts import KEY_BITS, weighted_cuts
from admart.session import stored

# The part of a key that orders documents whose metadata are alike.
TIE_BITS = 22
SLOT_ROWS = 50_000


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes plus one; 1 for NULL."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def text_metadata(text: Column) -> dict[str, Column]:
    """What the tree may split on: length, and bytes per character, which tells scripts apart.

    Both depend on the text alone, so equal texts share every coordinate.
    """
    content = F.coalesce(text, F.lit(""))
    return {"length": F.log2(text_bytes(text)), "density": F.octet_length(content) / F.greatest(F.length(content), F.lit(1))}


@dataclass(frozen=True)
class ShardTree:
    """``levels[i]`` has (node, dimension, cut) of the nodes split at depth i; ``leaves`` maps end nodes to shards."""

    scales: list[tuple[float, float]]
    levels: list[DataFrame]
    leaves: DataFrame

    def assign(self, docs: DataFrame, text: str = "text", out: str = "shard") -> DataFrame:
        """``docs`` with each row's shard, by broadcast lookups bounded by the number of shards."""
        own = docs.columns
        placed = docs.select("*", _keys(F.col(text), self.scales).alias("_keys"), F.lit(1).cast("long").alias("_node"))
        for level in self.levels:
            placed = _descend(placed, level)
        return placed.join(F.broadcast(self.leaves), "_node", "left").select(
            *[F.col(f"`{c}`") for c in own if c != out], F.coalesce("_shard", F.lit(0)).alias(out)
        )


def _keys(text: Column, scales: list[tuple[float, float]]) -> Column:
    """One key per dimension: its place between the corpus's least and greatest value, then a hash of the text."""
    tie = F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(1 << TIE_BITS))
    steps = (1 << (KEY_BITS - TIE_BITS)) - 1
    return F.array(
        *[
            F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), (value - low) / (high - low or 1.0))) * steps) * (1 << TIE_BITS) + tie
            for (low, high), value in zip(scales, text_metadata(text).values())
        ]
    )


def _descend(rows: DataFrame, level: DataFrame) -> DataFrame:
    right = F.get("_keys", F.col("_dim")) >= F.col("_cut")
    below = rows.join(F.broadcast(level), "_node", "left")
    child = F.when(F.col("_cut").isNull(), F.col("_node")).otherwise(F.col("_node") * 2 + right.cast("long"))
    return below.withColumn("_node", child).drop("_dim", "_cut")


def _table(spark, rows: list[tuple], names: str) -> DataFrame:
    values = ", ".join(f"({', '.join(map(str, r))})" for r in rows or [(0,) * len(names.split(","))])
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({names})")


def fit_shard_tree(docs: DataFrame, text: str = "text", shards: int | None = None, target_bytes: int | None = None) -> ShardTree:
    """Split the corpus until it has ``shards`` leaves, or leaves of about ``target_bytes``.

    A node that is to become k shards is cut where its bytes divide as k/2 to
    the rest (the weighted median for an even k), along the dimension in which
    its documents lie furthest apart.  All nodes of a depth are cut together.
    Equal texts always go to the same side, so a text repeated many times makes
    its shard that much larger.  Documents with a NULL text count as empty; an
    empty table gives a tree with a single leaf.
    """
    spark, value = docs.sparkSession, F.col(text)
    dims = list(text_metadata(value).values())
    spans = docs.agg(F.sum(text_bytes(value)), *[f(d) for d in dims for f in (F.min, F.max)]).first()
    total, scales = spans[0] or 0, [(spans[1 + 2 * i] or 0.0, spans[2 + 2 * i] or 0.0) for i in range(len(dims))]
    count = shards or max(1, ceil(total / target_bytes))
    rows = stored(docs.select(F.lit(1).cast("long").alias("_node"), _keys(value, scales).alias("_keys"), text_bytes(value).alias("size")), "shards")
    parts, levels = {1: count}, []
    while max(parts.values()) > 1 and total:
        open_nodes = rows.filter(F.col("_node") >= 2 ** len(levels))
        spread = open_nodes.groupBy("_node").agg(
            F.sum("size").alias("size"),
            *[(F.max(F.get("_keys", F.lit(i))) - F.min(F.get("_keys", F.lit(i)))).alias(f"d{i}") for i in range(len(dims))],
        )
        widest = {r["_node"]: (max(range(len(dims)), key=lambda i: r[f"d{i}"]), r["size"]) for r in spread.collect()}
        split = {n: widest[n] for n, k in parts.items() if k > 1 and n in widest}
        if not split:
            break
        chosen = _table(spark, [(n, dim) for n, (dim, _) in split.items()], "_node, _dim")
        keyed = open_nodes.join(F.broadcast(chosen), "_node").select(F.col("_node").alias("node"), F.get("_keys", F.col("_dim")).alias("key"), "size")
        wanted = _table(spark, [(n, f"{size * (parts[n] // 2) / parts[n]}D") for n, (_, size) in split.items()], "node, amount")
        cuts = {r["node"]: r["cut"] for r in weighted_cuts(keyed, wanted).collect()}
        levels.append(_table(spark, [(f"{n}L", dim, f"{cuts[n]}L") for n, (dim, _) in split.items()], "_node, _dim, _cut"))
        rows = _descend(rows, levels[-1])
        if len(levels) % 4 == 0:
            rows = stored(rows, "shards")
        parts = {c: k for n, p in parts.items() for c, k in ([(2 * n, p // 2), (2 * n + 1, p - p // 2)] if n in split else [(n, p)])}
    order = sorted(parts, key=lambda n: f"{n:b}")
    return ShardTree(scales, levels, _table(spark, [(f"{n}L", i) for i, n in enumerate(order)], "_node, _shard"))


def number_within(rows: DataFrame, shard: str, key: str, out: str = "slot") -> DataFrame:
    """Number each shard's rows from 0 without gaps, in blocks of about ``SLOT_ROWS`` rows or fewer."""
    blocks = max(16, rows.count() // SLOT_ROWS)
    blocked = rows.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    counts = blocked.groupBy(shard, "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(key)) - 1
    return blocked.withColumn(out, within).join(starts, [shard, "_block"]).withColumn(out, F.col(out) + F.col("_start")).drop("_block", "_start")
