"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.llm.weighted_cuts import KEY_BITS, small, weighted_cuts
from admart.operators.ranking import distributed_rank
from admart.session import stored

WORD_BREAK = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for NULL."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, WORD_BREAK))).otherwise(0).cast("long")


def in_turn(*weights: float):
    """Weigh the sources with the given weights in turn, by name in code-point order, NULL last."""

    def weighted(sources: DataFrame) -> DataFrame:
        turn = F.array(*[F.lit(float(w)) for w in weights])
        return distributed_rank(sources, "source", descending=False).withColumn("weight", F.get(turn, (F.col("rank") - 1) % len(weights)))

    return weighted


def water_fill(sources: DataFrame, amount: float, max_epochs: float) -> DataFrame:
    """Add ``target``: ``amount`` shared by ``weight``, no source above ``max_epochs`` times its ``size``.

    What a full source cannot take is shared again among the rest by weight,
    until none is above its cap.  If every source is full, the targets add up to less.
    """
    cap, weight = F.col("size") * max_epochs, F.col("weight")
    level, before = 0.0, -1.0
    while level != before:
        before, full = level, cap <= weight * level
        state = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, weight))).first()
        if not state[1]:
            return sources.withColumn("target", cap.cast("double"))
        level = max(level, (amount - (state[0] or 0.0)) / state[1])
    return sources.withColumn("target", F.least(cap, weight * level).cast("double"))


def _draw(key: str, text: str, seed: int) -> Column:
    """A document's place in the sampling order: a seeded hash of its key and text."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(1 << KEY_BITS))


def mix_sources(
    docs: DataFrame, weighted, share: float, max_epochs: float = 2.0, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``, how often the mix takes the document.

    ``weighted`` gets one row per source (``source``, ``size``) and adds its
    ``weight``.  The mix holds ``share`` times all words.  A source's documents
    are all repeated as often as its target holds it whole, and for the rest
    of the target once more in the order of a seeded hash, up to the document
    that comes closest to it.  Runs over the same rows agree.  NULL is a source
    like any other, rows alike in key and text are taken together, and a
    document without words is taken like the rest and counts nothing.
    """
    narrow = stored(docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), _draw(key, text, seed).alias("key")), "mix")
    sources = narrow.groupBy("source").agg(F.sum("size").alias("size"))
    amount = share * (narrow.agg(F.sum("size")).first()[0] or 0)
    filled = water_fill(stored(weighted(sources), "mix"), amount, max_epochs)
    whole = F.floor(F.coalesce(F.try_divide("target", "size"), F.lit(0.0)))
    plan = filled.select(
        F.xxhash64("source").alias("node"), F.col("source").alias("_source"), F.col("size").alias("source_size"), "target", whole.alias("_whole")
    )
    wanted = plan.select("node", (F.col("target") - F.col("_whole") * F.col("source_size")).alias("amount"))
    cuts = weighted_cuts(narrow.select(F.xxhash64("source").alias("node"), "key", "size"), wanted)
    plan = small(stored(plan.join(cuts, "node", "left").drop("node"), "mix"))
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    once_more = F.coalesce(_draw(key, text, seed) < F.col("cut"), F.lit(False)).cast("long")
    return docs.join(plan, docs[source].eqNullSafe(plan["_source"])).select(
        *own, word_count(F.col(text)).alias("size"), "source_size", "target", (F.col("_whole") + once_more).alias("copies")
    )
