"""Near-duplicate documents by SimHash, found with deletion variants.

Cut into ``max_bits // 2 + 1`` segments, two fingerprints that differ in at
most ``max_bits`` bits have a segment that differs in at most one.  Leaving out
one bit of a segment at a time, such a pair agrees on one of these variants,
so an equality on (variant, remaining bits) finds every pair to verify.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.operators.graph import connected_components
from admart.session import stored

BITS = 64
HASH_SEED = 42
# Up to this size, all pairs of a bucket are compared at once with those of other buckets.
SMALL_BUCKET = 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The bits that over half the hashes of the text's word shingles have set, as a signed long."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    cuts = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
    count = max(1, len(words) - shingle + 1)
    starts = [0, *(cuts[: count - 1] + 1).tolist()]
    ends = [*cuts[shingle - 1 :].tolist(), len(line)]
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """The SimHash of lower-cased (A-Z) words; 0 for a text without words and for NULL."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return hashed(text.cast("binary"))


def _variants(max_bits: int) -> tuple[list[int], list[int]]:
    """For each of the 64 bits: the mask of its segment without it, and the segment's lowest bit."""
    parts = max_bits // 2 + 1
    edges = [BITS * i // parts for i in range(parts + 1)]
    spans = [(low, high) for low, high in zip(edges, edges[1:]) for _ in range(low, high)]
    masks = [((1 << high) - (1 << low)) & ~(1 << bit) for bit, (low, high) in enumerate(spans)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks], [low for low, _ in spans]


def _reach(left: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all fingerprints which ``max_bits`` steps connect: each is reached once."""
    while len(left):
        open_ends, left = [left[0]], left[1:]
        while open_ends and len(left):
            at = open_ends.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                yield at, left[near]
                open_ends.extend(left[near])
                left = left[~near]


def _bucket_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links inside the buckets of equal, sorted keys, each pair once."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    few = np.repeat(sizes <= SMALL_BUCKET, sizes)
    a, b, step = [], [], 1
    at = np.flatnonzero(few[:-1] & (keys[1:] == keys[:-1]))
    while len(at):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        a.append(prints[near])
        b.append(prints[near + step])
        step += 1
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
    for i in np.flatnonzero(sizes > SMALL_BUCKET):
        for one, others in _reach(prints[starts[i] : starts[i] + sizes[i]], max_bits):
            a.append(np.full(len(others), one, dtype=np.uint64))
            b.append(others)
    links = pd.DataFrame({"a": np.concatenate([*a, np.empty(0, np.uint64)]), "b": np.concatenate([*b, np.empty(0, np.uint64)])})
    return links.drop_duplicates().astype("uint64")


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (column ``fingerprint``) within ``max_bits`` bits.

    Two fingerprints are connected by links exactly if steps of at most
    ``max_bits`` connect them.  A bucket of many alike fingerprints gives one
    link for each, not one for each pair.  Buckets stream through a task in
    sorted order and hold fingerprints only, eight bytes each.
    """
    masks, lows = _variants(max_bits)
    value, bit = F.col("fingerprint"), F.col("bit")
    kept = value.bitwiseAND(F.get(F.lit(masks), bit))
    variants = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("bit"))
    # The bits of one segment are at most 32, so the variant's number fits above them.
    key = F.expr("shiftrightunsigned(kept, get(lows, bit))").bitwiseOR(F.shiftleft(bit.cast("long"), 56))
    if max_bits < 2:
        key = F.xxhash64("kept", "bit")
    keyed = variants.select("fingerprint", "bit", kept.alias("kept"), F.lit(lows).alias("lows")).select(key.alias("key"), "fingerprint")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            last = batch["key"].iloc[-1]
            if held and held[0]["key"].iloc[0] == last:
                held.append(batch)
                continue
            whole = pd.concat([*held, batch])
            ended = int(np.searchsorted(whole["key"].to_numpy(), last))
            yield buckets(whole.iloc[:ended])
            held = [whole.iloc[ended:]]
        if held:
            yield buckets(pd.concat(held))

    def buckets(rows: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        found = _bucket_links(rows["key"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({c: found[c].to_numpy().view(np.int64) for c in ("a", "b")})

    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: Column, text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(key, fingerprint, component)`` for every row; ``component`` is the least key that links lead to.

    Fingerprints link when at most ``max_bits`` bits differ, and equal ones
    belong together.  Documents without words, NULL ones too, have fingerprint
    0 and link like any other.  Rows that repeat a key each stay in the result.
    """
    hashed = stored(docs.select(key.alias("key"), simhash(F.col(text), shingle).alias("fingerprint")), "simhash")
    prints = stored(hashed.groupBy("fingerprint").agg(F.min("key").alias("first")), "simhash")
    groups = connected_components(near_links(prints.select("fingerprint"), max_bits), "a", "b")
    grouped = prints.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )
    least = grouped.groupBy("group").agg(F.min("first").alias("component"))
    return hashed.join(grouped.join(least, "group").select("fingerprint", "component"), "fingerprint").select("key", "fingerprint", "component")
