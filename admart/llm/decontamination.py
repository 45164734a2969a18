"""Finding benchmark passages in documents with the q-gram lemma.

A region that is at most k edits away from an item of length n shares at least
n + 1 - q - k*q of its q-grams, all on diagonals that lie within k of one
another.  Counting shared q-grams in overlapping bands of diagonals therefore
finds every such region; an alignment within the band then decides.

A q-gram that an item repeats many times, as in a row of dashes, says little about a place
and would pair up with every such place in a text.  It is not counted, and
the number of shared q-grams asked for is lower by as many.  Items with nothing
left to count are aligned with the texts that hold one of k + 1 parts of them,
since k edits leave one part as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.session import stored

Q = 8
BLOCK_CHARS = 1 << 17
# Characters of benchmark text that one pass over the documents looks for.
MAX_INDEX_CHARS = 2_000_000
# Shared q-grams that are held at once.
MAX_HITS = 1 << 20
# Times that an item may hold a q-gram that is counted.
MAX_REPEATS = 4
OUTSIDE = 0xFFFFFFFF


def normalise(text: str | None) -> str:
    """Lower case, with one blank for every run of white space."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _qgrams(text: str, q: int) -> np.ndarray:
    """A 64-bit hash of the q-gram that starts at each character; ``q`` is a power of two."""
    grams = _codes(text).astype(np.uint64)
    width, base = 1, 0x9E3779B97F4A7C15
    while width < q:
        grams = grams[:-width] * np.uint64(base) + grams[width:] if len(grams) > width else grams[:0]
        base, width = base * base % (1 << 64), 2 * width
    return grams ^ (grams >> np.uint64(32))


def edits(item: str, region: str, budget: int) -> tuple[int, int] | None:
    """Least edits that turn ``item`` into a part of ``region``, and where that part ends; None above ``budget``.

    Fills only the diagonals on which the item can lie within the region.
    """
    if (at := region.find(item)) >= 0:
        return 0, at + len(item)
    width = len(region) - len(item) + 2 * budget + 1
    if width < 1:
        return None
    codes = np.full(width + len(item), OUTSIDE, dtype=np.uint32)
    codes[budget : budget + len(region)] = _codes(region)
    steps, row = np.arange(width, dtype=np.int32), np.zeros(width, dtype=np.int32)
    for i, c in enumerate(item):
        entered = row + (codes[i : i + width] != ord(c))
        entered[:-1] = np.minimum(entered[:-1], row[1:] + 1)
        row = np.minimum.accumulate(entered - steps) + steps
        if row.min() > budget:
            return None
    end = int(row.argmin())
    return int(row[end]), min(len(region), max(0, end + len(item) - budget))


@dataclass(frozen=True)
class PassageIndex:
    """Benchmark items by their q-grams of one length, sorted, with each one's item and place."""

    q: int
    ids: list[int]
    items: list[str]
    budgets: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    seen: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[int, str]], edit_share: float, q: int) -> "PassageIndex":
        """Items whose ``needed`` is below 1 have no q-grams in the index."""
        items = [t for _, t in rows]
        budgets = np.array([int(edit_share * len(t)) for t in items], dtype=np.int64)
        needed = np.array([len(t) + 1 - q for t in items], dtype=np.int64) - budgets * q
        grams, owner, place = [np.zeros(0, dtype=np.uint64)], [], []
        for i, text in enumerate(items):
            own = _qgrams(text, q)
            _, value, times = np.unique(own, return_inverse=True, return_counts=True)
            counted = np.flatnonzero(times[value] <= MAX_REPEATS)
            needed[i] -= len(own) - len(counted)
            if needed[i] > 0:
                grams.append(own[counted])
                owner.append(np.full(len(counted), i))
                place.append(counted)
        none = np.zeros(0, dtype=np.int64)
        grams, owner, place = np.concatenate(grams), np.concatenate([none, *owner]), np.concatenate([none, *place])
        order = np.argsort(grams, kind="stable")
        seen = np.zeros(1 << 22, dtype=bool)
        seen[(grams & np.uint64(len(seen) - 1)).astype(np.int64)] = True
        return cls(q, [i for i, _ in rows], items, budgets, needed, grams[order], owner[order], place[order], seen)

    def candidates(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(item, diagonal) where a band of diagonals shares enough q-grams with the text."""
        grams = _qgrams(text, self.q)
        at = np.flatnonzero(self.seen[(grams & np.uint64(len(self.seen) - 1)).astype(np.int64)])
        first, last = np.searchsorted(self.grams, grams[at]), np.searchsorted(self.grams, grams[at], side="right")
        upto = np.cumsum(last - first)
        codes, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        start = 0
        while start < len(at):
            stop = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + MAX_HITS, side="right")))
            found, times = np.unique(self._bands(at[start:stop], first[start:stop], (last - first)[start:stop]), return_counts=True)
            codes, where = np.unique(np.concatenate([codes, found]), return_inverse=True)
            counts = np.bincount(where, weights=np.concatenate([counts, times]), minlength=len(codes))
            start = stop
        item, band = codes >> 40, (codes & ((1 << 40) - 1)) - (1 << 20)
        enough = counts >= self.needed[item]
        return item[enough], (band * (self.budgets[item] + 1))[enough]

    def _bands(self, at: np.ndarray, first: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Item and band of each shared q-gram; bands are two budgets wide and start one apart, so each counts in two."""
        hit = np.repeat(first - (np.cumsum(times) - times), times) + np.arange(times.sum())
        item = self.owner[hit]
        band = (np.repeat(at, times) - self.place[hit]) // (self.budgets[item] + 1) + (1 << 20)
        return np.concatenate((item << 40 | band, item << 40 | band - 1))

    def matches(self, text: str) -> dict[int, tuple[int, int, int]]:
        """Per item found in the text: its edits, and where the closest copy starts (about) and ends."""
        found: dict[int, tuple[int, int, int]] = {}

        def align(item: int, start: int, region: str) -> None:
            near = edits(self.items[item], region, int(self.budgets[item]))
            if near and (item not in found or near[0] < found[item][0]):
                found[item] = near[0], max(0, start + near[1] - len(self.items[item])), start + near[1]

        for item, diagonal in zip(*(x.tolist() for x in self.candidates(text))):
            budget = int(self.budgets[item])
            start = max(0, diagonal - budget)
            align(item, start, text[start : diagonal + len(self.items[item]) + 3 * budget + 2])
        for item in np.flatnonzero(self.needed < 1).tolist():
            words, parts = self.items[item], int(self.budgets[item]) + 1
            cuts = [len(words) * i // parts for i in range(parts + 1)]
            if any(words[a:b] in text for a, b in zip(cuts, cuts[1:])):
                align(item, 0, text)
        return found


@dataclass(frozen=True)
class ShortItems:
    """Items of under ``Q`` characters, which count where they stand as whole words."""

    ids: list[int]
    items: list[str]

    def matches(self, text: str) -> dict[int, tuple[int, int, int]]:
        found = {i: re.search(rf"(?<!\w){re.escape(words)}(?!\w)", text) for i, words in enumerate(self.items) if words in text}
        return {i: (0, *m.span()) for i, m in found.items() if m}


def _index(rows: list[tuple[int, str]], edit_share: float) -> list[PassageIndex | ShortItems]:
    """Items by the longest q-grams that the lemma lets them use."""
    by_length: dict[int, list[tuple[int, str]]] = {}
    for row in rows:
        room = len(row[1]) // (int(edit_share * len(row[1])) + 1)
        by_length.setdefault(0 if len(row[1]) < Q else Q if room >= Q else Q // 2, []).append(row)
    return [PassageIndex.build(own, edit_share, q) if q else ShortItems(*map(list, zip(*own))) for q, own in by_length.items()]


def passage_indexes(benchmark: DataFrame, edit_share: float, item: str = "item_id", text: str = "text") -> Iterator[list[PassageIndex | ShortItems]]:
    """The benchmark in indexes of bounded size, one after the other; items without text are left out."""
    rows, size = [], 0
    for r in benchmark.select(item, text).dropna().toLocalIterator():
        words = normalise(r[1])
        if size + len(words) > MAX_INDEX_CHARS and rows:
            yield _index(rows, edit_share)
            rows, size = [], 0
        if words:
            rows.append((r[0], words))
            size += len(words)
    if rows:
        yield _index(rows, edit_share)


def _blocks(text: str, overlap: int) -> Iterator[tuple[int, str]]:
    for start in range(0, max(1, len(text) - overlap), BLOCK_CHARS):
        yield start, text[start : start + BLOCK_CHARS + overlap]


def find_passages(indexes: list[PassageIndex | ShortItems], text: Column) -> Column:
    """The items of some indexes that are found in a text, as an array of (item_id, edits, start, end)."""

    @F.pandas_udf("array<struct<item_id: long, edits: int, start: long, end: long>>")
    def find(texts: pd.Series) -> pd.Series:
        out = [[] for _ in texts]
        for index in indexes:
            overlap = 2 * max(map(len, index.items))
            for own, words in zip(out, map(normalise, texts)):
                best: dict[int, tuple[int, int, int]] = {}
                for start, block in _blocks(words, overlap):
                    for i, (n, a, b) in index.matches(block).items():
                        if i not in best or n < best[i][0]:
                            best[i] = n, start + a, start + b
                own += [{"item_id": index.ids[i], "edits": n, "start": a, "end": b} for i, (n, a, b) in sorted(best.items())]
        return pd.Series(out)

    return find(text)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", edit_share: float = 0.1) -> DataFrame:
    """One row per document and benchmark item found in it: ``docs`` without its text, and item_id, edits, start and end.

    Compares texts in lower case with white space collapsed, and positions
    count in that form.  An item is found where at most ``edit_share`` of its
    characters differ; one of under ``Q`` characters where it stands as whole
    words.  NULL and empty texts hold nothing, and columns named like a result
    are replaced.  A large benchmark is looked for part by part, so that tasks
    never hold more than one part.
    """
    results = ["item_id", "edits", "start", "end"]
    own = [F.col(f"`{c}`") for c in docs.columns if c not in (text, *results)]
    found = [
        stored(docs.select(*own, F.explode(find_passages(indexes, F.col(text))).alias("_m")).select(*own, *[f"_m.{c}" for c in results]), "passages")
        for indexes in passage_indexes(benchmark, edit_share)
    ]
    if not found:
        return docs.limit(0).select(*own, *[F.lit(None).cast(t).alias(c) for c, t in zip(results, ("long", "int", "long", "long"))])
    return reduce(DataFrame.unionByName, found)


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", edit_share: float = 0.1) -> DataFrame:
    """``docs`` without those that hold a benchmark item; items of under ``Q`` characters do not count, as any text may hold them."""
    telling = benchmark.filter(F.length("text") >= Q)
    for i, indexes in enumerate(passage_indexes(telling, edit_share)):
        docs = (stored(docs, "clean") if i else docs).filter(F.size(find_passages(indexes, F.col(text))) == 0)
    return docs
