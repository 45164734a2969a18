"""Phrase collocations: exact counts of word sequences, and how strongly their words stick together.

Each task counts phrases in a trie of word ids with hash tables at its ends
(a HAT-trie, Askitis and Sinha 2007).  A table that grows too large bursts into
one per next word; when the trie is full, its largest subtrees leave as sorted
runs, which Spark merges per phrase prefix.

A phrase is only as frequent as its rarest part, so words are counted first,
then hashes of two and three neighbouring words, and last the phrases all of
whose parts of that size may be frequent.  Tasks learn which ones may be from
bitmaps of fixed size.  A bitmap may admit a rare one, which costs time but changes no count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, islice
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.llm.weighted_cuts import small
from admart.operators.ranking import top_k_per_group
from admart.session import stored

UNKNOWN_LANGUAGE = "und"
# A piece of text ends at any of these.
STOPS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + STOPS, b"abcdefghijklmnopqrstuvwxyz" + b"." * len(STOPS))
BLOCK_BYTES = 1 << 20
# Entries that a hash table holds before it bursts, and a task before it spills.
BURST_SIZE = 1 << 17
MAX_HELD = 400_000
ROWS_AT_ONCE = 50_000
# Bits of a filter: 8 MB.
FILTER_BITS = 1 << 26
# Words in the parts of a phrase that are looked up, and parts whose hashes a task sums before it passes them on.
PART_WORDS = (2, 3)
MAX_PARTS = 6_000_000
ID_BYTES = 4


class PhraseTrie:
    """Counts of phrases; a phrase is a string of word ids of ``ID_BYTES`` bytes each."""

    def __init__(self, depth: int = 0, burst_size: int = BURST_SIZE):
        self.depth, self.burst_size = depth, burst_size
        self.table: Counter = Counter()
        self.below: dict[bytes, PhraseTrie] | None = None

    def __len__(self) -> int:
        return len(self.table) + sum(map(len, (self.below or {}).values()))

    def _next_word(self, phrase: bytes) -> bytes:
        return phrase[self.depth * ID_BYTES : (self.depth + 1) * ID_BYTES]

    def add(self, phrases: list[bytes]) -> None:
        if self.below is None:
            self.table.update(phrases)
            if len(self.table) > self.burst_size:
                self._burst()
            return
        parts = defaultdict(list)
        for phrase in phrases:
            parts[self._next_word(phrase)].append(phrase)
        for word, own in parts.items():
            self._child(word).add(own)

    def _child(self, word: bytes) -> "PhraseTrie":
        if word not in self.below:
            self.below[word] = PhraseTrie(self.depth + 1, self.burst_size)
        return self.below[word]

    def _burst(self) -> None:
        """Share the table out among one per next word; a phrase that ends here stays."""
        held, self.table, self.below = self.table, Counter(), {}
        for phrase, n in held.items():
            word = self._next_word(phrase)
            (self._child(word) if word else self).table[phrase] = n

    def spill(self, keep: int = 0) -> Iterator[list[tuple[bytes, int]]]:
        """Take out whole subtrees, the largest first, until ``keep`` phrases are left; each is a sorted run."""
        if self.below is None:
            if len(self.table) > keep:
                yield sorted(self.table.items())
                self.table = Counter()
            return
        left = len(self)
        for word in sorted(self.below, key=lambda w: len(self.below[w]), reverse=True):
            if left <= keep:
                return
            tree = self.below.pop(word)
            left -= len(tree)
            yield from tree.spill()
        if self.table:
            yield sorted(self.table.items())
            self.table = Counter()


def blocks(texts: list[str | None], repeat: int = 0) -> Iterator[tuple[list[bytes], int]]:
    """The words of texts, about ``BLOCK_BYTES`` at a time, with ``.`` where a piece or a text ends.

    The last ``repeat`` words of a block come again at the start of the next
    one; the second value is how many of them there are.
    """
    joined = b".".join((t or "").encode() for t in texts).translate(PLAIN).replace(b".", b" . ")
    start, last = 0, []
    while start < len(joined):
        end = joined.find(b" ", start + BLOCK_BYTES)
        end = len(joined) if end < 0 else end
        words = last + joined[start:end].split()
        yield words, len(last)
        start, last = end, words[len(words) - repeat :] if repeat < len(words) else words


def _by_language(batches: Iterator[pa.RecordBatch], repeat: int = 0) -> Iterator[tuple[str, list[bytes], int]]:
    for batch in batches:
        texts = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts[lang].append(text)
        for lang, own in texts.items():
            for words, again in blocks(own, repeat):
                yield lang, words, again


def _counts(lang: str, name: str, phrases: pa.Array, n: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"lang": pa.repeat(pa.scalar(lang), len(n)), name: phrases, "n": pa.array(n, pa.int64())})


def admitted(bits: np.ndarray, number: np.ndarray | int) -> np.ndarray | bool:
    slot = number % FILTER_BITS
    return (bits[slot >> 3] >> (slot & 7)) & 1 > 0


def frequency_filter(numbers: DataFrame) -> np.ndarray:
    """A bitmap of the column ``number``, of ``FILTER_BITS`` bits whatever the number of rows."""
    slot = F.col("number") % FILTER_BITS + 1
    parts = numbers.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for r in parts.toLocalIterator():
        size = len(r.bits)
        out[(r.part - 1) * size : r.part * size] = np.frombuffer(r.bits, dtype=np.uint8)
    return out


class WordIds(dict):
    """Ids for the words that a filter admits; all others, and the ends of pieces, have id 0."""

    def __init__(self, frequent: np.ndarray):
        super().__init__({b".": 0})
        self.frequent, self.words, self.checksums = frequent, [b""], [0]

    def __missing__(self, word: bytes) -> int:
        checksum, found = crc32(word), 0
        if admitted(self.frequent, checksum):
            found = len(self.words)
            self.words.append(word)
            self.checksums.append(checksum)
        self[word] = found
        return found

    def hashes(self, row: np.ndarray, size: int, bits: int) -> np.ndarray:
        """A hash of ``bits`` bits of every ``size`` neighbouring words, from the words' own checksums."""
        each = np.array(self.checksums, dtype=np.uint64)[row]
        mixed = each[: max(0, len(row) - size + 1)]
        for k in range(1, size):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + each[k : k + len(mixed)]
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed >> np.uint64(64 - bits)

    def write(self, phrases: list[bytes]) -> pa.Array:
        """The text of phrases that all have the same number of words."""
        ids = np.frombuffer(b"".join(phrases), dtype=">i4").astype(np.int32).reshape(len(phrases), -1)
        words = pa.array(self.words, pa.binary()).cast(pa.string())
        return pc.binary_join_element_wise(*[words.take(pa.array(column)) for column in ids.T], " ")


def count_words(docs: DataFrame) -> DataFrame:
    """``(lang, word, n)`` of every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, found in seen.items():
                found.pop(b".", None)
                yield _counts(lang, "word", pa.array(list(found), pa.binary()).cast(pa.string()), list(found.values()))
            seen.clear()

        for lang, words, _ in _by_language(batches):
            seen[lang].update(words)
            if sum(map(len, seen.values())) > MAX_HELD:
                yield from counted()
        yield from counted()

    return docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def frequent_parts(docs: DataFrame, words: np.ndarray, bits: int, min_count: int) -> DataFrame:
    """``number``: the hashes, of ``bits`` bits, under which ``PART_WORDS`` frequent words in a row occur ``min_count`` times or more.

    The upper bits number a range.  A range's hashes travel as two packed bytes
    each, in order, behind the number of hashes for each value of the middle
    bits.  A range holds about 2^22 hashes at most if ``bits`` grows with the words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def pack(slots: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *slots]), return_counts=True)
        range_, first = np.unique(found >> np.uint64(24), return_index=True)
        middle, low = (found >> np.uint64(16)).astype(np.uint8), found.astype("<u2")
        spans = list(zip(first, [*first[1:], len(found)]))
        return pa.RecordBatch.from_pydict({
            "range": pa.array(range_.astype(np.int32)),
            "sizes": pa.array([np.bincount(middle[a:b], minlength=256).astype("<u4").tobytes() for a, b in spans], pa.binary()),
            "low": pa.array([low[a:b].tobytes() for a, b in spans], pa.binary()),
            "times": pa.array([times[a:b].astype("<u4").tobytes() for a, b in spans], pa.binary()),
        })

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: dict[str, WordIds] = defaultdict(lambda: WordIds(shared.value))
        held, size = [], 0
        for lang, block, again in _by_language(batches, PART_WORDS[-1] - 1):
            row = np.fromiter(map(ids[lang].__getitem__, block), dtype=np.int32, count=len(block))
            for n in PART_WORDS:
                hashes, fresh = ids[lang].hashes(row, n, bits), max(0, again - n + 1)
                held.append(hashes[fresh:][_all_of(row > 0, n)[fresh:]])
                size += len(held[-1])
            if size > MAX_PARTS:
                yield pack(held)
                held, size = [], 0
            if sum(map(len, ids.values())) > MAX_HELD:
                ids.clear()
        yield pack(held)

    def add_up(packed: pd.DataFrame) -> pd.DataFrame:
        sizes = [np.frombuffer(b, dtype="<u4") for b in packed["sizes"]]
        middle = np.concatenate([np.repeat(np.arange(256), n) for n in sizes])
        slots, place = np.unique(middle << 16 | np.frombuffer(b"".join(packed["low"]), dtype="<u2"), return_inverse=True)
        often = np.bincount(place, weights=np.frombuffer(b"".join(packed["times"]), dtype="<u4")) >= min_count
        return pd.DataFrame({"number": (int(packed["range"].iloc[0]) << 24) + slots[often]})

    return docs.mapInArrow(count, "range int, sizes binary, low binary, times binary").groupBy("range").applyInPandas(add_up, "number long")


def _all_of(admitted: np.ndarray, n: int) -> np.ndarray:
    """Whether ``n`` in a row are admitted, for each place where such a row starts."""
    size = max(0, len(admitted) - n + 1)
    out = admitted[:size].copy()
    for k in range(1, n):
        out &= admitted[k : k + size]
    return out


def count_phrases(docs: DataFrame, longest: int, words: np.ndarray, parts: np.ndarray, bits: int) -> DataFrame:
    """``(lang, phrase, n)`` of phrases of two words or more whose words, and parts of ``PART_WORDS`` words, the filters admit."""
    shared = docs.sparkSession.sparkContext.broadcast((words, parts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, known_parts = shared.value
        ids: dict[str, WordIds] = defaultdict(lambda: WordIds(known_words))
        tries: dict[str, PhraseTrie] = defaultdict(PhraseTrie)

        def spill(keep: int) -> Iterator[pa.RecordBatch]:
            for lang, trie in tries.items():
                runs = chain.from_iterable(trie.spill(keep // len(tries)))
                while run := list(islice(runs, ROWS_AT_ONCE)):
                    for size in sorted({len(phrase) for phrase, _ in run}):
                        phrases, counts = zip(*[(p, n) for p, n in run if len(p) == size])
                        yield _counts(lang, "phrase", ids[lang].write(phrases), counts)

        for lang, block, again in _by_language(batches, longest - 1):
            row = np.fromiter(map(ids[lang].__getitem__, block), dtype=np.int32, count=len(block))
            raw = row.astype(">i4").tobytes()
            known = {n: _all_of(row > 0, n) & admitted(known_parts, ids[lang].hashes(row, n, bits).astype(np.int64)) for n in PART_WORDS}
            for n in range(2, longest + 1):
                unbroken = _all_of(known[2], n - 1)
                if n > 2:
                    unbroken &= _all_of(known[3], n - 2)
                # A phrase inside the repeated words was counted with the block before.
                fresh = max(0, again - n + 1)
                starts = (np.flatnonzero(unbroken[fresh:]) + fresh) * ID_BYTES
                tries[lang].add([raw[i : i + n * ID_BYTES] for i in starts.tolist()])
            if sum(map(len, tries.values())) > MAX_HELD:
                yield from spill(MAX_HELD // 2)
            if sum(map(len, ids.values())) > MAX_HELD:
                yield from spill(-1)
                ids.clear()
                tries.clear()
        yield from spill(-1)

    runs = docs.mapInArrow(count, "lang string, phrase string, n long").withColumn("prefix", F.substring_index("phrase", " ", 2))
    return runs.repartition("lang", "prefix").groupBy("lang", "prefix", "phrase").agg(F.sum("n").alias("n")).drop("prefix")


def frequent_phrases(docs: DataFrame, words: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``(lang, phrase, n)`` of the phrases of 2 to ``max_words`` words that occur ``min_count`` times or more in a language."""
    known_words = frequency_filter(words.filter(F.col("n") >= min_count).select(F.crc32(F.col("word").cast("binary")).alias("number")))
    total = words.agg(F.sum("n")).first()[0] or 0
    bits = max(32, total.bit_length() + 3)
    known_parts = frequency_filter(frequent_parts(docs, known_words, bits, min_count))
    return stored(count_phrases(docs, max_words, known_words, known_parts, bits).filter(F.col("n") >= min_count), "phrases")


def weakest_cuts(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, a) with the lowest score of any cut in two, and both parts' counts ``l`` and ``r``.

    The score is ``floor(1000 * a * n / (l * r))`` in exact decimals, where n
    counts all words of the language.  Ties go to the earliest cut.
    """
    n = words.groupBy("lang").agg(F.sum("n").alias("n"))
    parts = stored(phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times")).unionByName(
        words.join(phrases.select("lang", F.explode(F.split("phrase", " ")).alias("word")).distinct(), ["lang", "word"], "left_semi").toDF("lang", "part", "times")
    ), "phrases")
    each = F.split("phrase", " ")
    cut = phrases.select("lang", "phrase", "a", each.alias("_w"), F.explode(F.sequence(F.lit(1), F.size(each) - 1)).alias("k"))
    cut = cut.withColumns({"left": F.array_join(F.slice("_w", F.lit(1), F.col("k")), " "), "right": F.array_join(F.slice("_w", F.col("k") + 1, F.size("_w")), " ")})
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(small(parts.select("lang", F.col("part").alias(side), F.col("times").alias(count))), ["lang", side])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    scored = cut.join(F.broadcast(n), "lang").withColumns({"over": 1000 * exact["a"] * exact["n"], "under": exact["l"] * exact["r"]})
    lowest = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r"))
    return scored.groupBy("lang", "phrase", "a", "n").agg(lowest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The strongest phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are lower-cased (A-Z) and cut into pieces at stops and line ends; a
    phrase lies within one piece.  ``a`` counts the phrase.  A phrase is left
    out if a longer one contains it and is as frequent.  Ties in score go to
    the more frequent phrase, then to the first in byte order.

    A NULL language counts as ``und`` and a NULL text as empty; copies of a
    text each count.  Other columns are ignored, and an empty table gives no rows.
    """
    own = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text")).filter(F.length("text") > 0)
    words = stored(count_words(own), "phrases")
    phrases = frequent_phrases(own, words, max_words, min_count).withColumnRenamed("n", "a")
    # A longer phrase with as many occurrences has a part one word longer than this phrase, which has as many too.
    each = F.split("phrase", " ")
    inner = F.array(*[F.array_join(F.slice(each, F.lit(i), F.size(each) - 1), " ") for i in (1, 2)])
    covered = phrases.filter(F.size(each) > 2).select("lang", F.explode(inner).alias("phrase"), "a")
    kept = weakest_cuts(phrases, words).join(covered, ["lang", "phrase", "a"], "left_anti")
    ranked = top_k_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
