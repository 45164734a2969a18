"""Language identification with bit-sliced Bloom filters of character n-grams.

Each slot of the filter holds one bit per language, so the bitwise AND of an
n-gram's slots names every language that contains it in a single lookup.  A
text's language is the one whose filter holds the most of the text's n-grams,
after taking out the hits a filter of that fill would give by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM = 4
PROBES = 3
UNDETERMINED = "und"
# Scripts with a thousand characters or more (Chinese characters, Yi, Hangul syllables, cuneiform to Tangut).
SIGNS = [(0x3400, 0x4DC0), (0x4E00, 0xA490), (0xAC00, 0xD7A4), (0xF900, 0xFB00), (0x12000, 0x19000), (0x20000, 0x40000)]
# Characters handled at a time; a longer text goes through in overlapping pieces.
BLOCK_CHARS = 1 << 20


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


@cache
def _is_sign() -> np.ndarray:
    out = np.zeros(0x110000, dtype=bool)
    for first, end in SIGNS:
        out[first:end] = True
    return out & _is_letter()


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of the n-grams of each text's words, and each n-gram's text number, in order.

    Words are runs of letters in lower case with one blank on either side; an
    n-gram never reaches over a blank into the next word.  A character of a
    script with thousands of them says as much as several letters, and runs of
    them hardly recur: each is an n-gram of its own, and ends a word.
    """
    lowered = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    sign = _is_sign()[codes]
    letter = _is_letter()[codes] & ~sign
    keep = letter | np.concatenate(([True], letter[:-1]))
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lowered])
    signs, sign_owner, owner = codes[sign].astype(np.uint64), owner[sign], owner[keep]
    codes = np.where(letter, codes, 0)[keep].astype(np.uint64)
    n = max(0, len(codes) - NGRAM + 1)
    grams, inside = np.zeros(n, dtype=np.uint64), np.ones(n, dtype=bool)
    for i in range(NGRAM):
        part = codes[i : i + n]
        grams = grams * np.uint64(0x100000001B3) + part
        if 0 < i < NGRAM - 1:
            inside &= part != 0
    # The first blank may be the end of the text before; the second character is always the text's own.
    grams, owner = grams[inside], owner[1 : n + 1][inside]
    if len(signs):
        grams, owner = np.concatenate((grams, signs)), np.concatenate((owner, sign_owner))
        order = np.argsort(owner, kind="stable")
        grams, owner = grams[order], owner[order]
    grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return grams ^ (grams >> np.uint64(29)), owner


def _pieces(texts: pd.Series) -> Iterator[tuple[list[int], list[str]]]:
    """Row numbers and texts in blocks of bounded size; a very long text comes in pieces."""
    rows, held, size = [], [], 0
    for row, text in enumerate(texts):
        text = text or ""
        for start in range(0, max(1, len(text)), BLOCK_CHARS):
            piece = text[start : start + BLOCK_CHARS + NGRAM - 1]
            if held and size + len(piece) > BLOCK_CHARS:
                yield rows, held
                rows, held, size = [], [], 0
            rows.append(row)
            held.append(piece)
            size += len(piece)
    if held:
        yield rows, held


@dataclass(frozen=True)
class LanguageFilter:
    """``slots[i]`` has bit ``l`` set when an n-gram of ``languages[l]`` falls on slot ``i``."""

    languages: list[str]
    slots: np.ndarray

    @staticmethod
    def _at(grams: np.ndarray, probe: int, size: int) -> np.ndarray:
        return ((grams >> np.uint64(16 * probe)) & np.uint64(size - 1)).astype(np.int64)

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> "LanguageFilter":
        """Ten slots or more for each n-gram of the language that has the most; 64 languages to a layer."""
        names = sorted(grams)
        most = max((len(g) for g in grams.values()), default=0)
        size = 1 << max(10, int(np.ceil(np.log2(10 * most + 1))))
        slots = np.zeros((max(1, -(-len(names) // 64)), size), dtype=np.uint64)
        for i, name in enumerate(names):
            for probe in range(PROBES):
                slots[i // 64][cls._at(grams[name], probe, size)] |= np.uint64(1 << (i % 64))
        return cls(names, slots)

    def counts(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Per text, its n-grams in each language, chance hits taken out, and all its n-grams."""
        hits, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        size = self.slots.shape[1]
        for rows, block in _pieces(texts):
            grams, owner = _grams(block)
            ends = np.searchsorted(owner, np.arange(len(block) + 1))
            np.add.at(total, rows, np.diff(ends))
            for layer, slots in enumerate(self.slots):
                found = slots[self._at(grams, 0, size)]
                for probe in range(1, PROBES):
                    found &= slots[self._at(grams, probe, size)]
                for i in range(64 * layer, min(64 * layer + 64, len(self.languages))):
                    upto = np.concatenate(([0], np.cumsum((found >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)))
                    np.add.at(hits[:, i], rows, np.diff(upto[ends]))
        for i in range(len(self.languages)):
            by_chance = np.mean((self.slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)) ** PROBES
            hits[:, i] = np.maximum(0, (hits[:, i] - by_chance * total) / (1 - by_chance))
        return hits, total


def train_language_filter(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", max_docs: int = 4000, max_grams: int = 30000
) -> LanguageFilter:
    """Learn the n-grams of every language in ``labelled``.

    Reads about ``max_docs`` whole texts a language, chosen by a hash of
    ``key``, and keeps each language's ``max_grams`` most frequent n-grams, so
    what reaches the driver is bounded.  An n-gram that is over five times as
    frequent in another language counts as borrowed and is left out.  Rows
    without a text or a language are ignored.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(key).alias("_h")).dropna(subset=["text", "lang"])
    share = {r["lang"]: min(1.0, max_docs / r["n"]) for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not share:
        return LanguageFilter.build({})
    bound = F.create_map(*[F.lit(x) for name, part in share.items() for x in (name, int(part * (1 << 20)))])
    chosen = rows.filter(F.pmod("_h", F.lit(1 << 20)) < bound[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                for _, block in _pieces(texts):
                    grams, times = np.unique(_grams(block)[0], return_counts=True)
                    yield pd.DataFrame({"lang": name, "gram": grams.view(np.int64), "n": times})

    counted = chosen.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    total = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    rank = F.row_number().over(_by_frequency())
    top = counted.withColumn("rank", rank).filter(F.col("rank") <= max_grams).join(F.broadcast(total), "lang")
    found = top.select("lang", "gram", (F.col("n") / F.col("total")).alias("share")).toPandas()
    own = found[found["share"] * 5 >= found.groupby("gram")["share"].transform("max")]
    return LanguageFilter.build({name: own.loc[own["lang"] == name, "gram"].to_numpy().view(np.uint64) for name in share})


def _by_frequency():
    from pyspark.sql import Window

    return Window.partitionBy("lang").orderBy(F.desc("n"), "gram")


def predict_language(spark, model: LanguageFilter, text: Column) -> Column:
    """``struct(lang, score)`` for a text: the language and the share of n-grams that it contains.

    A NULL text, one without a letter, or a model without languages gives
    ``und`` and 0.  Texts without n-grams (single letters only) and texts
    unlike every language get the first language by name, with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        if not known.languages:
            return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
        hits, total = known.counts(texts)
        best = hits.argmax(axis=1)
        score = np.clip(hits[np.arange(len(texts)), best] / np.maximum(total, 1), 0, 1)
        lettered = np.array([total[i] > 0 or any(map(str.isalpha, t or "")) for i, t in enumerate(texts)], dtype=bool)
        names = np.array(known.languages, dtype=object)[best]
        return pd.DataFrame({"lang": np.where(lettered, names, UNDETERMINED), "score": np.where(lettered, score, 0.0)})

    return predict(text)
