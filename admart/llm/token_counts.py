"""Exact token counts, with token ids built only once for each distinct pre-token.

A text is cut into pre-tokens: the blanks before a word, and the word.  No
piece of the vocabulary reaches from the end of one pre-token into the next,
so the tokens of a text are the sum over its distinct pre-tokens of frequency
times pieces, and each distinct pre-token needs tokenizing only once.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.session import stored

BLANK = "▁"  # how the vocabulary writes a blank
PRETOKEN = re.compile(f"[ {BLANK}]+[^ {BLANK}]*")
# The most frequent pre-tokens, whose counts every task gets; about 20 MB.
MAX_COMMON = 200_000
# Longer pre-tokens are not looked up in a shared table.
MAX_SHARED_CHARS = 48
# Distinct pre-tokens that a task holds before it passes their frequencies on.
MAX_HELD = 400_000


def default_model(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def splits_at_blanks(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece holds a blank behind another character."""
    return not any(re.search(f"[^{BLANK}]{BLANK}", model.id_to_piece(i)) for i in range(model.get_piece_size()))


def pretokens(text: str) -> Iterable[str]:
    """The pre-tokens of a text, without the first blank of each, which the tokenizer adds again."""
    if BLANK in text or "  " in text or text[:1] == " " or len(text) > 1 << 20:
        return (m.group()[1:] for m in PRETOKEN.finditer(" " + text))
    return text.split(" ")


@dataclass(frozen=True)
class Pieces:
    """Counts the pieces of single pre-tokens with a sentencepiece model, given as the bytes of its file."""

    model: sentencepiece.SentencePieceProcessor
    cut: Callable[[str], Iterable[str]]

    @classmethod
    def load(cls, content: bytes) -> "Pieces":
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return cls(model, pretokens if splits_at_blanks(model) else lambda text: [text])

    def frequencies(self, text: str | None) -> Counter:
        return Counter(self.cut(text)) if text else Counter()

    def count(self, parts: list[str]) -> list[int]:
        """Pieces of each pre-token; a blank that stands alone is one."""
        return [len(ids) if part else 1 for part, ids in zip(parts, self.model.encode(parts, num_threads=1))]


def _distinct(texts: DataFrame, model: Broadcast) -> DataFrame:
    """``(part, n, pieces)`` for each distinct pre-token of at most ``MAX_SHARED_CHARS`` characters."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, seen = Pieces.load(model.value), Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(p for p in pieces.cut(text) if len(p) <= MAX_SHARED_CHARS)
                if len(seen) > MAX_HELD:
                    yield pd.DataFrame(seen.items(), columns=["part", "n"])
                    seen.clear()
        if seen:
            yield pd.DataFrame(seen.items(), columns=["part", "n"])

    @F.pandas_udf("int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = Pieces.load(model.value)
        for parts in batches:
            yield pd.Series(pieces.count(parts.tolist()), dtype="int32")

    tallied = texts.filter("length(text) > 0").mapInPandas(tally, "part string, n long")
    return tallied.groupBy("part").agg(F.sum("n").alias("n")).withColumn("pieces", count("part"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the largest ``n``, at most ``most``: all from a frequency on that a histogram gives."""
    level = F.floor(8 * F.log2("n"))
    held, least = 0, None
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += r["count"]
        if held > most:
            break
        least = r["level"]
    return counts.filter(level >= least) if least is not None else counts.limit(0)


def count_tokens(docs: DataFrame, text: str = "text", model_file: str | None = None, out: str = "n_tokens") -> DataFrame:
    """``docs`` without its text and with the number of tokens that the sentencepiece model gives it.

    Every distinct pre-token of the corpus is tokenized once.  The counts of the
    most frequent ones, ``MAX_COMMON`` at most, are sent to the tasks, which add them up
    where the text is; only the rare ones are shuffled, to be joined with the
    table of counts, so no join key is hot.  Pre-tokens over ``MAX_SHARED_CHARS``
    characters hardly ever repeat and are tokenized where they stand.

    NULL and empty texts have 0 tokens, every row stays, repeated ones too, and
    a column that is already named ``out`` is replaced.
    """
    spark = docs.sparkSession
    with open(model_file or default_model(), "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    counts = stored(_distinct(docs.select(F.col(text).alias("text")), model), "tokens")
    top = most_frequent(counts, MAX_COMMON).select("part", "pieces").toPandas()
    common = spark.sparkContext.broadcast(dict(zip(top["part"], top["pieces"].tolist())))

    @F.pandas_udf("tokens long, parts array<string>, times array<long>")
    def add_common(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces, known = Pieces.load(model.value), common.value
        for texts in batches:
            tokens, parts, times = [], [], []
            for frequencies in map(pieces.frequencies, texts):
                rest = [p for p in frequencies if p not in known]
                long = [p for p in rest if len(p) > MAX_SHARED_CHARS]
                rare = [p for p in rest if len(p) <= MAX_SHARED_CHARS]
                here = sum(n * known.get(p, 0) for p, n in frequencies.items())
                tokens.append(here + sum(frequencies[p] * n for p, n in zip(long, pieces.count(long))))
                parts.append(rare)
                times.append([frequencies[p] for p in rare])
            yield pd.DataFrame({"tokens": tokens, "parts": parts, "times": times})

    own = [F.col(f"`{c}`") for c in docs.columns if c not in (text, out)]
    # Row numbers are fixed once they are stored, whatever task is run again later.
    rows = stored(docs.select(F.struct(*own, F.lit(0).alias("_")).alias("own"), F.monotonically_increasing_id().alias("row"), add_common(text).alias("c")), "tokens")
    rare = rows.select("row", F.explode(F.arrays_zip("c.parts", "c.times")).alias("p")).select("row", F.col("p.parts").alias("part"), F.col("p.times").alias("times"))
    added = rare.join(counts.select("part", "pieces"), "part").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rare"))
    return rows.select("row", "own", "c.tokens").join(added, "row", "left").select(
        *[F.col(f"own.`{c}`") for c in docs.columns if c not in (text, out)], (F.col("tokens") + F.coalesce("rare", F.lit(0))).alias(out)
    )
