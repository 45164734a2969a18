"""A hidden Markov language model, trained by Baum-Welch over all partitions.

A state emits a word class: each frequent word is its own class, and the other
words share one with those of the same ending.  The more words the corpus has,
the more of them count as frequent, up to what every task can hold.  Inside a class, a word has its
smoothed share of the class's count.  The probability of a text is thus exact
over an open vocabulary, while the model that tasks hold stays bounded.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.llm.token_counts import most_frequent
from admart.session import stored

STATES = 6
# A quarter of all distinct words are frequent, but no fewer and no more than these (about 30 MB in each task).
FREQUENT_SHARE = 4
LEAST_FREQUENT, MOST_FREQUENT = 32_768, 131_072
ENDINGS = 4096
ENDING_BYTES = 3
END_OF_TEXT = b""
# Word classes are handled in stretches of this length, side by side.
STRETCH = 64
BATCH_TOKENS = 250_000


@dataclass(frozen=True)
class WordCounts:
    """Training counts: totals, the most frequent words, and the other words by ending."""

    tokens: int
    words: int
    frequent: dict[bytes, int]
    counts: np.ndarray
    ending_tokens: np.ndarray
    ending_words: np.ndarray

    @property
    def n_classes(self) -> int:
        return len(self.counts) + ENDINGS

    def classes(self, text: bytes | None) -> tuple[np.ndarray, list[bytes]]:
        """The class of each word and of the end of the text, and the words that are not frequent."""
        out, others, known, first = [], [], self.frequent, len(self.counts)
        for word in (text or b"").lower().split():
            at = known.get(word)
            if at is None:
                at = first + crc32(word[-ENDING_BYTES:]) % ENDINGS
                others.append(word)
            out.append(at)
        return np.array([*out, 0], dtype=np.int64), others


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over the binary column ``text``; every text also counts one end."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update((text or b"").lower().split())
            found[END_OF_TEXT] += len(batch)
            if len(found) > 300_000:
                yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                found = Counter()
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return stored(texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")


def summarise_counts(words: DataFrame) -> WordCounts:
    """What tasks need to know of the counts; it grows with the vocabulary up to ``MOST_FREQUENT`` words."""
    ending = (F.crc32(F.substring("word", -ENDING_BYTES, ENDING_BYTES)) % ENDINGS).cast("int")
    by_ending = words.filter(F.length("word") > 0).groupBy(ending.alias("e")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()
    tokens, types = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for r in by_ending:
        tokens[r["e"]], types[r["e"]] = r["n"], r["v"]
    ends = words.filter(F.length("word") == 0).agg(F.sum("n")).first()[0] or 0
    total, distinct = int(tokens.sum()) + ends, int(types.sum()) + (ends > 0)
    frequent = min(MOST_FREQUENT, max(LEAST_FREQUENT, distinct // FREQUENT_SHARE))
    top = most_frequent(words.filter(F.length("word") > 0), frequent).select("word", "n").toPandas().sort_values(["n", "word"], ascending=[False, True])
    endings = np.array([crc32(word[-ENDING_BYTES:]) % ENDINGS for word in top["word"]], dtype=np.int64)
    tokens -= np.bincount(endings, weights=top["n"], minlength=ENDINGS)
    types -= np.bincount(endings, minlength=ENDINGS)
    counts = np.concatenate([[ends], top["n"]]).astype(float)
    return WordCounts(total, distinct, {bytes(word): i for i, word in enumerate(top["word"], 1)}, counts, tokens, types)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """First-state, transition and emission probabilities; ``emission[c, s]`` is that of class c in state s."""

    start: np.ndarray
    move: np.ndarray
    emission: np.ndarray


    def log10_likelihood(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The log10 probability of each sequence by the scaled forward recursion."""
        return self._forward(classes, _Stretches(lengths))[0]

    def _forward(self, classes: np.ndarray, cut: "_Stretches") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-likelihoods, each stretch's matrix from its first to the next one's first state, and the states it starts in.

        The matrices of all stretches are multiplied up side by side; then each
        sequence runs through its own.  Both are rescaled as they go.
        """
        n, size = len(cut.start), len(self.start)
        through, scale = np.tile(np.eye(size), (n, 1, 1)), np.zeros(n)
        for t in range(cut.longest):
            on = cut.active(t)
            emitted = through[:on] * self.emission[classes[cut.start[:on] + t]][:, None, :]
            through[:on] = (emitted.reshape(-1, size) @ self.move).reshape(-1, size, size)
            if t % 8 == 7 or t == cut.longest - 1:
                total = through.sum(axis=(1, 2))
                through /= total[:, None, None]
                scale += np.log10(total)
        state, out = np.tile(self.start, (len(cut.order), 1)), np.zeros(len(cut.order))
        entered = np.empty((n, size))
        for own, at in cut.rounds():
            entered[at] = state[own]
            moved = np.einsum("ns,nst->nt", state[own], through[at])
            total = moved.sum(axis=1)
            state[own] = moved / total[:, None]
            out[own] += np.log10(total) + scale[at]
        return out, through, entered

    def expected_counts(self, classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts: first states, moves between states, and the states of each token."""
        cut = _Stretches(lengths)
        _, through, state = self._forward(classes, cut)
        size, n = len(self.start), len(cut.start)
        after = np.ones((n, size))
        behind = np.ones((len(lengths), size))
        for own, at in reversed(list(cut.rounds())):
            after[at] = behind[own]
            back = np.einsum("nst,nt->ns", through[at], behind[own])
            behind[own] = back / back.sum(axis=1, keepdims=True)
        seen = []
        for t in range(cut.longest):
            on = cut.active(t)
            here = state[:on] * self.emission[classes[cut.start[:on] + t]]
            here /= here.sum(axis=1, keepdims=True)
            seen.append(here)
            state[:on] = here @ self.move
        moves, tokens = np.zeros((size, size)), np.empty((len(classes), size))
        for t in range(cut.longest - 1, -1, -1):
            on, here = cut.active(t), seen[t]
            ahead = after[:on] @ self.move.T
            weight = 1 / (here * ahead).sum(axis=1, keepdims=True)
            tokens[cut.start[:on] + t] = here * ahead * weight
            goes_on = cut.start[:on] + t != cut.final[:on]
            moves += (here * weight * goes_on[:, None]).T @ after[:on] * self.move
            before = self.emission[classes[cut.start[:on] + t]] * ahead
            after[:on] = before / before.sum(axis=1, keepdims=True)
        return tokens[np.cumsum(lengths) - lengths].sum(axis=0), moves, tokens


class _Stretches:
    """Sequences cut into stretches, the longest first."""

    def __init__(self, lengths: np.ndarray):
        offsets, pieces = np.cumsum(lengths) - lengths, -(-lengths // STRETCH)
        owner = np.repeat(np.arange(len(lengths)), pieces)
        rank = np.arange(len(owner)) - (np.cumsum(pieces) - pieces)[owner]
        sizes = np.minimum(STRETCH, lengths[owner] - rank * STRETCH)
        by_size = np.argsort(-sizes, kind="stable")
        self.start, self.final = (offsets[owner] + rank * STRETCH)[by_size], (offsets + lengths - 1)[owner][by_size]
        self.sizes, self.longest = -sizes[by_size], int(sizes.max(initial=0))
        self.place = np.empty(len(owner), dtype=np.int64)
        self.place[by_size] = np.arange(len(owner))
        self.first, self.pieces = np.cumsum(pieces) - pieces, pieces
        self.order = np.argsort(-pieces, kind="stable")

    def active(self, t: int) -> int:
        """How many stretches have a token ``t``."""
        return int(np.searchsorted(self.sizes, -t, side="left"))

    def rounds(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sequences that have an r-th stretch, and that stretch's place, for r = 0, 1, ..."""
        descending = -self.pieces[self.order]
        for r in range(int(self.pieces.max(initial=0))):
            own = self.order[: np.searchsorted(descending, -r, side="left")]
            yield own, self.place[self.first[own] + r]


def _batches(texts: pd.Series, known: WordCounts) -> Iterator[tuple[list[np.ndarray], list[list[bytes]]]]:
    """Word classes and other words of successive texts, about ``BATCH_TOKENS`` tokens at a time."""
    held, others, size = [], [], 0
    for text in texts:
        classes, rest = known.classes(text)
        held.append(classes)
        others.append(rest)
        size += len(classes)
        if size > BATCH_TOKENS:
            yield held, others
            held, others, size = [], [], 0
    if held:
        yield held, others


def class_sequences(texts: DataFrame, known: WordCounts) -> DataFrame:
    """``classes``: the word classes of every text as packed 32-bit numbers, stored, so that no round of training splits a text again."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    @F.pandas_udf("binary")
    def encode(column: pd.Series) -> pd.Series:
        counts = shared.value
        return pd.Series([counts.classes(text)[0].astype("<i4").tobytes() for text in column], dtype=object)

    return stored(texts.select(encode("text").alias("classes")), "classes")


def baum_welch_step(sequences: DataFrame, known: WordCounts, model: HiddenMarkovModel) -> HiddenMarkovModel:
    """One round of training: expected counts from every partition, summed by Spark, give the next model."""
    shared = sequences.sparkSession.sparkContext.broadcast(model)
    size, n = len(model.start), known.n_classes
    names = [f"s{i}" for i in range(size)]

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = shared.value
        total = np.zeros((n + size + 1, size))
        for batch in batches:
            lengths = batch["classes"].map(len).to_numpy(dtype=np.int64) // 4
            group = (np.cumsum(lengths) - lengths) // BATCH_TOKENS
            for _, held in batch["classes"].groupby(group):
                classes = np.frombuffer(b"".join(held), dtype="<i4").astype(np.int64)
                first, moves, tokens = current.expected_counts(classes, held.map(len).to_numpy(dtype=np.int64) // 4)
                for s in range(size):
                    total[:n, s] += np.bincount(classes, weights=tokens[:, s], minlength=n)
                total[n : n + size] += moves
                total[-1] += first
        rows = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame(total[rows], columns=names).assign(row=rows)[["row", *names]]

    summed = sequences.mapInPandas(expect, "row long, " + ", ".join(f"{c} double" for c in names)).groupBy("row").agg(*[F.sum(c).alias(c) for c in names]).toPandas()
    total = np.zeros((n + size + 1, size))
    total[summed["row"].to_numpy(dtype=np.int64)] = summed[names].to_numpy()
    return _estimate(total[-1], total[n : n + size], total[:n], known)


def _estimate(first: np.ndarray, moves: np.ndarray, tokens: np.ndarray, known: WordCounts) -> HiddenMarkovModel:
    """Smoothed probabilities: each state's counts lean on the corpus's shares with the weight of 500 tokens."""
    overall = np.concatenate([known.counts, known.ending_tokens]) + 0.5
    overall /= overall.sum()
    emission = tokens + 500 * overall[:, None]
    move = moves + 1
    return HiddenMarkovModel((first + 1) / (first + 1).sum(), move / move.sum(axis=1, keepdims=True), emission / emission.sum(axis=0))


def _first_model(sequences: DataFrame, known: WordCounts) -> HiddenMarkovModel:
    """Where training starts: states from the words of texts unlike one another, each next one the text that the states so far expect least.

    No count of these texts stays in the model: every round counts all texts anew.
    """
    shares = []
    for r in sequences.orderBy(F.xxhash64("classes")).limit(300).collect():
        classes, counts = np.unique(np.frombuffer(r["classes"], dtype="<i4"), return_counts=True)
        if counts.sum() > 30:
            shares.append((classes, np.sqrt(counts / counts.sum())))
    chosen: list[np.ndarray] = []
    while shares and len(chosen) < STATES:
        classes, share = min(shares, key=lambda s: max((float(s[1] @ c[s[0]]) for c in chosen), default=0.0))
        chosen.append(np.bincount(classes, weights=share, minlength=known.n_classes))
    tokens = np.stack([1000 * c**2 for c in chosen], axis=1) if chosen else np.zeros((known.n_classes, STATES))
    return replace(_estimate(np.zeros(STATES), np.zeros((STATES, STATES)), tokens, known), move=np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1)))


def train_hidden_markov_model(texts: DataFrame, known: WordCounts, rounds: int = 8) -> HiddenMarkovModel:
    """``rounds`` of Baum-Welch, each over every text."""
    sequences = class_sequences(texts, known)
    return reduce(lambda model, _: baum_welch_step(sequences, known, model), range(rounds), _first_model(sequences, known))


def score_texts(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """``docs`` without its text, with token counts and two log10 probabilities of each text.

    Learns from the rows for which ``training`` is true.  ``base_score`` is that
    of smoothed word counts alone, ``score`` the hidden Markov model's.  A NULL
    text counts as empty, which is one token, the end.  Words that are not
    frequent meet their training counts in a join; each row is scored on its
    own, also where rows repeat, and columns named like a result are replaced.
    All words of one text are held in memory at once.  Without training rows all words are unknown.
    """
    texts = docs.filter(training).select(F.col(text).cast("binary").alias("text"))
    words = count_words(texts)
    known = summarise_counts(words)
    shared = docs.sparkSession.sparkContext.broadcast((known, train_hidden_markov_model(texts, known)))

    @F.pandas_udf("n_tokens long, n_known long, base double, path double, others array<binary>")
    def score(column: pd.Series) -> pd.DataFrame:
        counts, model = shared.value
        logs = np.concatenate([np.log10(counts.counts + 0.5), np.zeros(ENDINGS)])
        inside = np.concatenate([np.zeros(len(counts.counts)), np.log10(counts.ending_tokens + 0.5 * (counts.ending_words + 1))])
        out = []
        for held, others in _batches(column, counts):
            classes, lengths = np.concatenate(held), np.array([len(h) for h in held])
            at = np.cumsum(lengths) - lengths
            base, path = np.add.reduceat(logs[classes], at), model.log10_likelihood(classes, lengths) - np.add.reduceat(inside[classes], at)
            seen = lengths - [len(o) for o in others] - (counts.counts[0] == 0)
            out.append(pd.DataFrame({"n_tokens": lengths, "n_known": seen, "base": base, "path": path, "others": others}))
        return pd.concat(out) if out else pd.DataFrame(columns=["n_tokens", "n_known", "base", "path", "others"])

    own = [c for c in docs.columns if c not in (text, "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    scored = stored(docs.select(F.monotonically_increasing_id().alias("_row"), *own, score(F.col(text).cast("binary")).alias("_s")), "scores")
    rare = scored.select("_row", F.explode("_s.others").alias("word")).join(words, "word")
    found = rare.groupBy("_row").agg(F.count(F.lit(1)).alias("_n"), F.sum(F.log10(F.col("n") + 0.5)).alias("_log"))
    n, unseen = F.coalesce("_n", F.lit(0)), float(np.log10(0.5))
    other_logs = F.coalesce("_log", F.lit(0.0)) + (F.size("_s.others") - n) * unseen
    return scored.join(found, "_row", "left").select(
        *own,
        "_s.n_tokens",
        (F.col("_s.n_known") + n).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("_s.base") + other_logs - F.col("_s.n_tokens") * float(np.log10(known.tokens + 0.5 * (known.words + 1)))).alias("base_score"),
        (F.col("_s.path") + other_logs).alias("score"),
    )
