"""The ready-made corpus queries on small made-up tables: every promised column, by a plain rule."""

import hashlib
import random
import re
from collections import Counter
from math import log10
from zlib import crc32

import pytest
import sentencepiece

from admart.llm import queries
from admart.llm.token_counts import default_model

LOWER = {i: i + 32 for i in range(65, 91)}
WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents, labels and pages, and the documents' texts by id."""
    rng, folder = random.Random(11), str(tmp_path_factory.mktemp("corpus"))
    pool = ["the", "Word", "é", "a#b", "line\n", "and", "$x", "other", "more", "text."]
    texts = [None, "", " \n", "same text here", "same text here", "tok " * 5000, *[" ".join(rng.choices(pool, k=rng.randint(1, 90))) for _ in range(150)]]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None])) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(0, 150, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pages = [(None, None, "x"), (1, "http://a", "y" * 1000), (2, "http://b", "y" * 1000), (3, "c", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder, dict(enumerate(texts))


def fold(doc_id, folds):
    return crc32(str(doc_id).encode()) % folds


def test_token_counts(spark, corpus):
    folder, texts = corpus
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.document_token_counts(spark, folder).collect()}
    tokens = {i: len(model.encode(t or "")) for i, t in texts.items()}
    assert got == {i: (len((t or "").encode()), tokens[i], tokens[i] > 4096) for i, t in texts.items()} and any(over for *_, over in got.values())


def test_shards(spark, corpus):
    folder, texts = corpus
    rows = queries.corpus_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32, r.law, r.grown_shard) for r in rows} == {
        i: (len((t or "").encode()) + 1, crc32((t or "").encode()), "bytes", None) for i, t in texts.items()
    }
    for shard in {r.shard for r in rows}:
        assert 0 <= shard < 16 and sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_quality(spark, corpus):
    folder, texts = corpus
    for r in queries.document_quality(spark, folder).collect():
        words = re.findall(WORD, texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed and r.rule is None)


def test_near_duplicates(spark, corpus):
    folder, texts = corpus
    got = {r.doc_id: r for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert set(got) == set(texts) and all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in got.values())
    prints = {i: int(r.fingerprint, 16) for i, r in got.items()}
    least = {i: i for i in prints}
    while (step := {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}) != least:
        least = step
    assert {i: r.component_id for i, r in got.items()} == least and prints[0] == prints[2] == 0


def test_archives_hold_pages_without_an_id(spark, corpus):
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in queries.archived_pages(spark, corpus[0]).collect()}
    sha1 = lambda text: hashlib.sha1(text.encode()).hexdigest()
    whole = "y" * 1000
    assert got == {
        None: (1, sha1("x"), "response", None), 1: (1000, sha1(whole), "revisit", 2), 2: (1000, sha1(whole), "response", None), 3: (0, sha1(""), "response", None)
    }


def test_language_model_base_scores(spark, corpus):
    folder, texts = corpus
    tokens = {i: [*re.findall(WORD, (t or "").translate(LOWER)), None] for i, t in texts.items()}
    counts = Counter(w for i, words in tokens.items() if fold(i, 5) != 1 for w in words)
    total = sum(counts.values())
    for r in queries.language_model_scores(spark, folder).collect():
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(r.doc_id, 5) == 1, len(own), sum(w in counts for w in own), total)
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert abs(r.base_score - base) < 1e-6 * max(1, abs(base)) and r.score < 0


def test_language_predictions_and_mixture(spark, corpus):
    folder, texts = corpus
    for r in queries.language_predictions(spark, folder).collect():
        assert r.held_out == (fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, texts[r.doc_id] or "")))
    for r in queries.source_mixture(spark, folder).collect():
        assert r.size == len(re.findall(WORD, texts[r.doc_id] or "")) and r.taken in (0, r.size, 2 * r.size) and r.target <= 2 * r.source_size
