"""Language ID, token counts, the language model, SimHash and decontamination on small made-up texts."""

import itertools
import random
import tracemalloc

import numpy as np
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from admart.llm import markov, stages, token_counts
from admart.llm.decontamination import _index, benchmark_passages, edits, without_passages
from admart.llm.language_id import predict_language, train_language_filter
from admart.llm.simhash import near_duplicate_groups, near_links
from admart.llm.token_counts import count_tokens, default_model

# Two invented languages, and texts that are odd in some way; made up for the tests.
SYLLABLES = {"aa": ["the", "ing", "wor", "sh"], "bb": ["ñu", "que", "ción", "lla"]}
ODD = [None, "", " ", "  two  blanks ", "a\tb\r\nc\x00", "▁x ▁", "ﬁ ａ é 😀", "<s> </s> <unk>", "12 34 !!", "x", "word " * 30_000]


def words(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_language_is_learned_and_odd_texts_have_a_defined_one(spark, documents):
    rng = random.Random(1)
    docs = documents([(i, words(rng, lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 40)] + [(900, None, "aa"), (901, "x y", None)])
    model = train_language_filter(docs.filter("doc_id % 4 != 0"))
    held_out = docs.filter("doc_id % 4 = 0 AND doc_id < 900").select("lang", predict_language(spark, model, F.col("text")).alias("p")).collect()
    assert all(r.lang == r.p.lang and r.p.score > 0.8 for r in held_out)
    odd = documents(list(enumerate(ODD))).select("text", predict_language(spark, model, F.col("text")).alias("p")).collect()
    for r in odd:
        assert (r.p.lang == "und") == (not any(map(str.isalpha, r.text or ""))) and 0 <= r.p.score <= 1
    nothing = train_language_filter(docs.filter("false"))
    assert docs.select(predict_language(spark, nothing, F.col("text")).alias("p")).select("p.lang").distinct().collect() == [("und",)]


def test_texts_in_a_script_of_thousands_of_characters_are_kept(spark, documents):
    # Invented sentences: Chinese characters drawn at random, the first ones more often.
    rng = random.Random(7)
    signs = [chr(0x4E00 + i) for i in range(3000)]
    weights = list(itertools.accumulate(1 / (i + 10) for i in range(3000)))
    sentence = lambda: "".join(rng.choices(signs, cum_weights=weights, k=rng.randint(5, 15))) + "。"
    rows = [(i, "".join(sentence() for _ in range(rng.randint(1, 30))), "many") for i in range(2000)]
    rows += [(i, words(rng, "aa", 40), "aa") for i in range(2000, 2100)] + [(3000, "αβγδε ζηθικ λμνξο " * 9, None)]
    kept = {r.doc_id for r in stages.in_known_language(spark, documents(rows), "").collect()}
    assert kept == set(range(2100))


def test_token_counts_equal_the_tokenizers(spark, documents, monkeypatch):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices("ab  ▁é\n.,1", k=rng.randint(1, 60))) for _ in range(300)] + ["seldom", "seldom", "q" * 500]
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    docs = documents(list(enumerate(texts))).withColumn("tokens", F.lit("kept")).withColumn("n_tokens", F.lit(-1))
    # With few common pre-tokens, most counts come from the join.
    for common in (token_counts.MAX_COMMON, 3):
        monkeypatch.setattr(token_counts, "MAX_COMMON", common)
        got = count_tokens(docs.union(docs.filter("doc_id = 3"))).collect()
        assert len(got) == len(texts) + 1 and {r.tokens for r in got} == {"kept"}
        assert all(r.n_tokens == len(model.encode(texts[r.doc_id] or "")) for r in got)
    assert count_tokens(docs.filter("false")).collect() == []


def test_forward_recursion_and_expected_counts_match_all_paths():
    rng = np.random.default_rng(3)
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = markov.HiddenMarkovModel(norm(rng.random(2), 0), norm(rng.random((2, 2)), 1), norm(rng.random((4, 2)), 0))
    lengths = np.array([5, 1, 7])
    x = rng.integers(0, 4, lengths.sum())
    first, moves, tokens = np.zeros(2), np.zeros((2, 2)), np.zeros((len(x), 2))
    wanted = []
    for at, n in zip(np.cumsum(lengths) - lengths, lengths):
        paths = list(itertools.product(range(2), repeat=int(n)))
        p = [model.start[z[0]] * np.prod([model.move[a, b] for a, b in zip(z, z[1:])]) * np.prod([model.emission[x[at + i], s] for i, s in enumerate(z)]) for z in paths]
        wanted.append(np.log10(sum(p)))
        for z, share in zip(paths, np.array(p) / sum(p)):
            first[z[0]] += share
            for i, s in enumerate(z):
                tokens[at + i, s] += share
            for a, b in zip(z, z[1:]):
                moves[a, b] += share
    for stretch in (2, 3, 64):
        markov.STRETCH, kept = stretch, markov.STRETCH
        got = model.expected_counts(x, lengths)
        assert np.allclose(model.log10_likelihood(x, lengths), wanted)
        markov.STRETCH = kept
        assert np.allclose(got[0], first) and np.allclose(got[1], moves) and np.allclose(got[2], tokens)


def test_model_beats_word_counts_on_held_out_texts_and_scores_repeated_rows_alike(spark, documents):
    rng = random.Random(4)
    docs = documents([(i, words(rng, lang, 60)) for i, lang in enumerate(["aa", "bb"] * 60)] + [(0, None), (0, None), (7, "new unseen")])
    scored = markov.score_texts(docs.drop("lang", "source", "n_chars"), F.col("doc_id") % 5 != 1).collect()
    assert len(scored) == 123 and all(r.score <= 0 and r.base_score <= 0 for r in scored)
    held_out = [r for r in scored if r.doc_id % 5 == 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert len({tuple(r) for r in scored if r.n_tokens == 1}) == 1
    untrained = markov.score_texts(docs.select("doc_id", "text"), F.lit(False)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 for r in untrained)


def test_every_round_of_training_counts_every_text(spark, monkeypatch):
    # Made-up texts, more than one small sample would hold.
    texts = spark.range(4000).select(F.concat(F.lit("text number "), F.col("id")).cast("binary").alias("text"))
    known = markov.summarise_counts(markov.count_words(texts))
    seen = []
    monkeypatch.setattr(markov, "baum_welch_step", lambda rows, known, model: seen.append(rows.count()) or model)
    markov.train_hidden_markov_model(texts, known)
    assert seen and set(seen) == {4000}


def components(prints, bits):
    """Brute force: the smallest key that steps of at most ``bits`` reach."""
    label = dict(prints)
    best = {k: k for k in label}
    for _ in label:
        for a, b in itertools.combinations(label, 2):
            if (label[a] ^ label[b]).bit_count() <= bits:
                best[a] = best[b] = min(best[a], best[b])
    return best


def test_near_links_lose_no_component_also_in_crowded_buckets(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    crowd = {centre ^ (1 << a) ^ (1 << b) for a in range(9) for b in range(9)}
    far = {rng.getrandbits(64) for _ in range(40)}
    chain = {x ^ (0b1111 << 4 * i) for x in list(far)[:5] for i in range(3)}
    prints = sorted(crowd | far | chain)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = near_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), 4).collect()
    at = {s: i for i, s in enumerate(signed)}
    best = {i: i for i in range(len(prints))}
    for _ in range(len(prints)):
        for r in links:
            a, b = at[r.a], at[r.b]
            assert (prints[a] ^ prints[b]).bit_count() <= 4
            best[a] = best[b] = min(best[a], best[b])
    assert best == components(enumerate(prints), 4)


def test_simhash_groups_copies_and_wordless_texts(spark, documents):
    text = "One two THREE four five six"
    docs = documents([(5, text), (3, text.lower()), (9, None), (8, " \n"), (4, "quite another text than the first")])
    got = {r.key: r for r in near_duplicate_groups(docs, F.col("doc_id")).collect()}
    assert got[5].component == got[3].component == 3 and got[9].component == 8 and got[9].fingerprint == 0 and got[4].component == 4
    hashes = [xxhash.xxh64_intdigest(" ".join(text.lower().split()[i : i + 4]), 42) for i in range(3)]
    assert got[5].fingerprint % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert near_duplicate_groups(docs.filter("false"), F.col("doc_id")).count() == 0


def brute_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def found_passages(docs, benchmark):
    found = {}
    for m in benchmark_passages(docs.withColumnRenamed("lang", "start"), benchmark).collect():
        assert m.start < m.end and (m.doc_id, m.item_id) not in found
        found[m.doc_id, m.item_id] = m.edits
    return found


def test_passages_are_found_exactly_up_to_the_edit_budget(spark, documents):
    rng = random.Random(6)
    letters = "abcdefghij "
    clean = lambda t: " ".join((t or "").lower().split())
    item = "".join(rng.choices(letters, k=120)).strip()
    passages = {1: item, 2: None, 3: "tiny", 4: item[:60].upper(), **{n: "".join(rng.choices("abcdefghij", k=n)) for n in range(8, 35)}}
    benchmark = spark.createDataFrame(list(passages.items()), "item_id long, text string")
    texts = [None, "", item, "clean " * 50, item[5:], item[:-5]]
    for n in range(0, 30, 2):
        changed = list(item)
        for at in rng.sample(range(len(changed)), n):
            changed[at] = rng.choice(["", "z", changed[at] + "y"])
        texts.append("".join(rng.choices(letters, k=300)) + "".join(changed) + "".join(rng.choices(letters, k=50)))
    for n in range(8, 35):
        for edited in range(5):
            changed = list(passages[n])
            for at in rng.sample(range(n), edited):
                changed[at] = rng.choice(["", "z", changed[at] + "y"])
            texts.append("".join(rng.choices(letters, k=rng.choice([0, 30]))) + "".join(changed) + " end" * rng.choice([0, 5]))
    got = found_passages(documents(list(enumerate(texts))), benchmark)
    expected = {}
    for i, passage in passages.items():
        for doc, text in enumerate(texts):
            if passage and len(passage) >= 8 and (least := brute_edits(clean(passage), clean(text))) <= len(clean(passage)) // 10:
                expected[doc, i] = least
    assert got == expected
    assert edits("abc", "xxabxx", 1)[0] == 1 and edits("abc", "zzzz", 1) is None


def test_short_items_count_as_whole_words_and_an_empty_benchmark_finds_nothing(spark, documents):
    docs = documents(list(enumerate(["a tiny thing", "tinyness", "TINY", "x +1 y", "x+1y"])))
    benchmark = spark.createDataFrame([(7, "Tiny"), (8, "+1"), (9, " ")], "item_id long, text string")
    assert found_passages(docs, benchmark) == {(0, 7): 0, (2, 7): 0, (3, 8): 0}
    assert found_passages(docs, benchmark.filter("false")) == {} and found_passages(docs.filter("false"), benchmark) == {}
    assert without_passages(docs, benchmark).count() == 5


def test_long_rows_of_one_character_stay_within_memory():
    words = "here the table starts with a line of dashes and then it goes on for a while until the end of it"
    dashes, line = words[:50] + "-" * 200 + words[50:], "-" * 100
    (index,) = _index([(1, dashes), (2, line), (3, words)], 0.1)
    tracemalloc.start()
    assert index.matches("-" * 100_000 + dashes) == {0: (0, 100_000, 100_000 + len(dashes)), 1: (0, 0, 100)}
    assert set(index.matches("-" * 100_000)) == {1}
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()
