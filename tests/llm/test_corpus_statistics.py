"""License spans, phrase collocations and whitening against plain versions on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from admart.llm import queries
from admart.llm.licenses import NOTICES, Template, license_spans
from admart.llm.phrases import PhraseTrie, collocations
from admart.llm.whitening import whiten

ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def save(df, location, table):
    df.write.parquet(f"{location}/{table}.parquet")


def test_license_labels_count_every_place(spark, documents, tmp_path):
    rng = random.Random(1)
    texts = [None, "", "...", "MIT", "MIT-License", "the mit License mit license", "É mit_license", "Apache\nLICENSE general public\x00license", "public license general", "word " * 50_000 + "mit license"]
    texts += [" ".join(rng.choices(["mit", "license,", "Apache", "general", "PUBLIC", "é"], k=rng.randint(1, 40))) for _ in range(200)]
    save(documents([*enumerate(texts), (5, texts[5]), (None, "apache license")]), tmp_path, "documents")
    names = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for r in queries.license_labels(spark, str(tmp_path)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ("apache license" if r.doc_id is None else texts[r.doc_id] or "").translate(ASCII_LOWER))
        places = [(i, label) for name, label in names.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min((i for i, _ in places), default=None), max((i for i, _ in places), default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert queries.license_labels(spark, str(tmp_path)).count() == len(texts) + 2


def test_notices_are_found_with_some_words_changed(spark):
    free = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = {
        f"x y. {free} and more": ["mit"],
        free.replace("free of charge", "entirely free of any charge"): ["mit"],
        free.replace("to any person obtaining a copy", "to whoever holds one"): [],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "licensed under the new apache license": [],
        f"{free}. {free}!": ["mit", "mit"],
    }
    rows = spark.createDataFrame([(t, "own", 7) for t in texts], "text string, label string, share long")
    found = defaultdict(list)
    for r in license_spans(rows.withColumn("key", F.xxhash64("text")), NOTICES).collect():
        found[r.key] += [r.label] if r.label else []
    for r in rows.select("text", F.xxhash64("text").alias("key")).collect():
        assert found[r.key] == texts[r.text], r.text
    spans = license_spans(rows.limit(1), [Template("t", "granted free of charge")]).collect()
    assert [(s.start, s.end, s.share) for s in spans] == [(5, 9, 1.0)]
    assert license_spans(rows.filter("false")).count() == 0


def brute_collocations(rows, min_count, top, longest):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for m in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i : i + m] for p, a in often.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if a >= f[p[i : i + m]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_plain_counts(spark, documents):
    rng = random.Random(2)
    pool = ["a", "B", "b", "cc", "É", "é\x00", "d-d", "e", "f\te", "g.", "h,", "i\n", "new york", "\x1cx", "▁"]
    texts = [None, "", " . ", *[" ".join(rng.choices(pool, k=rng.randint(1, 60))) for _ in range(300)]]
    # Texts longer than one block, one of them a single piece.
    texts += [" ".join(rng.choices(pool[:8], k=700_000)), "x y " * 400_000]
    rows = [(i, t, rng.choice(["en", "de", "und", None])) for i, t in enumerate(texts)]
    docs = documents(rows)
    for least, top, longest in ((3, 2000, 5), (20, 7, 3), (20, 50, 2)):
        got = collocations(docs.withColumnsRenamed({"n_chars": "score"}), min_count=least, top=top, max_words=longest)
        assert sorted(tuple(r) for r in got.collect()) == brute_collocations([(lang, t) for _, t, lang in rows], least, top, longest)
    assert collocations(docs.filter("false")).count() == 0


def test_trie_bursts_and_spills_whole_subtrees():
    rng = random.Random(3)
    phrases = [b"".join(rng.randint(1, 5).to_bytes(4) for _ in range(rng.randint(2, 4))) for _ in range(3000)]
    trie, seen = PhraseTrie(burst_size=20), Counter()
    for start in range(0, len(phrases), 100):
        trie.add(phrases[start : start + 100])
        if len(trie) > 200:
            for run in trie.spill(100):
                assert run == sorted(run)
                seen.update(dict(run))
            assert len(trie) <= 100
    for run in trie.spill(-1):
        seen.update(dict(run))
    assert len(trie) == 0 and seen == Counter(phrases)


def test_whitening_is_exact_and_decorrelates(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist()
    odd = [None, [], [1.0] * 5, [None, *[1.0] * 5], [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6]
    rows = spark.createDataFrame([(i % 290, v, "x") for i, v in enumerate([*vectors, *vectors[:150], *odd])], "vec_id long, embedding array<double>, n string")
    got = whiten(rows, components=4).collect()
    x = np.floor(256 * np.array([*vectors, *vectors[:150]])).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    expected = Counter((i % 290, int(((n * v - sums) ** 2).sum()), c + 1, round(abs(w[c]), 6)) for i, (v, w) in enumerate(zip(x, white)) for c in range(4))
    assert Counter((r.vec_id, int(r.deviation), r.component, round(abs(r.whitened), 6)) for r in got) == expected
    assert {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    assert np.allclose(sorted({r.explained for r in got}), (values / values.sum())[2:])
    assert whiten(rows.filter("false")).count() == 0


def test_whitening_of_huge_entries_and_of_vectors_that_do_not_vary(spark):
    huge = spark.createDataFrame([(i, [float(i * 10**12), 1.0]) for i in range(5)], "vec_id long, embedding array<double>")
    got = {(r.vec_id, r.component): r for r in whiten(huge).collect()}
    steps = [i * 256 * 10**12 for i in range(5)]
    assert all(int(got[i, 1].deviation) == (5 * s - sum(steps)) ** 2 for i, s in enumerate(steps))
    assert all(got[i, 2].whitened is None and abs(abs(got[i, 1].whitened) - abs(i - 2) / 2**0.5) < 1e-9 for i in range(5))
