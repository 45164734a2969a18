"""Sharding, mixing, quality rules, URLs, WARC archives and the pipeline on small made-up tables."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from admart.llm import queries, warc
from admart.llm.mixing import in_turn, mix_sources
from admart.llm.quality_rules import learn_decision_list, text_statistics
from admart.llm.sharding import fit_shard_tree, number_within
from admart.llm.url_filter import judge_urls
from admart.session import new_work_dir


def test_shards_are_even_and_keep_equal_texts_together(spark, documents):
    rng = random.Random(1)
    docs = documents([(i, "x" * rng.randint(0, 400)) for i in range(400)] + [(i, "the same text") for i in range(400, 440)] + [(None, None), (None, None)])
    for shards in (1, 5, 16):
        placed = fit_shard_tree(docs, shards=shards).assign(docs)
        assert placed.columns == [*docs.columns, "shard"]
        rows = number_within(placed, "shard", "doc_id").collect()
        size, where = Counter(), {}
        for r in rows:
            size[r.shard] += len(r.text or "") + 1
            assert where.setdefault(r.text or "", r.shard) == r.shard
        assert len(rows) == 442 and set(size) == set(range(shards))
        assert max(size.values()) - min(size.values()) < 1500
        for s in size:
            assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert fit_shard_tree(docs.filter("false"), shards=4).assign(docs.filter("false")).count() == 0
    assert fit_shard_tree(docs, target_bytes=10**9).assign(docs).filter("shard != 0").count() == 0


def test_mix_meets_capped_targets_and_agrees_on_reruns(spark, documents):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randint(1, 9)), None, s) for i, s in enumerate([None] * 300 + ["a"] * 900 + ["b"] * 200 + ["c"] * 100)]
    docs = documents([*rows, (5000, None, None, "empty")])
    mix = lambda: mix_sources(docs, in_turn(3, 1, 2), share=1.5).select("doc_id", "source", "size", "source_size", "target", "copies").collect()
    got = mix()
    assert sorted(map(str, got)) == sorted(map(str, mix())) and len(got) == docs.count()
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    weight = {"a": 3, "b": 1, "c": 2, "empty": 3, None: 1}
    open_sources = [s for s in size if target[s] < 2 * size[s]]
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6 * sum(size.values())
    assert len({round(target[s] / weight[s], 6) for s in open_sources}) == 1
    assert all(abs(taken[s] - target[s]) <= 9 for s in size)
    assert mix_sources(docs.filter("false"), in_turn(1), share=1.5).count() == 0


def test_mix_meets_its_target_where_many_texts_share_an_id(spark, documents):
    docs = documents([(max(0, i - 200), f"text {i} " + "w " * (i % 7), None, "a") for i in range(600)])
    for share in (0.2, 0.4, 0.6, 0.8):
        r = mix_sources(docs, in_turn(1), share=share).agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target")).first()
        assert abs(r.taken - r.target) <= 8


def brute_statistics(text):
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered.update(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_brute_force_and_rules_hold_on_other_rows(spark, documents):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a " * 20, "é# |\n\n\né# |"] + ["".join(rng.choices(["a ", "b ", "c\n", "#"], k=rng.randint(1, 80))) for _ in range(200)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for r in text_statistics(documents(list(enumerate(texts)))).collect():
        assert tuple(r[n] for n in names) == brute_statistics(r.text)
    # Bad documents are those with symbols or with capitals.
    kinds = ["good words here and there ", "good# words* here$ and% there ", "GOOD WORDS HERE AND THERE "]
    docs = text_statistics(documents([(i, "".join(rng.choices(kinds[i % 3].split(" "), k=9)) + kinds[i % 3] * 3) for i in range(600)])).withColumn("bad", (F.col("doc_id") % 3 != 0).cast("int"))
    rules = learn_decision_list(docs.filter("doc_id < 400"), "bad")
    judged = docs.filter("doc_id >= 400").select("bad", rules.reason().alias("why")).collect()
    assert sum((r.why is not None) == (r.bad == 1) for r in judged) > 0.97 * len(judged)
    assert learn_decision_list(docs.filter("false"), "bad").rules == []


def test_the_same_rows_give_the_same_rules_however_they_are_stored(spark, documents):
    rng = random.Random(8)
    # Made-up labels: bad documents tend to have more symbols.
    docs = documents([(i, " ".join(rng.choices(["word", "an", "other", "#", "$x", "Y"], weights=[5, 5, 5, 3 * (i % 3 == 0), 1, 1], k=60))) for i in range(900)])
    rows = text_statistics(docs.withColumn("n_words", F.lit("own"))).withColumn("bad", (F.col("doc_id") % 3 == 0).cast("int"))
    lists = [learn_decision_list(rows.repartition(n, "text"), "bad").rules for n in (2, 7)]
    assert lists[0] == lists[1] != []


def test_urls_follow_the_longest_rule_and_the_rest_is_learned(spark):
    urls = {
        "http://A.Example.com/en/1?x=/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/#a": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com": ("notexample.com", "", None, None),
        "http://x.net/es/a://b": ("x.net", "/es/a://b", "net/es/", "block"),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, rule_note string").withColumns({"length": F.lit(1), "block_score": F.lit("own")})
    for r in judge_urls(pages, queries.URL_RULES).collect():
        host, path, rule, verdict = urls[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"]) and r.rule_note == "kept"
    learned = spark.range(600).select(F.concat(F.lit("http://h"), "id", F.when(F.col("id") % 2 == 0, ".bad.org/x/1").otherwise(".good.org/y/2")).alias("url"))
    rules = {f"h{i}.{'bad' if i % 2 == 0 else 'good'}.org/": "block" if i % 2 == 0 else "allow" for i in range(0, 600, 5)}
    rest = judge_urls(learned, rules).filter("rule IS NULL").collect()
    assert len(rest) == 480 and all((r.verdict == "block") == (".bad." in r.url) for r in rest)


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_archives_give_back_every_payload_digest(spark, broadcast_limit):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, broadcast_limit)
    big = "é\r\n\r\nWARC/1.1\r\n" * 700
    html = [None, "", "short", "short", big, big, big, "x\r\n", "\r\n\r\n", "a" * 1000, "a" * 1000, "a" * 999, "a" * 999]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://h/{i} \r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = new_work_dir(spark, "test-warc")
    try:
        warc.write_archives(warc.records(pages, chunk_bytes=1000), path)
    finally:
        spark.conf.set(limit, usual)
    got = {int(r.record_id): r for r in warc.read_records(spark, path).collect()}
    last = {h: i for i, h in enumerate(html)}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        body = (h or "").encode()
        copy = len(body) >= 1000 and last[h] != i
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].intact) == (len(body), hashlib.sha1(body).hexdigest(), True)
        assert (got[i].record_type, got[i].refers_to) == (("revisit", str(last[h])) if copy else ("response", None))
    chunks = warc.read_chunks(spark, path).filter("record_id = '6'").orderBy("chunk").collect()
    assert [c.chunk for c in chunks] == list(range(-(-len(big.encode()) // 1000))) and sum(c.chunk_bytes for c in chunks) == len(big.encode())
    assert all(c.digest == hashlib.sha1(big.encode()[: 1000 * (c.chunk + 1)]).hexdigest() for c in chunks)


def test_payloads_under_one_page_id_are_archived_each_for_itself(spark):
    a, b, c = ("a" * 1000, "b" * 1000, "c" * 1000)
    pages = spark.createDataFrame([(0, "u", a), (0, "u", b), (0, "u", c), (1, "u", a), (2, "u", b)], "page_id long, url string, html string")
    path = new_work_dir(spark, "test-warc")
    warc.write_archives(warc.records(pages), path)
    sha1 = lambda text: hashlib.sha1(text.encode()).hexdigest()
    got = sorted((r.record_id, r.payload_digest, r.refers_to or "", r.intact) for r in warc.read_records(spark, path).collect())
    assert got == sorted([("0", sha1(a), "1", True), ("0", sha1(b), "2", True), ("0", sha1(c), "", True), ("1", sha1(a), "", True), ("2", sha1(b), "", True)])


def test_pipeline_keeps_clean_documents_and_columns(spark, data_root):
    location = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, location)
        assert kept.columns == docs.columns and kept.count() > 0.9 * docs.count(), name
    out = corpus_pipeline.run(spark, location)
    assert out.columns == [*docs.columns, "shard"] and out.join(docs, "doc_id", "left_anti").count() == 0
    benchmark = [" ".join(r.text.lower().split()) for r in spark.read.parquet(f"{location}/benchmark.parquet").collect() if r.text]
    texts = [" ".join(r.text.lower().split()) for r in out.select("text").distinct().collect()]
    assert not any(b in t for t in texts for b in benchmark if len(b) >= 8)
    none = docs.filter("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, location).count() == 0
