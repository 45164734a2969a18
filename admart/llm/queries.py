"""Ready-made corpus queries over a folder of ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``.

Each function takes a session and the folder and runs one operator over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm.decontamination import benchmark_passages
from admart.llm.language_id import predict_language, train_language_filter
from admart.llm.licenses import NOTICES, Template, license_spans
from admart.llm.markov import score_texts
from admart.llm.mixing import in_turn, mix_sources
from admart.llm.phrases import collocations
from admart.llm.quality_rules import learn_decision_list, text_statistics
from admart.llm.sharding import fit_shard_tree, number_within, text_bytes
from admart.llm.simhash import near_duplicate_groups
from admart.llm.token_counts import count_tokens
from admart.llm.url_filter import ALLOW, BLOCK, judge_urls
from admart.llm.warc import read_records, records, write_archives
from admart.llm.whitening import whiten
from admart.session import new_work_dir, stored


def _read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_predictions(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from the labels of three folds out of four."""
    docs = _read(spark, location, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = train_language_filter(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(spark, model, F.col("text")).alias("_p"))
    return found.select("doc_id", "held_out", F.col("_p.lang").alias("lang_pred"), F.col("_p.score").alias("score"))


def document_token_counts(spark: SparkSession, location: str, context: int = 4096) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds the context length."""
    docs = _read(spark, location, "documents")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = count_tokens(docs.select("doc_id", n_bytes.alias("n_bytes"), "text"))
    return counted.withColumn("over_limit", F.col("n_tokens") > context)


def corpus_shards(spark: SparkSession, location: str, shards: int = 16) -> DataFrame:
    """Every document's shard and place in it; shards hold nearly equal bytes and keep equal texts together."""
    docs = _read(spark, location, "documents")
    content = F.coalesce(F.col("text"), F.lit(""))
    placed = fit_shard_tree(docs, shards=shards).assign(docs)
    narrow = stored(placed.select("doc_id", text_bytes(F.col("text")).alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"), "shard"), "shards")
    return number_within(narrow, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, location: str, max_labelled: int = 20_000) -> DataFrame:
    """Quality counts of every document, and whether fixed limits and the learned rules keep it.

    The rules are learned from at most about ``max_labelled`` labelled documents, chosen by hash.
    """
    docs, labels = _read(spark, location, "documents"), _read(spark, location, "labels").dropna()
    share = min(1.0, max_labelled / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rules = learn_decision_list(text_statistics(labelled).withColumn("bad", 1 - F.col("quality")), "bad")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = text_statistics(docs.select("doc_id", "text")).select("*", failed.alias("base_failed"), rules.reason().alias("rule"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule",
    )


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """A mix of one and a half times the corpus; sources weigh 3, 1, 2 in turn and repeat twice at most."""
    mixed = mix_sources(_read(spark, location, "documents"), in_turn(3, 1, 2), share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's SimHash and the smallest document id that near copies lead to."""
    groups = near_duplicate_groups(_read(spark, location, "documents"), F.col("doc_id"), shingle=4, max_bits=4)
    return groups.select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Every benchmark item that a document holds, word for word or with a tenth of its characters changed."""
    return benchmark_passages(_read(spark, location, "documents").select("doc_id", "text"), _read(spark, location, "benchmark"))


URL_RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or, without one, by trees learned from the rules' verdicts."""
    return judge_urls(_read(spark, location, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write every page to WARC archives, equal payloads once, and list what the archives hold."""
    path = new_work_dir(spark, "warc")
    write_archives(records(_read(spark, location, "pages")), path)
    return read_records(spark, path).select(
        F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").try_cast("long").alias("refers_to"), "intact"
    )


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """The log10 probability of every document by word counts and by a hidden Markov model of four folds out of five."""
    held_out = F.coalesce(_fold(5) == 1, F.lit(False))
    docs = _read(spark, location, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"))


# Names of licenses; each place where one stands counts.
LICENSE_NAMES = [Template("mit", "mit license"), Template("apache", "apache license"), Template("gpl", "general public license")]


def license_labels(spark: SparkSession, location: str) -> DataFrame:
    """The licenses that each document names, where it names them, and those that notices without a name add."""
    docs = _read(spark, location, "documents")
    spans = license_spans(docs.select("doc_id", "text"), [*LICENSE_NAMES, *NOTICES])
    named = F.col("template") < len(LICENSE_NAMES)
    at, listed = F.when(named, F.col("start")), lambda label: F.array_join(F.sort_array(F.collect_set(label)), ",")
    return spans.groupBy("text_id", "doc_id", "n_words").agg(
        F.count(at).alias("n_base"),
        F.min(at).alias("first_word"),
        F.max(at).alias("last_word"),
        listed(F.when(named, F.col("label"))).alias("base_labels"),
        listed("label").alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("text_id")


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding's place on the first four principal components of all distinct ones, each with variance one."""
    white = whiten(_read(spark, location, "embeddings").select("vec_id", "embedding"), components=4)
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def phrase_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return collocations(_read(spark, location, "documents"), max_words=5, min_count=100, top=2000)
