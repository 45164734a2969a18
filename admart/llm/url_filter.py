"""Judging URLs by host and path rules, and by boosted trees where no rule applies."""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.llm.weighted_cuts import small
from admart.session import stored

ALLOW, BLOCK = "allow", "block"
# Host, then path: both empty for a NULL and for an address without "://".
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LEXICAL = ["length", "depth", "digit_share", "entropy", "n_parameters", "n_hyphens", "host_labels"]
SUFFIXES = ["top_label", "host_suffix", "first_folder"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    part = lambda i: F.coalesce(F.regexp_extract(url, PARTS, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """``struct(rule, verdict)`` of the longest rule for the host or a parent domain whose path starts the URL's; else NULL.

    ``rules`` maps ``host/path`` to a verdict.
    """
    listed = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, folder = rule.partition("/")
        parts = {"rule": rule, "verdict": rules[rule], "domain": "." + domain, "folder": slash + folder}
        listed.append(F.struct(*[F.lit(v).alias(k) for k, v in parts.items()]))
    dotted = F.concat(F.lit("."), host)
    fits = F.filter(F.array(*listed), lambda r: F.endswith(dotted, r["domain"]) & F.startswith(path, r["folder"]))
    return F.get(fits, F.lit(0))


def lexical_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with counts and shares taken from the address, and the suffixes whose statistics are learned.

    A NULL address counts as empty.
    """
    text = F.coalesce(F.col(url), F.lit(""))
    host, path = host_and_path(F.col(url))
    size, labels = F.greatest(F.length(text), F.lit(1)), F.split(host, r"\.")
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    letters = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    return urls.select(
        "*",
        F.length(text).cast("double").alias("length"),
        F.size(F.filter(F.split(path, "/"), lambda p: p != "")).cast("double").alias("depth"),
        (F.length(F.regexp_replace(text, "[^0-9]+", "")) / size).alias("digit_share"),
        F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))).alias("entropy"),
        F.length(F.regexp_replace(text, "[^=]+", "")).cast("double").alias("n_parameters"),
        F.length(F.regexp_replace(host, "[^-]+", "")).cast("double").alias("n_hyphens"),
        F.size(labels).cast("double").alias("host_labels"),
        F.element_at(labels, -1).alias("top_label"),
        F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), ".").alias("host_suffix"),
        F.coalesce(F.get(F.split(path, "/"), F.lit(1)), F.lit("")).alias("first_folder"),
    )


class UrlModel:
    """Boosted trees over lexical features, with the learned share of blocked addresses of each suffix."""

    def __init__(self, trees: GBTClassificationModel, shares: dict[str, DataFrame], base: float):
        self.trees, self.shares, self.base = trees, shares, base

    def score(self, urls: DataFrame, url: str = "url", out: str = "block_score") -> DataFrame:
        """``urls`` with the probability that an address belongs on the block list."""
        own = F.struct(*[F.col(f"`{c}`") for c in urls.columns if c != out])
        known = _with_shares(lexical_features(urls.select(F.col(url).alias("url"), own.alias("_row"))), self.shares, self.base)
        scored = self.trees.transform(_vector(known))
        return scored.select("_row.*", vector_to_array("probability")[1].alias(out))


def _vector(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=LEXICAL + [f"{s}_share" for s in SUFFIXES], outputCol="features").transform(features)


def _with_shares(features: DataFrame, shares: dict[str, DataFrame], base: float) -> DataFrame:
    for name, table in shares.items():
        features = features.join(table, name, "left").withColumn(f"{name}_share", F.coalesce(f"{name}_share", F.lit(base)))
    return features


def train_url_model(labelled: DataFrame, url: str = "url", label: str = "blocked", max_rows: int = 20_000, trees: int = 12) -> UrlModel | None:
    """Learn from addresses labelled 0 or 1; None when they are not of both kinds.

    About ``max_rows`` of them are used, chosen by a hash of the address.  Half
    of those give the suffix statistics and the other half train the trees, so
    a suffix seen once does not pass for a sure sign.
    """
    known = labelled.filter(F.col(url).isNotNull() & F.col(label).isNotNull()).select(F.col(url).alias("url"), F.col(label).cast("double").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    order = F.pmod(F.xxhash64("url"), F.lit(1 << 20))
    rows = stored(lexical_features(known.filter(order < int(share * (1 << 20)))).withColumn("half", F.pmod(F.hash("url"), F.lit(2))), "urls")
    kinds = rows.filter("half = 1").agg(F.avg("label"), F.min("label"), F.max("label")).first()
    if kinds[1] == kinds[2]:
        return None
    base = float(kinds[0])
    shares = {
        s: small(stored(rows.filter("half = 0").groupBy(s).agg(((F.sum("label") + 5 * base) / (F.count(F.lit(1)) + 5)).alias(f"{s}_share")), "urls"))
        for s in SUFFIXES
    }
    training = _vector(_with_shares(rows.filter("half = 1"), shares, base)).select("label", "features")
    booster = GBTClassifier(maxIter=trees, maxDepth=4, maxBins=32, stepSize=0.3, seed=7)
    return UrlModel(booster.fit(stored(training.orderBy("label", F.hash("features")), "urls")), shares, base)


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", threshold: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides.  The addresses that rules decide are also
    the labelled ones from which the trees learn to judge the others; without
    labels of both kinds, what no rule blocks is allowed.  Columns named like a
    result are replaced.
    """
    host, path = host_and_path(F.col(url))
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "block_score")]
    ruled = pages.select(*own, host.alias("host"), path.alias("path")).withColumn("_m", matching_rule(rules, F.col("host"), F.col("path")))
    labelled = ruled.filter(F.col("_m").isNotNull()).select(url, (F.col("_m.verdict") == BLOCK).cast("int").alias("blocked"))
    model = train_url_model(labelled, url)
    scored = model.score(ruled, url) if model else ruled.withColumn("block_score", F.lit(0.0))
    learned = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.select(*own, "host", "path", F.col("_m.rule").alias("rule"), F.coalesce("_m.verdict", learned).alias("verdict"), "block_score")
