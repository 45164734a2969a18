"""Quality filtering by a learned decision list.

Sequential covering learns short conjunctions of thresholds on text
statistics, each of which picks out low-quality documents, and emits them as
one Spark conditional expression that a person can read and edit.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.llm.mixing import WORD_BREAK
from admart.session import stored

WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["word_length", "symbols_per_word", "repeated_line_share", "repeated_word_share", "capital_share"]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with word, symbol, line and repetition counts and the shares that rules may test.

    Repetition: 8-word windows that occur twice or more are found by hash, and
    the words they cover are counted once each.  NULL texts count as empty, and
    columns named like a result are replaced.
    """
    own = [F.col(f"`{c}`") for c in docs.columns if c not in (*COUNTS, *FEATURES)]
    content = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        *own,
        F.filter(F.split(content, WORD_BREAK), lambda w: w != "").alias("_words"),
        F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    hashed = split.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    starts = F.slice("_hashes", 1, F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0)))
    windows = hashed.withColumn("_windows", F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get("_hashes", i + k) for k in range(1, WINDOW)])))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = windows.withColumn("_ordered", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def again(x: Column, i: Column) -> Column:
        before, after = F.get("_ordered", i - 1)["h"], F.get("_ordered", i + 1)["h"]
        return x["h"].eqNullSafe(before) | x["h"].eqNullSafe(after)

    found = ordered.withColumn("_at", F.sort_array(F.transform(F.filter("_ordered", again), lambda x: x["i"])))
    covered = F.aggregate(
        "_at",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, i: F.struct((i + WINDOW).alias("end"), (acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n")),
        lambda acc: acc["n"],
    )
    counts = found.select(
        *own,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(content, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").alias("_n_lines"),
        F.length(F.regexp_replace(content, r"\P{Lu}+", "")).alias("_capitals"),
    )
    words = F.greatest("n_words", F.lit(1))
    return counts.select(
        *own,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("word_chars") / words).alias("word_length"),
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1))).alias("repeated_line_share"),
        (F.col("n_repeat_words") / words).alias("repeated_word_share"),
        (F.col("_capitals") / F.greatest("word_chars", F.lit(1))).alias("capital_share"),
    )


@dataclass(frozen=True)
class Test:
    """One threshold: ``feature >= at`` or ``feature < at``."""

    feature: str
    above: bool
    at: float

    def column(self) -> Column:
        return F.col(self.feature) >= self.at if self.above else F.col(self.feature) < self.at

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.at:.4g}"


def _all(tests: list[Test]) -> Column:
    out = F.lit(True)
    for t in tests:
        out = out & t.column()
    return out


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; the first whose tests all hold rejects the document."""

    rules: list[list[Test]]

    def reason(self) -> Column:
        """The text of the rule that rejects the document; NULL if none does."""
        out = F.lit(None).cast("string")
        for rule in reversed(self.rules):
            out = F.when(_all(rule), F.lit(" and ".join(map(str, rule)))).otherwise(out)
        return out


def _best_test(rows: DataFrame, thresholds: dict[str, list[float]]) -> Test | None:
    """The threshold with the highest information gain (FOIL) for telling bad documents, from one grouped count."""
    binned = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("feature"), sum((F.col(f) >= t).cast("int") for t in cuts).alias("bin"))
                for f, cuts in thresholds.items()
                if cuts
            ]
        )
    )
    counts = rows.select("bad", binned.alias("b")).groupBy("b.feature", "b.bin").agg(F.sum("bad").alias("p"), F.count(F.lit(1)).alias("n")).collect()
    best, gain = None, 0.0
    for f, cuts in thresholds.items():
        own = [(r["bin"], r["p"], r["n"]) for r in counts if r["feature"] == f]
        all_p, all_n = sum(p for _, p, _ in own), sum(n for _, _, n in own)
        for k, at in enumerate(cuts, 1):
            over = sum(p for b, p, _ in own if b >= k), sum(n for b, _, n in own if b >= k)
            for above, (p, n) in ((True, over), (False, (all_p - over[0], all_n - over[1]))):
                if p and (found := p * (log2(p / n) - log2(all_p / all_n))) > gain + 1e-9:
                    best, gain = Test(f, above, at), found
    return best


def learn_decision_list(
    labelled: DataFrame, bad: str, key: str = "doc_id", max_rules: int = 8, max_tests: int = 3, min_precision: float = 0.8, min_found: int = 5
) -> DecisionList:
    """Grow and prune rules for the rows where ``bad`` is 1, until no more of them are worth having.

    Two thirds of the rows, chosen by a hash of ``key``, grow a rule, test by test; the last third decides how
    many of its tests to keep, and whether it is kept at all: it must be right
    in ``min_precision`` of at least ``min_found`` documents.  Rows that a kept
    rule covers leave the table.  Rows without a label are ignored, and without
    bad rows the list is empty.  The same rows give the same list however they
    are stored.
    """
    rows = stored(labelled.filter(F.col(bad).isNotNull()).select(F.col(bad).cast("int").alias("bad"), (F.pmod(F.xxhash64(key), F.lit(3)) > 0).alias("grow"), *FEATURES), "rules")
    spread = [i / 50 for i in range(1, 50)]
    marks = rows.groupBy("bad").agg(*[F.percentile(F.round(f, 4), spread).alias(f) for f in FEATURES]).collect()
    thresholds = {f: sorted({v for r in marks for v in r[f]}) for f in FEATURES}
    rules: list[list[Test]] = []
    left = rows
    while marks and len(rules) < max_rules:
        tests: list[Test] = []
        while len(tests) < max_tests and (test := _best_test(left.filter(F.col("grow") & _all(tests)), thresholds)):
            tests.append(test)
        if not tests:
            break
        worth = left.filter(~F.col("grow")).agg(
            *[F.sum(F.when(_all(tests[:k]), c)) for k in range(1, len(tests) + 1) for c in (F.col("bad"), F.lit(1))]
        ).first()
        found = [(worth[2 * i] or 0, worth[2 * i + 1] or 0) for i in range(len(tests))]
        keep = max(range(len(tests)), key=lambda i: (2 * found[i][0] - found[i][1]) / max(1, found[i][1]))
        if found[keep][0] < min_found or found[keep][0] < min_precision * found[keep][1]:
            break
        rules.append(tests[: keep + 1])
        left = left.filter(~_all(rules[-1]))
    return DecisionList(rules)
