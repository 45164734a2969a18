"""Generic operators against brute force on small generated inputs."""

import random
import statistics

from pyspark.sql import functions as F

from admart.operators.checks import check_accepted_values, check_expression, check_not_null, check_relationships, check_unique
from admart.operators.dedup import latest_by_key
from admart.operators.stats import with_median_with_zeros


def test_median_with_empty_buckets_matches_brute_force(spark):
    rng = random.Random(7)
    slots = 13
    rows, expected = [], {}
    for seg in range(40):
        buckets = rng.sample(range(slots), rng.randint(1, slots))
        counts = {b: rng.randint(1, 30) for b in buckets}
        for b, c in counts.items():
            rows.append((seg % 5 if seg % 7 else None, seg, b, c))
        full = [counts.get(b, 0) for b in range(slots)]
        expected[seg] = float(statistics.median(full))
    df = spark.createDataFrame(rows, "g int, seg int, bucket int, events long")
    out = with_median_with_zeros(df, ["g", "seg"], "events", F.lit(slots), "m").collect()
    assert {r.seg: r.m for r in out} == expected
    assert len(out) == len(rows)


def test_latest_by_key_breaks_ties_on_remaining_columns(spark):
    rows = [("k", 2, "a", None), ("k", 2, "b", 1), ("k", 1, "z", 9), ("j", None, "q", 1), ("j", None, "r", None)]
    df = spark.createDataFrame(rows, "key string, ts int, s string, n int")
    newest = {r.key: (r.ts, r.s, r.n) for r in latest_by_key(df, ["key"], ["ts"]).collect()}
    oldest = {r.key: (r.ts, r.s, r.n) for r in latest_by_key(df, ["key"], ["ts"], ascending=True).collect()}
    assert newest == {"k": (2, "b", 1), "j": (None, "r", None)}
    assert oldest == {"k": (1, "z", 9), "j": (None, "q", 1)}


def test_data_test_operators(spark):
    # Made-up child and parent rows for the checks.
    child = spark.createDataFrame([(1, 10, 0), (2, 10, 1), (3, None, 3), (3, 99, None)], "id int, parent int, flag int")
    parent = spark.createDataFrame([(10,), (11,)], "pid int")
    assert [(r.id, r.occurrences) for r in check_unique(child, "id").collect()] == [(3, 2)]
    assert [r.id for r in check_not_null(child, "parent").collect()] == [3]
    assert [(r.flag, r.rows) for r in check_accepted_values(child, "flag", [0, 1]).collect()] == [(3, 1)]
    assert [r.parent for r in check_relationships(child, "parent", parent, "pid").collect()] == [99]
    broken = check_expression(child, F.col("flag") <= 1).collect()
    assert [r.id for r in broken] == [3]


def test_latest_by_key_matches_brute_force_on_random_rows(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        key = f"k{rng.randint(0, 60)}"
        ts = rng.choice([None, 1, 2, 3])
        s = rng.choice([None, "a", "B", "b", "é"])
        n = rng.choice([None, -1, 0, 5])
        rows.append((key, ts, s, n))
    rows += rows[:30]  # exact repeats
    df = spark.createDataFrame(rows, "key string, ts int, s string, n int").repartition(7)

    def rank(v):
        return (v is not None, v if v is not None else 0)

    expected = {}
    for r in rows:
        best = expected.get(r[0])
        if best is None or tuple(rank(x) for x in r[1:]) > tuple(rank(x) for x in best[1:]):
            expected[r[0]] = r
    got = {tuple(r)[0]: tuple(r) for r in latest_by_key(df, ["key"], ["ts"]).collect()}
    assert got == expected


def test_lookup_join_gives_the_same_rows_with_or_without_broadcast(spark, data_root):
    import os

    from admart.operators.joins import is_small, lookup_join
    from admart.plans.models import Models

    m = Models.read(spark, os.path.join(data_root, "sf0.001"))
    names = m.dim_publishers.select("publisher_id", "publisher_name")
    assert is_small(names) and not is_small(names, max_bytes=1)
    small = lookup_join(m.stg_events, names, "publisher_id", "left")
    large = lookup_join(m.stg_events, names, "publisher_id", "left", max_bytes=1)
    # Only the size-checked side carries a broadcast hint; past the bound the
    # choice is left to Spark's planner and adaptive execution.
    assert "broadcast" in small._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in large._jdf.queryExecution().logical().toString().lower()
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
