"""Change periods against a brute-force walk, with one key holding most lines across partitions."""

import datetime as dt
import random

from starloom.operators.history import change_periods


def brute_force(rows):
    by_key = {}
    for k, t, i, v in rows:
        by_key.setdefault(k, []).append((t, i, v))
    out = []
    for k, lines in by_key.items():
        lines.sort(key=lambda x: (x[0], x[1]))
        periods = []
        for t, i, v in lines:
            if periods and periods[-1][1] == v:
                periods[-1][3] += 1
            else:
                periods.append([k, v, t, 1])
        for j, (k_, v, t, n) in enumerate(periods):
            nxt = periods[j + 1][2] if j + 1 < len(periods) else None
            out.append((k_, v, t, nxt, nxt is None, n))
    return sorted(out, key=repr)


def test_hot_key_split_across_partitions(spark):
    rng = random.Random(7)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 else rng.randint(2, 40)  # key 1 holds two thirds of the lines
        value = rng.choice(["A", "B", None]) if rng.random() < 0.3 else "A"
        rows.append((key, base + dt.timedelta(hours=rng.randint(0, 500)), i, value))
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz, i bigint, v string")
    got = change_periods(df, "k", "t", "i", "v", partitions=16).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_force(rows)


def test_periods_do_not_overlap_and_alternate(spark):
    rows = [(1, dt.datetime(2020, 1, d), d, "x" if d % 4 < 2 else "y") for d in range(1, 29)]
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz, i bigint, v string")
    got = sorted(change_periods(df, "k", "t", "i", "v", partitions=5).collect(), key=lambda r: r.valid_from)
    for a, b in zip(got, got[1:]):
        assert a.valid_to == b.valid_from and a.v != b.v
    assert [r.is_current for r in got] == [False] * (len(got) - 1) + [True]
    assert sum(r.lines for r in got) == len(rows)


def test_surrogate_keys_do_not_depend_on_the_partitions(spark):
    from pyspark.sql import functions as F

    from starloom.operators.surrogate import assign_surrogate_keys

    df = spark.range(5000).select((F.col("id") * 7919 % 100003).alias("k"), F.lit("x").alias("v")).distinct()
    small = assign_surrogate_keys(df, [F.col("k")], "sk").collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        large = assign_surrogate_keys(df, [F.col("k")], "sk").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.k, r.sk) for r in small) == sorted((r.k, r.sk) for r in large)
    assert sorted(r.sk for r in large) == list(range(1, df.count() + 1))
    assert [r.sk for r in sorted(large, key=lambda r: r.k)] == list(range(1, df.count() + 1))
