"""Order statistics: approximate step quantiles within their rank bound, exact ranks exactly."""

import math
import os
from collections import defaultdict

import pandas as pd

from migrawatch.operators import quantiles
from migrawatch.plans import runs


def test_step_duration_quantiles_are_actual_values_near_the_rank(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    steps = pd.read_parquet(os.path.join(folder, "run_steps.parquet")).drop_duplicates(["run_id", "seq"])
    logs = pd.read_parquet(os.path.join(folder, "command_logs.parquet")).drop_duplicates(["run_id", "seq"])
    values = defaultdict(list)
    for frame in (steps, logs):
        for r in frame.itertuples(index=False):
            if not pd.isna(r.duration_ms):
                values[r.name].append(int(r.duration_ms))
    got = {r.name: r for r in runs.step_duration_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for name, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[name].n == n
        for q, v in ((0.5, got[name].p50), (0.9, got[name].p90), (0.99, got[name].p99)):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (name, q, v)
            assert min(abs(r - want) for r in ranks) <= max(1, 0.01 * n), (name, q)


def test_value_at_rank_is_exact_with_tiny_buckets(spark):
    rows = [(k, v) for k in range(3) for v in [5, 1, 1, 9, 7, 3, 3, 3, 100, 42][: 4 + 3 * k]]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.m for r in quantiles.value_at_rank(df, ["k"], "v", 1, 2, "m", bucket_width=2).collect()}
    want = {}
    for k in range(3):
        vals = sorted(v for kk, v in rows if kk == k)
        want[k] = vals[math.ceil(len(vals) / 2) - 1]
    assert got == want
