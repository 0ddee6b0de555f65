"""Exact percentiles by bucket refinement against a brute-force computation on
small rows built here (values are made up for the test)."""

from __future__ import annotations

import math
import random

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from swapgrid.operators.quantiles import exact_percentiles

SCHEMA = StructType([StructField("g", StringType()), StructField("x", DoubleType())])


def brute(values: list[float], p: float) -> float:
    xs = sorted(values)
    pos = p * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] if lo == hi else (hi - pos) * xs[lo] + (pos - lo) * xs[hi]


def test_matches_brute_force_per_group(spark):
    rng = random.Random(7)
    rows = []
    for g, n in (("a", 500), ("b", 1), ("c", 40), (None, 25)):
        for _ in range(n):
            rows.append((g, float(rng.choice([rng.randint(-5, 5), rng.random() * 1e6, 99999.0]))))
    rows += [("d", None), ("d", None), ("c", None)]
    rows += [("e", 3.0)] * 10  # one repeated value
    probs = {"p0": 0.0, "p10": 0.1, "med": 0.5, "p90": 0.9, "p100": 1.0}
    got = {
        r["g"]: r
        for r in exact_percentiles(
            spark.createDataFrame(rows, SCHEMA), ["g"], "x", probs, levels=2, buckets=8
        ).collect()
    }
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)  # the all-NULL group "d" is absent
    for g, values in groups.items():
        for name, p in probs.items():
            assert math.isclose(got[g][name], brute(values, p), rel_tol=1e-12, abs_tol=1e-12), (g, name)


def test_global_percentile_without_keys(spark):
    values = [float(v) for v in range(1, 1001)] + [5.5] * 300
    df = spark.createDataFrame([("x", v) for v in values], SCHEMA)
    row = exact_percentiles(df, [], "x", {"med": 0.5, "p90": 0.9}, buckets=16).collect()
    assert len(row) == 1
    assert row[0]["med"] == brute(values, 0.5) and row[0]["p90"] == brute(values, 0.9)
