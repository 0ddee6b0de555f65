"""Exact percentiles without holding a group in one task.

Spark's ``percentile`` / ``median`` aggregate merges one value-to-count map per
group inside a single task; for a global percentile or a hot group that map
holds every distinct value.  Here the values are first reduced to
(group, value, count) rows, which shuffle on the value as well as the group.
Each wanted rank is then narrowed down by bucket refinement: the values of a
group between two bounds are cut into ``buckets`` equal-width buckets, bucket
counts are summed (a distributed aggregate), and a running sum over at most
``buckets`` rows per rank picks the bucket that holds the rank.  After
``levels`` rounds only the distinct values of one narrow bucket remain per
rank, and a running sum over those gives the exact value.

The bounds, a few rows per group, are repeated for every slice of the group's
values, so joining the two never brings a whole group to one task.

Results equal Spark's ``percentile`` (linear interpolation between the two
nearest ranks).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ALL = "_all_rows"
#: Tasks that a group's values are spread over when they meet the bounds of its ranks.
SLICES = 64


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; keeps the left key columns."""
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _ensure_checkpoint_dir(spark) -> None:
    """Use the session's ``spark.checkpoint.dir`` for reliable checkpoints;
    the folder must be shared storage the whole cluster can read."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise ValueError("exact percentiles need spark.checkpoint.dir (a shared folder)")
        sc.setCheckpointDir(folder)


def _keys_sql(keys: list[str], alias: str | None = None) -> str:
    prefix = f"{alias}." if alias else ""
    return ", ".join(f"{prefix}`{k}`" for k in keys)


def _on_keys(left: str, right: str, keys: list[str]) -> str:
    return " AND ".join(f"{left}.`{k}` <=> {right}.`{k}`" for k in keys)


def _sliced(bounds: str) -> str:
    return f"(SELECT *, explode(sequence(0L, {SLICES - 1}L)) AS _s FROM {bounds})"


def exact_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    percentiles: dict[str, float],
    levels: int = 2,
    buckets: int = 4096,
) -> DataFrame:
    """One row per group of ``keys`` with a non-NULL ``value``: the keys and
    one DOUBLE column per entry of ``percentiles`` (name -> fraction in [0, 1]).

    Groups whose values are all NULL are absent; join the result to the
    group's other aggregates with a left join.  The roll-up is checkpointed
    (a job runs when this is called); the refinement steps are one SQL
    statement over it, so the plan is analysed once.
    """
    spark = df.sparkSession
    no_keys = not keys
    keys = [_ALL] if no_keys else list(keys)
    src = df.withColumn(_ALL, F.lit(0)) if no_keys else df
    k = _keys_sql(keys)
    positions = {name: f"({float(p)!r}D * (s._n - 1))" for name, p in percentiles.items()}
    ranks = ", ".join(
        [f"floor({pos})" for pos in positions.values()] + [f"ceil({pos})" for pos in positions.values()]
    )
    running = f"PARTITION BY {_keys_sql(keys, 'x')}, x._r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    # The (group, value, count) roll-up is read by every refinement step; a
    # reliable checkpoint computes it once (one scan of the input) and cuts
    # the lineage, so a lost executor re-reads files instead of the input.
    counts = (
        src.select(*keys, F.col(value).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    _ensure_checkpoint_dir(spark)
    counts = counts.checkpoint(eager=True)
    ctes = [
        f"vc AS (SELECT *, pmod(xxhash64(_v), {SLICES}) AS _s FROM {{counts}})",
        f"stats AS (SELECT {k}, sum(_c) AS _n, min(_v) AS _a, max(_v) AS _b FROM vc GROUP BY {k})",
        f"""t0 AS (SELECT {_keys_sql(keys, 's')}, e._r, s._a, s._b, CAST(0 AS BIGINT) AS _below
                  FROM stats s LATERAL VIEW explode(array_distinct(array({ranks}))) e AS _r)""",
    ]
    for level in range(levels):
        t = f"t{level}"
        ctes.append(
            f"""h{level} AS (
              SELECT {_keys_sql(keys, 'v')}, t._r, t._below,
                     CASE WHEN t._b = t._a THEN 0
                          ELSE least(floor((v._v - t._a) / ((t._b - t._a) / {buckets})), {buckets - 1})
                     END AS _bucket,
                     sum(v._c) AS _cnt, min(v._v) AS _bmin, max(v._v) AS _bmax
              FROM vc v JOIN {_sliced(t)} t ON {_on_keys('v', 't', [*keys, '_s'])} AND v._v BETWEEN t._a AND t._b
              GROUP BY {_keys_sql(keys, 'v')}, t._r, t._below, _bucket)"""
        )
        ctes.append(
            f"""c{level} AS (SELECT x.*, sum(x._cnt) OVER ({running.replace('ROWS', 'ORDER BY x._bucket ROWS')}) AS _cum
                  FROM h{level} x)"""
        )
        ctes.append(
            f"""t{level + 1} AS (SELECT {k}, _r, _bmin AS _a, _bmax AS _b, _below + _cum - _cnt AS _below
                  FROM c{level} WHERE _below + _cum - _cnt <= _r AND _r < _below + _cum)"""
        )
    ctes.append(
        f"""fin AS (
          SELECT x.*, sum(x._c) OVER ({running.replace('ROWS', 'ORDER BY x._v ROWS')}) AS _cum
          FROM (SELECT {_keys_sql(keys, 'v')}, t._r, t._below, v._v, v._c
                FROM vc v JOIN {_sliced(f't{levels}')} t ON {_on_keys('v', 't', [*keys, '_s'])} AND v._v BETWEEN t._a AND t._b) x)"""
    )
    ctes.append(
        f"""at AS (SELECT {k}, map_from_entries(collect_list(struct(_r, _v))) AS _at FROM fin
                  WHERE _below + _cum - _c <= _r AND _r < _below + _cum GROUP BY {k})"""
    )
    outputs = []
    for name, pos in positions.items():
        lo, hi = f"floor({pos})", f"ceil({pos})"
        lo_v, hi_v = f"element_at(a._at, {lo})", f"element_at(a._at, {hi})"
        outputs.append(
            f"CASE WHEN {lo} = {hi} THEN {lo_v} "
            f"ELSE ({hi} - {pos}) * {lo_v} + ({pos} - {lo}) * {hi_v} END AS `{name}`"
        )
    query = (
        "WITH " + ",\n".join(ctes) + f"\nSELECT {_keys_sql(keys, 's')}, " + ", ".join(outputs)
        + f"\nFROM stats s JOIN at a ON {_on_keys('s', 'a', keys)}"
    )
    result = spark.sql(query, counts=counts)
    return result.drop(_ALL) if no_keys else result
