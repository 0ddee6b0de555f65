"""Writers for report tables.

Every report table is written as Parquet below the shared output folder and
overwritten on a rerun.  ``written_table`` reads a written table back, which
both cuts the lineage (a lost executor re-reads files instead of recomputing
the whole plan) and lets later steps reuse one materialized result.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` to ``path``, replacing what an earlier run left there."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_tables(tables: Mapping[str, DataFrame], folder: str, parallelism: int = 4) -> None:
    """Write independent tables under ``folder/<name>``, several Spark jobs at
    a time so small jobs share the cluster instead of queueing one by one."""
    if not tables:
        return
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        futures = [
            pool.submit(write_table, df, posixpath.join(folder, name)) for name, df in tables.items()
        ]
        for future in futures:
            future.result()


def written_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from storage."""
    write_table(df, path)
    return spark.read.parquet(path)


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder this process has just written."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str, parallelism: int = 4
) -> DataFrame:
    """Write every non-empty table of a named set under ``out_dir/<name>``.

    Each table is computed once: it is written, its row count is read back
    from the written files, and a table that turned out empty has the folder
    just written for it removed again.  Returns one row per kept table with its
    row count.
    """

    def export(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        path = posixpath.join(out_dir, name)
        write_table(df, path)
        rows = spark.read.parquet(path).count()
        if rows == 0:
            remove_written(spark, path)
        return name, rows

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables) or 1))) as pool:
        kept = [(name, rows) for name, rows in pool.map(export, tables.items()) if rows > 0]
    return spark.createDataFrame(kept, "table_name string, row_count bigint")
