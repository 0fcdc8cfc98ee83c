"""Loading the input tables of a tables folder (one Parquet dataset per table)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from chanlake.session import new_run_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet`; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a table that arrives in fewer partitions than the session has cores.

    CPU-heavy per-row work (parsing whole JSON files) then uses every core. A table read from many
    files already has enough scan partitions and is returned unchanged, without a shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def task_count(spark: SparkSession) -> int:
    """How many tasks an explicit split of the work gets: no fewer than a shuffle has, nor than the session has cores."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write rows that several steps read to the shared folder, and read them back."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_run(rows: DataFrame, table: str) -> DataFrame:
    """Add rows to a table that has one folder for each run; returns them as stored. `read_runs` reads all runs."""
    path = os.path.join(table, f"run_id={uuid.uuid4().hex}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with one partition per run; labels of runs stay text, whatever they look like."""
    guess = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(guess)
    spark.conf.set(guess, "false")
    try:
        return spark.read.parquet(path)
    finally:
        spark.conf.set(guess, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """The path as plain file functions take it, if it lies on a local or mounted file system; else None."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def finished_parts(spark: SparkSession, path: str) -> dict[str, int]:
    """Names of the folders right below `path` whose writing was finished, such as 'load_id=7', and when that was."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "*", "_SUCCESS"))
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return {mark.getPath().getParent().getName(): mark.getModificationTime() for mark in found or []}


PUBLISHED = "_PUBLISHED"


def _published_builds(spark: SparkSession, root: str) -> list:
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(root, "build-*", PUBLISHED))
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(mark.getPath().getParent().getName() for mark in found or [])


def new_build(spark: SparkSession, root: str) -> str:
    """A new folder under `root` for the next build of some tables. Readers go on with the last published one."""
    builds = _published_builds(spark, root)
    number = int(builds[-1].split("-")[1]) + 1 if builds else 1
    return os.path.join(root, f"build-{number:010d}-{uuid.uuid4().hex[:12]}")


def publish(spark: SparkSession, build: str) -> None:
    """Make a finished build the one that readers find: one small file appears, so they never see half a build."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(build, PUBLISHED))
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark, True).close()


def current_build(spark: SparkSession, root: str) -> str | None:
    """The folder of the build published last under `root`, or None. Earlier builds stay until their owner removes them."""
    builds = _published_builds(spark, root)
    return os.path.join(root, builds[-1]) if builds else None
