"""Tables that are written in whole runs: ``<path>/run=<name>/``.

Every write goes to a folder of its own, which counts from the moment that Spark marks it
as finished. A reader therefore never sees half a write, a write that stopped half-way
leaves no trace in the table, and earlier runs stay readable. Run names grow, so the newest
run that holds a key replaces what earlier runs say about it. One job at a time may write
to a table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _found(spark: SparkSession, pattern: str) -> list:
    """Paths that match a pattern, on any file system Spark can write."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath() for status in found or []]


def finished_runs(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished runs of a table, oldest first."""
    return sorted(marker.getParent().getName().removeprefix("run=") for marker in _found(spark, f"{path}/run=*/_SUCCESS"))


def write_run(df: DataFrame, path: str, *partition_by: str, gather: bool = True) -> str:
    """Add ``df`` to the table as one run, partitioned by ``partition_by``, and return the
    run's name. Each partition's rows are gathered into one file, which suits partitions of a
    bounded size; without ``gather`` every task writes its own."""
    earlier = finished_runs(df.sparkSession, path)
    number = int(earlier[-1].split("-")[0]) + 1 if earlier else 1
    name = f"{number:09d}-{uuid.uuid4().hex[:8]}"
    if partition_by and gather:
        df = df.repartition(*partition_by)
    df.write.partitionBy(*partition_by).parquet(f"{path}/run={name}")
    return name


def read_runs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all finished runs, with the ``run`` that wrote each."""
    schema = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
    runs = finished_runs(spark, path)
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/run={run}" for run in runs])


def newest_of(rows: DataFrame, key: str) -> DataFrame:
    """Of the rows of :func:`read_runs`, those of the newest run that holds their ``key``."""
    newest = F.max("run").over(Window.partitionBy(key))
    return rows.withColumn("_newest", newest).where("run = _newest").drop("run", "_newest")


def read_last_run(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of the last finished run alone, for tables that every run writes whole."""
    folder = f"{path}/run={finished_runs(spark, path)[-1]}"
    return spark.read.parquet(folder) if schema is None else spark.read.schema(schema).parquet(folder).select(*schema.names)


def read_newest_parts(spark: SparkSession, path: str, schema: T.StructType, part: str) -> DataFrame:
    """The rows of a table whose runs are partitioned by ``part``: every part as the newest
    run that wrote it left it. Parts are picked by their folders, so older ones aren't read."""
    finished = set(finished_runs(spark, path))
    newest: dict[str, str] = {}
    for folder in sorted(_found(spark, f"{path}/run=*/{part}=*"), key=lambda f: f.getParent().getName()):
        run = folder.getParent().getName()
        if run.removeprefix("run=") in finished:
            newest[folder.getName()] = f"{path}/{run}/{folder.getName()}"
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*newest.values()).select(*schema.names)
