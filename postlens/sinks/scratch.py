"""Intermediate tables of one run, in the cluster's shared folder.

A table that is written and read back cuts a long plan, survives lost
executors and tells Spark its true size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.config import new_run_dir


class Scratch:
    """Writes tables below a new folder and can delete those again, and nothing else."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = new_run_dir(spark, job)
        self._made: set[str] = set()

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the rows as table `name` and return the table."""
        path = f"{self._folder}/{name}"
        rows.write.parquet(path)
        self._made.add(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def forget(self, *names: str) -> None:
        """Delete tables that nothing reads any more."""
        for path in self._made & {f"{self._folder}/{name}" for name in names}:
            target = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
            self._made.remove(path)
