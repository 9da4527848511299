"""Intermediate tables in the shared folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendlens.session import new_work_dir


@dataclass
class StagedTable:
    """A table written to the shared folder, which cuts the plan and outlives executors."""

    df: DataFrame
    path: str

    def drop(self) -> None:
        """Remove the folder, which this object's own run has made."""
        spark = self.df.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stage(df: DataFrame, label: str) -> StagedTable:
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return StagedTable(spark.read.schema(df.schema).parquet(path), path)


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or one without rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
