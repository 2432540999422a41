"""Column helpers and stored intermediate tables shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamwatch.session import new_run_folder


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lowered; null stays null.

    ``lower`` does the same on pure ASCII text and is faster; other text keeps
    its accented capitals.
    """
    pure = F.octet_length(text) == F.char_length(text)
    return F.when(pure, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what led to them, and several readers share one evaluation.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Intermediate tables of one operator, removed together once its result is stored."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label = spark, label
        self.path = new_run_folder(spark, f"{label}-work")

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """As :func:`stored`, until :meth:`finish`."""
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def finish(self, result: DataFrame) -> DataFrame:
        """Store ``result`` and remove the tables that led to it."""
        kept = stored(result, self.label)
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return kept
