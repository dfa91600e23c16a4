"""Shared table access for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studiobook.sources.tables import read_table


class Tables:
    """Lazy access to the studio's tables stored under one folder.

    ``given`` tables, such as merged customers, take the place of stored ones.
    """

    def __init__(self, spark: SparkSession, root: str, **given: DataFrame):
        self.spark = spark
        self.root = root
        self.__dict__.update(given)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
