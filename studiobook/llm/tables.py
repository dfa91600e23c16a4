"""Reading the text tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studiobook.session import new_work_dir

#: ASCII white space: the characters that separate words.
SPACE = " \t\n\x0b\f\r"
#: One word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text as a string; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared working root and read it back.

    It cuts the lineage: executors lost later only cost their own tasks.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
