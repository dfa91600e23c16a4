"""Headed CSV exports read with a fixed schema; malformed lines are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studiobook.sources.sinks import read_options


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             corrupt_col: str = "corrupt_record") -> DataFrame:
    """Read headed CSV with ``schema`` plus ``corrupt_col``.

    A record that does not fit the schema (too few or too many fields, or a
    value that does not parse) keeps its raw text in ``corrupt_col`` and has
    all typed fields null, so it can be routed to a quarantine table.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(corrupt_col, T.StringType())])
    raw = (spark.read.schema(full).options(**read_options())
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", corrupt_col)
           .option("enforceSchema", "false")
           .csv(path))
    bad = F.col(corrupt_col).isNotNull()
    return raw.select(*[F.when(~bad, F.col(f.name)).alias(f.name) for f in schema.fields],
                      F.col(corrupt_col))
