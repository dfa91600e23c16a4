"""Writing tables, snapshots and CSV exports.

Parquet has no in-place update, so every job that changes a table writes a
new snapshot folder and never overwrites a path it is reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | tuple[str, ...] | None = None) -> None:
    """Write ``df`` as Parquet.

    ``mode='overwrite'`` with ``partition_by`` replaces only the partitions
    present in ``df`` (dynamic partition overwrite); ``append`` adds files
    without touching existing ones.  Rows are gathered by partition before they
    are written, so a small partition is one file; Spark splits large ones.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_snapshot(df: DataFrame, path: str,
                   partition_by: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Write a new table version to a fresh ``path`` and read it back.

    Reading back cuts the lineage, so later steps start from stored data.
    """
    write_table(df, path, "errorifexists", partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Options for headed CSV that other tools read back exactly: standard quote
# doubling, empty fields for null, ISO timestamps with microseconds, and
# outer spaces kept as they are.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: Rows of an exported CSV file at most.  Quoted line breaks keep readers from
#: splitting a file, so each is read by one task.
CSV_FILE_ROWS = 500_000


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Export ``df`` as a folder of headed CSV files with up to ``CSV_FILE_ROWS`` rows each.

    ``single_file`` writes one part file; use it only for small reports, since
    it funnels the data through one task.
    """
    writer = df.coalesce(1).write if single_file else df.write.option("maxRecordsPerFile", CSV_FILE_ROWS)
    writer.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_options() -> dict:
    """CSV_OPTIONS for reading.

    An empty field reads as null and a quoted empty field as the empty
    string: the parser reports an empty field as missing, so ``nullValue`` is
    set to a control character that never occurs in exported text, and the
    quoted empty field no longer matches it.
    """
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}
    opts["nullValue"] = "\u0001"
    return opts


def read_exported_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a folder written by :func:`export_csv`."""
    return spark.read.schema(schema).options(**read_options()).csv(path)


def table_checksum(df: DataFrame) -> tuple:
    """Row count and two order-free hash sums of all rows.

    Equal checksums mean equal multisets of rows up to a hash collision; it
    costs one scan and no shuffle, unlike a full set difference.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    wide = "decimal(38,0)"
    row = df.agg(F.count("*").alias("n"),
                 F.sum(F.xxhash64(*cols).cast(wide)).alias("h1"),
                 F.sum(F.hash(*cols).cast(wide) * F.lit(2 ** 31)
                       + F.hash(F.lit("salt"), *cols).cast(wide)).alias("h2")).first()
    return row["n"], row["h1"], row["h2"]
