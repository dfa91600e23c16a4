"""Whole jobs: each reads the studio's tables from a folder, runs its operators
and stores what it must keep.  Every job takes ``(spark, root)`` where ``root``
holds the tables as ``<name>.parquet``."""
