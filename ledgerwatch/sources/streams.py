"""Streaming readers for warehouse tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.sources.tables import read_table


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as an unbounded stream of its Parquet files.

    The schema comes from the stored table.  A glob keeps the source to this
    table's files whether it is stored as one file or as a folder of files.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
