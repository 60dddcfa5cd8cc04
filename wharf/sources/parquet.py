"""Source tables that arrive as Parquet extracts, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ParquetSource:
    """A folder holding ``<table>.parquet`` for each source table.

    ``read`` returns a lazy scan, so filters and column selections applied by
    the caller reach the Parquet reader (pushed filters, pruned schema).
    """

    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))

    def size_bytes(self, spark: SparkSession, table: str) -> int:
        """Bytes of the table's Parquet files, from a file listing (contents are not read)."""
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(self.path(table))
            .select("length")
        )
        return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])

    def columns(self, spark: SparkSession, table: str = "column_catalog") -> DataFrame:
        """The source's column catalog (information_schema.columns layout)."""
        return self.read(spark, table)
