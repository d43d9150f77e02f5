"""Access to the input tables of a data folder.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Columns are never selected here: Catalyst prunes every scan to the columns a
job uses and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "municipalities", "result_rows", "export_lines", "school_pages",
    "address_lookup", "coord_lookup", "gazetteer", "geocoder_responses",
    "cache_dumps",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class Tables:
    """Lazily opened input tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(table_path(self.folder, name))
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
