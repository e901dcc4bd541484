"""Access to the warehouse tables held as Parquet in one folder.

``Warehouse(spark, root)`` reads ``<root>/<name>.parquet`` lazily.  With
``through_release`` set, every table stamped with ``release_num`` is cut to
the releases up to it, which is how a past release's state is replayed; the
filter is pushed into the Parquet scan (and prunes partitions when the
table is partitioned by release).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RELEASE_STAMPED = {
    "claim_headers",
    "claim_diagnoses",
    "facility_details",
    "claim_revenue_lines",
    "claim_procedures",
    "professional_details",
    "pharmacy_claims",
    "adjustments",
}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, through_release: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.through_release = through_release
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.spark.read.parquet(self.path(name))
            if self.through_release is not None and name in RELEASE_STAMPED:
                df = df.filter(F.col("release_num") <= F.lit(self.through_release))
            self._cache[name] = df
        return self._cache[name]

    def as_of(self, release: int | None) -> "Warehouse":
        """The same tables as they stood after ``release`` was loaded."""
        return Warehouse(self.spark, self.root, release)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


class StoreWarehouse(Warehouse):
    """The same table access over a versioned ``TableStore``."""

    def __init__(self, store, through_release: int | None = None):
        super().__init__(store.spark, store.root, through_release)
        self.store = store

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.store.read(name)
            if df is None:
                raise KeyError(f"table {name!r} is not in the store")
            if self.through_release is not None and name in RELEASE_STAMPED:
                df = df.filter(F.col("release_num") <= F.lit(self.through_release))
            self._cache[name] = df
        return self._cache[name]

    def as_of(self, release: int | None) -> "StoreWarehouse":
        return StoreWarehouse(self.store, release)
