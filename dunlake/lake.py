"""Storage paths for data lake tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from dunlake.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Lake:
    """Directory layout under a lake root, which can be any Hadoop-compatible URI.

    CSV extracts are stored in `bronze/` unless `csv_folder` overrides the location.
    """

    root: str
    csv_folder: str | None = None

    def __post_init__(self) -> None:
        if not self.root or not self.root.strip():
            raise ValueError("A lake root is required.")

    @classmethod
    def at_or_scratch(cls, spark: SparkSession, root: str | None) -> Lake:
        """Return the lake at `root`, or a new lake in the session's shared scratch directory if `root` is None."""
        return cls(new_scratch_path(spark, "lake") if root is None else root)

    @property
    def bronze_root(self) -> str:
        return self.under("bronze")

    def bronze_csv(self, table: str) -> str:
        return f"{(self.csv_folder or self.bronze_root).rstrip('/')}/{table}.csv"

    def bronze(self, table: str) -> str:
        return f"{self.bronze_root}/{table}"

    def silver(self, table: str) -> str:
        return self.under(f"silver/parquet/{table}")

    def generic_silver(self, table: str) -> str:
        """Return the generic Silver path, kept separate from typed Silver because their rows and types differ."""
        return self.under(f"silver/generic/{table}")

    @property
    def gold_root(self) -> str:
        return self.under("gold/parquet")

    def gold(self, table: str) -> str:
        return f"{self.gold_root}/{table}"

    @property
    def snapshots_root(self) -> str:
        return self.under("bi")

    def snapshots(self, database: str) -> str:
        return f"{self.snapshots_root}/{database}"

    @property
    def publication_log(self) -> str:
        return self.under("logs/publications")

    @property
    def expired_customers(self) -> str:
        return self.under("logs/expired_customers")

    @property
    def erasure_copies(self) -> str:
        return self.under("erasure")

    def quarantine(self, table: str) -> str:
        return self.under(f"quarantine/{table}")

    def under(self, relative_path: str) -> str:
        return f"{self.root.rstrip('/')}/{relative_path}"
