"""Storage paths and catalog database names for a data lake."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from smeltery.sources.run_log import RunLog
from smeltery.sources.versioned import BUCKETS
from smeltery.workspace import scratch_folder

# Catalog names that users and the model rely on to query the tables.
BRONZE_PREFIX = "bronze_"
GOLD_DATABASE = "gold_db"


@dataclass(frozen=True)
class Lake:
    """A root path accessible to every executor, and the catalog database for each layer."""

    root: str
    bronze_database: str = "datalake_dev"
    silver_database: str = "silver_db"
    gold_database: str = GOLD_DATABASE
    # Number of key buckets for new live tables.
    buckets: int = BUCKETS

    @property
    def bronze_root(self) -> str:
        """Root path for ingested sources."""
        return f"{self.root}/bronze"

    @property
    def silver_root(self) -> str:
        """Root path for cleaned and joined tables."""
        return f"{self.root}/silver"

    @property
    def gold_root(self) -> str:
        """Root path for published tables."""
        return f"{self.root}/gold"

    def bronze(self, name: str) -> str:
        """Return the path of an ingested source."""
        return f"{self.bronze_root}/{name}"

    def silver(self, name: str) -> str:
        """Return the path of a cleaned table."""
        return f"{self.silver_root}/{name}"

    def gold(self, name: str) -> str:
        """Return the path containing a published table's versions."""
        return f"{self.gold_root}/{name}"

    def rejects(self, name: str) -> str:
        """Return the path for rejected rows."""
        return f"{self.root}/rejects/{name}"

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location of a streaming job or crawl."""
        return f"{self.root}/checkpoints/{job}"

    def log(self, spark: SparkSession) -> RunLog:
        """Return the lake's run log."""
        return RunLog(
            spark, f"{self.root}/logs", lake=self.root.rstrip("/").rpartition("/")[2]
        )


def scratch_lake(spark: SparkSession) -> Lake:
    """Return a new, empty lake in the cluster's scratch space."""
    return Lake(scratch_folder(spark, "lake"))
