"""A persisted catalog snapshot of all user databases, with per-database refreshes and reads.

Each refresh writes a new version of a database's rows (an `edition`) to its own partition. The `directory` table maps
each database to its current version. A refresh appends the new partitions and then replaces the directory table, so it
is atomic and does not rewrite other databases. Readers select databases from the directory table, and Spark's dynamic
partition pruning limits the scan to their files.
"""

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, lower, struct, xxhash64

from ledgerline.functions.names import matches_wildcard
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.plans.estate.catalog import in_user_database
from ledgerline.sources.scratch import materialize_with_metric, new_scratch_path
from ledgerline.sources.tables import Table


class CatalogSnapshot:
    """A catalog snapshot stored at `path`, which defaults to a new location in the shared scratch folder.

    The `database` column holds lowercase database names.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.path = path or new_scratch_path(spark, "snapshot")
        self._editions = Table(spark, f"{self.path}/editions", partition_by=["edition"])
        self._directory = Table(spark, f"{self.path}/directory")

    def exists(self) -> bool:
        """Return whether at least one refresh has completed."""
        return self._directory.exists()

    def refresh(
        self, catalog: DataFrame, snapshot_date: date, database_pattern: str = "*"
    ) -> None:
        """Refresh the databases that match a glob pattern, dropping any of them that are missing from `catalog`."""
        refresh_id = uuid.uuid4().hex
        database = lower("database_name").alias("database")
        objects = catalog.filter(
            in_user_database() & matches_wildcard("database_name", database_pattern)
        )
        objects = objects.withColumns(
            {
                "snapshot_date": lit(snapshot_date),
                "edition": xxhash64(lit(refresh_id), database),
            }
        )
        self._editions.append(objects.hint("rebalance", "edition"), refresh_id)
        directory = (
            self._editions.written(refresh_id)
            .select(database, "edition", lit(refresh_id).alias("refresh"))
            .distinct()
        )
        if self.exists():
            directory = directory.union(
                self._directory.read().filter(
                    ~matches_wildcard("database", database_pattern)
                )
            )
        self._directory.replace(directory)

    def databases(self) -> DataFrame:
        """List every `database` in the snapshot without scanning its partitions."""
        return self._directory.read().select("database")

    def read(self, databases: DataFrame | None = None) -> DataFrame:
        """Read the objects of each given `database` (all by default), including their `snapshot_date`."""
        directory = self._directory.read()
        selected = (
            directory
            if databases is None
            else directory.join(databases, "database", "left_semi")
        )
        selected, (row_count, refresh_ids) = materialize_with_metric(
            selected, struct(count("*"), collect_set("refresh"))
        )
        if not refresh_ids:
            return directory.sparkSession.createDataFrame(
                [], self._editions.schema()
            ).drop("edition")
        # Dynamic partition pruning requires a filter on the small side of the join, even one that removes no rows.
        partition_keys = broadcast_if_small(
            selected.filter(col("refresh").isin(refresh_ids)).select("edition"),
            row_count,
        )
        scans = [
            self._editions.written(refresh_id).join(
                partition_keys, "edition", "left_semi"
            )
            for refresh_id in refresh_ids
        ]
        return reduce(DataFrame.union, scans).drop("edition")

    def expired(self) -> list[str]:
        """Return the folders of superseded refreshes and directory table versions that new readers no longer need."""
        active_refresh_ids = {
            refresh_id
            for (refresh_id,) in self._directory.read()
            .select("refresh")
            .distinct()
            .collect()
        }
        return [
            *map(
                self._editions.folder_of,
                sorted(self._editions.labels() - active_refresh_ids),
            ),
            *self._directory.expired(),
        ]
