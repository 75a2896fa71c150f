"""Parquet tables that jobs update incrementally."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardline.functions.columns import quoted
from wardline.operators.dedup import keep_last
from wardline.operators.projection import union_by_name
from wardline.sources.scratch import interim_tables
from wardline.sources.versions import Version, VersionLog

# Compact this many parts of equal weight (write count) into one, so reads open a logarithmic number of parts.
COMPACT_AFTER = 8


class StoredTable:
    """A table whose writes are atomic and, when labelled, idempotent.

    With a ``key`` of non-null columns, writes are upserts. The key is saved in the table metadata,
    so readers don't need to supply it. Write cost is proportional to the number of incoming rows:
    existing rows stay in their current files.

    Long-running writers should enable ``prune`` to delete the parts they have written and compacted.
    Deletion is deferred until the next compaction, giving active readers several writes to finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        *,
        prune: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self._log = VersionLog(spark, folder)
        self._prune = prune
        self._own_parts: dict[str, Callable[[], object]] = {}

    def exists(self) -> bool:
        return self._log.latest().number > 0

    def has_applied(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return label is not None and self._log.has(label)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        latest = self._log.latest()
        if latest.schema is None:
            raise FileNotFoundError(f"No table has been committed in {self.folder}")
        return self._read(
            list(latest.parts), StructType.fromJson(latest.schema), latest.key
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        latest = self._log.latest()
        part = self._write_part(rows, latest)
        self._log.commit(
            Version(latest.number + 1, {part: 1}, rows.schema.jsonValue(), self.key),
            "replace",
        )
        return self._read([part], rows.schema, self.key)

    def write(self, rows: DataFrame, label: str | None = None) -> bool:
        """Append or upsert ``rows`` (unique per key). Return False without evaluating them if ``label`` was applied."""
        if self.has_applied(label):
            return False
        latest = self._log.latest()
        schema, key = rows.schema, self.key or latest.key
        if (
            latest.schema
            and StructType.fromJson(latest.schema).simpleString()
            != schema.simpleString()
        ):
            raise ValueError(
                f"{schema.simpleString()} is not the layout of the table in {self.folder}"
            )
        parts = {**latest.parts, self._write_part(rows, latest): 1}
        while (
            len(recent_parts := list(parts)[-COMPACT_AFTER:]) == COMPACT_AFTER
            and parts[recent_parts[0]] == parts[recent_parts[-1]]
        ):
            compacted_part = self._write_part(
                self._read(recent_parts, schema, key).hint("rebalance"), latest
            )
            parts[compacted_part] = sum(parts.pop(part) for part in recent_parts)
        self._log.commit(
            Version(latest.number + 1, parts, schema.jsonValue(), key), label or "write"
        )
        if len(parts) <= len(latest.parts):
            for part in self._own_parts.keys() - parts.keys() - latest.parts.keys():
                self._own_parts.pop(part)()
        return True

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> bool:
        """Combine ``updates_df`` with the existing rows that have matching keys and upsert the result.

        ``combine`` must reduce a DataFrame with the table's schema to one row per key.
        """
        if self.has_applied(label):
            return False
        if not self.exists():
            return self.write(combine(updates_df), label)
        # Materialize the updates so Spark knows their size and can avoid shuffling the table if they are small.
        with interim_tables(self.spark) as save:
            updates_df = save(combine(updates_df))
            matched_df = self.read().join(updates_df, self.key, "left_semi")
            return self.write(combine(updates_df.unionByName(matched_df)), label)

    def missing(self, rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the ``rows`` that have no match in the table on ``join_keys``."""
        return (
            rows.join(self.read(), list(join_keys), "left_anti")
            if self.exists()
            else rows
        )

    def _write_part(self, rows: DataFrame, latest: Version) -> str:
        part = latest.next_part()
        cleanup = (self._log.folder / part).new_folder()
        if self._prune:
            self._own_parts[part] = cleanup
        rows.write.parquet((self._log.folder / part).path, mode="append")
        return part

    def _read(
        self, parts: Sequence[str], schema: StructType, key: list[str]
    ) -> DataFrame:
        reader = self.spark.read.schema(schema)
        paths = [(self._log.folder / part).path for part in parts]
        if not key or len(paths) == 1:
            return reader.parquet(*paths)
        # The base (oldest) part holds most rows. It is scanned without a shuffle as long as the deltas are small.
        base_path, *delta_paths = paths
        unchanged_df = reader.parquet(base_path).join(
            reader.parquet(*delta_paths), key, "left_anti"
        )
        updates_df = union_by_name(
            reader.parquet(path).withColumn("_part", lit(index))
            for index, path in enumerate(delta_paths)
        )
        latest_df = (
            keep_last(updates_df, key, ["_part"])
            if len(delta_paths) > 1
            else updates_df
        )
        return union_by_name([unchanged_df, latest_df]).select(
            *map(quoted, schema.names)
        )
