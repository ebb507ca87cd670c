"""Merge-on-read tables with one row per key, where upsert cost scales with the batch size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from duebook.operators.keyed import keep_last_per_key, filter_by_keys, null_safe_join
from duebook.sources.versioned import Version, VersionedTable


class MergedTable:
    """A merge-on-read table that keeps the last row per key according to ``order``.

    A merge writes only the incoming rows, and reads deduplicate across writes, so merges are
    idempotent and order-independent. Files are sorted by ``lookup_column`` (the key by default),
    so selective lookups on it skip nearly all rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        order: Sequence[Column | str],
        lookup_column: str | None = None,
    ):
        self.versions = VersionedTable(spark, path, sorted_by=lookup_column or key)
        self.key = key
        self.order = order

    def merge(self, df: DataFrame, note: dict | None = None) -> Version:
        return self.merge_onto(self.versions.head(), df, note)

    def merge_onto(
        self, base: Version | None, df: DataFrame, note: dict | None = None
    ) -> Version:
        """Upsert ``df`` on top of ``base`` and commit, ignoring any versions after ``base``."""
        base = self.versions.compacted(base, self._settle)
        return self.versions.write(self._settle(df), onto=base, note=note)

    def added_by(self, version: Version) -> DataFrame:
        """Return the rows written by the merge that created ``version``."""
        return self.versions.read_parts(version, version.parts[-1])

    def read(
        self, version: Version | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally filtered to the keys in ``only``."""
        version = version or self.versions.head()
        df = self.versions.read(version)
        if only is not None:
            return self._settle(filter_by_keys(df, only))
        base_part, *delta_parts = version.parts
        if not delta_parts:
            return df
        # The base part holds most rows. Only keys that appear in later writes need deduplication.
        base, updates = (
            self.versions.read_parts(version, *parts)
            for parts in ([base_part], delta_parts)
        )
        matched, unmatched = (
            null_safe_join(base, updates.select(self.key), [self.key], how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched.union(self._settle(matched.union(updates)))

    def _settle(self, df: DataFrame) -> DataFrame:
        return keep_last_per_key(df, self.key, self.order)
