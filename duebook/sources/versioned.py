"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failure in between
loses the table. Here each write goes to a new directory, and a small commit file then lists the
directories that make up the table::

    fact_invoice/data-3f9c.../part-00000.parquet
    fact_invoice/_commits/1.json

Files are never deleted, and each table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.sources import filesystem
from duebook.sources.formats import FORMATS

MAX_PARTS = 16
# Parquet skips sorted data at the page level, so small pages keep selective key lookups cheap.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``note`` holds writer-defined progress metadata."""

    number: int
    parts: list[str]
    schema: dict
    partition_by: list[str]
    file_format: str
    note: dict


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, sorted_by: str | None = None):
        self.spark = spark
        self.path = path
        self.sorted_by = sorted_by

    def head(self) -> Version | None:
        """Return the latest version, or None if the table has no commits."""
        low, high = 0, 1
        while self._is_committed(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._is_committed(mid) else (low, mid)
        return self.version(low)

    def version(self, number: int) -> Version | None:
        """Load a version by its 1-based number. Return None for 0 (before the first commit)."""
        if not number:
            return None
        return Version(
            **json.loads(filesystem.read_text(self.spark, self._commit_file(number)))
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version (the latest by default). Later writes don't affect the result."""
        version = version or self.head()
        if not version:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        if not version.partition_by:
            return self.read_parts(version, *version.parts)
        # A single scan cannot span multiple partitioned root directories.
        return reduce(
            DataFrame.union, [self.read_parts(version, part) for part in version.parts]
        )

    def read_parts(self, version: Version, *parts: str) -> DataFrame:
        """Read the given parts, preserving the column order they were written with."""
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema).options(
            **FORMATS[version.file_format].read_options
        )
        df = reader.load([f"{self.path}/{part}" for part in parts], version.file_format)
        return df.select(*schema.names)

    def write(
        self,
        rows: DataFrame,
        *,
        onto: Version | None = None,
        partition_by: Sequence[str] = (),
        split_by: Column | None = None,
        file_format: str = "parquet",
        note: dict | None = None,
    ) -> Version:
        """Commit a version that overwrites the table with ``rows``, or appends them to ``onto``.

        Appends inherit the partitioning and file format of ``onto``. Each value of ``split_by`` is
        written as a separate part, which a later version can exclude.
        """
        if onto:
            partition_by = onto.partition_by
            file_format = onto.file_format
        head = self.head()
        dir_name = f"data-{uuid.uuid4().hex}"
        writer = rows.write.partitionBy(*partition_by)
        if split_by is not None:
            rebalanced = rows.withColumn("part", split_by).hint("rebalance", "part")
            writer = rebalanced.write.partitionBy("part")
        elif self.sorted_by:
            writer = rows.sortWithinPartitions(self.sorted_by).write.options(
                **_SMALL_PAGE_OPTIONS
            )
        writer.save(
            f"{self.path}/{dir_name}", file_format, **FORMATS[file_format].write_options
        )
        parts = [dir_name]
        if split_by is not None:
            names = filesystem.list_names(self.spark, f"{self.path}/{dir_name}")
            parts = [
                f"{dir_name}/{name}" for name in names if name.startswith("part=")
            ] or parts
        version = Version(
            number=head.number + 1 if head else 1,
            parts=[*onto.parts, *parts] if onto else parts,
            schema=rows.schema.jsonValue(),
            partition_by=list(partition_by),
            file_format=file_format,
            note=note or {},
        )
        commit = json.dumps(asdict(version))
        filesystem.publish_text(self.spark, self._commit_file(version.number), commit)
        return version

    def compacted(
        self,
        version: Version | None,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Version | None:
        """Return ``version``, or commit a compaction of its newest parts once it has ``MAX_PARTS``.

        An older part is included only if the newer parts total at least half its size, so small
        writes never trigger a large rewrite.
        """
        if not version or len(version.parts) < MAX_PARTS:
            return version
        sizes = [
            filesystem.size(self.spark, f"{self.path}/{part}") for part in version.parts
        ]
        start = next(
            (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])), -2
        )
        merged = merge_fn(self.read_parts(version, *version.parts[start:]))
        base = replace(version, parts=version.parts[:start])
        return self.write(merged, onto=base, note=version.note)

    def superseded_folders(self) -> list[str]:
        """List data directories unused by the latest version, for a retention policy to expire.

        Call only after the job that writes the table has completed.
        """
        if not (head := self.head()):
            return []
        in_use = {part.partition("/")[0] for part in head.parts}
        names = set(filesystem.list_names(self.spark, self.path)) - in_use
        return [
            f"{self.path}/{name}" for name in sorted(names) if name.startswith("data-")
        ]

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/_commits/{number}.json"

    def _is_committed(self, number: int) -> bool:
        return filesystem.exists(self.spark, self._commit_file(number))


def store(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = VersionedTable(rows.sparkSession, path)
    return table.read(
        table.write(rows, partition_by=partition_by, file_format=file_format)
    )
