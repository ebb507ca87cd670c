"""Tracking of the feed deliveries loaded into a table, so that loads are idempotent."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from duebook.schema import Feed, Table
from duebook.sources.tables import conform_to_schema, fingerprints
from duebook.sources.versioned import VersionedTable


class FeedDelivery:
    """A feed delivery to a target table in ``output_dir``, identified by a checksum of its records.

    Each delivery has its own part of ``<name>_quarantine`` and its own version of
    ``<name>_outcomes``. The quarantine's commit metadata lists the deliveries, but a delivery only
    counts as loaded once the target table's commit also references it, so a failure between the
    two commits never leaves a partial load.

    If the existing rows were read from the target table itself, each delivery is appended in place.
    Otherwise the table is overwritten with the existing rows plus this delivery only.
    """

    def __init__(
        self,
        records: DataFrame,
        feed: Feed,
        existing_tables: Mapping[Table, DataFrame],
        output_dir: str,
        name: str | None = None,
    ):
        spark = records.sparkSession
        self._target = feed.target
        self._name = name or feed.name
        self._stored_rows = existing_tables[feed.target]
        self._table = VersionedTable(spark, f"{output_dir}/{feed.target.name}")
        self._outcomes = VersionedTable(spark, f"{output_dir}/{self._name}_outcomes")
        self._quarantine = VersionedTable(
            spark, f"{output_dir}/{self._name}_quarantine"
        )

        head = self._head = self._table.head()
        self._in_place = bool(head) and self._stored_rows.sameSemantics(
            self._table.read(head)
        )
        parent_key_dfs = [
            existing_tables[parent].select(parent.key) for parent in feed.target.parents
        ]
        copied_dfs = [] if self._in_place else [self._stored_rows]
        checksum, *dependency_checksums = fingerprints(
            records, *parent_key_dfs, *copied_dfs
        )
        self._basis = {
            "records": checksum,
            "parents": dependency_checksums[: len(parent_key_dfs)],
            "copied": dependency_checksums[len(parent_key_dfs) :],
        }
        quarantine_head = self._quarantine.head()
        entries = quarantine_head.note.get("deliveries", []) if quarantine_head else []
        self._held = {
            i: entry for i, entry in enumerate(entries) if self._is_in_table(entry)
        }
        self._earlier = next(
            (e for e in self._held.values() if e["records"] == checksum), None
        )

    def earlier_outcomes(self) -> DataFrame | None:
        """Return the saved outcomes if this delivery is already loaded, otherwise ``None``."""
        if not self._earlier:
            return None
        return self._outcomes.read(self._outcomes.version(self._earlier["outcomes"]))

    def parents_changed(self) -> bool:
        """Return whether the parent tables' keys changed since this delivery was last loaded."""
        return self._earlier["parents"] != self._basis["parents"]

    def save_outcomes(self, outcomes_df: DataFrame) -> DataFrame:
        return self._outcomes.read(self._outcomes.write(outcomes_df))

    def commit(self, accepted_df: DataFrame, rejected_df: DataFrame) -> None:
        """Quarantine rejected records, then write accepted rows. Call ``save_outcomes`` first."""
        commit_marker = [self._name, self._outcomes.head().number]
        next_version = self._head.number + 1 if self._head else 1
        retained_entries = {
            i: entry for i, entry in self._held.items() if entry is not self._earlier
        }
        entries = [
            *retained_entries.values(),
            self._basis | {"outcomes": commit_marker[1], "version": next_version},
        ]
        if quarantine_head := self._quarantine.head():
            quarantine_head = replace(
                quarantine_head,
                parts=[quarantine_head.parts[i] for i in retained_entries],
            )
        self._quarantine.write(
            rejected_df, onto=quarantine_head, note={"deliveries": entries}
        )

        new_rows_df = conform_to_schema(accepted_df, self._target)
        metadata = {"receipt": commit_marker}
        if self._in_place:
            self._table.write(new_rows_df, onto=self._head, note=metadata)
        else:
            self._table.write(
                conform_to_schema(self._stored_rows, self._target).union(new_rows_df),
                note=metadata,
            )

    def _is_in_table(self, entry: dict) -> bool:
        if not self._head or entry["version"] > self._head.number:
            return False
        if not self._in_place and any(
            entry[name] != value for name, value in self._basis.items()
        ):
            return False
        commit = self._table.version(entry["version"]) if self._in_place else self._head
        return commit.note.get("receipt") == [self._name, entry["outcomes"]]
