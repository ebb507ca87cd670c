"""Invoice aggregates maintained incrementally from the change log."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, max_by, struct, when

from duebook.functions.changes import CHANGE_ORDER, is_delete
from duebook.functions.dates import date_literal, month_ends, month_start
from duebook.functions.nulls import all_not_null
from duebook.functions.numbers import sum_counts, total
from duebook.operators.keyed import filter_by_keys, union_by_name
from duebook.policy import LAST_CLOSE, NEXT_CLOSE
from duebook.schema import FACT_INVOICE, INVOICE_CHANGES
from duebook.sources.merged import MergedTable
from duebook.sources.tables import conform_to_schema, read_tables
from duebook.sources.versioned import Version
from duebook.sources.workspace import materialize, resolve_output_dir, scratch_scope

INTERIM_MONTH_ENDS = tuple(month_ends(LAST_CLOSE, NEXT_CLOSE)[1:-1])


class InvoiceTotals:
    """A persisted aggregate of ``invoice_count`` and summed ``amounts`` by a single ``group`` key.

    ``counted`` filters the invoices to include. ``invoices_df`` is read only once, to store each
    invoice's contribution to the initial totals. Each increment then retracts the old contributions
    of the changed invoices, adds their new ones, and upserts only the affected totals. Each version
    of the totals references the matching version of the contributions (the ``_shares`` table), so a
    failure between the two writes leaves the increment entirely unapplied.
    """

    def __init__(
        self,
        invoices_df: DataFrame,
        path: str,
        group: Mapping[str, Column],
        amounts: Mapping[str, Column],
        counted: Column | None = None,
    ):
        spark = invoices_df.sparkSession
        (self._group,), self._amounts = group, list(amounts)
        self._totals = MergedTable(spark, path, self._group, ["revision"])
        self._shares = MergedTable(spark, f"{path}_shares", "invoice_id", CHANGE_ORDER)
        contribution = struct(
            *(value.alias(name) for name, value in {**group, **amounts}.items())
        )
        is_included = ~is_delete() if counted is None else ~is_delete() & counted
        contribution = when(is_included, contribution).alias("share")
        self._share_columns = ["invoice_id", *CHANGE_ORDER, contribution]
        if not self._totals.versions.head():
            self._open(invoices_df)

    def opening(self) -> DataFrame:
        """Return the initial totals, before any changes were applied."""
        return self._totals.read(self._totals.versions.version(1)).drop("revision")

    def current(self) -> DataFrame:
        return self._totals.read().filter(col("invoice_count") > 0).drop("revision")

    def apply(self, changes_df: DataFrame) -> None:
        """Apply any subset of the change log. Duplicate and stale changes have no effect."""
        head = self._totals.versions.head()
        base_version = self._shares.versions.version(head.note["shares"])
        merged_version = self._shares.merge_onto(
            base_version, changes_df.select(*self._share_columns)
        )

        incoming_df = self._shares.added_by(merged_version)
        existing_df = filter_by_keys(
            self._shares.versions.read(base_version), incoming_df.select("invoice_id")
        )
        sort_key = struct(*CHANGE_ORDER)
        old_contribution = max_by("share", when(col("is_earlier"), sort_key))
        new_contribution = max_by("share", sort_key)
        corrections_df = (
            union_by_name(
                [existing_df.withColumn("is_earlier", lit(True)), incoming_df]
            )
            .groupBy("invoice_id")
            .agg(
                array(
                    _signed_contribution(old_contribution, -1),
                    _signed_contribution(new_contribution, 1),
                ).alias("corrections")
            )
            .select(inline("corrections"))
        )
        with scratch_scope():
            deltas_df = materialize(
                self._summed(self._postings(corrections_df), merged_version)
            )
            affected_totals_df = self._totals.read(
                head, only=deltas_df.select(self._group)
            )
            updated_totals_df = self._summed(
                union_by_name([affected_totals_df, deltas_df]), merged_version
            )
            self._totals.merge(
                updated_totals_df, note={"shares": merged_version.number}
            )

    def _open(self, invoices_df: DataFrame) -> None:
        contributions_df = conform_to_schema(invoices_df, INVOICE_CHANGES).select(
            *self._share_columns
        )
        version = self._shares.versions.write(
            contributions_df.filter(all_not_null("share"))
        )
        signed_contributions_df = self._shares.read(version).withColumn("sign", lit(1))
        initial_totals_df = self._summed(
            self._postings(signed_contributions_df), version
        )
        self._totals.versions.write(initial_totals_df, note={"shares": version.number})

    def _postings(self, signed_contributions_df: DataFrame) -> DataFrame:
        contribution, sign = col("share"), col("sign")
        return signed_contributions_df.filter(all_not_null("share")).select(
            contribution[self._group].alias(self._group),
            sign.alias("invoice_count"),
            *((sign * contribution[name]).alias(name) for name in self._amounts),
        )

    def _summed(
        self, postings_df: DataFrame, contributions_version: Version
    ) -> DataFrame:
        return postings_df.groupBy(self._group).agg(
            sum_counts("invoice_count").alias("invoice_count"),
            *(total(name).alias(name) for name in self._amounts),
            lit(contributions_version.number).alias("revision"),
        )


def _signed_contribution(contribution: Column, sign: int) -> Column:
    return struct(contribution.alias("share"), lit(sign).alias("sign"))


def monthly_volume_totals(invoices_df: DataFrame, output_dir: str) -> InvoiceTotals:
    return InvoiceTotals(
        invoices_df,
        f"{output_dir}/monthly_volume",
        group={"month": month_start("invoice_date")},
        amounts={"total_amount": col("amount_usd")},
    )


def get_restatements(monthly_totals: InvoiceTotals) -> DataFrame:
    """Compare each month's originally reported count and amount with the current values."""
    is_current = col("is_now")
    combined_df = union_by_name(
        [
            monthly_totals.opening().withColumn("is_now", lit(False)),
            monthly_totals.current().withColumn("is_now", lit(True)),
        ]
    )
    count_differs = col("count_before") != col("count_after")
    amount_differs = col("amount_before") != col("amount_after")
    return (
        combined_df.groupBy("month")
        .agg(
            sum_counts("invoice_count", ~is_current).alias("count_before"),
            total("total_amount", ~is_current).alias("amount_before"),
            sum_counts("invoice_count", is_current).alias("count_after"),
            total("total_amount", is_current).alias("amount_after"),
        )
        .withColumn("restated", count_differs | amount_differs)
    )


def run_refresh_monthly_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = INTERIM_MONTH_ENDS,
) -> DataFrame:
    """Refresh the persisted monthly totals from the change log and flag the restated months.

    The log is applied in increments: the changes received by each of ``cutoffs``, then the rest.
    Each increment commits a version of the totals as of that date.
    """
    invoices_df, changes_df = read_tables(
        spark, data_dir, FACT_INVOICE, INVOICE_CHANGES
    )
    monthly_totals = monthly_volume_totals(
        invoices_df, resolve_output_dir(spark, output_dir)
    )
    for cutoff in sorted(cutoffs):
        received_by_cutoff = col("received_at").cast("date") <= date_literal(cutoff)
        monthly_totals.apply(changes_df.filter(received_by_cutoff))
        changes_df = changes_df.filter(~received_by_cutoff)
    monthly_totals.apply(changes_df)
    return get_restatements(monthly_totals)
