"""Streaming ingestion of invoice records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not

from duebook.quality.validation import get_accepted_rows, get_rejected_records, validate
from duebook.schema import DIM_VENDOR, FACT_INVOICE, INVOICE_FEED, Table
from duebook.sources.merged import MergedTable
from duebook.sources.tables import read_tables_as_dict
from duebook.sources.workspace import materialize, resolve_output_dir
from duebook.streaming.runner import for_each_batch, empty_batch_like, read_stream


class InvoiceIngestSink:
    """A sink that stores one typed row per accepted new invoice and quarantines invalid records.

    Records are validated independently, so an invalid record never blocks a corrected resubmission.
    For each invoice, the valid record with the lowest id is kept, even if it arrives last.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        record_id_desc = [bitwise_not("record_id")]
        self.accepted = MergedTable(
            spark, f"{output_dir}/new_invoices", "invoice_id", record_id_desc
        )
        self.quarantine = MergedTable(
            spark, f"{output_dir}/new_invoices_quarantine", "record_id", ["violations"]
        )

    def take_in(
        self, records: DataFrame, existing_tables: Mapping[Table, DataFrame]
    ) -> None:
        validated = materialize(
            validate(records, INVOICE_FEED, existing_tables, unique_within=None)
        )
        self.quarantine.merge(get_rejected_records(validated))
        key_column, *value_columns = FACT_INVOICE.columns
        self.accepted.merge(
            get_accepted_rows(validated, "record_id").select(
                key_column, "record_id", *value_columns
            )
        )


def run_stream_invoice_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate invoice records as they arrive, keeping one row per new invoice."""
    existing_tables = read_tables_as_dict(spark, data_dir, FACT_INVOICE, DIM_VENDOR)
    output_dir = resolve_output_dir(spark, output_dir)
    sink = InvoiceIngestSink(spark, output_dir)
    records = read_stream(spark, data_dir, INVOICE_FEED)
    checkpoint_dir = f"{output_dir}/new_invoices_progress"
    for_each_batch(
        records, lambda batch: sink.take_in(batch, existing_tables), checkpoint_dir
    )
    if not sink.accepted.versions.head():
        sink.take_in(empty_batch_like(records), existing_tables)
    return sink.accepted.read()
