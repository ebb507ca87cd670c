"""Test table reads and writes across failures, reruns and all supported file formats."""

from datetime import date
from decimal import Decimal
from itertools import product
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from duebook.operators.bounded import create_small_dataframe
from duebook.schema import DIM_VENDOR, FACT_INVOICE, FACT_SLO_LOG
from duebook.sources import filesystem, merged, versioned
from duebook.sources.formats import FORMATS
from duebook.sources.published import publish
from duebook.sources.tables import conform_to_schema, read_table, write_table
from duebook.sources.versioned import VersionedTable, store
from duebook.sources.workspace import CHECKPOINT_DIR_KEY, materialize, get_shared_dir
from tests.support import (
    format_rows,
    assert_same_rows,
    expect_failure_before_commit,
    collect_tuples,
)

# Strings that can break serialization, including every short combination of CSV special characters.
EDGE_CASE_STRINGS = [
    None,
    "\\N",
    "null",
    "#x",
    "\ttab ",
    "\N{BYTE ORDER MARK}x",
    "é𝔸",
    "x" * 50_000,
]
EDGE_CASE_STRINGS += [
    "".join(chars)
    for length in range(5)
    for chars in product('",\\\r\n x\0', repeat=length)
]


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_values(spark, tmp_path, file_format):
    typed_values = [
        (date.min, Decimal("-9999999999999.99"), True),
        (date(1582, 10, 20), Decimal("0.00"), False),
        (date.max, Decimal("0.01"), None),
        (None, None, None),
    ]
    rows = [
        (text, *typed_values[index % 4], text)
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = create_small_dataframe(
        spark, rows, "a string, day date, usd decimal(15,2), flag boolean, z string"
    )
    read_back = store(df, str(tmp_path), file_format=file_format)
    assert_same_rows(collect_tuples(read_back), rows)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    first_snapshot = table.read(table.write(spark.range(2)))
    with expect_failure_before_commit("numbers"):
        table.write(spark.range(5))
    assert table.read().count() == 2
    table.write(spark.range(3))
    assert (first_snapshot.count(), table.read().count()) == (2, 3)

    superseded = table.superseded_folders()
    assert sorted(spark.read.parquet(folder).count() for folder in superseded) == [2, 5]


def test_head_returns_latest_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for version in range(1, 8):
        table.write(spark.range(1, numPartitions=1), onto=table.head())
        assert table.head().number == version
    assert table.read().count() == 7


def test_commit_is_never_overwritten(spark, tmp_path):
    path = f"{tmp_path}/1.json"
    filesystem.publish_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        filesystem.publish_text(spark, path, "second")
    assert filesystem.read_text(spark, path) == "first"


def test_merge_keeps_latest_row_per_key_and_compacts_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PARTS", 2)
    table = merged.MergedTable(spark, str(tmp_path), "k", ["at"])
    for rows in (
        [("a", 5), ("b", 1)],
        [("a", 2), ("b", 3)],
        [("c", 1), ("b", 3)],
        [("a", 4)],
    ):
        assert (
            len(
                table.merge(
                    create_small_dataframe(spark, rows, "k string, at int")
                ).parts
            )
            <= 2
        )
    assert format_rows(table.read().orderBy("k")) == ["a 5", "b 3", "c 1"]


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    def get_slo_values(row, schema):
        log = conform_to_schema(
            create_small_dataframe(spark, [row], schema), FACT_SLO_LOG
        )
        return format_rows(log.select("slo_target_days", "slo_met"))

    assert get_slo_values((3, False), "days_to_approve int, slo_met boolean") == [
        "7 True"
    ]
    assert get_slo_values((3, None), "days_to_approve int, slo_target_days int") == [
        "- False"
    ]
    vendor = conform_to_schema(
        create_small_dataframe(spark, [("V1",)], "vendor_id string"), DIM_VENDOR
    )
    assert vendor.first().is_discounting_eligible is False


@pytest.mark.parametrize("file_format", FORMATS)
def test_read_table_fills_missing_columns_with_defaults(spark, tmp_path, file_format):
    def write_and_read(folder, table, row, schema):
        path = f"{tmp_path}/{folder}/{table.name}.{file_format}"
        options = FORMATS[file_format].write_options
        create_small_dataframe(spark, [row], schema).write.save(
            path, file_format, **options
        )
        return read_table(spark, f"{tmp_path}/{folder}", table).first()

    base_schema = "days_to_approve int, process_id string"
    default_row = write_and_read("left out", FACT_SLO_LOG, (3, "P1"), base_schema)
    assert (default_row.slo_target_days, default_row.slo_met) == (7, True)
    null_row = write_and_read(
        "null", FACT_SLO_LOG, (3, "P1", None), f"{base_schema}, slo_target_days int"
    )
    assert (null_row.slo_target_days, null_row.slo_met) == (None, False)
    vendor = write_and_read(
        "left out", DIM_VENDOR, ("V1", "Acme"), "vendor_id string, vendor_name string"
    )
    assert vendor.is_discounting_eligible is False


def test_published_directory_exposes_one_complete_version(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    publish(spark.range(2), path)
    with expect_failure_before_commit("numbers"):
        publish(spark.range(5), path)
    assert len(pq.read_table(path)) == 2
    publish(spark.range(3), path)
    assert len(pq.read_table(path)) == spark.read.parquet(path).count() == 3


def test_publish_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "letter.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(tmp_path))


def test_output_directory_can_be_read_as_input(spark, awkward_dir, tmp_path):
    invoices = read_table(spark, awkward_dir, FACT_INVOICE)
    write_table(invoices, str(tmp_path), FACT_INVOICE, partition_by=["status"])
    assert_same_rows(
        collect_tuples(read_table(spark, str(tmp_path), FACT_INVOICE)),
        collect_tuples(invoices),
    )


@pytest.mark.parametrize(
    ("file_format", "text"),
    [
        (
            "csv",
            ",".join(FACT_SLO_LOG.source_schema.names)
            + "\r\nP1,,,2024-01-31,,3,7,VP\r\n",
        ),
        (
            "json",
            '{"process_id": "P1", "submitted_date": "2024-01-31", "days_to_approve": 3,'
            ' "slo_target_days": 7, "approver_type": "VP"}',
        ),
    ],
    ids=["csv", "json"],
)
def test_external_files_are_read_with_table_schema(spark, tmp_path, file_format, text):
    (tmp_path / f"fact_slo_log.{file_format}").write_bytes(text.encode())
    log = read_table(spark, str(tmp_path), FACT_SLO_LOG)
    assert format_rows(log) == ["P1 - - 2024-01-31 - 3 7 True VP"]
    with pytest.raises(FileNotFoundError, match="dim_vendor"):
        read_table(spark, str(tmp_path), DIM_VENDOR)


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in files)


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    local_warehouse_conf = {"spark.sql.warehouse.dir": "file:/warehouse"}
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(conf=local_warehouse_conf, sparkContext=context))
    session = SimpleNamespace(
        conf={CHECKPOINT_DIR_KEY: "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_dir(session) == "hdfs:///shared"
