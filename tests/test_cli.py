from datetime import date
from decimal import Decimal

import pytest

from duebook import cli
from duebook.sql_text import load_sql
from tests.support import assert_matches_sql


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def _parse_args(*args):
    return cli.build_parser().parse_args([*args, "--data", "books"])


def test_saves_result_in_requested_format(spark, awkward_dir, tmp_path):
    options = [
        "--as-of",
        "2024-06-30",
        "--save",
        f"{tmp_path}/aging",
        "--format",
        "csv",
    ]
    for _ in range(2):
        cli.main(["invoice_aging", "--data", awkward_dir, *options])
    schema = cli.find_jobs()["invoice_aging"](spark, awkward_dir).schema
    saved_df = spark.read.csv(
        f"{tmp_path}/aging", schema, header=True, recursiveFileLookup=True
    )
    assert_matches_sql(saved_df, awkward_dir, load_sql("invoice_aging"))


def test_ad_hoc_sql_can_query_star_schema(awkward_dir, capsys):
    query = "SELECT max(month_name) FROM fact_slo_log JOIN dim_date ON date_key = approved_date"
    cli.main(["sql", "--data", awkward_dir, f"{query} WHERE slo_met AND month = 3"])
    assert "March" in capsys.readouterr().out


def test_job_parameters_become_typed_options():
    fee_args = _parse_args("late_fee_exposure", "--daily-fee", "0.001")
    assert (fee_args.daily_fee, fee_args.as_of) == (Decimal("0.001"), date.today())
    retarget_args = _parse_args(
        "retarget_slo_log", "--output", "out", "--targets", '{"EMEA": 6}'
    )
    assert retarget_args.targets == {"EMEA": 6}


def test_write_job_requires_output_dir():
    with pytest.raises(SystemExit):
        _parse_args("load_invoices")


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.find_jobs())
