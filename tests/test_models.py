"""Test models against held-out outcomes, brute-force references and edge-case inputs."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, trunc, when

from duebook.functions.approvals import APPROVAL_SEGMENT
from duebook.models import predictions
from duebook.models.anomalies import invoice_anomaly_scores, run_invoice_anomaly_scores
from duebook.models.categories import vendor_category_fill
from duebook.models.delay_effects import fit_approval_delay_effects
from duebook.models.forecast import forecast_year_end_spend
from duebook.models.outcomes import (
    estimate_open_invoice_outcomes,
    run_open_invoice_outcomes,
)
from duebook.models.outliers import vendor_amount_outliers
from duebook.models.segments import (
    PAYMENT_FEATURES,
    run_vendor_payment_segments,
    cluster_vendors_by_payment,
)
from duebook.policy import SCORING_START
from duebook.schema import DIM_VENDOR, FACT_INVOICE, FACT_SLO_LOG, INVOICE_CHANGES
from duebook.sources.tables import read_table, read_tables
from tests.support import (
    format_rows,
    assert_same_rows,
    create_df,
    read_rows,
    collect_tuples,
    write_tables,
)

PREDICTION_JOBS = [
    predictions.run_late_payment_model,
    predictions.run_days_to_pay_model,
    predictions.run_invoice_exception_model,
    predictions.run_slo_breach_model,
]


@pytest.fixture
def books_dir(sample_data):
    return str(sample_data / "sf0.01")


def _area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


@pytest.mark.parametrize(
    ("job", "least_area"),
    [
        (predictions.run_late_payment_model, 0.80),
        (predictions.run_invoice_exception_model, 0.65),
        (predictions.run_slo_breach_model, 0.70),
    ],
)
def test_classifiers_meet_min_auc_and_match_observed_rate(
    spark, books_dir, job, least_area
):
    scored = job(spark, books_dir).toDF("id", "label", "chance").toPandas()
    assert scored.id.is_unique and scored.chance.between(0, 1).all()
    scored = scored.dropna()
    labels = scored.label.astype(bool)
    assert _area_under_roc(labels, scored.chance) >= least_area
    assert scored.chance.mean() == pytest.approx(labels.mean(), abs=0.03)


def test_days_to_pay_model_beats_due_date_baseline(spark, books_dir):
    actual = col("actual_days")
    model_mae, baseline_mae = (
        predictions.run_days_to_pay_model(spark, books_dir)
        .join(
            read_table(spark, books_dir, FACT_INVOICE).dropna(subset="due_date"),
            "invoice_id",
        )
        .agg(
            avg(F.abs(actual - col("predicted_days"))),
            avg(F.abs(actual - datediff("due_date", "invoice_date"))),
        )
        .first()
    )
    assert model_mae <= 0.8 * baseline_mae


def test_days_to_pay_model_handles_long_terms_and_mistyped_year(spark, tmp_path):
    def make_invoice(number, vendor, term_days, days_to_pay):
        invoice_date = SCORING_START + timedelta(1 - number)
        return {
            "invoice_id": f"{vendor}{number}",
            "vendor_id": vendor,
            "status": "Paid",
            "invoice_date": invoice_date,
            "due_date": invoice_date + timedelta(term_days),
            "paid_date": invoice_date + timedelta(days_to_pay),
        }

    rows = [make_invoice(number, "long", 540, 540) for number in range(60)]
    rows += [
        make_invoice(number, "usual", 30, 33 + number % 5) for number in range(200)
    ]
    rows += [make_invoice(200, "usual", 30, 36_500)]
    data_dir = write_tables(tmp_path, {FACT_INVOICE: rows, DIM_VENDOR: []})
    scored = predictions.run_days_to_pay_model(spark, data_dir).drop("actual_days")
    expected = {"long0": 540, "long1": 540, "usual0": 35, "usual1": 35}
    assert dict(scored.collect()) == pytest.approx(expected, abs=3)


def test_markov_chain_ignores_invalid_statuses_and_platforms(spark):
    def make_changes(*histories):
        return [
            dict(
                change_id=9 * n + step,
                invoice_id=str(n),
                platform=platform,
                status=status,
            )
            for n, (platform, *statuses) in enumerate(histories)
            for step, status in enumerate(statuses)
        ]

    coupa = [
        ("Coupa", "Pending", "typo", "Paid"),
        ("Coupa", "Pending", "Pending", "Rejected"),
    ]
    invalid = [(f"junk {number}", "Pending", "Paid") for number in range(10_001)]
    invoices = create_df(
        spark, FACT_INVOICE, [{"platform": "Coupa", "status": "Pending"}]
    )
    outcome = estimate_open_invoice_outcomes(
        invoices, create_df(spark, INVOICE_CHANGES, make_changes(*coupa, *invalid))
    )
    assert format_rows(outcome.select("platform", "paid_probability")) == ["Coupa 0.5"]


@pytest.mark.parametrize("job", PREDICTION_JOBS)
def test_predictions_have_no_target_leakage(spark, awkward_dir, tmp_path, job):
    def mask_outcomes(table, date_col, *outcome_cols):
        return [
            (
                row | dict.fromkeys(outcome_cols)
                if (row[date_col] or date.max) >= SCORING_START
                else row
            )
            for row in read_rows(awkward_dir, table)
        ]

    masked_tables = {
        DIM_VENDOR: read_rows(awkward_dir, DIM_VENDOR),
        FACT_INVOICE: mask_outcomes(
            FACT_INVOICE, "invoice_date", "status", "paid_date"
        ),
        FACT_SLO_LOG: mask_outcomes(
            FACT_SLO_LOG, "submitted_date", "days_to_approve", "approved_date"
        ),
    }
    expected = {key: estimate for key, _, estimate in job(spark, awkward_dir).collect()}
    masked_scores = job(spark, write_tables(tmp_path, masked_tables)).collect()
    assert len(set(expected.values())) > 1 and all(
        map(math.isfinite, expected.values())
    )
    assert {key: estimate for key, _, estimate in masked_scores} == pytest.approx(
        expected, rel=1e-9
    )


def test_saved_model_reproduces_predictions(spark, awkward_dir, tmp_path):
    scored = predictions.run_late_payment_model(spark, awkward_dir, str(tmp_path))
    invoices, vendors = read_tables(spark, awkward_dir, FACT_INVOICE, DIM_VENDOR)
    unlabeled = invoices.filter(col("invoice_date") >= SCORING_START).drop(
        "status", "paid_date"
    )
    predictor = predictions.build_late_payment_predictor(vendors)
    rescored = predictor.score(unlabeled, f"{tmp_path}/late_payment_model")
    assert_same_rows(
        collect_tuples(rescored.select("invoice_id", "estimate")),
        collect_tuples(scored.drop("paid_late")),
    )


@pytest.mark.parametrize(
    ("history", "expected"), [(0, "P True 0.5"), (3, "P True 1.0")]
)
def test_empty_or_single_class_history_predicts_base_rate(
    spark, tmp_path, history, expected
):
    log = [
        {"process_id": str(n), "submitted_date": "2022-01-01"} for n in range(history)
    ]
    log += [{"process_id": "P", "submitted_date": "2024-01-01"}]
    scored = predictions.run_slo_breach_model(
        spark, write_tables(tmp_path, {FACT_SLO_LOG: log})
    )
    assert format_rows(scored) == [expected]


@pytest.mark.parametrize("confounded", [False, True])
def test_delay_effects_solve_the_least_squares_problem(spark, awkward_dir, confounded):
    log = read_rows(awkward_dir, FACT_SLO_LOG)
    if confounded:
        log = [row | {"platform": row["region"]} for row in log]
    fitted = fit_approval_delay_effects(create_df(spark, FACT_SLO_LOG, log)).collect()
    effects = {(row.factor, row.factor_level): row.effect_days for row in fitted}
    residuals = defaultdict(list)
    for row in (row for row in log if row["days_to_approve"] is not None):
        levels = [("baseline", None), *((name, row[name]) for name in APPROVAL_SEGMENT)]
        for level in levels:
            residuals[level].append(
                row["days_to_approve"] - sum(effects[key] for key in levels)
            )
    for factor, level, process_count, _ in fitted:
        assert process_count == len(residuals[factor, level])
        assert statistics.fmean(residuals[factor, level]) == pytest.approx(0, abs=1e-9)
    for factor in APPROVAL_SEGMENT:
        weighted_sum = sum(n * days for name, _, n, days in fitted if name == factor)
        assert weighted_sum == pytest.approx(0, abs=1e-7)


def test_paid_probabilities_match_iterative_markov_solution(spark, awkward_dir):
    changes = {
        row["change_id"]: row for row in read_rows(awkward_dir, INVOICE_CHANGES)
    }.values()
    timelines = defaultdict(list)
    transitions = defaultdict(Counter)
    for row in sorted(changes, key=lambda row: (row["changed_at"], row["change_id"])):
        if (state := "Deleted" if row["op"] == "D" else row["status"]) is not None:
            timelines[row["invoice_id"]].append((row["platform"], state))
    for timeline in timelines.values():
        for (platform, source), (_, destination) in pairwise(timeline):
            if source not in ("Paid", "Rejected", "Deleted"):
                transitions[platform, source][destination] += 1
    paid_prob = defaultdict(float)
    for _ in range(2000):
        for (platform, source), counts in transitions.items():
            paid = sum(
                n * (dest == "Paid" or paid_prob[platform, dest])
                for dest, n in counts.items()
            )
            paid_prob[platform, source] = paid / counts.total()

    amounts = defaultdict(list)
    for row in read_rows(awkward_dir, FACT_INVOICE):
        if row["status"] in ("Approved", "Pending", "Disputed"):
            amounts[row["platform"], row["status"]].append(row["amount_usd"] or 0)
    expected = [
        (*key, len(usd), sum(usd), paid_prob[key], float(sum(usd)) * paid_prob[key])
        for key, usd in amounts.items()
    ]
    assert_same_rows(
        collect_tuples(run_open_invoice_outcomes(spark, awkward_dir)), expected
    )


def test_closed_status_cycle_has_zero_paid_probability(spark):
    histories = {"A": ["Pending", "Disputed", "Pending"], "B": ["Approved", "Paid"]}
    histories["C"] = ["Approved", "Pending"]
    events = [
        (key, status) for key, statuses in histories.items() for status in statuses
    ]
    changes = [
        {
            "change_id": n,
            "changed_at": "2024-07-01",
            "op": "U",
            "invoice_id": key,
            "status": status,
        }
        for n, (key, status) in enumerate(events)
    ]
    invoices = create_df(
        spark, FACT_INVOICE, [{"status": "Pending"}, {"status": "Approved"}]
    )
    outcomes = estimate_open_invoice_outcomes(
        invoices, create_df(spark, INVOICE_CHANGES, changes)
    )
    probabilities = dict(outcomes.select("status", "paid_probability").collect())
    assert probabilities == {"Pending": 0.0, "Approved": 0.5}


def _find_outliers_iteratively(invoices):
    for iteration in count(1):
        log_amounts = [math.log(amount) for *_, amount in invoices]
        if len(log_amounts) < 11 or min(log_amounts) == max(log_amounts):
            return
        mean, stddev = statistics.fmean(log_amounts), statistics.stdev(log_amounts)
        scored = [
            (row, (value - mean) / stddev) for row, value in zip(invoices, log_amounts)
        ]
        invoices = [row for row, z_score in scored if abs(z_score) <= 3]
        if len(invoices) == len(scored):
            return
        yield from (
            (*row, iteration, z_score) for row, z_score in scored if abs(z_score) > 3
        )


def test_outliers_match_per_vendor_sigma_clipping(spark, awkward_dir):
    rng = random.Random(4)
    edge_cases = {
        "layers": [100, 101] * 10 + [110, 200, 10**4, 10**12, "0.01"],
        "equal": [7] * 30 + [9, 9],
        "ten": [5] * 9 + [10**9],
        "eleven": [5] * 10 + [10**9],
        "heavy": [f"{math.exp(9 + rng.gauss(0, 0.5) ** 3):.2f}" for _ in range(3000)],
    }
    rows = read_rows(awkward_dir, FACT_INVOICE) + [
        {"invoice_id": f"{vendor}{n}", "vendor_id": vendor, "amount_usd": amount}
        for vendor, amounts in edge_cases.items()
        for n, amount in enumerate(amounts)
    ]
    invoices = create_df(spark, FACT_INVOICE, rows)
    rows_by_vendor = defaultdict(list)
    for row in collect_tuples(invoices.select("invoice_id", "vendor_id", "amount_usd")):
        if row[1] is not None and (row[2] or 0) > 0:
            rows_by_vendor[row[1]].append(row)
    expected = [
        outlier
        for group in rows_by_vendor.values()
        for outlier in _find_outliers_iteratively(group)
    ]
    assert max(outlier[3] for outlier in expected) >= 5
    assert_same_rows(collect_tuples(vendor_amount_outliers(invoices)), expected)


def test_clustering_converges_to_compact_segments(spark, books_dir):
    vendors = run_vendor_payment_segments(spark, books_dir).toPandas()
    features = vendors[list(PAYMENT_FEATURES)]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(vendors.segment).mean()
    sq_distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.avg_days_to_pay.is_monotonic_increasing
    assert (sq_distances.argmin(axis=1) == vendors.segment).mean() >= 0.99
    assert (
        sq_distances[vendors.index, vendors.segment].sum()
        <= 0.4 * (scaled.values**2).sum()
    )


@pytest.mark.parametrize(
    "days", [[], [5, 5], [1, 1, 2, 3, 900], [1] * 200 + [2, 3, 4, 9000]]
)
def test_identical_vendors_share_a_segment_and_no_segment_is_empty(spark, days):
    day = date(2024, 1, 1)
    base_invoice = {"status": "Paid", "invoice_date": day, "due_date": day}
    rows = [
        base_invoice
        | {"vendor_id": str(number), "paid_date": day + timedelta(days_to_pay)}
        for number, days_to_pay in enumerate(days)
    ]
    segmented = cluster_vendors_by_payment(
        create_df(spark, FACT_INVOICE, rows)
    ).collect()
    assert len({(row.avg_days_to_pay, row.segment) for row in segmented}) == len(
        set(days)
    )
    assert {row.segment for row in segmented} == set(range(min(len(set(days)), 4)))


def test_forecast_backtest_error_is_within_tolerance(spark, sample_data):
    invoices = read_table(spark, str(sample_data / "sf0.1"), FACT_INVOICE)
    actual = (
        invoices.filter("status <> 'Rejected'")
        .groupBy("region", trunc("invoice_date", "month").alias("month"))
        .agg(F.count("*").alias("n"), F.sum("amount_usd").cast("double").alias("usd"))
    )
    backtest = forecast_year_end_spend(invoices, [2023]).join(
        actual, ["region", "month"]
    )
    backtest = backtest.toPandas()
    assert len(backtest) == 18
    for _, region in backtest.groupby("region"):
        assert (region.forecast_count - region.n).abs().sum() <= 0.1 * region.n.sum()
        assert region.forecast_usd.sum() == pytest.approx(region.usd.sum(), rel=0.25)
        year_end = region.ytd_actual_usd.astype(float) + region.forecast_usd.sum()
        assert np.allclose(region.year_end_usd, year_end)


def test_forecast_without_prior_years_is_flat_and_ignores_rows_after_cutoff(spark):
    base_invoice = {"region": "EMEA", "status": "Paid", "amount_usd": 10}
    rows = [
        base_invoice | {"invoice_date": day}
        for day in ["2023-06-30"] * 12 + ["2023-07-01"]
    ]
    rows += [{"region": "APAC", "status": "Pending", "invoice_date": "2020-01-01"}]
    forecast = forecast_year_end_spend(create_df(spark, FACT_INVOICE, rows), [2023])
    assert format_rows(forecast.drop("cutoff_date", "month").orderBy("region")) == (
        ["APAC 0.0 0.0 0.00 0.0"] * 6 + ["EMEA 2.0 20.0 120.00 240.0"] * 6
    )


def test_category_predictions_meet_min_accuracy_without_holdout_leakage(
    spark, books_dir
):
    vendors = read_table(spark, books_dir, DIM_VENDOR)
    predicted = vendor_category_fill(vendors)
    rows = predicted.toPandas()
    holdout = rows.dropna(subset="known_category")
    assert (holdout.known_category == holdout.predicted_category).mean() >= 0.6
    assert rows.predicted_category.notna().all() and rows.confidence.between(0, 1).all()

    masked_category = when(~col("vendor_id").rlike("[05]$"), col("category"))
    masked_result = vendor_category_fill(
        vendors.withColumn("category", masked_category)
    )
    assert_same_rows(
        collect_tuples(masked_result.drop("known_category")),
        collect_tuples(predicted.drop("known_category")),
    )


@pytest.mark.parametrize(
    ("category", "expected"), [(" Légal IT ", "légal it"), ("  ", None)]
)
def test_any_vendor_name_gets_a_category_when_training_labels_exist(
    spark, category, expected
):
    vendors = [{"vendor_id": "V1", "vendor_name": "Acme", "category": category}]
    edge_case_names = {"W1": "", "W2": "商", "W3": "x" * 200}
    vendors += [
        {"vendor_id": key, "vendor_name": name} for key, name in edge_case_names.items()
    ]
    predicted = vendor_category_fill(create_df(spark, DIM_VENDOR, vendors)).collect()
    assert {row.predicted_category for row in predicted} == {expected}


def test_injected_anomalies_rank_highest_with_correct_reason(spark):
    rng, day = random.Random(5), date(2024, 1, 1)
    rows = [
        {
            "invoice_id": f"{vendor}{number}",
            "vendor_id": vendor,
            "platform": platform,
            "region": "EMEA",
            "invoice_date": day,
            "due_date": day + timedelta(30),
            "paid_date": day + timedelta(rng.randint(25, 35)),
            "amount_usd": rng.randint(min_amount, 2 * min_amount),
        }
        for vendor, platform, min_amount in (
            ("small", "Coupa", 100),
            ("large", "Other", 100_000),
        )
        for number in range(300)
    ]
    anomalies = {
        "amount": {"amount_usd": 150_000},
        "terms": {"due_date": day},
        "payment": {"paid_date": day - timedelta(20)},
        "platform": {"platform": "Other"},
        "region": {"region": "APAC"},
        "sign": {"amount_usd": -150},
    }
    rows += [
        rows[0] | {"invoice_id": reason} | override
        for reason, override in anomalies.items()
    ]
    ranked = invoice_anomaly_scores(
        create_df(spark, FACT_INVOICE, rows), create_df(spark, DIM_VENDOR, [])
    )
    top_ranked = ranked.filter("review_position <= 6").select(
        "invoice_id", "main_reason"
    )
    assert dict(top_ranked.collect()) == {reason: reason for reason in anomalies}


def test_every_invoice_gets_a_finite_score_and_unique_rank(spark, awkward_dir):
    ranked = (
        run_invoice_anomaly_scores(spark, awkward_dir)
        .orderBy("review_position")
        .toPandas()
    )
    invoice_count = len(read_rows(awkward_dir, FACT_INVOICE))
    assert list(ranked.review_position) == list(range(1, invoice_count + 1))
    assert (
        np.isfinite(ranked.anomaly_score).all()
        and ranked.anomaly_score.is_monotonic_decreasing
    )
