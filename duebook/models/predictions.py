"""Predict outcomes for individual invoices and approvals from features known at entry time.

Each job trains on rows dated before ``scoring_start``, saves its model under the output directory,
and scores rows from that date onward with the saved model. The output includes the actual outcome
where it is known. To score later rows, call the predictor's ``score``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    dayofweek,
    floor,
    last_day,
    least,
    lit,
    log,
    log1p,
    when,
)

from duebook.functions.approvals import APPROVAL_SEGMENT
from duebook.functions.dates import date_literal
from duebook.functions.invoices import (
    days_granted,
    days_paid_late,
    days_to_pay,
    is_exception,
    is_paid,
)
from duebook.functions.numbers import clamp
from duebook.models.predictor import Predictor
from duebook.policy import APPROVAL_TARGET_DAYS, SCORING_START
from duebook.schema import DIM_VENDOR, FACT_INVOICE, FACT_SLO_LOG
from duebook.sources.tables import read_table, read_tables
from duebook.sources.workspace import resolve_output_dir

DEFAULT_TERMS_DAYS = 30

# Features are clamped to this range to limit a mistyped year's leverage. Labels are not clamped.
_MAX_ABS_DAYS = 180


def _clamp_days(days: Column) -> Column:
    return clamp(days, -_MAX_ABS_DAYS, _MAX_ABS_DAYS)


def _credit_days() -> Column:
    return coalesce(days_granted(), lit(DEFAULT_TERMS_DAYS))


def _build_invoice_predictor(
    vendors: DataFrame, label: Column, is_binary: bool, prior_weight: float
) -> Predictor:
    terms = col("payment_terms_days")
    discount_eligible = col("is_discounting_eligible")
    credit_days = _clamp_days(_credit_days())
    days_beyond_terms = credit_days - _clamp_days(terms)
    amount_bin = floor(log1p(F.abs("amount_usd")))
    return Predictor(
        label,
        is_binary,
        peers=["vendor_id"],
        prior_weight=prior_weight,
        numbers={
            "credit_days": credit_days,
            "discounted_credit_days": when(discount_eligible, credit_days),
            "days_beyond_terms": days_beyond_terms,
            "assumed_days_beyond_terms": when(
                col("due_date").isNull(), days_beyond_terms
            ),
        },
        categories=[
            "platform",
            "region",
            "invoice_type",
            "category",
            discount_eligible,
            amount_bin,
        ],
        peer_attributes=vendors.select(
            "vendor_id", "category", terms, discount_eligible
        ),
    )


def build_late_payment_predictor(vendors: DataFrame) -> Predictor:
    """Build a predictor for the probability of late payment, given that the invoice is paid."""
    paid_late = when(is_paid(), days_paid_late() > 0)
    return _build_invoice_predictor(vendors, paid_late, is_binary=True, prior_weight=2)


def build_payment_delay_predictor(vendors: DataFrame) -> Predictor:
    """Build a predictor for days from the credit period's end to payment (negative if early)."""
    delay = when(is_paid(), days_to_pay() - _credit_days())
    return _build_invoice_predictor(vendors, delay, is_binary=False, prior_weight=1)


def build_exception_predictor(vendors: DataFrame) -> Predictor:
    """Build a predictor for the probability that an invoice is disputed or rejected."""
    return _build_invoice_predictor(
        vendors, is_exception(), is_binary=True, prior_weight=40
    )


def build_breach_predictor() -> Predictor:
    """Build a predictor for the probability that an approval breaches its SLO."""
    submitted = col("submitted_date")
    target = col("slo_target_days")
    days_to_month_end = least(datediff(last_day(submitted), submitted), lit(4))
    return Predictor(
        ~col("slo_met"),
        is_binary=True,
        peers=APPROVAL_SEGMENT,
        prior_weight=200,
        numbers={
            "allowance": log(clamp(target, 1, _MAX_ABS_DAYS) / APPROVAL_TARGET_DAYS)
        },
        categories=[
            *APPROVAL_SEGMENT,
            target.isNull(),
            dayofweek(submitted),
            days_to_month_end,
        ],
    )


def train_and_score(
    predictor: Predictor,
    df: DataFrame,
    date_col: str,
    scoring_start: date,
    model_dir: str,
) -> DataFrame:
    is_training = col(date_col) < date_literal(scoring_start)
    predictor.train(df.filter(is_training), model_dir)
    return predictor.score(df.filter(~is_training), model_dir).withColumn(
        "outcome", predictor.label
    )


def run_late_payment_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_start: date = SCORING_START,
) -> DataFrame:
    """Train a late payment classifier and score recent invoices."""
    model_dir = f"{resolve_output_dir(spark, output_dir)}/late_payment_model"
    invoices, vendors = read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR)
    predictor = build_late_payment_predictor(vendors)
    scored = train_and_score(
        predictor, invoices, "invoice_date", scoring_start, model_dir
    )
    return scored.select(
        "invoice_id",
        col("outcome").alias("paid_late"),
        col("estimate").alias("late_probability"),
    )


def run_days_to_pay_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_start: date = SCORING_START,
) -> DataFrame:
    """Train a days-to-pay regression model and score recent invoices."""
    model_dir = f"{resolve_output_dir(spark, output_dir)}/days_to_pay_model"
    invoices, vendors = read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR)
    predictor = build_payment_delay_predictor(vendors)
    scored = train_and_score(
        predictor, invoices, "invoice_date", scoring_start, model_dir
    )
    return scored.select(
        "invoice_id",
        when(is_paid(), days_to_pay()).alias("actual_days"),
        (_credit_days() + col("estimate")).alias("predicted_days"),
    )


def run_invoice_exception_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_start: date = SCORING_START,
) -> DataFrame:
    """Train a classifier for disputes and rejections, and score recent invoices."""
    model_dir = f"{resolve_output_dir(spark, output_dir)}/invoice_exception_model"
    invoices, vendors = read_tables(spark, data_dir, FACT_INVOICE, DIM_VENDOR)
    predictor = build_exception_predictor(vendors)
    scored = train_and_score(
        predictor, invoices, "invoice_date", scoring_start, model_dir
    )
    return scored.select(
        "invoice_id",
        col("outcome").alias("is_exception"),
        col("estimate").alias("exception_probability"),
    )


def run_slo_breach_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_start: date = SCORING_START,
) -> DataFrame:
    """Train a classifier for approval SLO breaches and score recent submissions."""
    model_dir = f"{resolve_output_dir(spark, output_dir)}/slo_breach_model"
    slo_log = read_table(spark, data_dir, FACT_SLO_LOG)
    scored = train_and_score(
        build_breach_predictor(), slo_log, "submitted_date", scoring_start, model_dir
    )
    return scored.select(
        "process_id",
        col("outcome").alias("is_breach"),
        col("estimate").alias("breach_probability"),
    )
