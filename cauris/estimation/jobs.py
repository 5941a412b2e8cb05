"""Estimation, sampling, model fitting and forecasting jobs for transfer data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cauris.estimation import (
    amounts,
    demand,
    failures,
    fees,
    raking,
    sampling,
    segments,
    sketches,
    unusual,
)
from cauris.ingest.indicators import get_latest_volumes
from cauris.operators.reports import select_report_columns
from cauris.plans.staging import read_transfers
from cauris.plans.star import with_currency
from cauris.settings import SEED
from cauris.sources.inputs import read_input_table
from cauris.sources.warehouse import Warehouse


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of transfer amounts per corridor."""
    return sketches.approx_amount_quantiles(read_transfers(spark, data_dir))


def approx_distinct_transfers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Monitor duplicates by comparing rows to estimated distinct ids by month, year and overall.

    Publishes monthly_id_sketches, from which any longer period can be estimated without a rescan.
    """
    monthly = sketches.monthly_id_sketches(
        read_input_table(spark, data_dir, "transferts")
    )
    published = Warehouse(spark, warehouse_dir).publish_model(
        monthly, "monthly_id_sketches"
    )
    return sketches.estimate_distinct_ids_by_period(published)


def frequent_amounts(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the most frequent transfer amounts per channel, to inform fee bands."""
    return sketches.frequent_amounts(read_transfers(spark, data_dir), share)


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible sample of ids for manual audit, stratified by destination and channel."""
    return sampling.audit_sample(read_transfers(spark, data_dir), size, seed)


def assign_by_weight(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each transfer id to a country, weighted by published remittance volumes."""
    ids = read_transfers(spark, data_dir).select("transfert_id").distinct()
    volumes = get_latest_volumes(read_input_table(spark, data_dir, "wb_remittances"))
    weights = select_report_columns(
        volumes, {"pays": "assigned_country", "volume": "weight"}
    )
    return sampling.assign_by_weight(ids, "transfert_id", weights, seed)


def rake_corridor_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate corridor volumes to published destination shares, preserving source totals."""
    countries = read_input_table(spark, data_dir, "ref_pays")
    volumes = get_latest_volumes(read_input_table(spark, data_dir, "wb_remittances"))
    return raking.rake_corridor_volumes(
        read_transfers(spark, data_dir), countries, volumes
    )


def fit_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-normal distribution to each channel's amounts and report the goodness of fit."""
    return amounts.fit_amount_distribution(read_transfers(spark, data_dir))


def fee_confidence_intervals(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute confidence intervals for the mean fee, to compare channels and corridor types."""
    return fees.fee_confidence_intervals(
        _read_classified_transfers(spark, data_dir), confidence
    )


def fit_fee_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's fixed fee and percentage, robust to waived or incorrect fees."""
    return fees.fit_fee_schedule(_read_classified_transfers(spark, data_dir))


def predict_transfer_failure(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 1, 1)
) -> DataFrame:
    """Train a failure model on settled transfers before `cutoff` and score the rest."""
    return failures.predict_transfer_failure(read_transfers(spark, data_dir), cutoff)


def forecast_destination_demand(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 11, 1),
    end: date = date(2026, 12, 31),
    one_off_multiple: float = 4,
    stray_share: float = 0.1,
) -> DataFrame:
    """Forecast the daily number of successful transfers per destination, for payout planning."""
    countries = read_input_table(spark, data_dir, "ref_pays")
    transfers = read_transfers(spark, data_dir)
    return demand.forecast_destination_demand(
        transfers, countries, start, end, one_off_multiple, stray_share
    )


def segment_transfers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster transfers by amount and fee percentage, to show which segments pay the most."""
    return segments.segment_transfers(read_transfers(spark, data_dir), count)


def score_unusual_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transfers by an anomaly score based on amount, fee, hour, corridor and channel."""
    return unusual.score_unusual_transfers(read_transfers(spark, data_dir))


def _read_classified_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    currencies = read_input_table(spark, data_dir, "ref_devises")
    return with_currency(read_transfers(spark, data_dir), currencies)
