"""Job entry points that analyse a data directory's exchange rates and their impact on transfers."""

from pyspark.sql import DataFrame, SparkSession

from cauris.fx import conversion, history, regimes, risk, series
from cauris.plans.staging import rate_fetches, read_daily_rates, read_transfers
from cauris.sources.inputs import read_input_table
from cauris.sources.warehouse import Warehouse


def downsample_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample daily rates to weekly and monthly series."""
    return series.downsample_quotes(read_daily_rates(spark, data_dir))


def rolling_rate_volatility(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compute each currency's daily returns, with moving average and volatility over `days` days."""
    return series.rolling_rate_volatility(read_daily_rates(spark, data_dir), days)


def smoothed_rate_volatility(
    spark: SparkSession, data_dir: str, decay: float = 0.94
) -> DataFrame:
    """Compute exponentially weighted volatility per floating currency and flag shocks."""
    return series.smoothed_rate_volatility(read_daily_rates(spark, data_dir), decay)


def rate_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown and run-up per floating currency and year."""
    return series.rate_drawdowns(read_daily_rates(spark, data_dir))


def currency_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly correlation of returns for each pair of floating currencies."""
    return series.currency_correlation(read_daily_rates(spark, data_dir))


def rate_regimes(spark: SparkSession, data_dir: str, num_regimes: int = 5) -> DataFrame:
    """Segment the naira and cedi rates into regimes, each with its date range and mean rate."""
    return regimes.rate_regimes(read_daily_rates(spark, data_dir), num_regimes)


def rate_revision_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish rate_revision_history: each quote's versions and their validity intervals."""
    versions = history.rate_revision_history(_read_rate_fetches(spark, data_dir))
    return Warehouse(spark, warehouse_dir).publish_model(
        versions, "rate_revision_history"
    )


def restate_received_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the received amounts of transfers whose daily rate was corrected."""
    transfers = read_transfers(spark, data_dir)
    return conversion.restate_received_amounts(
        transfers, _read_rate_fetches(spark, data_dir)
    )


def transfers_asof_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert transfers at the latest rate as of their date, including dates with no quote."""
    return conversion.transfers_asof_rate(*_read_transfers_and_rates(spark, data_dir))


def transfers_rate_known_at_send(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate known at each transfer's send time, with no look-ahead to later fetches."""
    transfers = read_transfers(spark, data_dir)
    return conversion.transfers_rate_known_at_send(
        transfers, _read_rate_fetches(spark, data_dir)
    )


def constant_currency_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the part of monthly received amounts due to rate changes rather than volume."""
    return conversion.constant_currency_effect(
        *_read_transfers_and_rates(spark, data_dir)
    )


def fx_timing_regret(
    spark: SparkSession, data_dir: str, wait_days: int = 7
) -> DataFrame:
    """Compute how much more recipients would have received at the best rate within `wait_days`."""
    return conversion.fx_timing_regret(
        *_read_transfers_and_rates(spark, data_dir), wait_days
    )


def pending_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical 95% value at risk of pending transfers in floating currencies."""
    return risk.pending_value_at_risk(*_read_transfers_and_rates(spark, data_dir))


def forecast_received_range(
    spark: SparkSession,
    data_dir: str,
    days: int = 30,
    coverage: float = 0.9,
    method: str = "normal",
) -> DataFrame:
    """Forecast daily prediction intervals for 100,000 XOF converted to each floating currency."""
    rates = read_daily_rates(spark, data_dir)
    return risk.forecast_received_range(rates, days, coverage, method=method)


def _read_rate_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_fetches(read_input_table(spark, data_dir, "taux_change"))


def _read_transfers_and_rates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_transfers(spark, data_dir), read_daily_rates(spark, data_dir)
