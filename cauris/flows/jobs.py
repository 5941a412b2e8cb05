"""Job entry points that build transfer reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cauris.flows import anomalies, benchmarks, corridors, ledger
from cauris.plans.staging import read_daily_rates, read_transfers
from cauris.sources.inputs import read_input_table
from cauris.sources.warehouse import Warehouse


def transfer_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish transfer_cube: totals for every combination of year, countries and channel."""
    cube = corridors.transfer_cube(read_transfers(spark, data_dir))
    return Warehouse(spark, warehouse_dir).publish_model(cube, "transfer_cube")


def corridor_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each corridor's monthly volume, rank, share and growth."""
    return corridors.corridor_monthly_trend(read_transfers(spark, data_dir))


def cheapest_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment channels by effective cost, per corridor and size band."""
    channels = read_input_table(spark, data_dir, "ref_canaux")
    return corridors.cheapest_channel(read_transfers(spark, data_dir), channels)


def net_bilateral_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net flows between each pair of countries for settlement."""
    return corridors.net_bilateral_flows(read_transfers(spark, data_dir))


def top_transfers_per_corridor(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the largest successful transfers per corridor and year for review."""
    return corridors.top_transfers_per_corridor(read_transfers(spark, data_dir), count)


def running_destination_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a payout ledger with running and rolling 24-hour totals per destination."""
    return ledger.running_destination_payout(read_transfers(spark, data_dir))


def pending_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome and time to resolution of each pending transfer."""
    return ledger.pending_resolution(read_input_table(spark, data_dir, "transferts"))


def volume_concentration(
    spark: SparkSession, data_dir: str, bands: int = 100
) -> DataFrame:
    """Compute exact quantile bands of transfer amount and their cumulative share of volume."""
    return ledger.volume_concentration(read_transfers(spark, data_dir), bands)


def fee_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers with unusually high fees for their channel and destination."""
    return anomalies.fee_outliers(read_transfers(spark, data_dir))


def suspected_double_sends(
    spark: SparkSession, data_dir: str, within_seconds: int = 120
) -> DataFrame:
    """Find likely duplicate transfers with different IDs, which uniqueness checks miss."""
    return anomalies.suspected_double_sends(
        read_transfers(spark, data_dir), within_seconds
    )


def channel_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a channel's failure rate spiked above its trailing four-week baseline."""
    return anomalies.channel_failure_spikes(read_transfers(spark, data_dir))


def fees_vs_published_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fees charged with each destination's published sending cost."""
    indicators = read_input_table(spark, data_dir, "wb_remittances")
    return benchmarks.fees_vs_published_cost(
        read_transfers(spark, data_dir), indicators
    )


def remittance_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-border USD volume as a share of each country's recorded remittances."""
    transfers = read_transfers(spark, data_dir)
    rates = read_daily_rates(spark, data_dir)
    indicators = read_input_table(spark, data_dir, "wb_remittances")
    return benchmarks.remittance_market_share(transfers, rates, indicators)
