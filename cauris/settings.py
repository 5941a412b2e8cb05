"""Business constants and session config for tuning the library to a cluster."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import SparkSession

# The official CFA franc peg. Rate providers round it, so their value is never loaded.
BASE_CURRENCY = "EUR"
PEGGED_CURRENCY = "XOF"
XOF_PER_EUR = Decimal("655.957")

# Currencies loaded from the rate provider, the subset used for transfer payouts, and the
# currencies tracked by the rate index.
FLOATING_CURRENCIES = ("NGN", "GHS", "USD")
FLOATING_PAYOUT_CURRENCIES = ("NGN", "GHS")
INDEXED_CURRENCIES = ("NGN", "GHS", "XOF")

# Transfer cost as a fraction of the amount, and the net amount used for comparisons in reports.
COST_RATE = Decimal("0.02")
COMPARISON_AMOUNT_XOF = 100_000

# Accepted values for status, monetary zone and corridor type.
SUCCESS, FAILED, PENDING = STATUSES = ("SUCCESS", "FAILED", "PENDING")
ZONES = ("UEMOA", "ZMAO")
NO_FX_RISK, FX_RISK = CORRIDOR_TYPES = (
    "Sans risque de change",
    "Avec risque de change",
)

# Date range of the calendar dimension, and default ranges for jobs called from Python without
# dates, which keep such calls reproducible. CLI runs end at the current time instead.
CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2027, 12, 31)
HISTORY_START = date(2024, 1, 1)
HISTORY_END = date(2026, 12, 31)
HISTORY_CUTOFF = datetime(2027, 1, 1, tzinfo=timezone.utc)
FIRST_INDICATOR_YEAR = 2010

# Warning and error thresholds for the freshness of the rate feed.
FRESHNESS_WARN = timedelta(hours=26)
FRESHNESS_ERROR = timedelta(hours=48)

# Maps the statistics provider's series codes to column names.
INDICATOR_COLUMNS = {
    "BX.TRF.PWKR.CD.DT": "remises_recues_usd",
    "BM.TRF.PWKR.CD.DT": "remises_envoyees_usd",
    "SI.RMT.COST.IB.ZS": "cout_envoi_vers_pct",
    "SI.RMT.COST.OB.ZS": "cout_envoi_depuis_pct",
}

SEED = 42

BROADCAST_BYTES_KEY = "spark.cauris.broadcastBytes"
HOT_KEY_ROWS_KEY = "spark.cauris.hotKeyRows"
DATABASE_KEY = "spark.cauris.database"


def get_auto_broadcast_threshold(spark: SparkSession) -> int:
    """Return Spark's automatic broadcast join threshold in bytes; negative means disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 2**20)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count below which a key is not worth splitting across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_KEY, "50000"))


def database(spark: SparkSession) -> str | None:
    """Return the catalog database that exposes published tables to other tools, if configured."""
    return spark.conf.get(DATABASE_KEY, None)


def get_table_codec(spark: SparkSession) -> str:
    """Return the compression codec for stored tables: Zstandard, unless set on the session."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces them."""
    initial_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_count or spark.conf.get("spark.sql.shuffle.partitions"))
