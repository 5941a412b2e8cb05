"""Audits for diagnosing failed checks: the invalid rows and the data they exclude from reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauris.errors import DataError
from cauris.functions import clock, money
from cauris.functions.columns import any_of, collect_matching
from cauris.functions.transfers import AMOUNT, FEE, count_and_volume, is_successful
from cauris.operators.joins import lookup, lookup_dimension
from cauris.plans import staging
from cauris.plans.dimensions import build_calendar_dimension
from cauris.plans.star import RATE_JOIN_KEYS
from cauris.quality.checks import check_unique
from cauris.schemas import TRANSFER_COLUMNS
from cauris.settings import CALENDAR_END, CALENDAR_START, STATUSES
from cauris.sources.scratch import materialize


def find_duplicate_transfer_ids(raw_df: DataFrame) -> DataFrame:
    """Return duplicate transfer IDs. One version means a harmless reload; more mean a conflict.

    IDs are counted first so that full rows are shuffled only for the duplicates.
    """
    transfers_df = staging.identified_transfers(raw_df)
    duplicate_ids_df = materialize(
        check_unique(transfers_df, "transfert_id").select("transfert_id")
    )
    versions_df = (
        lookup(transfers_df, duplicate_ids_df, ["transfert_id"], "left_semi")
        .groupBy(*TRANSFER_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("charge_le").alias("first_loaded"),
            F.max("charge_le").alias("last_loaded"),
        )
    )
    return versions_df.groupBy("transfert_id").agg(
        F.sum("copies").alias("occurrences"),
        F.count("*").alias("versions"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )


def find_stale_facts(published_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return dates and currencies where published facts and live data differ in count or rate."""
    join_keys = ["date_id", "devise_cible"]

    def aggregate_totals(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(*join_keys).agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.sum(AMOUNT).alias(f"{prefix}_volume_xof"),
            F.max("taux_marche_eur").alias(f"{prefix}_rate"),
        )

    prefixes = ("published", "live")
    live_totals_df = aggregate_totals(
        live_df.withColumnRenamed("date_transfert", "date_id"), "live"
    )
    joined_df = aggregate_totals(published_df, "published").join(
        live_totals_df, join_keys, "full"
    )
    same_count = F.col("published_rows").eqNullSafe(F.col("live_rows"))
    same_rate = F.col("published_rate").eqNullSafe(F.col("live_rate"))
    return joined_df.filter(~(same_count & same_rate)).select(
        *join_keys,
        *(
            F.zeroifnull(f"{prefix}_rows").alias(f"{prefix}_rows")
            for prefix in prefixes
        ),
        *(
            money.zero_if_null(f"{prefix}_volume_xof").alias(f"{prefix}_volume_xof")
            for prefix in prefixes
        ),
        *(f"{prefix}_rate" for prefix in prefixes),
    )


def find_invalid_statuses(transfers_df: DataFrame) -> DataFrame:
    """Return each invalid status with its transfer count, volume and date range."""
    return (
        transfers_df.filter(~F.col("statut").isin(*STATUSES))
        .groupBy("statut")
        .agg(
            *count_and_volume(),
            F.min("date_transfert").alias("first_date"),
            F.max("date_transfert").alias("last_date"),
        )
    )


def find_orphan_facts(
    facts_df: DataFrame, dimension_keys: dict[str, DataFrame]
) -> DataFrame:
    """Return one row per fact and foreign key missing from its dimension, in a single pass.

    `dimension_keys` maps each foreign key column to a single-column DataFrame of valid keys.
    """
    cases = []
    for column, keys_df in dimension_keys.items():
        match_flag = f"_known_{column}"
        facts_df = lookup(
            facts_df, keys_df.toDF(column).withColumn(match_flag, F.lit(True)), [column]
        )
        violation = F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("bad_value"),
        )
        cases.append(
            (F.col(column).isNotNull() & F.col(match_flag).isNull(), violation)
        )
    orphans_df = facts_df.filter(any_of(is_orphan for is_orphan, _ in cases))
    return orphans_df.select("transfert_id", F.inline(collect_matching(cases)))


def currency_for_country(
    df: DataFrame, countries_df: DataFrame, report_only: bool = False
) -> DataFrame:
    """Add the destination country's payout currency as `expected_currency`.

    An unknown destination raises `DataError`, or yields null if `report_only` is set.
    """
    join_keys = {"pays_cible": "pays"}
    lookup_columns = {"expected_currency": "devise"}
    enriched_df = lookup_dimension(df, countries_df, join_keys, lookup_columns)
    if not report_only:
        unmatched_row = (
            enriched_df.filter(F.col("expected_currency").isNull())
            .select("pays_cible")
            .first()
        )
        if unmatched_row:
            raise DataError(
                f"no currency is known for the destination {unmatched_row.pays_cible!r}"
            )
    return enriched_df


def validate_payout_currencies(
    transfers_df: DataFrame, countries_df: DataFrame, report_only: bool = False
) -> DataFrame:
    """Validate each destination and payout currency pair against the country reference table."""
    pairs_df = transfers_df.groupBy("pays_cible", "devise_cible").agg(
        *count_and_volume()
    )
    match_status = (
        F.when(F.col("expected_currency").isNull(), "unknown_country")
        .when(F.col("expected_currency") == F.col("devise_cible"), "ok")
        .otherwise("mismatch")
    )
    return currency_for_country(pairs_df, countries_df, report_only).select(
        "pays_cible",
        "devise_cible",
        "expected_currency",
        match_status.alias("verdict"),
        "transferts",
        "volume_xof",
    )


def _with_has_rate_flag(transfers_df: DataFrame, rate_keys_df: DataFrame) -> DataFrame:
    flagged_df = rate_keys_df.withColumn("quoted", F.lit(True))
    return lookup_dimension(
        transfers_df, flagged_df, RATE_JOIN_KEYS, {"quoted": "quoted"}
    )


def reconcile_transfer_counts(raw_df: DataFrame, rate_keys_df: DataFrame) -> DataFrame:
    """Aggregate raw transfers by month and the first reason, if any, they were not converted."""
    outcome = (
        F.when(F.col("transfert_id").isNull(), "no_id")
        .when(~is_successful(), "not_success")
        .when(F.col("quoted").isNull(), "no_rate")
        .when(F.col(AMOUNT) <= F.col(FEE), "no_net_amount")
        .otherwise("converted")
    )
    return (
        _with_has_rate_flag(
            raw_df.withColumn("devise_cible", F.upper("devise_cible")), rate_keys_df
        )
        .groupBy(clock.month_start("date_transfert"), outcome.alias("outcome"))
        .agg(*count_and_volume())
    )


def compute_calendar_coverage(
    transfers_df: DataFrame,
    rate_keys_df: DataFrame,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Count quoted currencies, transfers and transfers without a rate for each calendar day."""
    calendar_df = build_calendar_dimension(transfers_df.sparkSession, start, end)
    daily_counts_df = (
        _aggregate_by_currency_day(transfers_df, rate_keys_df)
        .filter(F.col("day").between(start, end))
        .groupBy(F.col("day").alias("date_id"))
        .agg(
            F.count_if("quoted").alias("currencies_quoted"),
            F.sum("transferts").alias("transferts"),
            F.sum(F.when(~F.col("quoted"), F.col("transferts"))).alias("without_rate"),
        )
    )
    return calendar_df.join(daily_counts_df, "date_id", "left").fillna(
        0, daily_counts_df.columns[1:]
    )


def find_rate_gaps(transfers_df: DataFrame, rate_keys_df: DataFrame) -> DataFrame:
    """Return each date gap between consecutive quotes, with its successful transfer totals."""
    day_window = Window.partitionBy("devise_cible").orderBy("day")
    quote_window = Window.partitionBy("devise_cible").orderBy("last_quote")
    intervals_df = (
        _aggregate_by_currency_day(
            staging.filter_successful_transfers(transfers_df), rate_keys_df
        )
        .withColumn(
            "last_quote", F.max(F.when(F.col("quoted"), F.col("day"))).over(day_window)
        )
        .groupBy("devise_cible", "last_quote")
        .agg(
            F.zeroifnull(F.sum(F.when(~F.col("quoted"), F.col("transferts")))).alias(
                "transferts"
            ),
            money.zero_if_null(F.sum(F.when(~F.col("quoted"), F.col("volume")))).alias(
                "volume_xof"
            ),
        )
        .withColumn("next_quote", F.lead("last_quote").over(quote_window))
    )
    gaps_df = intervals_df.select(
        "devise_cible",
        F.date_add("last_quote", 1).alias("gap_start"),
        F.date_sub("next_quote", 1).alias("gap_end"),
        (F.datediff("next_quote", "last_quote") - 1).cast("long").alias("gap_days"),
        "transferts",
        "volume_xof",
    )
    return gaps_df.filter(F.col("gap_days") > 0)


def _aggregate_by_currency_day(
    transfers_df: DataFrame, rate_keys_df: DataFrame
) -> DataFrame:
    """Return one row per currency and day that has a quote, a transfer or both."""
    amounts_df = transfers_df.select(
        "devise_cible", F.col("date_transfert").alias("day"), AMOUNT
    )
    quotes_df = rate_keys_df.select("devise_cible", F.col("date_taux").alias("day"))
    return (
        amounts_df.unionByName(
            quotes_df.withColumn("is_quote", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("devise_cible", "day")
        .agg(
            (F.count("is_quote") > 0).alias("quoted"),
            F.count_if(F.col("is_quote").isNull()).alias("transferts"),
            F.sum(AMOUNT).alias("volume"),
        )
    )


def compute_load_lateness(raw_df: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Compute late-arrival metrics and the number of transfer dates affected per load date."""
    load_date = clock.utc_date("charge_le").alias("load_date")
    delays_df = (
        raw_df.groupBy(load_date, "date_transfert")
        .agg(F.count("*").alias("rows"))
        .withColumn("delay", F.datediff("load_date", "date_transfert").cast("long"))
    )
    # Each load date has only one row per transfer date here, so the window partitions are small.
    load_window = Window.partitionBy("load_date")
    running_total = F.sum("rows").over(load_window.orderBy("delay"))
    total = F.sum("rows").over(load_window)
    late_rows = F.when(F.col("delay") > on_time_days, F.col("rows")).otherwise(0)
    return (
        delays_df.withColumn("in_tail", running_total * 100 >= total * 99)
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("rows_loaded"),
            F.sum(late_rows).alias("late_rows"),
            F.count("*").alias("dates_touched"),
            F.min(F.when(F.col("in_tail"), F.col("delay"))).alias("p99_delay_days"),
            F.max("delay").alias("max_delay_days"),
        )
    )
