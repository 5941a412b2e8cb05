"""Incremental refresh of the published fact table.

The fact table stores a watermark for each raw table: the table version if it is in the warehouse,
otherwise its latest load timestamp. A refresh recomputes the days affected by rows past the
watermark and advances the watermark in the same write.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauris.functions.clock import timestamp_literal, epoch_micros, is_in_dates
from cauris.functions.transfers import AMOUNT
from cauris.plans import staging, star
from cauris.sources.inputs import read_input_table
from cauris.sources.tables import StoredTable
from cauris.sources.warehouse import Warehouse

FACT_TABLE = "marts.fct_transferts"


@dataclass(frozen=True)
class _RawTable:
    stored: StoredTable
    rows: Callable[[], DataFrame]
    day: str
    stamp: str
    staged: Callable[[DataFrame], DataFrame]

    def mark(self) -> dict:
        if self.stored.exists():
            return {"version": self.stored.version}
        return {"loaded": self.rows().agg(F.max(F.unix_micros(self.stamp))).first()[0]}

    def beyond(self, watermark: dict) -> DataFrame | None:
        """Return a superset of the rows past the watermark, or None if the watermark is unusable."""
        if self.stored.exists():
            return (
                self.stored.written_after(watermark["version"])
                if "version" in watermark
                else None
            )
        if watermark.get("loaded") is None:
            return None
        return self.rows().filter(
            F.col(self.stamp) >= F.timestamp_micros(F.lit(watermark["loaded"]))
        )

    def on_days(self, days: list[date]) -> DataFrame:
        df = self.stored.read(days) if self.stored.exists() else self.rows()
        return df.filter(is_in_dates(self.day, days))


class RawLayer:
    """Raw transfers and rates, read from the warehouse with the data directory as a fallback."""

    def __init__(self, warehouse: Warehouse, data_dir: str):
        def make_raw_table(name: str, *args) -> _RawTable:
            def read_rows() -> DataFrame:
                return read_input_table(
                    warehouse.spark, data_dir, name, warehouse.root.path
                )

            return _RawTable(warehouse.table(f"raw.{name}"), read_rows, *args)

        self._tables = (
            make_raw_table(
                "transferts",
                "date_transfert",
                "charge_le",
                staging.identified_transfers,
            ),
            make_raw_table(
                "taux_change", "date_taux", "recupere_le", staging.rate_fetches
            ),
        )

    def marks(self) -> dict:
        """Return the current watermarks of both raw tables. Call this before reading them."""
        return {table.stored.name: table.mark() for table in self._tables}

    def store_facts_as_of(
        self, fact_table: StoredTable, cutoff: datetime, grain: str
    ) -> None:
        """Overwrite the fact table with facts built from the rows loaded before `cutoff`."""
        pre_cutoff_dfs = (
            t.rows().filter(F.col(t.stamp) < timestamp_literal(cutoff))
            for t in self._tables
        )
        watermarks = {
            table.stored.name: {"loaded": epoch_micros(cutoff)}
            for table in self._tables
        }
        fact_table.replace(
            _build_facts(*pre_cutoff_dfs), by="date_id", grain=grain, notes=watermarks
        )

    def refresh_facts(self, fact_table: StoredTable) -> list[date]:
        """Recompute the days affected by rows past the stored watermarks and return those days.

        A fact depends only on the transfers and rates of its own day, so the result matches a full
        rebuild. Only the partitions containing those days are read and written.
        """
        watermarks = self.marks()
        days = self._changed_days(fact_table)
        unchanged_facts = fact_table.read(days).filter(~is_in_dates("date_id", days))
        fact_table.replace_periods(
            self.facts_on(days).unionByName(unchanged_facts), days, notes=watermarks
        )
        return days

    def facts_on(self, days: list[date]) -> DataFrame:
        """Build the facts for the given days from all raw rows for those days."""
        return _build_facts(*(table.on_days(days) for table in self._tables))

    def _changed_days(self, fact_table: StoredTable) -> list[date]:
        """Return the days to recompute, or all days if a watermark is unusable.

        The result has at most one row per calendar day, so it is safe to collect.
        """
        days_df = fact_table.read([]).select("date_id")
        for table in self._tables:
            new_rows = table.beyond(fact_table.notes.get(table.stored.name, {}))
            if new_rows is None:
                new_rows, days_df = table.rows(), days_df.union(
                    fact_table.read().select("date_id")
                )
            days_df = days_df.union(table.staged(new_rows).select(table.day))
        return sorted(row[0] for row in days_df.dropna().distinct().collect())


def _build_facts(raw_transfers: DataFrame, raw_rates: DataFrame) -> DataFrame:
    transfers = staging.clean_transfers(raw_transfers)
    rates = staging.daily_rates(raw_rates)
    return star.build_transfer_facts(star.attach_daily_rate(transfers, rates))


def daily_control_totals(facts: DataFrame, changed_days: list[date]) -> DataFrame:
    """Compute daily counts and exact sums for reconciling a refresh against a full rebuild."""
    return facts.groupBy("date_id").agg(
        F.count("*").alias("transferts"),
        F.count_if(F.col("taux_marche_eur").isNull()).alias("without_rate"),
        F.sum(AMOUNT).alias("volume_xof"),
        F.sum("marge_estimee_xof").alias("marge_xof"),
        F.sum("taux_marche_eur").alias("rate_total"),
        is_in_dates("date_id", changed_days).alias("changed"),
    )
