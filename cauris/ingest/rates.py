"""Parse and validate the rate provider's responses into rows for the raw rate table."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.functions import strict_json
from cauris.functions.clock import parse_iso_date
from cauris.functions.columns import any_of, with_pushdown_barrier
from cauris.ingest.responses import (
    is_successful_response,
    rejection_reason,
    filter_valid_responses,
)
from cauris.operators.latest import keep_latest
from cauris.schemas import MONEY, RATE_COLUMNS
from cauris.settings import (
    BASE_CURRENCY,
    FLOATING_CURRENCIES,
    PEGGED_CURRENCY,
    XOF_PER_EUR,
)

LATEST, RANGE = "latest", "range"

_QUOTE_SCHEMA = "date: string, base: variant, quote: variant, rate: variant"


def _parse_quote(element: Column) -> Column:
    return F.struct(
        parse_iso_date(element["date"]).alias("date_taux"),
        strict_json.as_text(element["base"]).alias("devise_base"),
        strict_json.as_text(element["quote"]).alias("devise_cible"),
        strict_json.as_number(element["rate"]).alias("taux"),
    )


def _is_incomplete(quote: Column) -> Column:
    return any_of(
        quote[name].isNull() for name in RATE_COLUMNS if name != "recupere_le"
    )


def validate_rate_responses(responses: DataFrame, kind: str | None = None) -> DataFrame:
    """Replace `body` with typed `quotes`, and add a rejection `reason` (null if valid)."""
    if kind:
        responses = responses.filter(F.col("kind") == kind)
    elements = strict_json.parse_objects("body", _QUOTE_SCHEMA)
    quotes = F.when(is_successful_response(), F.transform(elements, _parse_quote))
    reason = rejection_reason(
        usable=(F.size("quotes") > 0) & ~F.exists("quotes", _is_incomplete),
        fault_in_array=F.when(F.size("quotes") == 0, "empty").otherwise("bad_quote"),
    )
    decoded = responses.withColumn("quotes", with_pushdown_barrier(quotes))
    return decoded.withColumn("reason", with_pushdown_barrier(reason)).drop("body")


def decode_rate_payloads(validated: DataFrame) -> DataFrame:
    """Explode the valid responses into one row per quote, with the fetch timestamp."""
    return filter_valid_responses(validated).select(
        "response_id", F.inline("quotes"), F.col("fetched_at").alias("recupere_le")
    )


def select_quotes(
    quotes: DataFrame,
    base: str = BASE_CURRENCY,
    currencies: Sequence[str] = FLOATING_CURRENCIES,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter quotes by base currency, target currencies and an inclusive date range."""
    if start and end and start > end:
        raise ValueError(f"the range cannot start on {start}, after its end on {end}")
    filtered = quotes.filter(
        (F.col("devise_base") == base) & F.col("devise_cible").isin(*currencies)
    )
    if start:
        filtered = filtered.filter(F.col("date_taux") >= start)
    if end:
        filtered = filtered.filter(F.col("date_taux") <= end)
    return filtered


def get_observed_dates(quotes: DataFrame, *group_columns: str) -> DataFrame:
    """Return the distinct quote dates, overall or for each combination of `group_columns`."""
    return quotes.select(*group_columns, "date_taux").distinct()


def add_pegged_quotes(
    quotes: DataFrame, currency: str = PEGGED_CURRENCY, rate: Decimal = XOF_PER_EUR
) -> DataFrame:
    """Add one quote at the pegged rate for each response and quote date."""
    pegged = get_observed_dates(quotes, "response_id", "recupere_le").withColumns(
        {
            "devise_base": F.lit(BASE_CURRENCY),
            "devise_cible": F.lit(currency),
            "taux": F.lit(rate).cast(MONEY),
        }
    )
    return quotes.unionByName(pegged)


def build_raw_rates(
    validated: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Build rows for the raw rate table from validated responses, without deduplicating."""
    quotes = select_quotes(decode_rate_payloads(validated), start=start, end=end)
    return add_pegged_quotes(quotes).select(*RATE_COLUMNS, "response_id")


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per currency pair. Quote date takes precedence over fetch time."""
    pair_columns = ["devise_base", "devise_cible"]
    order_by = ["date_taux", "recupere_le", "taux"]
    return keep_latest(
        quotes.select(*pair_columns, "date_taux", "taux", "recupere_le"),
        pair_columns,
        order_by,
    )
