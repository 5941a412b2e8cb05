"""DuckDB expressions for the reference queries that the tests use to validate the jobs.

DuckDB divides decimals as doubles, so exact arithmetic uses integers scaled by 10^9.
"""


def _to_billionths(value: str) -> str:
    return f"replace(({value})::DECIMAL(38, 9)::VARCHAR, '.', '')::HUGEINT"


def _divide_billionths(numerator: str, divisor: str) -> str:
    doubled = f"(2 * {numerator} // nullif({divisor}, 0))"
    rounded = f"({doubled} - {doubled} // 2)"
    return f"({rounded}::DECIMAL(38, 0) * 0.000000001)"


def divide(numerator: str, divisor: str) -> str:
    """Return SQL for a quotient (nine decimals, half away from zero), null on a zero divisor."""
    return _divide_billionths(
        f"{_to_billionths(numerator)} * 1000000000", _to_billionths(divisor)
    )


def multiply(left: str, right: str) -> str:
    """Return SQL for a product rounded to nine decimals, half away from zero."""
    return _divide_billionths(
        f"{_to_billionths(left)} * {_to_billionths(right)}", "1000000000"
    )


def mean(value: str) -> str:
    """Return SQL for an aggregate mean rounded to nine decimals."""
    return divide(f"sum({value})", f"count({value})")


def round_to(value: str, scale: int) -> str:
    """Return SQL that rounds a decimal to `scale` places for presentation."""
    return f"round({value}, {scale})::DECIMAL(38, {scale})"


def received(net_xof: str, rate: str) -> str:
    """Return SQL that converts a net XOF amount to the target currency at a per-euro rate."""
    return multiply(divide(net_xof, "655.957"), rate)


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def micros_between(start: str, end: str) -> str:
    """Return SQL for the exact time from `start` to `end`, in microseconds."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def parse_iso_date(text: str) -> str:
    """Return SQL that parses a strict YYYY-MM-DD string as a date, or null if invalid."""
    return rf"if(regexp_full_match({text}, '\d{{4}}-\d\d-\d\d'), try_cast({text} AS DATE), NULL)"


def parse_json_number(text: str) -> str:
    """Return SQL that parses a JSON number string as a decimal, or null if invalid."""
    is_number = rf"regexp_full_match({text}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')"
    return f"if({is_number}, try_cast({text} AS DECIMAL(38, 9)), NULL)"


HAS_TIME = r"regexp_full_match(heure_transfert, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')"
SENT_AT = f"""
    timezone('UTC', date_transfert + if({HAS_TIME}, heure_transfert, '00:00:00')::TIME)
"""
NET_AMOUNT = "(montant_source_xof - frais_transaction_xof)"
FEE_PCT = f"({divide('frais_transaction_xof', 'montant_source_xof')} * 100)"
MONTH_START = "date_trunc('month', date_transfert)::DATE"
