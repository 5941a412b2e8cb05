"""A small edge-case dataset: ties, duplicates, boundary values, nulls and malformed JSON.

All data is synthetic, including the deliberately corrupted text.
"""

import json
import random
from datetime import timedelta

from tests.rows import (
    INBOUND_COST,
    RECEIVED,
    batch,
    day,
    make_rate_fetch,
    make_remittance,
    page,
    payload,
    quote,
    response,
    make_transfer,
)

_DAYS = [
    "2023-12-31",
    *(
        str(day("2024-01-01") + timedelta(days=n))
        for n in (0, 1, 1, 1, 2, 5, 8, 28, 29, 30, 31)
    ),
    "2024-04-07",
    "2025-01-02",
    "2026-06-30",
    "2026-07-01",
    "2026-11-02",
    "2029-02-14",
]
_TIMES = [
    "00:00:00",
    "00:01:00",
    "10:00:00",
    "10:02:00",
    "10:04:01",
    "10:59:30",
    "11:00:10",
]
_INVALID_TIMES = [None, "", "24:00:00", "7:05", "14h30", "10:00:00\n"]
_AMOUNTS = [10_000] * 6 + [0, -500, 3, 24_999, 25_000, 100_000]
_AMOUNTS += ["0.000000025", "987654321.123456789"]
_FEES = [200] * 6 + [0, -7, 1, 201, 10_000, "0.333333333"]
_STATUSES = ["SUCCESS"] * 8 + ["FAILED"] * 3 + ["PENDING"] * 2
_INVALID_STATUSES = ["success", "SUCCESS ", "", 'said "no",\r\nthen \\ left']


def _make_transfers(rng: random.Random) -> list[tuple]:
    def make_random_transfer() -> tuple:
        transfer_date = rng.choice(_DAYS)
        return make_transfer(
            rng.choice([None, "", "é", "\U0001d11e", *(f"t{n}" for n in range(150))]),
            transfer_date,
            rng.choice([*_TIMES, "23:59:30", rng.choice(_INVALID_TIMES)]),
            rng.choice(["Senegal"] * 5 + ["Mali", "Nigeria", "senegal"]),
            rng.choice(
                ["Nigeria"] * 5 + ["Ghana", "Senegal", "Mali", "Mali ", "Côte d'Ivoire"]
            ),
            rng.choice(["NGN", "NGN", "ngn", "GHS", "XOF", " NGN", "USD"]),
            rng.choice(["mobile_money"] * 4 + ["carte", 'agence "x", y']),
            rng.choice(_AMOUNTS),
            rng.choice(_FEES),
            rng.choice([*_STATUSES, rng.choice(_INVALID_STATUSES)]),
            rng.choice(
                [
                    None,
                    f"{transfer_date} 23:59:59.999999",
                    "2024-01-03 00:00",
                    "2026-07-01 00:00",
                ]
            ),
        )

    rows = [make_random_transfer() for _ in range(600)]
    unresolved_rows = [
        make_transfer("open", status="PENDING", fee=fee) for fee in (200, 200, 300)
    ]
    return rows + rows[:20] + [make_transfer("copied")] * 200 + unresolved_rows


def _make_rate_fetches(rng: random.Random) -> list[tuple]:
    def make_random_fetch() -> tuple:
        rate_date = rng.choice(_DAYS[:-2])
        return make_rate_fetch(
            rate_date,
            rng.choice(["NGN", "ngn", "GHS", "USD", "XOF", "XOF "]),
            rng.choice(
                [None, 0, -3, 1000, 1100, 1210, "1.1", "13.654321987", 1000, 1100]
            ),
            rng.choice(
                [
                    None,
                    f"{rate_date} 10:00",
                    f"{rate_date} 10:00:00.000001",
                    "2026-07-01 00:00",
                ]
            ),
            rng.choice(["EUR", "eur", "USD"]),
        )

    rows = [make_random_fetch() for _ in range(130)]
    at_threshold = ["2025-03-01 10:00", "2025-03-02 12:00", "2025-03-04 12:00"]
    past_threshold = ["2025-03-06 12:00:00.000001", "2025-03-07 14:00:00.000002"]
    rows += [
        make_rate_fetch("2025-03-01", "GHS", 9, fetched_at)
        for fetched_at in at_threshold + past_threshold
    ]
    return rows + rows[:5]


def _make_landing_lines() -> list[tuple]:
    valid_payloads = [
        payload("t1", statut='"FAILED"', date_transfert='"2024-04-07"'),
        payload("new", montant_source_xof='"12.50"', without="heure_transfert"),
        payload(
            "new", montant_source_xof="1e3", extra='{"statut": null, "deep": [1, {}]}'
        ),
        " " + payload("", canal='""', devise_cible='"ngn"') + "\t",
    ]
    invalid_payloads = [
        None,
        "",
        "null",
        payload()[:60],
        payload() + payload(),
        f"[{payload()}]",
        payload(without="canal", statut="null"),
        payload(date_transfert='"2025-02-30"', frais_transaction_xof='"87,5"'),
        payload(date_transfert="20250101", montant_source_xof='""'),
    ]
    return [
        *batch(1, *valid_payloads, landed="2027-01-01 00:00"),
        *batch(2, *reversed(valid_payloads), landed="2027-01-01 00:00"),
        *batch(
            3,
            payload("t2"),
            payload("copied", statut='"FAILED"'),
            landed="2024-01-02 20:00",
        ),
        *(
            row
            for i, text in enumerate(invalid_payloads)
            for row in batch(10 + i, payload("lost"), text)
        ),
    ]


def _make_rate_responses() -> list[tuple]:
    quotes = [
        quote(),
        quote(),
        quote("2024-04-07", rate=1200),
        quote("2023-12-29", "GHS", 13.5),
        quote("2024-01-05", "XOF", 655.96),
        quote("2024-01-08", base="USD") | {"note": "extra"},
    ]
    bodies = [
        quotes,
        [],
        None,
        "<html>",
        json.dumps(quote()),
        json.dumps(quotes)[:-9],
        "null",
    ]
    bodies += [
        [quote(), invalid_quote]
        for invalid_quote in (7, None, quote(rate="1"), quote("2024-13-01"), {})
    ]
    rows = [(body, kind, 200) for body in bodies for kind in ("latest", "range")]
    rows += [(quotes, "latest", status) for status in (None, 399, 400)] + [
        (quotes, "Range", 200)
    ]
    late_quotes = [quote(rate=1400), quote("2026-06-30", "GHS", 14)]
    return [
        *(response(i, *row) for i, row in enumerate(rows)),
        response(99, late_quotes, at="2026-08-01 00:00"),
    ]


def _make_indicator_responses() -> list[tuple]:
    first_page = page(
        ("SEN", "2023", 300),
        ("SEN", "2023", 310.5),
        ("GHA", "2009", 1),
        ("", "2020", 2),
    )
    edge_case_page = page(
        ("MLI", "23", 1),
        ("MLI", "2021", "4"),
        ("SEN", "2023", None),
        ("NGA", "2022", 0),
    )
    invalid_bodies = [
        None,
        "[{}]",
        "[{}, null]",
        '[{}, "[]"]',
        '{"a": 1}',
        json.dumps(first_page)[:-3],
    ]
    return [
        response(1, first_page, RECEIVED),
        response(
            2,
            [edge_case_page[0], [5, None, *edge_case_page[1]]],
            RECEIVED,
            at="2025-01-01 00:00",
        ),
        response(3, page(("SEN", "2022", 5.0)), INBOUND_COST),
        response(4, page(("SEN", "2022", 6.0)), INBOUND_COST),
        response(5, page(("TGO", "2022", 1.0)), "OTHER.SERIES"),
        response(6, page(("TGO", "2022", 1.0)), RECEIVED, status=500),
        response(7, page(), RECEIVED),
        *(response(10 + i, body, RECEIVED) for i, body in enumerate(invalid_bodies)),
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Build edge-case rows for every input table except the reference tables."""
    rng = random.Random(seed)
    return {
        "transferts": _make_transfers(rng),
        "taux_change": _make_rate_fetches(rng),
        "transfer_batches": _make_landing_lines(),
        "rate_responses": _make_rate_responses(),
        "indicator_responses": _make_indicator_responses(),
        "wb_remittances": [
            make_remittance("Senegal", 2022, 200.0, 6.0),
            make_remittance("Senegal", 2023, 300.0),
            make_remittance("Nigeria", 2024, 900.0, 4.5),
            make_remittance("Nigeria", 2025),
            make_remittance("Nigeria", 2026, 950.0, 4.0),
            make_remittance("Mali", 2020, 0.0),
            make_remittance("Ghana", 2025, cost=8.0),
        ],
    }
