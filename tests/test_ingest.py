"""Test ingestion jobs: input validation, load reports and table state after a failure."""

from decimal import Decimal

import pytest

from cauris.errors import DataError, EmptyLoadError
from cauris.ingest import jobs, loads, merges
from cauris.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, collect_tuples
from tests.odd_tables import make_edge_case_tables
from tests.rows import (
    RECEIVED,
    batch,
    day,
    make_rate_fetch,
    make_remittance,
    write_input_file,
    page,
    payload,
    quote,
    response,
    make_transfer,
    write_tables,
)


def test_each_response_adds_fixed_xof_rate_once_per_date(
    spark, make_data, warehouse_dir
):
    quotes = [
        quote(),
        quote(currency="GHS", rate=13),
        quote("2024-01-01", "XOF", 655.96),
    ]
    responses = [
        response(1, quotes),
        response(2, [quote()]),
        response(3, [quote(), quote(rate=None)]),
    ]
    data = make_data(
        rate_responses=responses,
        taux_change=[make_rate_fetch("2020-01-01", "ngn", None)],
    )
    assert collect_tuples(
        jobs.ingest_daily_rates(spark, data, warehouse_dir), "devise_cible", "taux"
    ) == [
        ("GHS", 13),
        *[("NGN", Decimal("1500.5"))] * 2,
        *[("XOF", Decimal("655.957"))] * 2,
        ("ngn", None),
    ]
    rejected_df = Warehouse(spark, warehouse_dir).table(loads.REJECTED_RESPONSES).read()
    assert collect_tuples(rejected_df, "response_id", "reason") == [(3, "bad_quote")]


def test_backfill_keeps_only_requested_date_range(spark, make_data, warehouse_dir):
    quotes = [quote(f"2024-01-0{n}") for n in range(1, 5)]
    data = make_data(
        rate_responses=[response(1, quotes, "range")],
        taux_change=[make_rate_fetch("2020-01-01", "NGN", 1)],
    )
    date_range = day("2024-01-02"), day("2024-01-03")
    for _ in range(2):
        rates_df = jobs.backfill_rates(spark, data, warehouse_dir, *date_range)
        expected = [
            (date, currency) for date in date_range for currency in ("NGN", "XOF")
        ]
        assert collect_tuples(rates_df, "date_taux", "devise_cible") == expected
    with pytest.raises(ValueError, match="after its end"):
        jobs.backfill_rates(spark, data, warehouse_dir, *reversed(date_range))


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.ingest_daily_rates, loads.RAW_RATES),
        (jobs.backfill_rates, loads.RAW_RATES),
        (jobs.load_raw_tables, loads.RAW_TRANSFERS),
        (jobs.ingest_country_indicators, loads.RAW_INDICATORS),
    ],
)
def test_empty_load_raises_and_leaves_table_unchanged(
    spark, tmp_path, warehouse_dir, job, table
):
    job(
        spark, write_tables(tmp_path / "full", **make_edge_case_tables()), warehouse_dir
    )
    target_table = Warehouse(spark, warehouse_dir).table(table)
    rows_before = collect_tuples(target_table.read())
    invalid_dir = write_tables(
        tmp_path / "unusable",
        rate_responses=[response(1, [quote(base="USD")]), response(2, [], "range")],
        transfer_batches=batch(1, payload(), None),
        indicator_responses=[response(1, page(("SEN", "2020", None)), RECEIVED)],
    )
    with pytest.raises(EmptyLoadError):
        job(spark, invalid_dir, warehouse_dir)
    assert rows_before and collect_tuples(target_table.read()) == rows_before


@pytest.mark.parametrize(
    "stop", [(nth, after) for nth in (1, 2, 3) for after in (False, True)]
)
def test_retry_with_default_options_loads_each_row_exactly_once(
    spark, make_data, warehouse_dir, stopping_at, stop
):
    data = make_data(
        transferts=[make_transfer("history")],
        transfer_batches=batch(1, payload("a"), payload("a")),
        taux_change=[make_rate_fetch("2024-01-02", "NGN", "1500.5")],
        rate_responses=[response(1, [quote()])],
    )
    for job in (jobs.ingest_transfer_batches, jobs.ingest_daily_rates):
        with stopping_at(*stop):
            job(spark, data, warehouse_dir)
    write_input_file(data, "transfer_batches", batch(2, payload("b")))
    report_df = jobs.ingest_transfer_batches(spark, data, warehouse_dir)
    assert collect_tuples(report_df, "batch_id", "rows_loaded") == [(1, 2), (2, 1)]
    stored_df = Warehouse(spark, warehouse_dir).table(loads.RAW_TRANSFERS).read()
    assert collect_tuples(stored_df, "transfert_id") == [
        ("a",),
        ("a",),
        ("b",),
        ("history",),
    ]
    rates_df = jobs.ingest_daily_rates(spark, data, warehouse_dir)
    assert collect_tuples(rates_df, "devise_cible") == [("NGN",), ("NGN",), ("XOF",)]


@pytest.mark.parametrize(
    "stop, rows_held",
    [((1, False), 2), ((1, True), 2), ((2, False), 2), ((2, True), 4)],
)
def test_interrupted_append_is_retried_without_duplicates(
    spark, make_data, warehouse_dir, stopping_at, stop, rows_held
):
    data = make_data(transfer_batches=batch(1, payload("a"), payload("b")))
    jobs.ingest_transfer_batches(spark, data, warehouse_dir, load_id="monday")
    with stopping_at(*stop):
        jobs.ingest_transfer_batches(spark, data, warehouse_dir, load_id="tuesday")
    target_table = Warehouse(spark, warehouse_dir).table(loads.RAW_TRANSFERS)
    assert target_table.read().count() == rows_held
    report_df = jobs.ingest_transfer_batches(
        spark, data, warehouse_dir, load_id="tuesday"
    )
    assert collect_tuples(report_df) == [(1, 2, 0, True, 2, 20_000)]
    assert target_table.read().count() == 4


def test_each_landing_file_is_ingested_as_a_batch(spark, tmp_path, warehouse_dir):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    max_precision_amount = "12345678901234567890123456789.123456789"
    (landing_dir / "sound.jsonl").write_text(
        payload("a", montant_source_xof=max_precision_amount)
    )
    (landing_dir / "gap.jsonl").write_text(f"{payload('b')}\n\n{payload('c')}\n")
    (landing_dir / "huge.jsonl").write_text(payload("d", montant_source_xof="1e29"))
    report_df = jobs.ingest_transfer_batches(
        spark, str(tmp_path), warehouse_dir, str(landing_dir)
    )
    assert collect_tuples(report_df.drop("batch_id")) == [
        (1, 0, True, 1, Decimal(max_precision_amount)),
        (1, 1, False, 0, None),
        (3, 1, False, 0, None),
    ]
    stored_df = Warehouse(spark, warehouse_dir).table(loads.RAW_TRANSFERS).read()
    assert collect_tuples(stored_df, "transfert_id", "heure_transfert") == [
        ("a", "10:00:00")
    ]


def test_merge_updates_transfer_only_when_source_is_strictly_newer(spark, make_data):
    load_times = {
        "older": "2024-01-02 00:00",
        "as_old": "2024-01-03 04:00",
        "newer": "2024-02-01 00:00",
    }
    data = make_data(
        transferts=[
            make_transfer(transfer_id, status="PENDING", loaded=ts)
            for transfer_id, ts in load_times.items()
        ],
        transfer_batches=batch(1, *map(payload, [*load_times, "unseen"])),
    )
    assert collect_tuples(
        jobs.merge_transfer_batches(spark, data), "transfert_id", "statut", "action"
    ) == [
        ("as_old", "PENDING", "kept"),
        ("newer", "PENDING", "kept"),
        ("older", "SUCCESS", "updated"),
        ("unseen", "SUCCESS", "inserted"),
    ]


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.merge_rates, merges.CURRENT_RATES),
        (jobs.merge_transfer_batches, merges.CURRENT_TRANSFERS),
    ],
)
def test_merge_is_idempotent_after_interruption_or_rerun(
    spark, make_data, tmp_path, stopping_at, job, table
):
    data = make_data(**make_edge_case_tables())
    expected = collect_tuples(job(spark, data))
    for nth, write_step in enumerate(["starting_table", "audit", "merge"], start=1):
        warehouse_dir = str(tmp_path / write_step)
        with stopping_at(nth):
            job(spark, data, warehouse_dir)
        assert collect_tuples(job(spark, data, warehouse_dir)) == expected
    assert set(collect_tuples(job(spark, data, warehouse_dir), "action")) == {("kept",)}
    stored_df = Warehouse(spark, warehouse_dir).table(table).read()
    assert collect_tuples(stored_df) == [row[:-1] for row in expected]


def test_calibration_uses_latest_non_null_value_per_series(spark, make_data):
    remittances = [
        make_remittance("Senegal", 2022, 200.0, 5.0),
        make_remittance("Senegal", 2023, 300.0),
        make_remittance("Benin", 2020, 100.0),
        make_remittance("Benin", 2021),
        make_remittance("Ghana", 2023, cost=8.0),
        make_remittance("Togo", 2023),
    ]
    assert_same_rows(
        collect_tuples(
            jobs.calibration_table(spark, make_data(wb_remittances=remittances))
        ),
        [
            ("Senegal", 0.75, 2023, 0.05, 2022),
            ("Benin", 0.25, 2020, None, None),
            ("Ghana", None, None, 0.08, 2023),
        ],
    )


def test_calibration_fails_without_volume(spark, make_data):
    with pytest.raises(DataError):
        jobs.calibration_table(
            spark, make_data(wb_remittances=[make_remittance("Mali", 2020, 0.0, 3.0)])
        )


def test_amounts_with_exponent_or_many_decimals_preserve_precision(spark, make_data):
    valid_amounts = [
        "1.23456789123456789e8",
        "123456789123456789E-9",
        "123456789.123456789" + "0" * 30,
    ]
    lines = [
        payload(montant_source_xof=text) for text in [*valid_amounts, "01e2", "1e2e3"]
    ]
    data = make_data(transfer_batches=batch(7, *lines))
    parsed = collect_tuples(
        jobs.read_typed_json(spark, data), "is_valid", "montant_source_xof"
    )
    assert parsed == [(False, None)] * 2 + [(True, Decimal("123456789.123456789"))] * 3
    with pytest.raises(DataError, match="batch 7, line [45]: payload is malformed"):
        jobs.read_typed_json(spark, data, report_only=False)


def test_page_with_duplicate_json_keys_is_accepted(spark, make_data):
    observation = '{"countryiso3code": "MLI", "date": "2021", "value": 1, "value": 4.2}'
    body = f'[{{"page": 1, "page": 1}}, [{observation}]]'
    data = make_data(indicator_responses=[response(1, body, RECEIVED)])
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    assert collect_tuples(jobs.decode_indicator_payloads(new_session, data)) == [
        (RECEIVED, "MLI", 2021, 4.2)
    ]
    assert jobs.find_bad_responses(new_session, data).isEmpty()
