"""Tests for WARC archives: round trips, the on-disk format, and records nested in payloads."""

import gzip
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from cauris.errors import DataError
from cauris.llm import jobs
from cauris.llm.corpus import TABLE_SCHEMAS
from cauris.llm.warc_reader import read_archives
from cauris.llm.warc_writer import write_archives
from cauris.operators.reports import create_literal_table
from tests.helpers import assert_result, collect_tuples
from tests.llm.texts import read_rows, add_conflicting_columns

RESULT_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint"
)


def record(block: bytes, length: int | None = None) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % (
        length or len(block)
    )
    return header + block + b"\r\n\r\n"


def build_expected_records(pages: list[tuple]) -> list[tuple]:
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        ]
        response_id = (
            max(matching_ids, default=None) if len(payload) >= 1_000 else page_id
        )
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    return expected


EDGE_CASE_PAGES = [
    (None, None, None),
    (1, "http://example.org/a\r\nContent-Length: 0\r\n\r\n", ""),
    *(
        (page_id, "http://example.org/é", "é" * 500)
        for page_id in (None, 2, 2, 4, 4, 3)
    ),
    *((page_id, "", "x" * 999) for page_id in (5, 6)),
    (7, "http://example.org/quoting", (record(b"inner") * 3).decode()),
    (8, "http://example.org/" + "u" * 100_000, "\r\n\r\n😀\x00" * 1_200_000),
]


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_round_trips_edge_case_pages_and_empty_tables(
    spark, make_corpus, tmp_path, pages
):
    result_df = jobs.archive_pages(
        spark, make_corpus(pages=pages), str(tmp_path / "some place")
    )
    assert_result(result_df, RESULT_SCHEMA, build_expected_records(pages))


def test_round_trips_sample_data(spark, sample):
    pages = read_rows(sample, "pages", "page_id", "url", "html")
    assert_result(
        jobs.archive_pages(spark, sample), RESULT_SCHEMA, build_expected_records(pages)
    )


def test_output_is_sequentially_readable_with_deduplicated_payloads(spark, tmp_path):
    rows = [(page_id, "http://example.org/", "é" * 600) for page_id in (1, 2)]
    pages_df = add_conflicting_columns(
        create_literal_table(spark, rows, TABLE_SCHEMAS["pages"])
    )
    write_archives(pages_df, str(tmp_path / "out"))
    remaining = b"".join(file.read_bytes() for file in tmp_path.glob("out/*.warc"))
    records_by_type = {}
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and remaining[length : length + 4] == b"\r\n\r\n"
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        records_by_type[fields["WARC-Type"]] = (
            fields,
            remaining[:length].split(b"\r\n\r\n", 1)[1],
        )
        remaining = remaining[length + 4 :]
    (response, response_payload), (revisit, revisit_payload) = (
        records_by_type["response"],
        records_by_type["revisit"],
    )
    assert (response_payload.decode(), revisit_payload) == ("é" * 600, b"")
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )


@pytest.mark.parametrize("range_bytes", [7, 100, 2**20])
def test_ignores_nested_records_regardless_of_split_boundaries(
    spark, tmp_path, range_bytes
):
    # Adversarial input: a nested archive, and a nested record that ends at a real record boundary.
    end_aligned_record = record(b"tail")[:-4]
    blocks = [
        b"",
        record(record(b"deep")) * 3,
        b"\xff WARC/1.1\r\n",
        end_aligned_record,
        b"last",
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "b.warc").write_bytes(record(b"other file"))
    (tmp_path / "empty.warc").touch()
    records_df = read_archives(spark, str(tmp_path), range_bytes)
    actual = collect_tuples(
        records_df.select("file", "offset", "payload", F.col("headers")["warc-type"])
    )
    assert [row[2:] for row in actual] == [
        (block, "resource") for block in [*blocks, b"other file"]
    ]


def test_reads_compressed_records_and_ignores_nested_gzip_members(spark, tmp_path):
    # Adversarial input: at compression level 0, a nested archive is stored verbatim in the file.
    random_bytes = random.Random(1).randbytes(40_000)
    level_by_block = {
        b"": 9,
        gzip.compress(record(b"inner")) * 2: 0,
        b"z" * 3_000_000: 9,
        random_bytes: 9,
    }
    members = (
        gzip.compress(record(block), level) for block, level in level_by_block.items()
    )
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    actual = collect_tuples(
        read_archives(spark, str(tmp_path), 12_000), "offset", "payload"
    )
    assert [payload for _, payload in actual] == list(level_by_block)


@pytest.mark.parametrize(
    "content",
    [
        pytest.param(record(b"a") + record(b"cut")[:-5], id="cut off"),
        pytest.param(b"junk" + record(b"a"), id="late start"),
        pytest.param(record(b"abc", 2) * 2, id="wrong length"),
        pytest.param(gzip.compress(record(b"a"))[:-3], id="member cut off"),
        pytest.param(gzip.compress(record(b"a", 10**17)), id="member too short"),
        pytest.param(gzip.compress(record(b"a") * 2), id="compressed as a whole"),
    ],
)
def test_malformed_archive_raises_data_error(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(DataError, match="broken.warc"):
        read_archives(spark, str(tmp_path))
