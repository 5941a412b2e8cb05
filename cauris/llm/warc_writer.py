"""Write pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.llm.corpus import text_or_empty
from cauris.operators.joins import lookup
from cauris.sources.folders import Folder
from cauris.sources.scratch import temporary_results

PAGE_ID_FIELD = "Page-ID"

_CRLF = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@temporary_results()
def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 1000) -> None:
    """Write one record per row of (page_id, url, html) to .warc files in a new directory.

    Among identical payloads of at least `min_revisit_bytes`, the one with the largest id is written
    as a response and the rest as revisits that refer to it. Files are written through Spark's
    commit protocol, so task retries do not duplicate records.

    Null html becomes an empty payload and a null url becomes "about:blank"; line breaks in a url
    are percent-encoded. Null ids sort lowest. Rows that tie on the largest id are all responses,
    and duplicate rows produce duplicate records. Other columns are ignored.
    """
    url = F.coalesce(F.col("url"), F.lit("about:blank"))
    captures_df = pages.select(
        "page_id",
        F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A").alias("url"),
        text_or_empty("html").alias("html"),
        F.sha1(text_or_empty("html")).alias("digest"),
    ).withColumn("record_id", _record_id("page_id", "url", "digest"))
    original = F.max(F.struct("page_id", "record_id")).alias("original")
    originals_df = (
        captures_df.filter(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original, F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    records_df = lookup(captures_df, originals_df, ["digest"]).select(_record())
    records_df.write.text(path, compression="none", lineSep=_CRLF * 2)
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.rename(name, name.removesuffix(".txt") + ".warc")


def _record_id(*columns: str) -> Column:
    """Build a name-based UUID, so that record ids are stable across task retries."""
    hex_digest = F.md5(F.to_json(F.struct(*columns)))
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a WARC or HTTP header, including its trailing blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_CRLF, F.lit(start_line), *lines, F.lit(_CRLF))


def _record() -> Column:
    original = F.col("original")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(
        F.col("page_id")
    )
    content_type = F.lit("text/html; charset=utf-8")
    content_length = F.octet_length("html")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": content_type, "Content-Length": content_length},
    )
    payload = F.when(is_revisit, "").otherwise(F.col("html"))
    now_utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": F.date_format(now_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            "WARC-Target-URI": F.col("url"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, original["record_id"]),
            PAGE_ID_FIELD: F.col("page_id"),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header) + F.octet_length(payload),
        },
    )
    return F.concat(warc_header, http_header, payload)
