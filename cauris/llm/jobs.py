"""Corpus jobs, each of which applies one operator to a full table in a data directory."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauris.llm import (
    bpe,
    decontamination,
    exact_dedup,
    line_dedup,
    near_dedup,
    pii,
    secret_scan,
    sharding,
    spans,
    toxicity,
    warc_reader,
    warc_writer,
)
from cauris.llm.corpus import read_table, text_or_empty
from cauris.llm.models import is_held_out, load_vocabulary, train_toxicity
from cauris.sources.scratch import materialize, new_scratch_path


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group documents by five-word shingle similarity and mark each group's lowest id as kept."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_dedup.group_near_duplicates(
        docs, near_dedup.SimilarityConfig(threshold)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's record metadata.

    Payload sizes and digests are computed from the bytes read back. A revisit record inherits
    them from the response it refers to.
    """
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    warc_writer.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    records = materialize(
        warc_reader.read_archives(spark, archive_dir).select(
            headers[warc_writer.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response"
            ),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
    )
    responses = records.filter(F.col("record_type") == "response")
    originals = (
        responses.withColumnRenamed("page_id", "refers_to")
        .drop("record_type")
        .distinct()
    )
    revisits = (
        records.filter(F.col("record_type") == "revisit")
        .select("page_id", "record_type", "response")
        .join(originals, "response", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    token_ids = F.col("token_ids")
    return bpe.round_trip(docs, load_vocabulary(tokenizer)).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", token_ids.cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.flag_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity(spark, data_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def exact_duplicates(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    buckets: int = 64,
    increments: int = 2,
) -> DataFrame:
    """Add the documents to a new or existing digest index and report which copies are kept."""
    index = exact_dedup.DigestIndex(
        spark, index_dir or new_scratch_path(spark, "digests"), buckets
    )
    results = exact_dedup.deduplicate(
        read_table(spark, data_dir, "documents"), index, increments
    )
    return results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email and IP addresses, card and phone numbers, and identifiers in similar contexts."""
    detections = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return _summarize_spans(detections, pii.SEED_DETECTORS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in known formats and high-entropy strings that may be keys."""
    detections = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _summarize_spans(detections, secret_scan.SECRET_PATTERNS)


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, and report its shard if one more shard were added.

    A document's size is the UTF-8 byte length of its text plus eight bytes for its id.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assignments = sharding.assign_shards(
        records, sharding.uniform_shard_weights(shards)
    )
    scale_out_shard = sharding.shard_for_key(
        "doc_id", sharding.uniform_shard_weights(shards + 1)
    )
    return assignments.withColumn("grown_shard", scale_out_shard)


def boilerplate_removal(
    spark: SparkSession, data_dir: str, min_sites: int = line_dedup.MIN_SITES
) -> DataFrame:
    """Remove lines shared by many sources and return the cleaned text with removal counts."""
    return line_dedup.boilerplate_report(
        read_table(spark, data_dir, "documents"), min_sites
    )


def _summarize_spans(detections: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    """Return per-kind counts and a digest of the rule-based spans, plus all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(spans.format_spans(filter_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        spans.format_spans(F.col("spans")).alias("spans"),
    )
