"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
`sf_dir` is the data directory, which also holds the labels and the benchmark. All stages but the
last preserve their input columns, whatever their names, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauris.llm import bpe, decontamination, line_dedup, near_dedup, toxicity
from cauris.llm.corpus import read_table, text_or_empty
from cauris.llm.models import load_vocabulary, train_toxicity
from cauris.sources.scratch import materialize, stored_result

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Copies edited too heavily to count as near duplicates still share many lines with their original.
_NEAR_DUPLICATE_SIMILARITY = near_dedup.SimilarityConfig(threshold=0.5, band_rows=3)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 1 MB, unless the session already sets a limit.

    Batches are buffered off-heap and in the workers, and executors retain that memory across stages.
    The setting is not restored, because a stage is evaluated lazily when its result is written.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, spark.conf.get(_ARROW_BATCH_BYTES_KEY, "1m"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents classified as toxic. Null or empty texts and duplicate rows are kept."""
    _limit_arrow_batch_size(spark)
    return toxicity.drop_toxic(docs, train_toxicity(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that are left empty.

    Highly similar texts count as one source, so a widely copied document keeps its own lines.
    Texts that were already null or empty are kept unchanged, and duplicate rows are kept.
    """
    return line_dedup.remove_boilerplate(
        docs, drop_emptied=True, copies=_NEAR_DUPLICATE_SIMILARITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near duplicates (similarity >= 0.8).

    Duplicate rows are collapsed into one. Texts without words never match another and are kept.
    """
    _limit_arrow_batch_size(spark)
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that leak a benchmark item. Null or empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id, token_ids, n_tokens, and whether the ids decode back to the text.

    A null text is encoded as an empty string.
    """
    _limit_arrow_batch_size(spark)
    return bpe.round_trip(docs, load_vocabulary()).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


@stored_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
