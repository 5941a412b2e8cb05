"""Tokenizer and toxicity model helpers shared by the jobs and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cauris.llm.bpe import Vocabulary
from cauris.llm.corpus import read_table
from cauris.llm.toxicity import ToxicityModel, fit_toxicity

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary from `path`, or the default one from $TOKENIZER_DIR."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to find {DEFAULT_TOKENIZER}"
        )
    return Vocabulary.load(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the evaluation split, a hash-based third of all ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the tables in `data_dir`, excluding held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)
