"""Word shingling and MinHash LSH banding in native Spark expressions, without Python workers."""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.llm.arrays import let

# One wide aggregation with hundreds of min() expressions is far slower than several narrow ones.
_BANDS_PER_BLOCK = 8


def shingle_set(text: Column, width: int) -> Column:
    """Return the distinct 64-bit hashes of a text's `width`-word shingles.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `width`
    words has one shingle, and a text with no words has none.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        hashes = F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, width))
        )
        return F.when(F.size(words) > 0, hashes).otherwise(words)

    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    words = F.array_remove(F.split(lowercased, r"[\x20\x09-\x0D]+"), "")
    return F.array_distinct(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles)
    )


def band_keys(
    shingles: DataFrame, key_col: str, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Aggregate (`key_col`, shingle) rows into an array of LSH `buckets` per key.

    Each key gets at least `num_bands` buckets, each a hash of `rows_per_band` MinHash values.
    """

    def hash_band(band: int) -> Column:
        slots = range(band * rows_per_band, (band + 1) * rows_per_band)
        return F.xxhash64(*(F.min(F.xxhash64(F.lit(slot), "seeded")) for slot in slots))

    block_ids = F.lit(list(range(math.ceil(num_bands / _BANDS_PER_BLOCK))))
    return (
        shingles.withColumn("block", F.explode(block_ids))
        .select(key_col, "block", F.xxhash64("block", "shingle").alias("seeded"))
        .groupBy(key_col, "block")
        .agg(F.array(*map(hash_band, range(_BANDS_PER_BLOCK))).alias("buckets"))
        .groupBy(key_col)
        .agg(F.flatten(F.collect_list("buckets")).alias("buckets"))
    )
