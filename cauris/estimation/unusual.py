"""Histogram-based outlier scoring for transfers, based on HBOS (Goldstein and Dengel, 2012)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauris.functions.stats import log_bin
from cauris.functions.transfers import (
    AMOUNT,
    CORRIDOR,
    FEE,
    sent_hour,
    unrounded_fee_pct,
)
from cauris.operators.joins import lookup
from cauris.sources.scratch import materialize

# Feature name -> (value columns, columns that define its peer group).
_FEATURES = {
    "corridor": (CORRIDOR, ()),
    "channel": (("canal",), CORRIDOR),
    "hour": (("hour",), ("canal",)),
    "amount": (("size_band",), ("canal",)),
    "fee": (("fee_band",), ("canal", "size_band")),
}
_PROFILE_COLUMNS = (*CORRIDOR, "canal", "hour", "size_band", "fee_band")

# Scores are integers in hundredths of a bit, so sums are exact and cardinality is bounded.
_POINTS_PER_BIT = 100


def score_unusual_transfers(transfers: DataFrame) -> DataFrame:
    """Return each transfer with its anomaly `score`, 1-based `unusual_rank` and `main_reason`.

    Each feature scores log2(mode frequency / value frequency) within its peer group, and the five
    scores are summed; a completely typical transfer scores 0. One pass counts feature combinations
    and a second scores the rows without shuffling or sorting them. Ties share a rank.
    """
    features_df = transfers.withColumns(
        {
            "hour": sent_hour(),
            "size_band": log_bin(AMOUNT, per_doubling=1),
            "fee_band": log_bin(
                F.coalesce(unrounded_fee_pct(), F.lit(0.0)), per_doubling=2
            ),
        }
    )
    profile_counts = materialize(features_df.groupBy(*_PROFILE_COLUMNS).count())
    score_tables = {
        feature: _score_feature_rarity(profile_counts, feature) for feature in _FEATURES
    }

    def with_scores(df: DataFrame) -> DataFrame:
        for score_table in score_tables.values():
            df = lookup(df, score_table, score_table.columns[:-1])
        return df.withColumn(
            "points", sum(F.col(f"{feature}_points") for feature in _FEATURES)
        )

    higher_score_count = F.sum("rows").over(Window.orderBy(F.desc("points"))) - F.col(
        "rows"
    )
    ranks = (
        with_scores(profile_counts)
        .groupBy("points")
        .agg(F.sum("count").alias("rows"))
        .select("points", (higher_score_count + 1).alias("unusual_rank"))
    )
    max_points = F.greatest(*(f"{feature}_points" for feature in _FEATURES))
    reason = F.coalesce(
        *(
            F.when(F.col(f"{feature}_points") == max_points, feature)
            for feature in _FEATURES
        )
    )
    return lookup(with_scores(features_df), ranks, ["points"]).select(
        "unusual_rank",
        (F.col("points") / _POINTS_PER_BIT).alias("score"),
        F.when(max_points > 0, reason).alias("main_reason"),
        "transfert_id",
        "date_transfert",
        "heure_transfert",
        *CORRIDOR,
        "canal",
        AMOUNT,
        FEE,
        "statut",
    )


def _score_feature_rarity(profile_counts: DataFrame, feature: str) -> DataFrame:
    """Score each value of a feature within each peer group. The score is the last column."""
    value_cols, peer_cols = _FEATURES[feature]
    mode_count = F.max("rows").over(Window.partitionBy(*peer_cols))
    points = F.round(F.log2(mode_count / F.col("rows")) * _POINTS_PER_BIT).cast("long")
    counts = profile_counts.groupBy(*peer_cols, *value_cols).agg(
        F.sum("count").alias("rows")
    )
    return counts.select(*peer_cols, *value_cols, points.alias(f"{feature}_points"))
