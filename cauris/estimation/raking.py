"""Corridor matrix calibration by iterative proportional fitting (Deming and Stephan, 1940)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauris.functions.transfers import AMOUNT, CORRIDOR
from cauris.operators.joins import lookup
from cauris.plans.staging import filter_paid_transfers


def rake_corridor_volumes(
    transfers: DataFrame,
    countries: DataFrame,
    volumes: DataFrame,
    tolerance: float = 1e-10,
    max_iterations: int = 1_000,
) -> DataFrame:
    """Rescale corridor volumes to published destination shares, preserving each source's total.

    Spark aggregates the transfers to one row per pair of reference countries. That matrix does not
    grow with the data, so raking runs in a single task.
    """

    def rake(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(CORRIDOR))
        source, destination = (
            pd.factorize(pdf[country_col])[0] for country_col in CORRIDOR
        )
        values = pdf["observed"].to_numpy(copy=True)
        source_targets = np.bincount(source, values)
        weights = pdf["weight"].groupby(destination).first().to_numpy()
        destination_targets = weights / weights.sum() * values.sum()
        for _ in range(max_iterations):
            values *= (source_targets / np.bincount(source, values))[source]
            values *= (destination_targets / np.bincount(destination, values))[
                destination
            ]
            if np.allclose(
                np.bincount(source, values), source_targets, rtol=tolerance, atol=0
            ):
                break
        return pdf.assign(calibrated_xof=values)

    sources = countries.select(F.col("pays").alias("pays_source"))
    weights = volumes.where(F.col("volume") > 0).select(
        F.col("pays").alias("pays_cible"), F.col("volume").alias("weight")
    )
    corridors = (
        filter_paid_transfers(transfers)
        .groupBy(*CORRIDOR)
        .agg(
            F.sum(AMOUNT).alias("volume_xof"),
            F.sum(AMOUNT).cast("double").alias("observed"),
        )
        .transform(lookup, sources, ["pays_source"], "left_semi")
        .transform(lookup, weights, ["pays_cible"], "inner")
    )
    raked = corridors.groupBy().applyInPandas(
        rake, f"{corridors.schema.toDDL()}, calibrated_xof double"
    )
    factor = F.col("calibrated_xof") / F.col("observed")
    return raked.select(
        *CORRIDOR, "volume_xof", "calibrated_xof", factor.alias("factor")
    )
