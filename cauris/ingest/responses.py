"""Validation shared by both HTTP feeds. A response is fully accepted or rejected with one reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauris.functions import strict_json

_MIN_ERROR_STATUS = 400


def is_successful_response() -> Column:
    """Check that the HTTP status is not an error, so the body should be parsed."""
    return F.col("status") < _MIN_ERROR_STATUS


def rejection_reason(usable: Column, fault_in_array: Column) -> Column:
    """Return the rejection reason, or null if valid. Only rejected bodies are parsed again."""
    return (
        F.when(F.col("status").isNull(), "no_answer")
        .when(~is_successful_response(), "http_error")
        .when(usable, None)
        .when(~strict_json.is_json("body"), "not_json")
        .when(~strict_json.is_json_array("body"), "not_a_list")
        .otherwise(fault_in_array)
    )


def filter_valid_responses(validated: DataFrame) -> DataFrame:
    """Return the responses that passed validation."""
    return validated.filter(F.col("reason").isNull())


def find_bad_responses(validated: DataFrame, feed: str) -> DataFrame:
    """Return the responses that failed validation, with their rejection reasons."""
    rejected = validated.filter(F.col("reason").isNotNull()).withColumn(
        "feed", F.lit(feed)
    )
    return rejected.select("feed", "response_id", "status", "fetched_at", "reason")
