"""Four types of data quality check. Each finds its violations and passes if there are none.

Null values violate only `not_null`.
"""

import logging
import operator
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauris.errors import QualityError
from cauris.operators.joins import lookup
from cauris.operators.reports import create_literal_table
from cauris.session import run_concurrently

log = logging.getLogger(__name__)

Models = Mapping[str, DataFrame]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is null."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate values with their counts."""
    counts_df = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    return counts_df.filter(F.col("count") > 1)


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return the values not in `accepted_values`, with their counts."""
    return df.filter(~F.col(column).isin(*accepted_values)).groupBy(column).count()


def check_relationship(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose foreign key has no match in the parent."""
    parent_keys_df = parent_df.select(F.col(parent_key).alias(column))
    return lookup(
        child_df.filter(F.col(column).isNotNull()),
        parent_keys_df,
        [column],
        "left_anti",
    )


@dataclass(frozen=True)
class Check(ABC):
    """A data quality rule for one column of one model.

    `counted` selects the failure metric: flagged rows, distinct flagged values or duplicate values.
    """

    name: ClassVar[str]
    counted: ClassVar[str]
    model: str
    column: str

    @abstractmethod
    def offenders(self, models: Models) -> DataFrame:
        """Return one row per violation, for debugging a failed check."""

    @abstractmethod
    def suspects(self, df: DataFrame, models: Models) -> tuple[DataFrame, Column]:
        """Return all rows with any helper columns, and a predicate for candidate violations."""

    def __str__(self) -> str:
        return f"{self.name}({self.model}.{self.column})"


class NotNull(Check):
    """Check that the column contains no nulls."""

    name, counted = "not_null", "rows"

    def offenders(self, models: Models) -> DataFrame:
        return check_not_null(models[self.model], self.column)

    def suspects(self, df: DataFrame, models: Models) -> tuple[DataFrame, Column]:
        return df, F.col(self.column).isNull()


class Unique(Check):
    """Check that the column contains no duplicate values."""

    name, counted = "unique", "repeats"

    def offenders(self, models: Models) -> DataFrame:
        return check_unique(models[self.model], self.column)

    def suspects(self, df: DataFrame, models: Models) -> tuple[DataFrame, Column]:
        return df, F.col(self.column).isNotNull()


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that the column contains only accepted values."""

    name, counted = "accepted_values", "values"
    values: tuple[str, ...]

    def offenders(self, models: Models) -> DataFrame:
        return check_accepted_values(models[self.model], self.column, self.values)

    def suspects(self, df: DataFrame, models: Models) -> tuple[DataFrame, Column]:
        return df, ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: every value must match a key in the parent model."""

    name, counted = "relationships", "rows"
    parent: str
    key: str

    def offenders(self, models: Models) -> DataFrame:
        return check_relationship(
            models[self.model], self.column, models[self.parent], self.key
        )

    def suspects(self, df: DataFrame, models: Models) -> tuple[DataFrame, Column]:
        match_flag = f"_{self.column}_in_{self.parent}_{self.key}"
        parent_keys_df = (
            models[self.parent].select(F.col(self.key).alias(self.column)).distinct()
        )
        flagged_df = lookup(
            df, parent_keys_df.withColumn(match_flag, F.lit(True)), [self.column]
        )
        return flagged_df, F.col(self.column).isNotNull() & F.col(match_flag).isNull()


@dataclass(frozen=True)
class CheckResults:
    """Failure counts for the checks that were run."""

    failures: Mapping[Check, int] = field(default_factory=dict)

    def __or__(self, other: "CheckResults") -> "CheckResults":
        return CheckResults({**self.failures, **other.failures})

    @property
    def failed(self) -> list[Check]:
        """The checks with at least one failure."""
        return [check for check, count in self.failures.items() if count]

    def require_passed(self) -> None:
        """Raise `QualityError` unless every check passed."""
        if self.failed:
            details = ", ".join(
                f"{check}: {self.failures[check]}" for check in self.failed
            )
            raise QualityError(f"{len(self.failed)} data checks failed: {details}")

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per check with its failure count and status."""
        return create_literal_table(
            spark,
            [
                (
                    check.model,
                    check.column,
                    check.name,
                    count,
                    "fail" if count else "pass",
                )
                for check, count in self.failures.items()
            ],
            "model string, column_name string, check_name string, failures bigint, status string",
        )


def count_violations(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Count flagged rows, distinct values and duplicates per check in one scan of their model."""
    df, cases = models[checks[0].model], []
    for check_index, check in enumerate(checks):
        df, is_candidate = check.suspects(df, models)
        value = F.lit(None) if check.counted == "rows" else F.col(check.column)
        candidate = F.struct(
            F.lit(check_index).alias("check"), value.cast("string").alias("value")
        )
        cases.append(F.when(is_candidate, candidate))
    return (
        df.select(F.inline(F.array(*cases)))
        .filter(F.col("check").isNotNull())
        .groupBy("check", "value")
        .count()
        .groupBy("check")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("values"),
            F.count_if(F.col("count") > 1).alias("repeats"),
        )
    )


def _count_failures(models: Models, checks: Sequence[Check]) -> CheckResults:
    counts_by_check = {
        checks[row.check]: row for row in count_violations(models, checks).collect()
    }
    failures = {check: row[check.counted] for check, row in counts_by_check.items()}
    return CheckResults(dict.fromkeys(checks, 0) | failures)


def run_checks(models: Models, checks: Sequence[Check]) -> CheckResults:
    """Count failures for all checks, scanning each model once and running scans concurrently."""
    if not checks:
        return CheckResults()
    checks_by_model = defaultdict(list)
    for check in checks:
        checks_by_model[check.model].append(check)
    queries = [
        partial(_count_failures, models, model_checks)
        for model_checks in checks_by_model.values()
    ]
    results = reduce(
        operator.or_, run_concurrently(models[checks[0].model].sparkSession, queries)
    )
    log.info("%d of %d checks failed", len(results.failed), len(checks))
    return results
