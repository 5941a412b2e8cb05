"""Exceptions raised when a job fails because of its input data."""


class DataError(Exception):
    """The data is unusable; retrying with the same input will not help."""


class EmptyLoadError(DataError):
    """A load found no rows, so its target was left unchanged."""


class QualityError(DataError):
    """At least one data quality check failed."""


class ConvergenceError(DataError):
    """A model did not converge within the maximum number of iterations."""
