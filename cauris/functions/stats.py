"""Statistical functions that are not built into Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cauris.functions.columns import ColumnLike, as_column

# Coefficients of the rational approximation of the normal tail by Hart (1968), highest power
# first. Its absolute error is about 1e-15.
_TAIL_NUMERATOR = (
    3.52624965998911e-02,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    8.83883476483184e-02,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def _evaluate_polynomial(coefficients: tuple[float, ...], x: Column) -> Column:
    result = F.lit(coefficients[0])
    for coefficient in coefficients[1:]:
        result = result * x + coefficient
    return result


def normal_cdf(z: ColumnLike) -> Column:
    """Evaluate the standard normal cumulative distribution function."""
    z = as_column(z)
    abs_z = F.least(F.abs(z), F.lit(40.0))
    tail_factor = _evaluate_polynomial(_TAIL_NUMERATOR, abs_z) / _evaluate_polynomial(
        _TAIL_DENOMINATOR, abs_z
    )
    return 0.5 + F.signum(z) * (0.5 - F.exp(-abs_z * abs_z / 2) * tail_factor)


def log_bin(value: ColumnLike, per_doubling: float, unit: float = 1.0) -> Column:
    """Map a value to a monotonic bin index on a symmetric log scale. Zero has its own bin.

    Bins are roughly linear within `unit` of zero and widen geometrically beyond it, so the number
    of bins is bounded by the range of the data type, regardless of the data.
    """
    value = as_column(value).cast("double")
    abs_bin_index = F.ceil(F.log1p(F.abs(value) / unit) * (per_doubling / math.log(2)))
    return F.signum(value).cast("long") * abs_bin_index
