"""Physical measures derived from asteroid attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log10

from perigee.columns import DIAMETER, DIAMETER_MAX, DIAMETER_MIN, MAGNITUDE
from perigee.functions.names import ColumnOrName, as_column

# Constants in the formula log10(albedo) = 6.2472 - 2 log10(D) - 0.4 H, with D in km.
_ALBEDO_OFFSET = 6.2472
_DIAMETER_WEIGHT = 2.0
_MAGNITUDE_WEIGHT = 0.4


def range_midpoint(low: ColumnOrName, high: ColumnOrName) -> Column:
    """Return the mean of two bounds, casting to double first to avoid losing precision in the sum."""
    return (as_column(low).cast("double") + as_column(high).cast("double")) / 2


def log_albedo(diameter_km: ColumnOrName, magnitude: ColumnOrName) -> Column:
    """Return the base-10 logarithm of `albedo`."""
    diameter_term = _DIAMETER_WEIGHT * log10(diameter_km)
    return (
        _ALBEDO_OFFSET
        - diameter_term
        - _MAGNITUDE_WEIGHT * as_column(magnitude).cast("double")
    )


def albedo(diameter_km: ColumnOrName, magnitude: ColumnOrName) -> Column:
    """Return the fraction of light a body reflects, or null if its diameter is not positive.

    The result is not clamped: a value above 1 indicates inconsistent diameter and magnitude.
    """
    return F.pow(10.0, log_albedo(diameter_km, magnitude))


def size_and_albedo() -> dict[str, Column]:
    """Return mean diameter and albedo expressions over silver asteroid rows, for `withColumns`."""
    diameter = range_midpoint(DIAMETER_MIN, DIAMETER_MAX)
    return {DIAMETER: diameter, "albedo": albedo(diameter, MAGNITUDE)}
