"""Impute missing or invalid asteroid diameters from magnitude."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    log10,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from perigee.columns import DIAMETER_MAX, DIAMETER_MIN, ID, MAGNITUDE
from perigee.functions.measures import range_midpoint
from perigee.sources.extracts import read_extract


def impute_diameters(asteroids: DataFrame) -> DataFrame:
    """Fit log10(diameter) to magnitude by least squares, and impute null or non-positive diameters.

    With fewer than two distinct magnitudes the fit is undefined, so predictions are null.
    """
    mean = range_midpoint(DIAMETER_MIN, DIAMETER_MAX)
    valid_diameter = when(mean > 0, mean)
    magnitude = col(MAGNITUDE).cast("double")
    train_df = asteroids.select(
        log10(valid_diameter).alias("y"), magnitude.alias("x")
    ).dropna()
    intercept = regr_intercept("y", "x")
    slope = regr_slope("y", "x")
    fit = struct(intercept.alias("intercept"), slope.alias("slope"))
    coefficients = train_df.agg(when(F.min("x") < F.max("x"), fit)).scalar()

    predicted = F.pow(10.0, col("line.intercept") + col("line.slope") * magnitude)
    return asteroids.withColumn("line", coefficients).select(
        ID,
        predicted.alias("predicted_diameter"),
        coalesce(valid_diameter, predicted).alias("diameter"),
        (valid_diameter.isNull() & predicted.isNotNull()).alias("imputed"),
    )


def diameter_from_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measured or imputed diameter of each stored asteroid."""
    return impute_diameters(read_extract(spark, data_dir, "stored_asteroids"))
