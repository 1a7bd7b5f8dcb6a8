"""A classifier trained on the API's hazard flag, used to score unlabelled asteroids."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    log10,
    when,
)

from perigee.columns import DIAMETER, DISTANCE, HAZARDOUS, ID, MAGNITUDE, VELOCITY
from perigee.functions.measures import size_and_albedo
from perigee.session import cached, materialise
from perigee.sources.extracts import read_extract

# By convention a hazardous asteroid is magnitude 22 or brighter (about 140 m across) and its orbit
# comes within 0.05 au. Features are centred on these thresholds and on a typical velocity.
_MAGNITUDE_THRESHOLD = 22.0
_DIAMETER_THRESHOLD_KM = 0.14
_DISTANCE_THRESHOLD_KM = 7_480_000.0
_TYPICAL_VELOCITY_KMH = 45_000.0

_HOLDOUT_MODULUS = 5
_REG_PARAM = 0.01


def with_hazard_features(asteroids: DataFrame, facts: DataFrame) -> DataFrame:
    """Add non-null `features` derived from brightness, size, minimum distance and mean velocity."""
    approach_stats = facts.groupBy(ID).agg(
        F.min(DISTANCE).alias(DISTANCE), avg(VELOCITY).alias(VELOCITY)
    )
    # Five magnitudes are a factor of ten in diameter, so either is a proxy for the other.
    magnitude_margin = _MAGNITUDE_THRESHOLD - col(MAGNITUDE)
    diameter_margin = 5 * log10(col(DIAMETER) / _DIAMETER_THRESHOLD_KM)
    brightness = coalesce(magnitude_margin, diameter_margin)
    log_distance = log10(col(DISTANCE) / _DISTANCE_THRESHOLD_KM)
    features = [
        _clamp(brightness, 10),
        _clamp(brightness, 0.25),
        _clamp(diameter_margin - magnitude_margin, 3),
        _clamp(log_distance, 3),
        _clamp(log_distance, 0.05),
        _clamp(log10(col(VELOCITY) / _TYPICAL_VELOCITY_KMH), 1),
        brightness.isNull().cast("double"),
        log_distance.isNull().cast("double"),
    ]
    enriched = asteroids.withColumns(size_and_albedo()).join(approach_stats, ID, "left")
    return enriched.withColumn("features", array(*features))


def score_hazard(asteroids: DataFrame, facts: DataFrame) -> DataFrame:
    """Fit a logistic regression to the `train` split and give every asteroid a `score` in 0..1.

    Labelled asteroids whose id is divisible by five are held out as the `test` split. If the
    training labels are all the same, every asteroid gets the smoothed positive rate.
    """
    split = (
        when(isnull(HAZARDOUS), "unlabelled")
        .when(col(ID) % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    features_df = with_hazard_features(asteroids, facts).select(
        ID, col(HAZARDOUS).alias("label"), split.alias("split"), "features"
    )
    df = materialise(features_df, "hazard-features")
    df = df.withColumn("features", array_to_vector(col("features")))
    train_df = df.filter("split = 'train'").selectExpr("double(label) AS y", "features")
    with cached(train_df):
        total, positives = train_df.agg(count("*"), count_if(col("y") == 1)).first()
        if positives in (0, total):
            return df.drop("features").withColumn(
                "score", lit((positives + 1) / (total + 2))
            )
        model = LogisticRegression(labelCol="y", regParam=_REG_PARAM, tol=1e-4).fit(
            train_df
        )
    score = vector_to_array(col("probability"))[1]
    return model.transform(df).select(ID, "label", "split", score.alias("score"))


def hazard_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the hazard classifier on the stored tables and score every stored asteroid."""
    facts = read_extract(spark, data_dir, "stored_approaches")
    return score_hazard(read_extract(spark, data_dir, "stored_asteroids"), facts)


def _clamp(value: Column, limit: float) -> Column:
    """Clamp to `[-limit, limit]`, with 0 for null. A small limit approximates a step function."""
    return least(greatest(coalesce(value, lit(0.0)), lit(-limit)), lit(limit))
