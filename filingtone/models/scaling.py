"""Feature scaling for predictors with different units."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_samp, when

from filingtone.functions.cells import all_finite
from filingtone.workspace import materialize


def standardize_features(
    df: DataFrame, feature_cols: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose ``feature_cols`` are all finite, with z-scores as array ``point`` and vector ``features``.

    Z-scores use the sample standard deviation, and constant columns are mapped to 0.
    """
    valid_df = materialize(
        df.filter(all_finite(feature_cols)).select(*passthrough_cols, *feature_cols)
    )
    stats = valid_df.agg(
        *(
            array(avg(c), when(F.min(c) < F.max(c), stddev_samp(c)))
            for c in feature_cols
        )
    ).first()
    z_scores = (
        (col(c) - mean) / stddev if stddev else lit(0.0)
        for c, (mean, stddev) in zip(feature_cols, stats, strict=True)
    )
    return valid_df.select(
        *passthrough_cols, array(*z_scores).alias("point")
    ).withColumn("features", array_to_vector("point"))
