"""Logistic regression classifier used by the propensity models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, least, lit

from eventloom.sources.scratch import cached

# Hash string features so that model size is independent of the cardinality of device-sent values.
HASHED_FEATURES = 1024
# The L2 penalty is a Gaussian prior with this standard deviation on each coefficient. Features are
# not standardized, so rare categories are shrunk toward zero until they have enough examples.
PRIOR_STDDEV = 0.4
MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class Classifier:
    """A fitted binary classifier. Predicts the smoothed base rate if `regression` is None."""

    hasher: FeatureHasher
    regression: LogisticRegressionModel | None
    base_rate: float

    def score(self, examples: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the positive class probability, which is always strictly between 0 and 1."""
        if self.regression is None:
            return examples.withColumn(output_col, lit(self.base_rate))
        probability = vector_to_array(col(self.regression.getProbabilityCol()))[1]
        clipped = least(
            greatest(probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
        )
        scored_df = self.regression.transform(self.hasher.transform(examples))
        return scored_df.select(*examples.columns, clipped.alias(output_col))


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], prior_stddev: float = PRIOR_STDDEV
) -> Classifier:
    """Fit a model of the 0/1 `label` on numeric, boolean and string features, ignoring nulls."""
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="_features", numFeatures=HASHED_FEATURES
    )
    with cached(examples.select("label", *feature_cols)) as training_df:
        row_count, positive_count = training_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        regression = None
        if 0 < positive_count < row_count:
            regression = LogisticRegression(
                featuresCol="_features",
                probabilityCol="_probabilities",
                regParam=1 / (prior_stddev**2 * row_count),
                standardization=False,
                tol=1e-5,
            ).fit(hasher.transform(training_df))
    return Classifier(hasher, regression, (positive_count + 1) / (row_count + 2))
