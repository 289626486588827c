"""Predicting the probability that a newly announced route changes before departure.

Uses logistic regression on immutable fields known at insert time. Categorical values are hashed
into a fixed number of features, so the model does not grow with the data and handles unseen values.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.clock import epoch_micros, duration_to_micros, time_literal

DEFAULT_FEATURES = 2**15
# Gaussian prior on each weight (L2 penalty): shrinks rare airlines and airports toward the average.
_PRIOR_PRECISION = 3.0
# The loss is strictly convex, so the tolerance is the only stopping criterion needed.
_TOLERANCE, _UNLIMITED = 1e-4, 2**31 - 1


def predict_changes(
    routes: DataFrame,
    cutoff: datetime,
    model_path: str,
    num_features: int = DEFAULT_FEATURES,
) -> DataFrame:
    """Train on routes departing before ``cutoff`` and predict a ``probability`` for later ones.

    The model is saved to ``model_path``, which must not exist yet. If all training labels are the
    same, no model is fitted and every route gets the smoothed change rate. ``num_features`` should
    be several times the number of airlines, airports and users.
    """
    is_past = F.col("departure_time") < time_literal(cutoff)
    training = routes.where(is_past).withColumn(
        "label", (F.col("version") > 0).cast("double")
    )
    upcoming = routes.where(~is_past)
    n_rows, n_changed = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_changed in (0, n_rows):
        return upcoming.select(
            "id", F.lit((n_changed + 1) / (n_rows + 2)).alias("probability")
        )

    estimator = LogisticRegression(
        regParam=_PRIOR_PRECISION / n_rows,
        standardization=False,
        maxIter=_UNLIMITED,
        tol=_TOLERANCE,
    )
    estimator.fit(_with_features(training, num_features)).save(model_path)
    return score_routes(upcoming, model_path)


def score_routes(routes: DataFrame, model_path: str) -> DataFrame:
    """Predict each route's ``probability`` of change using a saved model."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(_with_features(routes, model.numFeatures))
    return scored.select("id", vector_to_array("probability")[1].alias("probability"))


def _with_features(routes: DataFrame, num_features: int) -> DataFrame:
    lead_micros = epoch_micros(F.col("departure_time")) - epoch_micros(
        F.col("created_at")
    )
    inputs = {
        "carrier": F.col("airline"),
        "origin": F.col("source_airport"),
        "author": F.col("created_by"),
        "same_day": F.to_date("departure_time") == F.to_date("created_at"),
        "log_lead_days": F.log1p(
            F.greatest(lead_micros / duration_to_micros(timedelta(days=1)), F.lit(0.0))
        ),
    }
    hasher = FeatureHasher(
        numFeatures=num_features, inputCols=list(inputs), outputCol="features"
    )
    return hasher.transform(routes.withColumns(inputs))
