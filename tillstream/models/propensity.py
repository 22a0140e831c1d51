"""Predict the probability that a view converts to a purchase.

Conversion rates vary by product and by user. The model target-encodes each one's conversion
history as an *effect*: its log-odds relative to the overall log-odds, shrunk towards zero when it
has few views. A logistic regression combines the two effects.
"""

from datetime import datetime, timedelta
from math import log

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    zeroifnull,
)

from tillstream.folders import Folder
from tillstream.functions.measures import is_purchase, is_view
from tillstream.functions.times import DAY, timestamp_or_now, time_bucket_index
from tillstream.operators.conversion import (
    CONVERSION_WINDOW,
    mark_converted,
    aggregate_purchase_slots,
)
from tillstream.workspace import materialize_with_metrics

_ENTITY_COLUMNS = ("product_id", "user_id")
_NUM_FOLDS = 5

# Smoothing prior: each entity starts with this many pseudo-views at the overall conversion rate.
_PRIOR_VIEWS = 10


def label_views(events: DataFrame, window: timedelta = CONVERSION_WINDOW) -> DataFrame:
    """Return the view events with a ``converted`` label derived from the purchase events."""
    views = events.filter(is_view()).select(
        "event_id", *_ENTITY_COLUMNS, "event_timestamp"
    )
    return mark_converted(
        views, aggregate_purchase_slots(events.filter(is_purchase()), window), window
    )


class PropensityModel:
    """A model persisted in a folder as product and user effect tables plus regression weights."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._weights = (folder / "weights").path

    def train(
        self, events: DataFrame, until: datetime, window: timedelta = CONVERSION_WINDOW
    ) -> None:
        """Train on the events before ``until`` and save the model. The folder must be new."""
        event_time = col("event_timestamp")
        matured_views = label_views(
            events.filter(event_time < timestamp_or_now(until)), window
        ).filter(event_time < timestamp_or_now(until - window))
        fold = pmod(time_bucket_index(event_time, DAY), lit(_NUM_FOLDS))
        views, totals = materialize_with_metrics(
            matured_views.select(*_ENTITY_COLUMNS, fold.alias("fold"), "converted"),
            "training-views",
            views=count("*"),
            converted=count_if("converted"),
        )
        overall_rate = (totals["converted"] + 1) / (totals["views"] + 2)

        # Train on out-of-fold effects, with folds assigned by day, to avoid target leakage.
        # Otherwise the regression would heavily overweight the effects of entities with few views.
        examples = views
        for entity_col in _ENTITY_COLUMNS:
            _compute_out_of_fold_effects(views, entity_col, overall_rate).write.parquet(
                (self.folder / entity_col).path
            )
            out_of_fold = self._read_effects(entity_col).select(
                entity_col, "fold", "effect_without_fold"
            )
            examples = examples.join(
                out_of_fold.toDF(entity_col, "fold", f"{entity_col}_effect"),
                [entity_col, "fold"],
                "left",
            )
        labelled = examples.withColumn("label", col("converted").cast("long"))
        # Add one example per class so the fit is defined for empty or single-class training data.
        prior = self.folder.spark.range(2, numPartitions=1).toDF("label")
        training = labelled.unionByName(prior, allowMissingColumns=True)
        regression = LogisticRegression(regParam=1e-4, tol=1e-4)
        regression.fit(training.select("label", _build_feature_vector())).save(
            self._weights
        )

    def score(self, views: DataFrame) -> DataFrame:
        """Add a conversion ``probability`` column. Unseen products and users get a zero effect."""
        enriched = views
        for entity_col in _ENTITY_COLUMNS:
            effects = (
                self._read_effects(entity_col).select(entity_col, "effect").dropna()
            )
            enriched = enriched.join(
                effects.toDF(entity_col, f"{entity_col}_effect"), entity_col, "left"
            )
        model = LogisticRegressionModel.load(self._weights)
        scored = model.transform(
            enriched.select(*views.columns, _build_feature_vector())
        )
        probability = vector_to_array(col("probability"))[1]
        return scored.select(*views.columns, probability.alias("probability"))

    def _read_effects(self, entity_col: str) -> DataFrame:
        schema = (
            f"{entity_col} string, fold long, effect_without_fold double, effect double"
        )
        return self.folder.spark.read.schema(schema).parquet(
            (self.folder / entity_col).path
        )


def _compute_out_of_fold_effects(
    views: DataFrame, entity_col: str, overall_rate: float
) -> DataFrame:
    """Compute the out-of-fold effect for each entity and fold.

    The effect over all folds is set only on the row for the entity's first fold.
    """

    def compute_effect(positives: Column, negatives: Column) -> Column:
        odds = (positives + _PRIOR_VIEWS * overall_rate) / (
            negatives + _PRIOR_VIEWS * (1 - overall_rate)
        )
        return F.log(odds) - log(overall_rate / (1 - overall_rate))

    entity_window = Window.partitionBy(entity_col)
    positives = F.sum("hits").over(entity_window)
    negatives = F.sum("misses").over(entity_window)
    is_first_fold = col("fold") == F.min("fold").over(entity_window)
    return (
        views.groupBy(entity_col, "fold")
        .agg(
            count_if("converted").alias("hits"),
            count_if(~col("converted")).alias("misses"),
        )
        .select(
            entity_col,
            "fold",
            compute_effect(positives - col("hits"), negatives - col("misses")).alias(
                "effect_without_fold"
            ),
            when(is_first_fold, compute_effect(positives, negatives)).alias("effect"),
        )
    )


def _build_feature_vector() -> Column:
    effects = (zeroifnull(f"{entity_col}_effect") for entity_col in _ENTITY_COLUMNS)
    return array_to_vector(array(*effects)).alias("features")
