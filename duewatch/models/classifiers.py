"""Shipment delay classifiers: a logistic regression baseline and a random forest."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from duewatch.models.examples import sample_examples, with_feature_vector
from duewatch.models.growing import grow_forest
from duewatch.models.saved import load_saved_forest, save_trained_forest
from duewatch.operators.auc import exact_auc
from duewatch.operators.forest import Forest
from duewatch.settings import FEATURES, FOREST, LABEL, SCORE, ForestSettings
from duewatch.sources import storage
from duewatch.sources.literals import create_literal_df
from duewatch.sources.scratch import get_scratch_dir

BASELINE_PARAMS = {"family": "binomial", "regParam": 0.0, "maxIter": 200, "tol": 1e-7}


class SingleClassError(ValueError):
    """Raised when the training data does not contain both late and on-time examples."""


class ClassCounts(NamedTuple):
    """Total and late example counts."""

    rows: int
    late: int

    @classmethod
    def of(cls, examples: DataFrame) -> "ClassCounts":
        """Count labelled rows."""
        return cls(*examples.agg(count("*"), count_if(col(LABEL) == 1)).first())

    @property
    def has_both(self) -> bool:
        """Whether late and on-time rows both occur."""
        return 0 < self.late < self.rows


@dataclass(frozen=True)
class Classifier:
    """A fitted Spark ML model that scores rows with the eight feature columns.

    ``log_loss`` is the logistic regression's training loss. ``in_bulk`` is a forest representation
    optimized for batch scoring that produces the same scores.
    """

    model: LogisticRegressionModel | RandomForestClassificationModel
    log_loss: float | None = None
    in_bulk: Forest | None = None

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``delay_risk_score``, the predicted probability that a shipment is late."""
        if self.in_bulk:
            return self.in_bulk.score(rows)
        scored = self.model.transform(with_feature_vector(rows))
        return scored.select(
            *rows.columns, vector_to_array(col("probability"))[1].alias(SCORE)
        )

    def roc_auc(self, examples: DataFrame) -> float | None:
        """Return the exact ROC AUC on the examples, or None if either class is missing."""
        return exact_auc(self.score(examples)).first().roc_auc

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing model at ``path``."""
        self.model.write().overwrite().save(path)

    def saved_and_loaded(self, spark: SparkSession, path: str) -> "Classifier":
        """Save a forest and return a classifier that scores using the saved node table."""
        self.save(path)
        return Classifier(self.model, in_bulk=load_saved_forest(spark, path))


def fit_baseline(examples: DataFrame) -> Classifier:
    """Fit an unregularized logistic regression with an intercept by maximum likelihood."""
    _require_both_classes(examples)
    model = LogisticRegression(labelCol=LABEL, **BASELINE_PARAMS).fit(
        with_feature_vector(examples)
    )
    # Without regularization, the solver's final objective value is the mean log loss.
    log_loss = model.summary.objectiveHistory[-1]
    _drop_training_summary(examples.sparkSession, model)
    return Classifier(model, log_loss)


def fit_forest(examples: DataFrame, settings: ForestSettings = FOREST) -> Classifier:
    """Fit the random forest, using the same algorithm regardless of dataset size.

    Trains on all rows unless limited by ``settings.max_examples``.
    """
    return load_classifier(_train_and_save_forest(examples, settings))


def fit_forest_to_score(
    examples: DataFrame, settings: ForestSettings = FOREST
) -> Classifier:
    """Fit a temporary forest and return it in the form optimized for batch scoring."""
    path = _train_and_save_forest(examples, settings)
    return replace(
        load_classifier(path), in_bulk=load_saved_forest(examples.sparkSession, path)
    )


def _train_and_save_forest(examples: DataFrame, settings: ForestSettings) -> str:
    """Train the forest, save it as a Spark ML model, and return its temporary path."""
    spark = examples.sparkSession
    counts = _require_both_classes(examples)
    sample_size = counts.rows
    if settings.max_examples is not None and settings.max_examples < sample_size:
        sample_size = settings.max_examples
        examples = sample_examples(examples, sample_size, counts.rows)
    nodes = grow_forest(examples, sample_size, settings)
    path = f"{storage.create_temp_dir(spark, get_scratch_dir(spark))}/forest"
    save_trained_forest(spark, nodes, {"labelCol": LABEL, **_ml_params(settings)}, path)
    return path


def forest_params(settings: ForestSettings) -> dict[str, object]:
    """Return the forest hyperparameters to record in the run log."""
    return _ml_params(settings) | {"maxExamples": settings.max_examples}


def _ml_params(settings: ForestSettings) -> dict[str, object]:
    return {
        "numTrees": settings.trees,
        "maxDepth": settings.max_depth,
        "featureSubsetStrategy": settings.features_per_split,
        "seed": settings.seed,
    }


def load_classifier(path: str) -> Classifier:
    """Load a saved random forest."""
    return Classifier(RandomForestClassificationModel.load(path))


def feature_importances(spark: SparkSession, forest: Classifier) -> DataFrame:
    """Return normalized impurity-based feature importances, descending with ties broken by name."""
    importances = zip(FEATURES, forest.model.featureImportances.toArray().tolist())
    ranked = sorted(importances, key=lambda entry: (-entry[1], entry[0]))
    return create_literal_df(
        spark,
        "feature string, importance double, importance_rank int",
        [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ],
    )


def _drop_training_summary(spark: SparkSession, model: JavaModel) -> None:
    """Remove the model's training summary, which holds a reference to the SparkSession.

    In Spark 4.1 a session that has ever used an Observation cannot be serialized, and scoring
    with a model that still has its summary then fails.
    """
    model._java_obj.setSummary(spark._jvm.scala.Option.empty())


def _require_both_classes(examples: DataFrame) -> ClassCounts:
    counts = ClassCounts.of(examples)
    if not counts.has_both:
        raise SingleClassError(
            f"training needs late and on-time shipments, but {counts.late} of the "
            f"{counts.rows} training rows are late"
        )
    return counts
