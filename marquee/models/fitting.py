"""Helpers to train, save and score linear models with categorical and numeric features."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string

from marquee.functions.text import parse_genres
from marquee.sources.tables import Source
from marquee.storage.scratch import materialize, new_scratch_path

# L2 regularisation strength: shrinks coefficients toward 0 with the weight of about this many rows.
PRIOR_ROWS = 4.0


@dataclass(frozen=True)
class FeatureColumns:
    """The names of a model's categorical and numeric input columns."""

    categories: Collection[str] = ()
    numbers: Collection[str] = ()

    def encoders(self) -> list[Estimator | Transformer]:
        """Return the stages that build the feature vector. Unseen categories have no effect."""
        index_cols = [f"{name}_index" for name in self.categories]
        one_hot_cols = [f"{name}_flags" for name in self.categories]
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, *self.numbers], outputCol="features"
        )
        if not self.categories:
            return [assembler]
        indexer = StringIndexer(
            inputCols=list(self.categories),
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        )
        return [
            indexer,
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            assembler,
        ]


def as_categories(columns: Mapping[str, Column]) -> dict[str, Column]:
    """Format the columns as non-empty strings, treating null as a separate category."""
    return {name: format_string("=%s", column) for name, column in columns.items()}


def get_primary_genres(source: Source, *columns: str) -> DataFrame:
    """Return each ``movie_id`` with its first parsed genre and the requested columns."""
    movies = source.read("movie", "genre", *columns, movie_id="id")
    return movies.withColumn("genre", parse_genres("genre")[0])


def logistic(penalty: float) -> Estimator:
    """Return an L2-regularised binary logistic regression estimator."""
    return LogisticRegression(family="binomial", regParam=penalty)


def save_and_transform(
    model: PipelineModel, df: DataFrame, output: str | None
) -> DataFrame:
    """Save the model to a new directory, reload it and transform ``df`` with the reloaded model."""
    path = output or new_scratch_path(df.sparkSession, "model")
    model.save(path)
    return PipelineModel.load(path).transform(df)


def fit_and_score(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: FeatureColumns,
    estimator_factory: Callable[[float], Estimator],
    output: str | None,
) -> DataFrame:
    """Fit a model to ``label`` in ``train_df`` and add ``expected`` predictions to ``scoring_df``.

    Identical training rows are aggregated into one weighted row, so duplicates add no cost per
    iteration. ``estimator_factory`` takes the ridge penalty, which decreases as the training set
    grows. If all labels are equal, the saved model predicts that label; with no labels, it
    predicts 0.
    """
    weighted_df = train_df.groupBy(
        *features.categories, *features.numbers, "label"
    ).count()
    weighted_df = materialize(weighted_df, "training")
    row_count, min_label, max_label = weighted_df.agg(
        F.sum("count"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        constant_sql = f"SELECT *, double({min_label or 0}) AS prediction FROM __THIS__"
        stages = [SQLTransformer(statement=constant_sql)]
    else:
        stages = [
            *features.encoders(),
            estimator_factory(PRIOR_ROWS / row_count).setWeightCol("count"),
        ]
    scored = save_and_transform(
        Pipeline(stages=stages).fit(weighted_df), scoring_df, output
    )
    if "probability" in scored.columns:
        return scored.withColumn("expected", vector_to_array(col("probability"))[1])
    return scored.withColumn("expected", col("prediction"))
