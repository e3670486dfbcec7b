"""A persisted logistic regression model over hashed features."""

import uuid
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordsync.sources.storage import Folder, resolve_output_folder, stage

_NUM_FEATURES = 1 << 12
_MAX_ITERATIONS = 20
_REG_PARAM = 0.001
_MODEL_POINTER_FILE = "_model.json"


def _vectorize_tokens(df: DataFrame) -> DataFrame:
    return HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="tokens", outputCol="features"
    ).transform(df)


class TokenClassifier:
    """Predicts the probability that ``label`` is true from the integer array column ``tokens``."""

    def __init__(self, model: LogisticRegressionModel):
        self._model = model

    @classmethod
    def train(cls, examples: DataFrame, path: str | None = None) -> "TokenClassifier":
        """Fit a model and save it to ``path``.

        Examples are deduplicated and weighted by count, so iterations do not scan every row.
        One placeholder example per label is added, so training produces a conservative model
        even when the history is empty or contains only one class.
        """
        weighted_examples = examples.groupBy(
            "tokens", col("label").cast("double").alias("label")
        ).count()
        placeholders = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
            "array(0)", "double(id)", "1L"
        )
        estimator = LogisticRegression(
            weightCol="count",
            maxIter=_MAX_ITERATIONS,
            regParam=_REG_PARAM,
            family="binomial",
        )
        path = resolve_output_folder(examples.sparkSession, path, "model")
        estimator.fit(
            _vectorize_tokens(stage(weighted_examples.union(placeholders), "examples"))
        ).save(path)
        # Reload to drop the fitted model's reference to its SparkSession, which cannot always be serialised for tasks.
        return cls(LogisticRegressionModel.load(path))

    @classmethod
    def stored(
        cls, spark: SparkSession, folder: str, get_examples: Callable[[], DataFrame]
    ) -> "TokenClassifier":
        """Load the model from ``folder``, training and saving one first if none exists."""
        model_dir = Folder(spark, folder)
        pointer = model_dir.read_json(_MODEL_POINTER_FILE)
        if pointer is not None:
            return cls(
                LogisticRegressionModel.load(f"{model_dir.path}/{pointer['name']}")
            )
        name = f"model-{uuid.uuid4().hex}"
        classifier = cls.train(get_examples(), f"{model_dir.path}/{name}")
        # Write the pointer file last, so an interrupted save never publishes a partial model.
        model_dir.create_json(_MODEL_POINTER_FILE, {"name": name})
        return classifier

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return ``df`` with ``tokens`` dropped and the predicted probability (0 to 1) added as ``output_col``."""
        predictions = self._model.transform(_vectorize_tokens(df))
        probability = vector_to_array(col("probability"))[1].alias(output_col)
        return predictions.select(
            *(column for column in df.columns if column != "tokens"), probability
        )
