"""The hazard-type classifier as a ``pyspark.ml`` Estimator and Model.

``HazardClassifier.fit(df)`` prepares the rows (drop unusable ones, seeded
50/25/25 split, tokenize, pad), trains with distributed mini-batch AdamW and
early stopping on the validation loss, and returns a
``HazardClassifierModel``. The model's ``transform`` adds the predicted class
and its probability with the shuffle-free Arrow predictor, so it fits in an
MLlib ``Pipeline`` next to other stages. ``save`` writes a numbered version
through the model registry.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasSeed
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.operators import prepare as prep
from claimsift.operators.model import LinearTextModel, ModelSettings


class _HazardParams(HasLabelCol, HasPredictionCol, HasSeed):
    idCol = Param(Params._dummy(), "idCol", "unique row id column", TypeConverters.toString)
    textCol = Param(Params._dummy(), "textCol", "narrative text column", TypeConverters.toString)
    scoreCol = Param(Params._dummy(), "scoreCol", "probability of the predicted class", TypeConverters.toString)
    maxEpochs = Param(Params._dummy(), "maxEpochs", "most training epochs", TypeConverters.toInt)
    patience = Param(Params._dummy(), "patience", "epochs without a lower val loss before stopping",
                     TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "rows per mini-batch", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "AdamW learning rate", TypeConverters.toFloat)
    weightDecay = Param(Params._dummy(), "weightDecay", "decoupled weight decay", TypeConverters.toFloat)
    dropout = Param(Params._dummy(), "dropout", "feature dropout rate", TypeConverters.toFloat)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            idCol="example_id", textCol="text", labelCol="target_class", predictionCol="prediction",
            scoreCol="score", maxEpochs=20, patience=2, batchSize=16, learningRate=0.4, weightDecay=0.01,
            dropout=0.2, seed=prep.SEED,
        )


class HazardClassifier(Estimator, _HazardParams):
    """Estimator for the linear hazard-type classifier over a word vocabulary."""

    @keyword_only
    def __init__(self, vocabulary: DataFrame | None = None, **kwargs) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self._set(**self._input_kwargs_without_vocabulary())

    def _input_kwargs_without_vocabulary(self) -> dict:
        return {k: v for k, v in self._input_kwargs.items() if k != "vocabulary"}

    def _fit(self, dataset: DataFrame) -> HazardClassifierModel:
        from claimsift.operators.fitting import fit_linear
        from claimsift.operators.train import TrainSettings
        from claimsift.plans.training import fitted_model

        if self.vocabulary is None:
            raise ValueError("HazardClassifier needs a vocabulary DataFrame (token, token_id)")
        spark = dataset.sparkSession
        rows = dataset.select(
            F.col(self.getOrDefault("idCol")).alias("example_id"),
            F.col(self.getOrDefault("textCol")).alias("text"),
            F.col(self.getOrDefault("labelCol")).cast("long").alias("target_class"),
        )
        k = prep.require_valid_classes(rows)
        prepared = prep.prepare_training_examples(rows, self.vocabulary, seed=self.getOrDefault("seed"))
        settings = TrainSettings(
            num_classes=k,
            vocab_size=int(self.vocabulary.agg(F.max("token_id")).first()[0]) + 1,
            batch_size=self.getOrDefault("batchSize"),
            learning_rate=self.getOrDefault("learningRate"),
            weight_decay=self.getOrDefault("weightDecay"),
            dropout=self.getOrDefault("dropout"),
            seed=self.getOrDefault("seed"),
        )
        fit = fit_linear(spark, prepared.examples, settings, self.getOrDefault("maxEpochs"),
                         self.getOrDefault("patience"))
        prepared.examples.unpersist()
        model = HazardClassifierModel(fitted_model(spark, fit.params, settings, self.vocabulary,
                                                   "models:/unregistered/0"), fit.history)
        return self._copyValues(model)


class HazardClassifierModel(Model, _HazardParams):
    """A fitted classifier: adds the predicted class and its probability to a DataFrame."""

    def __init__(self, text_model: LinearTextModel, history: list | None = None) -> None:
        super().__init__()
        self.text_model = text_model
        self.history = history or []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predictor = self.text_model.predict_text(dataset.sparkSession)
        pred = predictor(F.col(self.getOrDefault("textCol")))
        return dataset.withColumn("_p", pred).withColumns(
            {self.getOrDefault("predictionCol"): F.col("_p.label"), self.getOrDefault("scoreCol"): F.col("_p.score")}
        ).drop("_p")

    def save(self, registry: str, name: str, version: int | None = None) -> DataFrame:
        """Write the model as ``models:/name/version`` (the next free version by default)."""
        from claimsift.operators.registry import model_uri, next_version, save_model

        spark = self.text_model.vocabulary.sparkSession
        version = version or next_version(spark, registry, name)
        uri = model_uri(name, version)
        s = self.text_model.settings
        settings = ModelSettings(uri, s.num_classes, s.max_length, s.bos_id, s.pad_id, s.eos_id, s.unk_id,
                                 s.features, s.bias)
        weights = self.text_model.weights.select(F.lit(uri).alias("model_uri"), "token_id", "class_id", "weight")
        return save_model(spark, LinearTextModel(settings, self.text_model.vocabulary, weights), registry, name,
                          version)
