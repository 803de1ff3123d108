"""The classifier as a ``pyspark.ml`` estimator, for use on its own or in MLlib's pipelines and tuning tools."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasSeed, HasValidationIndicatorCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.model.batches import BATCHES_PER_EPOCH
from sensorframe.model.example_set import ExampleSet
from sensorframe.model.network import Network
from sensorframe.model.scoring import predict
from sensorframe.model.training import DEFAULT_SEED, train
from sensorframe.model.weights import load_network, save_network
from sensorframe.schemas import N_CLASSES
from sensorframe.settings import TrainingSettings, Windowing


class ActivityClassifier(
    Estimator,
    HasSeed,
    HasValidationIndicatorCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Trains the recurrent network on examples that have a key, a ``label`` and the four channels.

    Invalid examples are dropped and counted. Rows flagged in ``validationIndicatorCol`` are held out from training
    and evaluated after every epoch.
    """

    epochs = Param(
        Params._dummy(),
        "epochs",
        "passes over the training examples",
        TypeConverters.toInt,
    )
    batchesPerEpoch = Param(
        Params._dummy(),
        "batchesPerEpoch",
        "updates in each epoch",
        TypeConverters.toInt,
    )
    learningRate = Param(
        Params._dummy(), "learningRate", "Adam's step size", TypeConverters.toFloat
    )
    dropoutRate = Param(
        Params._dummy(),
        "dropoutRate",
        "dropout between the LSTM layers",
        TypeConverters.toFloat,
    )
    widths = Param(
        Params._dummy(),
        "widths",
        "units of the linear and three LSTM layers",
        TypeConverters.toListInt,
    )
    windowSize = Param(
        Params._dummy(),
        "windowSize",
        "samples in each channel of an example",
        TypeConverters.toInt,
    )
    numClasses = Param(
        Params._dummy(), "numClasses", "number of classes", TypeConverters.toInt
    )

    def __init__(self, **params: Any) -> None:
        super().__init__()
        defaults = TrainingSettings()
        self._setDefault(
            epochs=defaults.epochs,
            batchesPerEpoch=BATCHES_PER_EPOCH,
            learningRate=defaults.learning_rate,
            dropoutRate=defaults.dropout_rate,
            widths=defaults.widths,
            windowSize=Windowing.size,
            numClasses=N_CLASSES,
            seed=DEFAULT_SEED,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> ActivityModel:
        get_param = self.getOrDefault
        settings = TrainingSettings(
            epochs=get_param("epochs"),
            learning_rate=get_param("learningRate"),
            dropout_rate=get_param("dropoutRate"),
        ).with_widths(*get_param("widths"))
        has_validation = self.isSet("validationIndicatorCol")
        is_held_out = (
            F.col(get_param("validationIndicatorCol")).eqNullSafe(True)
            if has_validation
            else F.lit(False)
        )
        with ExampleSet.usable(
            dataset, get_param("windowSize"), get_param("numClasses")
        ).cached() as valid_examples:
            result = train(
                valid_examples.where(~is_held_out),
                settings,
                validation=(
                    valid_examples.where(is_held_out) if has_validation else None
                ),
                seed=get_param("seed"),
                n_batches=get_param("batchesPerEpoch"),
            )
            return ActivityModel(
                result.network,
                result.history(),
                n_dropped=dataset.count() - valid_examples.rows.count(),
            )


class ActivityModel(Model, MLReadable, MLWritable):
    """A trained ``network``. ``transform`` replaces each window's channels with its ``logits`` and ``prediction``.

    ``history`` rows follow ``training.HISTORY_SCHEMA``, and ``n_dropped`` is the number of invalid examples dropped.
    """

    def __init__(
        self,
        network: Network,
        history: Sequence[Mapping[str, Any]] = (),
        n_dropped: int = 0,
    ) -> None:
        super().__init__()
        self.network = network
        self.history = list(history)
        self.n_dropped = n_dropped

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(dataset, self.network)

    def write(self) -> MLWriter:
        """Return the ``MLWriter`` used by ``save``."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the ``MLReader`` used by ``load``."""
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: ActivityModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        summary = {"history": self.model.history, "n_dropped": self.model.n_dropped}
        DefaultParamsWriter.saveMetadata(
            self.model, path, self.sparkSession, {"summary": summary}
        )
        save_network(self.sparkSession, self.model.network, f"{path}/weights")


class _ModelReader(MLReader):
    def load(self, path: str) -> ActivityModel:
        summary = DefaultParamsReader.loadMetadata(path, self.sparkSession)["summary"]
        return ActivityModel(
            load_network(self.sparkSession, f"{path}/weights"), **summary
        )
