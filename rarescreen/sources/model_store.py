"""Save and load fitted encoders and models using Spark ML's storage layout."""

from __future__ import annotations

import json
from typing import Any, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession

from rarescreen.errors import ModelStoreError, WrongModelKind
from rarescreen.reporting import log
from rarescreen.runtime import create_small_table
from rarescreen.sources.versions import current_version_path, publish_version

Stored = TypeVar("Stored", bound=MLReadable)

_READ_ERRORS = (Py4JJavaError, PySparkException, LookupError, TypeError, ValueError)


class PlainModel(Model, MLReadable, MLWritable):
    """A fitted pipeline stage whose entire ``state`` is persisted as JSON in its metadata."""

    def __init__(self, **state: Any):
        super().__init__()
        # Round-trip through JSON so that the state is identical before saving and after loading.
        self.state: dict[str, Any] = json.loads(json.dumps(state))

    def write(self) -> MLWriter:
        return _PlainModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _PlainModelReader(cls)


class _PlainModelWriter(MLWriter):
    def __init__(self, model: PlainModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        model_cls = type(self._model)
        metadata = {
            "class": f"{model_cls.__module__}.{model_cls.__name__}",
            "state": self._model.state,
        }
        metadata_df = create_small_table(
            self.sparkSession, [[json.dumps(metadata)]], "value string"
        )
        metadata_df.write.text(f"{path}/metadata")


class _PlainModelReader(MLReader):
    def __init__(self, kind: type[PlainModel]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> PlainModel:
        return self._kind(**_read_metadata(self.sparkSession, path)["state"])


def save_model(model: MLWritable, path: str) -> None:
    """Save a fitted model as a new version. The previous one stays current if the save fails."""
    writer = model.write()
    publish_version(writer.sparkSession, path, writer.save)
    log.info("saved a %s to %s", type(model).__name__, path)


def load_model(spark: SparkSession, path: str, kind: type[Stored]) -> Stored:
    """Load the current model, raising if it is missing, unreadable or not of class ``kind``."""
    try:
        version_path = current_version_path(spark, path)
        saved_class_name = _read_metadata(spark, version_path)["class"].rpartition(".")[
            2
        ]
        if saved_class_name != kind.__name__:
            raise WrongModelKind(
                f"{path} holds a {saved_class_name}, not a {kind.__name__}"
            )
        return kind.load(version_path)
    except _READ_ERRORS as exc:
        raise ModelStoreError(f"the model at {path} is missing or unreadable") from exc


def _read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(spark.read.text(f"{path}/metadata").first()[0])
