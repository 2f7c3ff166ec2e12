"""A registry of fitted models: save, list, describe, load and drop them by name.

The registry is a folder. Every save writes the model to a new folder of its own and then adds one row to
the registry's log, a table of one small file for each change. A save that stops half-way adds no row, so
the model saved before it stays current. Dropping a model adds a row too; its files stay where they are.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "name string, version string, changed_ns bigint, metric string, scores array<double>, note string, dropped boolean"


class ModelRegistry:
    """Named, fitted ``PipelineModel`` objects in a shared folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(f"{self.path}/log")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _add(self, *row) -> None:
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.path}/log")

    def save(self, name: str, model: PipelineModel, scores: Sequence[float], metric: str, note: str = "") -> str:
        """Save ``model`` as the current one of its name, with its score on each fold. Returns the version."""
        version = uuid.uuid4().hex
        model.save(f"{self.path}/models/{version}")
        self._add(name, version, time.time_ns(), metric, [float(s) for s in scores], note, False)
        return version

    def models(self) -> DataFrame:
        """The current models: name, version, metric, mean and population deviation of the scores, and note."""
        last = self._log().groupBy("name").agg(F.max(F.struct("changed_ns", "version", "metric", "scores", "note", "dropped")).alias("m"))
        mean = F.aggregate("scores", F.lit(0.0), lambda a, x: a + x) / F.size("scores")
        squares = F.aggregate("scores", F.lit(0.0), lambda a, x: a + (x - F.col("mean_score")) * (x - F.col("mean_score")))
        return (last.select("name", "m.*").where("NOT dropped").withColumn("mean_score", mean)
                .withColumn("std_score", F.sqrt(squares / F.size("scores")))
                .select("name", "version", "metric", "mean_score", "std_score", "note"))

    def describe(self, name: str) -> dict:
        """The row of :meth:`models` for one name; an unknown or dropped name raises."""
        found = self.models().where(F.col("name") == name).first()
        if found is None:
            raise KeyError(f"no model named {name!r}")
        return found.asDict()

    def load(self, name: str) -> PipelineModel:
        return PipelineModel.load(f"{self.path}/models/{self.describe(name)['version']}")

    def drop(self, name: str) -> None:
        """Take a model off the list. Saving under its name again brings the name back."""
        self._add(name, self.describe(name)["version"], time.time_ns(), None, None, None, True)
