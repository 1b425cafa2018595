"""The extended model bundle: classifier, effort regressor, slot table and layout.

A bundle is a folder on shared storage, written and read through Spark only:

    manifest/     one-line JSON: feature names, slot count, sigmoids
    classifier/   forest_<k>/ fold forests, one Parquet row per tree
    regressor/    network weights, one Parquet row per array
    slots/        slot table (slot, assignee_id) as Parquet
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from boardlens.ml.forest import CalibratedForest, Forest
from boardlens.ml.regressor import EffortRegressor


def write_json(spark: SparkSession, obj: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(obj),)], "value string").coalesce(1).write.mode(
        "overwrite").text(path)


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


@dataclass
class ExtendedBundle:
    classifier: CalibratedForest
    regressor: EffortRegressor
    slots: DataFrame
    n_slots: int
    feature_names: list

    def score(self, spark: SparkSession, encoded: DataFrame) -> DataFrame:
        """Adds ``risk`` and ``effort_days`` to rows with the base columns and ``slot``."""
        return self.regressor.predict(spark, self.classifier.risk(encoded))

    def save(self, spark: SparkSession, path: str) -> None:
        for k, model in enumerate(self.classifier.forests):
            model.trees.write.mode("overwrite").parquet(f"{path}/classifier/forest_{k}")
        self.regressor.save(spark, f"{path}/regressor")
        self.slots.write.mode("overwrite").parquet(f"{path}/slots")
        write_json(spark, {"feature_names": self.feature_names, "n_slots": self.n_slots,
                           "n_forests": len(self.classifier.forests),
                           "calibrated": self.classifier.calibrated,
                           "sigmoids": self.classifier.sigmoids}, f"{path}/manifest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ExtendedBundle":
        manifest = read_json(spark, f"{path}/manifest")
        forests = [Forest(spark.read.parquet(f"{path}/classifier/forest_{k}"))
                   for k in range(manifest["n_forests"])]
        classifier = CalibratedForest(forests, [tuple(s) for s in manifest["sigmoids"]])
        return cls(classifier, EffortRegressor.load(spark, f"{path}/regressor"),
                   spark.read.parquet(f"{path}/slots"), manifest["n_slots"],
                   manifest["feature_names"])
