"""Feature selection, the model search and the model registry."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from featurelab.operators.transforms import Recipe
from featurelab.plans import search
from featurelab.sources.registry import ModelRegistry


def test_registry_saves_lists_loads_and_drops(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    assert registry.models().count() == 0
    first, second = (PipelineModel(stages=[Recipe(steps=[("y", f"x * {k}")])]) for k in (2, 3))
    registry.save("double", first, [0.5, 0.7], "accuracy")
    registry.save("other", first, [0.1], "accuracy")
    old = registry.describe("double")
    assert (old["mean_score"], old["std_score"]) == (pytest.approx(0.6), pytest.approx(0.1))
    registry.save("double", second, [0.9], "accuracy", note="better")
    rows = spark.createDataFrame([(5,)], "x int")
    assert registry.load("double").transform(rows).first()["y"] == 15
    registry.drop("double")
    assert [r["name"] for r in registry.models().collect()] == ["other"]
    with pytest.raises(KeyError, match="double"):
        registry.load("double")
    registry.save("double", first, [0.2], "accuracy")
    assert registry.load("double").transform(rows).first()["y"] == 10


def test_a_save_that_stops_leaves_the_model_before_it(spark, tmp_path):
    class Stops:
        def save(self, path):
            raise OSError("the disk is full")

    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    version = registry.save("m", PipelineModel(stages=[Recipe(steps=[("y", "x")])]), [1.0], "accuracy")
    with pytest.raises(OSError):
        registry.save("m", Stops(), [1.0], "accuracy")
    assert registry.describe("m")["version"] == version


def test_dropped_columns_lose_their_place_only(spark):
    rows = [("id", "id", "num", False), ("b", "feature", "num", False), ("a", "feature", "pnum", False), ("t", "feature", "cat", False)]
    catalog = spark.createDataFrame(rows, "name string, role string, feature_type string, isdropped boolean")

    def places(c):
        return {r["name"]: r["position"] for r in search.select_features(c).collect()}

    assert places(catalog) == {"id": None, "a": 1, "b": 2, "t": None}
    dropped = search.mark_dropped(search.mark_dropped(catalog, ["a"]), ["a"])
    assert places(dropped) == {"id": None, "a": None, "b": 1, "t": None}
    assert places(search.mark_dropped(dropped, ["a"], dropped=False)) == places(catalog)
    with pytest.raises(ValueError, match="nothing"):
        search.mark_dropped(catalog, ["a", "nothing"])


def test_search_predicts_every_applicant_at_majority_accuracy(spark, small_dir):
    train = search._dataset(spark, small_dir)[0]
    _, scores, best = search.search_model(train)
    assert scores.count() == 15
    majority = train.agg(F.greatest(F.avg("target"), 1 - F.avg("target"))).first()[0]
    assert scores.where(F.col("penalty") == best).agg(F.avg("accuracy")).first()[0] >= majority - 0.005


def test_selection_of_applicant_columns(spark, small_dir):
    found = {r["name"]: r for r in search.feature_selection(spark, small_dir).collect()}
    assert {n for n, r in found.items() if r["isdropped"]} == {"own_car_age", "occupation_type"}
    places = [(r["position"], n) for n, r in found.items() if r["position"]]
    assert [n for _, n in sorted(places)] == sorted(n for _, n in places)
    assert found["ext_source_1"]["position"] and not found["target"]["position"]


def test_annuities_of_test_applicants_are_near(spark, mid_dir):
    made = search.regression_submission(spark, mid_dir)
    test = spark.read.parquet(f"{mid_dir}/application_test.parquet")
    assert made.count() == test.count() and made.where("amt_annuity IS NULL").count() == 0
    true = test.where("amt_annuity IS NOT NULL").select("sk_id_curr", F.col("amt_annuity").alias("true"))
    gap = F.log1p("amt_annuity") - F.log1p("true")
    assert made.join(true, "sk_id_curr").agg(F.sqrt(F.avg(gap * gap))).first()[0] <= 0.45
