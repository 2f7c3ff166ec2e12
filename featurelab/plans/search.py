"""From a pair of applicant tables to a submission: select columns, search a model, keep it, score in batch."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.columns import string_columns
from featurelab.operators import linear, metrics, models, sampling
from featurelab.operators import transforms as T
from featurelab.plans.explorer import feature_catalog, fill_categorical_nulls, load_dataset, require_complete
from featurelab.plans.features import PREPROCESS_COLUMNS, fit_preprocess
from featurelab.session import materialize, output_dir
from featurelab.sources.registry import ModelRegistry
from featurelab.sources.tables import load_table

PENALTIES = (0.01, 1.0, 100.0)
MAX_LEVELS = 11
FITS_AT_ONCE = 4


def mark_dropped(catalog: DataFrame, names: Iterable[str], dropped: bool = True) -> DataFrame:
    """Drop columns of a dataset, or restore them: only their flag in the catalog changes.

    Dropping a dropped column changes nothing. An unknown name raises, and the error names it.
    """
    names = list(names)
    known = {r["name"] for r in catalog.where(F.col("name").isin(names)).select("name").collect()}
    if unknown := sorted(set(names) - known):
        raise ValueError(f"no such columns: {', '.join(unknown)}")
    return catalog.withColumn("isdropped", F.when(F.col("name").isin(names), F.lit(dropped)).otherwise(F.col("isdropped")))


def select_features(catalog: DataFrame, types: Sequence[str] = ("num", "pnum")) -> DataFrame:
    """Add ``position``: the place, by name, among the kept feature columns of these types; null for all others."""
    chosen = (F.col("role") == "feature") & F.col("feature_type").isin(*types) & ~F.col("isdropped")
    place = F.row_number().over(Window.partitionBy(chosen).orderBy(F.col("name").cast("binary")))
    return catalog.withColumn("position", F.when(chosen, place))


def _dataset(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train, test and the feature catalog, with missing text as the level 'Null'."""
    train, test = (load_table(spark, data_dir, f"application_{part}") for part in ("train", "test"))
    found = load_dataset(train, test)
    catalog = feature_catalog(train, found["id"], found["target"], found["task"])
    return fill_categorical_nulls(train), fill_categorical_nulls(test), catalog


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop three applicant columns, restore one, and write train with the numeric columns that are left."""
    train, _, catalog = _dataset(spark, data_dir)
    catalog = mark_dropped(catalog, ["own_car_age", "ext_source_1", "occupation_type"])
    catalog = materialize(select_features(mark_dropped(catalog, ["ext_source_1"], dropped=False)), "feature_catalog")
    columns = [r["name"] for r in catalog.where("position IS NOT NULL").orderBy("position").collect()]
    train.select("sk_id_curr", "target", *columns).write.parquet(f"{output_dir(spark, 'feature_selection')}/train")
    return catalog.select("name", "role", "feature_type", "isdropped", "position")


def prepare_dataset(train: DataFrame) -> PipelineModel:
    """Imputation, scaling and indicator columns of text with few levels, fitted on ``train``, as one ``features`` vector."""
    recipe = fit_preprocess(train)
    texts = string_columns(train.schema)
    levels = train.agg(*[F.count_distinct(c).alias(c) for c in texts]).first()
    shown = [(f"{c}_level{i}", expression) for c in texts if levels[c] <= MAX_LEVELS
             for i, (_, expression) in enumerate(T.fit_one_hot(train, c, MAX_LEVELS))]
    names = [*PREPROCESS_COLUMNS, *(name for name, _ in shown)]
    return PipelineModel(stages=[recipe.then(shown), VectorAssembler(inputCols=names, outputCol="features")])


def search_penalties(rows: DataFrame, penalties: Sequence[float], folds: int = 5) -> DataFrame:
    """Accuracy of a penalised logistic model on each fold: (penalty, fold, accuracy).

    ``rows`` holds ``features``, ``label`` and ``fold``. The fits do not depend on each other, so a few run at once.
    """
    def score(task: tuple[float, int]) -> tuple[float, int, float]:
        penalty, fold = task
        model = models.estimator("logistic", alpha=penalty, l1_ratio=0.0, max_iter=100).fit(rows.where(F.col("fold") != fold))
        hit = (F.col("prediction") == F.col("label")).cast("double")
        return penalty, fold, model.transform(rows.where(F.col("fold") == fold)).agg(F.avg(hit)).first()[0]

    tasks = [(float(p), f) for p in penalties for f in range(folds)]
    with ThreadPool(FITS_AT_ONCE) as pool:
        found = pool.map(inheritable_thread_target(rows.sparkSession)(score), tasks)
    return rows.sparkSession.createDataFrame(found, "penalty double, fold int, accuracy double")


def search_model(train: DataFrame, penalties: Sequence[float] = PENALTIES) -> tuple[PipelineModel, DataFrame, float]:
    """The prepared and refitted model of the best penalty, the scores of all, and that penalty.

    Of penalties with equal accuracy the larger one wins.
    """
    preparation = prepare_dataset(train)
    prepared = preparation.transform(train)
    require_complete(prepared, PREPROCESS_COLUMNS)
    rows = prepared.select("sk_id_curr", "features", F.col("target").cast("double").alias("label"))
    rows = materialize(sampling.balanced_folds(rows, "sk_id_curr", 5, stratify="label"), "search_rows")
    scores = search_penalties(rows, penalties)
    best = scores.groupBy("penalty").agg(F.avg("accuracy").alias("mean")).orderBy(F.desc("mean"), F.desc("penalty")).first()["penalty"]
    model = models.estimator("logistic", alpha=best, l1_ratio=0.0, max_iter=100).fit(rows)
    return PipelineModel(stages=[*preparation.stages, model]), scores, best


def explorer_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the penalty of a default model by five folds and predict the class of every test applicant.

    The feature catalog, the scores of all folds, train with residuals and the submission are written as tables.
    """
    train, test, catalog = _dataset(spark, data_dir)
    model, scores, _ = search_model(train)
    out = output_dir(spark, "model_search")
    summary = Window.partitionBy("penalty")
    (scores.withColumn("mean_accuracy", F.avg("accuracy").over(summary))
     .withColumn("std_accuracy", F.stddev_pop("accuracy").over(summary)).write.parquet(f"{out}/fold_scores"))
    fitted = metrics.add_residuals(model.transform(train), "target", "prediction")
    fitted.select(*train.columns, "residuals").write.parquet(f"{out}/train")
    added = spark.createDataFrame([("residuals", "feature", "num", False)], "name string, role string, feature_type string, isdropped boolean")
    catalog.unionByName(added, allowMissingColumns=True).write.parquet(f"{out}/catalog")
    model.transform(test).select("sk_id_curr", F.col("prediction").cast("int").alias("target")).write.parquet(f"{out}/submission")
    return spark.read.parquet(f"{out}/submission")


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save default models of two penalties, then load each from the registry and score all test applicants.

    Gives ``sk_id_curr``, ``model``, its ``mean_score`` over five folds and the default probability ``score``.
    """
    train, test, _ = _dataset(spark, data_dir)
    registry = ModelRegistry(spark, output_dir(spark, "model_registry"))
    for name, penalty in (("light_penalty", 0.01), ("strong_penalty", 1.0)):
        model, scores, _ = search_model(train, [penalty])
        registry.save(name, model, [r["accuracy"] for r in scores.orderBy("fold").collect()], "accuracy", f"penalty {penalty}")
    out = None
    for saved in registry.models().orderBy("name").collect():
        scored = registry.load(saved["name"]).transform(test).select(
            "sk_id_curr", F.lit(saved["name"]).alias("model"), F.lit(saved["mean_score"]).alias("mean_score"),
            vector_to_array("probability")[1].alias("score"))
        out = scored if out is None else out.unionByName(scored)
    return out


ANNUITY_FEATURES = ("amt_credit", "amt_goods_price", "amt_income_total", "days_birth")
RIDGE_PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0)


def ridge_fold_errors(rows: DataFrame, features: Sequence[str], label: str, penalties: Sequence[float]) -> DataFrame:
    """Root mean squared error of a ridge model on each fold it was not fitted on: (penalty, fold, rmse).

    One aggregate holds what all fits need, and one more pass scores them all.
    """
    shift = linear.shifts(rows, features, label)
    by_fold = {fold: m for (fold,), m in linear.grouped_moments(rows, features, label, ["fold"], shift).items()}
    fitted, held_out, tasks = {}, {}, {}
    for penalty in penalties:
        for fold in by_fold:
            first, *others = (m for f, m in by_fold.items() if f != fold)
            name = f"m{len(tasks)}"
            tasks[name] = (float(penalty), fold)
            fitted[name] = linear.solve_ridge(sum(others, first), features, shift, penalty)
            held_out[name] = (name, F.col("fold") == fold)
    errors = linear.squared_error_sums(rows, label, fitted, held_out)
    found = [(*tasks[name], float((total / n) ** 0.5)) for name, (total, n) in errors.items()]
    return rows.sparkSession.createDataFrame(found, "penalty double, fold int, rmse double")


def regression_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the annuity of every test applicant by a ridge model of its logarithm.

    The test table's own annuity is never read. The errors of all folds, train with residuals in units of the
    annuity, and the submission are written as tables. Training applicants without an annuity are left out.
    """
    train = load_table(spark, data_dir, "application_train").where("amt_annuity IS NOT NULL")
    test = load_table(spark, data_dir, "application_test").select("sk_id_curr", *ANNUITY_FEATURES)
    impute = T.Recipe(steps=T.fit_simple_imputer(train, dict.fromkeys(ANNUITY_FEATURES, "median")))
    recipe = impute.then(T.fit_standard(impute.transform(train), ANNUITY_FEATURES, ddof=0))
    rows = recipe.transform(train).select("sk_id_curr", "amt_annuity", *ANNUITY_FEATURES, F.log1p("amt_annuity").alias("log_annuity"))
    require_complete(rows, ANNUITY_FEATURES)
    rows = materialize(sampling.balanced_folds(rows, "sk_id_curr", 5), "annuity_rows")

    out = output_dir(spark, "annuity_submission")
    errors = ridge_fold_errors(rows, ANNUITY_FEATURES, "log_annuity", RIDGE_PENALTIES)
    summary = Window.partitionBy("penalty")
    (errors.withColumn("mean_rmse", F.avg("rmse").over(summary))
     .withColumn("std_rmse", F.stddev_pop("rmse").over(summary)).write.parquet(f"{out}/fold_scores"))
    best = errors.groupBy("penalty").agg(F.avg("rmse").alias("mean")).orderBy("mean", F.desc("penalty")).first()["penalty"]
    annuity = F.expm1(linear.fit_ridge(rows, ANNUITY_FEATURES, "log_annuity", best).predict())
    fitted = metrics.add_residuals(rows.withColumn("predicted", annuity), "amt_annuity", "predicted")
    train.join(fitted.select("sk_id_curr", "residuals"), "sk_id_curr").write.parquet(f"{out}/train")
    recipe.transform(test).select("sk_id_curr", annuity.alias("amt_annuity")).write.parquet(f"{out}/submission")
    return spark.read.parquet(f"{out}/submission")
