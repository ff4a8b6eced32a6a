"""The training stage: tuned regression forest and tree for sale price.

Training reads a written feature table, so the format and feature plans never
run again inside the many model fits. ``train_and_select`` always trains; the
jobs that look at one part of it (parameters, predictions, scores, a saved model)
use the models of the latest training on the same landing tables if there is one.
The split and the folds come from a hash of the listing id, so they do not
depend on partitioning and every row of a listing falls on the same side.
Indexers are fitted on training rows only, unseen values get their own index,
and the number of tree bins always covers the largest category set.

Models are stored under ``<models>/<name>/<version>`` with a small registry
table next to them; run records are appended to a ``runs`` table.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from decimal import Decimal
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.plans import features as FE
from parcela.plans import presets as P
from parcela.session import fresh_workspace, workspace
from parcela.sources.zones import stored_table, zone_read, zone_write

FOREST = "random_forest"
TREE = "decision_tree"
MODEL_ZONE = "models"
REGISTRY = "_registry"
RUNS_COLLECTION = "runs"
CV_COLLECTION = "cv_metrics"
SEED = 42
# So many fits run side by side, fewer if their training rows are more than so many in all: each fit keeps its own copy.
CV_PARALLELISM = 8
ROWS_AT_ONCE = 10_000_000
METRICS_SCHEMA = "model string, num_trees int, max_depth int, avg_rmse double"
# Training rows are spread over at least so many partitions, and one more for every so many rows.
LEAST_PARTITIONS = 8
PARTITION_ROWS = 500_000


# ------------------------------------------------------------------ split

def split_columns(df: DataFrame, id_col: str = P.ID, seed: int = P.SPLIT_SEED,
                  train_percent: int = P.TRAIN_PERCENT, folds: int = P.FOLDS) -> DataFrame:
    """Adds ``train`` and ``fold`` from the first 8 hex digits of md5('<seed>:<id>')."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string"))), 1, 8), 16, 10).cast("bigint")
    train = (h % 100) < train_percent
    fold = F.when(train, (F.floor(h / 100) % folds).cast("int"))
    return df.withColumn("train", train).withColumn("fold", fold)


def complete_rows(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with every numeric feature present, and a one-row count of the others."""
    ok = None
    for c in P.NUMERIC_FEATURES:
        ok = F.col(c).isNotNull() if ok is None else ok & F.col(c).isNotNull()
    skipped = features.agg(F.count_if(~ok).alias("skipped"))
    return features.where(ok), skipped


# --------------------------------------------------------------- pipeline

def indexed(c: str) -> str:
    return f"{c}_indexed"


def indexer() -> StringIndexer:
    return StringIndexer(
        inputCols=P.CATEGORICAL_FEATURES,
        outputCols=[indexed(c) for c in P.CATEGORICAL_FEATURES],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )


def assembler() -> VectorAssembler:
    return VectorAssembler(
        inputCols=P.NUMERIC_FEATURES + [indexed(c) for c in P.CATEGORICAL_FEATURES],
        outputCol="features",
        handleInvalid="error",
    )


def max_bins(train: DataFrame) -> int:
    """At least the minimum, and one more than the largest category count (for unseen values)."""
    largest = train.agg(*[F.count_distinct(c).alias(c) for c in P.CATEGORICAL_FEATURES]).first()
    return max(P.MIN_BINS, max(int(v or 0) for v in largest) + 1)


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(P.LABEL).cast("double"))


def forest(num_trees: int = 10, max_depth: int = 5, bins: int = P.MIN_BINS) -> RandomForestRegressor:
    """A forest that remembers each row's node, so that no level walks the trees again from their roots."""
    return RandomForestRegressor(labelCol="label", featuresCol="features", numTrees=num_trees, maxDepth=max_depth,
                                 maxBins=bins, seed=SEED, cacheNodeIds=True, checkpointInterval=-1)


def tree(max_depth: int = 5, bins: int = P.MIN_BINS) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(labelCol="label", featuresCol="features", maxDepth=max_depth,
                                 maxBins=bins, seed=SEED)


def pipeline(regressor) -> Pipeline:
    return Pipeline(stages=[indexer(), assembler(), regressor])


def rmse(predictions: DataFrame) -> float:
    return RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse").evaluate(predictions)


# -------------------------------------------------------------- data sets

@dataclass
class ModelData:
    """Model-ready rows of one stored feature table, and its split."""

    rows: DataFrame
    skipped: DataFrame
    train: DataFrame
    test: DataFrame


def split_features(features: DataFrame) -> ModelData:
    rows, skipped = complete_rows(features)
    rows = with_label(split_columns(rows))
    return ModelData(rows=rows, skipped=skipped, train=rows.where("train"), test=rows.where("NOT train"))


def model_data(spark: SparkSession, landing: str) -> ModelData:
    """The feature table, written to a folder of this run so that no other job rewrites it, and split."""
    features = FE.build_feature_table(spark, landing)
    return split_features(FE.store_features(spark, features, fresh_workspace(spark, "training")))


def record_skipped(data: ModelData, root: str, job: str) -> None:
    """Writes how many feature rows a job left out for want of a numeric feature."""
    zone_write(data.skipped, root, MODEL_ZONE, f"skipped_rows/{job}", mode="overwrite")


def arranged(rows: DataFrame) -> DataFrame:
    """The rows in an order and number of partitions that depend on the rows alone.

    A forest draws its samples by partition and position, so otherwise the same
    seed would give another model under other session settings.
    """
    partitions = max(LEAST_PARTITIONS, math.ceil(rows.count() / PARTITION_ROWS))
    return rows.repartition(partitions, *rows.columns).sortWithinPartitions(*rows.columns)


# --------------------------------------------------------------- searches

def grids(bins: int) -> list[tuple[str, object, list]]:
    rf = forest(bins=bins)
    dt = tree(bins=bins)
    rf_grid = ParamGridBuilder().addGrid(rf.numTrees, P.FOREST_TREES).addGrid(rf.maxDepth, P.FOREST_DEPTHS).build()
    dt_grid = ParamGridBuilder().addGrid(dt.maxDepth, P.TREE_DEPTHS).build()
    return [(FOREST, rf, rf_grid), (TREE, dt, dt_grid)]


@dataclass
class Search:
    """Cross-validation results, and the best model of each kind fitted on all training rows."""

    metrics: list[tuple[str, int | None, int, float]]
    models: dict[str, PipelineModel]

    @property
    def best(self) -> dict[str, tuple[int | None, int, float]]:
        """Trees, depth and RMSE of each kind's best grid point; the first of equals."""
        return {
            kind: min((m[1:] for m in self.metrics if m[0] == kind), key=lambda point: point[2]) for kind in (FOREST, TREE)
        }


def fits_at_once(rows: int) -> int:
    """How many models to fit side by side on so many rows each; two at least, so that one works while the other waits."""
    return max(2, min(CV_PARALLELISM, ROWS_AT_ONCE // max(rows, 1)))


def cross_validate_models(data: ModelData) -> Search:
    """Five-fold grid search on RMSE per model kind, folds fixed by the listing hash, then refit.

    Features are assembled once from all training rows and shared by every
    fold, grid point and kind. Only they are kept in memory during the fits.
    """
    train = arranged(data.train).persist()
    prep = Pipeline(stages=[indexer(), assembler()]).fit(train)
    assembled = prep.transform(train).select("features", "label", "fold").persist()
    searches = grids(max_bins(train))
    parallelism = fits_at_once(assembled.count())
    train.unpersist()

    def score(task) -> float:
        regressor, params, fold = task
        model = regressor.fit(assembled.where(F.col("fold") != fold), params)
        return rmse(model.transform(assembled.where(F.col("fold") == fold)))

    points = [(kind, regressor, params) for kind, regressor, grid in searches for params in grid]
    with ThreadPool(parallelism) as pool:
        scores = pool.map(score, [(regressor, params, k) for _, regressor, params in points for k in range(P.FOLDS)])
    metrics = []
    for i, (kind, _, params) in enumerate(points):
        values = {param.name: value for param, value in params.items()}
        mean = sum(scores[i * P.FOLDS : (i + 1) * P.FOLDS]) / P.FOLDS
        metrics.append((kind, values.get("numTrees"), values["maxDepth"], float(mean)))
    search = Search(metrics, {})
    for kind, regressor, _ in searches:
        best = next(params for metric, (k, _, params) in zip(metrics, points) if k == kind and metric[1:] == search.best[kind])
        search.models[kind] = PipelineModel([*prep.stages, regressor.fit(assembled, best)])
    assembled.unpersist()
    return search


def predictions(search: Search, data: ModelData) -> DataFrame:
    parts = []
    for kind in (FOREST, TREE):
        scored = search.models[kind].transform(data.test)
        parts.append(scored.select(F.lit(kind).alias("model"), P.ID, F.col("label").alias("price"), "prediction"))
    return parts[0].unionByName(parts[1])


def rmse_table(preds: DataFrame) -> DataFrame:
    return preds.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("price") - F.col("prediction"), 2))).alias("rmse"),
    )


def choose(scores: dict[str, float]) -> str:
    """The model with the lower score; a tie goes to the tree."""
    return min((TREE, FOREST), key=lambda k: (scores[k], 0 if k == TREE else 1))


# ------------------------------------------------------------- training runs

@dataclass
class Training:
    """One training on one feature table: its rows, tuned models, and the winner on test rows."""

    data: ModelData
    search: Search
    scores: dict[str, float]

    @property
    def winner(self) -> str:
        return choose(self.scores)


def train(features: DataFrame) -> Training:
    """Tunes both kinds of model on a stored feature table and scores them on its test rows."""
    data = split_features(features)
    search = cross_validate_models(data)
    return Training(data, search, {r["model"]: float(r["rmse"]) for r in rmse_table(predictions(search, data)).collect()})


def keep_training(spark: SparkSession, training: Training, folder: str, state: str) -> None:
    """Writes the models and figures of a training below ``folder``; the entry that names them comes last."""
    for kind, model in training.search.models.items():
        model.write().save(f"{folder}/{kind}")
    spark.createDataFrame(training.search.metrics, METRICS_SCHEMA).write.parquet(f"{folder}/metrics")
    spark.createDataFrame(list(training.scores.items()), "model string, rmse double").write.parquet(f"{folder}/scores")
    entry = spark.createDataFrame([(state, folder)], "state string, folder string").withColumn("at", F.current_timestamp())
    entry.write.mode("append").parquet(workspace(spark, "trainings"))


def new_training(spark: SparkSession, landing: str) -> Training:
    """Trains on the landing tables and keeps the result for the jobs that use it."""
    state, folder = P.landing_state(spark, landing), fresh_workspace(spark, "training")
    training = train(FE.store_features(spark, FE.build_feature_table(spark, landing), folder))
    keep_training(spark, training, folder, state)
    return training


def latest_training(spark: SparkSession, landing: str) -> Training:
    """The latest training on the landing tables as they are now; a new one if there is none."""
    kept = stored_table(spark, workspace(spark, "trainings"))
    entry = kept and kept.where(F.col("state") == P.landing_state(spark, landing)).orderBy(F.desc("at")).first()
    if not entry:
        return new_training(spark, landing)
    folder = entry["folder"]
    metrics = [tuple(row) for row in spark.read.parquet(f"{folder}/metrics").collect()]
    order = {(kind, *point): i for i, (kind, point) in enumerate(
        [(FOREST, (t, d)) for t in P.FOREST_TREES for d in P.FOREST_DEPTHS] + [(TREE, (None, d)) for d in P.TREE_DEPTHS])}
    metrics.sort(key=lambda metric: order.get(metric[:3], len(order)))
    models = {kind: PipelineModel.load(f"{folder}/{kind}") for kind in (FOREST, TREE)}
    data = split_features(zone_read(spark, folder, FE.EXPLOITATION_ZONE, FE.FEATURE_COLLECTION))
    scores = {row["model"]: row["rmse"] for row in spark.read.parquet(f"{folder}/scores").collect()}
    return Training(data, Search(metrics, models), scores)


# ---------------------------------------------------------- model registry

def registry_path(root: str) -> str:
    return f"{root}/{MODEL_ZONE}/{REGISTRY}"


def registry(spark: SparkSession, root: str) -> DataFrame | None:
    return stored_table(spark, registry_path(root))


def save_model_version(spark: SparkSession, model: PipelineModel, root: str, name: str) -> int:
    """Stores a fitted model as the next version of ``name``; older versions stay readable."""
    reg = registry(spark, root)
    last = 0
    if reg is not None:
        last = reg.where(F.col("name") == name).agg(F.max("version")).first()[0] or 0
    version = int(last) + 1
    path = f"{root}/{MODEL_ZONE}/{name}/{version}"
    model.write().overwrite().save(path)
    entry = spark.createDataFrame([(name, version, path)], "name string, version int, path string")
    entry.write.mode("append").parquet(registry_path(root))
    return version


def load_model_version(spark: SparkSession, root: str, name: str, version: int) -> PipelineModel:
    reg = registry(spark, root)
    hit = None
    if reg is not None:
        hit = reg.where((F.col("name") == name) & (F.col("version") == version)).select("path").first()
    if hit is None:
        raise LookupError(f"no stored model {name!r} version {version}")
    return PipelineModel.load(hit["path"])


def decimal_text(value: float) -> str:
    """A number as plain decimal text (no exponent), exact to the float's shortest form."""
    text = repr(value)
    if "e" in text or "E" in text:
        text = format(Decimal(text), "f")
    return text


def log_run_rows(spark: SparkSession, root: str, params: dict, metrics: dict) -> str:
    """Appends one run's parameters and metrics as rows of the runs table; returns the run id."""
    run_id = uuid.uuid4().hex
    rows = [(run_id, "param", k, str(v)) for k, v in params.items()]
    rows += [(run_id, "metric", k, decimal_text(float(v))) for k, v in metrics.items()]
    df = spark.createDataFrame(rows, "run_id string, kind string, key string, value string")
    zone_write(df, root, MODEL_ZONE, RUNS_COLLECTION, mode="append")
    return run_id


def record_run(spark: SparkSession, training: Training, root: str) -> str:
    """Appends the run record of a training; returns the run id."""
    best, scores = training.search.best, training.scores
    return log_run_rows(
        spark, root,
        {"rf_num_trees": best[FOREST][0], "rf_max_depth": best[FOREST][1], "dt_max_depth": best[TREE][1],
         "best_model": training.winner},
        {"rf_rmse": scores[FOREST], "dt_rmse": scores[TREE]},
    )


def save_winner(spark: SparkSession, training: Training, root: str) -> int:
    return save_model_version(spark, training.search.models[training.winner], root, P.MODEL_NAME)


def publish(spark: SparkSession, training: Training, root: str) -> DataFrame:
    """Saves the winner, the run record, the search metrics and the count of skipped rows; one row per model."""
    metrics = spark.createDataFrame(training.search.metrics, METRICS_SCHEMA)
    zone_write(metrics, root, MODEL_ZONE, CV_COLLECTION, mode="overwrite")
    save_winner(spark, training, root)
    record_run(spark, training, root)
    record_skipped(training.data, root, "train_and_select")
    rows = [
        (kind, *training.search.best[kind], training.scores[kind], kind == training.winner) for kind in (FOREST, TREE)
    ]
    return spark.createDataFrame(
        rows, "model string, num_trees int, max_depth int, cv_rmse double, test_rmse double, best boolean"
    )


def score_with(model: PipelineModel, features: DataFrame, *columns: str) -> DataFrame:
    """Price and prediction of every row with all numeric features; unseen categories are scored as such."""
    rows, _ = complete_rows(features)
    return model.transform(with_label(rows)).select(P.ID, *columns, F.col("label").alias("price"), "prediction")


# ---------------------------------------------------------------------- jobs

def train_test_split(spark: SparkSession, landing: str) -> DataFrame:
    ids = FE.build_feature_table(spark, landing).select(P.ID).dropDuplicates()
    return split_columns(ids)


def index_categories(spark: SparkSession, landing: str) -> DataFrame:
    """Category indexes learnt on training rows, with each value's training count."""
    return category_indexes(model_data(spark, landing).train)


def category_indexes(train: DataFrame) -> DataFrame:
    """``column, value, count, index`` of the values of the categorical columns: the most frequent first, ties by text."""
    model: StringIndexerModel = indexer().fit(train)
    labels = [
        (c, v, i) for c, values in zip(P.CATEGORICAL_FEATURES, model.labelsArray) for i, v in enumerate(values)
    ]
    index = train.sparkSession.createDataFrame(labels, "column string, value string, index int")
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in P.CATEGORICAL_FEATURES])
    counts = train.select(F.inline(pairs)).where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.join(index, ["column", "value"]).select("column", "value", "count", "index")


def assembled_rows(data: ModelData) -> DataFrame:
    """Every model-ready row with its feature vector, indexes learnt on the training rows."""
    prep = Pipeline(stages=[indexer(), assembler()]).fit(data.train)
    return prep.transform(data.rows).select(P.ID, vector_to_array("features").alias("features"), "label")


def assemble_features(spark: SparkSession, landing: str) -> DataFrame:
    """Feature vectors of the feature table; how many rows were left out goes to the model zone."""
    data = model_data(spark, landing)
    record_skipped(data, P.zones(spark, landing), "assemble_features")
    return assembled_rows(data)


def fit_and_keep(spark: SparkSession, landing: str, make, kind: str) -> tuple[PipelineModel, float]:
    """Fits the regressor that ``make`` gives for a number of bins, and gives the model and its training RMSE.

    The model becomes the next version named ``kind``, from which ``score_new_listings`` can predict.
    """
    rows = arranged(model_data(spark, landing).train).persist()
    model = pipeline(make(max_bins(rows))).fit(rows)
    save_model_version(spark, model, P.zones(spark, landing), kind)
    score = float(rmse(model.transform(rows)))
    rows.unpersist()
    return model, score


def fit_decision_tree(spark: SparkSession, landing: str, max_depth: int = 5) -> DataFrame:
    model, score = fit_and_keep(spark, landing, lambda bins: tree(max_depth, bins), TREE)
    fitted = model.stages[-1]
    return spark.createDataFrame(
        [(max_depth, int(fitted.depth), int(fitted.numNodes), score)],
        "max_depth int, depth int, nodes bigint, train_rmse double",
    )


def fit_random_forest(spark: SparkSession, landing: str, num_trees: int = 10, max_depth: int = 5) -> DataFrame:
    _, score = fit_and_keep(spark, landing, lambda bins: forest(num_trees, max_depth, bins), FOREST)
    return spark.createDataFrame([(num_trees, max_depth, score)], "num_trees int, max_depth int, train_rmse double")


def cross_validate(spark: SparkSession, landing: str) -> DataFrame:
    metrics = spark.createDataFrame(latest_training(spark, landing).search.metrics, METRICS_SCHEMA)
    zone_write(metrics, P.zones(spark, landing), MODEL_ZONE, CV_COLLECTION, mode="overwrite")
    return metrics


def best_params(spark: SparkSession, landing: str) -> DataFrame:
    best = latest_training(spark, landing).search.best
    return spark.createDataFrame([(k, t, d) for k, (t, d, _) in best.items()], "model string, num_trees int, max_depth int")


def predict(spark: SparkSession, landing: str) -> DataFrame:
    training = latest_training(spark, landing)
    return predictions(training.search, training.data)


def evaluate_rmse(spark: SparkSession, landing: str) -> DataFrame:
    return rmse_table(predict(spark, landing))


def select_best_model(spark: SparkSession, landing: str, on: str = "test") -> DataFrame:
    """The winning model and its score: test RMSE by default, or cross-validation RMSE."""
    training = latest_training(spark, landing)
    scores = training.scores if on == "test" else {k: v[2] for k, v in training.search.best.items()}
    winner = choose(scores)
    return spark.createDataFrame([(winner, scores[winner])], "model string, rmse double")


def train_and_select(spark: SparkSession, landing: str) -> DataFrame:
    """Tunes both models, picks the winner on test RMSE, saves it and appends the run record."""
    return publish(spark, new_training(spark, landing), P.zones(spark, landing))


def log_run(spark: SparkSession, landing: str) -> DataFrame:
    """Records the latest training and returns the rows it appended to the runs table."""
    root = P.zones(spark, landing)
    run_id = record_run(spark, latest_training(spark, landing), root)
    return zone_read(spark, root, MODEL_ZONE, RUNS_COLLECTION).where(F.col("run_id") == run_id)


def save_model(spark: SparkSession, landing: str) -> DataFrame:
    """Stores the winner of the latest training as the next version."""
    version = save_winner(spark, latest_training(spark, landing), P.zones(spark, landing))
    return spark.createDataFrame([(P.MODEL_NAME, version)], "name string, version int")


def load_and_score(spark: SparkSession, landing: str) -> DataFrame:
    """Stores the latest winner as a new version, loads that version back and scores the feature table."""
    training, root = latest_training(spark, landing), P.zones(spark, landing)
    model = load_model_version(spark, root, P.MODEL_NAME, save_winner(spark, training, root))
    record_skipped(training.data, root, "load_and_score")
    return score_with(model, training.data.rows)


def score_new_listings(spark: SparkSession, landing: str, root: str, version: int, years=P.NEW_YEARS, name: str = P.MODEL_NAME) -> DataFrame:
    """Estimated prices of listings of years that training never saw, by a stored version of the model ``name``.

    ``gap`` is the asking price less the estimate. Nothing is trained; a missing
    version is an error. Rows without a numeric feature are counted in the model zone.
    """
    model = load_model_version(spark, root, name, version)
    features = FE.store_features(spark, FE.build_feature_table(spark, landing, years), fresh_workspace(spark, "scoring"))
    record_skipped(split_features(features), root, "score_new_listings")
    return score_with(model, features, "neighborhood").withColumn("gap", F.col("price") - F.col("prediction"))


def error_by_neighborhood(scored: DataFrame, baseline: float) -> DataFrame:
    """RMSE and bias per neighbourhood of rows with ``price`` and ``prediction``, next to guessing ``baseline``."""
    off = F.col("prediction") - F.col("price")
    return scored.groupBy("neighborhood").agg(
        F.count("*").alias("rows"),
        F.sqrt(F.avg(off * off)).alias("rmse"),
        F.avg(off).alias("bias"),
        F.sqrt(F.avg(F.pow(F.lit(baseline) - F.col("price"), 2))).alias("baseline_rmse"),
    )


def model_error_by_neighborhood(spark: SparkSession, landing: str) -> DataFrame:
    """Where the latest winner fails on held-out listings, next to guessing the mean price of its training rows."""
    training = latest_training(spark, landing)
    baseline = training.data.train.agg(F.avg("label")).first()[0]
    return error_by_neighborhood(score_with(training.search.models[training.winner], training.data.test, "neighborhood"), baseline)
