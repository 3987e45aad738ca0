"""Activity classifiers on window features: repeatable splits and samples,
model pipelines that carry their own label decoding, saving and scoring.

Training uses Spark ML estimators, which aggregate statistics over partitions
(tree histograms, gradient sums) rather than moving rows; the split is a hash
of the window id, so it needs no shuffle and reruns give the same rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.functions.hashing import uniform
from skylark.functions.stats import present
from skylark.operators.scan import dense_numbering
from skylark.session import cut_lineage

FEATURES = ["x_sd", "y_sd", "z_sd"]
# Raw activity codes used by logistic regression: 1 run, 2 walk, 3 stand.
ACTIVITY_CODES = {1: "run", 2: "walk", 3: "stand"}
MODEL_NAMES = ["decision_tree", "random_forest", "logistic_regression"]


def with_split(df: DataFrame, key: str = "window_id", train_fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Add ``split`` = 'train' or 'test', decided by a hash of ``key`` (copies land together)."""
    return df.withColumn("split", F.when(uniform(key, seed=seed) < train_fraction, F.lit("train"))
                         .otherwise(F.lit("test")))


def undersample(df: DataFrame, label: str, fractions: dict[str, float], key: str = "window_id",
                seed: int = 42) -> DataFrame:
    """Keep each row of a listed class with its fraction (repeatably by ``key``); others whole."""
    keep = F.lit(True)
    draw = uniform(key, seed=seed)
    for value, fraction in fractions.items():
        keep = keep & ~((F.col(label) == F.lit(value)) & (draw >= F.lit(fraction)))
    return df.where(F.coalesce(keep, F.lit(True)))


def usable_rows(df: DataFrame, features: list[str] = FEATURES, target: str = "activity") -> DataFrame:
    """Rows with every feature present (not NULL, not NaN) and a target."""
    cond = F.col(target).isNotNull()
    for f in features:
        cond = cond & present(f).isNotNull()
    return df.where(cond)


def _tree(kind: str, seed: int):
    common = dict(labelCol="label_index", featuresCol="features", impurity="gini", maxDepth=5, maxBins=32,
                  minInstancesPerNode=1, seed=seed)
    if kind == "decision_tree":
        return DecisionTreeClassifier(**common)
    if kind == "random_forest":
        return RandomForestClassifier(numTrees=10, subsamplingRate=1.0, bootstrap=True,
                                      featureSubsetStrategy="auto", **common)
    raise ValueError(kind)


def fit_classifier(train: DataFrame, kind: str, seed: int = 42, labelled: DataFrame | None = None) -> PipelineModel:
    """Fit one of ``MODEL_NAMES`` on rows with ``x_sd, y_sd, z_sd`` and ``activity`` / ``label``.

    The returned pipeline needs only the feature columns: it adds ``prediction``
    and ``predicted_activity``. Tree models learn the activity indexed by
    descending frequency in ``labelled`` (``train`` if not given); logistic regression learns the raw codes 1 run, 2 walk,
    3 stand. Either way the decoding to names is the pipeline's last stage.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    if kind == "logistic_regression":
        lr = LogisticRegression(labelCol="label_code", featuresCol="features", family="multinomial",
                                regParam=0.0, elasticNetParam=0.0, maxIter=100, tol=1e-6,
                                standardization=True, fitIntercept=True)
        cases = " ".join(f"WHEN {code} THEN '{name}'" for code, name in ACTIVITY_CODES.items())
        decoder = SQLTransformer(statement=f"SELECT *, CASE CAST(prediction AS INT) {cases} END "
                                           "AS predicted_activity FROM __THIS__")
        fitted = Pipeline(stages=[assembler, lr]).fit(train.withColumn("label_code", F.col("label").cast("double")))
        return PipelineModel(stages=[*fitted.stages, decoder])
    indexer = StringIndexer(inputCol="activity", outputCol="label_index", stringOrderType="frequencyDesc") \
        .fit(train if labelled is None else labelled)
    fitted = Pipeline(stages=[assembler, _tree(kind, seed)]).fit(indexer.transform(train))
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_activity", labels=indexer.labels)
    return PipelineModel(stages=[*fitted.stages, decoder])


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save (replacing an older save at ``path``) and load it back, so scoring uses the saved form."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def predictions(model: PipelineModel, rows: DataFrame, kind: str) -> DataFrame:
    """``window_id, label, prediction, predicted_activity, activity`` with ``label`` in the model's codes."""
    scored = model.transform(rows)
    if kind == "logistic_regression":
        label = F.col("label").cast("double")
    else:
        labels = model.stages[-1].getLabels()
        label = (F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("activity")) - 1).cast("double")
    return scored.select("window_id", label.alias("label"), "prediction", "predicted_activity", "activity")


def cross_validate(rows: DataFrame, group: str, folds: int = 5, seed: int = 42, labelled: DataFrame | None = None) -> DataFrame:
    """``model, fold, n_train, n_test, n_subjects, accuracy`` of every model on groups it has not seen.

    The values of ``group`` are dealt to the folds in turn, so that few groups still fill several folds.
    A fold that holds all rows leaves nothing to train on and is left out.
    """
    numbers = dense_numbering(rows, group, F.ascii(group), "_number", start=0)
    folded = cut_lineage(rows.join(numbers, group).withColumn("fold", (F.col("_number") % folds + 1).cast("int")))
    sizes = folded.groupBy("fold").agg(F.count(F.lit(1)).alias("n_test"), F.count_distinct(group).alias("n_subjects")).collect()
    total = sum(s.n_test for s in sizes)
    result = rows.sparkSession.createDataFrame([], "model string, fold int, n_train bigint, n_test bigint, n_subjects bigint, accuracy double")
    for size in sizes:
        if size.n_test == total:
            continue
        train, test = folded.where(F.col("fold") != size.fold), folded.where(F.col("fold") == size.fold)
        for kind in MODEL_NAMES:
            scored = fit_classifier(train, kind, seed=seed, labelled=labelled).transform(test)
            right = F.coalesce(F.col("predicted_activity") == F.col("activity"), F.lit(False))
            result = result.union(scored.agg(F.avg(right.cast("int")).alias("accuracy")).select(
                F.lit(kind), F.lit(size.fold), F.lit(total - size.n_test), F.lit(size.n_test), F.lit(size.n_subjects), "accuracy"))
    return result
