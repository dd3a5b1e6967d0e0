"""Class-weighted classifiers, fitted chains, scoring and explanations.

Models are MLlib estimators: their fits are distributed aggregates (one per
optimizer iteration, or per group of tree nodes) whose results, the model
parameters, are model-sized. A chain is the fitted preprocessing plus one
classifier in a ``PipelineModel``, so saving and reloading keeps both.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Mapping, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import Imputer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType
from pyspark.util import inheritable_thread_target

from ..spec import CATEGORICAL, FEATURES, NUMERIC
from .encoding import (DictionaryEncoder, PopulationScaler, assembler, frequency_indexer,
                       sample_scaler)
from .forest import PackedForestClassifier

WEIGHT = "classWeight"


# ---- preprocessing presets -------------------------------------------------

def cluster_preprocessing() -> list:
    """Frequency indexes, the 13-wide vector and sample-deviation scaling."""
    return [frequency_indexer(CATEGORICAL), assembler(FEATURES, "raw_features"), sample_scaler()]


def filled_preprocessing() -> list:
    """As ``cluster_preprocessing``, but a missing number becomes its mean over the training rows."""
    values = ", ".join(f"CAST({c} AS DOUBLE) AS {c}_value" for c in NUMERIC)
    return [frequency_indexer(CATEGORICAL), SQLTransformer(statement=f"SELECT *, {values} FROM __THIS__"),
            Imputer(inputCols=[f"{c}_value" for c in NUMERIC], outputCols=[f"{c}_filled" for c in NUMERIC]),
            assembler([f"{c}_filled" for c in NUMERIC] + [f"{c}_idx" for c in CATEGORICAL], "raw_features"),
            sample_scaler()]


def local_preprocessing(fill_missing: bool = True) -> list:
    """Alphabetical dictionaries (-1 unseen), the vector and population scaling.

    With ``fill_missing`` a missing value becomes the fitted mean (0 once
    scaled), so one null cannot stop training.
    """
    return [DictionaryEncoder(inputCols=list(CATEGORICAL), outputCols=[f"{c}_idx" for c in CATEGORICAL]),
            assembler(FEATURES, "raw_features"),
            PopulationScaler(inputCol="raw_features", outputCol="features", fillMissing=fill_missing)]


# ---- classifiers -----------------------------------------------------------

def logistic_regression(max_iter: int = 100, l2: float = 0.01, standardization: bool = True,
                        weight_col: str | None = WEIGHT) -> LogisticRegression:
    """Binomial regression with a pure L2 penalty."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=l2, elasticNetParam=0.0, standardization=standardization,
                            family="binomial")
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def ridge_glm(alpha: float = 0.0, lam: float = 0.01, max_iter: int = 100,
              weight_col: str | None = WEIGHT) -> LogisticRegression:
    """The binomial GLM with ridge penalty on features taken as given."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=lam, elasticNetParam=alpha, standardization=False,
                            family="binomial", tol=1e-10)
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


#: Rows that each leaf of a single tree needs. A tree on its own overfits with
#: smaller leaves; a forest averages that out.
SINGLE_TREE_LEAF = 100


def decision_tree(depth: int = 10, bins: int = 64, seed: int = 42, min_leaf: int = SINGLE_TREE_LEAF,
                  weight_col: str | None = WEIGHT) -> DecisionTreeClassifier:
    """One Gini tree on weighted counts."""
    dt = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=depth,
                                maxBins=bins, seed=seed, impurity="gini", minInstancesPerNode=min_leaf)
    if weight_col:
        dt.setWeightCol(weight_col)
    return dt


#: What a task may hold to grow the nodes of a level. 100 trees of depth 10 need one pass a level with it.
FOREST_MEMORY_MB = 512


def random_forest(trees: int = 100, depth: int = 10, bins: int = 64, seed: int = 42,
                  subset: str = "sqrt", bootstrap: bool = True, rate: float = 1.0,
                  weight_col: str | None = WEIGHT) -> RandomForestClassifier:
    """A forest of Gini trees on weighted counts, grown from packed rows.

    ``cacheNodeIds`` and the memory limit hold where MLlib grows the trees itself.
    """
    rf = PackedForestClassifier(featuresCol="features", labelCol="label", numTrees=trees,
                                maxDepth=depth, maxBins=bins, seed=seed, impurity="gini",
                                featureSubsetStrategy=subset, bootstrap=bootstrap,
                                subsamplingRate=rate, cacheNodeIds=True, checkpointInterval=-1,
                                maxMemoryInMB=FOREST_MEMORY_MB)
    if weight_col:
        rf.setWeightCol(weight_col)
    return rf


def single_tree_forest(depth: int = 10, bins: int = 64, seed: int = 42,
                       weight_col: str | None = WEIGHT) -> RandomForestClassifier:
    """One tree on every row and every feature."""
    return random_forest(1, depth, bins, seed, subset="all", bootstrap=False, rate=1.0,
                         weight_col=weight_col).setMinInstancesPerNode(SINGLE_TREE_LEAF)


def subsampled_forest(trees: int = 100, depth: int = 10, bins: int = 64, seed: int = 42,
                      weight_col: str | None = WEIGHT) -> RandomForestClassifier:
    """Trees on 63.2% of rows drawn without replacement, 3 features tried per split."""
    return random_forest(trees, depth, bins, seed, subset="3", bootstrap=False, rate=0.632,
                         weight_col=weight_col)


# ---- fitting and scoring ---------------------------------------------------

def fit_chain(train: DataFrame, preprocessing: Sequence, classifier) -> PipelineModel:
    """Fit preprocessing and one classifier on training rows as one model."""
    return fit_shared(train, preprocessing, {"model": classifier})["model"]


#: Training rows that one partition is enough for. Partitions grow with the power 2/3 of the
#: rows up to ``SOME_ROWS``, and with their square root from ``MANY_ROWS`` on.
#: Every partition sends counts for all nodes of a forest's level, whatever its rows.
#: 100,000 rows get 14 partitions, 10 million 71 and a billion 707.
PARTITION_ROWS, SOME_ROWS, MANY_ROWS = 2_000, 128_000, 512_000


def training_partitions(rows: int) -> int:
    """Partitions for this many training rows, the same on any cluster."""
    few = min(rows, SOME_ROWS)
    return max(1, round((few / PARTITION_ROWS) ** (2 / 3) * max(1.0, rows / MANY_ROWS) ** 0.5))


#: Holds each training row's place, a hash of its values.
PLACE = "_place"


def _dealt(df: DataFrame, partitions: int) -> DataFrame:
    """``df`` with every row in the place that its ``PLACE`` says.

    Forests draw rows by partition and position, so the same rows give the same
    trees however the input was divided.
    """
    return df.repartition(partitions, PLACE).sortWithinPartitions(PLACE)


#: Fits that run at the same time. One alone leaves the cluster idle between its passes.
FITS_TOGETHER = 3


def together(spark: SparkSession, job: Callable, items: Iterable, most: int = FITS_TOGETHER) -> list:
    """``job`` of every item, in order, with at most ``most`` of them running at the same time."""
    jobs = [inheritable_thread_target(spark)(functools.partial(job, item)) for item in items]
    with ThreadPool(most) as pool:
        return pool.map(lambda run: run(), jobs, chunksize=1)


def fit_shared(train: DataFrame, preprocessing: Sequence,
               classifiers: Mapping[str, object]) -> dict[str, PipelineModel]:
    """Fit the preprocessing once and every classifier on its output.

    Each returned chain holds the shared fitted stages and its own model.
    Every fit is one or more passes over its input, so the training rows are
    cached while the preprocessing is fitted, and then only the prepared
    columns that the classifiers read (memory, spilling to disk). A lost block
    is recomputed from the deterministic lineage.
    """
    partitions = training_partitions(train.count())
    cached = _dealt(train.withColumn(PLACE, F.xxhash64(*train.columns)), partitions).persist(
        StorageLevel.MEMORY_AND_DISK)
    prepared = None
    try:
        prep = Pipeline(stages=list(preprocessing)).fit(cached)
        read = [c for c in ("features", "label", WEIGHT) if c == "features" or c in train.columns]
        # A join with a large vocabulary moves rows; Spark drops this step where none has moved.
        prepared = _dealt(prep.transform(cached).select(*read, PLACE), partitions).persist(StorageLevel.MEMORY_AND_DISK)
        prepared.count()
        cached.unpersist()
        fitted = together(train.sparkSession, lambda clf: clf.fit(prepared), classifiers.values())
        return {name: PipelineModel(stages=[*prep.stages, model]) for name, model in zip(classifiers, fitted, strict=True)}
    finally:
        if prepared is not None:
            prepared.unpersist()
        cached.unpersist()


def score(model: PipelineModel, df: DataFrame, inclusive: bool = False,
          threshold: float = 0.5, dtype: str = "float64") -> DataFrame:
    """Add ``probability`` (class 1, as a double) and ``prediction`` to ``df``'s own columns."""
    keep = df.columns
    scored = model.transform(df)
    p = vector_to_array(F.col("probability"), dtype)[1]
    pred = (p >= F.lit(threshold)) if inclusive else (p > F.lit(threshold))
    return scored.select(*[F.col(c) for c in keep if c != "probability"],
                         p.alias("probability"), pred.cast("int").alias("prediction"))


def score_each(chains: Mapping[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Every row once for each model: ``model``, ``df``'s own columns, ``probability`` and ``prediction``.

    All models score a row in the same pass, so its features are derived once.
    """
    scored = df
    for i, chain in enumerate(chains.values()):
        scored = score(chain, scored).withColumnsRenamed({
            "probability": f"_probability{i}", "prediction": f"_prediction{i}"})
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("model"), F.col(f"_probability{i}").alias("probability"),
                                       F.col(f"_prediction{i}").alias("prediction")) for i, name in enumerate(chains)]))
    return scored.select(*df.columns, each).select("model", *df.columns, "probability", "prediction")


def save_model(model: PipelineModel, path: str, overwrite: bool = True) -> str:
    """Save a chain with its preprocessing; an existing one is replaced."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# ---- explanations ----------------------------------------------------------

_IMPORTANCE_SCHEMA = StructType([
    StructField("position", IntegerType()), StructField("feature", StringType()),
    StructField("importance", DoubleType()), StructField("rank", IntegerType())])

_COEF_SCHEMA = StructType([StructField("term", StringType()), StructField("coefficient", DoubleType())])


def classifier_of(model) -> object:
    return model.stages[-1] if isinstance(model, PipelineModel) else model


def feature_importances(spark: SparkSession, model, names: Sequence[str] = FEATURES) -> DataFrame:
    """(position, feature, importance, rank) of a tree model; rank 1 is the highest, ties by position."""
    imp = classifier_of(model).featureImportances.toArray().tolist()
    order = sorted(range(len(names)), key=lambda i: (-imp[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(i, names[i], float(imp[i]), rank[i]) for i in range(len(names))]
    return spark.createDataFrame(rows, _IMPORTANCE_SCHEMA)


def coefficients(spark: SparkSession, model, names: Sequence[str] = FEATURES) -> DataFrame:
    """Intercept, then one coefficient per feature in order."""
    lr = classifier_of(model)
    rows = [("intercept", float(lr.intercept))]
    rows += [(n, float(c)) for n, c in zip(names, lr.coefficients.toArray().tolist())]
    return spark.createDataFrame(rows, _COEF_SCHEMA)


#: What a reader calls the inputs of a score, with the features that each is made of.
REASONS = {"amt": ("amt",), "city_pop": ("city_pop",), "age": ("age",), "distance_km": ("distance_km",),
           "hour": ("hour_sin", "hour_cos"), "dow": ("dow_sin", "dow_cos"), "month": ("month_sin", "month_cos"),
           "gender": ("gender_idx",), "category": ("category_idx",), "job": ("job_idx",)}


def explain_scores(model: PipelineModel, df: DataFrame, most: int = 3, names: Sequence[str] = FEATURES) -> DataFrame:
    """Add ``intercept``, ``contributions`` and ``reasons`` to rows scored by a logistic regression chain.

    A contribution is what one input adds to the log-odds of fraud: coefficient
    times standardized value. ``reasons`` names the greatest ones above 0, at most
    ``most`` of them, ties in the order of ``REASONS``.
    """
    lr = classifier_of(model)
    prepared = PipelineModel(stages=model.stages[:-1]).transform(df)
    x, weight = vector_to_array(F.col("features")), dict(zip(names, lr.coefficients.toArray().tolist(), strict=True))
    parts = [sum((x[names.index(f)] * weight[f] for f in features), F.lit(0.0)) for features in REASONS.values()]
    ranked = F.array_sort(F.filter(F.array(*[
        F.struct((-F.col("contributions")[i]).alias("less"), F.lit(i).alias("place"), F.lit(name).alias("name"))
        for i, name in enumerate(REASONS)]), lambda r: r["less"] < 0))
    return (prepared.select(*df.columns, F.lit(float(lr.intercept)).alias("intercept"), F.array(*parts).alias("contributions"))
            .withColumn("reasons", F.slice(ranked, 1, most)["name"]))
