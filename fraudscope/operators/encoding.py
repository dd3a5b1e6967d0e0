"""Category encoders, feature assembly and scalers.

The encoders and scalers are ``pyspark.ml`` stages, so a fitted chain saves
and loads as one ``PipelineModel`` together with its classifier. A fitted
vocabulary is a stored table that is joined to the rows, so it may have any
size; only means and deviations reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import fill_category
from ..session import fresh_dir
from ..spec import CATEGORICAL, FEATURES
from .ordered import rank_rows

VOCABULARY_SCHEMA = "value string, idx int, column_name string"


# ---- vocabularies ----------------------------------------------------------

def distinct_categories(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """(column_name, value) for every value that occurs, missing as the token.

    One scan unpivots all columns; the distinct is combined map side.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), fill_category(c).alias("value"))
                                for c in cols]))
    return df.select(pairs.alias("p")).select("p.*").distinct()


def build_dictionary(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Number each column's distinct values from 0 in code-point order.

    Spark compares strings by UTF-8 bytes, which is code-point order, so the
    missing token sorts after capitals and before lower-case letters. A large
    vocabulary is numbered in slices, by many tasks.
    """
    return _numbered(distinct_categories(df, cols), ["value"])


def _numbered(vocabulary: DataFrame, order: Sequence[str]) -> DataFrame:
    """(column_name, value, idx): positions from 0 within each column."""
    ranked = rank_rows(vocabulary, ["column_name"], order, "_rank")
    return ranked.select("column_name", "value", (F.col("_rank") - 1).cast("int").alias("idx"))


def _look_up(df: DataFrame, vocabulary: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add ``_index_<column>``: each value's index in a vocabulary, null where it has none.

    One left join per column. Spark broadcasts a vocabulary whose stored size is
    small and joins a larger one by a shuffle.
    """
    for c, value in values.items():
        side = (vocabulary.filter(F.col("column_name") == c)
                .select(F.col("value").alias(f"_value_{c}"), F.col("idx").alias(f"_index_{c}")))
        df = df.withColumn(f"_value_{c}", value).join(side, f"_value_{c}", "left").drop(f"_value_{c}")
    return df


def apply_dictionary(df: DataFrame, dictionary: DataFrame, cols: Sequence[str] = CATEGORICAL,
                     unseen: int = -1, keep: Sequence[str] = ("trans_num",)) -> DataFrame:
    """Replace each category by its index in a saved (column_name, value, idx) table.

    Missing values look up the missing token; values the dictionary lacks get
    ``unseen``.
    """
    found = _look_up(df.select(*keep, *[c for c in cols if c not in keep]), dictionary,
                     {c: fill_category(c) for c in cols})
    return found.select(*keep, *[F.coalesce(F.col(f"_index_{c}").cast("int"), F.lit(unseen)).alias(f"{c}_idx")
                                 for c in cols])


class _VocabularyWriter(MLWriter):
    def __init__(self, model: VocabularyModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        _write_vocabulary(self.model.vocabulary, f"{path}/vocabulary")


class _VocabularyReader(MLReader):
    def load(self, path: str) -> VocabularyModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        # A copy of its own: the folder may be replaced by a newer model while this one is in use.
        stored = self.sparkSession.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
        model = VocabularyModel(_stored(stored))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def _write_vocabulary(vocabulary: DataFrame, path: str) -> None:
    vocabulary.hint("rebalance", "column_name").write.partitionBy("column_name").parquet(path)


def _stored(vocabulary: DataFrame) -> DataFrame:
    """The vocabulary written to the shared folder and read back, so that its size is known."""
    spark = vocabulary.sparkSession
    path = fresh_dir(spark, "vocabulary")
    _write_vocabulary(vocabulary, path)
    return spark.read.schema(VOCABULARY_SCHEMA).parquet(path)


class VocabularyModel(Model, HasInputCols, HasOutputCols, MLReadable, MLWritable):
    """Replaces categories by their indexes in a fitted vocabulary table.

    Saved with its table, which is never held by the driver.
    """

    unseen = Param(Params._dummy(), "unseen", "each column's index for values not in the vocabulary",
                   typeConverter=TypeConverters.toListFloat)
    fillMissing = Param(Params._dummy(), "fillMissing", "look up the missing token in place of null",
                        typeConverter=TypeConverters.toBoolean)

    def __init__(self, vocabulary: DataFrame):
        super().__init__()
        self.vocabulary = vocabulary

    def _transform(self, df: DataFrame) -> DataFrame:
        cols, fill = self.getInputCols(), self.getOrDefault(self.fillMissing)
        found = _look_up(df, self.vocabulary,
                         {c: fill_category(c) if fill else F.col(c).cast("string") for c in cols})
        new = {out: F.coalesce(F.col(f"_index_{c}").cast("double"), F.lit(unseen))
               for c, out, unseen in zip(cols, self.getOutputCols(), self.getOrDefault(self.unseen), strict=True)}
        return found.withColumns(new).drop(*[f"_index_{c}" for c in cols])

    def write(self) -> MLWriter:
        return _VocabularyWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _VocabularyReader()


class DictionaryEncoder(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits alphabetical (code-point) vocabularies with the missing token, as the
    single-machine jobs do; unseen values later map to -1."""

    unseen = Param(Params._dummy(), "unseen", "index for values not in the vocabulary",
                   typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, unseen=-1):
        super().__init__()
        self._setDefault(unseen=-1)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> VocabularyModel:
        cols = self.getInputCols()
        model = VocabularyModel(_stored(build_dictionary(df, cols)))
        return model._set(inputCols=cols, outputCols=self.getOutputCols(), fillMissing=True,
                          unseen=[float(self.getOrDefault(self.unseen))] * len(cols))


def category_counts(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """(column_name, value, n): how often each non-null value occurs.

    One scan unpivots all columns; the counts are combined map side, so the
    shuffle carries one row per distinct value and task, not per input row.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in cols]))
    return (df.select(pairs.alias("p")).select("p.*").filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


class FrequencyIndexer(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Most frequent value 0, ties in code-point order; null and unseen values
    get the index one past the vocabulary.

    The counts are a distributed aggregate over all columns at once; only the
    number of values in each column reaches the driver.
    """

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> VocabularyModel:
        cols = self.getInputCols()
        rarest_last = category_counts(df, cols).withColumn("_order", -F.col("n"))
        vocabulary = _stored(_numbered(rarest_last, ["_order", "value"]))
        sizes = dict(vocabulary.groupBy("column_name").count().collect())
        return VocabularyModel(vocabulary)._set(inputCols=cols, outputCols=self.getOutputCols(), fillMissing=False,
                                                unseen=[float(sizes.get(c, 0)) for c in cols])


def frequency_indexer(cols: Sequence[str] = CATEGORICAL) -> FrequencyIndexer:
    """Most frequent value 0, ties in code-point order, null and unseen last."""
    return FrequencyIndexer(inputCols=list(cols), outputCols=[f"{c}_idx" for c in cols])


def index_by_frequency(df: DataFrame, cols: Sequence[str] = CATEGORICAL,
                       keep: Sequence[str] = ("trans_num",)) -> DataFrame:
    """Fit the frequency indexer on ``df`` and apply it to the same rows."""
    model = frequency_indexer(cols).fit(df)
    return model.transform(df).select(*keep, *[F.col(f"{c}_idx").cast("int").alias(f"{c}_idx") for c in cols])


# ---- feature vectors -------------------------------------------------------

def assembler(cols: Sequence[str] = FEATURES, output: str = "raw_features") -> VectorAssembler:
    """Packs the features in order; a null becomes NaN."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="keep")


def complete_features(df: DataFrame, cols: Sequence[str] = FEATURES) -> Column:
    """True when none of ``cols`` is null or NaN."""
    ok = None
    for c in cols:
        x = F.col(c).cast("double")
        good = x.isNotNull() & ~F.isnan(x)
        ok = good if ok is None else ok & good
    return ok


def sample_scaler(input_col: str = "raw_features", output_col: str = "features") -> StandardScaler:
    """Z-score with mean and sample deviation (n - 1); a constant feature becomes 0."""
    return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=True, withStd=True)


def _vector_moments(df: DataFrame, col: str, width: int) -> DataFrame:
    arr = vector_to_array(F.col(col)) if dict(df.dtypes)[col] != "array<double>" else F.col(col)
    x = df.select(arr.alias("_x"))
    exprs = []
    for i in range(width):
        xi = F.col("_x")[i]
        v = F.when(~F.isnan(xi), xi)
        exprs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                  F.stddev_samp(v).alias(f"sd{i}"), F.stddev_pop(v).alias(f"sdp{i}"),
                  F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"),
                  F.count_if(F.isnan(xi)).alias(f"miss{i}")]
    return x.agg(*exprs)


class PopulationScalerModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / population deviation per element; NaN stays NaN unless
    ``fillMissing``, which puts the fitted mean (0 after scaling) in its place."""

    means = Param(Params._dummy(), "means", "fitted means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted deviations (0 replaced by 1)",
                 typeConverter=TypeConverters.toListFloat)
    fillMissing = Param(Params._dummy(), "fillMissing", "replace NaN by 0 after scaling",
                        typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, means=None, stds=None, fillMissing=False):
        super().__init__()
        self._setDefault(fillMissing=False)
        self._set(**self._input_kwargs)

    def scaled_array(self, col: Column) -> Column:
        means = F.array(*[F.lit(float(m)) for m in self.getOrDefault(self.means)])
        stds = F.array(*[F.lit(float(s)) for s in self.getOrDefault(self.stds)])
        fill = self.getOrDefault(self.fillMissing)

        def one(x, i):
            z = (x - means[i]) / stds[i]
            return F.when(F.isnan(x), F.lit(0.0)).otherwise(z) if fill else z
        return F.transform(col, one)

    def _transform(self, df: DataFrame) -> DataFrame:
        src = F.col(self.getInputCol())
        arr = src if dict(df.dtypes)[self.getInputCol()] == "array<double>" else vector_to_array(src)
        return df.withColumn(self.getOutputCol(), array_to_vector(self.scaled_array(arr)))


class PopulationScaler(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fits mean and population deviation (divisor n) per element over its
    non-missing values; a zero deviation counts as 1."""

    width = Param(Params._dummy(), "width", "vector length", typeConverter=TypeConverters.toInt)
    fillMissing = Param(Params._dummy(), "fillMissing", "replace NaN by 0 after scaling",
                        typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, width=len(FEATURES), fillMissing=False):
        super().__init__()
        self._setDefault(width=len(FEATURES), fillMissing=False)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        width = self.getOrDefault(self.width)
        row = _vector_moments(df, self.getInputCol(), width).first()
        means = [float(row[f"mean{i}"]) if row[f"mean{i}"] is not None else 0.0 for i in range(width)]
        stds = []
        for i in range(width):
            s = row[f"sdp{i}"]
            stds.append(1.0 if s is None or s == 0 else float(s))
        model = PopulationScalerModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
                                      means=means, stds=stds,
                                      fillMissing=self.getOrDefault(self.fillMissing))
        return model


class ArrayColumn(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Vector column as array<double> or array<float>, for export and networks."""

    dtype = Param(Params._dummy(), "dtype", "float64 or float32", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, dtype="float64"):
        super().__init__()
        self._setDefault(dtype="float64")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(),
                             vector_to_array(F.col(self.getInputCol()), self.getOrDefault(self.dtype)))


def feature_moments(assembled: DataFrame, col: str = "features",
                    names: Sequence[str] = FEATURES) -> DataFrame:
    """count, missing, mean, sample and population deviation, min and max per feature.

    One aggregate over all positions; NaN values are counted as missing and
    left out of the other moments.
    """
    width = len(names)
    m = _vector_moments(assembled, col, width)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(names[i]).alias("feature"),
                 F.col(f"n{i}").alias("n"), F.col(f"miss{i}").alias("missing"),
                 F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("stddev_sample"),
                 F.col(f"sdp{i}").alias("stddev_pop"), F.col(f"min{i}").alias("min_value"),
                 F.col(f"max{i}").alias("max_value"))
        for i in range(width)]))
    return m.select(rows.alias("r")).select("r.*")


def impute_missing(assembled: DataFrame, col: str = "features", width: int = len(FEATURES)) -> DataFrame:
    """Replace NaN at each position by that position's mean over non-NaN values.

    A position with no value at all keeps NaN.
    """
    row = _vector_moments(assembled, col, width).first()
    means = F.array(*[F.lit(float(row[f"mean{i}"]) if row[f"mean{i}"] is not None else float("nan"))
                      for i in range(width)])
    return assembled.withColumn(col, F.transform(F.col(col), lambda x, i: F.when(F.isnan(x), means[i]).otherwise(x)))
