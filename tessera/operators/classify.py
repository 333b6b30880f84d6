"""Binary classifiers from MLlib and their evaluation."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def as_vectors(df: DataFrame, array_col: str, out: str = "features") -> DataFrame:
    """An ``array<float|double>`` column as an MLlib vector column."""
    return df.withColumn(out, array_to_vector(F.col(array_col).cast("array<double>")))


def whole_vector(array_col: str) -> Column:
    """True for an array without NULL or NaN components; false for NULL."""
    return F.coalesce(F.forall(array_col, lambda x: x.isNotNull() & ~F.isnan(x)), F.lit(False))


def logistic(max_iter: int = 10, reg: float = 0.01, **params) -> LogisticRegression:
    return LogisticRegression(maxIter=max_iter, regParam=reg, featuresCol="features", labelCol="label", **params)


def fit_with_overrides(estimator: LogisticRegression, train: DataFrame, *param_maps: dict) -> LogisticRegressionModel:
    """Fit with parameter maps applied in order, so later values win."""
    merged = {}
    for m in param_maps:
        for name, value in m.items():
            merged[estimator.getParam(name)] = value
    return estimator.fit(train, merged)


def scored(model, df: DataFrame, keys: list[str], prob_col: str = "probability") -> DataFrame:
    """``keys`` with the probability of class 1 and the prediction."""
    out = model.transform(df)
    return out.select(
        *keys,
        vector_to_array(F.col(prob_col))[1].alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def text_pipeline(buckets: int = 1000, max_iter: int = 10, reg: float = 0.001) -> Pipeline:
    """Whitespace tokens, hashed into ``buckets`` term counts, then logistic
    regression."""
    tok = Tokenizer(inputCol="text", outputCol="words")
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=buckets)
    lr = LogisticRegression(maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[tok, tf, lr])


def cross_validate(df: DataFrame, settings: list[tuple[int, float]], max_iter: int = 10, at_once: int = 4) -> list[float | None]:
    """Mean area under the ROC curve of each setting ``(buckets, penalty)`` of
    the text classifier, over the folds that hold both classes; ``None``
    without such a fold.

    ``df`` has ``text``, ``label`` (0 or 1) and ``fold``. Texts are tokenized
    and hashed once for all fits, ``at_once`` of which run side by side. Where
    the other folds lack a class, nothing is learnt: all rows score alike,
    which is an area of one half.
    """
    spark = df.sparkSession
    sizes = sorted({b for b, _ in settings})
    stages = [Tokenizer(inputCol="text", outputCol="words")]
    stages += [HashingTF(inputCol="words", outputCol=f"tf_{b}", numFeatures=b) for b in sizes]
    hashed = Pipeline(stages=stages).fit(df).transform(df).select("label", "fold", *(f"tf_{b}" for b in sizes))
    hashed = materialize(hashed, spark, "hashed_folds")
    held = {(r.fold, r.label) for r in hashed.select("fold", "label").distinct().collect()}
    folds = sorted({f for f, _ in held if {(f, 0.0), (f, 1.0)} <= held})
    evaluator = BinaryClassificationEvaluator(numBins=0)  # every threshold counts

    def area(job: tuple[tuple[int, float], int]) -> float:
        (buckets, penalty), fold = job
        if len({label for f, label in held if f != fold}) < 2:
            return 0.5
        estimator = LogisticRegression(maxIter=max_iter, regParam=penalty, featuresCol=f"tf_{buckets}")
        model = estimator.fit(hashed.where(F.col("fold") != fold))
        return evaluator.evaluate(model.transform(hashed.where(F.col("fold") == fold)))

    with ThreadPool(at_once) as pool:
        areas = pool.map(inheritable_thread_target(spark)(area), [(s, f) for s in settings for f in folds], chunksize=1)
    if not folds:
        return [None] * len(settings)
    return [sum(areas[i : i + len(folds)]) / len(folds) for i in range(0, len(areas), len(folds))]


def reload_pipeline_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def confusion_metrics(scored_df: DataFrame, label: str, prediction: str, positive=1) -> DataFrame:
    """One row of ``tp, fp, tn, fn, accuracy, precision, recall, f1``; a ratio
    with a zero denominator is NULL. Labels other than ``positive`` count
    as negative."""
    pos = F.col(label) == F.lit(positive)
    said = F.col(prediction) == F.lit(positive)
    c = scored_df.agg(
        F.count_if(pos & said).alias("tp"),
        F.count_if(~pos & said).alias("fp"),
        F.count_if(~pos & ~said).alias("tn"),
        F.count_if(pos & ~said).alias("fn"),
    )

    def ratio(a, b):
        return F.when(b != 0, a.cast("double") / b)

    tp, fp, tn, fn = (F.col(n) for n in ("tp", "fp", "tn", "fn"))
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    f1 = F.when((precision + recall) != 0, 2 * precision * recall / (precision + recall))
    return c.select(
        "tp", "fp", "tn", "fn",
        ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    )
