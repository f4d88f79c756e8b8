"""Model queries over a folder of tables, each a function of (spark, tables_dir).

Tables: ``regression_samples`` (target), ``binary_samples`` (label 0/1),
``multilabel_samples`` (labels, K-wide 0/1) and ``model_weights``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import fitting
from tessera.operators import models as mo
from tessera.plans.corpus_queries import table_path
from tessera.session import scratch_path
from tessera.sources import weights as wt


def _samples(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wt.read_weights(spark, table_path(tables_dir, "model_weights"))


def _split(spark, df, label, kind):
    return mo.holdout_split(spark, mo.usable(df, label, kind), 0.5)


# --- checks and splits -------------------------------------------------------------

def sample_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mo.feature_table(_samples(spark, tables_dir, "regression_samples"), "target", "target")


def sample_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _samples(spark, tables_dir, "regression_samples")
    return _split(spark, df, "target", "target").select("sample_id", "dataset", "split")


# --- scoring with stored models ----------------------------------------------------

def stored_linear_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = mo.usable(_samples(spark, tables_dir, "regression_samples"))
    return mo.linear_predict(rows, _weights(spark, tables_dir)).select(
        "sample_id", "dataset", "prediction")


def stored_logistic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = mo.usable(_samples(spark, tables_dir, "binary_samples"))
    return mo.logistic_predict(rows, _weights(spark, tables_dir)).select(
        "sample_id", "dataset", "probability")


def stored_softmax_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = mo.usable(_samples(spark, tables_dir, "multilabel_samples"))
    return mo.softmax_predict(rows, _weights(spark, tables_dir)).select(
        "sample_id", "dataset", "probability")


def stored_regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _split(spark, _samples(spark, tables_dir, "regression_samples"), "target", "target")
    return mo.regression_metrics(mo.linear_predict(rows, _weights(spark, tables_dir)))


def stored_binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _split(spark, _samples(spark, tables_dir, "binary_samples"), "label", "binary")
    return mo.binary_metrics(mo.logistic_predict(rows, _weights(spark, tables_dir)))


def stored_model_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _split(spark, _samples(spark, tables_dir, "binary_samples"), "label", "binary")
    return mo.decision_thresholds(mo.logistic_predict(rows, _weights(spark, tables_dir)))


def stored_multiclass_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _split(spark, _samples(spark, tables_dir, "multilabel_samples"), "labels", "multihot")
    return mo.multiclass_metrics(mo.softmax_predict(rows, _weights(spark, tables_dir)))


# --- weight tables and saved models ------------------------------------------------

def weight_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wt.parameter_check(_weights(spark, tables_dir))


def parameter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wt.parameter_counts(_weights(spark, tables_dir))


def weights_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the parameters of every loadable model and load them back, shapes checked.

    Models with an incomplete parameter are not saved; their incomplete
    parameters are written to a table next to the saved ones.
    """
    weights = _weights(spark, tables_dir)
    status = wt.loadable_models(weights)
    target = scratch_path(spark, "weights")
    incomplete = wt.parameter_check(weights).where(~F.col("complete"))
    incomplete.write.mode("overwrite").parquet(f"{target}_rejected")
    good = weights.join(status.where("loadable").select("model"), "model", "left_semi")
    wt.save_weights(good, target)
    expected = good.select(*wt.PARAM_KEY, "shape").distinct()
    return wt.load_weights(spark, target, expected).select(
        "model", "layer_index", "layer", "activation", "param", "shape", "values")


def saved_logistic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the logistic models whole, load them in a separate step, and score with them."""
    weights = _weights(spark, tables_dir).where(F.col("model").startswith("logistic_"))
    target = scratch_path(spark, "models")
    wt.save_model(weights, target)
    wt.save_model(weights, target)  # saving again replaces the earlier copy
    loaded = wt.load_model(spark, target)
    rows = mo.usable(_samples(spark, tables_dir, "binary_samples"))
    return mo.logistic_predict(rows, loaded).select("sample_id", "dataset", "probability")


# --- fitting -----------------------------------------------------------------------

def _train(spark, df, label, kind):
    rows = _split(spark, df, label, kind).where(F.col("split") == "train")
    return rows.select("dataset", "features", F.col(label).alias("y"))


def _classes(df: DataFrame) -> dict[str, int]:
    rows = df.select("dataset").distinct().collect()
    return {r["dataset"]: int(r["dataset"].rsplit("_k", 1)[1]) for r in rows}


def linear_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = _train(spark, _samples(spark, tables_dir, "regression_samples"), "target", "target")
    fits = fitting.fit_linear(train)
    rows = [(ds, f["n"], [float(x) for x in f["weights"]], f["intercept"])
            for ds, f in sorted(fits.items())]
    return spark.createDataFrame(
        rows, "dataset string, n_train bigint, weights array<double>, intercept double")


def logistic_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = _train(spark, _samples(spark, tables_dir, "binary_samples"), "label", "binary")
    fits = fitting.fit_logistic(train)
    rows = [(ds, f["n"], [float(x) for x in f["weights"]], f["intercept"], f["loss"])
            for ds, f in sorted(fits.items())]
    return spark.createDataFrame(rows, "dataset string, n_train bigint, weights array<double>, "
                                       "intercept double, train_log_loss double")


def softmax_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _samples(spark, tables_dir, "multilabel_samples")
    train = _train(spark, df, "labels", "multihot")
    fits = fitting.fit_softmax(train, _classes(train), "multihot")
    rows = [(ds, f["n"], [[float(v) for v in row] for row in f["weights"]],
             [float(v) for v in f["bias"]], f["loss"]) for ds, f in sorted(fits.items())]
    return spark.createDataFrame(rows, "dataset string, n_train bigint, weights array<array<double>>, "
                                       "bias array<double>, train_cross_entropy double")


def softmax_index_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = _train(spark, _samples(spark, tables_dir, "binary_samples"), "label", "binary")
    datasets = [r["dataset"] for r in train.select("dataset").distinct().collect()]
    fits = fitting.fit_softmax(train, {ds: 2 for ds in datasets}, "index")
    rows = [(ds, f["n"], f["loss"]) for ds, f in sorted(fits.items())]
    return spark.createDataFrame(rows, "dataset string, n_train bigint, train_cross_entropy double")


# --- the three model checks ----------------------------------------------------------

def _check(spark, rows, fits, prefix, activation, score, metrics, label):
    """Save and reload the weights, then the whole model, and score both splits."""
    weights = fitting.fits_to_weights(spark, fits, prefix, activation)
    work = scratch_path(spark, f"{prefix}_model_check")
    wt.save_weights(weights, f"{work}/weights")
    expected = weights.select(*wt.PARAM_KEY, "shape").distinct()
    wt.load_weights(spark, f"{work}/weights", expected)
    reloaded = wt.read_weights(spark, f"{work}/weights")
    wt.save_model(reloaded, f"{work}/model")
    model = wt.load_model(spark, f"{work}/model")
    return metrics(score(rows, model, prefix), label)


def linear_model_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _samples(spark, tables_dir, "regression_samples")
    rows = _split(spark, df, "target", "target")
    fits = fitting.fit_linear(rows.where(F.col("split") == "train")
                              .select("dataset", "features", F.col("target").alias("y")))
    return _check(spark, rows, fits, "linear", "linear", mo.linear_predict,
                  mo.regression_metrics, "target")


def logistic_model_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _samples(spark, tables_dir, "binary_samples")
    rows = _split(spark, df, "label", "binary")
    fits = fitting.fit_logistic(rows.where(F.col("split") == "train")
                                .select("dataset", "features", F.col("label").alias("y")))
    return _check(spark, rows, fits, "logistic", "sigmoid", mo.logistic_predict,
                  mo.binary_metrics, "label")


def softmax_model_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _samples(spark, tables_dir, "multilabel_samples")
    rows = _split(spark, df, "labels", "multihot")
    train = rows.where(F.col("split") == "train").select(
        "dataset", "features", F.col("labels").alias("y"))
    fits = fitting.fit_softmax(train, _classes(train), "multihot")
    return _check(spark, rows, fits, "softmax", "softmax", mo.softmax_predict,
                  mo.multiclass_metrics, "labels")

