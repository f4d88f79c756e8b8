from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import rows
from tessera.operators import models as mo
from tessera.sources import weights as wt

FEATURES = [[1.0, 2.0], [0.0, 0.0], [-1.0, 1.0], [2.0, -1.0]]
REAL = [0.0, 1.0, -1.0, 2.0]
BINARY = [1, 0, 0, 1]
MULTIHOT = [[0.0, 1.0, 0.0], [0.0, 0.0, 0.0], [0.0, 1.0, 1.0], [0.0, 0.0, 1.0]]


def weight_table(spark):
    """Two made-up stored models: a linear/logistic layer and a 2 x 3 softmax layer."""
    layers = {
        "linear_d2": {"activation": "linear", "kernel": np.array([[0.5], [-0.25]]), "bias": np.array([0.1])},
        "logistic_d2": {"activation": "sigmoid", "kernel": np.array([[0.5], [-0.25]]), "bias": np.array([0.1])},
        "softmax_d2_k3": {"activation": "softmax", "kernel": np.array([[1.0, 0.0, -1.0], [0.0, 1.0, 0.0]]),
                          "bias": np.zeros(3)},
    }
    frames = [wt.layers_to_table(spark, m, [dict(layer, layer="dense")]) for m, layer in layers.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def samples(spark, dataset, labels, label_type):
    data = [(i, dataset, FEATURES[i], labels[i]) for i in range(4)]
    return spark.createDataFrame(data, f"sample_id bigint, dataset string, features array<double>, "
                                       f"y {label_type}")


def test_scores_and_metrics_golden(spark):
    w = weight_table(spark)
    lin = mo.linear_predict(samples(spark, "reg_d2", REAL, "double"), w).withColumn("split", F.lit("all"))
    assert [round(r["prediction"], 6) for r in lin.orderBy("sample_id").collect()] == [0.1, 0.1, -0.65, 1.35]
    m = mo.regression_metrics(lin, "y").first()
    assert m["mse"] == pytest.approx(0.34125) and m["mae"] == pytest.approx(0.5)

    log = mo.logistic_predict(samples(spark, "bin_d2", BINARY, "int"), w).withColumn("split", F.lit("all"))
    probs = [r["probability"] for r in log.orderBy("sample_id").collect()]
    assert probs == pytest.approx([0.524979, 0.524979, 0.342990, 0.794130], abs=1e-6)
    assert mo.binary_metrics(log, "y").first()["log_loss"] == pytest.approx(0.509839, abs=1e-6)

    soft = mo.softmax_predict(samples(spark, "tag_d2_k3", MULTIHOT, "array<double>"), w) \
        .withColumn("split", F.lit("all"))
    p = [r["probability"] for r in soft.orderBy("sample_id").collect()]
    assert p[0] == pytest.approx([0.259496, 0.705385, 0.035119], abs=1e-6)
    assert p[1] == pytest.approx([1 / 3] * 3)
    assert p[3] == pytest.approx([0.936240, 0.046613, 0.017148], abs=1e-6)
    mm = mo.multiclass_metrics(soft, "y").first()
    assert mm["cross_entropy"] == pytest.approx(1.483036, abs=1e-6)
    assert mm["accuracy"] == pytest.approx(0.75)


def test_extreme_logits_stay_finite(spark):
    w = weight_table(spark)
    df = spark.createDataFrame([(1, "bin_d2", [4000.0, 0.0], 1), (2, "bin_d2", [-4000.0, 0.0], 0)],
                               "sample_id bigint, dataset string, features array<double>, y int")
    scored = mo.logistic_predict(df, w).withColumn("split", F.lit("all"))
    assert sorted(r["probability"] for r in scored.collect()) == [0.0, 1.0]
    assert mo.binary_metrics(scored, "y").first()["log_loss"] == pytest.approx(1e-7, rel=1e-3)


def test_feature_checks(spark):
    data = [(1, "reg_d2", [1.0, 2.0], 1.0), (2, "reg_d2", None, 1.0), (3, "reg_d2", [1.0], 1.0),
            (4, "reg_d2", [1.0, None], 1.0), (5, "reg_d2", [1.0, 2.0], None), (6, "reg_d2", [None], None)]
    df = spark.createDataFrame(data, "sample_id bigint, dataset string, features array<double>, target double")
    got = rows(mo.feature_table(df, "target", "target"), "sample_id", "ok", "reason")
    assert got == [(1, True, None), (2, False, "null_features"), (3, False, "wrong_width"),
                   (4, False, "null_element"), (5, False, "null_target"), (6, False, "wrong_width")]


def test_half_holdout_of_five_rows_trains_on_first_two(spark):
    df = spark.createDataFrame([(i, "reg_d1", [float(i)], 1.0) for i in (50, 10, 40, 20, 30)],
                               "sample_id bigint, dataset string, features array<double>, target double")
    got = rows(mo.holdout_split(spark, df, 0.5), "sample_id", "split")
    assert got == [(10, "train"), (20, "train"), (30, "validation"), (40, "validation"),
                   (50, "validation")]


@pytest.mark.parametrize("bits", [16, 5])
def test_holdout_split_is_the_same_for_any_digits(spark, bits):
    rng = np.random.default_rng(4)
    data = [(int(i), f"reg_d{g}", [0.0], 1.0)
            for i, g in zip(rng.choice(10**6, 90, replace=False), rng.choice([1, 2, 3], 90))]
    df = spark.createDataFrame(data, "sample_id bigint, dataset string, features array<double>, "
                                     "target double")
    got = rows(mo.holdout_split(spark, df.repartition(4), 0.5, digit_bits=bits),
               "sample_id", "split")
    want = []
    for g in ("reg_d1", "reg_d2", "reg_d3"):
        ids = sorted(i for i, d, _, _ in data if d == g)
        want += [(i, "train" if pos < len(ids) // 2 else "validation") for pos, i in enumerate(ids)]
    assert got == sorted(want)


@pytest.mark.parametrize("bits", [16, 24, 7])
def test_ordered_cutoff_matches_sorting(spark, bits):
    rng = np.random.default_rng(3)
    ids = rng.choice(10**9, size=600, replace=False)
    groups = rng.choice(["a", "b", "c"], size=600, p=[0.7, 0.2, 0.1])
    far = [("far", i) for i in (-2**63, -5, 7, 2**63 - 1)]
    data = [(g, int(i)) for g, i in zip(groups, ids)] + far + [("one", 3), (None, 1), (None, 2)]
    df = spark.createDataFrame(data, "g string, id bigint")
    got = {r["g"]: r["last"] for r in mo.ordered_cutoffs(df.repartition(5), "g", "id", 0.5, bits).collect()}
    assert got.keys() == {"a", "b", "c", "far", None}
    for g in got:
        s = sorted(i for gg, i in data if gg == g)
        assert got[g] == s[len(s) // 2 - 1]
    assert mo.ordered_cutoffs(df.where("false"), "g", "id").isEmpty()


def _regression_data(spark, seed=0, n=400):
    rng = np.random.default_rng(seed)
    data, truth = [], {}
    for d in (5, 8):
        w, b = rng.normal(size=d), float(rng.normal())
        truth[f"reg_d{d}"] = (w, b)
        for i in range(n):
            x = rng.normal(size=d)
            data.append((f"reg_d{d}", x.tolist(), float(x @ w + b)))
    return spark.createDataFrame(data, "dataset string, features array<double>, y double"), truth


def _binary_data(spark, seed=1, n=600):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    x = np.hstack([x, x[:, :1] + x[:, 1:2]])  # a collinear fourth feature
    p = 1 / (1 + np.exp(-(x[:, 0] - 2 * x[:, 1] + 0.3)))
    y = (rng.uniform(size=n) < p).astype(int)
    return spark.createDataFrame([("bin_d4", x[i].tolist(), int(y[i])) for i in range(n)],
                                 "dataset string, features array<double>, y int")


def test_weight_checks_and_round_trips(spark, workdir):
    w = weight_table(spark)
    broken = w.where(~((F.col("model") == "softmax_d2_k3") & (F.col("param") == "kernel")))
    broken = broken.unionByName(w.where((F.col("model") == "softmax_d2_k3") & (F.col("param") == "kernel"))
                                .withColumn("chunk", F.lit(1)))
    checks = {(r["model"], r["param"]): r["complete"] for r in wt.parameter_check(broken).collect()}
    assert checks[("softmax_d2_k3", "kernel")] is False and checks[("linear_d2", "kernel")] is True
    counts = dict(rows(wt.parameter_counts(w), "model", "parameters"))
    assert counts == {"linear_d2": 3, "logistic_d2": 3, "softmax_d2_k3": 9}

    wt.save_weights(w, f"{workdir}/w")
    expected = w.select(*wt.PARAM_KEY, "shape").distinct()
    back = wt.load_weights(spark, f"{workdir}/w", expected)
    assert rows(back, "model", "param", "values") == rows(wt.assemble(w), "model", "param", "values")
    wrong = expected.withColumn("shape", F.when(F.col("param") == "bias", F.array(F.lit(7)))
                                .otherwise(F.col("shape")))
    with pytest.raises(ValueError):
        wt.load_weights(spark, f"{workdir}/w", wrong)

    wt.save_model(w, f"{workdir}/m")
    loaded = wt.load_model(spark, f"{workdir}/m")
    df = samples(spark, "bin_d2", BINARY, "int")
    assert rows(mo.logistic_predict(df, loaded), "sample_id", "probability") == \
        rows(mo.logistic_predict(df, w), "sample_id", "probability")
