"""Feature tables, ordered holdout splits, dense-model scoring and metrics.

Samples are ``(sample_id, dataset, features array<double>, <label>)``.  A
dataset's width is the number after ``_d`` in its name (``reg_d8``: 8) and
its class count the number after ``_k`` (``tag_d5_k3``: 3).

Scoring joins each sample to its model's parameters (one small row per model)
and evaluates the dense layer with array expressions, so it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.sources.weights import dense_layers

CLIP = 1e-7
# A cut-off per group takes some 50 bytes, so these make 5 MB at most.
BROADCAST_GROUPS = 100_000


def dataset_width(dataset: Column) -> Column:
    return F.regexp_extract(dataset, r"_d([0-9]+)", 1).cast("int")


def dataset_classes(dataset: Column) -> Column:
    return F.regexp_extract(dataset, r"_k([0-9]+)", 1).cast("int")


def feature_reason(features: Column, width: Column) -> Column:
    """First failing feature check, or null: null_features, wrong_width, null_element."""
    return (F.when(features.isNull(), F.lit("null_features"))
            .when(F.size(features) != width, F.lit("wrong_width"))
            .when(F.exists(features, lambda x: x.isNull()), F.lit("null_element")))


def label_reason(label: str, kind: str) -> Column:
    """First failing label check for kind 'target', 'binary' or 'multihot', or null."""
    c = F.col(label)
    if kind == "target":
        return F.when(c.isNull(), F.lit("null_target"))
    if kind == "binary":
        return (F.when(c.isNull(), F.lit("null_label"))
                .when(~c.isin(0, 1), F.lit("bad_label")))
    if kind == "multihot":
        k = dataset_classes(F.col("dataset"))
        return (F.when(c.isNull(), F.lit("null_labels"))
                .when(F.size(c) != k, F.lit("wrong_label_width"))
                .when(F.exists(c, lambda y: y.isNull() | ~y.isin(0.0, 1.0)), F.lit("bad_label")))
    raise ValueError(f"unknown label kind {kind!r}")


def feature_table(df: DataFrame, label: str | None = None, kind: str = "target") -> DataFrame:
    """(sample_id, dataset, ok, reason): the first failing check per row, null when ok."""
    reason = feature_reason(F.col("features"), dataset_width(F.col("dataset")))
    if label is not None:
        reason = F.coalesce(reason, label_reason(label, kind))
    return df.select("sample_id", "dataset", reason.isNull().alias("ok"), reason.alias("reason"))


def usable(df: DataFrame, label: str | None = None, kind: str = "target") -> DataFrame:
    """Rows passing the feature checks (and the label checks when ``label`` is given)."""
    reason = feature_reason(F.col("features"), dataset_width(F.col("dataset")))
    if label is not None:
        reason = F.coalesce(reason, label_reason(label, kind))
    return df.where(reason.isNull())


def ordered_cutoffs(rows: DataFrame, group: str, order: str, fraction: float = 0.5,
                    digit_bits: int = 16) -> DataFrame:
    """(group, last): per group, the ``order`` value of the last training row.

    With n rows in a group, the first floor(n * (1 - fraction)) by ``order``, a whole
    number, train; groups in which none trains give no row.  The value is found exactly
    by its digits of ``digit_bits`` bits, from the highest in which a group's values
    differ: rows are counted by their leading digits, the running count shows in which
    range the wanted row lies, and the next pass counts inside that range only.  So
    tasks count and never sort a group, whatever its size, and each window holds at
    most one row per digit.
    """
    keys = rows.select(F.col(group).alias("_group"), F.col(order).cast("long").alias("_key"))

    def digits(column: Column, level: int) -> Column:
        return F.shiftright(column, digit_bits * level)

    levels = -(-64 // digit_bits)
    ends = keys.groupBy("_group").agg(F.min("_key").alias("lo"), F.max("_key").alias("hi"))
    groups, *spread = ends.agg(F.count(F.lit(1)), *[
        F.max(digits(F.col("hi"), i) - digits(F.col("lo"), i)) for i in range(1, levels)]).first()
    # The lowest level above which no group's values differ.
    top = sum((s or 0) > 0 for s in spread)

    def few(found: DataFrame) -> DataFrame:
        """One narrow row per group: broadcast unless there are very many groups."""
        return F.broadcast(found) if groups <= BROADCAST_GROUPS else found

    whole = Window.partitionBy("_group")
    found = None
    for level in range(top, -1, -1):
        if found is None:
            counts = keys.groupBy("_group", digits(F.col("_key"), level).alias("_digits")).agg(F.count(F.lit(1)).alias("_rows"))
            size = F.sum("_rows").over(whole)
            ranked = counts.withColumn("_rank", F.floor(size * F.lit(1 - fraction) + F.lit(1e-9)))
        else:
            above = few(found.select(F.col("_group").alias("_g"), F.col("_digits").alias("_above"), "_rank"))
            inside = keys.join(above, F.col("_group").eqNullSafe(F.col("_g")) & (digits(F.col("_key"), level + 1) == F.col("_above")))
            ranked = inside.groupBy("_group", digits(F.col("_key"), level).alias("_digits")).agg(
                F.count(F.lit(1)).alias("_rows"), F.max("_rank").alias("_rank"))
        upto = ranked.withColumn("_upto", F.sum("_rows").over(whole.orderBy("_digits")))
        before = F.col("_upto") - F.col("_rows")
        found = upto.where((before < F.col("_rank")) & (F.col("_rank") <= F.col("_upto"))).select(
            "_group", "_digits", (F.col("_rank") - before).alias("_rank"))
    return few(found.select(F.col("_group").alias(group), F.col("_digits").alias("last")))


def holdout_split(spark: SparkSession, rows: DataFrame, fraction: float = 0.5,
                  digit_bits: int = 16) -> DataFrame:
    """Adds ``split``: per dataset the first floor(n * (1 - fraction)) rows by sample_id
    are 'train', the rest 'validation'.  Not random, and independent of partitioning.

    Rows that share the last training row's sample_id all train.  The cut-offs of
    :func:`ordered_cutoffs`, one number per dataset, are joined to the rows.
    """
    last = ordered_cutoffs(rows, "dataset", "sample_id", fraction, digit_bits).select(
        F.col("dataset").alias("_dataset"), F.col("last").alias("_last"))
    train = F.coalesce(F.col("sample_id") <= F.col("_last"), F.lit(False))
    return rows.join(last, F.col("dataset").eqNullSafe(F.col("_dataset")), "left").select(
        *[rows[c] for c in rows.columns], F.when(train, "train").otherwise("validation").alias("split"))


# --- scoring ------------------------------------------------------------------------

def linear_scores(features: Column, kernel: Column, bias: Column, k: Column) -> Column:
    """z_j = sum_i x_i * kernel[i * k + j] + bias[j], as an array of k values."""
    return F.transform(
        F.sequence(F.lit(0), k - 1),
        lambda j: F.aggregate(
            F.sequence(F.lit(0), F.size(features) - 1), F.lit(0.0),
            lambda acc, i: acc + F.get(features, i) * F.get(kernel, i * k + j))
        + F.get(bias, j))


def sigmoid(z: Column) -> Column:
    """1 / (1 + exp(-z)), in the form that cannot overflow."""
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).otherwise(
        F.exp(z) / (F.lit(1.0) + F.exp(z)))


def softmax(z: Column) -> Column:
    """exp(z_k - max z) / sum_j exp(z_j - max z)."""
    m = F.array_max(z)
    e = F.transform(z, lambda v: F.exp(v - m))
    return F.transform(e, lambda v: v / F.aggregate(e, F.lit(0.0), lambda a, b: a + b))


def attach_model(samples: DataFrame, weights: DataFrame, prefix: str) -> DataFrame:
    """Join each sample to the dense layer of model ``prefix + suffix of its dataset``.

    ``reg_d8`` with prefix ``linear`` uses model ``linear_d8``.  The model
    side holds one row per model, as wide as a sample, and is broadcast so that the
    samples stay where they are.
    """
    layers = dense_layers(weights.where(F.startswith("model", F.lit(f"{prefix}_d")))).where(F.col("layer_index") == 0)
    model = F.concat(F.lit(prefix), F.regexp_extract("dataset", r"(_d[0-9]+(_k[0-9]+)?)$", 1))
    return samples.withColumn("model", model).join(F.broadcast(layers), "model")


def dense_logits(samples: DataFrame, weights: DataFrame, prefix: str) -> DataFrame:
    """Adds ``z`` (k logits) for every sample, by the model matching its dataset."""
    scored = attach_model(samples, weights, prefix)
    return scored.withColumn("z", linear_scores(F.col("features"), F.col("kernel"),
                                                F.col("bias"), F.col("k")))


def linear_predict(samples: DataFrame, weights: DataFrame, prefix: str = "linear") -> DataFrame:
    return dense_logits(samples, weights, prefix).withColumn("prediction", F.get("z", 0))


def logistic_predict(samples: DataFrame, weights: DataFrame, prefix: str = "logistic") -> DataFrame:
    return dense_logits(samples, weights, prefix).withColumn("probability", sigmoid(F.get("z", 0)))


def softmax_predict(samples: DataFrame, weights: DataFrame, prefix: str = "softmax") -> DataFrame:
    return dense_logits(samples, weights, prefix).withColumn("probability", softmax(F.col("z")))


# --- metrics ------------------------------------------------------------------------

def clip(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(CLIP)), F.lit(1 - CLIP))


def regression_metrics(scored: DataFrame, target: str = "target") -> DataFrame:
    e = F.col("prediction") - F.col(target)
    return scored.groupBy("dataset", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"))


def binary_metrics(scored: DataFrame, label: str = "label") -> DataFrame:
    p, y = clip(F.col("probability")), F.col(label).cast("double")
    loss = -(y * F.ln(p) + (1 - y) * F.ln(1 - p))
    return scored.groupBy("dataset", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(loss).alias("log_loss"))


def counts_by_probability(scored: DataFrame, label: str = "label", digits: int = 9) -> DataFrame:
    """(dataset, split, p, ones, zeros, ones_from, zeros_from) per distinct rounded probability.

    ``ones`` and ``zeros`` count the rows with that label and p; ``*_from`` count those
    with p or more.  The running sums are taken in two steps, over about the square root
    of all possible probabilities and then within each of these ranges, so no task
    sorts a whole dataset.  NaN and null probabilities are left out.
    """
    group = ["dataset", "split"]
    p = F.round("probability", digits)
    y = F.col(label)
    counts = (scored.where(~F.isnan("probability")).groupBy(*group, p.alias("p"))
              .agg(F.count_if(y == 1).alias("ones"), F.count_if(y == 0).alias("zeros"))
              .withColumn("_range", F.floor(F.col("p") * 10 ** (digits // 2))))
    higher = Window.partitionBy(*group).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*group, "_range").agg(F.sum("ones").alias("o"), F.sum("zeros").alias("z"))
    before = ranges.select(*group, "_range", F.coalesce(F.sum("o").over(higher), F.lit(0)).alias("_ones"),
                           F.coalesce(F.sum("z").over(higher), F.lit(0)).alias("_zeros"))
    within = (Window.partitionBy(*group, "_range").orderBy(F.desc("p"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.join(before, [*group, "_range"]).select(
        *group, "p", "ones", "zeros", (F.col("_ones") + F.sum("ones").over(within)).alias("ones_from"),
        (F.col("_zeros") + F.sum("zeros").over(within)).alias("zeros_from"))


def decision_thresholds(scored: DataFrame, label: str = "label") -> DataFrame:
    """Choose each dataset's threshold on its training rows and test it on the others.

    Returns (dataset, threshold, true_positives, false_positives, false_negatives,
    true_negatives, auc).  A row is decided 1 if its rounded probability reaches the
    threshold: the training probability with the largest difference between the
    shares of ones and of zeros decided 1, on ties the largest.  ``auc`` is the share
    of pairs of a one and a zero in which the one has the higher probability, equal ones
    counting half, or null without such pairs.  Datasets whose training rows lack a label
    have no row.  Shares and pairs are compared and counted exactly.
    """
    def exact(c: str) -> Column:
        return F.col(c).cast("decimal(18,0)")

    counts = counts_by_probability(scored, label)
    totals = counts.groupBy("dataset", "split").agg(F.sum("ones").alias("all_ones"),
                                                    F.sum("zeros").alias("all_zeros"))
    counts = counts.join(totals, ["dataset", "split"])
    gain = exact("ones_from") * exact("all_zeros") - exact("zeros_from") * exact("all_ones")
    chosen = (counts.where("split = 'train' AND all_ones > 0 AND all_zeros > 0").groupBy("dataset")
              .agg(F.max(F.struct(gain.alias("gain"), "p"))["p"].alias("threshold")))
    reached = F.col("p") >= F.col("threshold")

    def total(c: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(c))), F.lit(0))

    # Twice the number of pairs won: two for each zero below a one, one for each beside it.
    won = F.sum(exact("ones") * (2 * (F.col("all_zeros") - F.col("zeros_from")) + F.col("zeros"))
                .cast("decimal(19,0)"))
    pairs = F.max(exact("all_ones") * exact("all_zeros"))
    tested = counts.where("split = 'validation'").drop("split")
    return chosen.join(tested, "dataset", "left").groupBy("dataset", "threshold").agg(
        total("ones", reached).alias("true_positives"), total("zeros", reached).alias("false_positives"),
        total("ones", ~reached).alias("false_negatives"), total("zeros", ~reached).alias("true_negatives"),
        F.when(pairs > 0, won.cast("double") / (2 * pairs.cast("double"))).alias("auc"))


def first_argmax(a: Column) -> Column:
    """0-based index of the first largest value."""
    return F.array_position(a, F.array_max(a)) - 1


def multiclass_metrics(scored: DataFrame, labels: str = "labels") -> DataFrame:
    y, p = F.col(labels), F.col("probability")
    ce = -F.aggregate(F.zip_with(y, p, lambda a, b: a * F.ln(clip(b))), F.lit(0.0),
                      lambda acc, v: acc + v)
    hit = (first_argmax(y) == first_argmax(p)).cast("double")
    return scored.groupBy("dataset", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(ce).alias("cross_entropy"),
        F.avg(hit).alias("accuracy"))


# --- Reference SQL (DuckDB) ----------------------------------------------------------
def _usable_sql(table: str, label_check: str) -> str:
    return f"""
s AS (SELECT *, CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER) AS width,
             TRY_CAST(regexp_extract(dataset, '_k([0-9]+)', 1) AS INTEGER) AS classes
      FROM {table}),
u AS (SELECT * FROM s WHERE features IS NOT NULL AND len(features) = width
        AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL)) AND {label_check}),
h AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY dataset ORDER BY sample_id)
                          <= floor(count(*) OVER (PARTITION BY dataset) * 0.5)
                     THEN 'train' ELSE 'validation' END AS split FROM u)"""


PARAMS_SQL = """
params AS (SELECT model, layer_index, param, any_value(shape) AS shape,
                  flatten(list(data ORDER BY chunk)) AS v
           FROM model_weights GROUP BY model, layer_index, param),
dense AS (SELECT k.model, k.shape[1] AS d, k.shape[2] AS kk, k.v AS kernel, b.v AS bias
          FROM params k JOIN params b ON k.model = b.model AND k.layer_index = b.layer_index
          WHERE k.param = 'kernel' AND b.param = 'bias' AND k.layer_index = 0)"""

FEATURE_TABLE_SQL = """
SELECT sample_id, dataset, reason IS NULL AS ok, reason FROM (
  SELECT sample_id, dataset,
         CASE WHEN features IS NULL THEN 'null_features'
              WHEN len(features) <> CAST(regexp_extract(dataset, '_d([0-9]+)', 1) AS INTEGER) THEN 'wrong_width'
              WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_element'
              WHEN target IS NULL THEN 'null_target' END AS reason
  FROM regression_samples)"""

HOLDOUT_SPLIT_SQL = "WITH " + _usable_sql("regression_samples", "target IS NOT NULL") + """
SELECT sample_id, dataset, split FROM h"""

LINEAR_PREDICT_SQL = "WITH " + _usable_sql("regression_samples", "true") + "," + PARAMS_SQL + """
SELECT s.sample_id, s.dataset,
       list_sum(list_transform(range(s.width), lambda i: s.features[i + 1] * d.kernel[i + 1])) + d.bias[1] AS prediction
FROM u s JOIN dense d ON d.model = 'linear' || regexp_extract(s.dataset, '(_d[0-9]+)$', 1)"""

LOGISTIC_PREDICT_SQL = "WITH " + _usable_sql("binary_samples", "true") + "," + PARAMS_SQL + """,
z AS (SELECT s.sample_id, s.dataset,
             list_sum(list_transform(range(s.width), lambda i: s.features[i + 1] * d.kernel[i + 1])) + d.bias[1] AS z
      FROM u s JOIN dense d ON d.model = 'logistic' || regexp_extract(s.dataset, '(_d[0-9]+)$', 1))
SELECT sample_id, dataset,
       CASE WHEN z >= 0 THEN 1.0 / (1.0 + exp(-z)) ELSE exp(z) / (1.0 + exp(z)) END AS probability FROM z"""

SOFTMAX_PREDICT_SQL = "WITH " + _usable_sql("multilabel_samples", "true") + "," + PARAMS_SQL + """,
z AS (SELECT s.sample_id, s.dataset,
             list_transform(range(d.kk), lambda j: list_sum(list_transform(range(s.width),
                 lambda i: s.features[i + 1] * d.kernel[i * d.kk + j + 1])) + d.bias[j + 1]) AS z
      FROM u s JOIN dense d ON d.model = 'softmax' || regexp_extract(s.dataset, '(_d[0-9]+_k[0-9]+)$', 1)),
e AS (SELECT sample_id, dataset, list_transform(z, lambda v: exp(v - list_max(z))) AS e FROM z)
SELECT sample_id, dataset, list_transform(e, lambda v: v / list_sum(e)) AS probability FROM e"""

REGRESSION_METRICS_SQL = "WITH " + _usable_sql("regression_samples", "target IS NOT NULL") + "," + PARAMS_SQL + """,
p AS (SELECT h.dataset, h.split, h.target,
             list_sum(list_transform(range(h.width), lambda i: h.features[i + 1] * d.kernel[i + 1])) + d.bias[1] AS prediction
      FROM h JOIN dense d ON d.model = 'linear' || regexp_extract(h.dataset, '(_d[0-9]+)$', 1))
SELECT dataset, split, count(*)::BIGINT AS n_rows, avg((prediction - target) * (prediction - target)) AS mse,
       avg(abs(prediction - target)) AS mae
FROM p GROUP BY dataset, split"""

BINARY_METRICS_SQL = "WITH " + _usable_sql("binary_samples", "label IN (0, 1)") + "," + PARAMS_SQL + """,
z AS (SELECT h.dataset, h.split, h.label,
             list_sum(list_transform(range(h.width), lambda i: h.features[i + 1] * d.kernel[i + 1])) + d.bias[1] AS z
      FROM h JOIN dense d ON d.model = 'logistic' || regexp_extract(h.dataset, '(_d[0-9]+)$', 1)),
p AS (SELECT *, least(greatest(CASE WHEN z >= 0 THEN 1.0 / (1.0 + exp(-z)) ELSE exp(z) / (1.0 + exp(z)) END,
                               1e-7), 1 - 1e-7) AS p FROM z)
SELECT dataset, split, count(*)::BIGINT AS n_rows, avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss
FROM p GROUP BY dataset, split"""

DECISION_THRESHOLDS_SQL = BINARY_METRICS_SQL[:BINARY_METRICS_SQL.index("p AS (SELECT *, least")] + """
p AS (SELECT dataset, split, label,
             round(CASE WHEN z >= 0 THEN 1.0 / (1.0 + exp(-z)) ELSE exp(z) / (1.0 + exp(z)) END, 9) AS p
      FROM z WHERE NOT isnan(z)),
train AS (SELECT dataset, p, sum(label) OVER w AS ones, sum(1 - label) OVER w AS zeros,
                 sum(label) OVER (PARTITION BY dataset) AS all_ones,
                 sum(1 - label) OVER (PARTITION BY dataset) AS all_zeros
          FROM p WHERE split = 'train' WINDOW w AS (PARTITION BY dataset ORDER BY p DESC RANGE UNBOUNDED PRECEDING)),
chosen AS (SELECT dataset, p AS threshold FROM train WHERE all_ones > 0 AND all_zeros > 0
           QUALIFY row_number() OVER (PARTITION BY dataset
                                      ORDER BY ones * all_zeros - zeros * all_ones DESC, p DESC) = 1),
v AS (SELECT * FROM p WHERE split = 'validation'),
pairs AS (SELECT a.dataset, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc
          FROM v a JOIN v b ON a.dataset = b.dataset AND a.label = 1 AND b.label = 0 GROUP BY a.dataset)
SELECT c.dataset, any_value(threshold) AS threshold,
       count(*) FILTER (p >= threshold AND label = 1)::BIGINT AS true_positives,
       count(*) FILTER (p >= threshold AND label = 0)::BIGINT AS false_positives,
       count(*) FILTER (p < threshold AND label = 1)::BIGINT AS false_negatives,
       count(*) FILTER (p < threshold AND label = 0)::BIGINT AS true_negatives, any_value(auc) AS auc
FROM chosen c LEFT JOIN v ON v.dataset = c.dataset LEFT JOIN pairs ON pairs.dataset = c.dataset
GROUP BY c.dataset"""

MULTICLASS_METRICS_SQL = "WITH " + _usable_sql(
    "multilabel_samples",
    "labels IS NOT NULL AND len(labels) = classes AND NOT list_bool_or(list_transform(labels, lambda y: y IS NULL OR y NOT IN (0.0, 1.0)))"
) + "," + PARAMS_SQL + """,
z AS (SELECT h.dataset, h.split, h.labels,
             list_transform(range(d.kk), lambda j: list_sum(list_transform(range(h.width),
                 lambda i: h.features[i + 1] * d.kernel[i * d.kk + j + 1])) + d.bias[j + 1]) AS z
      FROM h JOIN dense d ON d.model = 'softmax' || regexp_extract(h.dataset, '(_d[0-9]+_k[0-9]+)$', 1)),
e AS (SELECT *, list_transform(z, lambda v: exp(v - list_max(z))) AS e FROM z),
p AS (SELECT *, list_transform(e, lambda v: v / list_sum(e)) AS p FROM e)
SELECT dataset, split, count(*)::BIGINT AS n_rows,
       avg(-list_sum(list_transform(range(len(labels)),
           lambda i: labels[i + 1] * ln(least(greatest(p[i + 1], 1e-7), 1 - 1e-7))))) AS cross_entropy,
       avg(CASE WHEN list_position(labels, list_max(labels)) = list_position(p, list_max(p)) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p GROUP BY dataset, split"""
