"""Operators on stored feature maps: validation, pooling, joining, normalising, top classes.

Feature maps are ``(map_id, image_id, extractor, tensor)``, channels-last:
cell (y, x, c) at position ``(y * width + x) * channels + c``.  A map is
readable when its tensor is present and holds height * width * channels
values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.images import cell_count, readable

# Shapes (height, width, channels) each stored extractor produces.
EXTRACTOR_SHAPES = {
    "vgg16_pool5": (1, 1, 512),
    "alexnet_stage4": (3, 3, 256),
    "mixed_1x1": (4, 4, 64),
    "mixed_5x5": (4, 4, 64),
    "mixed_3x3dbl": (4, 4, 96),
    "mixed_pool": (4, 4, 32),
}

# Branches of an Inception-style block, in the order they are joined.
BRANCH_ORDER = ("mixed_1x1", "mixed_5x5", "mixed_3x3dbl", "mixed_pool")

# Classifier heads stored for the extractors whose maps they score.
HEAD_FOR_EXTRACTOR = {"vgg16_pool5": "head_vgg16", "alexnet_stage4": "head_alexnet"}


def readable_maps(maps: DataFrame) -> DataFrame:
    return maps.where(readable(F.col("tensor")))


def _cells(t: Column) -> Column:
    return t["height"] * t["width"]


def pool(maps: DataFrame, mode: str) -> DataFrame:
    """(map_id, image_id, extractor, features): per-channel "avg" or "max", or "flatten"."""
    t = F.col("tensor")
    c = t["channels"]
    if mode == "flatten":
        feats = t["data"]
    elif mode in ("avg", "max"):
        def channel(ch):
            vals = F.transform(F.sequence(F.lit(0), _cells(t) - 1),
                               lambda p: F.get(t["data"], p * c + ch).cast("double"))
            if mode == "max":
                return F.array_max(vals)
            return F.aggregate(vals, F.lit(0.0), lambda a, v: a + v) / _cells(t)
        feats = F.transform(F.sequence(F.lit(0), c - 1), channel)
    else:
        raise ValueError(f"pooling must be 'avg', 'max' or 'flatten', got {mode!r}")
    return readable_maps(maps).select("map_id", "image_id", "extractor", feats.alias("features"))


def validate_maps(maps: DataFrame) -> DataFrame:
    """(map_id, ok, reason): null_tensor, bad_length, shape, or repeat.

    A repeat is a map whose (image_id, extractor) has another map passing the
    earlier checks with a smaller map_id, so exactly one map per pair is ok.
    """
    t = F.col("tensor")
    expected = F.create_map(*[x for e, s in EXTRACTOR_SHAPES.items()
                              for x in (F.lit(e), F.array(*[F.lit(v) for v in s]))])
    want = F.element_at(expected, F.col("extractor"))
    shape_ok = (want.isNotNull() & (F.get(want, 0) == t["height"]) & (F.get(want, 1) == t["width"])
                & (F.get(want, 2) == t["channels"]))
    early = (F.when(t.isNull(), F.lit("null_tensor"))
             .when(F.coalesce(F.size(t["data"]), F.lit(-1)) != cell_count(t), F.lit("bad_length"))
             .when(~shape_ok, F.lit("shape")))
    checked = maps.select("map_id", "image_id", "extractor", early.alias("early"))
    first_ok = (checked.where(F.col("early").isNull()).groupBy("image_id", "extractor")
                .agg(F.min("map_id").alias("keep")))
    reason = F.coalesce(F.col("early"), F.when(F.col("map_id") != F.col("keep"), F.lit("repeat")))
    return (checked.join(first_ok, ["image_id", "extractor"], "left")
            .select("map_id", reason.isNull().alias("ok"), reason.alias("reason")))


def concat_branches(maps: DataFrame, branches=BRANCH_ORDER) -> DataFrame:
    """(image_id, tensor): the branch maps of each image joined along channels.

    Images need one readable map of every branch, all of equal height and
    width; each output cell lists the first branch's channels, then the next.
    """
    one = (readable_maps(maps).where(F.col("extractor").isin(list(branches)))
           .groupBy("image_id", "extractor").agg(F.min_by("tensor", "map_id").alias("tensor")))
    per_image = one.groupBy("image_id").agg(*[
        F.first(F.when(F.col("extractor") == b, F.col("tensor")), ignorenulls=True).alias(f"b{i}")
        for i, b in enumerate(branches)])
    ts = [F.col(f"b{i}") for i in range(len(branches))]
    same = F.lit(True)
    for t in ts:
        same = same & t.isNotNull() & (t["height"] == ts[0]["height"]) & (t["width"] == ts[0]["width"])
    channels = sum((t["channels"] for t in ts[1:]), ts[0]["channels"])
    data = F.flatten(F.transform(
        F.sequence(F.lit(0), _cells(ts[0]) - 1),
        lambda p: F.concat(*[F.slice(t["data"], p * t["channels"] + 1, t["channels"]) for t in ts])))
    tensor = F.struct(ts[0]["height"].alias("height"), ts[0]["width"].alias("width"),
                      channels.alias("channels"), data.alias("data"))
    return per_image.where(same).select("image_id", tensor.alias("tensor"))


def _values(maps: DataFrame) -> DataFrame:
    """(extractor, channel, v): every stored value of every readable map."""
    t = F.col("tensor")
    return (readable_maps(maps)
            .select("extractor", t["channels"].alias("c"), F.posexplode(t["data"]).alias("i", "v"))
            .select("extractor", (F.col("i") % F.col("c")).cast("int").alias("channel"),
                    F.col("v").cast("double").alias("v")))


def channel_statistics(maps: DataFrame) -> DataFrame:
    """(extractor, channel, n_values, mean, variance, maximum, zero_share) per channel."""
    return _values(maps).groupBy("extractor", "channel").agg(
        F.count(F.lit(1)).alias("n_values"), F.avg("v").alias("mean"),
        F.var_pop("v").alias("variance"), F.max("v").alias("maximum"),
        F.avg((F.col("v") == 0).cast("double")).alias("zero_share"))


def normalize(maps: DataFrame, gamma: float = 1.0, beta: float = 0.0, eps: float = 1e-3) -> DataFrame:
    """(map_id, tensor): per extractor and channel, gamma * (x - mean) / sqrt(var + eps) + beta.

    Statistics cover all readable maps of the extractor (a whole-table
    batch normalisation); they are aggregated with partial sums and joined
    back as one small row per extractor, which is broadcast so that the maps stay
    where they are.
    """
    stats = (_values(maps).groupBy("extractor", "channel")
             .agg(F.avg("v").alias("m"), F.var_pop("v").alias("var"))
             .groupBy("extractor")
             .agg(F.array_sort(F.collect_list(F.struct("channel", "m", "var"))).alias("s")))
    t = F.col("tensor")

    def value(v, i):
        st = F.get(F.col("s"), i % t["channels"])
        return (F.lit(gamma) * (v.cast("double") - st["m"]) / F.sqrt(st["var"] + F.lit(eps))
                + F.lit(beta)).cast("float")

    return (readable_maps(maps).join(F.broadcast(stats), "extractor")
            .select("map_id", t.withField("data", F.transform(t["data"], value)).alias("tensor")))


def top_classes(scored: DataFrame, class_names: DataFrame, k: int = 5,
                key: str = "map_id") -> DataFrame:
    """(key, rank, class_id, name, probability): the k most probable classes per row.

    Ties go to the smaller class_id.  Ranking sorts each row's own array, so
    nothing is shuffled before the join to the class list (which adaptive
    execution broadcasts when it is small).
    """
    ranked = F.slice(F.array_sort(F.transform(
        "probability", lambda p, i: F.struct((-p).alias("neg"), i.alias("class_id")))), 1, k)
    top = scored.select(key, F.posexplode(ranked).alias("pos", "c")).select(
        key, (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("c.class_id").cast("int").alias("class_id"), (-F.col("c.neg")).alias("probability"))
    names = class_names.select(F.col("class_id").cast("int"), "name")
    return top.join(names, "class_id", "left").select(key, "rank", "class_id", "name", "probability")


# --- Reference SQL (DuckDB) ----------------------------------------------------------
_READABLE_MAPS_SQL = """
r AS (SELECT map_id, image_id, extractor, tensor, tensor.height AS h, tensor.width AS w, tensor.channels AS c,
             tensor.data AS data
      FROM feature_maps
      WHERE tensor IS NOT NULL AND len(tensor.data) = tensor.height * tensor.width * tensor.channels)"""

POOL_FEATURES_AVG_SQL = "WITH " + _READABLE_MAPS_SQL + """
SELECT map_id, image_id, extractor,
       list_transform(range(c), lambda ch: list_sum(list_transform(range(h * w), lambda p: data[p * c + ch + 1]::DOUBLE)) / (h * w)) AS features
FROM r"""

POOL_FEATURES_MAX_SQL = "WITH " + _READABLE_MAPS_SQL + """
SELECT map_id, image_id, extractor,
       list_transform(range(c), lambda ch: list_max(list_transform(range(h * w), lambda p: data[p * c + ch + 1]::DOUBLE))) AS features
FROM r"""

FLATTEN_FEATURES_SQL = "WITH " + _READABLE_MAPS_SQL + """
SELECT map_id, image_id, extractor, data AS features FROM r"""

CHANNEL_STATISTICS_SQL = "WITH " + _READABLE_MAPS_SQL + """,
v AS (SELECT extractor, c, unnest(data) AS v, unnest(range(len(data))) AS i FROM r)
SELECT extractor, (i % c)::INTEGER AS channel, count(*)::BIGINT AS n_values, avg(v::DOUBLE) AS mean,
       var_pop(v::DOUBLE) AS variance, max(v::DOUBLE) AS maximum,
       avg(CASE WHEN v = 0 THEN 1.0 ELSE 0.0 END) AS zero_share
FROM v GROUP BY extractor, channel"""

NORMALIZE_FEATURES_SQL = "WITH " + _READABLE_MAPS_SQL + """,
v AS (SELECT extractor, c, unnest(data) AS v, unnest(range(len(data))) AS i FROM r),
s AS (SELECT extractor, i % c AS channel, avg(v::DOUBLE) AS m, var_pop(v::DOUBLE) AS var FROM v GROUP BY ALL),
a AS (SELECT extractor, list(m ORDER BY channel) AS m, list(var ORDER BY channel) AS var FROM s GROUP BY extractor)
SELECT map_id, struct_pack(height := h, width := w, channels := c,
       data := CAST(list_transform(range(len(data)),
               lambda i: CAST((data[i + 1]::DOUBLE - a.m[(i % c) + 1]) / sqrt(a.var[(i % c) + 1] + 0.001) AS FLOAT))
               AS FLOAT[])) AS tensor
FROM r JOIN a USING (extractor)"""

CONCAT_FEATURES_SQL = "WITH " + _READABLE_MAPS_SQL + """,
one AS (SELECT image_id, extractor, arg_min(tensor, map_id) AS t FROM r
        WHERE extractor IN ('mixed_1x1', 'mixed_5x5', 'mixed_3x3dbl', 'mixed_pool') GROUP BY ALL),
p AS (SELECT image_id,
             any_value(t) FILTER (WHERE extractor = 'mixed_1x1') AS a,
             any_value(t) FILTER (WHERE extractor = 'mixed_5x5') AS b,
             any_value(t) FILTER (WHERE extractor = 'mixed_3x3dbl') AS c,
             any_value(t) FILTER (WHERE extractor = 'mixed_pool') AS d
      FROM one GROUP BY image_id)
SELECT image_id, struct_pack(height := a.height, width := a.width,
       channels := a.channels + b.channels + c.channels + d.channels,
       data := CAST(flatten(list_transform(range(a.height * a.width), lambda q:
           list_concat(a.data[q * a.channels + 1 : (q + 1) * a.channels],
                       b.data[q * b.channels + 1 : (q + 1) * b.channels],
                       c.data[q * c.channels + 1 : (q + 1) * c.channels],
                       d.data[q * d.channels + 1 : (q + 1) * d.channels]))) AS FLOAT[])) AS tensor
FROM p
WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL
  AND a.height = b.height AND a.height = c.height AND a.height = d.height
  AND a.width = b.width AND a.width = c.width AND a.width = d.width"""

FEATURE_MAP_VALIDATION_SQL = """
WITH shapes AS (SELECT * FROM (VALUES ('vgg16_pool5', 1, 1, 512), ('alexnet_stage4', 3, 3, 256),
                                      ('mixed_1x1', 4, 4, 64), ('mixed_5x5', 4, 4, 64),
                                      ('mixed_3x3dbl', 4, 4, 96), ('mixed_pool', 4, 4, 32)) AS t(extractor, eh, ew, ec)),
e AS (SELECT m.map_id, m.image_id, m.extractor,
             CASE WHEN m.tensor IS NULL THEN 'null_tensor'
                  WHEN len(m.tensor.data) <> m.tensor.height * m.tensor.width * m.tensor.channels THEN 'bad_length'
                  WHEN s.eh IS NULL OR m.tensor.height <> s.eh OR m.tensor.width <> s.ew OR m.tensor.channels <> s.ec
                    THEN 'shape' END AS early
      FROM feature_maps m LEFT JOIN shapes s USING (extractor)),
k AS (SELECT image_id, extractor, min(map_id) AS keep FROM e WHERE early IS NULL GROUP BY ALL),
f AS (SELECT e.map_id, coalesce(early, CASE WHEN e.map_id <> k.keep THEN 'repeat' END) AS reason
      FROM e LEFT JOIN k USING (image_id, extractor))
SELECT map_id, reason IS NULL AS ok, reason FROM f"""

_HEAD_SQL = _READABLE_MAPS_SQL + """,
params AS (SELECT model, layer_index, param, flatten(list(data ORDER BY chunk)) AS v, any_value(shape) AS shape
           FROM model_weights WHERE model IN ('head_vgg16', 'head_alexnet') GROUP BY ALL),
l0 AS (SELECT k.model, k.shape[1] AS d, k.shape[2] AS k, k.v AS kern, b.v AS bias FROM params k JOIN params b
       USING (model, layer_index) WHERE k.param = 'kernel' AND b.param = 'bias' AND layer_index = 0),
l1 AS (SELECT k.model, k.shape[1] AS d, k.shape[2] AS k, k.v AS kern, b.v AS bias FROM params k JOIN params b
       USING (model, layer_index) WHERE k.param = 'kernel' AND b.param = 'bias' AND layer_index = 1),
x AS (SELECT map_id, CASE extractor WHEN 'vgg16_pool5' THEN 'head_vgg16' ELSE 'head_alexnet' END AS model, data
      FROM r WHERE extractor IN ('vgg16_pool5', 'alexnet_stage4')),
h AS (SELECT x.map_id, x.model,
             list_transform(range(l0.k), lambda j: greatest(0.0, list_sum(list_transform(range(l0.d),
                 lambda i: x.data[i + 1]::DOUBLE * l0.kern[i * l0.k + j + 1])) + l0.bias[j + 1])) AS h
      FROM x JOIN l0 USING (model)),
z AS (SELECT h.map_id, h.model,
             list_transform(range(l1.k), lambda j: list_sum(list_transform(range(l1.d),
                 lambda i: h.h[i + 1] * l1.kern[i * l1.k + j + 1])) + l1.bias[j + 1]) AS z
      FROM h JOIN l1 USING (model)),
e AS (SELECT map_id, model, list_transform(z, lambda v: exp(v - list_max(z))) AS e FROM z),
p AS (SELECT map_id, model, list_transform(e, lambda v: v / list_sum(e)) AS probability FROM e)"""

SCORE_HEAD_SQL = "WITH " + _HEAD_SQL + """
SELECT map_id, model, probability FROM p"""

TOP_CLASSES_SQL = "WITH " + _HEAD_SQL + """,
u AS (SELECT map_id, unnest(probability) AS probability, unnest(range(len(probability))) AS class_id FROM p),
r2 AS (SELECT *, row_number() OVER (PARTITION BY map_id ORDER BY probability DESC, class_id) AS rank FROM u)
SELECT map_id, rank::INTEGER AS rank, class_id::INTEGER AS class_id, n.name, probability
FROM r2 LEFT JOIN class_names n USING (class_id) WHERE rank <= 5"""
