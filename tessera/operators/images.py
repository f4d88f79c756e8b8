"""Image table preparation: shape checks, layout, rescaling and mean centring.

Images are ``(image_id, layout, tensor struct<height, width, channels,
data array<float>>)``.  ``height``, ``width`` and ``channels`` describe the
picture whatever the layout; ``layout`` is ``channels_last`` (data in
height, width, channel order) or ``channels_first``.  Everything here is a
column expression over one row, so it runs inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Input rules of the two classifiers: exact side with the classifier,
# smallest side without it.
NETWORK_SIDES = {
    "vgg16": {"top": 224, "min": 48},
    "inception_v3": {"top": 299, "min": 139},
}

# Per-channel means subtracted after the RGB to BGR swap (B, G, R order).
BGR_MEANS = (103.939, 116.779, 123.68)

def cell_count(t: Column) -> Column:
    return t["height"] * t["width"] * t["channels"]


def readable(t: Column) -> Column:
    """Tensor present and holding height * width * channels values."""
    return t.isNotNull() & (F.coalesce(F.size(t["data"]), F.lit(-1)) == cell_count(t))


def shape_reason(t: Column, network: str, include_top: bool) -> Column:
    """First failing check of a picture for a network, or null when it fits."""
    sides = NETWORK_SIDES[network]
    h, w = t["height"], t["width"]
    if include_top:
        size_ok = (h == sides["top"]) & (w == sides["top"])
    else:
        size_ok = (h >= sides["min"]) & (w >= sides["min"])
    return (F.when(t.isNull(), F.lit("null_tensor"))
            .when(F.coalesce(F.size(t["data"]), F.lit(-1)) != cell_count(t), F.lit("bad_length"))
            .when(t["channels"] != 3, F.lit("channels"))
            .when(~size_ok, F.lit("size")))


def shape_check(images: DataFrame) -> DataFrame:
    """(image_id, network, include_top, ok, reason): four cases per picture."""
    cases = [(net, top) for net in NETWORK_SIDES for top in (True, False)]
    t = F.col("tensor")
    structs = [F.struct(F.lit(net).alias("network"), F.lit(top).alias("include_top"),
                        shape_reason(t, net, top).alias("reason")) for net, top in cases]
    return (images.select("image_id", F.explode(F.array(*structs)).alias("c"))
            .select("image_id", "c.network", "c.include_top",
                    F.col("c.reason").isNull().alias("ok"), "c.reason"))


def channels_last(images: DataFrame) -> DataFrame:
    """Readable pictures with data in height, width, channel order.

    For channels_first data, output position (y * W + x) * C + c takes input
    position (c * H + y) * W + x.  Values are moved, never changed.
    """
    t = F.col("tensor")
    h, w, c = t["height"], t["width"], t["channels"]

    def source(i):
        ch = i % c
        x = (i / c).cast("int") % w
        y = (i / (c * w)).cast("int")
        return F.get(t["data"], (ch * h + y) * w + x)

    moved = F.transform(F.sequence(F.lit(0), cell_count(t) - 1), source)
    data = F.when(F.col("layout") == "channels_first", moved).otherwise(t["data"])
    return images.where(readable(t)).withColumn("tensor", t.withField("data", data))


def channels_first(images: DataFrame) -> DataFrame:
    """Readable pictures with data in channel, height, width order; ``layout`` follows.

    The inverse of :func:`channels_last`: output position (c * H + y) * W + x
    takes channels-last position (y * W + x) * C + c.
    """
    last = channels_last(images)
    t = F.col("tensor")
    h, w, c = t["height"], t["width"], t["channels"]

    def source(i):
        x = i % w
        y = (i / w).cast("int") % h
        ch = (i / (w * h)).cast("int")
        return F.get(t["data"], (y * w + x) * c + ch)

    moved = F.transform(F.sequence(F.lit(0), cell_count(t) - 1), source)
    return (last.withColumn("tensor", t.withField("data", moved))
            .withColumn("layout", F.lit("channels_first")))


def convert_layout(images: DataFrame, to_layout: str) -> DataFrame:
    """Readable pictures in ``to_layout`` ('channels_last' or 'channels_first')."""
    if to_layout == "channels_last":
        return channels_last(images).withColumn("layout", F.lit("channels_last"))
    if to_layout == "channels_first":
        return channels_first(images)
    raise ValueError(f"unknown layout {to_layout!r}")


def rescale(images: DataFrame) -> DataFrame:
    """Each value v becomes (v / 255 - 0.5) * 2: 0..255 to -1..1, not clipped."""
    t = F.col("tensor")
    data = F.transform(t["data"], lambda v: ((v.cast("double") / 255.0 - 0.5) * 2.0).cast("float"))
    return images.withColumn("tensor", t.withField("data", data))


def mean_center(images: DataFrame) -> DataFrame:
    """RGB to BGR, then subtract the per-channel means; three-channel pictures only."""
    t = F.col("tensor")
    means = F.array(*[F.lit(m) for m in BGR_MEANS])

    def value(v, i):
        ch = i % 3
        return (F.get(t["data"], i - ch + (2 - ch)).cast("double") - F.get(means, ch)).cast("float")

    data = F.transform(t["data"], value)
    return images.where(t["channels"] == 3).withColumn("tensor", t.withField("data", data))


def prepare(images: DataFrame, network: str, include_top: bool) -> tuple[DataFrame, DataFrame]:
    """Pictures a network accepts, in channels-last order and its input convention.

    VGG16 pictures are mean-centred in BGR order; Inception V3 pictures are
    rescaled to -1..1.  Returns (kept, rejected) where rejected holds
    (image_id, reason).
    """
    reason = shape_reason(F.col("tensor"), network, include_top)
    kept = channels_last(images.where(reason.isNull()))
    kept = mean_center(kept) if network == "vgg16" else rescale(kept)
    rejected = images.where(reason.isNotNull()).select("image_id", reason.alias("reason"))
    return kept.select("image_id", "tensor"), rejected


# --- Reference SQL (DuckDB) ----------------------------------------------------------
_LAST_SQL = """
r AS (SELECT image_id, layout, tensor FROM images
      WHERE tensor IS NOT NULL AND len(tensor.data) = tensor.height * tensor.width * tensor.channels),
l AS (SELECT image_id, tensor.height AS h, tensor.width AS w, tensor.channels AS c,
             CASE WHEN layout = 'channels_first'
                  THEN list_transform(range(tensor.height * tensor.width * tensor.channels),
                         lambda i: tensor.data[((i % tensor.channels) * tensor.height
                                          + (i // (tensor.channels * tensor.width))) * tensor.width
                                          + ((i // tensor.channels) % tensor.width) + 1])
                  ELSE tensor.data END AS data
      FROM r)"""


def _tensor_sql(data: str) -> str:
    return ("struct_pack(height := h, width := w, channels := c, "
            f"data := CAST({data} AS FLOAT[])) AS tensor")


IMAGE_SHAPE_CHECK_SQL = """
WITH cases AS (SELECT * FROM (VALUES ('vgg16', true, 224, 48), ('vgg16', false, 224, 48),
                                     ('inception_v3', true, 299, 139), ('inception_v3', false, 299, 139))
               AS t(network, include_top, top_side, min_side)),
j AS (SELECT image_id, network, include_top,
             CASE WHEN tensor IS NULL THEN 'null_tensor'
                  WHEN coalesce(len(tensor.data), -1) <> tensor.height * tensor.width * tensor.channels THEN 'bad_length'
                  WHEN tensor.channels <> 3 THEN 'channels'
                  WHEN include_top AND NOT (tensor.height = top_side AND tensor.width = top_side) THEN 'size'
                  WHEN NOT include_top AND NOT (tensor.height >= min_side AND tensor.width >= min_side) THEN 'size'
             END AS reason
      FROM images, cases)
SELECT image_id, network, include_top, reason IS NULL AS ok, reason FROM j"""

IMAGE_LAYOUT_SQL = "WITH " + _LAST_SQL + """
SELECT image_id, """ + _tensor_sql("data") + " FROM l"

IMAGE_RESCALE_SQL = "WITH " + _LAST_SQL + """
SELECT image_id, """ + _tensor_sql(
    "list_transform(data, lambda v: CAST((v::DOUBLE / 255.0 - 0.5) * 2.0 AS FLOAT))") + " FROM l"

_CENTER = ("list_transform(range(len(data)), lambda i: CAST(data[i - (i % 3) + (2 - (i % 3)) + 1]::DOUBLE"
           " - [103.939, 116.779, 123.68][(i % 3) + 1] AS FLOAT))")

IMAGE_MEAN_CENTER_SQL = "WITH " + _LAST_SQL + """
SELECT image_id, """ + _tensor_sql(_CENTER) + " FROM l WHERE c = 3"

IMAGE_PREPROCESS_INCEPTION_SQL = "WITH " + _LAST_SQL + """
SELECT image_id, """ + _tensor_sql(
    "list_transform(data, lambda v: CAST((v::DOUBLE / 255.0 - 0.5) * 2.0 AS FLOAT))") + """
FROM l WHERE c = 3 AND h >= 139 AND w >= 139"""

IMAGE_PREPROCESS_VGG_SQL = "WITH " + _LAST_SQL + """
SELECT image_id, """ + _tensor_sql(_CENTER) + """
FROM l WHERE c = 3 AND h = 224 AND w = 224"""
