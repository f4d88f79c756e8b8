from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from support import rows
from tessera.operators import dense_heads
from tessera.operators import features as fo
from tessera.operators import images as io
from tessera.operators import inference
from tessera.operators.networks import NETWORKS, Net, Params, output_shape, parameter_count
from tessera.sources import weights as wt

TENSOR = "struct<height:int,width:int,channels:int,data:array<float>>"


def pixel(i, y, x, c):
    return float((31 * i + 17 * y + 7 * x + 101 * c) % 256)


def picture(i, h, w, c, layout="channels_last"):
    if layout == "channels_last":
        data = [pixel(i, y, x, ch) for y in range(h) for x in range(w) for ch in range(c)]
    else:
        data = [pixel(i, y, x, ch) for ch in range(c) for y in range(h) for x in range(w)]
    return (i, layout, (h, w, c, data))


def images(spark, pics):
    return spark.createDataFrame(pics, f"image_id bigint, layout string, tensor {TENSOR}")


def grid_maps(spark):
    """Made-up map G: 4 x 4 x 1 holding 1 to 16 by rows, plus copies and damaged maps."""
    g = [float(v) for v in range(1, 17)]
    data = [(1, 10, "m", (4, 4, 1, g)), (2, 11, "m", (4, 4, 1, g)),
            (3, 12, "m", None), (4, 13, "m", (4, 4, 1, g[:8]))]
    return spark.createDataFrame(data, f"map_id bigint, image_id bigint, extractor string, tensor {TENSOR}")


def test_layout_moves_values_without_changing_them(spark):
    pics = [picture(1, 3, 5, 3, "channels_first"), picture(2, 3, 5, 3), (3, "channels_last", None),
            (4, "channels_last", (2, 2, 3, [1.0] * 6))]
    out = {r["image_id"]: r["tensor"]["data"] for r in io.channels_last(images(spark, pics)).collect()}
    assert set(out) == {1, 2}
    assert out[1] == [pixel(1, y, x, c) for y in range(3) for x in range(5) for c in range(3)]
    assert out[2] == picture(2, 3, 5, 3)[2][3]


def test_layout_round_trip(spark):
    pics = images(spark, [picture(1, 4, 3, 3, "channels_first"), picture(2, 2, 5, 2)])
    first = io.convert_layout(pics, "channels_first")
    got = {r["image_id"]: r["tensor"]["data"] for r in first.collect()}
    assert got[1] == picture(1, 4, 3, 3, "channels_first")[2][3]
    assert got[2] == picture(2, 2, 5, 2, "channels_first")[2][3]
    back = io.convert_layout(first, "channels_last")
    assert {r["image_id"]: r["tensor"]["data"] for r in back.collect()} == {
        1: picture(1, 4, 3, 3)[2][3], 2: picture(2, 2, 5, 2)[2][3]}


def test_rescale_and_mean_center(spark):
    df = images(spark, [(1, "channels_last", (1, 1, 3, [0.0, 127.5, 255.0]))])
    assert io.rescale(df).first()["tensor"]["data"] == [-1.0, 0.0, 1.0]
    centered = io.mean_center(df).first()["tensor"]["data"]
    assert centered == pytest.approx([255.0 - 103.939, 127.5 - 116.779, 0.0 - 123.68], abs=1e-4)
    gray = images(spark, [(2, "channels_last", (1, 1, 1, [5.0]))])
    assert io.mean_center(gray).count() == 0


def test_shape_checks(spark):
    pics = [picture(1, 47, 47, 3), picture(2, 138, 138, 3), picture(3, 224, 224, 3),
            picture(4, 8, 8, 1), (5, "channels_last", None), (6, "channels_last", (299, 299, 3, [0.0]))]
    got = {(r["image_id"], r["network"], r["include_top"]): r["reason"]
           for r in io.shape_check(images(spark, pics)).collect()}
    assert got[(1, "vgg16", False)] == "size"
    assert got[(2, "vgg16", False)] is None and got[(2, "inception_v3", False)] == "size"
    assert got[(3, "vgg16", True)] is None and got[(3, "inception_v3", True)] == "size"
    assert got[(4, "vgg16", False)] == "channels"
    assert got[(5, "inception_v3", True)] == "null_tensor"
    assert got[(6, "inception_v3", True)] == "bad_length"


def test_grid_pooling_and_normalisation(spark):
    maps = grid_maps(spark)
    avg = {r["map_id"]: r["features"] for r in fo.pool(maps, "avg").collect()}
    mx = {r["map_id"]: r["features"] for r in fo.pool(maps, "max").collect()}
    assert avg == {1: [8.5], 2: [8.5]} and mx == {1: [16.0], 2: [16.0]}
    stats = fo.channel_statistics(maps).first()
    assert stats["variance"] == pytest.approx(21.25) and stats["n_values"] == 32
    norm = {r["map_id"]: r["tensor"]["data"] for r in fo.normalize(maps).collect()}
    assert norm[1][0] == pytest.approx(-1.626940, abs=1e-6)


def test_validation_keeps_one_map_per_image(spark):
    g = [0.0] * 16
    data = [(1, 10, "mixed_1x1", None), (2, 10, "mixed_1x1", (4, 4, 64, g)),
            (3, 10, "mixed_1x1", (4, 4, 64, [0.0] * 1024)), (4, 10, "mixed_1x1", (4, 4, 64, [0.0] * 1024)),
            (5, 11, "mixed_pool", (4, 4, 64, [0.0] * 1024))]
    maps = spark.createDataFrame(data, f"map_id bigint, image_id bigint, extractor string, tensor {TENSOR}")
    assert rows(fo.validate_maps(maps)) == [(1, False, "null_tensor"), (2, False, "bad_length"),
                                           (3, True, None), (4, False, "repeat"), (5, False, "shape")]


def test_concat_lists_branches_per_cell(spark):
    def t(c, base):
        return (2, 1, c, [float(base + i) for i in range(2 * c)])
    data = [(1, 7, "mixed_1x1", t(1, 0)), (2, 7, "mixed_5x5", t(2, 10)), (3, 7, "mixed_3x3dbl", t(1, 20)),
            (4, 7, "mixed_pool", t(1, 30)), (5, 8, "mixed_1x1", t(1, 0))]
    maps = spark.createDataFrame(data, f"map_id bigint, image_id bigint, extractor string, tensor {TENSOR}")
    out = fo.concat_branches(maps).collect()
    assert len(out) == 1 and out[0]["tensor"]["channels"] == 5
    assert out[0]["tensor"]["data"] == [0, 10, 11, 20, 30, 1, 12, 13, 21, 31]


def test_score_heads_and_top_classes(spark):
    rng = np.random.default_rng(0)
    k1, b1, k2, b2 = rng.normal(size=(4, 3)), rng.normal(size=3), rng.normal(size=(3, 5)), rng.normal(size=5)
    weights = wt.layers_to_table(spark, "head_t", [
        {"layer": "fc1", "activation": "relu", "kernel": k1, "bias": b1},
        {"layer": "predictions", "activation": "softmax", "kernel": k2, "bias": b2}])
    x = rng.uniform(size=(3, 4)).astype(np.float32)
    maps = spark.createDataFrame([(i, i, "ext_t", (1, 2, 2, x[i].tolist())) for i in range(3)],
                                 f"map_id bigint, image_id bigint, extractor string, tensor {TENSOR}")
    scored = dense_heads.score_heads(maps, weights, {"ext_t": "head_t"})
    got = {r["map_id"]: r["probability"] for r in scored.collect()}
    h = np.maximum(x.astype(np.float64) @ k1 + b1, 0) @ k2 + b2
    p = np.exp(h - h.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    for i in range(3):
        assert got[i] == pytest.approx(p[i].tolist(), rel=1e-9)
    names = spark.createDataFrame([(i, f"c{i}") for i in range(5)], "class_id int, name string")
    tied = spark.createDataFrame([(1, [0.1, 0.3, 0.3, 0.2, 0.1])], "map_id bigint, probability array<double>")
    assert rows(fo.top_classes(tied, names, 3), "rank", "class_id") == [(1, 1), (2, 2), (3, 3)]


# --- networks --------------------------------------------------------------------------

def slow_conv(x, k, stride, padding):
    """Loop-by-loop cross-correlation, independent of the vectorised version."""
    h, w, c = x.shape
    kh, kw, _, f = k.shape
    if padding == "full":
        x = np.pad(x, ((kh - 1, kh - 1), (kw - 1, kw - 1), (0, 0)))
    elif padding == "same":
        oh, ow = -(-h // stride), -(-w // stride)
        ph, pw = max((oh - 1) * stride + kh - h, 0), max((ow - 1) * stride + kw - w, 0)
        x = np.pad(x, ((ph // 2, ph - ph // 2), (pw // 2, pw - pw // 2), (0, 0)))
    oh = (x.shape[0] - kh) // stride + 1
    ow = (x.shape[1] - kw) // stride + 1
    out = np.zeros((oh, ow, f))
    for i in range(oh):
        for j in range(ow):
            for o in range(f):
                out[i, j, o] = np.sum(x[i * stride:i * stride + kh, j * stride:j * stride + kw, :] * k[..., o])
    return out


@pytest.mark.parametrize("kh,kw,stride,padding", [(3, 3, 1, "valid"), (3, 3, 2, "valid"),
                                                  (1, 7, 1, "same"), (5, 5, 1, "same"),
                                                  (3, 3, 1, "full"), (1, 1, 1, "same")])
def test_convolution_matches_slow_loops(kh, kw, stride, padding):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(9, 8, 3)).astype(np.float32)
    params = Params(seed=1)
    net = Net(params)
    got = net.conv(x, "c", 4, kh, kw, stride, padding, bias=False)
    k = params.get("c", "kernel", (kh, kw, 3, 4), kh * kw * 3)
    assert np.allclose(got, slow_conv(x, k.astype(np.float64), stride, padding), atol=1e-4)


def test_grid_kernels_and_pools():
    g = np.arange(1, 17, dtype=np.float32).reshape(4, 4, 1)
    net = Net(Params(table={("ones", "kernel"): np.ones((3, 3, 1, 1), np.float32)}))
    assert net.conv(g, "ones", 1, 3, 3, 1, "valid", bias=False)[..., 0].tolist() == [[54, 63], [90, 99]]
    assert net.max_pool(g, 2, 2)[..., 0].tolist() == [[6, 8], [14, 16]]
    assert net.avg_pool_same(g)[0, 0, 0] == pytest.approx(3.5)


def test_shapes_and_parameter_counts():
    assert output_shape("vgg16", 224, 224) == (7, 7, 512)
    assert output_shape("vgg16", 48, 48) == (1, 1, 512)
    assert output_shape("vgg16", 96, 128) == (3, 4, 512)
    assert output_shape("inception_v3", 299, 299) == (8, 8, 2048)
    assert output_shape("inception_v3", 139, 139) == (3, 3, 2048)
    assert output_shape("alexnet", 216, 216) == (3, 3, 256)
    assert output_shape("alexnet", 224, 224) == (4, 4, 256)
    assert parameter_count("vgg16", 224, 224) == 138_357_544
    assert parameter_count("vgg16", 224, 224, include_top=False) == 14_714_688
    assert parameter_count("inception_v3", 299, 299) == 23_851_784
    assert parameter_count("inception_v3", 299, 299, include_top=False) == 21_802_784


def test_network_job_matches_direct_pass_at_any_partitioning(spark):
    pics = [picture(i, 48, 48 + 8 * i, 3) for i in range(3)]
    prepared = io.mean_center(io.channels_last(images(spark, pics)))
    direct = {}
    net = Net(Params(seed=3))
    for r in prepared.collect():
        t = r["tensor"]
        x = np.asarray(t["data"], np.float32).reshape(t["height"], t["width"], t["channels"])
        direct[r["image_id"]] = NETWORKS["vgg16"](net, x, False)
    for parts in (1, 3):
        out = inference.run_network(prepared.repartition(parts), "vgg16", include_top=False, seed=3)
        for r in out.collect():
            assert (r["height"], r["width"], r["channels"]) == direct[r["image_id"]].shape
            assert np.allclose(r["features"], direct[r["image_id"]].reshape(-1), rtol=1e-5, atol=1e-5)
            assert min(r["features"]) >= 0


def test_network_weights_from_a_table(spark):
    table_params = Params(seed=11)
    alex = Net(table_params)
    x = np.ones((20, 20, 3), np.float32)
    want = NETWORKS["alexnet"](alex, x, True, 7)
    frames = []
    index = {}
    for (layer, param), shape in table_params.shapes.items():
        index.setdefault(layer, len(index))
        arr = table_params.get(layer, param, shape, int(np.prod(shape[:-1])) if len(shape) > 1 else 1)
        flat = arr.astype(np.float64).ravel()
        for c, start in enumerate(range(0, flat.size, wt.CHUNK_SIZE)):
            frames.append(("alexnet", index[layer], layer, "linear", param, list(shape), c,
                           flat[start:start + wt.CHUNK_SIZE].tolist()))
    weights = spark.createDataFrame(frames, wt.WEIGHTS_SCHEMA)
    pics = images(spark, [(1, "channels_last", (20, 20, 3, [1.0] * 1200))])
    out = inference.run_network(pics, "alexnet", include_top=True, classes=7, weights=weights).first()
    assert np.allclose(out["probability"], want, rtol=1e-5)
    assert sum(out["probability"]) == pytest.approx(1.0)
    stored = inference.run_network(pics, "alexnet", include_top=True, classes=7, weights=weights,
                                   broadcast_limit=1000).first()
    assert np.allclose(stored["probability"], want, rtol=1e-5)


def test_prepare_reports_rejects(spark):
    pics = [picture(1, 48, 48, 3), picture(2, 47, 47, 3)]
    kept, rejected = io.prepare(images(spark, pics), "vgg16", include_top=False)
    assert [r["image_id"] for r in kept.collect()] == [1]
    assert rows(rejected) == [(2, "size")]


def peak_bytes(call):
    tracemalloc.start()
    try:
        call()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_weights_and_convolutions_hold_no_second_copy():
    assert peak_bytes(lambda: Params().get("fc", "kernel", (2000, 2000), 2000)) < 1.2 * 4 * 2000 * 2000
    x = np.ones((224, 224, 32), np.float32)
    assert peak_bytes(lambda: Net(Params()).conv(x, "conv", 32, 3, 3)) < 0.8 * 9 * x.nbytes


def test_results_leave_a_task_a_few_pictures_at_a_time(spark, monkeypatch):
    pictures = spark.createDataFrame([(i, (30, 30, 3, [float(i)] * 2700)) for i in range(20)], f"image_id long, tensor {TENSOR}").coalesce(1)
    sizes = []

    def kept(self, run, schema):
        batches = self.toArrow().to_batches()
        sizes.extend(out.num_rows for out in run(iter(batches)))
        return self

    monkeypatch.setattr(type(pictures), "mapInArrow", kept)
    inference.run_network(pictures, "alexnet", include_top=False)
    assert sum(sizes) == 20 and max(sizes) <= inference.PICTURES_AT_ONCE
