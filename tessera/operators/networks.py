"""Forward passes of VGG16, Inception V3 and the AlexNet variant, for one picture at a time.

This is the per-task kernel of the scoring jobs in
:mod:`tessera.operators.inference`; Spark distributes the pictures and the
tasks run this NumPy code on each one.  Pictures are channels-last arrays
(height, width, channels) in float32.

Layer conventions: convolution is cross-correlation with kernels laid out
(rows, cols, in, out).  For side n, kernel k and stride s, 'valid' gives
floor((n - k) / s) + 1, 'same' gives ceil(n / s) and 'full' gives n + k - 1.
'same' average pooling leaves the padding out of its divisor.  Normalisation
uses stored statistics with eps = 1e-3.

Parameters come from a weight table (a dict of arrays keyed by (layer,
param)) or are generated from a seed, scaled by fan-in so activations stay
finite.  With ``dry=True`` no arithmetic is done: the pass only records
parameter shapes and returns output shapes, which is how shapes and
parameter counts are derived without running the network.
"""

from __future__ import annotations

import zlib

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

EPS = 1e-3
STRIP_BYTES = 16_000_000


class Params:
    """Named parameters of one network, looked up or generated on first use."""

    def __init__(self, seed: int = 0, table: dict | None = None, dry: bool = False):
        self.seed, self.table, self.dry = seed, table, dry
        self.shapes: dict[tuple[str, str], tuple[int, ...]] = {}
        self._cache: dict[tuple, np.ndarray] = {}

    def get(self, layer: str, param: str, shape: tuple[int, ...], fan_in: int = 1):
        self.shapes[(layer, param)] = tuple(shape)
        if self.dry:
            return None
        if self.table is not None:
            arr = self.table.get((layer, param))
            if arr is None:
                raise KeyError(f"weight table has no parameter {layer}/{param}")
            if tuple(arr.shape) != tuple(shape):
                raise ValueError(f"{layer}/{param}: stored shape {arr.shape}, network needs {shape}")
            return np.asarray(arr, dtype=np.float32)
        key = (layer, param, tuple(shape))
        if key not in self._cache:
            if param == "kernel":
                rng = np.random.default_rng([self.seed, zlib.crc32(f"{layer}/{shape}".encode())])
                arr = rng.standard_normal(shape, dtype=np.float32)
                arr *= np.float32(np.sqrt(2.0 / fan_in))  # in place: the largest kernel has 411 MB
            elif param in ("gamma", "moving_variance"):
                arr = np.ones(shape, np.float32)
            else:
                arr = np.zeros(shape, np.float32)
            self._cache[key] = arr
        return self._cache[key]

    def count(self) -> int:
        return int(sum(int(np.prod(s)) for s in self.shapes.values()))


def _pads(n: int, k: int, s: int, padding: str) -> tuple[int, int, int]:
    """(before, after, output side) for one axis."""
    if padding == "valid":
        return 0, 0, (n - k) // s + 1
    if padding == "same":
        out = -(-n // s)
        total = max((out - 1) * s + k - n, 0)
        return total // 2, total - total // 2, out
    if padding == "full":
        return k - 1, k - 1, n + k - 1
    raise ValueError(f"unknown padding {padding!r}")


class Net:
    """Layer operations on one picture, with named parameters from ``params``."""

    def __init__(self, params: Params):
        self.p = params
        self.dry = params.dry

    def _empty(self, shape):
        return np.broadcast_to(np.float32(0), shape)

    def conv(self, x, name, filters, kh, kw, stride=1, padding="same", bias=True):
        h, w, c = x.shape
        t, b, oh = _pads(h, kh, stride, padding)
        left, right, ow = _pads(w, kw, stride, padding)
        kernel = self.p.get(name, "kernel", (kh, kw, c, filters), kh * kw * c)
        beta = self.p.get(name, "bias", (filters,)) if bias else None
        if self.dry:
            return self._empty((oh, ow, filters))
        if kh == kw == 1 and stride == 1:
            out = x.reshape(-1, c) @ kernel.reshape(c, filters)
        else:
            xp = np.pad(x, ((t, b), (left, right), (0, 0))) if (t or b or left or right) else x
            win = sliding_window_view(xp, (kh, kw), axis=(0, 1))[::stride, ::stride][:oh, :ow]
            kernel = kernel.transpose(2, 0, 1, 3).reshape(c * kh * kw, filters)
            out = np.empty((oh, ow, filters), np.float32)
            rows = max(1, STRIP_BYTES // (ow * c * kh * kw * 4))
            for top in range(0, oh, rows):  # unfolded, the windows take kh * kw times the picture's memory
                strip = np.ascontiguousarray(win[top:top + rows]).reshape(-1, c * kh * kw)
                out[top:top + rows] = (strip @ kernel).reshape(-1, ow, filters)
        out = out.reshape(oh, ow, filters)
        if beta is not None:
            out = out + beta
        return out.astype(np.float32, copy=False)

    def norm(self, x, name, scale=True):
        ch = x.shape[-1]
        gamma = self.p.get(name, "gamma", (ch,)) if scale else None
        beta = self.p.get(name, "beta", (ch,))
        mean = self.p.get(name, "moving_mean", (ch,))
        var = self.p.get(name, "moving_variance", (ch,))
        if self.dry:
            return x
        y = (x - mean) / np.sqrt(var + np.float32(EPS))
        if gamma is not None:
            y = y * gamma
        return (y + beta).astype(np.float32, copy=False)

    def relu(self, x):
        return x if self.dry else np.maximum(x, 0, dtype=np.float32)

    def max_pool(self, x, size, stride, padding="valid"):
        h, w, c = x.shape
        t, b, oh = _pads(h, size, stride, padding)
        left, right, ow = _pads(w, size, stride, padding)
        if self.dry:
            return self._empty((oh, ow, c))
        xp = np.pad(x, ((t, b), (left, right), (0, 0)), constant_values=-np.inf) if (t or b or left or right) else x
        win = sliding_window_view(xp, (size, size), axis=(0, 1))[::stride, ::stride][:oh, :ow]
        return win.max(axis=(3, 4)).astype(np.float32, copy=False)

    def avg_pool_same(self, x, size=3):
        h, w, c = x.shape
        if self.dry:
            return x
        t, b, _ = _pads(h, size, 1, "same")
        left, right, _ = _pads(w, size, 1, "same")
        xp = np.pad(x, ((t, b), (left, right), (0, 0)))
        ones = np.pad(np.ones((h, w, 1), np.float32), ((t, b), (left, right), (0, 0)))
        s = sliding_window_view(xp, (size, size), axis=(0, 1)).sum(axis=(3, 4))
        n = sliding_window_view(ones, (size, size), axis=(0, 1)).sum(axis=(3, 4))
        return (s / n).astype(np.float32)

    def dense(self, x, name, units, activation):
        d = x.shape[-1]
        kernel = self.p.get(name, "kernel", (d, units), d)
        bias = self.p.get(name, "bias", (units,))
        if self.dry:
            return self._empty((units,))
        return activate(x @ kernel + bias, activation)


def activate(v: np.ndarray, activation: str) -> np.ndarray:
    if activation == "relu":
        return np.maximum(v, 0)
    if activation == "softmax":
        e = np.exp(v - v.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)
    if activation == "sigmoid":
        return 1.0 / (1.0 + np.exp(-v))
    if activation == "linear":
        return v
    raise ValueError(f"unknown activation {activation!r}")


# --- VGG16 ------------------------------------------------------------------------------

# Five blocks of 3x3 'same' convolutions (count, filters), each ending in a
# 2x2 max pool of stride 2.
VGG16_BLOCKS = ((2, 64), (2, 128), (3, 256), (3, 512), (3, 512))


def vgg16(net: Net, x, include_top: bool = True, classes: int = 1000):
    for bi, (n, filters) in enumerate(VGG16_BLOCKS, start=1):
        for ci in range(1, n + 1):
            x = net.relu(net.conv(x, f"block{bi}_conv{ci}", filters, 3, 3))
        x = net.max_pool(x, 2, 2)
    if not include_top:
        return x
    flat = x.reshape(-1)
    h = net.dense(flat, "fc1", 4096, "relu")
    h = net.dense(h, "fc2", 4096, "relu")
    return net.dense(h, "predictions", classes, "softmax")


# --- Inception V3 ------------------------------------------------------------------------

def _unit(net: Net, x, name, filters, kh, kw, stride=1, padding="same"):
    """Convolution without bias, normalisation without scale, ReLU."""
    x = net.conv(x, f"{name}_conv", filters, kh, kw, stride, padding, bias=False)
    return net.relu(net.norm(x, f"{name}_bn", scale=False))


def _cat(net: Net, parts):
    if net.dry:
        h, w, _ = parts[0].shape
        return net._empty((h, w, sum(p.shape[-1] for p in parts)))
    return np.concatenate(parts, axis=-1)


def inception_v3(net: Net, x, include_top: bool = True, classes: int = 1000):
    def u(x, name, f, kh, kw, s=1, p="same"):
        return _unit(net, x, name, f, kh, kw, s, p)

    x = u(x, "stem1", 32, 3, 3, 2, "valid")
    x = u(x, "stem2", 32, 3, 3, 1, "valid")
    x = u(x, "stem3", 64, 3, 3)
    x = net.max_pool(x, 3, 2)
    x = u(x, "stem4", 80, 1, 1, 1, "valid")
    x = u(x, "stem5", 192, 3, 3, 1, "valid")
    x = net.max_pool(x, 3, 2)
    for i, pool_filters in enumerate((32, 64, 64)):
        m = f"mixed{i}"
        a = u(x, f"{m}_1x1", 64, 1, 1)
        b = u(u(x, f"{m}_5x5a", 48, 1, 1), f"{m}_5x5b", 64, 5, 5)
        c = u(u(u(x, f"{m}_dbl_a", 64, 1, 1), f"{m}_dbl_b", 96, 3, 3), f"{m}_dbl_c", 96, 3, 3)
        d = u(net.avg_pool_same(x), f"{m}_pool", pool_filters, 1, 1)
        x = _cat(net, [a, b, c, d])
    a = u(x, "mixed3_3x3", 384, 3, 3, 2, "valid")
    b = u(u(u(x, "mixed3_dbl_a", 64, 1, 1), "mixed3_dbl_b", 96, 3, 3), "mixed3_dbl_c", 96, 3, 3, 2, "valid")
    x = _cat(net, [a, b, net.max_pool(x, 3, 2)])
    for i, c7 in zip(range(4, 8), (128, 160, 160, 192)):
        m = f"mixed{i}"
        a = u(x, f"{m}_1x1", 192, 1, 1)
        b = u(u(u(x, f"{m}_7x7a", c7, 1, 1), f"{m}_7x7b", c7, 1, 7), f"{m}_7x7c", 192, 7, 1)
        c = u(x, f"{m}_dbl_a", c7, 1, 1)
        c = u(c, f"{m}_dbl_b", c7, 7, 1)
        c = u(c, f"{m}_dbl_c", c7, 1, 7)
        c = u(c, f"{m}_dbl_d", c7, 7, 1)
        c = u(c, f"{m}_dbl_e", 192, 1, 7)
        d = u(net.avg_pool_same(x), f"{m}_pool", 192, 1, 1)
        x = _cat(net, [a, b, c, d])
    a = u(u(x, "mixed8_3x3a", 192, 1, 1), "mixed8_3x3b", 320, 3, 3, 2, "valid")
    b = u(x, "mixed8_7x7a", 192, 1, 1)
    b = u(b, "mixed8_7x7b", 192, 1, 7)
    b = u(b, "mixed8_7x7c", 192, 7, 1)
    b = u(b, "mixed8_7x7d", 192, 3, 3, 2, "valid")
    x = _cat(net, [a, b, net.max_pool(x, 3, 2)])
    for i in (9, 10):
        m = f"mixed{i}"
        a = u(x, f"{m}_1x1", 320, 1, 1)
        b = u(x, f"{m}_3x3", 384, 1, 1)
        b = _cat(net, [u(b, f"{m}_3x3_1x3", 384, 1, 3), u(b, f"{m}_3x3_3x1", 384, 3, 1)])
        c = u(u(x, f"{m}_dbl_a", 448, 1, 1), f"{m}_dbl_b", 384, 3, 3)
        c = _cat(net, [u(c, f"{m}_dbl_1x3", 384, 1, 3), u(c, f"{m}_dbl_3x1", 384, 3, 1)])
        d = u(net.avg_pool_same(x), f"{m}_pool", 192, 1, 1)
        x = _cat(net, [a, b, c, d])
    if not include_top:
        return x
    pooled = net._empty((x.shape[-1],)) if net.dry else x.mean(axis=(0, 1))
    return net.dense(pooled, "predictions", classes, "softmax")


# --- AlexNet variant ----------------------------------------------------------------------

# Four stages of 'full' convolution (filters, kernel side), normalisation,
# ReLU and 3x3 max pooling of stride 3; then dense layers of 4096, 4096 and
# the classes, each normalised before its activation.
ALEXNET_STAGES = ((64, 11), (128, 7), (192, 3), (256, 3))


def alexnet(net: Net, x, include_top: bool = True, classes: int = 1000):
    for i, (filters, k) in enumerate(ALEXNET_STAGES, start=1):
        x = net.conv(x, f"conv{i}", filters, k, k, 1, "full")
        x = net.relu(net.norm(x, f"conv{i}_bn"))
        x = net.max_pool(x, 3, 3)
    if not include_top:
        return x
    h = x.reshape(-1)
    for i, (units, act) in enumerate(((4096, "relu"), (4096, "relu"), (classes, "softmax")), start=1):
        h = net.dense(h, f"fc{i}", units, "linear")
        h = net.norm(h, f"fc{i}_bn")
        h = h if net.dry else activate(h, act)
    return h


NETWORKS = {"vgg16": vgg16, "inception_v3": inception_v3, "alexnet": alexnet}


def output_shape(network: str, height: int, width: int, include_top: bool = False,
                 classes: int = 1000) -> tuple[int, ...]:
    params = Params(dry=True)
    out = NETWORKS[network](Net(params), np.broadcast_to(np.float32(0), (height, width, 3)),
                            include_top, classes)
    return tuple(out.shape)


def parameter_count(network: str, height: int, width: int, include_top: bool = True,
                    classes: int = 1000) -> int:
    params = Params(dry=True)
    NETWORKS[network](Net(params), np.broadcast_to(np.float32(0), (height, width, 3)),
                      include_top, classes)
    return params.count()
