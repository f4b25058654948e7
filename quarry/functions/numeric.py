"""Numeric expressions: decimal-text checks, Euclidean distance and nearest-centre search."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, surrounded by any number of spaces. Each text matches in one
# way only, so a line of many numbers with a late fault is refused in linear time.
DECIMAL_NUMBER = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"

# Upper bound on centre values (k x d) shipped to every task. Centres come from a fit with
# a chosen k or from a supplied table; beyond this bound the caller must reduce k.
MAX_CENTER_VALUES = 2_000_000


def check_center_values(k: int, width: int) -> None:
    """Refuse centres too many or too wide to ship to every task."""
    if k * width > MAX_CENTER_VALUES:
        raise ValueError(f"{k} centres of width {width} exceed the {MAX_CENTER_VALUES} value bound")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c) -> Column:
    """True when the whole string is a decimal number (see ``DECIMAL_NUMBER``)."""
    return _col(c).rlike(f"^{DECIMAL_NUMBER}\\z")


def euclidean_distance(a, b) -> Column:
    """sqrt(sum((a_i - b_i)^2)) of two equal-width double arrays, summed in index order."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v))


def vector_block(vectors: pa.Array, width: int) -> np.ndarray:
    """An Arrow batch of double lists as one rows x ``width`` NumPy block.

    The list values are viewed in place, with no per-row conversion. Missing vectors,
    missing values and lists of another length fail with a ``ValueError``.
    """
    values = vectors.flatten()
    if len(vectors):
        widths = pc.list_value_length(vectors)
        if (vectors.null_count or values.null_count
                or pc.min(widths).as_py() != width or pc.max(widths).as_py() != width):
            raise ValueError(f"feature vectors must have the centres' width {width}")
    block = values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return block.reshape(-1, width)


def nearest_kernel():
    """A NumPy function ``nearest(x, ids, c) -> (ids of nearest rows of c, squared distances)``.

    Distances are screened with one matrix product, ``|c|^2 - 2 x.c`` (the row's own ``|x|^2``
    is the same for all centres), which is fast but loses precision when values are large (near 1e9) and the points are close. Every
    centre whose screened distance lies within a rounding bound of the row's smallest one is
    a candidate; rows with a single candidate take it, and rows with several are rescored
    directly. Reported distances always come from the squared differences of the row and
    its chosen centre. Among exactly equal distances the lowest id wins (centres are
    scanned in id order and only a strictly smaller distance replaces the best). The
    function is built inside this factory so task closures carry it by value.
    """
    unit = np.finfo(np.float64).eps

    def exact_scan(x, c):
        best = np.full(len(x), np.inf)
        arg = np.zeros(len(x), dtype=np.int64)
        for j in range(len(c)):
            d = x - c[j]
            d2 = np.einsum("ij,ij->i", d, d)
            better = d2 < best
            best[better] = d2[better]
            arg[better] = j
        return arg

    def choose(x, c, cc, doubled):
        # an infinite value screens as NaN: such a row has no candidate and takes the first
        # centre, at infinite distance, as the direct scan would give it
        with np.errstate(invalid="ignore", over="ignore"):
            xx = np.einsum("ij,ij->i", x, x)
            screened = x @ doubled
            np.subtract(cc, screened, out=screened)
            # a generous bound on the rounding error of both the screened and direct forms
            slack = 16.0 * (x.shape[1] + 4) * unit * (xx + cc.max())
            low = screened.min(axis=1)
            candidates = screened <= (low + 2.0 * slack)[:, None]
        arg = np.argmax(candidates, axis=1)
        close = np.flatnonzero(np.count_nonzero(candidates, axis=1) > 1)
        if len(close):
            arg[close] = exact_scan(x[close], c)
        return arg

    def nearest(x, ids, c):
        cc = np.einsum("ij,ij->i", c, c)
        doubled = 2.0 * c.T
        # rows go through in chunks so the rows x centres matrix stays in the processor's cache
        step = max(1, (1 << 16) // len(c))
        arg = np.zeros(len(x), dtype=np.int64)
        for lo in range(0, len(x), step):
            arg[lo:lo + step] = choose(x[lo:lo + step], c, cc, doubled)
        d = x - c[arg]
        return ids[arg], np.einsum("ij,ij->i", d, d)

    return nearest


def nearest_centers(features, center_sets: Sequence[Sequence[tuple[int, Sequence[float]]]],
                    once: bool = False) -> Column:
    """Struct with ``cluster_<i>`` (long) and ``d2_<i>`` (squared distance) for each centre set.

    Each set is a small, size-checked list of ``(id, vector)`` pairs, shipped once per
    executor as a broadcast variable, so every task scores its rows locally with NumPy over
    Arrow batches (a batch's list values viewed as one block, with no per-row conversion):
    no join, no shuffle, and all sets are scored in one pass over the vectors. Missing
    vectors, missing values and vectors of another width than the centres fail the task.

    With ``once`` the scoring is kept where it is written: a later filter on its output is
    then evaluated on the scored rows, where Spark would otherwise move the filter below
    the scoring and run the kernel a second time for it. The price is that no filter moves
    below the scoring at all, so filter rows before scoring them.
    """
    prepared = []
    for centers in center_sets:
        ordered = sorted(((int(i), [float(v) for v in vec]) for i, vec in centers),
                         key=lambda t: t[0])
        if not ordered:
            raise ValueError("no centres given")
        check_center_values(len(ordered), len(ordered[0][1]))
        prepared.append((np.array([i for i, _ in ordered], dtype=np.int64),
                         np.array([v for _, v in ordered], dtype=np.float64)))
    fields = ", ".join(f"cluster_{i} long, d2_{i} double" for i in range(len(prepared)))
    nearest = nearest_kernel()
    shared = SparkSession.active().sparkContext.broadcast(prepared)

    @F.arrow_udf(f"struct<{fields}>")
    def score(vectors: pa.Array) -> pa.Array:
        prepared = shared.value
        x = vector_block(vectors, prepared[0][1].shape[1])
        arrays, names = [], []
        for i, (ids, c) in enumerate(prepared):
            cl, d2 = nearest(x, ids, c)
            arrays += [pa.array(cl, pa.int64()), pa.array(d2, pa.float64())]
            names += [f"cluster_{i}", f"d2_{i}"]
        return pa.StructArray.from_arrays(arrays, names=names)

    return (score.asNondeterministic() if once else score)(_col(features))


def nearest_center(features, centers: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Struct ``(cluster, d2)`` of the nearest centre; see ``nearest_centers``."""
    s = nearest_centers(features, [centers])
    return F.struct(s["cluster_0"].alias("cluster"), s["d2_0"].alias("d2"))
