"""Text quality by attention over passages.

A text is a bag of passages of 512 bytes. Each passage is encoded by which kinds of
characters follow each other in it and by how much it repeats itself. Only whole texts have
labels, so the model learns which passages matter: gated attention weighs the encoded
passages, and their weighted mean decides the score. A text that is half prose and half junk
is thus judged by its telling half.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from quarry.llm.texts import map_texts

PASSAGE = 512
REPEAT_BUCKETS = 256
# encoding takes some fifty bytes of memory for each byte of text
PIECE_BYTES = 1_000_000


def _kinds() -> np.ndarray:
    """Kind of each byte: single signs that mark layout or junk have a kind of their own."""
    kinds = np.full(256, 15, np.uint8)
    kinds[128:] = 1
    for kind, signs in enumerate((b"\0", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  b"0123456789", b" \t", b"\r\n", b".,;:", b"!", b"?'\"()-", b"|",
                                  b"*", b"#", b"$", b"%", b"&")):
        kinds[list(signs)] = kind
    return kinds


KINDS = _kinds()
FEATURES = 256 + 3


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages, and the index of each text's first one.

    An empty text has one passage, all zero.
    """
    raw = [t.encode() for t in texts]
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    counts = np.maximum(1, -(-lengths // PASSAGE))
    first = np.cumsum(counts) - counts
    data = np.frombuffer(b"".join(raw), np.uint8)
    starts = np.cumsum(lengths) - lengths
    passage = np.repeat(first, lengths) + (np.arange(len(data)) - np.repeat(starts, lengths)) // PASSAGE
    total = int(counts.sum())
    size = np.maximum(1, np.bincount(passage, minlength=total))[:, None]
    x = np.zeros((total, FEATURES), np.float32)
    if len(data) > 3:
        kind = KINDS[data].astype(np.int64)
        after = passage[1:] == passage[:-1]
        pair = (passage[1:] * 256 + kind[:-1] * 16 + kind[1:])[after]
        x[:, :256] = np.sqrt(np.bincount(pair, minlength=total * 256).reshape(total, 256) / size)
        word = data.astype(np.uint32)
        mixed = (word[:-3] * 2654435761 + word[1:-2] * 40503 + word[2:-1] * 2246822519
                 + word[3:] * 3266489917) >> np.uint32(24)
        seen = np.bincount(passage[:-3] * REPEAT_BUCKETS + mixed,
                           minlength=total * REPEAT_BUCKETS).reshape(total, REPEAT_BUCKETS)
        x[:, 256] = np.sqrt((seen.astype(np.float64) ** 2).sum(1)) / size[:, 0]
        x[:, 257] = (seen > 0).sum(1) / np.minimum(size[:, 0], REPEAT_BUCKETS)
    x[:, 258] = np.log1p(size[:, 0]) / 8
    return x, first


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the passage encoder (w), the gated attention (v, u, a) and the output (o)."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p = self.weights
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ p["w"] + p["wb"])
        t, g = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        e = np.exp(np.clip((t * g) @ p["a"], -30, 30))
        bag = np.repeat(np.arange(len(first)), np.diff(first, append=len(x)))
        attention = e / np.add.reduceat(e, first)[bag]
        z = np.add.reduceat(attention[:, None] * h, first)
        return {"x": x, "h": h, "t": t, "g": g, "attention": attention, "bag": bag, "z": z,
                "score": _sigmoid(z @ p["o"] + p["ob"])}

    def gradients(self, f: dict[str, np.ndarray], y: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of the mean log loss over the bags."""
        p, h, t, g, bag, attention = (self.weights, *(f[k] for k in ("h", "t", "g", "bag", "attention")))
        d = (f["score"] - y) / len(y)
        dz = d[:, None] * p["o"]
        along = (dz[bag] * (h - f["z"][bag])).sum(1) * attention
        dt, dg = along[:, None] * p["a"] * g * (1 - t * t), along[:, None] * p["a"] * t * g * (1 - g)
        dh = (attention[:, None] * dz[bag] + dt @ p["v"].T + dg @ p["u"].T) * (1 - h * h)
        return {"w": f["x"].T @ dh, "wb": dh.sum(0), "v": h.T @ dt, "u": h.T @ dg,
                "a": (t * g * along[:, None]).sum(0), "o": f["z"].T @ d, "ob": d.sum(keepdims=True)}


def fit_quality(examples: list[tuple[str, int]], width: int = 16, epochs: int = 12, batch: int = 128,
                rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> AttentionModel:
    """Learn from (text, label) pairs, label 1 being good, by Adam over batches of bags.

    Without any example every text scores one half.
    """
    draw = np.random.default_rng(seed)
    shapes = {"w": (FEATURES, width), "wb": (width,), "v": (width, width), "u": (width, width),
              "a": (width,), "o": (width,), "ob": (1,)}
    weights = {k: draw.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) for k, s in shapes.items()}
    weights["wb"][:] = weights["ob"][:] = 0
    if not examples:
        weights["o"][:] = 0
        return AttentionModel(weights, np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32))
    parts = [encode_passages([t for t, _ in examples[i:i + 100]]) for i in range(0, len(examples), 100)]
    before = np.cumsum([0] + [len(x) for x, _ in parts])
    x = np.concatenate([x for x, _ in parts])
    first = np.concatenate([own + offset for (_, own), offset in zip(parts, before)])
    del parts
    y = np.array([label for _, label in examples], np.float32)
    model = AttentionModel(weights, x.mean(0), x.std(0) + np.float32(0.02))
    ends = np.append(first[1:], len(x))
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in weights.items()}
    step = 0
    for _ in range(epochs):
        for some in np.array_split(draw.permutation(len(y)), -(-len(y) // batch)):
            rows = np.concatenate([np.arange(first[i], ends[i]) for i in some])
            sizes = ends[some] - first[some]
            f = model.forward(x[rows], np.cumsum(sizes) - sizes)
            step += 1
            for k, slope in model.gradients(f, y[some]).items():
                m, v = moments[k]
                slope = slope + decay * weights[k]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                weights[k] -= (rate * (m / (1 - 0.9 ** step))
                               / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def score_quality(docs: DataFrame, model: AttentionModel, keep: list[str],
                  text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``score``, 0 to 1, of every row.

    Null and empty texts are one empty passage and score like one. Repeated rows score alike.
    """
    def prepare():
        return lambda texts: [model.forward(*encode_passages(texts))["score"].astype(np.float64)]

    return map_texts(docs, keep, text, [StructField("score", DoubleType())], prepare, PIECE_BYTES)
