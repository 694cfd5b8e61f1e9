"""Text quality by Naive Bayes support vectors.

A text's features are the groups of one to three consecutive bytes that it holds, each present or
not. Presence is scaled by the feature's log-count ratio between good and bad texts, each text is
brought to unit length, and a linear model with hinge loss is fitted by dual coordinate descent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.arrow import map_batches

FEATURE_BITS = 18
#: Labelled texts that the model is fitted on, chosen by a hash of their id.
MAX_LABELLED = 6000


def indicators(texts: pa.Array) -> list[np.ndarray]:
    """The numbers of the features that each text holds."""
    out = []
    for text in texts.cast(pa.binary()):
        raw = np.frombuffer(text.as_py() or b"", np.uint8).astype(np.uint32)
        codes = [raw[: max(0, len(raw) - n + 1)].copy() for n in (1, 2, 3)]
        for n in (2, 3):
            for k in range(1, n):
                codes[n - 1] |= raw[k : k + len(codes[n - 1])] << np.uint32(8 * k)
        codes = np.concatenate([c * np.uint32(0x9E3779B1) + np.uint32(n * 0x45D9F3B) for n, c in enumerate(codes)])
        codes = (codes >> np.uint32(32 - FEATURE_BITS)).astype(np.uint32)
        codes.sort()
        out.append(codes[np.concatenate([[True], codes[1:] != codes[:-1]])] if len(codes) else codes)
    return out


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = np.ones((2, 1 << FEATURE_BITS))
    for found, label in zip(texts, good, strict=True):
        counts[int(label), found] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def hinge_model(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, cost: float = 1.0, turns: int = 12) -> np.ndarray:
    """Weights of a linear model with squared hinge loss, by dual coordinate descent; the last is the bias.

    Each class has the same total cost.
    """
    weights, signs = np.zeros((1 << FEATURE_BITS) + 1), np.where(good, 1.0, -1.0)
    slack = 0.5 * np.where(good, good.mean(), 1 - good.mean()) * 2 / cost
    alpha, order = np.zeros(len(rows)), np.random.default_rng(11)
    for _ in range(turns):
        for i in order.permutation(len(rows)):
            found, values = rows[i]
            y = signs[i]
            slope = y * (weights[found] @ values + weights[-1]) - 1 + slack[i] * alpha[i]
            new = max(0.0, alpha[i] - slope / (values @ values + 1 + slack[i]))
            if step := (new - alpha[i]) * y:
                weights[found] += step * values
                weights[-1] += step
                alpha[i] = new
    return weights


def calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into probabilities."""
    x, y, (a, b) = np.column_stack([margins, np.ones(len(margins))]), (good * len(good) + 0.5) / (len(good) + 1), (1.0, 0.0)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ (a, b), -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (y - p) - 1e-3 * np.array([a - 1, b]))
        a, b = a + np.clip(step[0], -2, 2), b + np.clip(step[1], -2, 2)
    return max(a, 1e-3), b


def scaled(found: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[found]
    return values / (np.sqrt(values @ values) or 1)


def fit_quality(labelled: DataFrame) -> tuple[np.ndarray, float, float]:
    """Weights per feature, slope and shift from rows (id, text, label) with labels 1 and 0.

    At most MAX_LABELLED rows are taken, by a hash of the id. Other labels and null ids are left
    out. A fifth of the rows calibrates the score. With one class alone, every text scores as it.
    """

    def features(batch: pa.RecordBatch) -> dict:
        return {"found": pa.array([x.astype(np.int32) for x in indicators(batch["text"])], pa.list_(pa.int32())), "label": batch["label"]}

    rows = map_batches(labelled.select("text", F.col("label").cast("int").alias("label")), features, "found array<int>, label int", "text").toArrow()
    good = rows["label"].to_numpy() == 1
    if len(rows) < 10 or good.all() or not good.any():
        return np.zeros((2, (1 << FEATURE_BITS) + 1)), 1.0, 0.0 if not len(rows) else 4.0 if good.mean() >= 0.5 else -4.0
    texts = [x.values.to_numpy() for x in rows["found"]]
    test = np.arange(len(texts)) % 5 == 0
    ratios = log_count_ratios([t for t, x in zip(texts, test, strict=True) if not x], good[~test])
    inputs = [(t, scaled(t, ratios)) for t in texts]
    weights = hinge_model([r for r, x in zip(inputs, test, strict=True) if not x], good[~test])
    margins = np.array([weights[t] @ v + weights[-1] for t, v in inputs])
    return np.vstack([np.append(ratios, 0), weights]), *calibrated(margins[test], good[test])


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", threshold: float = 0.3, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Add score (0 to 1, higher: better) and predicted (1 if score >= threshold) to every document.

    labels has (id, 0 or 1) for some documents; only texts are used to score. Null and empty texts
    get the score of a text without features. Input columns of the new names are replaced.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    model, slope, shift = fit_quality(texts.join(F.broadcast(chosen), "id"))
    shared = docs.sparkSession.sparkContext.broadcast(model.astype(np.float32))
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    renamed = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(kept)])
    columns, text = renamed.columns, f"c{kept.index(text_col)}"

    def score(batch: pa.RecordBatch) -> dict:
        ratios, weights = shared.value
        margins = np.array([weights[t] @ scaled(t, ratios) + weights[-1] for t in indicators(batch[text])], float)
        scores = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        return {c: batch[c] for c in columns} | {"score": pa.array(scores), "predicted": pa.array((scores >= threshold).astype(np.int32))}

    types = ", ".join(f"{c} {kind}" for c, kind in renamed.dtypes)
    return map_batches(renamed, score, f"{types}, score double, predicted int", text).toDF(*kept, "score", "predicted")
