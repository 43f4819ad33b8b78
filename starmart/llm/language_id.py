"""Language identification with averaged subword embeddings.

Every 3- and 4-byte piece of a lower-cased text is hashed to an embedding; their
average goes through a linear softmax. Both are trained by stochastic
gradient descent. Confidence is calibrated on texts left out of training, and
so is the level below which an answer should be rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starmart.llm.hashing import text_slices

BUCKET_BITS = 17
DIMENSIONS = 16
UNDETERMINED = "und"
_LETTER_OR_NUMERAL = re.compile(r"[^\W\d_]")
# Letters of ASCII in lower case, bytes beyond ASCII as they are, all else a space.
_FOLD = np.full(256, ord(" "), dtype=np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _has_letter(text: str) -> bool:
    """Whether a text has a letter; fractions, superscripts and number signs are none."""
    return any(m[0].isalpha() for m in _LETTER_OR_NUMERAL.finditer(text))


def _pieces(data: np.ndarray, offsets: np.ndarray):
    """For each piece length: bucket of every piece within one text, and the texts' offsets into them."""
    x = _FOLD[data].astype(np.uint32)
    three = x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16) if len(x) > 2 else np.empty(0, np.uint32)
    four = three[:-1] | x[3:] << np.uint32(24) if len(x) > 3 else np.empty(0, np.uint32)
    for size, code in ((3, three), (4, four)):
        bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        keep = np.ones(len(code), dtype=bool)
        for back in range(1, size):  # pieces that reach into the next text
            cut = offsets[1:-1] - back
            keep[cut[(cut >= 0) & (cut < len(code))]] = False
        sums = np.concatenate(([0], np.cumsum(keep)))
        yield bucket[keep], sums[np.minimum(offsets, len(code))]


@dataclass
class LanguageModel:
    """Languages, the score of each bucket for each, and the calibration."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_confidence: float = 0.0

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n = len(offsets) - 1
        total, pieces = np.zeros((n, len(self.languages))), np.zeros(n)
        for bucket, at in _pieces(data, offsets):
            full = np.flatnonzero(np.diff(at))
            pieces += np.diff(at)
            if len(full):
                for c in range(len(self.languages)):
                    total[full, c] += np.add.reduceat(self.scores[c][bucket], at[full])
        return total / np.maximum(pieces, 1)[:, None] + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        z = logits / self.temperature
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)


def fit(sample: list[tuple[str, str]], epochs: int = 4, rate: float = 0.5, accuracy: float = 0.99, seed: int = 1) -> LanguageModel:
    """Train from (text, language) pairs; a fifth of them calibrates.

    `accuracy` is what answers at or above the rejection level reached there.
    """
    languages = sorted({label for _, label in sample})
    code = {label: i for i, label in enumerate(languages)}
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    order = rng.permutation(len(sample))
    kept_back, training = order[: len(order) // 5], order[len(order) // 5 :]

    documents = []
    for i in training:
        text, label = sample[i]
        data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        bucket = np.concatenate([b for b, _ in _pieces(data, np.array([0, len(data)]))])
        if len(bucket):
            ids, n = np.unique(bucket, return_counts=True)
            documents.append((ids, (n / n.sum()).astype(np.float32), code[label]))
    steps, step = epochs * len(documents), 0
    for _ in range(epochs):
        for i in rng.permutation(len(documents)):
            ids, share, label = documents[i]
            now = rate * (1 - step / steps)
            average = share @ embeddings[ids]
            z = average @ weights + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[label] -= 1
            back = weights @ error
            weights -= now * np.outer(average, error)
            bias -= now * 0.1 * error
            # Shares are small; scaling by their root's inverse keeps rare pieces learning.
            embeddings[ids] -= now * 10 * np.outer(share, back)
            step += 1
    model = LanguageModel(languages, np.ascontiguousarray((embeddings @ weights).T), bias)

    texts = [sample[i][0].encode("utf-8", "replace") for i in kept_back]
    if texts:
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        logits = model.logits(data, np.concatenate(([0], np.cumsum([len(t) for t in texts]))))
        truth = np.array([code[sample[i][1]] for i in kept_back])

        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -np.log(model.probabilities(logits)[np.arange(len(truth)), truth] + 1e-12).mean()

        model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
        p = model.probabilities(logits)
        confidence, right = p.max(1), p.argmax(1) == truth
        at = np.argsort(-confidence, kind="stable")
        good = np.flatnonzero(np.cumsum(right[at]) >= accuracy * np.arange(1, len(at) + 1))
        model.least_confidence = float(confidence[at][good[-1]]) if len(good) else 1.0
    return model


def language(model: LanguageModel):
    """A column function: struct of lang, score (0 to 1) and accepted.

    lang is the likeliest learned language, accepted whether its score reaches
    the rejection level. Null texts and texts without a letter are `und`, 0, false.
    """

    def run(column: pa.Array) -> pa.Array:
        names, scores, accepted = [], [], []
        for first, end, data, offsets in text_slices(column):
            lettered = np.array([t is not None and _has_letter(t) for t in column[first:end].to_pylist()])
            if model.languages:
                p = model.probabilities(model.logits(data, offsets))
                best, score = p.argmax(1), np.where(lettered, p.max(1), 0.0)
                names += [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
            else:
                score = np.zeros(end - first)
                names += [UNDETERMINED] * (end - first)
            scores.append(score)
            accepted.append(lettered & (score >= model.least_confidence) & bool(model.languages))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, dtype=kind)
        return pa.StructArray.from_arrays(
            [pa.array(names, type=pa.string()), pa.array(join(scores, float)), pa.array(join(accepted, bool))],
            ["lang", "score", "accepted"],
        )

    def predict(column: pa.Array) -> pa.Array:
        return run(column)

    return F.arrow_udf(predict, "struct<lang:string,score:double,accepted:boolean>")
