"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on what toxic texts have and
ordinary texts lack, one on ordinary text. A window (a word of up to 24
characters) is compressed with each; a toxic window comes out shorter with the
toxic dictionary. How many windows of a text save how many bytes, against
thresholds calibrated on texts that neither dictionary saw, gives its score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import functions as F

WINDOW = re.compile(r"[^\W_]{1,24}")
GRAM = 5
SAVINGS, COSTS = 7, 16
# Ends both dictionaries and every window. zstandard finds no match in an input's last bytes.
_TAIL = bytes(range(1, 17))
# Windows whose cell a worker remembers. They recur, and a forgotten one is only compressed again.
_REMEMBERED = 500_000


def windows(text: str) -> list[str]:
    return WINDOW.findall(text.lower())


def _framed(window: str) -> bytes:
    return f" {window} ".encode("utf-8", "replace")


def _grams(text: str) -> set[bytes]:
    joined = b" ".join(_framed(w) for w in set(windows(text)))
    return {joined[i : i + GRAM] for i in range(len(joined) - GRAM + 1)}


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """What zstandard's trainer picks from the samples; all of them if they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, [s.ljust(8) for s in samples], k=16, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:]


def _cost(dictionary: bytes) -> Callable[[bytes], int]:
    """Compressed length of a window under a dictionary used as plain content, without its entropy tables."""
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY, min_match=4, window_log=15, hash_log=12, chain_log=12, search_log=5,
        write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    content = zstandard.ZstdCompressionDict(dictionary + _TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    compress = zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress
    return lambda window: len(compress(window + _TAIL))


@dataclass
class ToxicityModel:
    """Dictionaries, and a logistic calibration of the table of savings by cost."""

    toxic: bytes
    ordinary: bytes
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None
    base_rate: float = 0.0

    def cell_counter(self) -> Callable[[str], np.ndarray]:
        """Counts a text's windows by bytes saved with the toxic dictionary and length with it."""
        by_toxic, by_ordinary = _cost(self.toxic), _cost(self.ordinary)
        empty = by_toxic(b"")
        seen: dict[str, int] = {}

        def cell(window: str) -> int:
            framed = _framed(window)
            toxic = by_toxic(framed)
            saved = min(max(by_ordinary(framed) - toxic, 0), SAVINGS - 1)
            return saved * COSTS + min(max(toxic - empty, 0), COSTS - 1)

        def count(text: str) -> np.ndarray:
            if len(seen) > _REMEMBERED:
                seen.clear()
            cells = []
            for w in windows(text):
                at = seen.get(w)
                if at is None:
                    at = seen[w] = cell(w)
                cells.append(at)
            return np.bincount(np.array(cells, dtype=np.int64), minlength=SAVINGS * COSTS)

        return count

    @staticmethod
    def features(cells: np.ndarray) -> np.ndarray:
        """Logs of how many windows save at least i bytes at a length of at most j."""
        table = cells.reshape(-1, SAVINGS, COSTS)
        reach = table[:, ::-1].cumsum(1)[:, ::-1].cumsum(2)[:, 1:]
        total = cells.sum(1, keepdims=True)
        return np.hstack((np.log1p(reach.reshape(len(cells), -1)), np.log1p(total)))

    def score(self, cells: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(cells), self.base_rate)
        x = np.hstack(((self.features(cells) - self.mean) / self.scale, np.ones((len(cells), 1))))
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -500, 500)))


def fit(sample: list[tuple[str, str]], toxic_bytes: int = 8192, ordinary_bytes: int = 2048) -> ToxicityModel:
    """Train from (text, "1" for toxic or "0") pairs.

    Two thirds of the toxic and half of the ordinary texts train the
    dictionaries; the rest calibrates. With one label only, or nothing, every
    text scores that label's share (0 for nothing).
    """
    toxic = [t for t, label in sample if label == "1"]
    ordinary = [t for t, label in sample if label != "1"]
    if len(toxic) < 2 or len(ordinary) < 2:
        return ToxicityModel(b"", b"", base_rate=len(toxic) / max(1, len(sample)))
    cut_t, cut_o = -(-len(toxic) * 2 // 3), -(-len(ordinary) // 2)
    in_toxic, in_ordinary = Counter(), Counter()
    for text in toxic[:cut_t]:
        in_toxic.update(_grams(text))
    for text in ordinary[:cut_o]:
        in_ordinary.update(_grams(text))
    # Toxic texts are mostly ordinary prose: train on the words that set them apart.
    least = max(2, cut_t // 70)
    apart = {g for g, n in in_toxic.items() if n >= least and n * cut_o >= 100 * in_ordinary[g] * cut_t}
    marked = [
        w for text in toxic[:cut_t] for w in map(_framed, sorted(set(windows(text))))
        if any(w[i : i + GRAM] in apart for i in range(len(w) - GRAM + 1))
    ]
    plain = [w for text in ordinary[:cut_o] for w in map(_framed, sorted(set(windows(text))))]
    shared = _dictionary(plain[::2], ordinary_bytes)
    model = ToxicityModel(_dictionary(marked, toxic_bytes) + shared, _dictionary(plain[1::2], toxic_bytes) + shared)

    count = model.cell_counter()
    cells = np.array([count(t) for t in toxic[cut_t:] + ordinary[cut_o:]])
    y = np.array([1.0] * (len(toxic) - cut_t) + [0.0] * (len(ordinary) - cut_o))
    x = model.features(cells)
    model.mean, model.scale = x.mean(0), x.std(0) + 1e-3
    x = np.hstack(((x - model.mean) / model.scale, np.ones((len(x), 1))))
    w = np.zeros(x.shape[1])
    for _ in range(25):  # Newton steps of a ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        h = p * (1 - p) + 1e-6
        w += np.linalg.solve((x * h[:, None]).T @ x + np.eye(len(w)), x.T @ (y - p) - w)
    model.weights = w
    return model


def toxicity(model: ToxicityModel):
    """A column function: the score of a whole text, 0 to 1. Null counts as empty."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = model.cell_counter()
        for texts in batches:
            cells = np.array([count(t or "") for t in texts]).reshape(-1, SAVINGS * COSTS)
            yield pd.Series(model.score(cells), dtype="float64")

    return F.pandas_udf(run, "double")
