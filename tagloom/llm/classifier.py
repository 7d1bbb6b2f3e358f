"""A quality classifier that reads bytes: a small convolutional network in numpy.

Each byte stands for a few fixed features.  Learned filters slide over them;
overlapping chunks cover the whole text, a filter's strongest response is
kept per chunk, and the mean over the chunks feeds a small layer that gives
one probability.  As only the strongest responses carry gradients, training
touches few places of the text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tagloom.llm.rows import labelled_texts, map_texts

#: Labelled texts per label that the network is trained on, at most (about).
SAMPLE = 1_200
FILTERS, WIDTH, HIDDEN = 16, 8, 16
#: Filters are placed at every second byte; chunks of two blocks start at every block.
STEP, BLOCK = 2, 256
EPOCHS, BATCH, RATE = 10, 32, 0.01


def byte_features() -> np.ndarray:
    """Per byte: what kind of character it is, and some random numbers that tell letters apart."""
    kinds = [
        range(97, 123), range(65, 91), range(48, 58), b" ", b"\n\t", b".,;:'\"-", b"!?", b"#$%&*|<>@^~=+_/\\{}[]()", range(128, 256),
    ]
    table = np.zeros((256, len(kinds) + 8), np.float32)
    for i, kind in enumerate(kinds):
        table[list(kind), i] = 1
    table[1:, len(kinds) :] = np.random.default_rng(1).normal(0, 0.5, (255, 8))
    return table


class Network:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.bytes = byte_features()
        d = self.bytes.shape[1]
        self.weights = {
            "filters": rng.normal(0, (WIDTH * d) ** -0.5, (WIDTH, d, FILTERS)).astype(np.float32),
            "filter_bias": np.zeros(FILTERS, np.float32),
            "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)).astype(np.float32),
            "hidden_bias": np.zeros(HIDDEN, np.float32),
            "out": rng.normal(0, HIDDEN**-0.5, HIDDEN).astype(np.float32),
            "out_bias": np.zeros(1, np.float32),
        }

    def responses(self, texts: list[bytes]):
        """The strongest response of each filter per chunk, where it was, and each text's number of chunks."""
        padded = [t.ljust(BLOCK, b"\0") + b"\0" * (-max(len(t), BLOCK) % BLOCK or BLOCK) for t in texts]
        blocks = np.array([len(t) // BLOCK for t in padded])
        flat = np.frombuffer(b"".join(padded) + b"\0" * WIDTH, np.uint8)
        tables = np.einsum("bd,wdf->wbf", self.bytes, self.weights["filters"])
        n = (len(flat) - WIDTH) // STEP
        best = np.empty((n * STEP // BLOCK, FILTERS), np.float32)
        where = np.empty(best.shape, np.int64)
        rows = 64 * BLOCK // STEP
        for at in range(0, n, rows):
            size = min(rows, n - at)
            total = tables[0][flat[at * STEP : (at + size) * STEP : STEP]]
            for w in range(1, WIDTH):
                total += tables[w][flat[at * STEP + w : (at + size) * STEP + w : STEP]]
            total = total.reshape(-1, BLOCK // STEP, FILTERS)
            block = slice(at * STEP // BLOCK, at * STEP // BLOCK + len(total))
            place = total.argmax(1)
            best[block] = np.take_along_axis(total, place[:, None], 1)[:, 0]
            where[block] = place * STEP + np.arange(block.start, block.stop)[:, None] * BLOCK
        inside = np.ones(len(best), bool)
        inside[np.cumsum(blocks) - 1] = False  # a text's last block begins no chunk
        left = np.flatnonzero(inside)
        second = best[left + 1] > best[left]
        chosen = np.where(second, best[left + 1], best[left])
        return flat, chosen, np.where(second, where[left + 1], where[left]), blocks - 1

    def _forward(self, chosen: np.ndarray, chunks: np.ndarray):
        w = self.weights
        active = np.maximum(chosen + w["filter_bias"], 0)
        starts = np.cumsum(chunks) - chunks
        pooled = np.add.reduceat(active, starts) / chunks[:, None]
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        return active, pooled, hidden, 1 / (1 + np.exp(-np.clip(hidden @ w["out"] + w["out_bias"], -30, 30)))

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """The probability of label 1 for each text."""
        out, group, size = [], [], 0
        for i, text in enumerate(texts):
            group.append(text)
            size += len(text)
            if size > 1_000_000 or i == len(texts) - 1:
                _, chosen, _, chunks = self.responses(group)
                out.append(self._forward(chosen, chunks)[3])
                group, size = [], 0
        return np.concatenate(out) if out else np.zeros(0)

    def gradients(self, texts: list[bytes], labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        flat, chosen, where, chunks = self.responses(texts)
        active, pooled, hidden, p = self._forward(chosen, chunks)
        error = ((p - labels) * importance / len(texts)).astype(np.float32)
        d_hidden = error[:, None] * w["out"] * (hidden > 0)
        d_pooled = d_hidden @ w["hidden"].T
        d_chosen = np.repeat(d_pooled / chunks[:, None], chunks, 0) * (active > 0)
        filters = np.stack([np.einsum("cfd,cf->df", self.bytes[flat[where + i]], d_chosen) for i in range(WIDTH)])
        return {
            "filters": filters,
            "filter_bias": d_chosen.sum(0),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(0),
            "out": hidden.T @ error,
            "out_bias": error.sum(keepdims=True),
        }


def train(texts: list[bytes], labels: np.ndarray, seed: int = 0) -> Network:
    """Fit the network with Adam; both labels weigh the same."""
    net, rng = Network(seed), np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square = {k: np.zeros_like(v) for k, v in net.weights.items()}
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            some = order[at : at + BATCH]
            step += 1
            rate = RATE * min(1.0, 2 * (1 - epoch / EPOCHS))
            for k, g in net.gradients([texts[i] for i in some], labels[some], importance[some]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                net.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return net


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Train on the texts of a bounded sample of each value of ``quality`` (0 or 1) in ``labels``."""
    texts, quality = labelled_texts(docs, labels, "quality", sample)
    return train(list(map(str.encode, texts)), np.array(quality, np.float64))


def score_quality(docs: DataFrame, network: Network, keys: list[str]) -> DataFrame:
    """Add ``score``, the probability of label 1, for every whole text; a null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def make():
        return lambda texts: {"score": shared.value.predict(texts)}

    return map_texts(docs, keys, make, "score double")
