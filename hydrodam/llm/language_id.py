"""Language identification from the bytes of a text.

A small gated recurrent network reads a text's UTF-8 bytes forwards and
backwards and gives every position a probability for each language; a text's
probabilities are their mean over all positions.  The network is trained here,
by backpropagation through time in numpy, on a bounded sample of labelled
texts.  Whole texts are labelled, in windows of 64 bytes side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrodam.llm.sampling import in_share

STEPS = 64    # bytes in a window
UNITS = 8     # hidden units for each direction
LANES = 4096  # windows labelled at once
UNKNOWN = "und"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the windows [start, end) as columns, 0 after their end, and which are real."""
    at = starts + np.arange(STEPS)[:, None]
    real = at < ends
    return np.where(real, data[np.minimum(at, max(len(data) - 1, 0))], 0), real


@dataclass
class Reader:
    """One direction: gate inputs by byte, and recurrent weights.  Rows of both
    are the update gate, the reset gate and the candidate state."""
    inputs: np.ndarray   # 3 * UNITS x 256
    weights: np.ndarray  # 3 * UNITS x UNITS

    def read(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte; ``trace`` gets what the way back needs."""
        n = UNITS
        states = np.empty((len(data), n, data.shape[1]), np.float32)
        state = np.zeros((n, data.shape[1]), np.float32)
        for t, now in enumerate(data):
            given, kept = self.inputs.take(now, axis=1), self.weights @ state
            gates = sigmoid(given[:2 * n] + kept[:2 * n])
            update, reset = gates[:n], gates[n:]
            new = np.tanh(given[2 * n:] + reset * kept[2 * n:])
            if trace is not None:
                trace.append((state, update, reset, new, kept[2 * n:]))
            state = new + update * (state - new)
            states[t] = state
        return states

    def learn(self, data: np.ndarray, trace: list, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of both arrays from the errors at each state, last byte first."""
        into, back = np.empty((len(data), 3 * UNITS, data.shape[1]), np.float32), np.zeros_like(self.weights)
        later = 0.0
        for t in range(len(data) - 1, -1, -1):
            before, update, reset, new, kept = trace[t]
            error = errors[t] + later
            candidate = error * (1 - update) * (1 - new * new)
            gates = error * (before - new) * update * (1 - update), candidate * kept * reset * (1 - reset)
            into[t] = np.concatenate([*gates, candidate])
            recurrent = np.concatenate([*gates, candidate * reset])
            back += recurrent @ before.T
            later = error * update + self.weights.T @ recurrent
        flat = data.ravel()
        by_byte = [np.bincount(flat, row.ravel(), 256) for row in into.transpose(1, 0, 2)]
        return [np.array(by_byte, np.float32), back]


@dataclass
class Network:
    languages: list[str]
    forward: Reader
    backward: Reader
    output: np.ndarray  # languages x (2 * UNITS + 1), the last column for the bias

    def parts(self) -> list[np.ndarray]:
        return [self.forward.inputs, self.forward.weights, self.backward.inputs, self.backward.weights, self.output]

    def label(self, data: np.ndarray, traces: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (language, step, window) and the states they come from."""
        there, back = traces or (None, None)
        states = np.concatenate([self.forward.read(data, there), self.backward.read(data[::-1], back)[::-1]], axis=1)
        flat = states.transpose(1, 0, 2).reshape(2 * UNITS, -1)
        scores = np.exp(np.clip(self.output[:, :-1] @ flat + self.output[:, -1:], -30, 30))
        return (scores / scores.sum(0)).reshape(-1, *data.shape), flat

    def probabilities(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For texts that follow each other in ``data`` up to ``ends`` (from the
        first start on): the mean of each language over all their positions."""
        sizes = np.diff(ends)
        counts = -(-sizes // STEPS)
        text = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts, stops = ends[text] + nth * STEPS, ends[text + 1]
        out = np.zeros((len(self.languages), len(sizes)))
        for i in range(0, len(text), LANES):
            lane = slice(i, i + LANES)
            own, real = windows(data, starts[lane], stops[lane])
            sums = (self.label(own)[0] * real).sum(1)
            for total, part in zip(out, sums):
                total += np.bincount(text[lane], part, len(sizes))
        return out / np.maximum(sizes, 1)


def train(texts: list[bytes], labels: list[str], rounds: int = 260, batch: int = 256, seed: int = 3) -> Network:
    """Fits a network to one window from each text, by Adam on the cross-entropy
    of every position's label."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels), key=str.encode)
    normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    reader = lambda: Reader(normal(3 * UNITS, 256), normal(3 * UNITS, UNITS))
    net = Network(languages, reader(), reader(), normal(len(languages), 2 * UNITS + 1))
    ends = np.cumsum([0, *map(len, texts)])
    data, real = windows(np.frombuffer(b"".join(texts), np.uint8), ends[:-1], ends[1:])
    wanted = np.array([languages.index(x) for x in labels])
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parts()]
    for step in range(1, rounds + 1):
        pick = rng.integers(0, len(texts), batch)
        own, traces = data[:, pick], ([], [])
        errors, states = net.label(own, traces)
        errors[wanted[pick], :, np.arange(batch)] -= 1
        errors = (errors * real[:, pick] / batch).astype(np.float32)
        flat = errors.reshape(len(languages), -1)
        down = (net.output[:, :-1].T @ flat).reshape(2 * UNITS, *own.shape).transpose(1, 0, 2)
        slopes = [*net.forward.learn(own, traces[0], down[:, :UNITS]),
                  *net.backward.learn(own[::-1], traces[1], down[::-1, UNITS:]),
                  np.concatenate([flat @ states.T, flat.sum(1, keepdims=True)], axis=1)]
        rate = 0.02 * min(1, 2 * (1 - step / (rounds + 1)))
        for part, slope, (mean, square) in zip(net.parts(), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            part -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return net


def fit(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
        per_language: int = 1500) -> Network | None:
    """A network trained on at most ``per_language`` texts of each language, of
    each a piece from a random place.  Null languages and texts without letters
    teach nothing; None if nothing is left."""
    whole = F.col(f"`{text}`")
    start = F.pmod(F.xxhash64(F.lit(1), f"`{key}`"), F.greatest(F.length(whole) - STEPS, F.lit(1))).cast("int") + 1
    order = Window.partitionBy("language").orderBy(F.xxhash64(F.lit(2), "key"), "key")
    usable = (docs.where(F.col(f"`{language}`").isNotNull() & whole.rlike(r"\p{L}"))
              .select(F.col(f"`{language}`").alias("language"), F.col(f"`{key}`").alias("key"),
                      F.substring(whole, start, F.lit(STEPS)).alias("piece")))
    # Few more than needed are picked by a hash first, so that no language's texts meet in one task.
    sizes = usable.groupBy("language").agg(F.count("*").alias("size"))
    sample = (usable.join(sizes, "language")
              .where(in_share(F.col("key"), F.lit(1.1 * per_language + 50) / F.col("size")))
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language)
              .select("language", "piece").collect())
    sample.sort()
    return train([r.piece.encode() for r in sample], [r.language for r in sample]) if sample else None


def identifier(network: Network | None):
    """A column function: text to a struct of lang_pred and score, the pooled
    probability.  Null texts and texts without a letter get ``und`` and 0."""
    kind = "struct<lang_pred:string,score:double>"
    if network is None:
        return lambda text: F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf(kind)
    def identify(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_string())
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(1, np.uint8)
        found = network.probabilities(data, ends)
        best = [network.languages[i] for i in found.argmax(0)]
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(np.minimum(found.max(0), 1.0))],
                                          ["lang_pred", "score"])

    def column(text: Column) -> Column:
        lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
        return F.when(lettered, identify(F.coalesce(text, F.lit("")))).otherwise(nothing)

    return column


def training_rows(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """All rows but a fifth held out by a checksum of the key."""
    return docs.where(~held_out(F.col(f"`{key}`")))


def held_out(key: Column) -> Column:
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from the rows not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identifier(fit(training_rows(docs)))(F.col("text"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.*"))
