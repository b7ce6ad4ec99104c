"""Toxicity of texts by a bidirectional gated recurrent network with attention pooling.

A word's inputs are how much more often the word itself, and the character sequences in it, occur in
toxic than in clean training texts. The network reads every window of 32 words in both directions,
pools its states by attention and gives one score; windows overlap by eight words. A document is
judged by its worst window and by the share of its windows that are toxic. The network is small and written in numpy, and so is its training.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from kestrel.llm.storage import stored
from kestrel.llm.words import Words, mix, slices, split_words
from kestrel.session import table_path

#: Labelled texts of each class that training takes at most.
TRAINING_TEXTS = 800
WINDOW, STRIDE = 32, 24
HIDDEN = 8
INPUTS = 4
STEPS = 300
BATCH = 256
#: Windows that are scored at once.
TOGETHER = 2048
#: Scores of windows beyond this count as this.
LIMIT = 8.0
#: Here words are runs of letters: ASCII digits, punctuation and white space lie between them.
BETWEEN = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Lengths in bytes of the sequences taken from the start of a word and from all of it.
STARTS, INSIDE = (4, 6, 7), (5,)


def toxicity_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, score) for ``docs`` (doc_id, text; others ignored), from 0 to 1.

    ``labelled`` has text and toxic (1 or 0), and may have ``of``, the number of texts of its class that a
    row was picked from; rows with another label or no text are ignored. At most 800 texts of each class
    are taken for training, picked by a hash of the text. Whole texts are scored, in overlapping windows.
    A null or empty text has no window and gets the score of the mildest text. Without labels of both
    classes, every score is 0.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scores(trained_model(labelled)), "doc_id long, score double"
    )


def trained_model(labelled: DataFrame) -> Model:
    """Learns from ``labelled`` (see :func:`toxicity_scores`)."""
    size = F.max("of") if "of" in labelled.columns else F.count("*")
    rows = labelled.select("*", F.col("toxic").cast("int").alias("__toxic")).where("length(cast(text as string)) > 0")
    picked, totals = [], {r["__toxic"]: r["n"] for r in rows.groupBy("__toxic").agg(size.alias("n")).collect()}
    texts = rows.select(F.col("text").cast("string"), "__toxic")
    for toxic in (0, 1):
        chosen = texts.where(F.col("__toxic") == toxic).orderBy(F.xxhash64("text"), "text").limit(TRAINING_TEXTS)
        picked.append(chosen.select("text").toArrow()["text"].combine_chunks())
    return Model.trained(*picked, totals.get(0, 0), totals.get(1, 0))


def without_toxic(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` without those that score a half or more, all columns as they were.

    Rows are judged where they lie, each by its own text, whatever its id.
    """
    model = trained_model(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            yield part.filter(pa.array(model.scores(part.column("text")) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels are kept for judging the scores."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts to learn from (text, toxic, of): at most 800 of each class, without those held out.

    They are picked by a hash of their id, so that only ids are shuffled and only these texts are read.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    with_text = docs.where("length(text) > 0").select("doc_id").join(labels.where("toxic in (0, 1)"), "doc_id")
    sizes = with_text.groupBy("toxic").agg(F.count("*").alias("of"))
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = with_text.withColumn("place", place).where(f"place <= {TRAINING_TEXTS}").join(F.broadcast(sizes), "toxic")
    chosen = stored(chosen.select("doc_id", "toxic", "of"), "training")  # 1600 rows at most
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "of"), "training-texts")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return toxicity_scores(docs, labelled_texts(spark, data_dir)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


@dataclass
class Evidence:
    """How much words and character sequences speak for a toxic text: sorted hashes with weights."""

    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def counted(cls, texts: list[np.ndarray], toxic: np.ndarray) -> Evidence:
        """From the distinct hashes of each text: log odds, drawn towards 0 by 2.5 standard errors."""
        keys, place = np.unique(np.concatenate(texts), return_inverse=True)
        label = np.repeat(toxic, [len(t) for t in texts])
        there = [np.bincount(place[label == c], minlength=len(keys)) + 0.5 for c in (False, True)]
        odds = np.log(there[1] / (toxic.sum() + 1)) - np.log(there[0] / ((~toxic).sum() + 1))
        weights = np.sign(odds) * np.maximum(np.abs(odds) - 2.5 * np.sqrt(1 / there[0] + 1 / there[1]), 0)
        return cls(keys[weights != 0], weights[weights != 0])

    def of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.weights[at], 0)


def character_hashes(words: Words, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Character sequences of the ``chosen`` words: hashes, and the places of their words, in order."""
    starts, sizes = words.starts[chosen], words.ends[chosen] - words.starts[chosen]
    for kind, size in enumerate((*STARTS, *INSIDE)):
        many = np.maximum(sizes - size + 1, 0) if size in INSIDE else (sizes >= size).astype(np.int64)
        word = np.repeat(np.arange(len(chosen)), many)
        begin = starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(many) - many, many)
        yield mix(words.hashes_of(begin, begin + size) + np.uint64(kind + 1)), word


def word_inputs(words: Words, evidence: Evidence) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of the distinct words, with a row of zeros at the end, and the row of each word."""
    hashes, chosen, row = np.unique(words.hashes(), return_index=True, return_inverse=True)
    inputs = np.zeros((len(chosen) + 1, INPUTS), np.float32)
    inputs[:-1, 0], inputs[:-1, 3] = evidence.of(hashes), 1
    for sequences, word in character_hashes(words, chosen):
        if len(word):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            weights, at = evidence.of(sequences), word[first]
            inputs[at, 1] = np.maximum(inputs[at, 1], np.maximum.reduceat(weights, first))
            inputs[at, 2] = np.minimum(inputs[at, 2], np.minimum.reduceat(weights, first))
    return inputs, row


def windows(words: Words, row: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of the words in each window, filled up with ``padding``, and the text of each window."""
    counts = words.counts
    overlap = WINDOW - STRIDE
    many = np.where(counts > 0, np.maximum(1, -(-(counts - overlap) // STRIDE)), 0)
    text = np.repeat(np.arange(len(counts)), many)
    start = words.first[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many))
    at = start[None, :] + np.arange(WINDOW)[:, None]
    return np.where(at < words.first[text + 1], np.append(row, padding)[np.minimum(at, len(row))], padding), text


class Network:
    """Two gated recurrent layers, one for each direction, attention pooling and a linear output."""

    def __init__(self, seed: int = 10):
        rng = np.random.Generator(np.random.PCG64(seed))
        shapes = {"in0": (INPUTS, 3 * HIDDEN), "back0": (HIDDEN, 3 * HIDDEN), "in1": (INPUTS, 3 * HIDDEN), "back1": (HIDDEN, 3 * HIDDEN),
                  "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
        self.weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}

    def scores(self, inputs: np.ndarray, at: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The score of each window; ``at`` has the rows of ``inputs`` by step and window."""
        w, states = self.weights, []
        for d, steps in enumerate((range(len(at)), range(len(at) - 1, -1, -1))):
            gates, h = inputs @ w[f"in{d}"], np.zeros((at.shape[1], HIDDEN), np.float32)
            own = np.empty((*at.shape, HIDDEN), np.float32)
            for t in steps:
                a, b = gates[at[t]], h @ w[f"back{d}"]
                zr = _sigmoid(a[:, : 2 * HIDDEN] + b[:, : 2 * HIDDEN])
                z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
                n = np.tanh(a[:, 2 * HIDDEN :] + r * b[:, 2 * HIDDEN :])
                if keep is not None:
                    keep[d, t] = h, z, r, n, b[:, 2 * HIDDEN :]
                h = n + z * (h - n)
                own[t] = h
            states.append(own)
        both = np.concatenate(states, 2)
        attention = np.where(at == len(inputs) - 1, np.float32(-1e9), both @ w["attend"])
        attention = np.exp(attention - attention.max(0))
        attention /= attention.sum(0)
        pooled = np.einsum("tb,tbh->bh", attention, both)
        if keep is not None:
            keep["pool"] = both, attention, pooled
        return pooled @ w["out"] + w["bias"]

    def gradients(self, inputs: np.ndarray, at: np.ndarray, keep: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights, from ``error``, the gradient of the scores."""
        w, (both, attention, pooled) = self.weights, keep["pool"]
        found = {k: np.zeros_like(v) for k, v in w.items()}
        found["out"], found["bias"] = pooled.T @ error, error.sum(keepdims=True)
        of_pooled = error[:, None] * w["out"]
        pull = np.einsum("tbh,bh->tb", both, of_pooled)
        pull = attention * (pull - (attention * pull).sum(0))
        found["attend"] = np.einsum("tb,tbh->h", pull, both)
        of_states = attention[:, :, None] * of_pooled + pull[:, :, None] * w["attend"]
        for d, steps in enumerate((range(len(at) - 1, -1, -1), range(len(at)))):
            carried = np.zeros_like(of_states[0, :, :HIDDEN])
            for t in steps:
                h, z, r, n, b = keep[d, t]
                carried = carried + of_states[t, :, d * HIDDEN : (d + 1) * HIDDEN]
                of_n = carried * (1 - z) * (1 - n * n)
                gates = np.concatenate([carried * (h - n) * z * (1 - z), of_n * b * r * (1 - r), of_n], 1)
                back = np.concatenate([gates[:, : 2 * HIDDEN], of_n * r], 1)
                found[f"in{d}"] += inputs[at[t]].T @ gates
                found[f"back{d}"] += h.T @ back
                carried = carried * z + back @ w[f"back{d}"].T
        return found

    def train(self, inputs: np.ndarray, at: np.ndarray, toxic: np.ndarray, seed: int = 11) -> None:
        """Logistic loss with both classes at equal weight, by Adam."""
        rng = np.random.Generator(np.random.PCG64(seed))
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        classes = [np.flatnonzero(toxic == c) for c in (False, True)]
        for step in range(1, STEPS + 1):
            batch = np.concatenate([rng.choice(c, BATCH // 2) for c in classes])
            keep: dict = {}
            # Targets just short of 0 and 1 keep the scores small.
            target = np.where(toxic[batch], 0.98, 0.02)
            error = (_sigmoid(self.scores(inputs, at[:, batch], keep)) - target).astype(np.float32) / BATCH
            for k, g in self.gradients(inputs, at[:, batch], keep, error).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                rate = 0.02 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                self.weights[k] = self.weights[k] - (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Model:
    """What scores texts: evidence, network, and the weights of a text's worst and mean window."""

    evidence: Evidence
    network: Network | None
    line: np.ndarray | None = None

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.zeros(len(texts))
        words = split_words(texts, BETWEEN)
        inputs, row = word_inputs(words, self.evidence)
        at, text = windows(words, row, len(inputs) - 1)
        return _sigmoid(_summaries(self.network, inputs, at, text, len(texts)) @ self.line)

    @classmethod
    def trained(cls, clean: pa.Array, toxic: pa.Array, all_clean: int, all_toxic: int) -> Model:
        """Learn from two columns of texts, drawn from ``all_clean`` and ``all_toxic`` ones."""
        if len(clean) < 2 or len(toxic) < 2:
            return cls(Evidence(np.zeros(0, np.uint64), np.zeros(0)), None)
        texts = [split_words(column.slice(i, 1), BETWEEN) for column in (clean, toxic) for i in range(len(column))]
        label = np.repeat([False, True], [len(clean), len(toxic)])
        hashes = [np.unique(np.concatenate([w.hashes(), *(h for h, _ in character_hashes(w, np.arange(len(w))))])) for w in texts]
        half = np.arange(len(texts)) % 2
        # Evidence for each half comes from the other, so that chance finds don't look convincing.
        other = [Evidence.counted([h for h, x in zip(hashes, half, strict=True) if x != side], label[half != side]) for side in (0, 1)]
        tables, rows, text, strong, size = [], [], [], [], 0
        for i, words in enumerate(texts):
            inputs, row = word_inputs(words, other[half[i]])
            at, _ = windows(words, row, -1)
            # Labels hold for whole texts: the windows with the strongest evidence stand for a toxic one.
            strength = np.append(inputs[:-1, :2].max(1), 0)[at].max(0) if at.size else np.zeros(0)
            strong.append(strength >= max(0.5 * strength.max(initial=0), 0.5) if label[i] else np.ones(len(strength), bool))
            tables.append(inputs[:-1])
            rows.append(np.where(at < 0, -1, at + size))
            text.append(np.full(at.shape[1], i))
            size += len(inputs) - 1
        inputs, at = np.concatenate([*tables, np.zeros((1, INPUTS), np.float32)]), np.concatenate(rows, 1)
        at, text, strong = np.where(at < 0, size, at), np.concatenate(text), np.concatenate(strong)
        network = Network()
        if label[text[strong]].any():
            network.train(inputs, at[:, strong], label[text[strong]])
        share = np.where(label, all_toxic / len(toxic), all_clean / len(clean))
        line = _fitted_line(_summaries(network, inputs, at, text, len(texts)), label, share / share.mean())
        return cls(Evidence.counted(hashes, label), network, line)


def _summaries(network: Network, inputs: np.ndarray, at: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """For each text: the score of its worst window, the share of toxic windows, and 1."""
    found = np.tile([-LIMIT, 0.0, 1.0], (texts, 1))
    if len(text):
        scores = np.concatenate([network.scores(inputs, at[:, i : i + TOGETHER]) for i in range(0, len(text), TOGETHER)])
        first = np.flatnonzero(np.diff(text, prepend=-1))
        found[text[first], 0] = np.clip(np.maximum.reduceat(scores, first), -LIMIT, LIMIT)
        found[text[first], 1] = LIMIT * np.add.reduceat(_sigmoid(scores), first) / np.diff(np.append(first, len(text)))
    return found


def _fitted_line(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, held close to moderate values."""
    line = np.zeros(x.shape[1])
    for _ in range(50):
        p = _sigmoid(x @ line)
        slope = x.T @ (weight * (p - y)) + 0.1 * line
        line = line - np.linalg.solve((x * (weight * p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(len(line)), slope)
    return line


def _scores(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            scores = model.scores(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return run
