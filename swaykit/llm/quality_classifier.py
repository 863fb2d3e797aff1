"""A quality classifier: random-indexing word vectors, pooled, and a small network.

Every word has a fixed random index vector with few non-zero entries. A word's own vector is
the sum of the index vectors of the words that stand near it in a bounded labelled sample, so
words used alike have vectors alike. Words that the sample hardly knows share a vector by
their shape (upper case, digits, marks, ...), and a word that comes again at once counts as a
word of its own kind. A document is the mean of its words' vectors.
A network with two layers turns it into a probability, whose temperature is fitted on a part
of the sample that the network has not seen.

Odd rows: a null or empty text has a zero vector and gets the network's answer to that. If
the sample is empty or has one label only, every score is the mean label (0.5 if empty). Rows
with a null label teach nothing. Input columns named like a result column are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaykit.llm.text import slices, text_function, without

SAMPLE_TEXTS = 4000  # most labelled texts to learn from
SAMPLE_LENGTH = 30_000  # longest text among them, in characters
KNOWN_WORDS = 20_000
DIMENSIONS = 96
NON_ZERO = 8  # entries of an index vector
NEAR = 2  # words to either side that count as near
POOL_WORDS = 20_000  # word vectors looked up at a time
HIDDEN = 32
STEPS = 1500
BATCH = 256
# Marks are words of their own; the first shape that fits an unknown word gives its vector.
SPLIT = r"([\p{L}\p{N}])([^\p{L}\p{N}\s])|\s+"
SHAPES = [r"^\p{Lu}?[\p{Ll}\p{M}]+$", r"^[\p{Lu}\p{M}]+$", r"\p{N}", r"^[^\p{L}]+$", ""]


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words of all texts in a row, dictionary-encoded, and where each text's words start."""
    lists = pc.split_pattern(pc.utf8_trim_whitespace(
        pc.replace_substring_regex(texts, SPLIT, r"\1 \2")), " ")
    return lists.flatten().dictionary_encode(), lists.offsets.to_numpy() - lists.offsets[0].as_py()


class QualityModel:
    """Word vectors and network, learned from texts and their 0/1 labels."""

    def __init__(self, texts: list[str], labels: list[int], seed: int = 5):
        self.prior = float(np.mean(labels)) if labels else 0.5
        self.ready = len(set(labels)) == 2
        if not self.ready:
            return
        random = np.random.default_rng(seed)
        column = pa.array(texts, pa.string())
        words, _ = split_words(column)
        counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        often = np.argsort(-counts, kind="stable")[:KNOWN_WORDS]
        self.words = words.dictionary.take(pa.array(often[counts[often] > 1]))
        self.vectors = self.learn_vectors(self.number(words), random)
        pooled = self.pool(column)
        self.mean, self.scale = pooled.mean(0), pooled.std(0) + 1e-6
        self.learn_network(self.scaled(pooled), np.array(labels, float), random)

    def number(self, words: pa.DictionaryArray) -> np.ndarray:
        """Row of every word's vector: known words first, the shapes, then repetition."""
        distinct = words.dictionary
        found = pc.index_in(distinct, self.words)
        rows = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        for i in range(len(SHAPES) - 1, -1, -1):
            fits = pc.match_substring_regex(distinct, SHAPES[i]).to_numpy(zero_copy_only=False)
            rows[(found.is_null().to_numpy(zero_copy_only=False)) & fits] = len(self.words) + i
        place = words.indices.to_numpy()
        rows = rows[place]
        again = np.zeros(len(place), bool)
        for back in (1, 2):
            again[back:] |= place[back:] == place[:-back]
        rows[again] = len(self.words) + len(SHAPES)
        return rows

    def learn_vectors(self, row: np.ndarray, random: np.random.Generator) -> np.ndarray:
        size = len(self.words) + len(SHAPES) + 1
        index = np.zeros((size, DIMENSIONS), np.float32)
        at = np.argsort(random.random((size, DIMENSIONS)), axis=1)[:, :NON_ZERO]
        np.put_along_axis(index, at, random.choice([-1, 1], (size, NON_ZERO)).astype(np.float32), 1)
        order = np.argsort(row, kind="stable")
        vectors = index.copy()
        for shift in (s for s in range(-NEAR, NEAR + 1) if s):
            near = np.roll(row, shift)[order]
            for i in range(0, len(order), POOL_WORDS):
                words_here = row[order[i:i + POOL_WORDS]]
                first = np.flatnonzero(np.diff(words_here, prepend=-1))
                vectors[words_here[first]] += np.add.reduceat(index[near[i:i + POOL_WORDS]], first)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-6)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean word vector of each text."""
        pooled = []
        for part in slices(texts):
            words, starts = split_words(part)
            rows, sizes = self.number(words), np.diff(starts)
            owner = np.repeat(np.arange(len(part)), sizes)
            total = np.zeros((len(part), DIMENSIONS))
            for i in range(0, len(rows), POOL_WORDS):
                texts_here = owner[i:i + POOL_WORDS]
                first = np.flatnonzero(np.diff(texts_here, prepend=-1))
                total[texts_here[first]] += np.add.reduceat(self.vectors[rows[i:i + POOL_WORDS]], first)
            pooled.append(total / sizes.clip(1)[:, None])
        return np.concatenate(pooled) if pooled else np.zeros((0, DIMENSIONS))

    def scaled(self, pooled: np.ndarray) -> np.ndarray:
        return ((pooled - self.mean) / self.scale).clip(-10, 10)

    def logit(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh(x @ w1 + b1) @ w2 + b2[0]

    def learn_network(self, x: np.ndarray, y: np.ndarray, random: np.random.Generator) -> None:
        """Adam on the logistic loss; a fifth of the rows is kept for the temperature."""
        shuffled = random.permutation(len(x))
        apart, taught = np.split(shuffled, [max(1, len(x) // 5)])
        self.weights = [random.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN),
                        random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            rows = random.choice(taught, BATCH)
            w1, b1, w2, b2 = self.weights
            hidden = np.tanh(x[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-(hidden @ w2 + b2[0]))) - y[rows]) / BATCH
            back = error[:, None] * w2 * (1 - hidden ** 2)
            slopes = [x[rows].T @ back + 1e-3 * w1, back.sum(0), hidden.T @ error + 1e-3 * w2,
                      error.sum(keepdims=True)]
            for w, s, m, v in zip(self.weights, slopes, first, second):
                m += 0.1 * (s - m)
                v += 0.001 * (s * s - v)
                w -= 0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        logits = self.logit(x[apart])
        loss = [np.logaddexp(0, -np.where(y[apart] > 0, 1, -1) * logits / t).sum()
                for t in TEMPERATURES]
        self.temperature = TEMPERATURES[int(np.argmin(loss))]

    def score(self, texts: pa.Array) -> np.ndarray:
        if not self.ready:
            return np.full(len(texts), self.prior)
        logits = self.logit(self.scaled(self.pool(texts))) / self.temperature
        return 1 / (1 + np.exp(-logits.clip(-500, 500)))


TEMPERATURES = np.geomspace(0.25, 8, 61)


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality") -> QualityModel:
    """Fit a model on at most SAMPLE_TEXTS whole labelled texts, chosen by a hash of their key."""
    # The hash spreads the choice over all labels; the limit bounds what is sent to every task.
    chosen = (labels.where(F.col(f"`{label}`").isin(0, 1)).select(F.col(f"`{key}`").alias("key"),
                                                                  F.col(f"`{label}`").alias("label"))
              .sort(F.xxhash64("key"), "key", "label").limit(SAMPLE_TEXTS))
    texts = docs.where(F.length(f"`{text}`") <= SAMPLE_LENGTH).select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    rows = (texts.join(F.broadcast(chosen), "key").dropDuplicates(["key"])
            .sort(F.xxhash64("key"), "key").limit(SAMPLE_TEXTS).toPandas())
    return QualityModel(rows["text"].tolist(), rows["label"].tolist())


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted``, 1 from 0.5 on."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scores = text_function("double", lambda: lambda part: pa.array(shared.value.score(part)))
    return docs.select(*without(docs, ["score", "predicted"]),
                       scores(F.col(f"`{text}`")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
