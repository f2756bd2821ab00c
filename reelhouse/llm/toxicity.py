"""Toxicity scores from subword embeddings and a linear softmax.

A text is the bag of its words, a word the mean of the vectors of its
character n-grams.  The vectors and the softmax layer are trained together, so
a misspelling that training never saw still shares most n-grams with the word
it disguises.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 18
WORD = re.compile(r"\w+")
#: Distinct words whose scores a task remembers, and characters of text whose words are looked up together.
REMEMBERED, TOGETHER = 1 << 18, 1 << 20
_BASE, _MIX = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x9E3779B97F4A7C15)


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of 3 to 5 characters of words with their ends marked, and the whole words, as (number of the word, bucket)."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    codes = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    room = ends[owner] - np.arange(len(codes))
    powers = np.multiply.accumulate(np.full(int(sizes.max(initial=1)), _BASE))
    whole = np.add.reduceat(codes * powers[sizes[owner] - room], ends - sizes) if words else codes
    owners, hashes = [np.arange(len(words))], [whole + np.uint64(1)]
    grams = codes[:-1] * _BASE + codes[1:]
    for n in (3, 4, 5):
        grams = grams[:-1] * _BASE + codes[n - 1 :]
        inside = room[: len(grams)] >= n
        owners.append(owner[: len(grams)][inside])
        hashes.append(grams[inside])
    mixed = np.concatenate(hashes)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
    return np.concatenate(owners), ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(BUCKETS)).astype(np.int32)


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram buckets of a text and their weights, which add up to one."""
    words = Counter(WORD.findall(text.lower()))
    if not words:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    owner, parts = subwords(list(words))
    share = np.fromiter(words.values(), float, len(words)) / np.bincount(owner)
    buckets, place = np.unique(parts, return_inverse=True)
    return buckets, (np.bincount(place, share[owner]) / words.total()).astype(np.float32)


@F.arrow_udf(T.StructType().add("buckets", T.ArrayType(T.IntegerType())).add("weights", T.ArrayType(T.FloatType())))
def feature_column(texts: pa.Array) -> pa.Array:
    """N-gram buckets and weights of each text."""
    rows = [text_features(t.as_py() or "") for t in texts]
    return pa.StructArray.from_arrays(
        [
            pa.array([r[0] for r in rows], pa.list_(pa.int32())),
            pa.array([r[1] for r in rows], pa.list_(pa.float32())),
        ],
        ["buckets", "weights"],
    )


@dataclass
class ToxicityModel:
    """What scoring needs of the trained network.

    Averaging and the softmax are linear up to the last step, so each n-gram
    adds a fixed amount to the difference of the two class scores.
    """

    gains: np.ndarray
    bias: float

    def scores(self, known: dict[str, float], texts: list[str]) -> list[float]:
        """Probability that each text is toxic; ``known`` remembers what words add."""
        counts = [Counter(WORD.findall(text.lower())) for text in texts]
        if len(known) > REMEMBERED:
            known.clear()
        new = sorted(set().union(*counts).difference(known))
        owner, parts = subwords(new)
        known.update(zip(new, (np.bincount(owner, self.gains[parts]) / np.bincount(owner)).tolist(), strict=True))
        margins = [self.bias + sum(n * known[w] for w, n in c.items()) / max(1, c.total()) for c in counts]
        return (1 / (1 + np.exp(-np.clip(margins, -30, 30)))).tolist()


def train(
    rows: list[tuple[np.ndarray, np.ndarray, int]], width: int = 8, epochs: int = 8, rate: float = 0.2, least_texts: int = 20
) -> ToxicityModel:
    """Train embeddings and softmax jointly by gradient steps on one text at a time.

    N-grams of fewer than ``least_texts`` texts are left out; the others weigh
    more the rarer they are, with step sizes of their own.  Every fifth text
    is kept back to place the decision at a score of 0.5, where a clean text
    taken for toxic costs twice as much as a missed one.  With only one class
    (or no rows) the score is constant.
    """
    labels = np.array([y for _, _, y in rows], int)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 30.0 if labels.sum() else -30.0)
    texts = np.zeros(BUCKETS)
    for buckets, _, _ in rows:
        texts[buckets] += 1
    rarity = np.where(texts >= min(least_texts, len(rows) // 20), np.sqrt(len(rows) / np.maximum(texts, 1)), 0).astype(np.float32)
    known = [(b[rarity[b] > 0], (w * rarity[b])[rarity[b] > 0], y) for b, w, y in rows]
    random = np.random.default_rng(1)
    vectors = random.uniform(-1 / width, 1 / width, (BUCKETS, width)).astype(np.float32)
    layer, bias = random.normal(0, 1, (width, 2)).astype(np.float32), np.zeros(2, np.float32)
    slopes = np.full(BUCKETS, 1e-8, np.float32)
    learned = np.flatnonzero(np.arange(len(rows)) % 5)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(learned):
            buckets, weights, label = known[i]
            now = vectors[buckets]
            hidden = weights @ now
            scores = hidden @ layer + bias
            wrong = np.exp(scores - scores.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            back = layer @ wrong
            layer -= step * 0.1 * np.outer(hidden, wrong)
            bias -= step * 0.1 * wrong
            slopes[buckets] += weights * weights * float(back @ back)
            vectors[buckets] = now - np.outer(weights * (step / np.sqrt(slopes[buckets])), back)
    gains = (vectors @ (layer[:, 1] - layer[:, 0])) * rarity
    kept_back = np.setdiff1d(np.arange(len(rows)), learned)
    if len(set(labels[kept_back].tolist())) < 2:
        kept_back = np.arange(len(rows))
    margins = np.array([rows[i][1] @ gains[rows[i][0]] for i in kept_back])
    order = np.argsort(margins)
    edge, toxic = margins[order], labels[kept_back][order]
    missed = np.concatenate([[0], np.cumsum(toxic)]) / toxic.sum()
    accused = 1 - np.concatenate([[0], np.cumsum(1 - toxic)]) / (1 - toxic).sum()
    cost = missed + 2 * accused
    best = np.flatnonzero(cost <= cost.min() + 1e-12)
    threshold = (edge[max(0, best[0] - 1)] + edge[min(len(edge) - 1, best[-1])]) / 2
    return ToxicityModel(gains.astype(np.float32), float(-threshold))


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic", per_class: int = 3000) -> ToxicityModel:
    """Fit a model on labelled documents.

    ``per_class`` bounds the training sample: about that many documents of
    each class, chosen by a hash of their key, whatever the corpus size.
    Rows with a NULL label or text are not used.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("sample_key"), F.col(label).cast("int").alias("sample_label"))
    size = {r["sample_label"]: r["count"] for r in known.groupBy("sample_label").count().collect()}
    draw = F.pmod(F.xxhash64("sample_key"), F.lit(1_000_000)) / 1e6
    share = F.when(F.col("sample_label") == 1, per_class / max(1, size.get(1, 0))).otherwise(per_class / max(1, size.get(0, 0)))
    sample = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("sample_key"), F.col(text).alias("sample_text"))
    # per_class bounds the keys, so texts stay where they are.
    picked = sample.join(F.broadcast(known.where(draw < share)), "sample_key").select("sample_key", "sample_label", feature_column("sample_text").alias("f"))
    table = picked.select("sample_key", "sample_label", "f.buckets", "f.weights").toArrow().sort_by("sample_key")
    rows = [
        (np.asarray(b.values), np.asarray(w.values), y)
        for b, w, y in zip(table["buckets"], table["weights"], table["sample_label"].to_pylist(), strict=True)
    ]
    return train(rows)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; NULL counts as empty and gets the score of a text without words."""

    known: dict[str, float] = {}  # each task has its own

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found, held, chars = [], [], 0
        for text in texts:
            held.append(text.as_py() or "")
            chars += len(held[-1])
            if chars > TOGETHER:
                found += model.scores(known, held)
                held, chars = [], 0
        return pa.array(found + model.scores(known, held), pa.float64())

    return score(text)
