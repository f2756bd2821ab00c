"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of signs.  An n-gram binds the vectors
of its letters, each permuted by its place, by multiplying them; a text bundles
its n-grams by adding them.  A language's prototype bundles all its training
texts, and a text gets the language whose prototype has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 1024
UNKNOWN = "und"
#: Characters bundled at once; only memory depends on it.
CHUNK = 1 << 20
#: Distinct trigrams whose vectors are held at once; only memory depends on it.
BLOCK = 1 << 13


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A row of WIDTH signs for each code point, the same in every task."""
    rows = [np.random.default_rng(int(c)).integers(0, 2, WIDTH, np.int8) * 2 - 1 for c in letters]
    return np.array(rows, np.int8).reshape(len(letters), WIDTH)


def trigrams(text: str) -> np.ndarray:
    """Letter trigrams as integers; runs of anything else than letters count as one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    kinds, place = pd.factorize(codes)[::-1] if len(codes) else (codes, codes)
    letter = np.array([chr(c).isalpha() for c in kinds], bool)
    codes = np.where(letter[place], codes, 32)
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    if len(codes) < 3:
        return np.empty(0, np.int64)
    return codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]


def bundle(texts: list[str], groups: list[int] | None = None, size: int = 0) -> np.ndarray:
    """Bundled vector of each text, or of each of ``size`` groups of texts."""
    grams = [trigrams(t) for t in texts]
    owner = np.repeat(np.arange(len(texts)) if groups is None else np.array(groups, int), [len(g) for g in grams])
    size = size or len(texts)
    place, kinds = pd.factorize(np.concatenate([np.empty(0, np.int64), *grams]))
    if not len(kinds):
        return np.zeros((size, WIDTH), np.float32)
    letters, at = np.unique(np.stack([kinds >> 42, kinds >> 21 & 0x1FFFFF, kinds & 0x1FFFFF]), return_inverse=True)
    at = at.reshape(3, -1)
    third = letter_vectors(letters)
    first, second = np.roll(third, 2, 1), np.roll(third, 1, 1)
    total = np.zeros((size, WIDTH), np.float32)
    for start in range(0, len(kinds), BLOCK):
        a, b, c = at[:, start : start + BLOCK]
        here = (place >= start) & (place < start + BLOCK)
        counts = np.bincount(owner[here] * len(a) + place[here] - start, minlength=size * len(a)).reshape(size, -1)
        total += counts.astype(np.float32) @ (first[a] * second[b] * third[c]).astype(np.float32)
    return total


def chunks(texts: list[str]) -> Iterator[slice]:
    """Slices of about CHUNK characters, whole texts each."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= CHUNK or i - start >= 500:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


@dataclass
class LanguageModel:
    """Unit-length prototypes, one row per language, without what all languages share."""

    languages: list[str]
    prototypes: np.ndarray
    shared: np.ndarray


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Bundle all texts with a known language into one prototype per language.

    Tasks add up their texts, Spark adds up the tasks; only one vector per
    language reaches the driver.  Rows with a NULL language or text teach
    nothing.
    """

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch["text"].to_pylist(), batch["lang"].to_pylist()
            names = sorted(set(langs))
            for part in chunks(texts):
                vectors = bundle(texts[part], [names.index(x) for x in langs[part]], len(names))
                for name, vector in zip(names, vectors.astype(np.float64), strict=True):
                    sums[name] = sums.get(name, 0) + vector
        for name, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * WIDTH, "place": np.arange(WIDTH, dtype=np.int32), "value": vector})

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sums = known.mapInArrow(bundles, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    table = sums.toPandas().pivot(index="lang", columns="place", values="value").sort_index()
    if table.empty:
        return LanguageModel([], np.zeros((0, WIDTH), np.float32), np.zeros(WIDTH, np.float32))
    prototypes = table.to_numpy(np.float64)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-12)
    shared = prototypes.mean(0) if len(table) > 1 else np.zeros(WIDTH)
    apart = prototypes - shared
    apart /= np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-12)
    return LanguageModel(list(table.index), apart.astype(np.float32), shared.astype(np.float32))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score) of each whole text.

    The score is the cosine with the prototype, cut off below 0.  Texts that
    are NULL or have no letter, and all texts if no language was learned, get
    ``und`` with score 0.  Ties go to the language first in order.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        texts = [t or "" for t in column.to_pylist()]
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for part in chunks(texts) if model.languages else []:
            vectors = bundle(texts[part])
            length = np.linalg.norm(vectors, axis=1, keepdims=True)
            vectors = vectors / np.maximum(length, 1e-12) - model.shared
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
            near = vectors @ model.prototypes.T
            for i, best in enumerate(near.argmax(1)):
                if any(map(str.isalpha, texts[part.start + i])):
                    langs[part.start + i], scores[part.start + i] = model.languages[best], min(1.0, max(0.0, near[i, best]))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return predict(text)
