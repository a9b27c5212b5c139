"""Language identification with hyperdimensional n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
GRAM_LETTERS = 3
TEXTS_PER_BLOCK = 128
LETTERS_PER_BLOCK = 500_000
GRAMS_PER_BLOCK = 8192
UNKNOWN = "und"


def text_blocks(texts: list[str | None]) -> Iterator[slice]:
    """Slices of neighbouring texts, no more than ``TEXTS_PER_BLOCK`` and, but for a single long
    text, ``LETTERS_PER_BLOCK`` letters each."""
    start, letters = 0, 0
    for at, text in enumerate(texts):
        size = len(text or "")
        if at > start and (at - start == TEXTS_PER_BLOCK or letters + size > LETTERS_PER_BLOCK):
            yield slice(start, at)
            start, letters = at, 0
        letters += size
    if start < len(texts):
        yield slice(start, len(texts))


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """A random vector of +1 and -1 for each code point, the same in every process."""
    words = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    x = codes.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + words * np.uint64(0xD1B54A32D192ED03)
    for shift in (30, 27, 31):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unpackbits(x.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def gram_counts(texts: list[str | None], groups: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams (rows of code points) and how often each group of texts has them.

    Letters count in lower case; runs of anything else are one blank between words.
    """
    joined = " ".join("" if t is None else t.lower() for t in texts) + " "
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    lengths = np.array([0 if t is None else len(t.lower()) for t in texts]) + 1
    owner = np.repeat(groups, lengths)
    values, at = np.unique(codes, return_inverse=True)
    letter = np.array([chr(v).isalpha() for v in values])
    codes = np.where(letter[at], codes, 32)
    keep = np.append(True, (codes[1:] != 32) | (codes[:-1] != 32) | (owner[1:] != owner[:-1]))
    codes, owner = codes[keep], owner[keep]
    n = len(codes) - GRAM_LETTERS + 1
    if n <= 0:
        return np.zeros((0, GRAM_LETTERS), np.int64), np.zeros((n_groups, 0), np.float32)
    key = sum(codes[i:i + n] << 21 * (GRAM_LETTERS - 1 - i) for i in range(GRAM_LETTERS))
    inside = (owner[:n] == owner[GRAM_LETTERS - 1:]) & (owner[:n] >= 0)
    index, grams = pd.factorize(key[inside])
    counts = np.bincount(owner[:n][inside] * len(grams) + index, minlength=n_groups * len(grams))
    letters = np.stack([grams >> 21 * (GRAM_LETTERS - 1 - i) & 0x1FFFFF for i in range(GRAM_LETTERS)], axis=1)
    return letters, counts.reshape(n_groups, len(grams)).astype(np.float32)


def profiles(texts: list[str | None], groups: np.ndarray, n_groups: int) -> np.ndarray:
    """The bundled n-gram vectors of each group of texts.

    An n-gram's vector binds its letters' vectors, each permuted by its place; a profile
    is the sum of the vectors of all n-grams.
    """
    grams, counts = gram_counts(texts, groups, n_groups)
    out = np.zeros((n_groups, DIMENSIONS), np.float32)
    for at in range(0, len(grams), GRAMS_PER_BLOCK):
        part = grams[at:at + GRAMS_PER_BLOCK]
        bound = np.ones((len(part), DIMENSIONS), np.float32)
        for place in range(GRAM_LETTERS):
            letters, index = np.unique(part[:, place], return_inverse=True)
            bound *= np.roll(letter_vectors(letters), GRAM_LETTERS - 1 - place, axis=1)[index]
        out += counts[:, at:at + GRAMS_PER_BLOCK] @ bound
    return out


def learn_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """One prototype per language: the sum of its texts' profiles, as unit vectors.

    Tasks send one partial sum per language; what reaches the driver is one vector of
    ``DIMENSIONS`` numbers per language. Rows without text or language are left out.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            for block in text_blocks(texts):
                groups, names = pd.factorize(np.array(langs[block], object))
                for name, profile in zip(names, profiles(texts[block], groups, len(names))):
                    total[name] = total.get(name, 0) + profile.astype(np.float64)
        names = [n for n in total for _ in range(DIMENSIONS)]
        values = np.concatenate(list(total.values())) if total else np.zeros(0)
        yield pa.record_batch([pa.array(names, pa.string()),
                               pa.array(np.tile(np.arange(DIMENSIONS), len(total)), pa.int32()),
                               pa.array(values, pa.float64())], ["lang", "place", "value"])

    rows = (labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"))
            .filter("text is not null and lang is not null")
            .mapInArrow(sums, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias("vector")))
    found = {r["lang"]: np.array(r["vector"]) for r in rows.collect()}
    return {name: v / np.linalg.norm(v) for name, v in sorted(found.items()) if v.any()}


def identify(prototypes: dict[str, np.ndarray], text: Column) -> Column:
    """Struct (lang_pred, score): the language whose prototype has the highest cosine with
    the text's profile, and that cosine, cut to 0 to 1. A text that is null or has no
    letter is ``und`` with score 0."""
    names = list(prototypes)
    matrix = np.array(list(prototypes.values()), np.float32).reshape(len(names), DIMENSIONS)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(column: pa.Array) -> pa.Array:
        langs, scores = [], []
        rows = column.to_pylist()
        for texts in map(rows.__getitem__, text_blocks(rows)):
            vectors = profiles([None if t is None else f" {t} " for t in texts], np.arange(len(texts)), len(texts))
            cosines = vectors @ matrix.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
            for t, row in zip(texts, cosines):
                known = bool(names) and t is not None and any(map(str.isalpha, t))
                best = int(row.argmax()) if known else 0
                langs.append(names[best] if known else UNKNOWN)
                scores.append(float(min(1, max(0, row[best]))) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    return predicted(text)
