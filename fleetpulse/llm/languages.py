"""Language identification with hyperdimensional profiles.

Every letter has a random vector of ones and minus ones. Three letters in a row are bound into one vector:
the product of theirs, each rotated by its place, so that order counts. A text is the sum of its trigrams'
vectors, and so is a language, over its sample texts. Random vectors of this many dimensions are nearly
orthogonal, so the cosine of two sums measures how many trigrams they share, whatever the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import table
from fleetpulse.llm.wordhash import text_slices

DIMENSIONS = 1024
SAMPLE_TEXTS = 3000
"""Different texts of each language that its profile is learned from, about, chosen by a hash of the text."""
UNKNOWN = "und"
HELD_OUT = 2


class Letters:
    """The vectors of letters met so far, made from their code points. Place 0 is any other character."""

    def __init__(self):
        self.place = np.full(0x110000, -1, np.int32)
        self.vectors = np.zeros((0, DIMENSIONS), np.int8)
        self._add(np.array([0x20]))

    def _add(self, codes: np.ndarray) -> None:
        new = [np.random.default_rng(int(c)).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1 for c in codes]
        self.place[codes] = len(self.vectors) + np.arange(len(codes))
        self.vectors = np.concatenate([self.vectors, np.array(new, np.int8)])

    def places(self, codes: np.ndarray) -> np.ndarray:
        found = self.place[codes]
        if (found < 0).any():
            unseen = np.unique(codes[found < 0])
            letters = np.array([chr(c).isalpha() for c in unseen.tolist()])
            self.place[unseen[~letters]] = 0
            if letters.any():
                self._add(unseen[letters])
            found = self.place[codes]
        return found


def text_vectors(texts: list[str | None], letters: Letters) -> np.ndarray:
    """A row for each text, of length one, or of zeros for a text without letters."""
    parts = [f" {(t or '').lower()} ".encode("utf-32-le", "replace") for t in texts]
    sizes = np.array([len(p) // 4 for p in parts])
    places = letters.places(np.frombuffer(b"".join(parts), "<u4"))
    owner = np.repeat(np.arange(len(texts)), sizes)
    # One mark is kept of each run of other characters, and the one that begins each text.
    stays = places > 0
    stays[1:] |= places[:-1] > 0
    stays[np.cumsum(sizes) - sizes] = True
    places, owner = places[stays].astype(np.int64), owner[stays]
    a, b, c = places[:-2], places[1:-1], places[2:]
    inside = (owner[:-2] == owner[2:]) & (b + c > 0)
    many = len(letters.vectors)
    grams, distinct = pd.factorize(((a * many + b) * many + c)[inside])
    first, second, third = distinct // many**2, distinct // many % many, distinct % many
    bound = np.roll(letters.vectors, 2, 1)[first] * np.roll(letters.vectors, 1, 1)[second] * letters.vectors[third]
    bound = bound.astype(np.float32)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    starts = np.searchsorted(owner[:-2][inside], np.arange(len(texts) + 1))
    for row, start, end in zip(out, starts[:-1], starts[1:]):
        if end > start:
            counts = np.bincount(grams[start:end], minlength=len(distinct))
            used = np.flatnonzero(counts)
            row[:] = counts[used].astype(np.float32) @ bound[used]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters, sums = Letters(), {}
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for first, texts in text_slices(batch.column(1)):
            for language, vector in zip(languages[first:], text_vectors(texts.to_pylist(), letters)):
                sums[language] = sums.get(language, 0) + vector.astype(np.float64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))], names=["lang", "profile"]
    )


def learn_profiles(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> dict[str, np.ndarray]:
    """A vector for each ``lang`` from a sample of its texts, in which copies count once. Rows without a text
    or language are left out. The result has one row of :data:`DIMENSIONS` numbers for each language."""
    labelled = labelled.select("lang", "text").where("lang is not null and text is not null")
    print = F.xxhash64("text")
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct(print).alias("n"))
    share = F.pmod(print, F.lit(1 << 30)) / (1 << 30)
    sample = labelled.join(F.broadcast(counts), "lang").where(share * F.col("n") < sample_texts).select("lang", "text").distinct()
    partial = sample.mapInArrow(_sums, "lang string, profile array<double>")
    total = partial.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    rows = total.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "x"))).alias("profile")).collect()
    return {r.lang: np.array([x for _, x in r.profile]) for r in sorted(rows)}


def _predict(profiles: dict[str, np.ndarray]):
    names = [*profiles, UNKNOWN]
    known = np.array([p / max(np.linalg.norm(p), 1e-9) for p in profiles.values()] or np.zeros((0, DIMENSIONS)), np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                vectors = text_vectors(texts.to_pylist(), letters)
                cosines = np.concatenate([vectors @ known.T, np.full((len(texts), 1), -2, np.float32)], 1)
                best = np.where(vectors.any(axis=1), cosines.argmax(axis=1), len(known))
                scores = np.clip(cosines[np.arange(len(texts)), best], 0, 1).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([names[k] for k in best], pa.string()), pa.array(scores)],
                    names=["doc_id", "lang_pred", "score"],
                )

    return run


def predict_languages(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for each row: the language with the nearest profile and its
    cosine, from 0 to 1. Null texts and texts without letters are ``und`` with score 0. Only ``doc_id``
    and ``text`` are read; ids may be null or repeated."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_predict(profiles), f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones. The rest,
    marked ``held_out``, tells how good the predictions are."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT
    found = predict_languages(documents, learn_profiles(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
