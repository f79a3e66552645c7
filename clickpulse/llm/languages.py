"""Language identification by nearest centroid.

A text is a vector of its letter n-grams: counts, damped and weighted by how rare a
gram is among the training documents (TF-IDF), scaled to length 1.  Each language has
several centroids, found by clustering documents of its own, and a text takes the
language of the centroid with the largest cosine.  A text too far from every centroid
is rejected: it is in none of the languages, or in no language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import free_worker, text_chunks

#: Grams are hashed to this many numbers (a power of two).
DIMENSIONS = 4096
UNKNOWN = "und"


def gram_counts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Counts of two- to four-byte grams of lower-case letters and word borders, a row for each text."""
    n, row = len(bounds) - 1, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    low = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    # Upper-case accented Latin letters are two bytes, 0xC3 and 0x80 to 0x9E.
    accented = np.concatenate([[False], raw[:-1] == 0xC3]) & (raw >= 0x80) & (raw <= 0x9E)
    low[accented] += 32
    low[~((low >= 97) & (low <= 122) | (low >= 128))] = 32
    keep = np.concatenate([[True], (low[1:] != 32) | (low[:-1] != 32) | (row[1:] != row[:-1])])[:len(low)]
    low, row = low[keep].astype(np.uint32), row[keep]
    counts, gram = np.zeros(n * DIMENSIONS), low.copy()
    for k in range(1, 4):
        gram = gram[:-1] | low[k:] << np.uint32(8 * k)
        inside = row[:len(gram)] == row[k:]
        place = ((gram ^ np.uint32(k)) * np.uint32(0x9E3779B1)) >> np.uint32(20)
        counts += np.bincount((row[:len(gram)] * DIMENSIONS + place)[inside], minlength=n * DIMENSIONS)
    return counts.reshape(n, DIMENSIONS)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    weights: np.ndarray    # rarity of each gram
    centroids: np.ndarray  # unit vectors
    names: list[str]       # the language of each centroid
    least: np.ndarray      # the cosine below which a long text is too far from it

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) * self.weights)


def cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors; each new start is the vector farthest from those before."""
    found = [unit(x.mean(axis=0, keepdims=True))[0]]
    while len(found) < min(k, len(x)):
        found.append(x[(x @ np.array(found).T).max(axis=1).argmin()])
    centroids = np.array(found)
    for _ in range(rounds):
        nearest = (x @ centroids.T).argmax(axis=1)
        centroids = unit(np.array([x[nearest == j].sum(axis=0) if (nearest == j).any() else centroids[j] for j in range(len(centroids))]))
    return centroids


def trust(grams: np.ndarray) -> np.ndarray:
    """How much of a long text's cosine to expect of texts with so many grams, since few grams say little."""
    return np.sqrt(grams / 600).clip(0, 1)


def unseen_cosines(x: np.ndarray, k: int) -> np.ndarray:
    """Each vector's largest cosine with centroids of the half of ``x`` that it is not in."""
    out = np.zeros(len(x))
    for half in (0, 1):
        out[half::2] = (x[half::2] @ cluster(x[1 - half::2], k).T).max(axis=1)
    return out


def padded(text: str = "text") -> Column:
    """The text between two spaces, so that its first and last letters also touch a word border."""
    return F.concat(F.lit(" "), F.coalesce(F.col(text), F.lit("")), F.lit(" ")).alias("text")


def train(docs: DataFrame, sample: int = 3000, clusters: int = 4) -> LanguageModel | None:
    """Learn from the labelled rows of ``docs`` (doc_id, text, lang); None if there are none.

    The grams' rarity comes from all of them.  The centroids come from about ``sample``
    documents, as many for each language, chosen by a hash of their ids.  A language's
    limit lies halfway between the cosines that nearly all of its own documents reach and
    those that nearly all documents of the other languages stay below.  A single language
    has no others to compare with, and its limit is half of what its own documents reach.
    """
    docs = docs.where("lang is not null and text is not null")
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None

    def rarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        seen = np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            for _, raw, bounds in text_chunks(batch.column("text")):
                seen += (gram_counts(raw, bounds) > 0).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"gram": pa.array(range(DIMENSIONS), pa.int32()), "n": pa.array(seen)})

    seen = np.zeros(DIMENSIONS)
    for r in docs.select(padded()).mapInArrow(rarity, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        seen[r.gram] = r.n
    weights = np.log((1 + sum(sizes.values())) / (1 + seen)) + 0.1

    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / len(sizes) / n))])
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select("lang", padded())

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, bounds in text_chunks(batch.column("text")):
                counts = gram_counts(raw, bounds)
                x = unit(np.log1p(counts) * weights).astype(np.float16)
                yield pa.RecordBatch.from_pydict({"lang": batch.column("lang")[rows], "x": pa.array([v.tobytes() for v in x], pa.binary()),
                                                  "grams": pa.array(counts.sum(axis=1).astype(np.int64))})

    rows = sorted(chosen.mapInArrow(vectors, "lang string, x binary, grams long").where("grams > 0").collect())
    every = np.array([np.frombuffer(r.x, np.float16) for r in rows], np.float32)
    langs, expected = np.array([r.lang for r in rows]), trust(np.array([r.grams for r in rows]))
    names, centroids, least = [], [], []
    for lang in sorted({r.lang for r in rows}):
        its = langs == lang
        x = every[its].astype(np.float64)
        own = cluster(x, clusters)
        names += [lang] * len(own)
        centroids.append(own)
        others = float(np.quantile((every[~its] @ own.T).max(axis=1) / expected[~its], 0.95)) if not its.all() else 0.0
        # A single document doesn't show what others of its language reach.
        reached = float(np.quantile(unseen_cosines(x, clusters) / expected[its], 0.05)) if len(x) > 1 else others
        least += [(reached + others) / 2] * len(own)
    return LanguageModel(weights, np.concatenate(centroids), names, np.array(least)) if rows else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred, lang_score (the cosine, 0 to 1) and lang_rejected to each row of ``docs``.

    Only whole texts are read.  A text that is null or has no letter is ``und``, with
    score 0, and rejected.  The distance that a text may have grows as it gets shorter,
    since few grams say little.  Without a model there is nothing to be far from, so
    every text is ``und``, with score 0, and only those without a letter are rejected.
    Columns that have one of the new names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_rejected")
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0), "lang_rejected": ~lettered})
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("lang_pred string, lang_score double, lang_rejected boolean")
    def nearest(text):
        import pandas as pd
        free_worker()
        model, out = LanguageModel(**shared.value), []
        for _, raw, bounds in text_chunks(pa.array(text, pa.string())):
            counts = gram_counts(raw, bounds)
            cosines = model.vectors(counts) @ model.centroids.T
            best = cosines.argmax(axis=1)
            score = cosines[np.arange(len(best)), best].clip(0, 1)
            out.append(pd.DataFrame({"lang_pred": [model.names[b] for b in best], "lang_score": score,
                                     "lang_rejected": score < model.least[best] * trust(counts.sum(axis=1))}))
        return pd.concat(out) if out else pd.DataFrame({"lang_pred": [], "lang_score": [], "lang_rejected": []})

    found = docs.withColumn("_found", nearest(padded()))
    return found.withColumns({
        "lang_pred": F.when(lettered, F.col("_found.lang_pred")).otherwise(UNKNOWN),
        "lang_score": F.when(lettered, F.col("_found.lang_score")).otherwise(0.0),
        "lang_rejected": ~lettered | F.col("_found.lang_rejected")}).drop("_found")
