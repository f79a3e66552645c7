"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but what makes one toxic is some of its sentences.
Each sentence gets a probability from its letter grams by a logistic model, and a
document is toxic unless all its sentences are clean (noisy-or).  Training fits the
documents' labels through that rule, which teaches the model which sentences offend;
these are then returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.common import free_worker, text_chunks

#: Grams are hashed to this many numbers (a power of two).
DIMENSIONS = 1 << 20
GRAM = 5


@dataclass
class ToxicityModel:
    weights: np.ndarray  # of each hashed gram
    bias: float          # of every sentence


def grams(raw: np.ndarray) -> np.ndarray:
    """The hashed gram of ``GRAM`` bytes that starts at each byte; A-Z count as a-z, and all but letters as a space."""
    low = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint64)
    low[~((low >= 97) & (low <= 122) | (low >= 128))] = 32
    low = np.concatenate([low, np.full(GRAM - 1, 32, np.uint64)])
    code = np.zeros(len(raw), np.uint64)
    for k in range(GRAM):
        code |= low[k:k + len(raw)] << np.uint64(8 * k)
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)


def sentence_starts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where sentences start: at each text that has any bytes, and behind ``.``, ``!``, ``?`` and line ends."""
    ends = np.flatnonzero((raw == 46) | (raw == 33) | (raw == 63) | (raw == 10)) + 1
    return np.union1d(bounds[:-1][np.diff(bounds) > 0], ends[ends < len(raw)])


def fit(texts: list[str], toxic: np.ndarray, weight: np.ndarray, features: int = 8192, rounds: int = 400) -> ToxicityModel:
    """Fit the sentence model to document labels by gradient steps on the noisy-or likelihood.

    Uses up to ``features`` grams that are surely commoner in toxic documents, those that stand out most.
    """
    seen = np.zeros((2, DIMENSIONS), np.int32)
    parts = []
    for rows, raw, bounds in text_chunks(pa.array(texts, pa.string())):
        code, starts = grams(raw), sentence_starts(raw, bounds)
        for i in range(len(bounds) - 1):
            seen[int(toxic[rows.start + i]), np.unique(code[bounds[i]:bounds[i + 1]])] += 1
        parts.append((code.astype(np.int32), starts, np.searchsorted(bounds, starts, side="right") - 1 + rows.start))
    totals = np.maximum(np.bincount(toxic.astype(int), minlength=2), 1)
    odds = np.log((seen[1] + 0.5) / totals[1]) - np.log((seen[0] + 0.5) / totals[0])
    # Count on no more than what chance leaves of the difference.
    odds -= 1 + 1.5 * np.sqrt(1 / (seen[1] + 0.5) + 1 / (seen[0] + 0.5))
    chosen = np.argsort(-odds, kind="stable")[:features]
    chosen = chosen[odds[chosen] > 0]
    place = np.full(DIMENSIONS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    sentence, feature, doc, n = [], [], [], 0
    for code, starts, owner in parts:
        at = np.flatnonzero(place[code] >= 0)
        sentence.append(np.searchsorted(starts, at, side="right") - 1 + n)
        feature.append(place[code[at]])
        doc.append(owner)
        n += len(starts)
    sentence, feature, doc = map(np.concatenate, (sentence, feature, doc))

    w, slow, fast, rate = np.zeros(len(chosen) + 1), 0.0, 0.0, 0.1
    w[-1] = -5
    for step in range(1, rounds + 1):
        z = w[-1] + np.bincount(sentence, w[feature], n)
        p = 1 / (1 + np.exp(-z.clip(-30, 30)))
        clean = np.bincount(doc, np.log1p(-p.clip(0, 1 - 1e-12)), len(toxic))  # log of the chance that no sentence is toxic
        chance = -np.expm1(clean)
        # How the log likelihood changes with each sentence's score.
        pull = (weight * np.where(toxic, np.exp(clean) / np.maximum(chance, 1e-12), -1))[doc] * p
        slope = np.append(np.bincount(feature, pull[sentence], len(chosen)), pull.sum()) / weight.sum()
        slope[:-1] -= 1e-5 * w[:-1]
        slow, fast = 0.9 * slow + 0.1 * slope, 0.99 * fast + 0.01 * slope ** 2
        w += rate * (slow / (1 - 0.9 ** step)) / (np.sqrt(fast / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(DIMENSIONS, np.float32)
    weights[chosen] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, sample_chars: int = 16_000_000) -> ToxicityModel | None:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1); None unless both labels occur.

    The model is fitted here to a sample of about ``sample_chars`` characters of whole
    documents, half for each label, chosen by a hash of their ids and weighted so that
    the labels count by their true shares.
    """
    docs, labels = docs.where("text is not null").select("doc_id", "text"), labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    # Only lengths, and later only texts that may be in the sample, are joined.
    sizes = {r.toxic: r for r in docs.select("doc_id", F.length("text").alias("n")).join(labels, "doc_id")
             .groupBy("toxic").agg(F.sum("n").alias("chars")).collect()}
    if len(sizes) < 2:
        return None
    share = {k: min(1.0, sample_chars / 2 / max(1, r.chars)) for k, r in sizes.items()}
    chance = F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    likely = docs.where(place < max(share.values())).join(labels, "doc_id").where(place < chance)
    rows = sorted((r.doc_id, r.text, r.toxic) for r in likely.select("doc_id", "text", "toxic").collect())
    toxic = np.array([r[2] == 1 for r in rows], bool)
    if toxic.all() or not toxic.any():
        return None
    return fit([r[1] for r in rows], toxic, np.where(toxic, 1 / share[1], 1 / share[0]))


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add toxicity (0 to 1) and toxic_sentences, those with a chance of one half or more, to each row of ``docs``.

    Only whole texts are read.  An empty or null text has no sentence and scores 0; so
    does every text without a model.  Columns that have one of the new names are replaced.
    """
    docs = docs.drop("toxicity", "toxic_sentences")
    if model is None:
        return docs.withColumns({"toxicity": F.lit(0.0), "toxic_sentences": F.array().cast("array<string>")})
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("toxicity double, toxic_sentences array<string>")
    def judge(text):
        import pandas as pd
        free_worker()
        model, scores, found = ToxicityModel(**shared.value), [], []
        for _, raw, bounds in text_chunks(pa.array(text, pa.string())):
            starts = sentence_starts(raw, bounds)
            sums = np.add.reduceat(model.weights[grams(raw)], starts, dtype=np.float64) if len(starts) else np.zeros(0)
            p = 1 / (1 + np.exp(-(model.bias + sums).clip(-30, 30)))
            owner = np.searchsorted(bounds, starts, side="right") - 1
            scores.append(-np.expm1(np.bincount(owner, np.log1p(-p), len(bounds) - 1)))
            hits, ends = [[] for _ in bounds[1:]], np.append(starts[1:], len(raw))
            for s in np.flatnonzero(p >= 0.5):
                hits[owner[s]].append(raw[starts[s]:ends[s]].tobytes().decode("utf-8", "replace").strip())
            found += hits
        return pd.DataFrame({"toxicity": np.concatenate(scores) if scores else [], "toxic_sentences": found})

    return docs.withColumn("_found", judge("text")).select(*docs.columns, "_found.toxicity", "_found.toxic_sentences")
