"""A training corpus from raw documents: known languages, no toxic texts, no near copies, packed sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  ``run`` writes each
stage's result and gives it to the next; all but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import datasets, languages, near_duplicates, packing, toxicity
from clickpulse.llm.common import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones teach.

    If no document is labelled, all that have a letter are kept.
    """
    model = languages.train(docs.select("doc_id", "text", "lang"))
    return languages.identify(docs, model).where("not lang_rejected").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    return toxicity.score(docs, datasets.toxicity_model(spark, folder)).where("toxicity < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_of")).distinct()
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    found = hashed.join(kept.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_of")), "left_semi")
    # Repeated rows have the same id and text.
    return found.dropDuplicates(["doc_id", "_hash"]).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, cut into pieces and packed into sequences of 1024."""
    # After the earlier stages an executor has less memory to spare than in a session of its own.
    return packing.pack_documents(docs, datasets.tokenizer_file("byte_bpe_50k.json"), end_id=0, max_words=200_000)


STAGES = [("languages", keep_known_languages), ("toxicity", drop_toxic), ("near copies", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = datasets.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
