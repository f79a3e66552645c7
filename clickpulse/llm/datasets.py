"""The operators applied to the tables of a data folder, one function for each.

Every function takes ``(spark, folder)`` and returns a DataFrame with one row for
each document, page or other unit, all of them, with digests where the operator's
own output is text, ids or files.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import byte_bpe, chat, infilling, languages, manifest, near_duplicates, packing, piece_bpe, quality, token_files, top_k, toxicity, url_filters
from clickpulse.session import new_work_dir, table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files of directly addressable codes, then list them from the files.

    doc_id, start (ids of all documents before it), n_tokens (with the end id 2), ids_crc32.
    """
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.floor(F.length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, each closed by id 0, into sequences of 1024 tokens; one row for each piece."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by the rank file and decode it again: number of ids, and digests of ids and bytes."""
    coded = byte_bpe.encode_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by the SentencePiece model and decode it again: number of ids, and digests of ids and text."""
    coded = piece_bpe.encode_pieces(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles or more."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), width=3, percent=85)


def id_share(of: int) -> Column:
    """crc32 of the document id as text, modulo ``of``: splits documents alike in every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = table(spark, folder, "documents")
    model = languages.train(docs.where(id_share(4) != 2).select("doc_id", "text", "lang"))
    return languages.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(id_share(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel | None:
    """A model from four fifths of the labelled documents."""
    labels = table(spark, folder, "labels").where(id_share(5) != 0).where("toxic is not null").select("doc_id", "toxic")
    return toxicity.train(table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, and its offending sentences; a fifth of the labels is held out."""
    scored = toxicity.score(table(spark, folder, "documents").select("doc_id", "text"), toxicity_model(spark, folder))
    return scored.select("doc_id", F.coalesce(id_share(5) == 0, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether the quality rules keep it."""
    return quality.judge_quality(table(spark, folder, "documents").select("doc_id", "source", "text")).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "boilerplate_chars")


#: Which sites and languages to take: verdict, host, start of the path.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page: by the rule that fits its url best, else by the template of its path."""
    return url_filters.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations of ``turns`` (conv_id, turn, role, text), then read them back.

    One row for each conversation, with digests of its turns and of the text that training learns from.
    """
    template = chat.ChatTemplate()

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, schema = None, ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

        def row() -> pa.RecordBatch:
            conv_id, n, whole, chars, learned, size, ok = kept
            return pa.RecordBatch.from_arrays([pa.array([x]) if x is not None else pa.nulls(1, pa.int64()) for x in (
                conv_id, n, whole.hexdigest(), chars, learned.hexdigest(), size, ok)], schema)

        for batch in batches:
            for conv_id, segments, in_order in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segments", "in_order")), strict=True):
                if kept is None or kept[0] != conv_id:
                    if kept:
                        yield row()
                    kept = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                formatted = "".join(s["text"] for s in segments)
                for role, text in template.read(formatted):
                    kept[1] += 1
                    kept[2].update(f"{role}\n{text}\n".encode())
                learned = template.unescape("".join(s["text"] for s in segments if s["loss"]))
                kept[3] += len(learned)
                kept[4].update(learned.encode())
                kept[5] += len(formatted)
                kept[6] &= in_order
        if kept:
            yield row()

    return chat.in_turn(chat.format_turns(turns, template), "position").select("conv_id", "segments", "in_order").mapInArrow(
        read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others, by exact integer inner product."""
    embeddings = table(spark, folder, "embeddings").select("vec_id", "embedding")
    whole = embeddings.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    vectors = whole.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("v"))
    return top_k.top_k(vectors, vectors.where("id % 100 = 0"), 10).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof for every document, tried on copies of which a third are tampered with.

    Documents are grouped by language.  A third of the ids get a copy whose text has
    A to Z in lower case; ``verified`` tells whether the copy still leads to the root.
    """
    docs = table(spark, folder, "documents")
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))

    def digest(text: Column) -> Column:
        return manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    leaf, text = digest(F.col("text")), F.col("text")
    copy = F.when((id_share(3) == 0) & text.rlike("[A-Z]"), digest(F.translate(text, upper, upper.lower()))).otherwise(F.col("leaf"))
    leaves = docs.withColumn("leaf", leaf).select("doc_id", "lang", "leaf", copy.alias("copy"))
    proofs = manifest.merkle_proofs(leaves, "lang", "doc_id", "leaf").withColumn("folded_root", manifest.folded("copy", "path"))
    return proofs.select("doc_id", "leaf", "subroot", "root", manifest.siblings_digest("path").alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into prefix, middle and suffix at line ends, with digests of the example and of the text read back from it."""
    examples = infilling.fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"), seed=7)
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(infilling.restored("output", "form"), 256).alias("restored_sha256"))
