"""Corpus jobs: each applies one operator to its whole table and returns a digest of the result.

Every job takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from matchlens.llm import (bpe, fingerprints, labelled, mixing, near_duplicates, neighbours, quality, ranked_search, secrets, toxicity,
                           vector_codes, warc, word_bpe)
from matchlens.llm.common import map_column, small_side, stored
from matchlens.session import fresh_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text continued with the next document's."""
    return fingerprints.fingerprint_edits(_table(spark, data_dir, "documents"))


def tokenizer_file() -> str:
    """The BPE model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return the number and digests of both."""
    vocabulary = bpe.load_vocabulary(model_file or tokenizer_file())
    encoded = bpe.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    decoded = bpe.decode_ids(encoded.drop("text"), vocabulary)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every page's ARC record to WARC, write the archives, and report what they hold."""
    records = warc.convert_arc(warc.pages_to_arc(_table(spark, data_dir, "pages")))
    records = records.withColumn("page_id", warc.page_id_of(F.col("head")))
    path = fresh_path(spark, "warc")
    warc.write_warc(warc.mark_revisits(records, order="page_id"), path)
    held = (warc.read_warc(spark, path, payloads=False)
            .select(warc.page_id_of(F.col("head")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", "record_id", "refers_to"))
    responses = held.where("record_type = 'response'").select(F.col("record_id").alias("_id"), F.col("page_id").alias("_page"))
    revisits = held.where("record_type = 'revisit'").join(responses, F.col("refers_to") == F.col("_id"), "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return (revisits.select(*columns, F.col("_page").alias("refers_to"))
            .unionByName(held.where("record_type = 'response'").select(*columns, F.lit(None).cast("long").alias("refers_to"))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles at 80 % similarity."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), words=4, percent=80)


#: Labelled documents on which a classifier is fitted, at most.
SAMPLE_ROWS = 8000
THRESHOLD = 0.3


def _judged(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, held_out = _table(spark, data_dir, "documents"), labelled.id_remainder(F.col("doc_id"), 4) == 2
    sample = labelled.labelled_sample(docs, _table(spark, data_dir, "labels"), "toxic", ~held_out, 2 * SAMPLE_ROWS)
    return _judged(toxicity.score_toxicity(docs, toxicity.fit_toxicity(stored(sample, "toxic-sample"))), held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, held_out = _table(spark, data_dir, "documents"), labelled.id_remainder(F.col("doc_id"), 5) == 0
    sample = labelled.labelled_sample(docs, _table(spark, data_dir, "labels"), "quality", ~held_out, SAMPLE_ROWS)
    return _judged(quality.score_quality(docs.select("doc_id", "text"), quality.fit_quality(sample)), held_out)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, after a forest has removed false positives."""
    docs = _table(spark, data_dir, "documents")
    model = secrets.fit_secret_filter(secrets.label_findings(secrets.find_candidates(docs)))
    return secrets.scan_secrets(docs, model)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def word_token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document word by word, decode the ids again, and return the number and digests of both."""
    vocabulary = word_bpe.load_vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = word_bpe.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    digest = lambda ids: pa.array([hashlib.sha256(v.values.to_numpy().astype("<u4").tobytes()).hexdigest() for v in ids], pa.string())
    digested = map_column(encoded.drop("text"), "ids", "ids_sha256", "string", lambda: digest)
    return word_bpe.decode_ids(digested, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16-byte code of every vector, its error, and the error of all vectors with its label."""
    vectors = _table(spark, data_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors)
    coded = stored(vector_codes.encode_vectors(vectors, codebooks).select("vec_id", "label", "code", "error"), "vector-codes")
    labels = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, np.ravel(codebooks).tolist())).encode()).hexdigest()
    return coded.join(small_side(labels), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for the words of every benchmark item."""
    return ranked_search.search_ranked(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
