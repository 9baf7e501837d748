"""Bounded samples of labelled documents, on which the text classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def id_remainder(doc_id: Column, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``: fixes which rows are held out. Null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents (``doc_id``, ``text``, ``label``), chosen by a hash of their ids.

    Null labels are left out, and of several labels for one id the smallest counts.
    The sample is small, so only documents in it are read in full.
    """
    chosen = (labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
