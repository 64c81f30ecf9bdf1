"""Labelled documents for fitting classifiers, and the split that keeps some for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``; a null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, modulus: int, held_out: int, size: int) -> DataFrame:
    """At most ``size`` training rows ``text, label`` that carry a 0/1 ``label``.

    Ids whose remainder by ``modulus`` is ``held_out`` never take part. The rows are those with the
    smallest hashes of their ids, so the sample is the same in every run and spread over the table.
    Ids that are null, or whose labels contradict each other, take no part.
    """
    usable = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & (id_remainder(F.col("doc_id"), modulus) != held_out))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where("label = highest")
        .select("doc_id", "label")
    )
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
