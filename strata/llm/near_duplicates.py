"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Two fingerprints within the radius always agree on all kept bits of at least one of
the masks, so every such pair meets in some bucket: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.sizes import broadcast_if_small
from strata.sources.files import read_table

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
RADIUS = 4
# Shingle hashes counted at once, which bounds the memory for one very long text.
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text with fewer
    words than a shingle is one shingle; one without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, HASHES_AT_ONCE):
        stop = min(count, start + HASHES_AT_ONCE)
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(start, stop)]
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col, fingerprint`` (bigint) for every row."""

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            values = [simhash(text, shingle_words) for text in part["text"]]
            yield pd.DataFrame({"id": part["id"], "fingerprint": np.array(values, dtype=np.int64)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(batches, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_col)


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Masks, as signed integers, of which one spares any ``radius`` differing bits.

    Every bit position has a code of ``radius + 1`` binary digits.  The mask of a code
    ``v`` keeps the positions whose code has an odd number of digits in common with
    ``v``.  The codes of ``radius`` positions never span the whole space, so some ``v``
    is orthogonal to all of them, and its mask keeps none of those positions.
    """
    codes = 2 ** (radius + 1)
    masks = []
    for v in range(1, codes):
        mask = sum(1 << i for i in range(bits) if ((i % (codes - 1) + 1) & v).bit_count() % 2)
        masks.append(mask - (1 << bits) if mask >> (bits - 1) else mask)
    return masks


def linked_groups(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first one that it reaches by steps of at most ``radius`` bits.

    A breadth-first search that compares each fingerprint only with those not reached
    yet.  In a group of near copies the first steps reach nearly all, so the work
    stays close to linear and no pair is ever written out.
    """
    roots = values.copy()
    left = np.arange(len(values))
    while len(left):
        root, queue, left = values[left[0]], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(values[left] ^ values[queue.pop()]) <= radius
            reached, left = left[near], left[~near]
            roots[reached] = root
            queue.extend(reached)
    return roots


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints within ``radius`` bits, directly or in steps.

    ``prints`` has a ``fingerprint`` per row, each value once.  A bucket holds values
    of 8 bytes that agree on about half of their bits.
    """
    masks = covering_masks(radius)
    table = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "kept")
    shared = prints.select("fingerprint", table).withColumn("n", F.count("*").over(Window.partitionBy("mask", "kept"))).filter("n > 1")

    def link(bucket: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(bucket["fingerprint"].to_numpy()).view(np.uint64)
        return pd.DataFrame({"a": values.view(np.int64), "b": linked_groups(values, radius).view(np.int64)})

    return shared.select("mask", "kept", "fingerprint").groupBy("mask", "kept").applyInPandas(link, "a bigint, b bigint").filter("a <> b")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and the
    component is the least id reachable by links.  Null and empty texts have the
    fingerprint 0 and are linked like any other.  Equal texts share one fingerprint
    before any comparison, so a text that fills a third of the corpus is compared once.
    An empty table gives no rows.
    """
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")).checkpoint()
    groups = connected_components(near_links(distinct, radius), "a", "b").withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    labelled = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(labelled, "fingerprint").select(id_col, "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate component."""
    groups = near_duplicate_groups(read_table(spark, tables, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the least id of every near-duplicate group, unchanged."""
    spare = near_duplicate_groups(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(broadcast_if_small(spare), "doc_id", "left_anti")
