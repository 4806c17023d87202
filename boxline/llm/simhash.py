"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority among the hashes of the text's shingles.  Fingerprints are
looked up in a few tables, each of which compares the bits under one mask.  The masks are built so that any
two fingerprints within the radius agree under at least one of them: every bit position gets a non-zero
code of radius+1 bits, and a mask has the positions whose code has odd parity with the mask's own number.
``radius`` differing positions cannot span all codes, so some number is orthogonal to all of them.

Defined results: texts without words have fingerprint zero and are linked like any others; a null
document id never becomes a component's id unless it has no other; repeated rows are linked.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions.shipping import ship_package
from boxline.llm.components import component_roots
from boxline.llm.tables import stored

BITS = 64
SEED = 42
# Which bits each byte value has, highest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text as an unsigned integer."""
    words = (text or b"").lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), ends[last:].tolist())])
    count = len(hashes) // 8
    # Count byte values at each of the eight byte positions, then the bits that they have.
    values = np.frombuffer(hashes, dtype=np.uint8).reshape(count, 8) + 256 * np.arange(8)
    ones = np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits((2 * ones > count).ravel()).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""
    ship_package()

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint_of(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return simhash.asNondeterministic()(text.cast("binary"))


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one leaves out any ``radius`` bit positions."""
    codes = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if ((i % codes + 1) & number).bit_count() % 2)
            for number in range(1, codes + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``radius`` bits apart, directly or through others.

    Within a bucket of a table no pairs are listed.  Two fingerprints are within an even radius exactly if
    changing up to half as many bits of each can make them equal, so the members of a bucket are grouped
    by what they can become and each group, whose size the radius bounds, is tied to its smallest member.
    """
    if radius < 0 or radius % 2:
        raise ValueError("the radius must be an even number of bits")
    masks = covering_masks(radius)
    tables = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bucket"))
        for i, m in enumerate(masks)])).alias("t")).select("fingerprint", "t.*")
    crowded = tables.groupBy("mask", "bucket").agg(F.count("*").alias("members")).where("members > 1").drop("members")
    changes = [[_signed(sum(1 << i for i in flips)) for n in range(radius // 2 + 1)
                for flips in combinations([i for i in range(BITS) if not m >> i & 1], n)] for m in masks]
    of_mask = F.element_at(F.array(*[F.array(*map(F.lit, c)) for c in changes]), F.col("mask") + 1)
    met = (tables.join(crowded, ["mask", "bucket"]).select("fingerprint", F.explode(of_mask).alias("change"))
           .groupBy(F.col("fingerprint").bitwiseXOR(F.col("change")).alias("meeting")).agg(F.collect_set("fingerprint").alias("near")))
    return (met.where(F.size("near") > 1)
            .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b"))


def _components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """doc_id, row hashes, fingerprint and component_id of every row."""
    marked = stored(docs.select("doc_id", *row_hashes(), fingerprints(F.col("text"), shingle_words).alias("fingerprint")),
                    "fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    roots = component_roots(fingerprint_links(classes.select("fingerprint"), radius))
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return marked.join(rooted.join(names, "root"), "fingerprint").select(*marked.columns, "root", "component_id")


def row_hashes() -> list[Column]:
    """96 bits that identify a document row by its id and text."""
    return [F.xxhash64("doc_id", "text").alias("row_hash"), F.hash("doc_id", "text").alias("row_check")]


def near_duplicate_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest doc_id reachable over fingerprints that differ in at most ``radius`` bits.
    """
    return _components(docs, shingle_words, radius).select("doc_id", "fingerprint", "component_id")


def row_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """(row_hash, row_check, root) of every distinct row; near-duplicates, with or without ids, share their root."""
    return _components(docs, shingle_words, radius).select("row_hash", "row_check", "root").distinct()


def keep_one_per_component(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """The rows of ``docs`` that stay when every component keeps its document with the smallest id.

    Of repeated rows with that id, one stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash", "row_check")
    chosen = (_components(docs, shingle_words, radius).groupBy("root").agg(F.min(order).alias("first"))
              .select("first.row_hash", "first.row_check"))
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), *row_hashes())
    first = Window.partitionBy("row_hash", "row_check").orderBy(F.lit(0))
    return (keyed.join(chosen, ["row_hash", "row_check"], "left_semi").withColumn("copy", F.row_number().over(first))
            .where("copy = 1").select(*[F.col("doc")[c].alias(c) for c in docs.columns]))
