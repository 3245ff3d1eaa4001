"""Near-copies of documents by SimHash fingerprints and pigeonring filtering.

A fingerprint is read as a ring of eight bytes. If two fingerprints differ in at
most three bits, then from some byte on every run of ``n`` consecutive bytes holds
at most ``3 n / 8`` of the differences (rounded down): none in the first two bytes,
at most one in the first five. So two of the bytes three to five are equal as well.
Fingerprints are therefore matched on four equal bytes, once for each start and
each byte left out, and the whole chain of budgets is checked before the distance.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.components import connected_components
from paysift.session import stored

MAX_BITS = 3
BYTES = 8
#: Shingles hashed at a time, so that a very long text needs little memory.
CHUNK = 200_000


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit fingerprint of the text's word shingles, 0 if it has no words.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set if
    it is set in over half of the shingles' XXH64 hashes (seed 42), repeats included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    shingles = map(b" ".join, zip(*(itertools.islice(words, k, None) for k in range(shingle_words))))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    while part := [digest(s, 42) for s in itertools.islice(shingles, CHUNK)]:
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    most = 2 * ones > len(words) - shingle_words + 1
    return int(np.packbits(most, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a bigint that holds the 64 bits."""

    def run(batches):
        for batch in batches:
            marks = np.array([simhash(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def close_pairs(prints: DataFrame) -> DataFrame:
    """Every pair of rows whose fingerprints differ in one to three bits, as ids ``a`` < ``b``.

    ``prints`` has different fingerprints, each with an ``id``. A pair may be repeated.
    Every fingerprint becomes 24 keys, which size estimates do not see: the hint keeps
    a small-looking table from being broadcast with all its keys.
    """
    keys = []
    for start in range(BYTES):
        turned = F.expr(f"shiftleft(fingerprint, {8 * start}) | shiftrightunsigned(fingerprint, {64 - 8 * start})"
                        if start else "fingerprint")
        for left_out in (2, 3, 4):
            kept = sum(0xFF << (56 - 8 * k) for k in range(5) if k != left_out)
            mask = kept - (1 << 64) if kept >> 63 else kept
            slot = 3 * start + left_out - 2
            keys.append(F.struct(turned.bitwiseAND(F.lit(mask)).bitwiseOR(F.lit(slot)).alias("key"),
                                 turned.alias("turned")))
    table = prints.select("id", F.inline(F.array(*keys)))
    apart = "a.turned ^ b.turned"
    chain = " AND ".join(f"bit_count(shiftrightunsigned({apart}, {64 - 8 * n})) <= {MAX_BITS * n // BYTES}"
                         for n in range(3, BYTES))
    return (table.alias("a").join(table.alias("b").hint("merge"), F.expr(
                f"a.key = b.key AND a.id < b.id AND {chain} AND bit_count({apart}) <= {MAX_BITS}"))
            .selectExpr("a.id AS a", "b.id AS b"))


def near_copy_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Every document's fingerprint and group of near-copies.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` that is reachable over
    fingerprints at most three bits apart. Only ``doc_id`` and ``text`` are read.
    A null text counts as empty; texts without words share the fingerprint zero and
    are linked like any others. No rows give no rows.

    Copies are grouped by fingerprint first, so that only different fingerprints are
    compared, however many documents share one.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(close_pairs(prints))
    labels = (prints.join(groups, prints.id == groups.node, "left")
              .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return (marked.join(labels, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_first_of_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-copies: of each group the smallest ``doc_id`` stays.

    All columns are kept as they are. Rows that repeat a ``doc_id`` stay or go together,
    and a row without a ``doc_id`` stays.
    """
    groups = near_copy_groups(docs, shingle_words)
    later = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("later_id"))
    return docs.join(later, docs["doc_id"] == later["later_id"], "left_anti")
