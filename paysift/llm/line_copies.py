"""Repeated lines, paragraphs and sentences removed across a corpus.

Units are lines or paragraphs, and the sentences within them. They are compared by a digest of their normalised words. Of equal units the earliest
stays, and the others are cut out, with their offsets in the original kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import stored

#: Shorter sentences repeat by chance and stay, as do lines that also have fewer characters than the second number.
LEAST_WORDS, LEAST_CHARS = 4, 12

#: Ends a sentence, whatever follows, so that equal lines have equal sentences.
_SENTENCE_END = re.compile(r"[.!?…][\"'”’»)\]]*(\s+)|[。！？][”’」』）]*()(?=.)")
#: Characters of scripts without spaces between words. Two of them count as a word.
_UNSPACED = re.compile("[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF]")

UNITS = "doc_id bigint, digest binary, start int, end int, gap int"
REMOVED = "array<struct<start:int,end:int>>"
_REMOVED = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _words(text: str) -> int:
    return len(text.split()) + (0 if text.isascii() else len(_UNSPACED.findall(text)) // 2)


def _sentences(unit: str, least_words: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and following white space from each sentence on, over as many as reach ``least_words``."""
    found, start = [], 0
    for mark in _SENTENCE_END.finditer(unit):
        end = mark.start(mark.lastindex)
        found.append((start, end, mark.end() - end, _words(unit[start:end])))
        start = mark.end()
    if found and start < len(unit):
        found.append((start, len(unit), 0, _words(unit[start:])))
    for first, (start, *_) in enumerate(found):
        last, words = first, found[first][3]
        while words < least_words and last + 1 < len(found):
            last += 1
            words += found[last][3]
        if words >= least_words and found[last][1] - start < len(unit):
            yield start, found[last][1], found[last][2]


def text_units(docs: DataFrame, separator: str = "\n", least_words: int = LEAST_WORDS) -> DataFrame:
    """Every unit of at least ``least_words`` words or, if it is a whole line, ``LEAST_CHARS`` characters: digest, character offsets, and the ``gap`` after it that goes along."""

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                at = 0
                for unit in (text.as_py() or "").split(separator):
                    for start, end, gap in [(0, len(unit), len(separator)), *_sentences(unit, least_words)]:
                        normal = " ".join(unit[start:end].casefold().split())
                        if len(normal) >= LEAST_CHARS or _words(normal) >= least_words:
                            digest = hashlib.blake2b(normal.encode("utf-8", "surrogatepass"), digest_size=16).digest()
                            rows.append((doc_id, digest, at + start, at + end, gap))
                    at += len(unit) + len(separator)
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int32()))],
                ["doc_id", "digest", "start", "end", "gap"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, UNITS)


def repeated_units(docs: DataFrame, separator: str = "\n", least_words: int = LEAST_WORDS) -> DataFrame:
    """Per document with later copies of units: ``doc_id`` and their ordered spans, ``copies``.

    The document with the smallest id keeps a unit, at its first place there. Groups are
    summed up to their first member before the shuffle, and the first members are stored,
    so that the join with all copies of a line that most documents share can be split.
    """
    units = stored(text_units(docs, separator, least_words), "text-units")
    first = stored(units.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("copies"))
                   .filter("copies > 1").select("digest", "first"), "first-copies")
    return (units.join(first, "digest").filter("NOT (doc_id <=> first.doc_id AND start = first.start)")
            .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end", "gap"))).alias("copies")))


def without_spans(text: str, spans: list[dict[str, int]]) -> tuple[str, list[dict[str, int]]]:
    """``text`` without the spans and the gaps after them, and the spans in order, none overlapping."""
    parts, cut, at = [], [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["end"] > at:  # else it lies in a line that is gone
            start = max(at, span["start"])
            parts.append(text[at:start])
            cut.append({"start": start, "end": span["end"]})
            at = span["end"] + span["gap"]
    return "".join([*parts, text[at:]]), cut


def remove_repeated_units(docs: DataFrame, separator: str = "\n", least_words: int = LEAST_WORDS) -> DataFrame:
    """Every document without the units that an earlier one has.

    Returns ``doc_id``, ``text`` and ``removed``: ``start`` and ``end`` of each removed unit
    as character offsets in the original text. Units are compared by their words in
    lower case; short ones stay, see ``LEAST_WORDS``. A removed line takes the separator after it
    along, and a sentence the white space up to the next one in its line. Texts without copies stay as they are, nulls too. Rows that repeat a
    ``doc_id`` count as one document and lose the same spans; so do rows without an id.
    """
    copies = repeated_units(docs, separator, least_words).withColumnRenamed("doc_id", "copy_id")
    table = docs.select("doc_id", "text")
    joined = table.join(copies, table["doc_id"].eqNullSafe(copies["copy_id"]), "left").select("doc_id", "text", "copies")

    def run(batches):
        for batch in batches:
            texts, removed = [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text, spans = text.as_py(), spans.as_py() or []
                text, cut = without_spans(text, spans) if text and spans else (text, [])
                texts.append(text)
                removed.append(cut)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(removed, _REMOVED)],
                                             ["doc_id", "text", "removed"])

    return joined.mapInArrow(run, table.withColumn("removed", F.expr(f"CAST(array() AS {REMOVED})")).schema)
