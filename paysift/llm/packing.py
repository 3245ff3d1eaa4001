"""Best-fit-decreasing packing of tokenized documents into training sequences.

Pieces of equal length are interchangeable, and so are open sequences with equal
room. The packing is therefore planned on the counts of pieces by length, at most
one per possible length, whatever the number of documents. A segment tree over the
remaining capacities gives the tightest open sequence for a length. The plan is then
applied to every piece where it lies, by its rank among the pieces of its length.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from array import array
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import stored

SEQUENCE_TOKENS = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
#: Words whose ids each Python process remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 40
#: Marks that often follow a word.
MARKS = ".,;:!?*%$&#"
#: Pieces numbered together when they are ranked within their length.
RANKED_TOGETHER = 200_000

#: Bytes of token ids after which a batch of pieces is passed on.
BATCH_BYTES = 16 << 20

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class Placement(NamedTuple):
    """``count`` pieces of one length, from rank ``first`` on, ``each`` to a sequence from ``sequence`` on."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


class OpenRoom:
    """Segment tree over remaining capacities: which of them some open sequence has."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)

    def set(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.any[node] = is_open
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open room of at least ``length``."""
        node = length + self.leaves
        while not self.any[node]:
            while node & 1:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves


def plan(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Place ``counts[length]`` pieces of every length, longest first, each in the tightest open sequence."""
    placements, sequences = [], 0
    room = OpenRoom(capacity)
    ranges: dict[int, deque[tuple[int, int]]] = defaultdict(deque)  # by room: first sequence, how many
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            free = room.tightest(length)
            if free is None:
                free, start, many = capacity, sequences, -(-left // (capacity // length))
                sequences += many
            else:
                start, many = ranges[free].popleft()
                if not ranges[free]:
                    room.set(free, False)
            each = min(free // length, left)
            used = min(many, left // each)
            placements.append(Placement(length, first, used * each, each, start, capacity - free))
            first, left = first + used * each, left - used * each
            for begin, count, rest in ((start, used, free - each * length), (start + used, many - used, free)):
                if count and rest:
                    ranges[rest].append((begin, count))
                    room.set(rest, True)
    return placements


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, computed when first asked for."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.symbols: dict[str, str] = {}

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def symbol(self, letter: str) -> str:
        """How the vocabulary writes a letter."""
        if letter not in self.symbols:
            lower = self.tokenizer.normalizer.normalize_str(letter)
            self.symbols[letter] = self.tokenizer.pre_tokenizer.pre_tokenize_str(lower)[0][0]
        return self.symbols[letter]

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        if not (letters.lower().isalpha() and unicodedata.is_normalized("NFC", letters)):
            ids = self.encode(word)
        elif len(letters) < len(word):  # the marks are tokens of their own
            ids = self[letters] + self[word[len(letters):]]
        else:  # one run of letters is one word to the model
            written = "".join(map(self.symbol, word))
            ids = array("I", [token.id for token in self.tokenizer.model.tokenize(written)]).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


@functools.cache
def word_ids(vocabulary: str) -> WordIds:
    """One memory of words for each Python process, kept from task to task."""
    return WordIds(vocabulary)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's token ids and end mark, cut only where they exceed ``capacity``.

    White space always ends a token and yields none, so the ids of each word are
    looked up or computed by themselves.
    """

    def as_batch(rows):
        columns = list(zip(*rows)) or [[]] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
            ["doc_id", "piece", "start", "length", "ids"])

    def run(batches):
        known = word_ids(vocabulary)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                if "<|" in text:  # may be a special token, which can hold white space
                    ids = known.encode(text) + end
                else:
                    ids = b"".join([known[w] for w in text.replace("\n", " ").split(" ")]) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, part))
                held += len(ids)
                if held >= BATCH_BYTES:
                    yield as_batch(rows)
                    rows, held = [], 0
            yield as_batch(rows)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECES)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of its
    document before it), ``length``, ``ids`` (little-endian 32-bit numbers), ``sequence_id``
    and ``offset`` (its place there). The ids of a sequence's pieces, joined by offset, are
    the sequence. A null or empty text is its end mark alone. Repeated rows are packed once each, and no rows give no rows.
    ``tokenizer_dir`` holds the vocabulary file and defaults to ``TOKENIZER_DIR``; every
    executor needs it at that path.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    numbered = {"piece_id": F.monotonically_increasing_id(), "digest": F.crc32("ids")}
    tokens = stored(token_pieces(docs, vocabulary, capacity).withColumns(numbered), "token-pieces")
    groups = 1 + tokens.count() // RANKED_TOGETHER
    pieces = tokens.drop("ids").withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("size"))
    before = sizes.select("length", "part", (F.sum("size").over(Window.partitionBy("length").orderBy("part"))
                                             - F.col("size")).alias("before"))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    table = np.array(plan(counts, capacity), np.int64).reshape(-1, len(Placement._fields))
    order = np.lexsort((table[:, 1], table[:, 0]))
    lengths, firsts, _, eaches, sequences, offsets = table[order].T
    starts = np.searchsorted(lengths, np.arange(capacity + 2))

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            at = np.empty(len(rank), np.int64)
            for size in np.unique(length):
                own, here = slice(starts[size], starts[size + 1]), length == size
                at[here] = own.start + np.searchsorted(firsts[own], rank[here], side="right") - 1
            nth = rank - firsts[at]
            yield pa.RecordBatch.from_arrays(
                [batch.column("piece_id"), pa.array(sequences[at] + nth // eaches[at]),
                 pa.array(offsets[at] + nth % eaches[at] * length)], ["piece_id", "sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "digest", "piece_id"))
    ranked = (pieces.withColumn("rank", rank - 1).join(before, ["length", "part"])
              .selectExpr("piece_id", "length", "rank + before AS rank"))
    placed = ranked.mapInArrow(place, "piece_id bigint, sequence_id bigint, offset bigint")
    return tokens.join(placed, "piece_id").drop("piece_id", "digest")
