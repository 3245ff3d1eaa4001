"""Benchmark passages in training text, found through an FM-index per shard.

Documents are gathered into shards and written in the vocabulary of the phrases that
are searched for. Words outside it, and runs too short to hold a phrase, only separate.
Each shard gets a suffix array, of which the index keeps a wavelet tree over the
Burrows-Wheeler transform and sampled positions. All phrases are searched together,
backwards, and their occurrences are located and merged into spans for removal.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import stored

WINDOW_WORDS = 10
#: Words of text after which a shard is closed and indexed.
SHARD_WORDS = 1_000_000
#: Bytes of benchmark text searched for in one pass; more text takes more passes.
PASS_BYTES = 16 << 20
#: One position in so many is kept in the index.
SAMPLED = 8

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: ASCII bytes that stand in words, lower-cased; all others become spaces.
_ASCII = bytes(ord(c) if (c := chr(b).lower()).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

SPANS = "array<struct<first:int,last:int,start:int,end:int>>"
_SPANS = pa.list_(pa.struct([(name, pa.int32()) for name in ("first", "last", "start", "end")]))


def words(text: str | None) -> list[bytes]:
    """The text's words in UTF-8, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_ASCII).split()


class FMIndex:
    """Counts and locates sequences in ``text``, an array of symbols in which 0 separates.

    Suffixes end at their separator, so a repeat is never longer than its run.
    """

    def __init__(self, text: np.ndarray):
        text = np.concatenate([text, [0]]).astype(np.int64)
        n, gaps = len(text), text == 0
        rank = np.where(gaps, np.cumsum(gaps) - 1, text + np.count_nonzero(gaps))
        step = 1
        while True:  # sort by the first symbol, then by 2, 4, 8 ...
            follow = np.zeros(n, np.int64)
            follow[:n - step] = rank[step:] + 1
            key = rank * (int(rank.max()) + 2) + follow
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank[order] = new
            if new[-1] == n - 1:
                break
            step *= 2
        last = text[order - 1]
        size = int(text.max()) + 1
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        sampled = (order % SAMPLED == 0) | (last == 0)  # a walk back never has to pass a separator
        self.sampled, self.sample_rank, self.samples = sampled, np.cumsum(sampled) - 1, order[sampled]
        self.last, self.levels = last, []
        for bit in reversed(range(max(1, (size - 1).bit_length()))):
            ones = (last >> bit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)
            self.levels.append((bit, zeros))
            last = np.concatenate([last[~ones], last[ones]])

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the suffixes before ``row`` go when ``symbol`` is put in front of them."""
        begin = np.zeros_like(row)
        for bit, zeros in self.levels:
            one = symbol >> bit & 1 == 1
            begin, row = (np.where(one, zeros[-1] + at - zeros[at], zeros[at]) for at in (begin, row))
        return self.before[symbol] + row - begin

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases are rows of equal length; gives phrase numbers and positions of all occurrences."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for column in reversed(range(phrases.shape[1])):
            fits = phrases[which, column] < len(self.before) - 1
            which, low, high = which[fits], low[fits], high[fits]
            symbol = phrases[which, column]
            low, high = self.step(symbol, low), self.step(symbol, high)
            some = low < high
            which, low, high = which[some], low[some], high[some]
        many = high - low
        which = np.repeat(which, many)
        row = np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        return which, self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of rows, by walking back to sampled ones."""
        found, todo, walked = np.empty(len(row), np.int64), np.arange(len(row)), 0
        while len(todo):
            done = self.sampled[row]
            found[todo[done]] = self.samples[self.sample_rank[row[done]]] + walked
            todo, row = todo[~done], row[~done]
            row, walked = self.step(self.last[row], row), walked + 1
        return found


class Phrases:
    """Every window of the benchmark items, numbered over their own vocabulary from 1 on."""

    def __init__(self, items: list[tuple[int, str]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            for k in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[k:k + window]), set()).add(item)
        lengths = sorted({len(w) for w in owners})
        self.shortest = lengths[0] if lengths else 0
        self.groups = []
        for length in lengths:
            own = [w for w in owners if len(w) == length]
            self.groups.append((np.array(own, np.int64), [sorted(owners[w]) for w in own]))

    def occurrences(self, docs: list[list[bytes]]) -> dict[int, dict[int, list[list[int]]]]:
        """For each document and item, the merged ranges of words that the item's windows cover."""
        if not self.groups:
            return {}
        known, text, starts = self.vocabulary.get, [], []
        for doc in docs:
            starts.append(len(text))
            text.extend([known(w, 0) for w in doc])
            text.append(0)
        text = np.array(text, np.int64)
        gaps = np.flatnonzero(text == 0)
        runs = np.diff(gaps, prepend=-1)  # each run with the separator after it
        kept = np.repeat(runs > self.shortest, runs)
        places, ranges = np.flatnonzero(kept), {}
        if not len(places):
            return {}
        index = FMIndex(text[kept])
        for phrases, owners in self.groups:
            which, at = index.search(phrases)
            for position, phrase in sorted(zip(places[at].tolist(), which.tolist())):
                doc = bisect_right(starts, position) - 1
                first = position - starts[doc]
                for item in owners[phrase]:
                    own = ranges.setdefault(doc, {}).setdefault(item, [])
                    if own and first <= own[-1][1]:
                        own[-1][1] = max(own[-1][1], first + phrases.shape[1])
                    else:
                        own.append([first, first + phrases.shape[1]])
        return ranges


def merged(ranges: list[list[int]]) -> list[list[int]]:
    """The union of ranges, in order; ranges that touch become one."""
    done: list[list[int]] = []
    for first, last in sorted(ranges):
        if done and first <= done[-1][1]:
            done[-1][1] = max(done[-1][1], last)
        else:
            done.append([first, last])
    return done


def _search(items: list[tuple[int, str]], window: int, text_at: int, found_at: int, spans_at: int, count_at: int):
    """A pass over document batches that adds what it finds of ``items``."""

    def run(batches):
        phrases = Phrases(items, window)
        for batch in batches:
            texts, found, spans = batch.column(text_at), batch.column(found_at).to_pylist(), batch.column(spans_at).to_pylist()
            shard, size, begin, counts = [], 0, 0, []
            for k in range(batch.num_rows):
                shard.append(words(texts[k].as_py()))
                counts.append(len(shard[-1]))
                size += counts[-1]
                if size >= SHARD_WORDS or k == batch.num_rows - 1:
                    for doc, own in phrases.occurrences(shard).items():
                        at = begin + doc
                        places = [m.span() for m in WORD.finditer(texts[at].as_py())]
                        found[at] = [*found[at], *own]
                        before = [[s["first"], s["last"]] for s in spans[at]]
                        spans[at] = [{"first": a, "last": b, "start": places[a][0], "end": places[b - 1][1]}
                                     for a, b in merged([*before, *(r for ranges in own.values() for r in ranges)])]
                    shard, size, begin = [], 0, k + 1
            columns = list(batch.columns)
            columns[found_at], columns[spans_at] = pa.array(found, pa.list_(pa.int64())), pa.array(spans, _SPANS)
            columns[count_at] = pa.array(counts, pa.int64())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return run


def _with_found(docs: DataFrame, items: DataFrame, window: int) -> tuple[DataFrame, list[str]]:
    """``docs`` with three more columns, and their names: items found, merged spans and number of words.

    The items go to the executors in passes of about ``PASS_BYTES``. With more than one, the
    table is stored after each, so that the driver never holds more than one pass.
    """
    longest = max(map(len, docs.columns))
    added = [name.ljust(longest + 1, "_") for name in ("items", "spans", "words")]  # longer than any name in use
    table = docs.withColumns(dict(zip(added, (F.expr("CAST(array() AS array<bigint>)"), F.expr(f"CAST(array() AS {SPANS})"),
                                              F.lit(0).cast("bigint")))))
    at = [table.columns.index(c) for c in ("text", *added)]
    known = items.select(F.col("item_id").cast("bigint").alias("item"), "text").filter("item IS NOT NULL")
    passes = 1 + (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    for part in range(passes):
        own = [tuple(r) for r in known.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).collect()]
        table = table.mapInArrow(_search(own, window, *at), table.schema)
        if passes > 1:
            table = stored(table, "searched-documents")
    return table, added


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Search every document for the windows of all benchmark items.

    A window is ``window`` consecutive words of an item, or the whole item if it has
    fewer. ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence), ``items`` (ids
    found) and ``spans`` (the merged occurrences as character offsets, end exclusive), one
    row per document. Null texts have no words, items without words are never found, and
    items without an id are left out. Repeated rows give equal results.
    """
    table, (found, spans, count) = _with_found(docs.select("doc_id", "text"), items, window)
    return table.select(
        "doc_id", F.col(count).alias("n_words"),
        F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"]).alias("n_hit"),
        F.array_distinct(found).alias("items"),
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` with benchmark passages cut out of ``text``, all columns kept.

    An ellipsis marks each cut. It also counts as a word, so that the text on both sides
    cannot form a passage again. Texts without passages stay as they are.
    """
    table, (_, spans, _) = _with_found(docs, items, window)
    cut = F.expr(f"concat(array_join(transform({spans}, (s, k) -> substring(text, "
                 f"IF(k = 0, 0, {spans}[k - 1].end) + 1, s.start - IF(k = 0, 0, {spans}[k - 1].end))), '…'), "
                 f"'…', substring(text, {spans}[size({spans}) - 1].end + 1))")
    return table.withColumn("text", F.when(F.size(spans) > 0, cut).otherwise(F.col("text"))).select(docs.columns)
