"""Collocations: word sequences that occur together more often than their parts suggest.

Frequent phrases grow word by word. A longer phrase can only be frequent if the phrases
without its first and without its last word are, which a bitmap of fixed size tells for
every place of the text. What may be frequent by hashed counts is then counted exactly:
the candidates form double-array tries, and numpy moves all places of a text through a
trie at once, a word at a time.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import stored

LEAST_COUNT = 100
MOST_WORDS = 5
BEST = 2000
#: Stands for a missing language.
NO_LANG = "und"
#: Bytes of text whose words are encoded together.
CHUNK_BYTES = 1 << 20
#: Bits of the map of frequent phrases. A fuller map lets more candidates through, and loses none.
MAP_BITS = 26
#: Phrases in one trie, which bounds what is broadcast; each further trie is another pass over the texts.
TRIE_PHRASES = 400_000
#: Phrases whose counts travel in one row.
COUNTED_TOGETHER = 512
#: Free places that are tried for a node's children before they go behind all others.
PLACES = 4096

_BREAK = b"\xff"  # in no UTF-8 text
#: Lower-cases A-Z and marks what ends a piece of text; words are separated by spaces and tabs.
_BYTES = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_IN_WORD = ~np.isin(np.arange(256), [*b" \t", 0xFF])
#: What a byte adds to a word's hash, and the odd factor from place to place.
_VALUES = np.random.default_rng(0).integers(1 << 63, size=256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


def joined_texts(batches) -> Iterator[tuple[str, bytes]]:
    """Texts of one language at a time, lower-cased and joined, with ``_BREAK`` between pieces and around all."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def join(lang: str) -> tuple[str, bytes]:
        del sizes[lang]
        return lang, _BREAK.join([b"", *waiting.pop(lang), b""]).translate(_BYTES)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            text = text.as_py()
            waiting.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= CHUNK_BYTES:
                yield join(lang)
    for lang in list(waiting):
        yield join(lang)


def numbered_words(text: bytes) -> tuple[np.ndarray, list[bytes]]:
    """The number of every word of a joined text, and the words; number 0 is ``_BREAK``."""
    words = pa.array(text.replace(_BREAK, b" " + _BREAK + b" ").split(), pa.binary()).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary.to_pylist()


@functools.cache
def _powers(factor: int, bits: int) -> np.ndarray:
    """The powers of an odd number from 0 on, modulo 2 ** 64."""
    factors = np.full(1 << bits, factor, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def hashed_words(lang: str, text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of a joined text, by language; 0 for every break.

    The bytes' values, times the powers of a factor, are summed up over the whole text at
    once. A word's part of the sum, divided by the power at its start, is the same at every place.
    """
    codes = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[codes], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    bits = len(codes).bit_length()
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_VALUES[codes] * _powers(_FACTOR, bits)[:len(codes)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(pow(_FACTOR, -1, 1 << 64), bits)[starts]
    breaks = np.flatnonzero(codes == _BREAK[0])
    every = np.zeros(len(starts) + len(breaks), np.uint64)
    salt = np.full(len(starts), xxhash.xxh64_intdigest(lang.encode()) | 1, np.uint64)
    every[np.arange(len(starts)) + np.searchsorted(breaks, starts)] = _longer(salt, hashes | np.uint64(1))
    return every


def _longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word at the end; 0 where there is a break."""
    with np.errstate(over="ignore"):
        mixed = (phrases ^ phrases >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + words
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return np.where((phrases == 0) | (words == 0), np.uint64(0), mixed | np.uint64(1))


def word_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of every word of ``texts`` (``lang``, ``text``): ``hash``, ``lang``, ``phrase`` and ``n``."""

    def run(batches):
        for lang, text in joined_texts(batches):
            codes, words = numbered_words(text)
            counts = np.bincount(codes, minlength=len(words))[1:]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashed_words(lang, b" ".join(words[1:])).view(np.int64)), pa.array([lang] * len(counts), pa.string()),
                 pa.array(words[1:], pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["hash", "lang", "phrase", "n"])

    return texts.mapInArrow(run, "hash bigint, lang string, phrase string, n bigint").groupBy("hash", "lang", "phrase").agg(
        F.sum("n").alias("n"))


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """Which leading bits the hashes of ``phrases`` have, as ``1 << MAP_BITS`` bits whatever their number."""
    bit = F.shiftrightunsigned("hash", 64 - MAP_BITS) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(1 << MAP_BITS - 3, np.uint8)
    for row in parts.toLocalIterator():
        found = np.frombuffer(row["bits"], np.uint8)
        begin = (row["part"] - 1) * len(found)
        bits[begin:begin + len(found)] = found
    return bits


def longer_phrases(texts: DataFrame, shorter: DataFrame, length: int, least_count: int) -> DataFrame:
    """Phrases of ``length`` words that may be frequent: ``prefix`` and ``last``, see ``_half``, of all words but one and of that one.

    ``shorter`` are the frequent phrases with one word less. Only places where two of them
    overlap are counted. Most phrases are rare: adding their counts up before the shuffle too
    would save few rows, and every task would need memory for all its phrases.
    """
    spark = texts.sparkSession
    frequent = spark.sparkContext.broadcast(_bitmap(shorter))

    def run(batches):
        bits = frequent.value
        for lang, text in joined_texts(batches):
            prefix = single = hashed_words(lang, text)
            for k in range(1, length - 1):
                prefix = _longer(prefix[:-1], single[k:])
            place = (prefix >> np.uint64(64 - MAP_BITS)).astype(np.int64)
            known = (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool) & (prefix != 0)
            at = np.flatnonzero(known[:-1] & known[1:])
            halves = prefix[at] >> np.uint64(32) << np.uint64(32) | single[at + length - 1] >> np.uint64(32)
            pairs, counts = np.unique(halves, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts.astype(np.int64))], ["pair", "n"])

    counted = texts.mapInArrow(run, "pair bigint, n bigint").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "pair")
    return counted.groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count).select(
        _half("pair").alias("prefix"), _half(F.shiftleft("pair", 32)).alias("last"))


def _half(hashed: Column | str) -> Column:
    """The leading 32 bits of a hash. Phrases that share them become candidates together, and are told apart when they are counted."""
    return F.shiftright(hashed, 32)


def _with_hashes(phrases: DataFrame) -> DataFrame:
    """``hash``, ``lang`` and ``phrase``, from the hashes ``start_hash`` and ``word_hash`` of a phrase's two parts."""

    def run(batches):
        for batch in batches:
            start, word = (batch.column(c).to_numpy().view(np.uint64) for c in ("start_hash", "word_hash"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_longer(start, word).view(np.int64)), batch.column("lang"), batch.column("phrase")], ["hash", "lang", "phrase"])

    return phrases.mapInArrow(run, "hash bigint, lang string, phrase string")


class DoubleArray:
    """A trie of number sequences: from ``state``, ``symbol`` leads to ``base[state] + symbol`` if ``check`` there is ``state``."""

    def __init__(self, rows: np.ndarray):
        """``rows`` holds a sequence each, from 1 on, padded with 0; ``ends`` gets the state of each."""
        order = np.lexsort(rows.T[::-1])
        rows, node, count = rows[order], np.zeros(len(rows), np.int64), 1
        last, parents, symbols = node.copy(), [], []
        for column in range(rows.shape[1]):
            inside = np.flatnonzero(rows[:, column])
            if not len(inside):
                break
            above, symbol = node[inside], rows[inside, column]
            new = np.concatenate([[True], (np.diff(above) != 0) | (np.diff(symbol) != 0)])
            node[inside] = last[inside] = count - 1 + np.cumsum(new)
            count += int(new.sum())
            parents.append(above[new])
            symbols.append(symbol[new])
        state, self.base = self._place(np.concatenate(parents), np.concatenate(symbols), count)
        self.check = np.full(len(self.base), -1, np.int64)
        self.check[state[1:]] = state[np.concatenate(parents)]
        self.ends = np.empty(len(rows), np.int64)
        self.ends[order] = state[last]

    @staticmethod
    def _place(parents: np.ndarray, symbols: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The state of every node, and the base of every state. Nodes with most children come first."""
        widest = int(symbols.max()) + 1
        order = np.lexsort((symbols, parents))
        owners, begin, many = np.unique(parents[order], return_index=True, return_counts=True)
        used = np.zeros(4 * widest + 4 * count, bool)
        used[0] = True
        state, offset, end, free_from = np.zeros(count, np.int64), np.zeros(count, np.int64), 1, 1
        for k in np.argsort(-many, kind="stable")[:np.count_nonzero(many > 1)]:
            children = order[begin[k]:begin[k] + many[k]]
            own = symbols[children]
            window = free_from + np.flatnonzero(~used[free_from:min(free_from + PLACES, len(used) - widest)])
            bases = window[window >= own[0]] - own[0]
            fits = np.flatnonzero(~used[bases[:, None] + own[None, :8]].any(axis=1)) if len(bases) else []
            base = next((int(bases[f]) for f in fits[:64] if not used[bases[f] + own].any()), max(end - int(own[0]), 0))
            if len(window) < PLACES // 8:
                free_from += PLACES // 2
            used[base + own] = True
            end = max(end, base + int(own[-1]) + 1)
            if end + 2 * widest > len(used):
                used = np.concatenate([used, np.zeros(len(used), bool)])
            state[children + 1], offset[owners[k]] = base + own, base
        single = many == 1
        children = order[begin[single]]
        free = widest + np.flatnonzero(~used[widest:])[:len(children)]
        if len(free) < len(children):
            free = np.concatenate([free, len(used) + np.arange(len(children) - len(free))])
        state[children + 1], offset[owners[single]] = free, free - symbols[children]
        bases = np.zeros(int(state.max()) + 2 * widest, np.int64)
        bases[state] = offset
        return state, bases


class PhraseTrie:
    """A double-array trie of phrases, each under its language.

    Words are numbered, and every number is written as two digits of one alphabet. With this few
    symbols, the children of most nodes fit between those of others.
    """

    def __init__(self, langs: list[str], phrases: list[str]):
        words = [[_BREAK + lang.encode(), *phrase.encode().split(b" ")] for lang, phrase in zip(langs, phrases)]
        self.numbers = {word: k for k, word in enumerate(dict.fromkeys(w for own in words for w in own))}
        self.digit = math.isqrt(len(self.numbers)) + 1
        rows = np.zeros((len(words), 2 * MOST_WORDS + 2), np.int32)
        for k, own in enumerate(words):
            rows[k, :2 * len(own)] = self.digits([self.numbers[w] for w in own]).ravel()
        self.array = DoubleArray(rows)

    def digits(self, numbers: list[int]) -> np.ndarray:
        """Two symbols for each number, both 0 for -1."""
        table = np.array(numbers, np.int64)
        return np.where(table[:, None] < 0, 0, np.stack([table // self.digit, table % self.digit], axis=1) + 1)

    def follow(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the states a word leads on from, and to which ones; ``symbols`` holds its digits for each."""
        every = np.arange(len(state))
        for symbol in symbols.T:
            reached = self.array.base[state] + symbol[every]
            goes_on = (symbol[every] > 0) & (self.array.check[reached] == state)
            every, state = every[goes_on], reached[goes_on]
        return every, state

    def count(self, lang: str, codes: np.ndarray, words: list[bytes], counts: np.ndarray) -> None:
        """Add to ``counts``, by state, how often the phrases of ``lang`` occur in a text of numbered words."""
        _, start = self.follow(np.zeros(1, np.int64), self.digits([self.numbers.get(_BREAK + lang.encode(), -1)]))
        if not len(start):
            return
        known = self.digits([-1, *(self.numbers.get(w, -1) for w in words[1:])])
        text = np.concatenate([codes, np.zeros(MOST_WORDS, codes.dtype)])
        at = np.flatnonzero(known[codes, 0])
        state = np.full(len(at), start[0])
        for depth in range(MOST_WORDS):
            every, state = self.follow(state, known[text[at + depth]])
            at = at[every]
            counts += np.bincount(state, minlength=len(counts))


def count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Exact occurrences ``n`` in ``texts`` of each of ``phrases`` (``hash``, ``lang``, ``phrase``), by ``hash``.

    Every task counts all phrases of a trie, and hands its counts on in arrays of ``COUNTED_TOGETHER``.
    """
    tries, total = 1 + phrases.count() // TRIE_PHRASES, None
    for part in range(tries):
        own = phrases.filter(F.pmod("hash", F.lit(tries)) == part).select("hash", "lang", "phrase").toArrow()
        if not len(own):
            continue
        trie = PhraseTrie(own["lang"].to_pylist(), own["phrase"].to_pylist())
        shared = texts.sparkSession.sparkContext.broadcast((trie, own["hash"].to_numpy()))

        def run(batches, shared=shared):
            trie, hashes = shared.value
            counts = np.zeros(len(trie.array.base), np.int64)
            for lang, text in joined_texts(batches):
                trie.count(lang, *numbered_words(text), counts)
            found = counts[trie.array.ends]
            parts = [k for k in range(0, len(hashes), COUNTED_TOGETHER) if found[k:k + COUNTED_TOGETHER].any()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int32()), pa.array([found[k:k + COUNTED_TOGETHER].tobytes() for k in parts], pa.binary())],
                ["begin", "counts"])

        def add(batches, shared=shared):
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for begin, counts in zip(*(column.to_pylist() for column in batch.columns)):
                    sums[begin] = sums.get(begin, 0) + np.frombuffer(counts, np.int64)
            for begin, counts in sums.items():
                own = shared.value[1][begin:begin + COUNTED_TOGETHER]
                yield pa.RecordBatch.from_arrays([pa.array(own[counts > 0]), pa.array(counts[counts > 0])], ["hash", "n"])

        counted = texts.mapInArrow(run, "begin int, counts binary").repartition("begin").mapInArrow(add, "hash bigint, n bigint")
        total = counted if total is None else total.union(counted)
    return total if total is not None else phrases.select("hash", F.lit(0).cast("bigint").alias("n"))


def frequent_phrases(texts: DataFrame, words: DataFrame, least_count: int) -> DataFrame:
    """All phrases of up to ``MOST_WORDS`` words with at least ``least_count`` occurrences: ``lang``, ``phrase``, ``n``."""
    single = words.filter(F.col("n") >= least_count).select("hash", "lang", "phrase")
    level, levels = single, single
    last = single.select(_half("hash").alias("last"), F.col("hash").alias("word_hash"), "lang", F.col("phrase").alias("word"))
    for length in range(2, MOST_WORDS + 1):
        prefix = level.select(_half("hash").alias("prefix"), F.col("hash").alias("start_hash"), "lang", F.col("phrase").alias("start"))
        longer = longer_phrases(texts, level, length, least_count).join(prefix, "prefix").join(last, ["last", "lang"])
        level = stored(_with_hashes(longer.select(
            "start_hash", "word_hash", "lang", F.concat_ws(" ", "start", "word").alias("phrase"))), "frequent-phrases")
        levels = levels.union(level)
    levels = stored(levels, "phrase-candidates")
    return levels.join(count_phrases(texts, levels), "hash").filter(F.col("n") >= least_count).select("lang", "phrase", "n")


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """Each language's ``best`` phrases of 2 to ``MOST_WORDS`` words, by how much their parts attract each other.

    ``docs`` has ``lang`` (null: ``NO_LANG``) and ``text``. Texts are lower-cased (A-Z), cut into pieces at
    marks and line ends, and those into words at spaces and tabs. A phrase that occurs ``a`` times, cut into
    parts that occur ``l`` and ``r`` times among ``n`` words, scores 1000 * a * n / (l * r), rounded down; its
    weakest cut counts, the earliest of equal ones. Phrases under ``least_count`` occurrences are left
    out, and so are those that only occur inside a longer frequent one.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties go to the more frequent phrase,
    then to the one that sorts first. Null and empty texts have no words; every row counts, repeated
    ones too. An empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = stored(word_counts(texts), "word-counts")
    found = stored(frequent_phrases(texts, words, least_count), "phrase-counts")
    size = words.groupBy("lang").agg(F.sum("n").alias("total"))
    parts = F.split("phrase", " ")
    long = found.filter("phrase LIKE '% %'").select("lang", "phrase", F.col("n").alias("a"), parts.alias("words"))

    def joined(begin: str, length: str):
        return F.array_join(F.expr(f"slice(words, {begin}, {length})"), " ")

    within = (long.select("lang", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("begin"))
              .select("lang", "a", "words", "begin", F.explode(F.expr("sequence(2, size(words) - begin + 1)")).alias("length"))
              .filter("length < size(words)").groupBy("lang", joined("begin", "length").alias("phrase")).agg(F.max("a").alias("longer")))
    kept = long.join(within, ["lang", "phrase"], "left").filter("longer IS NULL OR longer < a")
    cuts = kept.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"), "words").select(
        "lang", "phrase", "a", "cut", joined("1", "cut").alias("left"), joined("cut + 1", "size(words)").alias("right"))
    scored = (cuts.join(found.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(found.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(size, "lang")
              .withColumn("score", F.expr("CAST(1000 AS decimal(4,0)) * (CAST(a AS decimal(17,0)) * CAST(total AS decimal(17,0))) "
                                          "DIV (CAST(l AS decimal(19,0)) * CAST(r AS decimal(19,0)))")))
    weakest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("found"))
    order = Window.partitionBy("lang").orderBy(F.desc("found.score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "found.l", "found.r", "n", "found.score")
