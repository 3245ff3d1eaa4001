"""Document quality by Bradley-Terry ranking over surface features.

Labelled documents of either kind are paired. A logistic model without intercept
learns from each pair's difference in features which one is preferred, so that a
document's own features give its strength. Documents below a quantile of the
labelled strengths are rejected.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import stored

#: Score at the threshold: what reaches it is accepted.
ACCEPTED = 0.7
#: About so many labelled documents are compared with each other.
BLOCK_ROWS = 500
#: A block has about so many documents of the rarer kind at least, even if it gets larger for that.
BLOCK_RARE = 100
#: Pairs held in memory at a time, or those of one good document if they are more.
PAIRS_AT_ONCE = 50_000
PENALTY = 1e-3

#: Groups of ASCII bytes that are counted in each text.
BYTE_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?'\"()-",
    "marks": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "spaces": b" \t\r\n",
}
#: Bytes that end a word, and last bytes that mark a word as something else than prose.
_SPACE, _UPPER, _LOWER, _MARK = (np.isin(np.arange(256), [b for b in range(256) if test(bytes([b]))]) for test in (
    bytes.isspace, bytes.isupper, bytes.islower,
    lambda c: c < b"\x80" and not c.isalnum() and not c.isspace() and c not in b".,;:?)'\""))
FEATURES = [*BYTE_GROUPS, "word_length", "new_words", "new_lines", "marked_words", "shouted_words", "size"]


def text_features(text: str | None) -> list[float]:
    """Shares of character groups, of words and lines seen for the first time, and the size."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    codes = np.frombuffer(raw, np.uint8)
    counts = np.bincount(codes, minlength=256)
    words, lines = raw.split(), raw.split(b"\n")
    n = max(1, len(words))
    shares = [counts[list(group)].sum() / max(1, len(raw)) for group in BYTE_GROUPS.values()]
    edges = np.flatnonzero(np.diff(~_SPACE[codes], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    shouted = np.logical_or.reduceat(_UPPER[codes], starts) & ~np.logical_or.reduceat(_LOWER[codes], starts)
    return [*map(float, shares), min(20.0, len(raw) / n) / 20, len(set(words)) / n, len(set(lines)) / len(lines),
            float(_MARK[codes[ends - 1]].sum() / n), float(shouted.sum() / n),
            float(np.log1p(len(words))) / 10]


class Ranking(NamedTuple):
    """A document's strength is ``weights`` times its features; ``threshold`` accepts it."""

    weights: np.ndarray
    threshold: float

    def score(self, text: str | None) -> float:
        """0 to 1, ``ACCEPTED`` at the threshold."""
        strength = float(np.dot(self.weights, text_features(text))) - self.threshold
        return 1 / (1 + (1 / ACCEPTED - 1) * float(np.exp(-np.clip(strength, -500, 500))))


def _sums(difference: np.ndarray, weights: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of pairs, and the sums over them of the likelihood's slope and bend at ``weights``."""
    lost = 1 / (1 + np.exp(difference @ weights))
    return len(difference), difference.T @ lost, (difference * (lost * (1 - lost))[:, None]).T @ difference


def _newton(sums: Callable[[np.ndarray], tuple], size: int) -> np.ndarray:
    """The likeliest weights, by Newton's method over what ``sums`` returns for given ones."""
    weights = np.zeros(size)
    for _ in range(50):
        pairs, slope, bend = sums(weights)
        step = np.linalg.solve(bend / pairs + PENALTY * np.eye(size), slope / pairs - PENALTY * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def bradley_terry(better: np.ndarray, worse: np.ndarray) -> np.ndarray:
    """Weights under which ``better`` rows tend to beat ``worse`` ones."""
    return _newton(lambda weights: _sums(better - worse, weights), better.shape[1])


def paired(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Differences between every good row and every bad one."""
    return (good[:, None] - bad[None]).reshape(-1, good.shape[1])


def middle_after(values: DataFrame, rank: int) -> float:
    """The middle between the ``rank``-th smallest ``value`` and the next one, exactly.

    Values are counted in a thousand bins, then those of the bin with both in a
    thousand narrower ones, and so on.
    """
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        place = F.floor((F.col("value") - low) / (high - low) * 1000)
        bins = (values.filter(F.col("value").between(low, high)).groupBy(place.alias("place"))
                .agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).sort("place").collect())
        for k, found in enumerate(bins):
            if rank <= found["n"]:
                break
            rank -= found["n"]
        if rank == found["n"]:
            return (found["high"] + bins[k + 1]["low"]) / 2
        low, high = found["low"], found["high"]
    return low


def fit_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn which documents are preferred from ``labels`` (``doc_id``, ``quality`` 1 or 0).

    All labelled documents take part. They are dealt into blocks by a hash of their ids, and
    each is compared with all of the other kind in its block; only sums over the pairs reach the driver.
    The threshold lies between the strengths that have as many documents below them as have
    quality 0. If either kind is missing, nothing can be learned, and every document is
    accepted. Null qualities are ignored.
    """
    known = labels.select(F.col("doc_id").alias("label_id"), F.col("quality").cast("int")).filter("label_id IS NOT NULL AND quality IN (0, 1)")

    def describe(batches):
        for batch in batches:
            rows = [text_features(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    described = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(describe, "doc_id bigint, features array<double>")
    examples = stored(described.join(known.hint("merge"), F.col("doc_id") == F.col("label_id")).select("doc_id", "quality", "features"), "examples")
    count = {r["quality"]: r["count"] for r in examples.groupBy("quality").count().collect()}
    if len(count) < 2:
        return Ranking(np.zeros(len(FEATURES)), -1.0)
    spread = np.array(examples.agg(*[F.stddev_pop(F.col("features")[k]) for k in range(len(FEATURES))]).first()) + 1e-9
    n_blocks = max(1, min(sum(count.values()) // BLOCK_ROWS, min(count.values()) // BLOCK_RARE))
    kinds = [F.flatten(F.array_sort(F.collect_list(F.when(F.col("quality") == k, F.col("features"))))).alias(name) for k, name in ((1, "good"), (0, "bad"))]
    blocks = stored(examples.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block")).agg(*kinds), "blocks")

    def sums(weights: np.ndarray) -> tuple:
        def run(batches):
            for batch in batches:
                total = np.zeros(1 + len(spread) + len(spread) ** 2)
                for _, *rows in zip(*batch.columns):
                    good, bad = (r.values.to_numpy().reshape(-1, len(spread)) / spread for r in rows)
                    some = max(1, PAIRS_AT_ONCE // max(1, len(bad)))
                    for k in range(0, len(good) if len(bad) else 0, some):
                        pairs, slope, bend = _sums(paired(good[k:k + some], bad), weights)
                        total += [pairs, *slope, *bend.ravel()]
                if batch.num_rows:
                    yield pa.RecordBatch.from_pylist([{"block": batch.column(0)[0].as_py(), "sums": total.tolist()}],
                                                     pa.schema([("block", pa.int64()), ("sums", pa.list_(pa.float64()))]))

        total = np.sum([r["sums"] for r in sorted(blocks.mapInArrow(run, "block bigint, sums array<double>").collect())], axis=0)
        return total[0], total[1:len(spread) + 1], total[len(spread) + 1:].reshape(len(spread), -1)

    weights = _newton(sums, len(spread)) / spread
    strength = sum((F.col("features")[k] * float(w) for k, w in enumerate(weights)), F.lit(0.0))
    return Ranking(weights, middle_after(examples.select(strength.alias("value")), count[0]))


def score_quality(docs: DataFrame, ranking: Ranking, name: str = "quality_score") -> DataFrame:
    """``docs`` with the column ``name`` added: 0 to 1, accepted from ``ACCEPTED`` on.

    Each text is scored whole and by itself. Null and empty texts are scored as texts
    without characters. An older column of that name is replaced.
    """
    table = docs.withColumn(name, F.lit(0.0))
    text_at, score_at = table.columns.index("text"), table.columns.index(name)

    def run(batches):
        for batch in batches:
            columns = list(batch.columns)
            columns[score_at] = pa.array([ranking.score(text.as_py()) for text in batch.column(text_at)], pa.float64())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return table.mapInArrow(run, table.schema)
