"""Secrets in text: known forms, and tokens that pass a battery of randomness tests.

Assigned credentials, access keys and long hexadecimal numbers are found by pattern.
Any other long token with a digit in it is read in the narrowest encoding that fits it
and tested for even use of the alphabet (chi-squared), for runs and for serial
correlation. Random tokens pass evenly, written words mostly fail, and short tokens of
either kind are harder to tell apart. So for each length the level to pass is set where
the estimated share of false discoveries stays within a limit.

Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.session import stored

VALUE = "[A-Za-z0-9+/_.=-]+"
ASSIGN = rf"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?({VALUE})"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
TOKEN = "[A-Za-z0-9+/_-]{20,}={0,2}"
LEAST_VALUE = 8
KINDS = ["assign", "access", "hex", "random"]

#: Encodings from narrow to wide: what a token looks like, and the alphabet in order.
ENCODINGS = [
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[0-9A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    ("_|-", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
#: Equal parts of the alphabet whose use is compared.
PARTS = 8
FALSE_DISCOVERIES = 0.05
#: A token with a smaller probability is never taken for random.
LEAST_PROBABILITY = 0.01
#: Tokens are judged with others of like length, in steps of so many characters.
LENGTH_STEP = 8
LONGEST_STEP = 16


def _matches(text: str, pattern: str, value_group: int) -> Column:
    """All matches in order, as structs of ``start``, ``end`` (code points) and ``value``."""
    p = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    found = F.expr(f"""
        aggregate(zip_with(split({text}, {p}, -1),
                           zip_with(regexp_extract_all({text}, {p}, 0), regexp_extract_all({text}, {p}, {value_group}),
                                    (whole, value) -> struct(length(whole) AS size, value AS value)),
                           (gap, hit) -> struct(length(gap) AS gap, hit.size AS size, hit.value AS value)),
                  struct(0 AS at, CAST(array() AS array<struct<start:int,end:int,value:string>>) AS done),
                  (state, hit) -> struct(CAST(state.at + hit.gap + coalesce(hit.size, 0) AS int) AS at,
                                         IF(hit.size IS NULL, state.done, concat(state.done, array(struct(
                                             CAST(state.at + hit.gap AS int) AS start,
                                             CAST(state.at + hit.gap + hit.size AS int) AS end, hit.value AS value)))) AS done),
                  state -> state.done)""")
    none = F.expr("CAST(array() AS array<struct<start:int,end:int,value:string>>)")
    return F.when(F.col(text).rlike(pattern), found).otherwise(none)


def _two_sided(z: str) -> str:
    """SQL for the normal probability of a value at least as far from 0."""
    return f"exp(-0.717D * abs({z}) - 0.416D * {z} * {z})"


def token_probabilities(tokens: DataFrame) -> DataFrame:
    """``tokens`` (with ``value``) with ``probability`` added: how often a random token looks less random.

    Each of the three tests gives a probability, and their smallest is corrected for being
    the smallest of three.
    """
    steps = {
        "_alphabet": F.coalesce(*[F.when(F.col("value").rlike(pattern), alphabet) for pattern, alphabet in ENCODINGS]),
        "_codes": F.expr("transform(filter(split(value, ''), c -> c NOT IN ('', '=')), "
                         "c -> CAST(locate(c, _alphabet) - 1 AS double))"),
        "_n": F.expr("CAST(size(_codes) AS double)"),
        "_mean": F.expr("aggregate(_codes, 0D, (s, c) -> s + c) / _n"),
        "_chi": F.expr(f"aggregate(transform(sequence(0, {PARTS - 1}), part -> struct("
                       f"size(filter(_codes, c -> floor(c * {PARTS} / length(_alphabet)) = part)) AS seen, "
                       f"_n * (ceil((part + 1) * length(_alphabet) / {PARTS}) - ceil(part * length(_alphabet) / {PARTS})) "
                       f"/ length(_alphabet) AS due)), 0D, (s, x) -> s + pow(x.seen - x.due, 2) / x.due)"),
        "_high": F.expr("transform(_codes, c -> IF(c >= length(_alphabet) / 2, 1, 0))"),
        "_ups": F.expr("CAST(aggregate(_high, 0, (s, h) -> s + h) AS double)"),
        "_runs": F.expr("1D + size(filter(sequence(1, size(_high) - 1), k -> _high[k] <> _high[k - 1]))"),
        "_power": F.expr("aggregate(_codes, 0D, (s, c) -> s + (c - _mean) * (c - _mean))"),
        "_serial": F.expr("aggregate(sequence(1, size(_codes) - 1), 0D, "
                          "(s, k) -> s + (_codes[k] - _mean) * (_codes[k - 1] - _mean))"),
    }
    free = PARTS - 1
    expected = "(1D + 2D * _ups * (_n - _ups) / _n)"
    tests = {
        "_z1": F.expr(f"(pow(_chi / {free}, 1D / 3) - (1D - 2D / {9 * free})) / sqrt(2D / {9 * free})"),
        "_z2": F.expr(f"coalesce(try_divide(_runs - {expected}, sqrt(({expected} - 1D) * ({expected} - 2D) / (_n - 1D))), 9D)"),
        "_z3": F.expr("coalesce(try_divide(_serial, _power) * sqrt(_n) + 1D / sqrt(_n), 9D)"),
        "_p": F.expr(f"least(IF(_z1 > 0, {_two_sided('_z1')} / 2, 1D - {_two_sided('_z1')} / 2), "
                     f"{_two_sided('_z2')}, {_two_sided('_z3')})"),
        "probability": F.expr("1D - pow(1D - least(_p, 1D), 3)"),
    }
    table = tokens
    for name, column in {**steps, **tests}.items():
        table = table.withColumn(name, column)
    return table.drop(*steps, *(name for name in tests if name != "probability"))


def passing_levels(tokens: DataFrame) -> dict[int, float]:
    """By length class, the probability from which tokens count as random.

    A random token's probability is spread evenly over 0 to 1, so those above one half
    tell how many random tokens there are. The level is the lowest above which at most
    ``FALSE_DISCOVERIES`` of the tokens are more than that.
    """
    counts = tokens.groupBy("length_class", F.floor(F.col("probability") * 100).alias("percent")).count()
    by_class: dict[int, list[int]] = {}
    for row in counts.collect():  # at most LONGEST_STEP classes of 101 counts
        by_class.setdefault(row["length_class"], [0] * 101)[row["percent"]] += row["count"]
    levels = {}
    for length, tally in by_class.items():
        random = min(sum(tally), 2 * (1 + sum(tally[50:])))
        good = (k / 100 for k in range(101)
                if 1 - random * (1 - k / 100) / max(1, sum(tally[k:])) <= FALSE_DISCOVERIES)
        levels[length] = max(LEAST_PROBABILITY, next(good, 1.0))
    return levels


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every secret of every document.

    ``docs`` needs ``doc_id`` and ``text``; the result has one row for each of its rows,
    with ``doc_id`` and ``secrets``, an array of ``start``, ``kind`` (a position in ``KINDS``) and
    ``end`` (in code points, exclusive), sorted in this order. Matches of one kind
    do not overlap, and random tokens overlap no other secret. Null and empty texts hold
    none. Repeated rows give equal results.
    """
    spans = "array<struct<start:int,kind:int,end:int>>"
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = text.select(
        "doc_id", _matches("text", ASSIGN, 2).alias("assign"), _matches("text", ACCESS, 0).alias("access"),
        _matches("text", HEX, 0).alias("hex"), _matches("text", TOKEN, 0).alias("tokens"))
    known = found.select("doc_id", F.expr(f"""CAST(array_sort(concat(
        transform(filter(assign, m -> length(m.value) >= {LEAST_VALUE}), m -> struct(m.start, 0, m.end)),
        transform(access, m -> struct(m.start, 1, m.end)), transform(hex, m -> struct(m.start, 2, m.end)))) AS {spans})"""
        ).alias("secrets"), "tokens")
    known = stored(known.withColumn("tokens", F.expr(
        "filter(tokens, t -> t.value RLIKE '[0-9]' AND t.value RLIKE '[A-Za-z]' "
        "AND NOT exists(secrets, s -> s.start < t.end AND t.start < s.end))"))
        .withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    tokens = token_probabilities(known.select("row", F.inline("tokens"))).withColumn(
        "length_class", F.least(F.floor(F.length("value") / LENGTH_STEP), F.lit(LONGEST_STEP)))
    tokens = stored(tokens.drop("value"), "token-tests")
    levels = passing_levels(tokens)
    level = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair])[F.col("length_class")] if levels else F.lit(1.0)
    random = (tokens.filter(F.col("probability") >= level)
              .groupBy("row").agg(F.collect_list(F.struct("start", F.lit(3).alias("kind"), "end")).alias("random")))
    return known.join(random, "row", "left").select("doc_id", F.expr(
        f"IF(random IS NULL, secrets, CAST(array_sort(concat(secrets, random)) AS {spans}))").alias("secrets"))
