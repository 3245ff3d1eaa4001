"""Mixing sources to target weights by entropy balancing.

Each source gets a number of words to give. Among all document rates that give exactly
so many words, those closest to taking every document once, in relative entropy, are
an exponential tilt of the documents' sizes. Its strength per source is found by Newton
iterations over the counts of equal sizes. The rates are then rounded into whole copies.
All of it is column expressions, joins and aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import stored

#: A document is repeated so many times at most, and a source gives so many times its words.
MOST_COPIES = 3
#: Documents of one source and size that are rounded together.
CELL_ROWS = 100_000
#: Rates are counted in millionths, as whole numbers, so that sums do not depend on their order.
UNIT = 1_000_000
#: A source's rates are right when its words are off by no more than one in so many.
PRECISION = 1_000_000
#: Rounds after which halving the interval alone has used up double precision.
MOST_ROUNDS = 100
#: Cells of similar size that can even out what rounding left over.
SPARE_CELLS = 4


def text_words() -> Column:
    """Number of words in ``text``, which white space in ASCII separates; 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def shared_out(sources: DataFrame) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``, the words each one gives.

    All words are shared out by weight. No source gives more than ``MOST_COPIES`` times its own words;
    what is beyond that is shared among the others, by weight again. Sources without a
    positive weight give nothing, and if the rest cannot give all words, they give what they can.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    most, level = F.col("source_size") * MOST_COPIES, 0.0
    while True:
        full = most <= F.col("weight") * level
        taken, open_weight = sources.filter("weight > 0").agg(
            F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight").cast("double")))).first()
        if not open_weight:
            break
        before, level = level, (total - (taken or 0)) / open_weight
        if level <= before:
            break
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least(most.cast("double"), F.col("weight") * F.lit(
        level if open_weight else math.inf))).otherwise(0.0))


def _rate() -> Column:
    """Copies of a document, in units: its size tilted by the source's strength, and capped."""
    power = F.least(F.col("strength") * F.col("size") / F.col("mean_size"), F.lit(math.log(MOST_COPIES)))
    return F.when(F.col("target") >= MOST_COPIES * F.col("source_size"), F.lit(MOST_COPIES * UNIT)).when(
        F.col("target") <= 0, F.lit(0)).otherwise(F.round(F.exp(power) * UNIT)).cast("bigint")


def tilted(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with the ``strength`` at which their documents give the target.

    ``cells`` has ``source``, ``size`` and ``docs``, the number of documents of that size. Every
    round is one aggregate over all cells. It gives each source's slope, and with it a Newton
    step on the logarithm of its words, or half the known interval where the step leaves it.
    """
    words = F.col("docs").cast("decimal(19,0)") * F.col("size")
    mean = cells.groupBy("source").agg((F.sum(words * F.col("size")).cast("double") / F.sum(words).cast("double")).alias("mean_size"))
    state = _with_source(sources, mean).select(sources.columns + ["mean_size"] + [
        F.lit(v).alias(c) for c, v in (("strength", 0.0), ("low", -math.inf), ("high", math.inf))])
    for _ in range(MOST_ROUNDS):
        state = stored(state, "mixing-strengths")
        rate = F.col("rate").cast("decimal(38,0)")
        sums = (_with_source(cells, state).withColumn("rate", _rate()).groupBy("source").agg(
            F.sum(words * rate).cast("double").alias("given"),
            F.sum(F.when(F.col("rate") < MOST_COPIES * UNIT, words * F.col("size") * rate)).cast("double").alias("bend")))
        gap = F.col("target") * UNIT - F.col("given")
        now = _with_source(state, sums).withColumns({
            "done": (F.col("target") <= 0) | (F.col("target") >= MOST_COPIES * F.col("source_size")) | (F.abs(gap) * PRECISION <= F.col("target") * UNIT),
            "low": F.when(gap > 0, F.col("strength")).otherwise(F.col("low")),
            "high": F.when(gap < 0, F.col("strength")).otherwise(F.col("high")),
            "newton": F.col("strength") + F.try_divide(F.ln(F.col("target") * UNIT / F.col("given")) * F.col("given") * F.col("mean_size"), F.col("bend"))})
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        half = F.when(F.col("low") == -math.inf, F.col("high") * 2 - 1).when(
            F.col("high") == math.inf, F.col("low") * 2 + 1).otherwise((F.col("low") + F.col("high")) / 2)
        now = stored(now.withColumn("strength", F.when(F.col("done"), F.col("strength")).when(inside, F.col("newton")).otherwise(half)),
                     "mixing-steps")
        state = now.select(state.columns)
        if now.filter("NOT done").isEmpty():
            break
    return state


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """``rows`` joined with one row per source, null being a source too."""
    other = per_source.select([F.col(c).alias("_source" if c == "source" else c) for c in per_source.columns if c == "source" or c not in rows.columns])
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def rounded(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """``cells`` with ``copies``, whole copies for all documents of a cell together.

    Rates are summed up from the largest size down and rounded along the way. What that
    leaves of a source's target is then evened out with a few cells of each magnitude, again
    from the largest down, so that about half the smallest size remains.
    """
    order = Window.partitionBy("source").orderBy(F.desc("size"), "part").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.sum(F.col("docs") * F.col("rate")).over(order)
    along = lambda total: F.floor((total + UNIT // 2) / F.lit(UNIT))
    whole = _with_source(cells, sources).withColumn("rate", _rate()).withColumn("upto", upto).withColumn(
        "copies", F.least(along(F.col("upto")) - along(F.col("upto") - F.col("docs") * F.col("rate")), F.col("docs") * MOST_COPIES))
    whole = stored(whole.select("source", "size", "part", "docs", "target", "copies"), "mixing-cells")
    left = whole.groupBy("source").agg((F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    band = Window.partitionBy("source", F.length(F.bin("size"))).orderBy(F.desc("size"), "part")
    spare = whole.filter("size > 0 AND target > 0").withColumn("place", F.row_number().over(band)).filter(F.col("place") <= SPARE_CELLS)
    moves = _with_source(spare.groupBy("source").agg(F.sort_array(F.collect_list(F.struct(
        "size", "part", "copies", (F.col("docs") * MOST_COPIES - F.col("copies")).alias("room"))), asc=False).alias("spare")), left)
    moves = moves.select("source", F.explode(F.expr("""
        aggregate(spare, struct(gap, CAST(array() AS array<struct<size:bigint,part:bigint,more:bigint>>) AS moves), (done, cell) ->
            struct(done.gap - cell.size * greatest(-cell.copies, least(cell.room, CAST(round(done.gap / cell.size) AS bigint))) AS gap,
                   concat(done.moves, array(struct(cell.size, cell.part,
                       greatest(-cell.copies, least(cell.room, CAST(round(done.gap / cell.size) AS bigint))) AS more))) AS moves)).moves
        """)).alias("move")).select(F.col("source").alias("_source"), F.col("move.size").alias("_size"), F.col("move.part").alias("_part"), "move.more")
    return whole.join(moves, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("part") == F.col("_part")), "left").select(
        "source", "size", "part", "docs", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies"))


def mix(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """How often each document goes into a mix whose sources keep to their weights.

    ``docs`` has ``doc_id``, ``source`` and ``text``, ``weights`` one row per ``source`` with its ``weight``;
    a null source is one like the others, and sources without a row give nothing. Returns a row per row of ``docs``:
    ``doc_id``, ``size`` (words), ``source_size`` (words of its source), ``target`` (words its source
    is to give, see ``shared_out``) and ``copies`` (0 to ``MOST_COPIES``). Null and empty texts have
    no words, so their copies do not matter; they get none. The same documents give the same copies, however
    they are stored; of rows that repeat a ``doc_id``, any may get the extra copy. An empty table gives no rows.
    """
    sized = stored(docs.select("doc_id", "source", text_words().alias("size")), "document-words")
    parts = 1 + sized.count() // CELL_ROWS
    sized = sized.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    cells = stored(sized.groupBy("source", "size", "part").agg(F.count("*").alias("docs")), "document-sizes")
    sizes = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    given = weights.groupBy("source").agg(F.max("weight").alias("weight")).select(F.col("source").alias("_source"), "weight")
    sources = stored(sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")), "mixing-sources")
    strengths = stored(tilted(cells.filter("size > 0").groupBy("source", "size").agg(F.sum("docs").alias("docs")), shared_out(sources)), "mixing-tilt")
    copies = rounded(cells.filter("size > 0"), strengths).select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("part").alias("_part"), "docs", "copies")
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id", F.lit("copy")), "doc_id"))
    found = sized.withColumn("place", place).join(
        copies, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("part") == F.col("_part")), "left")
    each = F.expr("copies DIV docs + IF(place <= copies % docs, 1, 0)")
    return _with_source(found.select("doc_id", "source", "size", F.coalesce(each, F.lit(0)).cast("bigint").alias("copies")),
                        shared_out(sources)).select("doc_id", "size", "source_size", "target", "copies")
