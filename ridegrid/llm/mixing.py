"""Mixing sources to target weights along a curriculum.

Every source has a weight schedule over training time (0 to 1). The integral of
a schedule is the source's weight in the whole mix; its course decides when the
source's words are due. Documents of a source are read in a fixed pseudo-random
order, again from the start while the source still owes words, and each reading
gets the time at which the source's cumulative demand reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.columns import let, word_count
from ridegrid.llm.storage import stage

# Weights 1, 2, 3 in turn, each given at equally spaced times and linear in
# between: light sources fade out, heavy ones come in late.
CURRICULUM = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (1.5, 3.0, 4.5))

# Each source's documents are summed in this many cells of the hash of their id,
# so running totals never need a whole source in one task.
CELLS = 4096


def _area(weights: Column) -> Column:
    """Integral over time 0 to 1 of a schedule given at equally spaced times."""
    ends = F.get(weights, F.lit(0)) + F.get(weights, F.size(weights) - 1)
    total = F.aggregate(weights, F.lit(0.0), lambda a, x: a + x)
    return F.when(F.size(weights) == 1, total).otherwise((total - ends / 2) / (F.size(weights) - 1))


def _time_of(weights: Column, share: Column) -> Column:
    """The time at which ``share`` (0 to 1) of a schedule's integral is reached."""
    def run(p: Column) -> Column:
        w, due = p["w"], p["due"]
        steps = F.size(w) - 1

        def step(acc: Column, i: Column) -> Column:
            a, b = F.get(w, i), F.get(w, i + 1)
            area = (a + b) / 2
            left = acc["left"]
            root = a + F.sqrt(F.greatest(a * a + 2 * (b - a) * left, F.lit(0.0)))
            inside = F.when(root > 0, F.least(2 * left / root, F.lit(1.0))).otherwise(F.lit(0.0))
            passed = (left >= area) & (i < steps - 1)
            return F.when(acc["done"], acc).otherwise(F.struct(
                F.when(passed, left - area).otherwise(F.lit(0.0)).alias("left"),
                (acc["t"] + F.when(passed, F.lit(1.0)).otherwise(inside)).alias("t"),
                (~passed).alias("done")))

        start = F.struct((due * steps).alias("left"), F.lit(0.0).alias("t"), F.lit(False).alias("done"))
        return F.when(steps == 0, p["share"]).otherwise(
            F.aggregate(F.sequence(F.lit(0), F.greatest(steps - 1, F.lit(0))), start, step)["t"] / steps)

    return let(F.struct(weights.alias("w"), share.alias("share"), (share * _area(weights)).alias("due")), run)


def source_targets(sizes: DataFrame, schedules: tuple[tuple[float, ...], ...], budget: float,
                   max_repeats: float) -> DataFrame:
    """Words each source gives to the mix, from one row (source, source_size) per source.

    Sources take the schedules in turn, ordered by code point with null last.
    ``budget`` times all words is shared by weight; no source gives more than
    ``max_repeats`` times its size, and what that leaves is shared among the
    others by weight. In order of size per weight the sources at that bound come
    first, so the common rate of the rest follows from running sums.
    """
    listed = F.array(*[F.array(*[F.lit(float(x)) for x in s]) for s in schedules])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    from_here = filled.rowsBetween(0, Window.unboundedFollowing)
    rated = (
        sizes.withColumn("schedule", F.get(listed, (F.row_number().over(by_name) - 1) % len(schedules)))
        .withColumn("weight", _area(F.col("schedule")))
        .withColumn("bound", F.col("source_size") * float(max_repeats))
        .withColumn("rate", (F.sum("source_size").over(everything) * float(budget)
                             - F.coalesce(F.sum("bound").over(before), F.lit(0.0)))
                    / F.sum("weight").over(from_here))
        .withColumn("open", F.col("rate") * F.col("weight") <= F.col("bound"))
        .withColumn("rate", F.max(F.when(F.col("open"), F.col("rate"))).over(everything))
    )
    target = F.least(F.coalesce(F.col("rate") * F.col("weight"), F.col("bound")), F.col("bound"))
    return rated.select("source", "source_size", "schedule", target.alias("target"))


def _nearest_reading(plan: DataFrame, max_repeats: int) -> DataFrame:
    """Per source, the one document whose reading added or dropped best closes the gap to the target."""
    # by source and cell, so that joining it deals a large source to many tasks
    cells = plan.groupBy("_source", "_cell").agg(
        F.sum(F.col("size") * F.col("readings")).alias("taken"), F.first("target").alias("target"))
    whole = Window.partitionBy("_source")
    gaps = cells.select("_source", "_cell", (F.col("target") - F.sum("taken").over(whole)).alias("gap"))
    usable = F.when(F.col("gap") > 0, F.col("readings") < max_repeats).otherwise(F.col("readings") > 0)
    miss = F.abs(F.abs(F.col("gap")) - F.col("size"))
    best = plan.join(gaps, ["_source", "_cell"]).where(usable & (miss < F.abs(F.col("gap")))).groupBy("_source").agg(
        F.min(F.struct(miss.alias("miss"), F.col("_order"), F.col("_id"))).alias("best"),
        F.first("gap").alias("gap"))
    return best.select("_source", F.col("best._id").alias("_id"), F.signum("gap").cast("int").alias("change"))


def plan_mix(docs: DataFrame, schedules: tuple[tuple[float, ...], ...] = CURRICULUM, budget: float = 1.0,
             max_repeats: int = 3, id_col: str = "doc_id", source_col: str = "source",
             text_col: str = "text") -> DataFrame:
    """When and how often each document is read: one narrow row per id and source.

    Columns: ``_id``, ``_source`` (a key that is never null), ``size`` (words),
    ``source_size``, ``target`` (words the source owes) and ``positions``, one
    training time in [0, 1] per reading, ascending; empty for a document the mix
    leaves out.

    The readings nearest to the target in reading order count, then up to two
    single readings per source are added or dropped to close the remaining gap.
    Texts are scanned once; everything else runs on narrow rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    rows = stage(docs.groupBy(F.col(id_col).alias("_id"), key.alias("_source")).agg(
        F.sum(word_count(F.col(text_col))).alias("size"))
        .withColumn("_order", F.xxhash64("_id")).withColumn("_cell", F.pmod("_order", F.lit(CELLS))), "sizes")
    cells = rows.groupBy("_source", "_cell").agg(F.sum("size").alias("cell_size"))
    name = F.when(F.col("_source") != "", F.expr("substring(_source, 2)"))
    sizes = cells.groupBy("_source").agg(F.sum("cell_size").alias("source_size")).withColumn("source", name)
    targets = source_targets(sizes, schedules, budget, max_repeats).withColumn(
        "_source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))).drop("source")
    running = Window.partitionBy("_source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.withColumn("before", F.coalesce(F.sum("cell_size").over(running), F.lit(0))) \
        .drop("cell_size").join(targets, "_source")

    in_cell = Window.partitionBy("_source", "_cell").orderBy("_order", "_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(starts, ["_source", "_cell"]).withColumn(
        "before", F.col("before") + F.coalesce(F.sum("size").over(in_cell), F.lit(0)))
    passes = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    owed = F.filter(passes, lambda k: k * F.col("source_size") + F.col("before") + F.col("size") / 2 < F.col("target"))
    plan = placed.withColumn("readings", F.size(owed))
    for _ in range(2):
        plan = stage(plan, "readings")
        plan = plan.join(_nearest_reading(plan, max_repeats), ["_source", "_id"], "left").withColumn(
            "readings", F.col("readings") + F.coalesce("change", F.lit(0))).drop("change")
    reached = F.transform(F.slice(passes, F.lit(1), F.col("readings")), lambda k: F.least(
        (k * F.col("source_size") + F.col("before")) / F.col("target"), F.lit(1.0)))
    positions = F.when(F.col("target") > 0, let(F.struct(F.col("schedule").alias("w"), reached.alias("u")), lambda p:
                       F.transform(p["u"], lambda u: _time_of(p["w"], u)))).otherwise(F.array().cast("array<double>"))
    return plan.select("_id", "_source", "size", "source_size", "target", positions.alias("positions"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The training mix: ``docs`` with one row per reading, in the order of training.

    Options are those of ``plan_mix``. Documents that the mix leaves out are
    absent; others appear up to ``max_repeats`` times. A null source is a source
    of its own; a null text has no words, and documents without words follow
    their neighbours in reading order. Rows that repeat an id within a source
    count as one document and are read together. All columns pass through, and
    the result depends on the rows alone, not on their order or partitions.
    """
    plan = plan_mix(docs, id_col=id_col, source_col=source_col, **options)
    readings = plan.select("_id", "_source", F.explode("positions").alias("_position"))
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    due = docs.withColumns({"_id": F.col(id_col), "_source": key}).join(readings, ["_id", "_source"])
    return due.orderBy("_position", "_id").select(*[F.col(f"`{c}`") for c in docs.columns])
