"""Cutting a corpus into shards of nearly equal bytes without parting equal texts.

Equal texts form atomic groups, ordered by the hash of the text. Groups are
summed in a fixed number of cells of that hash, so however large the corpus,
the cut points come from one bounded list of sizes: a binary search finds the
smallest capacity at which contiguous runs of cells fill the given number of
shards, and the list is cut there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.columns import let

# Cells of the text hash. With 24 shards a cell is about 1/2700 of a shard.
CELLS = 65_536
# Rows of a shard are numbered in this many groups of the hash of their id.
NUMBER_GROUPS = 2_048


def _reach(sizes: Column, capacity: Column) -> Column:
    """Shards needed when each is filled in order up to ``capacity``."""
    start = F.struct(F.lit(0).cast("long").alias("used"), F.lit(1).alias("shards"))
    return F.aggregate(sizes, start, lambda a, g: F.when(
        a["used"] + g <= capacity, F.struct((a["used"] + g).alias("used"), a["shards"].alias("shards"))
    ).otherwise(F.struct(g.alias("used"), (a["shards"] + 1).alias("shards"))))["shards"]


def smallest_capacity(sizes: Column, shards: Column) -> Column:
    """The least capacity at which ``sizes`` fill at most ``shards`` contiguous runs."""
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, g: a + g)
    largest = F.coalesce(F.array_max(sizes), F.lit(0).cast("long"))

    def halve(a: Column, _: Column) -> Column:
        def try_middle(m: Column) -> Column:
            return F.when(_reach(sizes, m) <= shards, F.struct(a["low"].alias("low"), m.alias("high"))) \
                .otherwise(F.struct((m + 1).alias("low"), a["high"].alias("high")))

        middle = F.floor((a["low"] + a["high"]) / 2).cast("long")
        return F.when(a["low"] >= a["high"], a).otherwise(let(middle, try_middle))

    bounds = F.struct(F.greatest(largest, F.ceil(total / shards)).cast("long").alias("low"),
                      (largest + F.ceil(total / shards)).cast("long").alias("high"))
    # 63 halvings exhaust every range of longs
    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), bounds, halve)["high"]


def _cut(sizes: Column, shards: Column) -> Column:
    """Indexes of ``sizes`` at which a new shard starts.

    No shard exceeds the smallest feasible capacity. Within it, a shard ends
    where it comes closest to an equal part of what is left, provided that the
    rest still fits into the remaining shards.
    """
    def totals_from_the_end(p: Column) -> Column:
        # k-th entry: the most that k+1 shards can hold, filled from the end
        start = F.struct(F.lit(0).cast("long").alias("used"), F.lit(0).cast("long").alias("all"),
                         F.array().cast("array<long>").alias("held"))
        filled = F.aggregate(F.reverse(p["sizes"]), start, lambda a, g: F.when(
            a["used"] + g <= p["capacity"],
            F.struct((a["used"] + g).alias("used"), (a["all"] + g).alias("all"), a["held"].alias("held"))
        ).otherwise(F.struct(g.alias("used"), (a["all"] + g).alias("all"),
                             F.array_append(a["held"], a["all"]).alias("held"))))
        return let(filled, lambda f: F.struct(
            p["sizes"].alias("sizes"), p["capacity"].alias("capacity"), p["shards"].alias("shards"),
            f["all"].alias("all"), f["held"].alias("held")))

    def forward(p: Column) -> Column:
        start = F.struct(F.lit(0).alias("i"), F.lit(1).alias("shard"), F.lit(0).cast("long").alias("used"),
                         p["all"].alias("left"), F.array().cast("array<int>").alias("cuts"))

        def place(a: Column, g: Column) -> Column:
            rest = a["left"] - a["used"]
            remaining = p["shards"] - a["shard"]
            fits = rest <= F.coalesce(F.get(p["held"], remaining - 1), p["all"])
            full = (a["used"] + g > p["capacity"]) | (a["used"] + g / 2 > a["left"] / (remaining + 1))
            ends = (a["used"] > 0) & (remaining > 0) & fits & full
            return F.when(ends, F.struct(
                (a["i"] + 1).alias("i"), (a["shard"] + 1).alias("shard"), g.alias("used"), rest.alias("left"),
                F.array_append(a["cuts"], a["i"]).alias("cuts"))).otherwise(F.struct(
                    (a["i"] + 1).alias("i"), a["shard"].alias("shard"), (a["used"] + g).alias("used"),
                    a["left"].alias("left"), a["cuts"].alias("cuts")))

        return F.aggregate(p["sizes"], start, place)["cuts"]

    def with_capacity(p: Column) -> Column:
        return F.struct(p["sizes"].alias("sizes"), p["shards"].alias("shards"),
                        smallest_capacity(p["sizes"], p["shards"]).alias("capacity"))

    known = let(F.struct(sizes.alias("sizes"), shards.alias("shards")), with_capacity)
    return let(let(known, totals_from_the_end), forward)


def _oversized(cells: Column, shards: int) -> Column:
    """Cells that outweigh an equal part of what lighter cells leave: largest first."""
    ranked = F.reverse(F.sort_array(F.transform(
        cells, lambda c: F.struct(c["size"].alias("size"), c["cell"].alias("cell")))))

    def peel(r: Column) -> Column:
        start = F.struct(F.aggregate(r, F.lit(0).cast("long"), lambda a, c: a + c["size"]).alias("left"),
                         F.lit(0).alias("n"), F.lit(True).alias("more"))
        n = F.aggregate(F.slice(r, 1, shards - 1), start, lambda a, c: F.when(
            a["more"] & (c["size"] * (F.lit(shards) - a["n"]) > a["left"]),
            F.struct((a["left"] - c["size"]).alias("left"), (a["n"] + 1).alias("n"), F.lit(True).alias("more"))
        ).otherwise(F.struct(a["left"].alias("left"), a["n"].alias("n"), F.lit(False).alias("more"))))["n"]
        return F.transform(F.slice(r, F.lit(1), n), lambda c: c["cell"])

    return let(ranked, peel) if shards > 1 else F.array().cast("array<int>")


def plan_shards(cell_sizes: DataFrame, shards: int) -> DataFrame:
    """(cell, shard) from one row (cell, size) per cell; at most ``CELLS`` rows."""
    def cut_rest(p: Column) -> Column:
        rest = F.filter(p["cells"], lambda c: ~F.array_contains(p["alone"], c["cell"]))
        return let(rest, lambda r: F.struct(
            p["alone"].alias("alone"), r.alias("cells"),
            _cut(F.transform(r, lambda c: c["size"]), F.lit(shards) - F.size(p["alone"])).alias("cuts")))

    one = cell_sizes.agg(F.sort_array(F.collect_list(F.struct("cell", "size"))).alias("cells"))
    cut = one.select(let(let(F.col("cells"), lambda c: F.struct(
        c.alias("cells"), _oversized(c, shards).alias("alone"))), cut_rest).alias("plan"))
    shared = cut.select(F.posexplode("plan.cells").alias("i", "c"), "plan.cuts").select(
        "c.cell", F.size(F.filter("cuts", lambda x: x <= F.col("i"))).alias("shard"))
    own = cut.select(F.posexplode("plan.alone").alias("i", "cell")).select(
        "cell", (F.lit(shards - 1) - F.col("i")).alias("shard"))
    return shared.unionByName(own)


def shard_documents(docs: DataFrame, shards: int = 24, row_overhead: int = 8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Add a struct column ``placement`` with each document's ``size``, ``shard`` and ``slot``.

    A document's size is its text's UTF-8 bytes plus ``row_overhead``. Shards
    are numbered from 0, slots from 0 without gaps inside each shard. Equal
    texts share a shard; null and empty texts count as equal. A group of copies
    that is larger than an equal part of the corpus gets a shard of its own and
    the others share the rest evenly. With fewer groups than shards some shards
    stay empty; an empty table stays empty. Repeated rows get different slots.
    An input column named ``placement`` is replaced, all others pass through.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.drop("placement").withColumns({
        "_size": (F.octet_length(text) + row_overhead).cast("long"),
        "_cell": F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int"),
        "_order": F.xxhash64(F.col(id_col)),
    }).withColumn("_group", F.pmod(F.col("_order"), F.lit(NUMBER_GROUPS)).cast("int"))
    cells = rows.groupBy(F.col("_cell").alias("cell")).agg(F.sum("_size").alias("size"))
    # bounded: one small row per cell
    by_cell = F.broadcast(plan_shards(cells, shards).withColumnRenamed("cell", "_cell"))
    placed = rows.join(by_cell, "_cell").withColumnRenamed("shard", "_shard")

    counts = placed.groupBy("_shard", "_group").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("_shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    # bounded: one small row per shard and number group
    starts = F.broadcast(counts.select("_shard", "_group", F.coalesce(F.sum("n").over(running), F.lit(0)).alias("_start")))
    in_group = Window.partitionBy("_shard", "_group").orderBy("_order", id_col)
    slot = F.row_number().over(in_group) - 1 + F.col("_start")
    return placed.join(starts, ["_shard", "_group"]).withColumn(
        "placement", F.struct(F.col("_size").alias("size"), F.col("_shard").cast("int").alias("shard"),
                              slot.cast("long").alias("slot"))
    ).drop("_size", "_cell", "_order", "_group", "_shard", "_start")
