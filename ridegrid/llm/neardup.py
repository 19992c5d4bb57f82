"""Near-duplicate documents by HyperMinHash.

A document's set of word shingles is dealt to 128 buckets. Each bucket keeps of
its smallest hash only the number of leading zeros and a few bits behind them,
so a register takes two bytes. Documents that agree in a band of four registers
are candidates. Their similarity is estimated from all registers, less the
agreements expected by chance, and what comes near the threshold forms
clusters. Inside a cluster, links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.graphs import components
from ridegrid.llm.shingles import MAX_TEXTS, SHINGLE_BITS, shingle_sets
from ridegrid.llm.storage import stage
from ridegrid.session import ship_package

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Four two-byte registers make a band: 32 bands find a pair of similarity 0.8
# but for 5 in 10**8.
BAND = 4
# Estimates this far below the threshold still count: six standard deviations.
# Registers of very small sets repeat few shingles, so their estimates vary more.
MARGIN = 0.22
SMALL_SET, SMALL_MARGIN = 8, 0.4
# Documents of a cluster that one task compares with as many others.
BLOCK = 1024
SLICE_BYTES = 8_000_000


def registers(text: np.ndarray, shingle: np.ndarray, texts: int) -> np.ndarray:
    """Two-byte registers of each text, one row per text; texts without shingles get zeros.

    An empty bucket takes the register of another one, tried in an order that is
    the same for all texts, so small sets agree as often as they are similar.
    """
    rest = SHINGLE_BITS - BUCKET_BITS
    place = text * BUCKETS + (shingle >> np.uint64(rest)).astype(np.int64)
    first = np.ones(len(place), bool)
    first[1:] = place[1:] != place[:-1]  # sorted, so the first is the smallest
    smallest = (shingle[first] & np.uint64((1 << rest) - 1)).astype(np.int64)
    length = np.frexp(smallest.astype(np.float64))[1]  # bits up to the leading one
    shift = length - 1 - MANTISSA_BITS
    behind = np.where(shift >= 0, smallest >> np.maximum(shift, 0), smallest << np.maximum(-shift, 0))
    packed = ((rest - length) << MANTISSA_BITS) | (behind & ((1 << MANTISSA_BITS) - 1))
    table = np.full(texts * BUCKETS, -1, np.int64)
    table[place[first]] = packed
    table = table.reshape(texts, BUCKETS)
    filled = table >= 0
    open_rows = np.flatnonzero(filled.any(axis=1) & ~filled.all(axis=1))
    own, has = table[open_rows], filled[open_rows]
    tries = np.random.default_rng(11).integers(0, BUCKETS, (64, BUCKETS))
    steps = [(np.arange(BUCKETS) + i) % BUCKETS for i in range(1, BUCKETS)]
    for probe in [*tries, *steps]:
        row, bucket = np.nonzero(own < 0)
        if not len(row):
            break
        good = has[row, probe[bucket]]
        own[row[good], bucket[good]] = table[open_rows[row[good]], probe[bucket[good]]]
    table[open_rows] = own
    return np.maximum(table, 0).astype("<u2")


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Estimated similarity from registers, corrected for agreement by chance."""
    agree = (a == b).mean(axis=1)
    ratio = size_a / size_b
    # share of registers that two unrelated sets have in common
    chance = 0.1699 * 2.0 ** -MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    return (agree - chance) / (1 - chance)


def _signatures(docs: DataFrame, words_each: int, id_col: str, text_col: str) -> DataFrame:
    """(id, n, set_a, set_b, registers): set size, two sums that tell sets apart, registers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _slices(batch):
                text, shingle = shingle_sets(texts, words_each)
                n = np.bincount(text, minlength=len(ids))
                ends = np.cumsum(n)

                def total(x: np.ndarray) -> np.ndarray:
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)])
                    return (sums[ends] - sums[ends - n]).astype(np.int64)

                spread = shingle * np.uint64(0x9E3779B97F4A7C15)
                spread ^= spread >> np.uint64(29)
                table = registers(text, shingle, len(ids))
                offsets = np.arange(len(ids) + 1, dtype=np.int32) * BUCKETS * 2
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n), pa.array(total(spread * spread)), pa.array(total(spread * np.uint64(0xD6E8FEB86659FD93))),
                     pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(table)])],
                    ["id", "n", "set_a", "set_b", "registers"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, n long, set_a long, set_b long, registers binary")


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids and texts of a batch in runs of bounded size; a very long text is a run of its own."""
    texts = pc.fill_null(batch.column(1), "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    a = 0
    while a < len(texts):
        done = sizes[a - 1] if a else 0
        b = min(max(a + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right"))), a + MAX_TEXTS)
        yield batch.column(0).slice(a, b - a), texts.slice(a, b - a)
        a = b


def _spanning(table: np.ndarray, sizes: np.ndarray, side: np.ndarray | None,
              threshold: float) -> tuple[list[int], list[int]]:
    """Index pairs that connect what pairs with an estimate near ``threshold`` or above it connect.

    With ``side``, only rows of different sides are compared. A row that is
    reached once is not compared again, so a group of near copies takes one pass.
    """
    one, two = [], []
    rest = np.arange(len(table))
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            margin = np.where(np.minimum(sizes[rest], sizes[at]) < SMALL_SET, SMALL_MARGIN, MARGIN)
            near = estimate(table[rest], table[at], sizes[rest], sizes[at]) >= threshold - margin
            if side is not None:
                near &= side[rest] != side[at]
            found = rest[near].tolist()
            one += [at] * len(found)
            two += found
            reached += found
            rest = rest[~near]
    return one, two


def _candidates(signed: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) that connect all documents whose estimate comes near the threshold.

    All members of a band's group are compared with each other, large groups in
    blocks of ``BLOCK``. Bands that group the same documents are compared once.
    """
    kind = signed.schema["id"].dataType.simpleString()

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<i8")
            per_row = BUCKETS // BAND
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), per_row))),
                 pa.array(np.tile(np.arange(per_row, dtype=np.int32), batch.num_rows)), pa.array(keys)],
                ["id", "band", "key"])

    dealt = signed.select("id", "registers").mapInArrow(bands, f"id {kind}, band int, key long")
    groups = dealt.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("id")).alias("ids_a"),
        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("ids_b")).where("size > 1") \
        .groupBy("size", "ids_a", "ids_b").agg(F.min(F.struct("band", "key")).alias("at")) \
        .select("at.band", "at.key", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    spread = dealt.join(groups, ["band", "key"]).join(signed.select("id", "n", "registers"), "id") \
        .withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("id", "n", "registers", "band", "key", "block", F.least("block", "with").alias("i"),
                F.greatest("block", "with").alias("j"))

    at = ["band", "key", "i", "j"]

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, at):
            table = np.frombuffer(b"".join(rows["registers"].to_pylist()), "<u2").reshape(-1, BUCKETS)
            sizes, block, i, j = (rows[c].to_numpy() for c in ("n", "block", "i", "j"))
            one, two = [], []
            starts = _starts(rows, at)
            for a, b in zip(starts, [*starts[1:], len(table)]):
                pairs = _spanning(table[a:b], sizes[a:b], None if i[a] == j[a] else block[a:b], threshold)
                one += [a + x for x in pairs[0]]
                two += [a + x for x in pairs[1]]
            yield pa.RecordBatch.from_arrays(
                [rows["id"].combine_chunks().take(pa.array(x, pa.int64())) for x in (one, two)], ["a", "b"])

    # one call for many groups, as most are small
    return spread.repartition(*at).sortWithinPartitions(*at).mapInArrow(near, f"a {kind}, b {kind}").distinct()


def _starts(rows: pa.Table, at: list[str]) -> list[int]:
    """First rows of the runs of equal values in the columns ``at``."""
    new = np.ones(len(rows), bool)
    new[1:] = np.any([np.diff(rows[c].to_numpy()) != 0 for c in at], axis=0)
    return np.flatnonzero(new).tolist()


def _whole_groups(batches: Iterator[pa.RecordBatch], at: list[str]) -> Iterator[pa.Table]:
    """Sorted batches, cut anew so that no group of equal ``at`` is divided."""
    left = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([left, rows]) if left else rows
        end = _starts(rows, at)[-1]
        if end:
            yield rows.slice(0, end)
        left = rows.slice(end)
    if left:
        yield left


def _links(first: list[np.ndarray], second: list[np.ndarray] | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of similar sets: within ``first``, or between ``first`` and ``second``."""
    sets = first + (second or [])
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    m = len(first)
    common = np.zeros((m, len(sets) - m if second else m), np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        table = np.zeros((len(sets), width), np.float32)
        table[owner[a:b], column[a:b] - low] = 1
        common += table[:m] @ (table[m:] if second else table).T
    other = sizes[m:] if second else sizes
    joint = common.astype(np.int64)
    i, j = np.nonzero(100 * joint >= percent * (sizes[:m, None] + other[None, :] - joint))
    return (i, j + m) if second else (i[i < j], j[i < j])


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of documents linked by similar word shingles.

    Columns: the document's id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id it reaches over links between sets whose
    intersection is at least ``percent`` hundredths of their union. Documents
    without words, null texts included, have no shingles and no links. Repeated
    rows are returned as often as they occur. Other columns are not used.

    Documents with equal sets count as one from the start, so groups of exact
    copies cost one row each. A cluster of near copies is compared in blocks of
    ``BLOCK`` documents, and a task returns no more links than it has documents.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    signed = stage(_signatures(docs, words_each, id_col, text_col), "signatures")
    same = ["n", "set_a", "set_b"]
    classes = stage(signed.where("n > 0").groupBy(*same).agg(
        F.min("id").alias("id"), F.min("registers").alias("registers")), "classes")
    clusters = components(_candidates(classes, percent / 100)).withColumnRenamed("component", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(sizes, "cluster")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            at = 0
            for ids, texts in _slices(whole):
                text, shingle = shingle_sets(texts, words_each)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(ids)))]).astype(np.int32) * 8
                yield pa.RecordBatch.from_arrays(
                    [ids, *[whole.column(i).slice(at, len(ids)) for i in (2, 3)],
                     pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(shingle)])],
                    ["id", "cluster", "blocks", "shingles"])
                at += len(ids)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(members, "id") \
        .select("id", "text", "cluster", "blocks").mapInArrow(
            sets, f"id {kind}, cluster {kind}, blocks int, shingles binary")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    spread = texts.withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("id", "cluster", "block", "shingles", F.least("block", "with").alias("i"),
                F.greatest("block", "with").alias("j"))

    def confirm(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        held = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        block_of = group["block"].to_numpy()
        i, j = group["i"][0].as_py(), group["j"][0].as_py()
        if i == j:
            order = np.arange(len(ids))
            a, b = _links(held, None, percent)
        else:
            one, two = np.flatnonzero(block_of == i), np.flatnonzero(block_of == j)
            order = np.concatenate([one, two])
            a, b = _links([held[k] for k in one], [held[k] for k in two], percent) if len(one) and len(two) else ([], [])
        # each document's link to the smallest id it reaches here says as much as all links
        ids = ids[order]
        reach = ids.copy()
        while len(a):
            low = np.minimum(reach[a], reach[b])
            before = reach.copy()
            np.minimum.at(reach, a, low)
            np.minimum.at(reach, b, low)
            if (reach == before).all():
                break
        linked = reach < ids
        return pa.table({"a": pa.array(reach[linked]), "b": pa.array(ids[linked])})

    links = spread.groupBy("cluster", "i", "j").applyInArrow(confirm, f"a {kind}, b {kind}")
    reached = components(links)
    named = classes.select(*same, "id").join(reached, "id", "left").select(
        *same, F.coalesce("component", "id").alias("component_id"))
    return signed.select("id", *same).join(named, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
