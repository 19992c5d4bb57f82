"""Removal of passages that occur more than once anywhere in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts
elsewhere. Positions are named by the string that starts there, first by short
strings, then by longer ones; equal names are found by sorting in Spark, and a
position whose name is unique drops out before the next length.

The first round looks at few positions. In every string of ``length`` bytes,
the short string with the smallest hash is its anchor, so equal strings have
equal anchors. The second round compares the stretch around each repeated
anchor as a whole; only where stretches differ does the last round compare
every single starting position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.storage import frugal, stage
from ridegrid.session import ship_package

ANCHOR_BYTES = 40
POSITION_BITS = 28
# Small slices keep the dozen working arrays of a task in tens of megabytes.
SLICE_BYTES = 1_000_000
# Distinct stretches around one anchor that a single task compares.
GROUP_ROWS = 4096
_BASE = 0x9E3779B97F4A7C15 | 1


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class RollingHash:
    """64-bit names of any substring of ``data``, from running sums."""

    letters = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)

    powers = back = np.ones(1, np.uint64)

    @classmethod
    def _grow(cls, n: int) -> None:
        """Powers of the base and of its inverse, kept between calls."""
        for name, base in (("powers", _BASE), ("back", pow(_BASE, -1, 1 << 64))):
            table = np.full(n, np.uint64(base))
            table[0] = 1
            setattr(cls, name, np.cumprod(table))

    @classmethod
    def forget(cls) -> None:
        cls.powers = cls.back = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(self.powers) < n:
            self._grow(n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(self.letters[data] * self.powers[:n - 1], out=self.sums[1:])

    def __call__(self, first: np.ndarray | slice, last: np.ndarray | slice) -> np.ndarray:
        return _mix((self.sums[last] - self.sums[first]) * self.back[first])


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts (column 1) of bounded size: bounds, bytes, start and length of each text."""
    texts = pc.fill_null(batch.column(1).cast(pa.large_binary()), b"")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    a = 0
    while a < len(texts):
        done = ends[a - 1] if a else 0
        b = max(a + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield a, b, data[offsets[a]:offsets[b]], ends[a:b] - lengths[a:b] - done, lengths[a:b]
        a = b


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """(id, name, stretch, first, starts): runs of starting positions with one anchor.

    ``name`` is the anchor's, ``stretch`` that of all bytes the run covers.
    """
    window = length - ANCHOR_BYTES + 1
    low = np.uint64((1 << POSITION_BITS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, starts, lengths in _slices(batch):
                if len(data) < length:
                    continue
                names = RollingHash(data)
                short = names(slice(0, len(data) - ANCHOR_BYTES + 1), slice(ANCHOR_BYTES, None))
                ranked = (short & ~low) | np.arange(len(short), dtype=np.uint64)
                blocks = np.full(-(-len(ranked) // window) * window, ~np.uint64(0))
                blocks[:len(ranked)] = ranked
                blocks = blocks.reshape(-1, window)
                ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
                behind = np.minimum.accumulate(blocks, axis=1).ravel()
                n = len(data) - length + 1
                anchor = (np.minimum(ahead[:n], behind[window - 1:window - 1 + n]) & low).astype(np.int64)
                text = np.repeat(np.arange(b - a), lengths)[:n]
                inside = np.arange(n) + length <= (starts + lengths)[text]
                new = inside.copy()
                new[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                first = np.flatnonzero(new)
                if not len(first):
                    continue
                count = np.add.reduceat(inside.astype(np.int64), first)
                place = _mix((anchor[first] - first).astype(np.uint64) * np.uint64(1 << 20) + count.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(a + text[first])), pa.array(short[anchor[first]].view(np.int64)),
                     pa.array((names(first, first + count - 1 + length) ^ place).view(np.int64)),
                     pa.array((first - starts[text[first]]).astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["id", "name", "stretch", "first", "starts"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        frugal(run, RollingHash.forget), f"id {kind}, name long, stretch long, first int, starts int")


def _position_names(rows: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, offset in the run, and name of every starting position of ``rows`` with the bytes of runs."""
    pieces = rows["bytes"].to_pylist()
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    count = sizes - length + 1
    row = np.repeat(np.arange(len(pieces)), count)
    at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    place = np.repeat(np.cumsum(sizes) - sizes, count) + at
    return row, at, RollingHash(np.frombuffer(b"".join(pieces), np.uint8))(place, place + length)


def _open_bytes(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """(id, first, weight, name, large, bytes): what each run of ``runs`` covers in its document."""
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for a in range(0, batch.num_rows, 500):
                found = batch.column(2).slice(a, 500)
                owner = a + np.repeat(np.arange(len(found)), pc.list_value_length(found).to_numpy())
                flat = found.flatten()
                whole = {i: texts[int(i)].as_py().encode() for i in np.unique(owner)}
                first, starts = flat.field(0).to_numpy(), flat.field(1).to_numpy()
                cut = [whole[i][f:f + n - 1 + length] for i, f, n in zip(owner, first, starts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), *[flat.field(i) for i in (0, 2, 3, 4)],
                     pa.array(cut, pa.binary())], ["id", "first", "weight", "name", "large", "bytes"])

    per_text = runs.groupBy("id").agg(
        F.collect_list(F.struct("first", "starts", "weight", "name", "large")).alias("runs"))
    return docs.join(per_text, "id").select("id", "text", "runs").mapInArrow(
        frugal(run), f"id {kind}, first int, weight int, name long, large boolean, bytes binary")


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """(id, runs): where in each document of (id, text) repeated strings start.

    ``runs`` lists (first, starts), the first position and how many follow on.
    Documents without repeated strings are absent.
    """
    kind = docs.schema["id"].dataType.simpleString()
    anchors = _anchors(docs, length)
    # most anchors are unique; they leave before anything else is shuffled or
    # written, which is worth computing them twice
    names = anchors.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name")
    alive = stage(anchors.join(names, "name", "left_semi"), "anchors")
    # one row per distinct stretch; a repeated one starts repeated strings throughout
    stretches = stage(alive.groupBy("name", "stretch").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "first", "starts")).alias("one")), "stretches")
    whole = alive.join(stretches.where("n > 1").select("name", "stretch"), ["name", "stretch"]) \
        .select("id", "first", "starts")

    # stretches that share an anchor but differ: compare their positions one by one,
    # inside one task unless very many stretches share the anchor
    shared = stretches.groupBy("name").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1") \
        .select("name", (F.col("kinds") > GROUP_ROWS).alias("large"))
    runs = stretches.join(shared, "name").select("one.*", F.least("n", F.lit(2)).cast("int").alias("weight"), "name", "large")
    covered = _open_bytes(docs, runs, length)

    def within(group: pa.Table) -> pa.Table:
        row, at, name = _position_names(group, length)
        weight = group["weight"].to_numpy()[row]
        _, same = np.unique(name, return_inverse=True)
        hit = np.flatnonzero((weight == 1) & (np.bincount(same, weights=weight)[same] > 1))
        new = np.ones(len(hit), bool)  # hits that follow on make one run
        new[1:] = (hit[1:] != hit[:-1] + 1) | (at[hit[1:]] == 0)
        head = hit[new]
        starts = np.diff(np.append(np.flatnonzero(new), len(hit)))
        return pa.table({"id": group["id"].take(pa.array(row[head])),
                         "first": pa.array((group["first"].to_numpy()[row[head]] + at[head]).astype(np.int32)),
                         "starts": pa.array(starts.astype(np.int32))})

    def singly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, at, name = _position_names(batch, length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array((batch.column("first").to_numpy()[row] + at).astype(np.int32)),
                 pa.array(name.view(np.int64)), batch.column("weight").take(pa.array(row))], ["id", "first", "name", "weight"])

    covered = stage(covered, "stretch-bytes")
    small = covered.where("not large").groupBy("name").applyInArrow(
        within, f"id {kind}, first int, starts int")
    single = covered.where("large").mapInArrow(
        frugal(singly, RollingHash.forget), f"id {kind}, first int, name long, weight int")
    twice = single.groupBy("name").agg(F.sum("weight").alias("n")).where("n > 1").select("name")
    found = small.unionByName(single.where("weight = 1").join(twice, "name", "left_semi")
                              .select("id", "first", F.lit(1).alias("starts")))
    return whole.unionByName(found).groupBy("id").agg(
        F.collect_list(F.struct("first", "starts")).alias("runs"))


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add a struct column ``repeats``: what is left of each document, and what went.

    Fields: ``n_bytes`` of the text in UTF-8, ``n_removed``, ``n_spans`` (separate
    runs of removed bytes), ``kept``, the remaining bytes in order, and ``text``, the
    remaining words: a word that lost a byte is left out as a whole. Every
    occurrence of a repeated string is removed, the first one too, and strings
    are judged on the input, not on what is left. Strings never span documents.

    Null texts count as empty; texts shorter than ``length`` stay whole. Repeated
    rows remove each other, provided they differ in id; rows without an id stay
    whole. An empty table gives an empty one. An input column named ``repeats`` is
    replaced, all others pass through.
    """
    ship_package(docs.sparkSession)
    runs = repeated_starts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), length)
    kind = "struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary, text: string>"

    def cut(text: str | None, where: np.ndarray | None) -> tuple[int, int, int, bytes, str | None]:
        data = (text or "").encode()
        if where is None:
            return len(data), 0, 0, data, text
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, where[:, 0], 1)
        np.add.at(edge, where[:, 0] + where[:, 1] - 1 + length, -1)
        gone = np.cumsum(edge)[:-1] > 0
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        letters = np.frombuffer(data, np.uint8)
        space = (letters == 0x20) | ((letters >= 0x09) & (letters <= 0x0D))
        word = np.cumsum(space)
        hurt = np.zeros(int(word[-1]) + 1, bool)
        hurt[word[gone & ~space]] = True
        left = letters[~gone & (space | ~hurt[word])].tobytes().decode()
        return len(data), int(gone.sum()), spans, letters[~gone].tobytes(), left

    @F.arrow_udf(kind)
    def apply(text: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        bounds = found.offsets.to_numpy() if len(found) else []
        first, starts = (found.values.field(i).to_numpy() for i in range(2))
        valid = found.is_valid().to_numpy(zero_copy_only=False)
        for i, value in enumerate(text):
            a, b = (bounds[i], bounds[i + 1]) if valid[i] else (0, 0)
            rows.append(cut(value.as_py(), np.stack([first[a:b], starts[a:b]], axis=1).astype(np.int64) if b > a else None))
        columns = list(zip(*rows)) if rows else [[]] * 5
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()))],
            ["n_bytes", "n_removed", "n_spans", "kept", "text"])

    # the positions wait in the column that they turn into, so no other name is taken
    joined = docs.drop("repeats").join(runs.select(F.col("id").alias(id_col), F.col("runs").alias("repeats")), id_col, "left")
    return joined.withColumn("repeats", apply(F.col(text_col), F.col("repeats")))
