"""Language-model scores from the bytes that follow each context.

Training counts, for every context of up to five bytes, which byte follows. A
byte's probability mixes what followed the context with what its next shorter
context expects, down to all bytes being equally likely.

The most frequent contexts form a trie of bounded size, which every task holds:
scoring a text there means following one table entry per byte. Where the trie lacks
a byte's longer contexts, a join with the counts of all contexts adds their share, so
the trie's size has no effect on scores.

Texts are scored as their words in lower case (A-Z only), joined by one space
and closed by an end mark. Word frequencies are gathered in the same pass for a
unigram score to compare with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.storage import frugal, stage
from ridegrid.session import ship_package

ORDER = 5
# Every task holds the most frequent contexts, at most this many; others are joined.
CONTEXTS = 131_072
# Words that make up at least this share of all tokens are sent to every task.
WORD_SHARE = 1e-6
SLICE_BYTES = 8_000_000
LANE = 1024
# Taken off every count; what it leaves goes to the next shorter context.
DISCOUNT = 0.75
END = b"\n"


@dataclass
class ByteModel:
    """Tables over (state, byte class): log10 probability and next state.

    A state is the longest context in the trie; ``orders`` are their lengths, ascending.
    """

    orders: np.ndarray
    classes: np.ndarray
    scores: np.ndarray
    following: np.ndarray
    start: int


def _normal(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Word lists of texts; all their bytes, each text followed by ``ORDER`` end marks; starts and lengths."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pa.ListArray.from_arrays(words.offsets, words.values) if isinstance(words, pa.ListArray) else words
    keep = pc.not_equal(pc.binary_length(words.flatten()), 0)
    if not pc.all(keep).as_py():
        counts = np.add.reduceat(
            np.append(keep.to_numpy(zero_copy_only=False), False).astype(np.int32),
            words.offsets.to_numpy()[:-1]) * (pc.list_value_length(words).to_numpy() > 0)
        words = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), words.flatten().filter(keep))
    lines = pc.binary_join_element_wise(pc.binary_join(words, " "), "", END.decode() * ORDER)
    lengths = pc.binary_length(lines).to_numpy(zero_copy_only=False).astype(np.int64) - ORDER + 1
    starts = np.cumsum(lengths + ORDER - 1) - (lengths + ORDER - 1)
    offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset:]
    data = np.frombuffer(lines.buffers()[2], np.uint8)[offsets[0]:offsets[len(lines)]]
    return words, data, starts, lengths


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``SLICE_BYTES`` bytes; a longer text is a run of its own."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    a = 0
    while a < len(texts):
        done = sizes[a - 1] if a else 0
        b = max(a + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")))
        yield a, b
        a = b


def count_corpus(docs: DataFrame, text_col: str) -> DataFrame:
    """(word, gram, n): how often each word and each run of ``ORDER`` + 1 bytes occurs.

    Word rows have a null gram; the empty word stands for the ends of texts. Gram
    rows have a null word; the bytes are packed into one number.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(0), "")
            for a, b in _slices(texts):
                words, data, starts, lengths = _normal(texts.slice(a, b - a))
                tally = pc.value_counts(words.flatten())
                n = pa.concat_arrays([tally.field(1), pa.array([b - a], pa.int64())])
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([tally.field(0), pa.array([""], tally.field(0).type)]).cast(pa.string()),
                     pa.nulls(len(n), pa.int64()), n], ["word", "gram", "n"])
                padded = np.concatenate([np.frombuffer(END * ORDER, np.uint8), data])
                grams = np.zeros(len(data), np.int64)
                for i in range(ORDER + 1):
                    grams <<= 8
                    grams |= padded[i:len(data) + i]
                real = np.ones(len(data), bool)
                for i in range(ORDER - 1):
                    real[starts + lengths + i] = False
                grams = grams[real]
                grams.sort()
                first = np.append(0, np.flatnonzero(grams[1:] != grams[:-1]) + 1)
                n = np.diff(first, append=len(grams))
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(n), pa.string()), pa.array(grams[first]), pa.array(n)], ["word", "gram", "n"])

    return docs.select(text_col).mapInArrow(frugal(run), "word string, gram long, n long") \
        .groupBy("word", "gram").agg(F.sum("n").alias("n"))


def count_contexts(grams: DataFrame) -> DataFrame:
    """(order, context, bytes, counts, n): how often which bytes follow every context in (gram, n) counts."""
    context = F.shiftrightunsigned("gram", 8)
    levels = F.array(*[F.struct(F.lit(k).alias("order"), context.bitwiseAND(F.lit((1 << 8 * k) - 1)).alias("context"))
                       for k in range(ORDER + 1)])
    return (grams.select(F.explode(levels).alias("at"), F.col("gram").bitwiseAND(F.lit(255)).cast("int").alias("byte"), "n")
            .groupBy("at", "byte").agg(F.sum("n").alias("n"))
            .groupBy("at").agg(F.collect_list("byte").alias("bytes"), F.collect_list("n").alias("counts"), F.sum("n").alias("n"))
            .select("at.order", "at.context", "bytes", "counts", "n"))


def fit_bytes(contexts: DataFrame, held: int = CONTEXTS) -> ByteModel:
    """The trie of the ``held`` most frequent contexts. Only these reach the driver."""
    # contexts as frequent as the first one too many stay out too, so that every
    # context in the trie has its shorter ones there
    beyond = contexts.select("n").orderBy(F.desc("n")).offset(held).limit(1).first()
    nodes = contexts.where((F.col("n") > (beyond[0] if beyond else 0)) | (F.col("order") == 0)) \
        .select("order", "context", "bytes", "counts").orderBy("order", "context").toArrow()
    order = nodes["order"].to_numpy()
    keys = nodes["context"].to_numpy()
    if not len(order):
        order, keys = np.zeros(1, np.int64), np.zeros(1, np.int64)
    sizes = pc.list_value_length(nodes["bytes"]).to_numpy()
    symbols = nodes["bytes"].combine_chunks().flatten().to_numpy()
    n = nodes["counts"].combine_chunks().flatten().to_numpy()

    alphabet = np.unique(symbols)
    width = len(alphabet) + 1  # the last class is every other byte
    classes = np.full(256, width - 1, np.uint8 if width <= 256 else np.uint16)
    classes[alphabet] = np.arange(width - 1)
    counts = np.zeros((len(order), width), np.float32)
    counts[np.repeat(np.arange(len(sizes)), sizes), classes[symbols]] = n

    by_order = [np.flatnonzero(order == k) for k in range(ORDER + 1)]

    def find(k: int, wanted: np.ndarray) -> np.ndarray:
        """States of contexts of length ``k``; -1 where there is none."""
        states = by_order[k]
        if not len(states):
            return np.full(wanted.shape, -1)
        place = np.minimum(np.searchsorted(keys[states], wanted), len(states) - 1)
        return np.where(keys[states][place] == wanted, states[place], -1)

    shorter = np.full(len(order), -1)
    for k in range(1, ORDER + 1):
        shorter[by_order[k]] = find(k - 1, keys[by_order[k]] & ((1 << 8 * (k - 1)) - 1))

    scores = np.empty((len(order), width), np.float32)
    for k in range(ORDER + 1):
        for own in np.array_split(by_order[k], len(by_order[k]) // 4096 + 1):
            total = counts[own].sum(axis=1, dtype=np.float64)[:, None]
            kinds = (counts[own] > 0).sum(axis=1)[:, None]
            lower = 10.0 ** scores[shorter[own]].astype(np.float64) if k else 1 / 256
            seen = np.maximum(counts[own] - DISCOUNT, 0)
            scores[own] = np.log10(np.where(total > 0, (seen + DISCOUNT * kinds * lower) / np.maximum(total, 1), lower))
    following = np.zeros((len(order), width), np.int32)
    for a in range(0, len(order), 4096):
        own = np.arange(a, min(a + 4096, len(order)))
        missing = np.ones((len(own), width - 1), bool)
        for k in range(ORDER, 0, -1):
            grown = ((keys[own][:, None] << 8) | alphabet[None, :].astype(np.int64)) & ((1 << 8 * k) - 1)
            state = find(k, grown)
            new = missing & (state >= 0) & (order[own][:, None] + 1 >= k)
            following[own, :-1] = np.where(new, state, following[own, :-1])
            missing &= ~new
    start = 0
    for _ in range(ORDER):
        start = int(following[start, classes[END[0]]])
    return ByteModel(order, classes, scores, following, start)


def score_texts(model: ByteModel, data: np.ndarray, starts: np.ndarray,
                lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """log10 probability of each text in ``data`` by the trie; text and place of bytes whose whole context it lacks.

    Texts are cut into lanes that advance side by side. A lane inside a text
    first reads the bytes before it, which settle its context.
    """
    width = model.scores.shape[1]
    data = model.classes[data]
    scores, following = model.scores.ravel(), model.following.ravel()
    lanes = -(-lengths // LANE)
    text = np.repeat(np.arange(len(lengths)), lanes)
    piece = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    size = np.minimum(lengths[text] - piece * LANE, LANE)
    by_size = np.argsort(-size, kind="stable")
    text, piece, size = text[by_size], piece[by_size], size[by_size]
    at = starts[text] + piece * LANE
    state = np.where(piece == 0, model.start, 0).astype(np.int64)
    inside = np.flatnonzero(piece)
    for i in range(-ORDER, 0):
        state[inside] = following[state[inside] * width + data[at[inside] + i]]
    total = np.zeros(len(text))
    whole = np.searchsorted(model.orders, ORDER)
    lacking = [(np.zeros(0, np.int64),) * 2]
    active = len(size) - np.searchsorted(size[::-1], np.arange(LANE), side="right")
    for step, m in enumerate(active):
        if not m:
            break
        entry = state[:m] * width + data[at[:m] + step]
        total[:m] += scores[entry]
        short = np.flatnonzero(state[:m] < whole)
        lacking.append((text[short], at[short] + step))
        state[:m] = following[entry]
    texts, places = map(np.concatenate, zip(*lacking))
    return np.bincount(text, weights=total, minlength=len(lengths)), texts, places


def _grams_at(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The bytes at ``places``, each packed with the ``ORDER`` bytes before it."""
    padded = np.concatenate([np.frombuffer(END * ORDER, np.uint8), data])
    grams = np.zeros(len(places), np.int64)
    for i in range(ORDER + 1):
        grams = grams << 8 | padded[places + i]
    return grams


def longer_contexts(grams: DataFrame, contexts: DataFrame, shared: Broadcast) -> DataFrame:
    """(gram, gain): what contexts outside the trie add to the log10 probability of a gram's last byte.

    ``shared`` holds the trie first. Grams without such a context are left out.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value[0]
        for batch in batches:
            gram = batch.column(0).to_numpy()
            state = np.zeros(len(gram), np.int64)
            for i in range(ORDER, 0, -1):
                state = model.following[state, model.classes[gram >> 8 * i & 255]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.orders[state].astype(np.int32)),
                 pa.array(model.scores[state, model.classes[gram & 255]].astype(float))], ["gram", "held", "lower"])

    asked = grams.mapInArrow(look_up, "gram long, held int, lower double") \
        .select("gram", "lower", F.explode(F.sequence(F.col("held") + 1, F.lit(ORDER))).alias("order")) \
        .withColumn("context", F.expr("shiftrightunsigned(gram, 8) & (shiftleft(1L, 8 * order) - 1)"))
    place = F.array_position("bytes", F.col("gram").bitwiseAND(F.lit(255)).cast("int"))
    seen = F.coalesce(F.get("counts", (place - 1).cast("int")) - DISCOUNT, F.lit(0.0)) / F.col("n")
    steps = asked.join(contexts, ["order", "context"]).groupBy("gram", "lower").agg(F.sort_array(F.collect_list(
        F.struct("order", seen.alias("seen"), (DISCOUNT * F.size("bytes") / F.col("n")).alias("rest")))).alias("steps"))
    chance = F.aggregate("steps", F.pow(F.lit(10.0), F.col("lower")), lambda p, s: s["seen"] + s["rest"] * p)
    return steps.select("gram", (F.log10(chance) - F.col("lower")).alias("gain"))


def score_documents(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text",
                    held: int = CONTEXTS) -> DataFrame:
    """Score every document with a model learned from the rows where ``trains`` holds.

    Columns: the document's id, ``n_tokens`` (words and one end), ``n_known``
    (tokens that training saw), ``train_tokens``, ``base_score`` (the unigram
    model's log10 probability with add-half smoothing) and ``score`` (the byte
    model's). Null texts count as empty: one end token. Without training rows
    every byte is equally likely. Repeated rows are scored each; rows that share
    an id must be told apart by the caller, as their scores are added up.

    Memory per task is bounded by the trie's size (``held`` contexts), the share above and
    one text: frequent contexts and words are looked up in place, all others by a join.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counted = stage(count_corpus(docs.where(trains), text_col), "counts")
    words = counted.where(F.col("word").isNotNull()).select("word", "n")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    contexts = stage(count_contexts(counted.where(F.col("gram").isNotNull()).select("gram", "n")), "contexts")
    model = fit_bytes(contexts, held)
    # at most 1 / WORD_SHARE words
    common = words.where(F.col("n") >= tokens * WORD_SHARE).toArrow()
    shared = spark.sparkContext.broadcast(
        (model, common["word"].combine_chunks(), np.log10(common["n"].to_numpy() + 0.5)))
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_model, known, logs = shared.value
        names = ["id", "word", "gram", "n_tokens", "n_known", "base", "score"]
        numbers = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for a, b in _slices(texts):
                ids = batch.column(0).slice(a, b - a)
                said, data, starts, lengths = _normal(texts.slice(a, b - a))
                spelled = said.flatten().dictionary_encode()
                place = pc.fill_null(pc.index_in(spelled.dictionary.cast(known.type), known), -1).to_numpy()
                token = spelled.indices.to_numpy()
                where = place[token] if len(token) else np.zeros(0, np.int64)
                per_text = pc.list_value_length(said).to_numpy().astype(np.int64)
                text = np.repeat(np.arange(b - a), per_text)
                found = where >= 0
                base = np.bincount(text[found], weights=logs[where[found]], minlength=b - a)
                rows = b - a
                score, lacking, places = score_texts(bytes_model, data, starts, lengths)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.nulls(rows, pa.string()), pa.nulls(rows, pa.int64()), pa.array(per_text + 1),
                     pa.array(np.bincount(text[found], minlength=rows)), pa.array(base.astype(float)),
                     pa.array(score)], names)
                rare = pa.array(np.flatnonzero(~found))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(text[~found])), spelled.dictionary.take(spelled.indices.take(rare)).cast(pa.string()),
                     pa.nulls(len(rare), pa.int64()), *[pa.nulls(len(rare), t) for t in numbers]], names)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(lacking)), pa.nulls(len(places), pa.string()), pa.array(_grams_at(data, places)),
                     *[pa.nulls(len(places), t) for t in numbers]], names)

    ends = words.where(F.col("word") == "").agg(F.sum("n")).first()[0] or 0
    looked_up = stage(docs.select(id_col, text_col).mapInArrow(
        frugal(run), f"id {kind}, word string, gram long, n_tokens long, n_known long, base double, score double"), "looked-up")
    gains = longer_contexts(looked_up.select("gram").where(F.col("gram").isNotNull()).distinct(), contexts, shared)
    # a document's own row has neither word nor gram; it is spread by id instead
    of_gram = F.concat(F.lit("#"), F.col("gram"))
    key = F.coalesce(F.concat(F.lit("="), F.col("word")), of_gram, F.col("id").cast("string"))
    counts = words.where((F.col("n") < tokens * WORD_SHARE) & (F.col("word") != "")).select(
        F.concat(F.lit("="), F.col("word")).alias("key"), F.col("n").alias("c"), F.lit(None).cast("double").alias("gain"))
    found = counts.unionByName(gains.select(of_gram.alias("key"), F.lit(None).cast("long").alias("c"), "gain"))
    rare = F.col("word").isNotNull()
    seen = F.coalesce(F.col("c"), F.lit(0))
    scale = math.log10(tokens + 0.5 * (kinds + 1))
    return looked_up.withColumn("key", key).join(found, "key", "left").groupBy("id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count_if(rare & (seen > 0)) + (1 if ends else 0)).cast("long").alias("n_known"),
        (F.sum(F.when(rare, F.log10(seen + 0.5)).otherwise(F.col("base"))) + math.log10(ends + 0.5)
         - F.sum("n_tokens") * scale).alias("base_score"),
        F.sum(F.when(F.col("gram").isNotNull(), F.col("gain")).otherwise(F.col("score"))).alias("score"),
    ).select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
             "base_score", "score")
