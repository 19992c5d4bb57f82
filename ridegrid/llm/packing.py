"""Packing documents into training sequences along a space-filling curve.

Documents are tokenized once. A document's vector is its bag of token ids,
hashed and projected to three dimensions; the Hilbert curve through that space
orders documents so that neighbours resemble each other. The corpus is sorted
by range of that key, and each range is cut into full sequences in order.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.storage import frugal, stage
from ridegrid.session import ship_package

DIMENSIONS = 3
KEY_BITS = 12  # per dimension
# Texts are tokenized in slices of about this many bytes.
SLICE_BYTES = 8_000_000
# Words of lower-case letters that no normalization changes, and how many are encoded as one text.
PLAIN_WORD = r"^[a-zß-öø-ÿа-я]+$"
WORDS_JOINED = 2000


class WordTokenizer:
    """Token ids of many texts, encoding each distinct word once.

    For tokenizers that treat white-space separated words independently. The
    word cache of a worker is dropped when it reaches ``max_words``. Texts that may
    hold a control string of the tokenizer are encoded as a whole.
    """

    def __init__(self, definition: str, end_id: int, max_words: int = 800_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        control = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.control = "|".join(control)
        self.end_id = end_id
        self.max_words = max_words
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(1, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each word."""
        encoded = self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)
        lists = [e.ids for e in encoded]
        return (np.fromiter(chain.from_iterable(lists), np.uint32),
                np.fromiter(map(len, lists), np.int64, len(lists)))

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode``, for words of which only the last id ends a word: many make one text."""
        listed = words.to_pylist()
        texts = [" ".join(listed[i:i + WORDS_JOINED]) for i in range(0, len(listed), WORDS_JOINED)]
        ids, _ = self._encode(pa.array(texts, pa.string()))
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)

    def _learn(self, new: pa.Array) -> None:
        plain = pc.match_substring_regex(new, PLAIN_WORD) if self.ends_word.any() else pa.array([False] * len(new))
        for words, encode in ((new.filter(plain), self._encode_plain), (new.filter(pc.invert(plain)), self._encode)):
            if not len(words):
                continue
            ids, lengths = encode(words)
            known = len(self.places)
            used = self.bounds[known]
            total, end = known + len(words), used + len(ids)
            if total + 1 > len(self.bounds):
                self.bounds = np.resize(self.bounds, 2 * total + 2)
            if end > len(self.ids):
                self.ids = np.resize(self.ids, 2 * end)
            self.bounds[known + 1:total + 1] = used + np.cumsum(lengths)
            self.ids[used:end] = ids
            self.places.update(zip(words.to_pylist(), range(known, total)))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text, ends included."""
        if self.control:
            found = pc.match_substring_regex(texts, self.control, ignore_case=True)
            whole = np.flatnonzero(found.to_numpy(zero_copy_only=False))
            if len(whole):
                ids, counts = self._by_words(pc.if_else(found, "", texts))
                more, lengths = self._encode(texts.take(pa.array(whole)))
                starts = (np.cumsum(counts) - counts)[whole]
                counts[whole] += lengths
                return np.insert(ids, np.repeat(starts, lengths), more), counts
        return self._by_words(texts)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # words apart from the punctuation after a letter, so that fewer are distinct
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-zß-öø-ÿ])([!-&(-/:-@])", r"\1 \2")
        words = pc.ascii_split_whitespace(plain)
        flat = words.flatten().dictionary_encode()
        distinct = flat.dictionary.to_pylist()
        if len(self.places) + len(distinct) > self.max_words:
            self.forget()
        self._learn(pa.array([w for w in distinct if w not in self.places], pa.string()))
        place = np.fromiter((self.places[w] for w in distinct), np.int64, len(distinct))

        token = place[flat.indices.to_numpy(zero_copy_only=False)] if len(flat) else np.zeros(0, np.int64)
        starts, lengths = self.bounds[token], self.bounds[token + 1] - self.bounds[token]
        before = np.concatenate([[0], np.cumsum(lengths)])
        word_ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64))
        text_ends = before[word_ends]
        counts = np.diff(text_ends, prepend=0)
        gather = np.repeat(starts - before[:-1], lengths) + np.arange(before[-1])
        # an end id follows each text
        return np.insert(self.ids[gather], text_ends, self.end_id), counts + 1


def project(ids: np.ndarray, counts: np.ndarray, seed: int = 7) -> np.ndarray:
    """One point in the unit cube per text: its hashed bag of ids, projected."""
    directions = np.random.default_rng(seed).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32)
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    hashed = (ids ^ (ids >> np.uint32(16))) & np.uint32(0xFFFF)
    sums = np.stack([np.add.reduceat(directions[:, d][hashed], starts) for d in range(DIMENSIONS)], axis=1)
    return 0.5 + 0.5 * np.tanh(2 * sums / counts[:, None])


def hilbert_keys(points: np.ndarray, bits: int = KEY_BITS) -> np.ndarray:
    """Position of each point of the unit cube along the Hilbert curve."""
    n = points.shape[1]
    x = np.minimum((points * (1 << bits)).astype(np.int64), (1 << bits) - 1).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(n):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[n - 1] & (1 << level)) != 0, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte strings that follow each other in ``data``, each up to its end."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _forget_words() -> None:
    for tokenizer in _TOKENIZERS.values():
        tokenizer.forget()


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """(id, key, ids) per document; ``ids`` are little-endian integers of 2 or 4 bytes."""
    small = "<u2" if max(end_id, _vocabulary(tokenizer_json)) < 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark fills the cores already; threads of the tokenizer's own would cost time and memory
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        which = hash((tokenizer_json, end_id))
        if which not in _TOKENIZERS:
            _TOKENIZERS[which] = WordTokenizer(tokenizer_json, end_id)
        encode = _TOKENIZERS[which]
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            cuts = np.searchsorted(sizes, np.arange(SLICE_BYTES, sizes[-1] + SLICE_BYTES, SLICE_BYTES)) if len(sizes) else []
            edges = sorted({0, len(texts), *(min(int(c) + 1, len(texts)) for c in cuts)})
            for a, b in zip(edges, edges[1:]):
                ids, counts = encode(texts.slice(a, b - a))
                keys = hilbert_keys(project(ids, counts))
                data = ids.astype(small)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(keys), _binary(data, np.cumsum(counts) * data.itemsize)
                     .cast(pa.binary())], ["id", "key", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        frugal(run, _forget_words), f"id {kind}, key long, ids binary").withColumn(
        "width", F.lit(int(small[2])))


def _vocabulary(tokenizer_json: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json).get_vocab_size()


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, length: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pieces of documents packed into sequences of ``length`` ids.

    Columns: the document's id, ``start`` (its ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``ids``, the
    piece as little-endian unsigned 32-bit integers. Every document ends with
    ``end_id``, so a null or empty text is one id. Documents follow the Hilbert
    key of their vectors, ties by id, and are cut where a sequence is full; only
    the last sequence of each sorted range is shorter. Repeated rows are packed
    as documents of their own. Other columns are not used.

    ``tokenizer_file`` is read on the driver and sent to the executors.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    tokenized = stage(tokenize(docs, definition, end_id, id_col, text_col), "tokens")
    # ties are split by id, so many equal documents spread over several ranges
    ordered = tokenized.repartitionByRange("key", "id").sortWithinPartitions("key", "id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        at = 0
        for whole in batches:
            for a in range(0, whole.num_rows, 1000):
                batch = whole.slice(a, 1000)
                width = batch.column(3)[0].as_py()
                column = batch.column(2)
                counts = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // width
                ids = np.frombuffer(b"".join(column.to_pylist()), f"<u{width}").astype("<u4")
                doc_ends = np.cumsum(counts)
                full = np.arange(length - at % length, doc_ends[-1], length)
                ends = np.union1d(doc_ends, full)
                starts = np.concatenate([[0], ends[:-1]])
                doc = np.searchsorted(doc_ends, starts, side="right")
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(doc)), pa.array(starts - (doc_ends - counts)[doc]),
                    pa.array(ends - starts), pa.array(counts[doc]), pa.array(first + (at + starts) // length),
                    pa.array((at + starts) % length), _binary(ids, ends * 4).cast(pa.binary())],
                    ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
                at += int(doc_ends[-1])

    kind = docs.schema[id_col].dataType.simpleString()
    return ordered.mapInArrow(frugal(cut), f"id {kind}, start long, length long, doc_tokens long, sequence_id long, "
                                   "offset long, ids binary").withColumnRenamed("id", id_col)
