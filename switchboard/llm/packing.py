"""Packing of token sequences in the order of a space-filling curve, so that similar documents meet."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.set_join import sorted_within
from switchboard.llm.words import NOT_SPACE, mix, slices, spans
from switchboard.operators.storage import stored

DIMENSIONS, BITS = 4, 15
_KNOWN: dict = {}
_MOST_KNOWN = 1 << 20


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of points with whole coordinates below 2**bits, one row for each point.

    Skilling's transform: undo the turns of the sub-cubes from the coarsest level down, then interleave.
    """
    x = points.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for axis in x:
            set_ = (axis & level) > 0
            swap = np.where(set_, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(set_, below, swap)
            axis ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        turn ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def curve_keys(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The place of each text on the curve: a random projection of its word counts, scaled to length 1.

    The scaling spreads texts of any length alike over the curve, so its ranges hold about as many tokens.
    """
    texts = len(first) - 1
    of = np.repeat(np.arange(texts), np.diff(first))
    tokens = sorted_within(words >> np.uint64(16), of, texts)
    begin = np.flatnonzero(np.append(True, (tokens[1:] != tokens[:-1]) | (of[1:] != of[:-1]))[: len(tokens)])
    counts = np.diff(np.append(begin, len(tokens)))
    noise, of = mix(tokens[begin]), of[begin]
    length = np.sqrt(np.maximum(np.bincount(of, counts.astype(float) ** 2, texts), 1))
    steps = [np.bincount(of, np.where((noise >> np.uint64(k)) & np.uint64(1), counts, -counts), texts) for k in range(DIMENSIONS)]
    scaled = np.stack(steps, axis=1) / length[:, None]
    # A logistic curve spreads the sums about evenly over the cube.
    return hilbert_keys(np.minimum((1 << BITS) / (1 + np.exp(-1.7 * scaled)), (1 << BITS) - 1), BITS)


class WordTokens:
    """Token ids of words by a tokenizer that parts words at white space and lower-cases them, each word encoded once.

    Special tokens in a text are found as written, so only texts that may have one keep their capitals. Known words are kept between batches of a Python worker, up to a fixed number of them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.words, self.begin, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, with `end` after each; where each text begins; and the texts' curve keys."""
        found = spans(data, offsets, NOT_SPACE)
        hashes = found.hashes()
        places = curve_keys(hashes, found.first)
        raw = found.data.tobytes()
        if any(token in raw for token in self.special):
            found = spans(data, offsets, NOT_SPACE, lower=False)
            hashes, raw = found.hashes(), found.data.tobytes()
        distinct, at, turn = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.words) > _MOST_KNOWN:
            self.clear()
        spot = np.searchsorted(self.words, distinct)
        missing = np.flatnonzero(np.append(self.words, np.uint64(0))[spot] != distinct)
        if len(missing):
            place = at[missing]
            texts = [raw[a:b].decode() for a, b in zip(found.starts[place].tolist(), found.ends[place].tolist())]
            new = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes = np.array([len(x) for x in new], dtype=np.int64)
            begin = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in new for i in x), np.uint32, int(sizes.sum()))])
            self.words, self.begin, self.sizes = (np.insert(a, spot[missing], b) for a, b in (
                (self.words, distinct[missing]), (self.begin, begin), (self.sizes, sizes)))
            spot = np.searchsorted(self.words, distinct)
        sizes, begin = self.sizes[spot][turn], self.begin[spot][turn]
        # One more id stands after each text.
        total = np.concatenate([[0], np.cumsum(sizes)])
        first = total[found.first] + np.arange(len(found.first))
        ids = np.full(first[-1], end, dtype=np.uint32)
        source = np.arange(total[-1]) + np.repeat(begin - total[:-1], sizes)
        marks = np.ones(len(ids), dtype=bool)
        marks[first[1:] - 1] = False
        ids[marks] = self.ids[source]
        return ids, first, places


def tokenizer(path: str) -> WordTokens:
    if path not in _KNOWN:
        _KNOWN[path] = WordTokens(path)
    return _KNOWN[path]


def tokenized(docs: DataFrame, tokenizer_path: str, end: int = 1) -> DataFrame:
    """doc_id, ids (little-endian 32-bit numbers, `end` last) and the place on the curve of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizer(tokenizer_path)
        for batch in batches:
            for low, high, data, offsets in slices(batch.column("text")):
                ids, first, keys = known.encode(data, offsets, end)
                raw, ends = ids.tobytes(), (first * 4).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary()), pa.array(keys)],
                    names=["doc_id", "ids", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, place long")


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def packed(docs: DataFrame, tokenizer_path: str, length: int = 2048, end: int = 1) -> DataFrame:
    """All documents cut into pieces that fill sequences of `length` tokens, neighbours on the curve together.

    ``docs`` has doc_id (an integer) and text; other columns are ignored and a null text is empty, so it has
    the end token only. Returns a row for each piece: the ids, where it starts in its document and where in its
    sequence. Each range of the curve fills its own sequences; its last tokens make shorter ones whose lengths
    are powers of two, so nothing is padded. Equal texts and repeated doc_ids are packed like any others.
    """
    ready = stored(tokenized(docs, tokenizer_path, end), "document-tokens")
    # Equal keys, as copies have, still part into ranges by their ids and lengths.
    order = ["place", "doc_id", F.xxhash64("ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, waiting, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                start, tokens = 0, len(ids) // 4
                while start < tokens:
                    take = min(length - held, tokens - start)
                    waiting.append((doc, start, take, ids[4 * start : 4 * (start + take)], tokens))
                    start, held = start + take, held + take
                    if held == length:
                        yield sequence_rows(waiting, sequence)
                        sequence, waiting, held = sequence + 1, [], 0
        for part in powers_of_two(waiting):
            yield sequence_rows(part, sequence)
            sequence += 1

    return (ready.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids").mapInArrow(run, PIECES))


def sequence_rows(pieces: list[tuple], sequence: int) -> pa.RecordBatch:
    doc, start, size, ids, tokens = zip(*pieces)
    longs = [pa.array(x, pa.int64()) for x in (doc, start, size)]
    return pa.RecordBatch.from_arrays([*longs, pa.array(ids, pa.binary()), pa.array(tokens, pa.int64()), pa.array([sequence] * len(doc), pa.int64()),
                                       pa.array(np.cumsum(size) - size, pa.int64())],
                                      names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def powers_of_two(pieces: list[tuple]) -> Iterator[list[tuple]]:
    """The pieces of an unfinished sequence, cut into sequences whose lengths are powers of two."""
    left, pieces = sum(p[2] for p in pieces), pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left, part = left - room, []
        while room:
            doc, start, size, ids, tokens = pieces.pop()
            take = min(size, room)
            part.append((doc, start, take, ids[: 4 * take], tokens))
            if take < size:
                pieces.append((doc, start + take, size - take, ids[4 * take :], tokens))
            room -= take
        yield part


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece."""
    pieces = packed(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
