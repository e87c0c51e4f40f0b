"""Packing of tokenised documents into training sequences, in their given order.

Each task lays the ids of its documents end to end and chooses the cuts between sequences
by dynamic programming: the cost of a cut is the padding of the sequence it closes plus a
penalty for what it truncates, nothing at the end of a document, little at the end of a
sentence, more inside one. A monotone queue holds the only cuts that can still open the
best next sequence, so each candidate is handled once.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.llm.arrow_text import slices
from fieldline.llm.byte_pairs import byte_encoder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Penalties of a cut, in tokens of padding that it is worth.
SENTENCE_CUT, INNER_CUT = 4, 24
#: Inside sentences, every so many tokens may be a cut.
INNER_STEP = 32
#: Tokens over which cuts are chosen at once.
BLOCK_TOKENS = 1 << 18


def choose_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """The cheapest cuts that part 0..places[-1] into sequences of at most ``size`` tokens.

    ``places`` are the candidate cuts in order, from 0 to the end, at most ``size`` apart.
    Returns those chosen, both ends included. Among equal costs the earlier cut wins.
    """
    places, penalties = places.tolist(), penalties.tolist()
    best, origin, queue = [0] * len(places), [0] * len(places), deque([(0, 0, 0)])
    for j in range(1, len(places)):
        at = places[j]
        while queue[0][1] < at - size:
            queue.popleft()
        lowest, _, i = queue[0]
        # best[i] + (size - (at - places[i])): the padding of the sequence from i to j
        best[j] = cost = lowest + size - at + penalties[j]
        origin[j] = i
        opened = cost + at
        while queue and queue[-1][0] > opened:
            queue.pop()
        queue.append((opened, at, j))
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(origin[cuts[-1]])
    return [places[i] for i in reversed(cuts)]


def _candidates(ids: np.ndarray, ends: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[::INNER_STEP] = INNER_CUT
    penalty[1:][sentence[ids]] = SENTENCE_CUT
    penalty[ends] = 0
    penalty[[0, -1]] = 0
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def _last_cuts(start: int, stop: int, size: int) -> list[int]:
    """Cuts of the last, partly filled sequence into lengths that are powers of two.

    Such lengths need no padding; they are taken when that outweighs the extra cuts.
    """
    rest = stop - start
    bits = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    if size - rest <= INNER_CUT * (len(bits) - 1):
        return [start, stop]
    return [start, *(start + int(x) for x in np.cumsum(bits))]


class Packer:
    """Packs one stream of documents, a block of tokens at a time."""

    def __init__(self, size: int, sentence: np.ndarray, first_sequence: int):
        self.size, self.sentence, self.sequence = size, sentence, first_sequence
        self.docs: list[tuple[object, int, np.ndarray, int]] = []  # key, start, ids from there, all its tokens
        self.held = 0

    def add(self, key: object, ids: np.ndarray) -> None:
        self.docs.append((key, 0, ids, len(ids)))
        self.held += len(ids)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces (key, start, ids, doc_tokens, sequence, offset); all but the last sequence,
        which stays for the next block unless this is the last one."""
        if not self.held:
            return
        ids = np.concatenate([d[2] for d in self.docs])
        ends = np.cumsum([len(d[2]) for d in self.docs])
        cuts = choose_cuts(*_candidates(ids, ends, self.sentence), self.size)
        cuts = cuts[:-2] + _last_cuts(cuts[-2], cuts[-1], self.size) if last else cuts[:-1]
        i, done = 0, 0  # the document that the next piece is from, and where that piece starts
        for start, stop in zip(cuts, cuts[1:], strict=False):
            while done < stop:
                key, begin, own, total = self.docs[i]
                base = ends[i] - len(own)
                upto = min(stop, int(ends[i]))
                yield key, begin + done - base, own[done - base : upto - base], total, self.sequence, done - start
                done = upto
                i += done == ends[i]
            self.sequence += 1
        if i < len(self.docs):
            key, begin, own, total = self.docs[i]
            skip = done - (ends[i] - len(own))
            self.docs = [(key, begin + skip, own[skip:], total), *self.docs[i + 1 :]]
        else:
            self.docs = []
        self.held -= done


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    key_col: str = "doc_id",
    text_col: str = "text",
    size: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``size`` tokens.

    Columns: the key; start, the document's tokens before the piece; length; token_ids as
    little-endian unsigned 32-bit numbers; doc_tokens; sequence_id; offset, the piece's place
    in the sequence. A document is its text's ids and the id 1 after them, so null and empty
    texts are that id alone. Every id lies in exactly one piece and the rows' order within
    an input split is kept. Repeated rows are packed each; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    rows = docs.select(F.col(f"`{key_col}`"), F.col(f"`{text_col}`").cast("string"))
    key = rows.schema[0]
    schema = (
        f"`{key.name}` {key.dataType.simpleString()}, start BIGINT, length BIGINT, token_ids BINARY, "
        "doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT"
    )
    names = [key.name, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    ending = np.array([END_OF_DOCUMENT], np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(tokenizer)
        packer = Packer(size, encode.sentence_ends(), TaskContext.get().partitionId() << 33)
        kind = None

        def packed(last: bool) -> pa.RecordBatch:
            keys, starts, ids, totals, sequences, offsets = zip(*packer.pack(last), strict=True) or [()] * 6
            numbers = [starts, [len(x) for x in ids], [x.astype("<u4").tobytes() for x in ids], totals, sequences, offsets]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(v, t) for v, t in zip(numbers, kinds, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(keys, kind), *columns], names=names)

        for batch in batches:
            kind = batch.column(0).type
            for start, stop in slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                for k, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    packer.add(k, np.concatenate([encode(text or ""), ending]))
                    if packer.held >= BLOCK_TOKENS:
                        yield packed(last=False)
        if packer.held:
            yield packed(last=True)

    return rows.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum."""
    return pack_report(spark.read.parquet(f"{data_dir}/documents.parquet"))


def pack_report(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` packed with the byte-level tokenizer, ids as checksums."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", ids, "doc_tokens", "sequence_id", "offset")
