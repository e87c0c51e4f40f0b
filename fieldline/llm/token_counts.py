"""Token counts of whole texts with a sentencepiece model.

An ordinary text is encoded in one call. A huge one is encoded in overlapping chunks whose
pieces are laid out by byte offset. Two neighbouring chunks are spliced at a boundary that
both show and that the vocabulary proves stable: no piece holds the two characters on its
sides next to each other, so no merge can ever cross it, whatever stands further away. When
an overlap holds no such boundary it is widened, up to the whole text if need be.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.llm.arrow_text import map_texts, text_bytes

CHUNK_BYTES = 32 * 1024
OVERLAP_BYTES = 256
TOKEN_LIMIT = 4096
#: Texts given to the encoder at once.
ENCODE_ROWS = 64


class SplicingEncoder:
    """Encodes texts of any length with one sentencepiece model, in bounded chunks."""

    def __init__(self, model: bytes, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        plain = [
            not (self.pieces.is_control(i) or self.pieces.is_unknown(i) or self.pieces.is_byte(i))
            for i in range(len(names))
        ]
        # A space is one byte in the text, though its sign in the vocabulary has three.
        self.widths = np.array(
            [len(n.replace("▁", " ").encode()) if p else 1 for n, p in zip(names, plain, strict=True)]
        )
        self.joined = {n[i : i + 2] for n, p in zip(names, plain, strict=True) if p for i in range(len(n) - 1)}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, without begin, end or other added tokens."""
        counts = [0] * len(texts)
        short = [i for i, t in enumerate(texts) if len(t) <= self.chunk]
        for at in range(0, len(short), ENCODE_ROWS):
            rows = short[at : at + ENCODE_ROWS]
            for i, ids in zip(rows, self.pieces.encode([texts[i] for i in rows], num_threads=1), strict=True):
                counts[i] = len(ids)
        for i, text in enumerate(texts):
            if len(text) > self.chunk:
                counts[i] = len(self.encode_long(text))
        return counts

    def encode_long(self, text: str) -> np.ndarray:
        """The ids of a text of any length, equal to those of encoding it in one call."""
        data = text.replace("▁", " ").encode()
        size, proven, found = len(data), -1, []  # up to where the ids are final
        stop = self._char_start(data, min(size, self.chunk))
        left = self._lay_out(data, 0, stop)
        while left is not None and stop < size:
            # What could not be spliced yet is encoded again, so the next chunk grows with it.
            grown = max(self.chunk, stop - max(proven, 0))
            reach, further = self.overlap, self._char_start(data, min(size, stop + grown))
            # One character early: the space that the encoder adds cannot reach past the stable boundary.
            first = max(0, self._char_start(data, proven - 1))
            while True:
                start = max(first, self._char_start(data, max(0, stop - reach)))
                right = self._lay_out(data, start, further)
                cut = None if right is None else self._splice(data, left[1], right[1], max(start, proven), stop)
                if cut is not None or right is None or start == first:
                    break
                reach *= 2
            if right is not None and cut is not None:
                found.append(left[0][(left[1] > proven) & (left[1] <= cut)])
                proven = cut
            left, stop = right, further
        if left is None:  # the model rewrites characters, so offsets cannot be followed
            return np.array(self.pieces.encode(text))
        found.append(left[0][left[1] > proven])
        return np.concatenate(found)

    @staticmethod
    def _char_start(data: bytes, at: int) -> int:
        while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
            at -= 1
        return at

    def _lay_out(self, data: bytes, start: int, stop: int) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a chunk and the offset in the text at which each ends."""
        ids = np.array(self.pieces.encode(data[start:stop].decode()), np.int64)
        ends = start - 1 + np.cumsum(self.widths[ids])  # the encoder puts a space before the chunk
        return (ids, ends) if len(ids) and ends[-1] == stop else None

    def _splice(self, data: bytes, left: np.ndarray, right: np.ndarray, low: int, high: int) -> int | None:
        common = np.intersect1d(left, right)
        common = common[(common > low) & (common < high)]
        for at in common[np.argsort(np.abs(common - (low + high) // 2), kind="stable")]:
            before = data[self._char_start(data, at - 1) : at]
            after = data[at : at + 4].decode(errors="ignore")[:1]
            if after and (before.decode(errors="replace") + after).replace(" ", "▁") not in self.joined:
                if data[at] & 0xC0 != 0x80:
                    return int(at)
        return None


def count_tokens(
    docs: DataFrame,
    model_file: str,
    keep: tuple[str, ...] = ("doc_id",),
    text_col: str = "text",
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """``keep`` plus n_bytes, n_tokens and over_limit (n_tokens > limit) per row.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows are counted each; columns
    not in ``keep`` are ignored, whatever their names. The model file is read once here and
    sent to the tasks, so executors need no copy of it.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def make():
        encoder = SplicingEncoder(model)

        def step(texts: pa.Array) -> list[pa.Array]:
            sizes = np.diff(text_bytes(texts)[1])
            counts = np.array(encoder.count([t or "" for t in texts.to_pylist()]), np.int64)
            return [pa.array(sizes), pa.array(counts), pa.array(counts > limit)]

        return step

    return map_texts(docs, keep, text_col, make, "n_bytes BIGINT, n_tokens BIGINT, over_limit BOOLEAN")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, to plan context lengths and cost."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.col("text"))
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
