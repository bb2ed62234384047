"""Byte-level BPE encoding and decoding with a SentencePiece model made from the vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shelfscan.llm.common import ChunkCache, packed_ids, sliced

#: How text is cut before encoding: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Each byte stands as one letter in the SentencePiece model; none of them is white space or a control.
BYTE_LETTERS = [chr(0x4E00 + b) for b in range(256)]


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised SentencePiece BPE model that merges like the ranks do.

    Piece 0 is the unknown piece, which bytes never need; the token of rank r is
    piece r + 1 with score -r. Text is not normalised.
    """
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.unk_id = 0
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0.0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        model.pieces.add(piece="".join(map(BYTE_LETTERS.__getitem__, token)), score=-float(rank),
                         type=pb.ModelProto.SentencePiece.NORMAL)
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts to token ids and back.

    ``vocabulary``: lines of a base64 token and its rank, ranks 0, 1, 2 and so on.
    """

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN):
        import sentencepiece

        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        self.tokens = sorted(self.ranks, key=self.ranks.__getitem__)
        if [self.ranks[t] for t in self.tokens] != list(range(len(self.tokens))):
            raise ValueError("the vocabulary's ranks must run from 0 without gaps")
        self._model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.ranks))
        self._split = regex.compile(pattern)
        self._gap = regex.compile(r"^\s| \s")
        self._chunks = ChunkCache(self._encode_chunks, 250_000)
        self._pieces = ChunkCache(self._encode_pieces, 250_000)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        raw = [p.encode("utf-8") for p in pieces]
        ids = self._model.encode(["".join(map(BYTE_LETTERS.__getitem__, r)) for r in raw], num_threads=1)
        known = self.ranks.get  # a piece that is a token itself is that token
        return [packed_ids([i - 1 for i in own] if (whole := known(r)) is None else [whole])
                for r, own in zip(raw, ids)]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        return self._pieces.ids([self._split.findall(c) for c in chunks])

    def _cut(self, text: str) -> list[str]:
        """Chunks that encode apart: at each space before a word, unless white space runs on there."""
        if self._gap.search(text):
            return self._split.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return self._chunks.ids([self._cut(t) for t in texts])

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def _codec(vocabulary: bytes) -> ByteBpe:
    return ByteBpe(vocabulary)


def _encode_batches(batches: Iterator[pa.RecordBatch], vocabulary: bytes) -> Iterator[pa.RecordBatch]:
    codec = _codec(vocabulary)
    for batch in sliced(batches, 250):
        ids = codec.encode([t or "" for t in batch.column("text").to_pylist()])
        yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """(doc_id, ids binary): the token ids of every whole text. A null text counts as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(_encode_batches, vocabulary=vocabulary),
                                                    f"doc_id {kind}, ids binary")


def _decode_batches(batches: Iterator[pa.RecordBatch], vocabulary: bytes) -> Iterator[pa.RecordBatch]:
    codec = _codec(vocabulary)
    for batch in sliced(batches, 250):
        texts = [None if i is None else codec.decode(i) for i in batch.column("ids").to_pylist()]
        yield pa.record_batch([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.binary())],
                              ["doc_id", "ids", "decoded"])


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """(doc_id, ids, decoded binary): the bytes that each row's ids stand for; null for null ids."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decode_batches, vocabulary=vocabulary),
                                                      f"doc_id {kind}, ids binary, decoded binary")
