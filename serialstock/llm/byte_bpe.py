"""Byte-level BPE encoding and decoding on a sentencepiece model built from a rank vocabulary.

A rank vocabulary lists byte strings in the order in which they were merged.
``sentencepiece_model`` serialises it as a sentencepiece BPE model: each byte
becomes one character, each entry a piece scored by its negative rank, so the
best-scored merge is the earliest one, and normalisation is off. Texts are split
into pre-tokens first and every pre-token is encoded by itself; decoding maps ids
back to their bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstock.llm.texts import map_texts, read_table

# The pre-token pattern that the vocabulary was made with.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
FIRST_CHARACTER = 0x100  # byte b is written as the character FIRST_CHARACTER + b
REMEMBERED = 200_000  # pre-tokens whose ids a worker keeps

# Field numbers and values of sentencepiece's model format.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE, TYPE_UNKNOWN = 1, 2, 3, 2
MODEL_TYPE, MODEL_TYPE_BPE, UNKNOWN_ID, BEGIN_ID, END_ID, PAD_ID = 3, 2, 40, 41, 42, 43
NORMALIZER_NAME, DUMMY_PREFIX, REMOVE_SPACES, ESCAPE_SPACES = 1, 3, 4, 5


def read_vocabulary(path: str) -> list[bytes]:
    """Byte strings of a ``.tiktoken`` rank file, by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _characters(data: bytes) -> str:
    return "".join(chr(FIRST_CHARACTER + byte) for byte in data)


def _number(value: int) -> bytes:
    """A protocol-buffer varint; negative numbers take 64 bits."""
    value &= (1 << 64) - 1
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return _number(number << 3 | 2) + _number(len(value)) + value
    if isinstance(value, float):
        return _number(number << 3 | 5) + struct.pack("<f", value)
    return _number(number << 3) + _number(value)


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the vocabulary's ranks."""
    pieces = [_field(PIECE_TEXT, _characters(piece).encode()) + _field(PIECE_SCORE, -float(rank))
              for rank, piece in enumerate(vocabulary)]
    pieces.append(_field(PIECE_TEXT, b"<unk>") + _field(PIECE_TYPE, TYPE_UNKNOWN))
    trainer = (_field(MODEL_TYPE, MODEL_TYPE_BPE) + _field(UNKNOWN_ID, len(vocabulary))
               + _field(BEGIN_ID, -1) + _field(END_ID, -1) + _field(PAD_ID, -1))
    normalizer = (_field(NORMALIZER_NAME, b"identity") + _field(DUMMY_PREFIX, 0)
                  + _field(REMOVE_SPACES, 0) + _field(ESCAPE_SPACES, 0))
    return (b"".join(_field(PIECES, piece) for piece in pieces)
            + _field(TRAINER, trainer) + _field(NORMALIZER, normalizer))


class Encoder(dict):
    """Pre-token to ids, as little-endian 32-bit numbers; pre-tokens met before are remembered."""

    def __init__(self, vocabulary: list[bytes]):
        super().__init__()
        self.ranks = {piece: rank for rank, piece in enumerate(vocabulary)}
        self.model = sentencepiece.SentencePieceProcessor(
            model_proto=sentencepiece_model(vocabulary))

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        rank = self.ranks.get(data)
        ids = self.model.encode(_characters(data)) if rank is None else [rank]
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = np.array(ids, "<u4").tobytes()
        return self[word]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, SPLIT.findall(text)))


@lru_cache(maxsize=1)
def _encoder(vocabulary: tuple[bytes, ...]) -> Encoder:
    return Encoder(list(vocabulary))


def encode_texts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """(doc_id, tokens, n_tokens): ids of each whole text, without special tokens.

    ``tokens`` holds the ids as little-endian unsigned 32-bit numbers, as
    training loaders map them. ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored. A null or empty text has no tokens; repeated rows are
    each returned; bytes that aren't UTF-8 count as U+FFFD.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def run(texts: list[bytes]) -> list[pa.Array]:
        encoder = _encoder(shared.value)
        tokens = [encoder.encode(text.decode(errors="replace")) for text in texts]
        return [pa.array(tokens, pa.binary()),
                pa.array([len(ids) // 4 for ids in tokens], pa.int64())]

    return map_texts(docs, ["doc_id"], "text", run, "doc_id long, tokens binary, n_tokens long")


def decode_tokens(encoded: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``encoded`` (doc_id, tokens, n_tokens) with the column ``decoded``: the tokens' bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def run(batches):
        piece = shared.value.__getitem__
        for batch in batches:
            decoded = [b"".join(map(piece, np.frombuffer(ids or b"", "<u4").tolist()))
                       for ids in batch.column("tokens").to_pylist()]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    return (encoded.select("doc_id", "tokens", "n_tokens")
            .mapInArrow(run, "doc_id long, tokens binary, n_tokens long, decoded binary"))


def default_vocabulary(folder: str | None = None) -> list[bytes]:
    """The multilingual rank vocabulary in ``folder``, or else in the folder TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every stored document's token ids and of the text decoded from them."""
    vocabulary = default_vocabulary()
    encoded = encode_texts(read_table(spark, root, "documents"), vocabulary)
    return decode_tokens(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
