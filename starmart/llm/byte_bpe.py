"""Byte-level BPE: whole texts to token ids and back, with a sentencepiece model built from a rank file.

The rank file (one base64 byte string and its rank per line) is turned into a
sentencepiece BPE model: every byte becomes one private character, every
vocabulary entry one piece, and a piece's score is its negative rank, so
sentencepiece merges pairs in exactly the order of the ranks.  Nothing is
normalised.  Decoding looks each id up in the inverse mapping.

Token ids travel as binary columns of little-endian unsigned 32-bit integers,
a fifth of the size of an array of longs.  A NULL text encodes like an empty
one, to no ids.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from starmart.llm.workers import text_function

# Splits a text into the pieces that are encoded separately; merges never cross them.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

FIRST_CHAR = 0x100  # byte b is written as the character FIRST_CHAR + b
CACHED_PIECES = 300_000  # pre-tokens remembered per worker
CACHED_LENGTH = 48  # longer pre-tokens are rare and not remembered


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def build_model(ranks: dict[bytes, int]) -> bytes:
    """The serialised sentencepiece model whose piece ids are the ranks."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    model = model_pb2.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece="".join(chr(FIRST_CHAR + b) for b in token), score=-float(rank), type=1)
    model.pieces.add(piece="<unk>", score=0.0, type=2)
    model.trainer_spec.model_type = 2
    model.trainer_spec.unk_id = len(ranks)
    model.trainer_spec.vocab_size = len(ranks) + 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encodes and decodes single texts with a serialised model."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT).findall
        self.chars = {b: chr(FIRST_CHAR + b) for b in range(256)}
        self.seen: dict[str, bytes] = {}
        self.bytes_of = [
            bytes(ord(c) - FIRST_CHAR for c in self.pieces.id_to_piece(i))
            for i in range(self.pieces.get_piece_size() - 1)
        ]

    def encode(self, text: str) -> bytes:
        tokens = self.split(text)
        seen = self.seen
        new = [t for t in set(tokens) if t not in seen]
        if len(seen) + len(new) > CACHED_PIECES:
            seen.clear()
            new = list(set(tokens))
        spelled = [t.encode().decode("latin-1").translate(self.chars) for t in new]
        for token, ids in zip(new, self.pieces.encode(spelled, num_threads=1)):
            seen[token] = np.array(ids, "<u4").tobytes()
        packed = b"".join(map(seen.__getitem__, tokens))
        for token in new:
            if len(token) > CACHED_LENGTH:
                del seen[token]
        return packed

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def encode_and_decode(self, text: str) -> tuple[bytes, bytes]:
        packed = self.encode(text)
        return packed, self.decode(packed)


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    """One Codec per worker process, kept between tasks."""
    return Codec(model)


class BpeColumns:
    """Column functions of one vocabulary; the model (about 1 MB) is broadcast once."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        model = spark.sparkContext.broadcast(build_model(read_ranks(ranks_path)))
        self._encode = text_function(lambda text: codec(model.value).encode(text or ""), "binary")
        self._decode = text_function(lambda ids: codec(model.value).decode(ids or b""), "binary")
        self._both = text_function(
            lambda text: codec(model.value).encode_and_decode(text or ""), "token_ids binary, decoded binary"
        )

    def encode(self, text: Column) -> Column:
        """Packed token ids of each whole text."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed token ids stand for."""
        return self._decode(ids)

    def encode_and_decode(self, text: Column) -> Column:
        """Packed token ids of each whole text and the bytes they decode to; encodes every text once."""
        return self._both(text)


def token_count(ids: Column) -> Column:
    """How many ids a packed column value holds."""
    return (F.length(ids) / 4).cast("long")


def encode_and_check(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Adds ``token_ids``, ``n_tokens`` and ``decoded`` (the bytes the ids decode to) to documents.

    Columns of these names in the input are replaced; all others are kept.
    """
    others = [c for c in docs.columns if c not in ("token_ids", "n_tokens", "decoded")]
    both = BpeColumns(docs.sparkSession, ranks_path).encode_and_decode(F.col(text)).alias("_coded")
    coded = docs.select(F.struct(*others).alias("_row"), both).select("_row.*", "_coded.*")
    return coded.withColumn("n_tokens", token_count(F.col("token_ids")))
