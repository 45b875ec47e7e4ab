"""Byte-level BPE encoding and decoding of whole tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from ctrkit.llm.merges import PieceEncoder, decode_stream, read_ranks
from ctrkit.llm.rows import map_column, map_texts
from ctrkit.llm.units import UnitCache

_ENCODERS: dict[tuple[str, str], tuple[UnitCache, dict[int, bytes]]] = {}


def _encoder(ranks_path: str, pattern: str) -> tuple[UnitCache, dict[int, bytes]]:
    """The encoder for a rank file and the bytes of its tokens, one per worker process."""
    if (ranks_path, pattern) not in _ENCODERS:
        with open(ranks_path, "rb") as lines:
            encoder = PieceEncoder(read_ranks(lines), pattern)
        _ENCODERS[ranks_path, pattern] = (UnitCache(lambda units: list(map(encoder.encode, units))),
                                          encoder.transducer.tokens)
    return _ENCODERS[ranks_path, pattern]


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: id and ``ids``. Matches of the split pattern are encoded
    each by itself, without special tokens. The pattern must not match from a
    character into white space after it. Null texts count as empty and have no ids."""
    def make():
        cache, _ = _encoder(ranks_path, pattern)
        return lambda texts: [(ids,) for ids in cache.ids_of(texts)]

    return map_texts(docs, make, "ids array<int>", id_col, text_col)


def encode_and_decode(docs: DataFrame, ranks_path: str, pattern: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """As ``encode_documents``, with ``decoded_sha256``: the digest of the text that the
    ids decode to, as a proof. Both steps share a worker and its tables."""
    def make():
        cache, tokens = _encoder(ranks_path, pattern)

        def digest(ids):
            found = hashlib.sha256()
            for part in decode_stream(ids.tolist(), tokens):
                found.update(part.encode())
            return found.hexdigest()

        return lambda texts: [(ids, digest(ids)) for ids in cache.ids_of(texts)]

    return map_texts(docs, make, "ids array<int>, decoded_sha256 string", id_col, text_col)


def decode_documents(encoded: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """The frame with ``text`` in place of the ids. Null ids give an empty text."""
    def make():
        with open(ranks_path, "rb") as lines:
            tokens = {rank: token for token, rank in read_ranks(lines).items()}
        return lambda rows: [("".join(decode_stream([] if ids is None else ids.tolist(), tokens)),) for ids in rows]

    return map_column(encoded, ids_col, make, "text string")
