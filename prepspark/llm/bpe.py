"""Byte-level BPE with the tiktoken library and a local rank file.

A text's token ids are stored as one binary value of little-endian uint32s, the layout that training loaders
memory-map. Decoding returns raw bytes, because a token sequence may start or end inside a multi-byte character.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from prepspark.llm.texts import nondeterministic_arrow_udf, sanitize_utf8

# The pre-tokenisation pattern of the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# SPLIT_PATTERN never matches or looks ahead across a transition from non-whitespace to whitespace.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")
_BATCH_ROWS = 256


@dataclass(frozen=True)
class Ranks:
    """Contents of a rank file: one line per token, with its base64-encoded bytes and its id.

    The file is read on the driver and shipped with the tasks. Texts longer than `chunk_chars`
    characters are encoded in chunks, which produces the same ids.
    """

    content: bytes
    chunk_chars: int = 2**16

    @classmethod
    def load(cls, path: str | Path, chunk_chars: int = 2**16) -> Ranks:
        return cls(Path(path).read_bytes(), chunk_chars)


class _Codec:
    def __init__(self, ranks: Ranks) -> None:
        fields = ranks.content.split()
        self._ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        self._chunk_chars = ranks.chunk_chars
        self._splitting = self._encoding(SPLIT_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _not_splitting(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def encode(self, text: str) -> bytes:
        return b"".join(
            encoding.encode_to_numpy(chunk, disallowed_special=())
            .astype("<u4")
            .tobytes()
            for encoding, chunk in self._parts(text)
        )

    def decode(self, ids: bytes) -> bytes | None:
        try:
            return self._splitting.decode_bytes(np.frombuffer(ids, "<u4").tolist())
        except (KeyError, ValueError):
            return None

    def _parts(self, text: str) -> Iterator[tuple[tiktoken.Encoding, str]]:
        """Split text at safe boundaries. Oversized chunks are pre-tokenised, as they overflow tiktoken's matcher."""
        start = 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY.search(text, start + self._chunk_chars)
            end = boundary.start() if boundary else len(text)
            if end - start <= 2 * self._chunk_chars:
                yield self._splitting, text[start:end]
            else:
                yield from (
                    (self._not_splitting, match[0])
                    for match in regex.finditer(SPLIT_PATTERN, text[start:end])
                )
            start = end


def encode(text: Column | str, ranks: Ranks) -> Column:
    """Encode each text as token ids, without truncation. Equal texts get equal ids; other columns are unaffected.

    Null and empty texts produce no ids, and special-token strings are encoded as ordinary text.
    """
    return _make_codec_udf(
        lambda codec, value: codec.encode(value or ""), ranks, pa.binary()
    )(sanitize_utf8(text))


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode token ids to bytes. Returns null if the value is null, truncated or contains an unknown id."""
    return _make_codec_udf(
        lambda codec, value: None if value is None else codec.decode(value),
        ranks,
        pa.binary(),
    )(ids)


def encode_and_decode(text: Column | str, ranks: Ranks) -> Column:
    """Return a struct of the `ids` from `encode` and their `decoded` bytes, computed in one Python worker."""

    def round_trip(codec: _Codec, value: str | None) -> tuple[bytes, bytes | None]:
        ids = codec.encode(value or "")
        return ids, codec.decode(ids)

    return _make_codec_udf(
        round_trip, ranks, pa.struct({"ids": pa.binary(), "decoded": pa.binary()})
    )(sanitize_utf8(text))


def _make_codec_udf(
    func: Callable[[_Codec, Any], Any], ranks: Ranks, out_type: pa.DataType
) -> Callable[..., Column]:
    """Create a UDF that builds the codec once per task. It yields small batches, as output is larger than input."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(ranks)
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                sub_batch = batch[start : start + _BATCH_ROWS]
                yield pa.array(
                    [func(codec, value) for value in sub_batch.to_pylist()], out_type
                )

    return nondeterministic_arrow_udf(
        process_batches, from_arrow_type(out_type).simpleString()
    )
