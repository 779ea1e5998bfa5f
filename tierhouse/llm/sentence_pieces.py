"""Encode text to token ids and decode ids back to text with a SentencePiece BPE model.

Results match the `sentencepiece` library, which is only used to load the model file. The vocabulary is
serialized with the tasks, so only the Spark driver needs that file. Each operator is one pass with no shuffle.
Ids are stored as little-endian unsigned 32-bit integers, the same format used by sequence packing.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tierhouse.functions.names import column
from tierhouse.llm.frames import pack_columns, unpack_columns
from tierhouse.llm.prefix_table import PrefixTable
from tierhouse.llm.tasks import Columns, vectorized_column
from tierhouse.llm.vectorized import to_binary_array, flatten_binary

# SentencePiece's whitespace marker.
SPACE = "▁"

_ID_DTYPE = np.dtype("<u4")
_ENCODED = "ids binary, n_tokens bigint"
_DECODED = "decoded string"

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")

# Text that unsupported model settings would alter: irregular whitespace, uppercase, a ligature,
# a combining accent and an unassigned code point.
_PROBE_TEXT = "  Two\tWords \ufb01 e\u0301 \U000effff\n "


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: regular `pieces` as (text, id, score), special token ids, and each id's decoded bytes."""

    pieces: tuple[tuple[str, int, float], ...]
    byte_ids: tuple[int, ...]
    begin_id: int
    end_id: int
    spellings: tuple[bytes, ...]

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE model that uses byte fallback, no normalisation and a dummy prefix space.

        Other models are rejected: a probe text plus the first 1,000 pieces must encode exactly as in the library.
        """
        processor = SentencePieceProcessor(model_file=path)
        pieces = []
        byte_ids = {}
        token_bytes = []
        for id_, piece in enumerate(
            processor.id_to_piece(list(range(processor.get_piece_size())))
        ):
            if processor.is_byte(id_):
                token_bytes.append(bytes.fromhex(piece[3:5]))
                byte_ids[token_bytes[-1]] = id_
            elif processor.is_control(id_) or processor.is_unknown(id_):
                token_bytes.append(processor.decode([id_]).encode())
            else:
                pieces.append(
                    (piece.replace(SPACE, " "), id_, processor.get_score(id_))
                )
                token_bytes.append(pieces[-1][0].encode())
        ids_by_byte = tuple(id_ for _, id_ in sorted(byte_ids.items()))
        model = cls(
            tuple(pieces),
            ids_by_byte,
            processor.bos_id(),
            processor.eos_id(),
            tuple(token_bytes),
        )

        probe = _PROBE_TEXT + "".join(piece for piece, _, _ in pieces[:1000])
        expected = np.array(processor.encode(probe), _ID_DTYPE).tobytes()
        has_special_ids = (
            len(ids_by_byte) == 256 and min(model.begin_id, model.end_id) >= 0
        )
        if (
            not has_special_ids
            or _get_codec(model).encode(pa.array([probe]), framed=False)[0].as_py()
            != expected
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that leaves text as it is"
            )
        return model


def encode_texts(
    docs: DataFrame, model: PieceModel, *, framed: bool = True, text: str = "text"
) -> DataFrame:
    """Tokenize each text, adding `ids` and the token count `n_tokens`. If `framed`, include BOS and EOS tokens.

    Out-of-vocabulary characters fall back to bytes, and special token strings are encoded as plain text.
    Rows are independent, so duplicates and nulls in other columns pass through. Null text is treated as empty and
    produces no content tokens. Long text is encoded in full, in linear time even if it is a single word. Empty
    input returns no rows. Existing `ids` and `n_tokens` columns are overwritten.
    """
    return _add_computed_columns(
        docs, text, lambda texts: _encode_batch(texts, model, framed), _ENCODED
    )


def decode_ids(df: DataFrame, model: PieceModel, *, ids: str = "ids") -> DataFrame:
    """Decode token ids into a `decoded` text column. Out-of-vocabulary ids raise an error.

    BOS and EOS tokens are dropped, and each invalid UTF-8 byte becomes U+FFFD. Null ids decode to an
    empty string. Rows and columns are otherwise handled as in `encode_texts`.
    """
    return _add_computed_columns(
        df,
        ids,
        lambda encoded: {"decoded": _get_codec(model).decode(encoded)},
        _DECODED,
    )


def round_trip(
    docs: DataFrame, model: PieceModel, *, framed: bool = True, text: str = "text"
) -> DataFrame:
    """Apply `encode_texts` then `decode_ids` in the same worker, to inspect each text as a model will receive it."""

    def encode_and_decode(texts: pa.Array) -> Columns:
        encoded = _encode_batch(texts, model, framed)
        return {**encoded, "decoded": _get_codec(model).decode(encoded["ids"])}

    return _add_computed_columns(
        docs, text, encode_and_decode, f"{_ENCODED}, {_DECODED}"
    )


class Codec:
    """Encodes and decodes texts in batches. Nulls are treated as empty."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._table = PrefixTable({piece: score for piece, _, score in model.pieces})
        self._ids = np.array([0, *(id_ for _, id_, _ in model.pieces)], _ID_DTYPE)
        self._byte_ids = np.array(model.byte_ids, _ID_DTYPE)
        self._space_led = {
            id_ for piece, id_, _ in model.pieces if piece.startswith(" ")
        }
        self._spellings = pa.array(model.spellings, pa.large_binary())

    def encode(self, texts: pa.Array, framed: bool) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        prefixed_texts = [
            " " + _decode_utf8(data).replace(SPACE, " ") if data else ""
            for data in raw_texts
        ]
        ids, offsets = self._table.split(
            pa.array(prefixed_texts, pa.large_string()), self._ids, self._byte_ids
        )
        if framed:
            bos_eos_ids = np.tile(
                [self._model.begin_id, self._model.end_id], len(texts)
            )
            ids = np.insert(ids, offsets.repeat(2)[1:-1], bos_eos_ids)
            offsets = offsets + 2 * np.arange(len(offsets))
        return to_binary_array(ids, offsets * _ID_DTYPE.itemsize)

    def decode(self, encoded: pa.Array) -> list[str]:
        data, offsets = flatten_binary(encoded)
        if (offsets % _ID_DTYPE.itemsize).any():
            raise ValueError(f"each id must take {_ID_DTYPE.itemsize} bytes")
        ids = data.view(_ID_DTYPE)
        token_bytes, bounds = flatten_binary(self._spellings.take(ids))
        # BOS and EOS decode to nothing, but the bytes on either side must not combine into one character.
        breaks = bounds[1:][np.diff(bounds) == 0]
        texts = []
        for start, end in pairwise(bounds[offsets // _ID_DTYPE.itemsize].tolist()):
            has_dummy_prefix = (
                start < end
                and ids[bounds.searchsorted(start, side="right") - 1] in self._space_led
            )
            inner_breaks = breaks[
                breaks.searchsorted(start, side="right") : breaks.searchsorted(end)
            ]
            byte_ranges = pairwise([start + has_dummy_prefix, *inner_breaks, end])
            texts.append(
                "".join(
                    _decode_utf8(token_bytes[low:high].tobytes())
                    for low, high in byte_ranges
                )
            )
        return texts


@lru_cache(maxsize=1)
def _get_codec(model: PieceModel) -> Codec:
    """Return a codec cached per worker process, so tasks share the automaton and its cache of checked token pairs."""
    return Codec(model)


def _encode_batch(texts: pa.Array, model: PieceModel, framed: bool) -> Columns:
    ids = _get_codec(model).encode(texts, framed)
    return {
        "ids": ids,
        "n_tokens": np.diff(flatten_binary(ids)[1]) // _ID_DTYPE.itemsize,
    }


def _add_computed_columns(
    df: DataFrame, source: str, batch_fn: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    packed = pack_columns(
        df, added=vectorized_column(df.sparkSession, batch_fn, schema, column(source))
    )
    return unpack_columns(
        packed,
        **{name: F.col("added")[name] for name in StructType.fromDDL(schema).names},
    )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8 with one U+FFFD per invalid byte; Python's `errors="replace"` can merge several into one."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )
