"""Batch-encode texts to token ids using a byte-level BPE file from the `tokenizers` library."""

from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tierhouse.llm.vectorized import to_binary_array, flatten_binary, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

# Each call scans the word cache once, so batches should be about as large as the cache.
BATCH_BYTES = 2 * 1024**2

# Each worker caches the first words it sees, which include the frequent ones, up to this size.
_MAX_CACHE_BYTES = 2 * 1024**2
_WORDS_PER_STRING = 200

# Leading bytes that cannot start whitespace. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
_IS_WORD_START_BYTE = np.arange(256) > 0x20
_IS_WORD_START_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


class Encoder:
    """Caching wrapper that returns the same ids as the underlying tokenizer.

    No special tokens are added, and any that appear in the input are encoded as plain text.

    Byte-level BPE never merges across a space that precedes a word, so texts are split there and each
    distinct word is tokenized once. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )
        # In a byte-level vocabulary, each character of a token represents one byte.
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. Null texts produce no tokens."""
        data, offsets = flatten_binary(texts)
        if not self._by_word:
            return self._tokenize(to_binary_array(data, offsets))
        is_boundary = _word_start_mask(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        new_ids, new_offsets = self._tokenize_words(words.dictionary[num_cached:])
        ids = np.concatenate([self._ids, new_ids])
        id_offsets = np.concatenate([self._offsets[:-1], new_offsets + len(self._ids)])

        num_to_cache = min(
            len(words.dictionary),
            int(np.searchsorted(flatten_binary(words.dictionary)[1], _MAX_CACHE_BYTES)),
        )
        self._words, self._ids, self._offsets = (
            words.dictionary[:num_to_cache],
            ids[: id_offsets[num_to_cache]],
            id_offsets[: num_to_cache + 1],
        )
        # Copy each word's ids as a single binary value to avoid building a per-token index.
        id_bytes, word_offsets = flatten_binary(
            to_binary_array(ids, id_offsets * ID_TYPE.itemsize).take(
                words.indices[num_cached:]
            )
        )
        return (
            id_bytes.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _tokenize_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words in concatenated groups, then recover the word boundaries from the token lengths."""
        data, offsets = flatten_binary(words)
        can_concat = _word_start_mask(data, offsets)[offsets]
        can_concat[::_WORDS_PER_STRING] = False
        ids, _ = self._tokenize(to_binary_array(data, offsets[~can_concat]))
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != len(data):
            return self._tokenize(words)
        return ids, np.searchsorted(token_offsets, offsets)

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        decoded_texts = (text.decode(errors="replace") for text in texts.to_pylist())
        ids = [
            np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                ID_TYPE,
            )
            for text in decoded_texts
        ]
        return np.concatenate([np.zeros(0, ID_TYPE), *ids]), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking each space that precedes a word in the same value."""
    mask = np.zeros(len(data) + 1, bool)
    mask[: max(len(data) - 1, 0)] = (data[:-1] == 0x20) & _IS_WORD_START_BYTE[data[1:]]
    mask[offsets[1:] - 1] = False
    return mask


@cache
def encoder(path: str) -> Encoder:
    """Return the process-wide encoder for `path`, so tasks on the same worker share its word cache."""
    return Encoder(path)
