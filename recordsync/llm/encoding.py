"""Encode text columns as token ids with a ``tokenizers`` vocabulary, for use inside Spark tasks."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from recordsync.llm.memo import MemoCache, flatten_bytes, is_letter, unflatten_bytes
from recordsync.llm.words import sizes_to_bounds

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
_MEMO_BYTES = 64 << 20
_WORDS_PER_CALL = 64
# True for bytes that cannot start a whitespace character in UTF-8.
_IS_VISIBLE_START_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


class Encoder:
    """Encodes text to the same ids as the tokenizer, caching per word where possible.

    No special tokens are added, and special token strings in the input are treated as plain text.

    Regardless of context, a byte-level tokenizer always splits at the space before a word and at an
    ASCII non-letter after a letter. Texts are split at these boundaries so cached words are not
    encoded again. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._memo = None
        if _is_plain_byte_level_bpe(tokenizer):
            tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
            self._token_bytes = np.array([len(token or "") for token in tokens])
            self._memo = MemoCache(self._encode_words, _MEMO_BYTES)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids and the offsets that delimit each text's ids."""
        if self._memo is None:
            return self._encode(texts)
        data, text_bounds = flatten_bytes(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        ids, id_bounds = flatten_bytes(self._memo(unflatten_bytes(data, word_bounds)))
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_bounds[np.searchsorted(word_bounds, text_bounds)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), sizes_to_bounds(
            list(map(len, ids))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches to amortize the tokenizer's per-call overhead.

        Words are concatenated only at safe boundaries, and token byte lengths map the ids back to each word.
        """
        data, bounds = flatten_bytes(words)
        is_batch_start = ~_find_safe_boundaries(data)[bounds]
        is_batch_start[:-1] |= np.diff(bounds) == 1
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode(
            unflatten_bytes(data, bounds[is_batch_start], pa.large_string())
        )
        id_bounds = np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)
        return unflatten_bytes(ids.view(np.uint8), id_bounds * TOKEN_ID_DTYPE.itemsize)


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 through ``len(data)`` marking where the tokenizer always splits."""
    letter_mask = is_letter(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = letter_mask[:-1] & ~letter_mask[1:] & (data[1:] < 0x80)
    space_positions = np.flatnonzero((data[:-1] == ord(" ")) & ~is_boundary[:-2])
    is_boundary[space_positions] = _IS_VISIBLE_START_BYTE[data[space_positions + 1]]
    return is_boundary


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where each token character represents one input byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
