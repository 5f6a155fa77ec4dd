"""Run a tokenizer from the `tokenizers` library over Arrow batches."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pricelake.llm.batches import RaggedArray
from pricelake.llm.memo import ArrayHashCache

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECES_PER_CALL = 4096
_SINGLE_WORD_PATTERN = r"^[ \t\r\n]+\p{L}+$"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes texts piece by piece, calling the tokenizer only on cache misses.

    A piece ends where whitespace follows a word, or a period or comma follows a letter. The ids
    match those from encoding the whole text, provided that no token spans such a boundary. For
    other tokenizers, `by_word=False` treats each text as a single piece.

    The cache is limited to about `memo_bytes`. Once it is full, no more entries are added, since
    frequent pieces tend to appear early.
    """

    def __init__(
        self, tokenizer_json: str, by_word: bool = True, memo_bytes: int = 96 << 20
    ) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._by_word = by_word
        self._memo = ArrayHashCache(memo_bytes)
        self._ends_word = _end_of_word_mask(self.tokenizer) if by_word else None
        # Each task has one core, so the library's own threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without adding special tokens."""
        text_bytes = RaggedArray.of_bytes(texts)
        piece_bounds = (
            _find_piece_boundaries(text_bytes) if self._by_word else text_bytes.bounds
        )
        pieces = (
            RaggedArray(text_bytes.values, piece_bounds).to_binary().dictionary_encode()
        )
        ids = self._ids_of(pieces.dictionary)
        return ids.take(pieces.indices.to_numpy()).merged(
            np.searchsorted(piece_bounds, text_bytes.bounds)
        )

    def _ids_of(self, pieces: pa.Array) -> RaggedArray:
        cached_ids = self._memo.get(pieces)
        if self._ends_word is not None:
            is_miss = cached_ids.is_null()
            is_word = pc.match_substring_regex(
                pieces.filter(is_miss).cast(pa.string()), _SINGLE_WORD_PATTERN
            )
            is_uncached_word = pc.replace_with_mask(is_miss, is_miss, is_word)
            cached_ids = self._learn(
                pieces, cached_ids, is_uncached_word, self._encode_words
            )
        packed_ids = RaggedArray.of_bytes(
            self._learn(pieces, cached_ids, cached_ids.is_null(), self._encode_pieces)
        )
        return RaggedArray(
            packed_ids.values.view(TOKEN_ID_DTYPE),
            packed_ids.bounds // TOKEN_ID_DTYPE.itemsize,
        )

    def _learn(
        self,
        pieces: pa.Array,
        cached_ids: pa.Array,
        mask: pa.Array,
        encode: Callable[[list[str]], RaggedArray],
    ) -> pa.Array:
        """Encode and cache the pieces selected by `mask`, and merge their ids into `cached_ids`."""
        uncached_pieces, new_ids = pieces.filter(mask), []
        for start in range(0, len(uncached_pieces), _PIECES_PER_CALL):
            batch = uncached_pieces.slice(start, _PIECES_PER_CALL)
            texts = batch.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            new_ids.append(encode(texts).to_binary())
            self._memo.add(batch, new_ids[-1])
        return (
            pc.replace_with_mask(cached_ids, mask, pa.concat_arrays(new_ids))
            if new_ids
            else cached_ids
        )

    def _encode_words(self, words: list[str]) -> RaggedArray:
        """Encode words as one text, which is twice as fast, and split the ids at word boundaries."""
        (encoding,) = self.tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._encode_pieces(words)
        return RaggedArray(ids, np.append(0, word_ends))

    def _encode_pieces(self, pieces: list[str]) -> RaggedArray:
        encoding = self.tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        return RaggedArray.of_lengths(np.array(encoding.ids, TOKEN_ID_DTYPE), lengths)


def _end_of_word_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a mask of end-of-word token ids, or None if words aren't guaranteed to end in one."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not suffix or any(
        "".join(content.split()).isalpha() for content in added_tokens
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    if any(byte + suffix not in vocabulary for byte in ByteLevel.alphabet()):
        return None
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return is_word_end


def _find_piece_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets of all piece boundaries, including the text boundaries.

    In UTF-8, non-ASCII whitespace starts with byte C2, E1, E2 or E3. Text is never split after a
    character that starts with one of these bytes, since skipping a split is always safe.
    """
    data = texts.values
    space_offsets = np.flatnonzero((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    prev1, prev2, prev3 = (
        data[np.maximum(space_offsets - lag, 0)] for lag in (1, 2, 3)
    )
    after_word = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    punct_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = data[punct_offsets - 1] | 0x20
    after_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[after_word]] = is_boundary[
        punct_offsets[after_letter]
    ] = is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
