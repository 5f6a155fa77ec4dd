"""Compile a BPE tokenizer with end-of-word suffixes into a deterministic token-counting transducer.

A state consists of the character class of the current word and its pending bytes, whose
tokenization may still depend on later input. A transition consumes one character and outputs the
number of tokens it finalizes. BPE needs only bounded lookahead (Berglund and van der Merwe, 2023),
so the state space is finite. It is too large to enumerate, so transitions are compiled lazily on
first use.
"""

import json
import re
import unicodedata
from itertools import accumulate, pairwise

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from pricelake.llm.byte_bpe import bytes_to_unicode

# The only pre-tokenization pattern that the states below support.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

START_STATE = 0
SPACE, LETTER, DIGIT, SIGN, APOSTROPHE = range(5)

# Placeholder for a special token. A lone surrogate never appears in valid text.
SPECIAL_SENTINEL = "\ud800"

# The transition cache is cleared between batches once it exceeds this size.
MAX_TRANSITIONS = 600_000

_CHARACTER_BITS = 21
_COUNT_BITS = 24
_SLOT_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

State = tuple[int, str]


def check_supported(tokenizer_json: str) -> None:
    """Raise ValueError unless the tokenizer's JSON describes one that can be compiled."""
    config = json.loads(tokenizer_json)
    normalizer_steps = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizer_steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not (
        [step["type"] for step in normalizer_steps] == ["NFC", "Replace", "Lowercase"]
        and [step["type"] for step in pre_tokenizer_steps] == ["Split", "ByteLevel"]
        and pre_tokenizer_steps[0]["pattern"] == {"Regex": WORD_PATTERN}
        and config["model"].get("end_of_word_suffix")
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Only lower-casing byte-level BPE with word ends can be compiled."
        )


class CountingTransducer:
    """A token-counting transducer for one tokenizer, vectorized across text segments."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        self._word_end = model["end_of_word_suffix"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        tokens = {token.removesuffix(self._word_end) for token in model["vocab"]}
        self._beginnings = {
            token[: end + 1] for token in tokens for end in range(len(token))
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._cutter = pre_tokenizers.Split(Regex(WORD_PATTERN), "removed", invert=True)
        self._spelling = bytes_to_unicode()
        self._forget()

    def symbols(self, text: str) -> str:
        """Normalize the text to NFC and replace each special token with `SPECIAL_SENTINEL`."""
        normalize_nfc = normalizers.NFC().normalize_str
        return SPECIAL_SENTINEL.join(
            part if unicodedata.is_normalized("NFC", part) else normalize_nfc(part)
            for part in self._specials.split(text)
        )

    def run(
        self, states: np.ndarray, segments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of code points from its start state; return final states and token counts.

        Recent transitions are kept in a direct-mapped cache, so advancing all rows by one
        character takes a single vectorized lookup.
        """
        counts = np.zeros(len(states), np.int64)
        for code_points in np.ascontiguousarray(segments.T):
            keys = states << _CHARACTER_BITS | code_points
            slots = (
                keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)
            ).view(np.int64)
            cached_keys, transitions = self._recent.take(slots, axis=0).T
            misses = np.flatnonzero(cached_keys != keys)
            if len(misses):
                transitions[misses] = [
                    self._transition(key) for key in keys[misses].tolist()
                ]
                self._recent[slots[misses]] = np.column_stack(
                    [keys[misses], transitions[misses]]
                )
            counts += transitions & ((1 << _COUNT_BITS) - 1)
            states = transitions >> _COUNT_BITS
        return states, counts

    def bound_memory(self) -> None:
        """Clear the caches if `MAX_TRANSITIONS` is exceeded, invalidating all earlier state ids."""
        if len(self._transitions) > MAX_TRANSITIONS:
            self._forget()

    def _forget(self) -> None:
        self._states: list[State] = [(SPACE, "")]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._transitions: dict[int, int] = {}
        self._recent = np.full((1 << _SLOT_BITS, 2), -1, np.int64)
        self._readings: dict[str, list[tuple[int, str]]] = {}
        self._known_ends: dict[str, tuple[int, ...]] = {}

    def _transition(self, key: int) -> int:
        if key not in self._transitions:
            state_id, code_point = divmod(key, 1 << _CHARACTER_BITS)
            state = self._states[state_id]
            count = int(chr(code_point) == SPECIAL_SENTINEL)
            for char_class, encoded in self._read(chr(code_point)):
                state, emitted = self._step(state, char_class, encoded)
                count += emitted
            if state not in self._numbers:
                self._numbers[state] = len(self._states)
                self._states.append(state)
            self._transitions[key] = self._numbers[state] << _COUNT_BITS | count
        return self._transitions[key]

    def _read(self, symbol: str) -> list[tuple[int, str]]:
        """Lowercase a symbol and return the class and byte-level encoding of each character.

        Uses the tokenizer's own components, since Unicode versions differ between libraries.
        """
        if symbol not in self._readings:
            lowercased = (
                " "
                if symbol == SPECIAL_SENTINEL
                else normalizers.Lowercase().normalize_str(symbol)
            )
            self._readings[symbol] = [
                (
                    self._kind(char),
                    "".join(self._spelling[byte] for byte in char.encode()),
                )
                for char in lowercased
            ]
        return self._readings[symbol]

    def _kind(self, char: str) -> int:
        splits_alone, splits_after_letter, splits_after_punct = (
            len(self._cutter.pre_tokenize_str(prefix + char))
            for prefix in ("", "a", "!")
        )
        if not splits_alone:
            return SPACE
        return (
            LETTER
            if splits_after_letter == 1
            else SIGN if splits_after_punct == 1 else DIGIT
        )

    def _step(self, state: State, char_class: int, encoded: str) -> tuple[State, int]:
        current_class, pending = state
        if current_class == APOSTROPHE:
            return self._step_in_contraction(pending, char_class, encoded)
        if char_class == current_class != SPACE:
            return self._emit_certain(char_class, pending + encoded)
        count = self._finish(pending)
        if char_class in (SPACE, DIGIT):
            return (SPACE, ""), count + (
                self._finish(encoded) if char_class == DIGIT else 0
            )
        return (APOSTROPHE if encoded == "'" else char_class, encoded), count

    def _step_in_contraction(
        self, pending: str, char_class: int, encoded: str
    ) -> tuple[State, int]:
        if pending + encoded in CONTRACTIONS:
            return (SPACE, ""), self._finish(pending + encoded)
        if any(
            contraction.startswith(pending + encoded) for contraction in CONTRACTIONS
        ):
            return (APOSTROPHE, pending + encoded), 0
        if pending == "'":
            return self._step((SIGN, pending), char_class, encoded)
        state, count = self._step((LETTER, pending[1:]), char_class, encoded)
        return state, count + self._finish("'")

    def _emit_certain(self, char_class: int, pending: str) -> tuple[State, int]:
        """Emit the tokens common to every possible continuation of the word.

        The token covering the last byte can only start where the remaining bytes are a prefix of
        a vocabulary token, and the bytes before a token are encoded independently of it. A token
        boundary shared by all such candidates is final.
        """
        candidates = [
            self._token_ends(pending[:start])
            for start in range(len(pending))
            if pending[start:] in self._beginnings
        ]
        common_boundaries = set(candidates[0]).intersection(*candidates[1:])
        return (char_class, pending[max(common_boundaries, default=0) :]), len(
            common_boundaries
        )

    def _finish(self, pending: str) -> int:
        return len(self._token_ends(pending, self._word_end))

    def _token_ends(self, encoded: str, suffix: str = "") -> tuple[int, ...]:
        """Apply BPE merges, lowest rank first, and return the end offset of each token."""
        key = f"{encoded} {suffix}"
        if key not in self._known_ends:
            tokens = [*encoded[:-1], encoded[-1] + suffix] if encoded else []
            while mergeable := [
                (self._ranks[pair], index)
                for index, pair in enumerate(pairwise(tokens))
                if pair in self._ranks
            ]:
                _, index = min(mergeable)
                tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
            self._known_ends[key] = tuple(accumulate(map(len, tokens)))
        return self._known_ends[key]
