"""A byte-level BPE tokenizer compiled into two deterministic transducers that run in sequence.

The first implements the tokenizer's split pattern and emits piece boundaries. It has few enough states that every
chunk of text can be run from all of them at once; a prefix scan then composes the chunks' state maps. The second reads
the bytes of a piece, and each of its transitions stores the number of tokens that it emits.
"""

import json
import sys
from functools import reduce
from itertools import pairwise
from operator import and_

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from starwright.llm.arrays import translate

CHUNK_SYMBOLS = 128

# Sentinels for the end of a text and for a special token. These code points cannot occur in valid text.
END_OF_TEXT, SPECIAL_TOKEN = 0xDCFF, 0xDCFE

# Character classes distinguished by the split pattern:
#   's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
_SYMBOLS = (
    _LETTER,
    _STMD,
    _RV,
    _E,
    _L,
    _NUMBER,
    _OTHER,
    _APOSTROPHE,
    _SPACE,
    _WHITE,
    _BREAK,
) = range(11)
_SYMBOL_BY_CHARS = {
    "stmd": _STMD,
    "rv": _RV,
    "e": _E,
    "l": _L,
    "'": _APOSTROPHE,
    " ": _SPACE,
}
_UNSEEN = 255

# States are multiples of 16, so that state + symbol packs into one byte.
_STATES = range(0, 144, 16)
(
    _START,
    _LETTERS,
    _NUMBERS,
    _OTHERS,
    _AFTER_SPACE,
    _AFTER_WHITE,
    _QUOTE,
    _QUOTE_RV,
    _QUOTE_L,
) = _STATES
_CUT_HERE, _CUT_BEFORE_PREVIOUS = 1, 2


def _split_transition(state: int, symbol: int) -> tuple[int, int]:
    """Return the next state and bit flags for the piece boundaries that this symbol confirms."""
    run_states = {
        _NUMBER: _NUMBERS,
        _OTHER: _OTHERS,
        _APOSTROPHE: _OTHERS,
        _SPACE: _AFTER_SPACE,
        _WHITE: _AFTER_WHITE,
    }
    run = _START if symbol == _BREAK else run_states.get(symbol, _LETTERS)
    if state == _QUOTE:
        contractions = {_STMD: _START, _RV: _QUOTE_RV, _L: _QUOTE_L}
        return (
            (contractions[symbol], 0)
            if symbol in contractions
            else _split_transition(_OTHERS, symbol)
        )
    if (state, symbol) in ((_QUOTE_RV, _E), (_QUOTE_L, _L)):
        return _START, 0
    if state in (_QUOTE_RV, _QUOTE_L):
        next_state, flags = _split_transition(_LETTERS, symbol)
        return next_state, flags | _CUT_BEFORE_PREVIOUS
    entry_state = _QUOTE if symbol == _APOSTROPHE else run
    if state in (_AFTER_SPACE, _AFTER_WHITE) and symbol != _BREAK:
        if symbol in (_SPACE, _WHITE):
            return run, 0
        # Split off the run's last whitespace character. A space joins the next piece; any other forms its own piece.
        return (
            (run, _CUT_BEFORE_PREVIOUS)
            if state == _AFTER_SPACE
            else (entry_state, _CUT_BEFORE_PREVIOUS | _CUT_HERE)
        )
    return (run, 0) if state == run != _START else (entry_state, _CUT_HERE)


_TRANSITIONS = {
    state + symbol: _split_transition(state, symbol)
    for state in _STATES
    for symbol in _SYMBOLS
}
_NEXT_STATE, _CUTS = (
    bytes(_TRANSITIONS.get(code, (0, 0))[part] for code in range(256))
    for part in (0, 1)
)


class PreTokenizer:
    """Transducer that splits text into the pieces within which BPE merges are applied."""

    def __init__(self) -> None:
        self._classes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self._classes[[END_OF_TEXT, SPECIAL_TOKEN]] = _BREAK
        for characters, symbol in _SYMBOL_BY_CHARS.items():
            self._classes[list(map(ord, characters))] = symbol

    def piece_starts(
        self, code_points: np.ndarray, chunk_symbols: int = CHUNK_SYMBOLS
    ) -> np.ndarray:
        """Return the start index of each piece in `code_points`, which must end with `END_OF_TEXT`."""
        symbols = np.pad(
            self._classify(code_points), (0, -len(code_points) % chunk_symbols)
        )
        columns = np.ascontiguousarray(symbols.reshape(-1, chunk_symbols).T)
        # state_maps[s, c] is the final state of chunk c when it starts in the s-th state.
        state_maps = np.array(_STATES, np.uint8)[:, None]
        for column in columns:
            state_maps = translate(state_maps + column, _NEXT_STATE)
        states = np.insert(compose_prefixes(state_maps // 16)[0, :-1] * 16, 0, _START)
        flags = np.empty_like(columns)
        for i, column in enumerate(columns):
            flags[i], states = translate(states + column, _CUTS), translate(
                states + column, _NEXT_STATE
            )
        flags = flags.T.ravel()[: len(code_points)]
        is_start = flags & _CUT_HERE != 0
        is_start[:-1] |= flags[1:] & _CUT_BEFORE_PREVIOUS != 0
        return np.flatnonzero(is_start)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Map code points to classes, probing `tokenizers` for unseen ones because Unicode versions can differ."""
        symbols = self._classes.take(code_points)
        unseen = np.unique(code_points[symbols == _UNSEEN])
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in unseen:
            probes = (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER))
            matches = (
                symbol
                for probe, symbol in probes
                if len(split(probe + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _WHITE)
        return self._classes.take(code_points) if len(unseen) else symbols


def compose_prefixes(state_maps: np.ndarray) -> np.ndarray:
    """Compose each column's state map with all preceding ones, using a parallel prefix scan of O(log n) steps."""
    state_maps, stride = state_maps.copy(), 1
    while stride < state_maps.shape[1]:
        state_maps[:, stride:] = np.take_along_axis(
            state_maps[:, stride:], state_maps[:, :-stride], axis=0
        )
        stride *= 2
    return state_maps


class BpeMerger:
    """Transducer that counts the tokens in a piece.

    A state holds the pending bytes whose tokens are not yet final. The tokens on either side of a boundary are the same
    as if each side were tokenized alone (Berglund and van der Merwe, 2023). A boundary is therefore final once it is
    shared by the tokenizations up to every possible start of an incomplete token, and the tokens before it are then
    emitted. The full table would be huge, so transitions are compiled lazily, caching up to `max_states` states.
    """

    def __init__(self, tokenizer_json: str, max_states: int = 400_000) -> None:
        tokenizer = json.loads(tokenizer_json)
        _require_plain_byte_level(tokenizer)
        self.special_tokens = [token["content"] for token in tokenizer["added_tokens"]]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        )
        self._ranks = {
            tuple(map(_token_to_bytes, pair)): rank for rank, pair in enumerate(pairs)
        }
        tokens = map(b"".join, self._ranks)
        self._growing = {b""} | {
            token[:length] for token in tokens for length in range(len(token))
        }
        self._max_states = max_states
        self._forget()

    def count(self, piece: bytes) -> int:
        if len(self._states) > self._max_states:
            self._forget()
        transitions = self._transitions
        state = 0
        total = 0
        for byte in piece:
            # A transition is a packed integer: the next state, with the emitted token count in the low 16 bits.
            transition = transitions.get(state | byte) or self._compile(state, byte)
            state = transition & ~0xFFFF
            total = total + (transition & 0xFFFF)
        _, tokenizations = self._states[state >> 16]
        return total + tokenizations[-1].bit_count() - 1

    def _forget(self) -> None:
        # Each state stores its pending bytes and candidate tokenizations, each as a bitmask of token boundaries.
        self._states: list[tuple[bytes, tuple[int, ...]]] = [(b"", (1,))]
        self._numbers = {b"": 0}
        self._transitions: dict[int, int] = {}

    def _compile(self, state: int, byte: int) -> int:
        pending, prev_candidates = self._states[state >> 16]
        pending += bytes([byte])
        candidates = [
            mask
            for mask in prev_candidates
            if pending[mask.bit_length() - 1 :] in self._growing
        ]
        candidates.append(self._boundaries(pending))
        common_mask = reduce(and_, candidates)
        emitted_length = common_mask.bit_length() - 1
        suffix = pending[emitted_length:]
        if suffix not in self._numbers:
            self._numbers[suffix] = len(self._states)
            self._states.append(
                (suffix, tuple(mask >> emitted_length for mask in candidates))
            )
        transition = self._transitions[state | byte] = (
            self._numbers[suffix] << 16 | common_mask.bit_count() - 1
        )
        return transition

    def _boundaries(self, text: bytes) -> int:
        """Apply all BPE merges, lowest rank first and leftmost on ties, and return a bitmask of token boundaries."""
        parts = [text[i : i + 1] for i in range(len(text))]
        unranked = sys.maxsize
        while True:
            ranks = [self._ranks.get(pair, unranked) for pair in pairwise(parts)]
            if (min_rank := min(ranks, default=unranked)) == unranked:
                return reduce(
                    lambda mask, part: mask << len(part) | 1, reversed(parts), 1
                )
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)


# Vocabulary files encode printable bytes as themselves and all other bytes as code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_CODE_POINT_TO_BYTE = {256 + i: byte for i, byte in enumerate(_UNPRINTABLE)}


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _require_plain_byte_level(tokenizer: dict) -> None:
    model = tokenizer["model"]
    splitter = tokenizer["pre_tokenizer"] or {}
    unsupported = [
        tokenizer["normalizer"],
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token[name]
        for token in tokenizer["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    )
    if (
        model.get("type") != "BPE"
        or splitter.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("Only a plain byte-level BPE tokenizer can be compiled")
