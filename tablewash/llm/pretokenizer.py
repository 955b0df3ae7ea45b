r"""Vectorized pre-tokenization: split texts into the pieces that byte-level BPE encodes separately.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each code point is assigned a character class that captures the limited lookahead in that pattern, and a small state
machine determines where pieces start. Each class defines a state transition function, and function composition is
associative, so a parallel prefix scan gives the state at every position without looping over the text (Ladner and
Fischer, "Parallel prefix computation", 1980).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewash.llm.batches import pack_bytes, unpack_bytes

# Character classes. The last whitespace character before other text is LEADING if it is a space, which attaches to
# that text, and LONE otherwise. Apostrophes that start one- or two-letter contractions have their own classes.
LETTER, NUMBER, OTHER, BLANK, LEADING, LONE, BEFORE_ONE_LETTER, BEFORE_TWO_LETTERS = (
    CLASSES
) = range(8)

# States. The first four represent being inside a run of the character class with the same value.
(
    IN_LETTERS,
    IN_NUMBERS,
    IN_OTHERS,
    IN_BLANKS,
    AFTER_LEADING,
    BETWEEN,
    ONE_TO_GO,
    TWO_TO_GO,
) = STATES = range(8)

# Contraction suffixes, without the apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The code points with the Unicode property White_Space.
WHITE_SPACE = np.r_[
    0x09:0x0E,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000:0x200B,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def step(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a code point of the given class, and whether that code point starts a piece."""
    if state in (ONE_TO_GO, TWO_TO_GO):
        return (BETWEEN if state == ONE_TO_GO else ONE_TO_GO), False
    if char_class in (LEADING, LONE):
        return (AFTER_LEADING if char_class == LEADING else BETWEEN), True
    if char_class in (BEFORE_ONE_LETTER, BEFORE_TWO_LETTERS):
        if state not in (IN_OTHERS, AFTER_LEADING):
            return (ONE_TO_GO if char_class == BEFORE_ONE_LETTER else TWO_TO_GO), True
        char_class = OTHER
    return char_class, state not in (char_class, AFTER_LEADING)


class Pretokenizer:
    """Splits texts into pieces. Transition functions have integer ids, so composing two is a table lookup."""

    def __init__(self):
        self._classes = _build_char_class_table()
        self._begins = np.array(
            [[step(state, char_class)[1] for char_class in CLASSES] for state in STATES]
        )

        within_text = [
            tuple(step(state, char_class)[0] for state in STATES)
            for char_class in CLASSES
        ]
        at_text_start = [
            (step(BETWEEN, char_class)[0],) * len(STATES) for char_class in CLASSES
        ]
        transitions = _compute_closure(within_text + at_text_start)
        ids = {transition: index for index, transition in enumerate(transitions)}
        self._within_text = np.array(
            [ids[transition] for transition in within_text], np.uint16
        )
        self._at_text_start = np.array(
            [ids[transition] for transition in at_text_start], np.uint16
        )
        self._composed = np.array(
            [
                [ids[_compose_transitions(f, g)] for g in transitions]
                for f in transitions
            ],
            np.uint16,
        )
        self._state_reached = np.array(
            [transition[BETWEEN] for transition in transitions], np.uint8
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the pieces of each text as slices of the input bytes. The texts must be valid UTF-8."""
        data, offsets = unpack_bytes(texts)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        text_starts = np.searchsorted(byte_offsets, offsets[:-1][np.diff(offsets) > 0])

        classes = self._classify(code_points, text_starts)
        transitions = self._within_text[classes]
        transitions[text_starts] = self._at_text_start[classes[text_starts]]
        previous_states = np.roll(self._state_reached[self._scan(transitions)], 1)
        previous_states[text_starts] = BETWEEN

        piece_starts = byte_offsets[self._begins[previous_states, classes]]
        pieces = pack_bytes(data, np.append(piece_starts, len(data)))
        return pa.ListArray.from_arrays(
            np.searchsorted(piece_starts, offsets).astype(np.int32), pieces
        )

    def _classify(self, code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        def shift_left(values: np.ndarray, fill_value: int) -> np.ndarray:
            shifted = np.roll(values, -1)
            shifted[text_starts - 1] = fill_value
            return shifted

        classes = self._classes[code_points]
        last_whitespace = np.flatnonzero(
            (classes == BLANK) & (shift_left(classes, BLANK) != BLANK)
        )
        classes[last_whitespace] = np.where(
            code_points[last_whitespace] == ord(" "), LEADING, LONE
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        next_code_points = shift_left(code_points, 0)
        lookahead = np.stack(
            [
                next_code_points[apostrophes],
                shift_left(next_code_points, 0)[apostrophes],
            ],
            axis=1,
        )
        for suffix in CONTRACTIONS:
            is_match = (
                lookahead[:, : len(suffix)] == [ord(letter) for letter in suffix]
            ).all(axis=1)
            classes[apostrophes[is_match]] = (
                BEFORE_ONE_LETTER if len(suffix) == 1 else BEFORE_TWO_LETTERS
            )
        return classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose the transitions with an inclusive prefix scan, in linear work and logarithmic depth."""
        if len(transitions) < 2:
            return transitions
        pairs = self._scan(self._composed[transitions[:-1:2], transitions[1::2]])
        prefixes = transitions.copy()
        prefixes[1::2] = pairs
        prefixes[2::2] = self._composed[
            pairs[: (len(transitions) - 1) // 2], transitions[2::2]
        ]
        return prefixes


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table of each code point's class, ignoring context, from Arrow's Unicode tables."""
    code_points = np.r_[:0xD800, 0xE000:0x110000]
    data = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = pack_bytes(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    ).view(pa.string())
    table = np.full(0x110000, OTHER, np.uint8)
    table[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    table[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    table[WHITE_SPACE] = BLANK
    return table


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _compute_closure(generators: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return the closure of the given transition functions under composition."""
    closure, frontier = set(), set(generators)
    while frontier:
        closure |= frontier
        frontier = {
            _compose_transitions(transition, generator)
            for transition in frontier
            for generator in generators
        } - closure
    return sorted(closure)
