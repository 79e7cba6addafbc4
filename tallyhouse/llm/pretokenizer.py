r"""Vectorized pre-tokenization: split texts into the words that byte-level BPE encodes independently.

Boundaries match the pattern `'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`. Each
boundary depends on only a few neighboring characters, so a whole batch can be processed at once.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.ragged import RaggedArray

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}


class Pretokenizer:
    """Finds word boundaries for byte-level BPE.

    Character classes are derived from `tokenizers` itself, because regex engines support different Unicode versions.
    """

    def __init__(self):
        self._classes = np.zeros(0, np.uint8)

    def word_starts(self, texts: RaggedArray) -> np.ndarray:
        """Return the byte offset of each word in a batch of UTF-8 texts."""
        code_points = np.frombuffer(
            texts.values.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        byte_offsets = np.flatnonzero((texts.values & 0xC0) != 0x80)
        classes = self._classify(code_points)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[np.searchsorted(byte_offsets, texts.offsets)] = True

        is_start = is_text_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        # The last whitespace character before a word is split off. If it is a plain space, it becomes the word's prefix.
        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_boundary[1:-1]
        )
        is_start[last_spaces] = True
        is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return byte_offsets[is_start[:-1]]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        self._classes = np.pad(
            self._classes,
            (0, max(int(code_points.max(initial=0)) + 1 - len(self._classes), 0)),
        )
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[classes == _UNKNOWN]).tolist():
            matching_classes = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matching_classes, _SPACE)
        return self._classes.take(code_points)
