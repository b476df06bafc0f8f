"""Surface counts of one text, each computed on first use."""

from __future__ import annotations

from functools import cached_property

import numpy as np

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
_FOLLOWING = bytes(range(0x80, 0xC0))  # bytes that continue a UTF-8 character
_NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)
_NOT_LETTER = bytes(b for b in range(128) if not (65 <= b <= 90 or 97 <= b <= 122)) + _FOLLOWING


class TextSignals:
    """Words are runs without ASCII white space; a null text has none."""

    def __init__(self, data: bytes | None):
        self.data = data or b""

    def _share(self, count: float) -> float:
        return count / max(1, self.word_chars)

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.data.translate(None, SPACE + _FOLLOWING))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.data.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def _word_ids(self) -> np.ndarray:
        ids: dict[bytes, int] = {}
        return np.fromiter((ids.setdefault(w, len(ids)) for w in self.words), np.int64, self.n_words)

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur at least twice in the text."""
        if self.n_words < 4:
            return 0
        ids = self._word_ids
        # Pairs get numbers of their own first, so the combined number always fits 64 bits.
        pairs = np.unique(ids[:-1] * self.n_words + ids[1:], return_inverse=True)[1]
        windows = pairs[:-1] * self.n_words + ids[2:]
        order = np.argsort(windows, kind="stable")
        same = windows[order][1:] == windows[order][:-1]
        if not same.any():
            return 0
        again = np.zeros(len(windows), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        covered = np.zeros(self.n_words, bool)
        for shift in range(3):
            covered[shift : shift + len(again)] |= again
        return int(covered.sum())

    @cached_property
    def symbol_share(self) -> float:
        return self._share(self.n_symbols)

    @cached_property
    def exclaim_share(self) -> float:
        """Exclamation marks per word."""
        return self.data.count(b"!") / max(1, self.n_words)

    @cached_property
    def upper_share(self) -> float:
        """Upper-case ASCII letters among letters (a non-ASCII character counts as a lower-case one)."""
        return len(self.data.translate(None, _NOT_UPPER)) / max(1, len(self.data.translate(None, _NOT_LETTER)))

    @cached_property
    def digit_share(self) -> float:
        return self._share(len(self.data) - len(self.data.translate(None, b"0123456789")))

    @cached_property
    def bar_share(self) -> float:
        """Table bars per word."""
        return self.data.count(b"|") / max(1, self.n_words)

    @cached_property
    def mean_word(self) -> float:
        return self.word_chars / max(1, self.n_words)

    @cached_property
    def repeat_share(self) -> float:
        return self.n_repeat_words / max(1, self.n_words)

    @cached_property
    def distinct_share(self) -> float:
        """Distinct words among the words, on a scale that does not fall with the length of ordinary texts."""
        distinct = int(self._word_ids.max()) + 1 if self.n_words else 0
        return float(np.log1p(distinct) / np.log(2 + self.n_words))

    @cached_property
    def dup_line_share(self) -> float:
        return self.n_dup_lines / (1 + self.data.count(b"\n"))

    @cached_property
    def log_words(self) -> float:
        return float(np.log1p(self.n_words))
