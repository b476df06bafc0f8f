"""Token ids of texts, looked up unit by unit.

Both tokenizers used here never join a character with a space that follows it,
so a text can be cut before such spaces. Most units repeat, and each distinct
one is encoded once per Python worker and kept in a cache of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np

_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace()]
_DOUBLE = tuple(c + " " for c in _SPACES)
_DOUBLE_ASCII = tuple(pair for pair in _DOUBLE if pair.isascii())
# Characters cut off a long text at once.
SLICE = 1 << 21
# Bytes that kept units may take, those that each takes beside its characters and ids, and the longest unit kept, in
# characters. Longer ones, such as whole texts without spaces, hardly repeat.
MOST_BYTES, OVERHEAD, LONGEST = 1 << 27, 180, 64


def slices(text: str) -> Iterator[str]:
    """The text in parts of about SLICE characters, each cut before a space that follows a non-space."""
    start = 0
    while len(text) - start > SLICE:
        end = start + SLICE
        while 0 <= (end := text.find(" ", end)) and text[end - 1].isspace():
            end += 1
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def units(text: str) -> list[str | tuple[str]]:
    """The units of a text: a word stands for itself after one space, a tuple holds any other unit as it is."""
    if not text:
        return []
    if not any(pair in text for pair in (_DOUBLE_ASCII if text.isascii() else _DOUBLE)):
        if text[0] == " ":
            return text[1:].split(" ")
        words: list = text.split(" ")
        words[0] = (words[0],)
        return words
    cuts = [0] + [m.start() for m in re.finditer(r"(?<=\S) ", text)] + [len(text)]
    return [(text[a:b],) for a, b in zip(cuts, cuts[1:]) if a < b]


def text_groups(texts: Iterable[bytes | None], most: int = SLICE) -> Iterator[list[str]]:
    """Texts in order, in groups of about ``most`` characters; a longer text stands alone."""
    group, size = [], 0
    for data in texts:
        text = (data or b"").decode("utf-8", "replace")
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _spelled(unit: str | tuple[str]) -> str:
    return " " + unit if type(unit) is str else unit[0]


class UnitCache:
    """Ids per unit in one flat array.

    ``solve`` gets new unit strings and returns all their ids in one array, the
    number of ids of each and one more figure for each. When the cache is full,
    the units that nothing asked for a second time since it was last full go.
    """

    def __init__(self, solve: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]], most: int = MOST_BYTES):
        self.solve, self.most = solve, most
        self._clear()

    def _clear(self) -> None:
        self.index: dict = {}
        self.bytes, self.passing = 0, []
        self.start, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.figure, self.again = np.zeros(0, np.int32), np.zeros(0), np.zeros(0, bool)

    def _shrink(self) -> None:
        """Forget the long units of the last call and, if the cache is full, what was not asked for again."""
        for unit in self.passing:
            del self.index[unit]
        if self.passing:
            kept = len(self.index)
            self.ids = self.ids[: self.start[kept]].copy()
            self.start, self.size, self.figure, self.again = (a[:kept] for a in (self.start, self.size, self.figure, self.again))
            self.passing = []
        if self.bytes <= self.most:
            return
        kept = np.flatnonzero(self.again)
        names = [unit for unit, again in zip(self.index, self.again.tolist()) if again]
        ids, size, figure = self.join(kept), self.size[kept], self.figure[kept]
        self._clear()
        used = self._bytes(names, ids)
        if used <= self.most // 2:
            self._add(names, ids, size, figure)
            self.bytes = used

    @staticmethod
    def _bytes(names: list, ids: np.ndarray) -> int:
        return len(names) * OVERHEAD + 4 * (sum(map(len, map(_spelled, names))) + len(ids))

    def _add(self, names: list, ids: np.ndarray, size: np.ndarray, figure: np.ndarray) -> None:
        self.index.update(zip(names, range(len(self.index), len(self.index) + len(names))))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, ids]).astype(np.int32, copy=False)
        self.figure = np.concatenate([self.figure, figure])
        self.again = np.concatenate([self.again, np.zeros(len(names), bool)])

    def find(self, many: list[list]) -> list[np.ndarray]:
        """Numbers of the units of several texts; valid until the next call."""
        self._shrink()
        known = len(self.index)
        new = set().union(*many).difference(self.index)
        if new:
            passing = [u for u in new if len(u if type(u) is str else u[0]) > LONGEST]
            names = list(new.difference(passing))
            for some in (names, passing):
                if some:
                    ids, size, figure = self.solve([_spelled(u) for u in some])
                    self._add(some, ids, size, figure)
                    if some is names:
                        self.bytes += self._bytes(some, ids)
            self.passing = passing
        found = [np.fromiter(map(self.index.__getitem__, us), np.int64, len(us)) for us in many]
        for numbers in found:
            self.again[numbers[numbers < known]] = True
        return found

    def join(self, found: np.ndarray) -> np.ndarray:
        """The ids of the numbered units, one after another."""
        size = self.size[found]
        ends = np.cumsum(size)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[found] - ends + size, size)]
