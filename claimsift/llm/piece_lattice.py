"""N-best segmentation of texts into the pieces of a SentencePiece model.

All pieces that fit a text form a lattice. A forward Viterbi pass gives the best
score up to every position; a backward A* search with these scores as exact
heuristics then yields the best segmentations one after another.

No piece crosses from a character to a space after it, so the lattice is a
chain of words. Distinct words are solved together, many at once, and a text's
n best segmentations can only differ from the best one in the n - 1 words whose
runner-up is closest; just those are searched.

Models of the unigram kind bring log-probabilities. For models built by merges,
which only rank their pieces, a piece of rank r gets the probability that Zipf's
law gives it, in proportion to 1 / (r + 1).
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimsift.llm.texts import score_texts
from claimsift.llm.unit_cache import LONGEST, UnitCache, slices, text_groups, units

SPACE_MARK = "▁"
# Model and piece kinds in the public format of SentencePiece models.
UNIGRAM, NORMAL, USER_DEFINED, BYTE = 1, 1, 4, 6
# Cells (words times their longest length) solved at once; longer words are solved one by one.
CELLS, LONG = 1 << 20, 2000


@dataclass
class PieceModel:
    """Pieces with log-probabilities; a space stands for the space mark."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    byte_score: float
    texts: tuple[bytes, ...]

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.pieces))

    @cached_property
    def prefixes(self) -> frozenset[str]:
        """All beginnings of pieces."""
        return frozenset(piece[:end] for piece in self.pieces for end in range(1, len(piece) + 1))

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys node * 2^21 + character, the node each leads to, and the piece id and score of each node."""
        nodes, steps = {"": 0}, {}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    steps[(nodes[piece[: end - 1]] << 21) + ord(piece[end - 1])] = nodes[piece[:end]] = len(nodes)
        keys = np.array(sorted(steps), np.int64)
        ids, scores = np.full(len(nodes), -1, np.int64), np.full(len(nodes), -np.inf)
        for piece, (number, score) in self.pieces.items():
            ids[nodes[piece]], scores[nodes[piece]] = number, score
        return keys, np.array([steps[k] for k in keys.tolist()], np.int64), ids, scores

    def decode(self, ids) -> bytes:
        """The text of a segmentation, without the space that encoding puts in front."""
        return b"".join(map(self.texts.__getitem__, ids))[1:]


def load_model(path: str) -> bytes:
    """The content of a SentencePiece model file, checked for use here."""
    with open(path, "rb") as source:
        data = source.read()
    parse_model(data)
    return data


@lru_cache(maxsize=2)
def parse_model(data: bytes) -> PieceModel:
    """A SentencePiece model that has byte pieces and changes no text before it is cut."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(data)
    rules = proto.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not proto.trainer_spec.byte_fallback:
        raise ValueError("the model must have byte pieces, a leading space and no normalisation")
    normal = [(i, p.piece.replace(SPACE_MARK, " "), p.score) for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)]
    if any(" " in piece.lstrip(" ") for _, piece, _ in normal):
        raise ValueError("pieces must not join a character and a space after it")
    scores = np.array([score for *_, score in normal])
    if proto.trainer_spec.model_type != UNIGRAM:
        scores = -np.log1p(np.abs(scores))
        scores -= np.log(np.exp(scores).sum())
    byte_ids = tuple(i for i, p in enumerate(proto.pieces) if p.type == BYTE)
    texts = [b""] * len(proto.pieces)
    for i, piece, _ in normal:
        texts[i] = piece.encode()
    for value, i in enumerate(byte_ids):
        texts[i] = bytes([value])
    pieces = {piece: (i, float(s)) for (i, piece, _), s in zip(normal, scores)}
    return PieceModel(pieces, byte_ids, float(scores.min()) - 1, tuple(texts))


def forward(model: PieceModel, words: list[str]) -> tuple[np.ndarray, ...]:
    """Viterbi over many words at once, one row each.

    Returns the characters and, per position, the score lost by the second-best
    way in, the start and the id of the last piece (-1: the character's bytes).
    """
    keys, targets, ids, scores = model.trie
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    longest = int(sizes.max())
    chars = np.frombuffer("".join(w.ljust(longest, "\0") for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = chars.reshape(len(words), longest).astype(np.int64)
    best = np.full((len(words), longest + 1), -np.inf)
    best[:, 0] = 0
    second = np.full_like(best, -np.inf)
    back, piece = np.zeros(best.shape, np.int64), np.full(best.shape, -1, np.int64)

    def reach(rows, start, end, score, number):
        new, old = best[rows, start] + score, best[rows, end]
        better = new > old
        second[rows, end] = np.maximum(second[rows, end], np.where(better, old, new))
        won = rows[better]
        best[won, end], back[won, end] = new[better], start
        piece[won, end] = number if np.isscalar(number) else number[better]

    for start in range(longest):
        rows = np.flatnonzero(sizes > start)
        node, depth, lone = np.zeros(len(rows), np.int64), start, None
        while len(rows) and depth < longest:
            key = (node << 21) + chars[rows, depth]
            at = np.searchsorted(keys, key)
            on = (keys[np.minimum(at, len(keys) - 1)] == key) & (sizes[rows] > depth)
            if lone is None:  # a character that is no piece itself is spelled in bytes
                known = np.zeros(len(rows), bool)
                known[on] = ids[targets[at[on]]] >= 0
                lone = rows[~known]
            rows, node, depth = rows[on], targets[at[on]], depth + 1
            whole = ids[node] >= 0
            if whole.any():
                reach(rows[whole], start, depth, scores[node[whole]], ids[node[whole]])
        if len(lone):
            code = chars[lone, start]
            reach(lone, start, start + 1, model.byte_score * (1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)), -1)
    lost = np.subtract(best, second, out=np.full_like(best, np.inf), where=np.isfinite(second))
    return chars, lost, back, piece


def _with_bytes(model: PieceModel, ids: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with every -1 spelled as the UTF-8 bytes of its character, and how many ids each became."""
    bare = ids < 0
    count = np.where(bare, 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF), 1)
    if not bare.any():
        return ids, count
    at = np.repeat(np.arange(len(ids)), count)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
    part = chars[at] >> 6 * (count[at] - 1 - nth)
    lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[count[at]]
    byte = np.where(nth == 0, lead | part, 0x80 | part & 0x3F)
    return np.where(bare[at], np.array(model.byte_ids)[np.where(bare[at], byte, 0)], ids[at]), count


def _reorder(ids: np.ndarray, sizes: np.ndarray, gaps: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, size = (np.cumsum(sizes) - sizes)[order], sizes[order]
    at = np.arange(size.sum()) + np.repeat(starts - np.cumsum(size) + size, size)
    return ids[at], size, gaps[order]


def best_pieces(model: PieceModel, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best segmentation of each word: all ids in one array, how many are whose, and the score each runner-up loses.

    Words are taken in blocks of about CELLS cells, sorted by length.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    if (lengths[1:] < lengths[:-1]).any():
        order = np.argsort(lengths, kind="stable")
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return _reorder(*best_pieces(model, [words[i] for i in order.tolist()]), back)
    ids, sizes, gaps, at = [], [], [], 0
    short = int(np.searchsorted(lengths, LONG, side="right"))
    for word in words[short:]:
        (score, best), *others = n_best(model, word, 2)
        ids.append(np.array(best, np.int64))
        sizes.append(np.array([len(best)]))
        gaps.append(np.array([score - others[0][0] if others else np.inf]))
    longer, ids, sizes, gaps = (ids, sizes, gaps), [], [], []
    while at < short:
        # Block ends where its words times its longest word exceed the limit; one word is always taken.
        widest = np.maximum.accumulate(lengths[at : at + CELLS // 4])
        stop = min(short, at + max(1, int(np.searchsorted(widest * np.arange(1, len(widest) + 1), CELLS))))
        chars, lost, back, piece = forward(model, words[at:stop])
        rows, place = np.arange(stop - at), lengths[at:stop]
        gap, steps = np.full(len(rows), np.inf), []
        while len(rows):
            gap[rows] = np.minimum(gap[rows], lost[rows, place])
            steps.append((rows, piece[rows, place], chars[rows, place - 1]))
            place = back[rows, place]
            rows, place = rows[place > 0], place[place > 0]
        # From last piece to first; reversed, a stable sort by word puts each word's pieces in text order.
        owner, number, char = (np.concatenate(column) for column in zip(*reversed(steps)))
        by_word = np.argsort(owner, kind="stable")
        spelled, count = _with_bytes(model, number[by_word], char[by_word])
        ids.append(spelled)
        sizes.append(np.bincount(owner[by_word], count, stop - at).astype(np.int64))
        gaps.append(gap)
        at = stop
    return tuple(np.concatenate(short + long) for short, long in zip((ids, sizes, gaps), longer))


def _forward_scores(model: PieceModel, word: str) -> list[float]:
    """The best score up to every position of one word."""
    best = [0.0] + [-np.inf] * len(word)
    pieces, prefixes = model.pieces, model.prefixes
    for start in range(len(word)):
        if word[start] not in pieces:
            spelled = best[start] + model.byte_score * len(word[start].encode("utf-8", "replace"))
            best[start + 1] = max(best[start + 1], spelled)
        for end in range(start + 1, len(word) + 1):
            part = word[start:end]
            if part not in prefixes:
                break
            known = pieces.get(part)
            if known is not None and best[start] + known[1] > best[end]:
                best[end] = best[start] + known[1]
    return best


def _spell(model: PieceModel, char: str) -> list[int]:
    return [model.byte_ids[b] for b in char.encode("utf-8", "replace")]


def n_best(model: PieceModel, word: str, n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best segmentations of one word (score, ids), fewer if the lattice has no more.

    A* from the end of the word: a partial segmentation of the rest is ranked by
    its score plus the forward score of the part before it, which is exact, so
    segmentations come out in order. Of the ways from a position to the end only
    the first ``n`` can be part of the result; others are not followed. Each way
    is a link to the one it extends, so memory grows with the word's length.
    """
    best, longest = _forward_scores(model, word), model.longest
    queue, out, count = [(-best[len(word)], 0, len(word), 0.0, None)], [], 0
    followed = bytearray(len(word) + 1) if n < 256 else [0] * (len(word) + 1)
    while queue and len(out) < n:
        _, _, end, score, way = heapq.heappop(queue)
        if followed[end] == n:
            continue
        followed[end] += 1
        if end == 0:
            ids = []
            while way:
                new, way = way
                ids.extend(new)
            out.append((score, ids))
            continue
        for start in range(max(0, end - longest), end):
            known = model.pieces.get(word[start:end])
            if known is None and start == end - 1:
                new = tuple(_spell(model, word[start]))
                known = (0, model.byte_score * len(new))
            elif known is None:
                continue
            else:
                new = (known[0],)
            count += 1
            total = score + known[1]
            heapq.heappush(queue, (-(best[start] + total), count, start, total, (new, way)))
    return out


def _combine(choices: list[list[tuple]], n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` cheapest ways to pick one option per word: (score lost, option numbers)."""
    ways = [(0.0, ())]
    for options in choices:
        lost = [options[0][0] - score for score, _ in options]
        ways = heapq.nsmallest(n, [(cost + more, (*picks, i)) for cost, picks in ways for i, more in enumerate(lost)])
    return ways


# A runner-up as changes to the best segmentation: from ``start`` on, ``remove`` ids give way to ``pieces``.
EDIT = pa.struct([("start", pa.int64()), ("remove", pa.int64()), ("pieces", pa.list_(pa.int32()))])
RUNNER_UP = pa.struct([("lost", pa.float64()), ("edits", pa.list_(EDIT))])


def apply_edits(ids: list[int], edits: list[dict]) -> list[int]:
    """The ids of a runner-up."""
    out = list(ids)
    for e in sorted(edits, key=lambda e: -e["start"]):
        out[e["start"] : e["start"] + e["remove"]] = e["pieces"]
    return out


@lru_cache(maxsize=2)
def _worker_caches(data: bytes) -> tuple[PieceModel, UnitCache, dict]:
    """What this Python worker knows of words; later tasks use it too."""
    model = parse_model(data)
    return model, UnitCache(lambda new: best_pieces(model, new)), {}


def make_segmenter(data: bytes, n: int):
    """A function from texts to (ids, runner-ups, whether decoding gives the text back)."""
    model, cache, searched = _worker_caches(data)

    def runner_ups(words: list, found: np.ndarray) -> list[dict]:
        gaps = cache.figure[found]
        few = np.argpartition(gaps, n - 2)[: n - 1] if len(gaps) > n - 1 else np.arange(len(gaps))
        few = np.sort(few[np.isfinite(gaps[few])]).tolist()
        if len(searched) > 50_000:
            searched.clear()
        own = {}
        choices = []
        for i in few:
            word = words[i][0] if type(words[i]) is tuple else " " + words[i]
            # Long words hardly repeat and are not kept.
            kept = searched if len(word) <= LONGEST else own
            if (word, n) not in kept:
                kept[word, n] = n_best(model, word, n)
            choices.append(kept[word, n])
        starts = np.cumsum(cache.size[found])[few] - cache.size[found[few]]
        out = []
        for lost, picks in _combine(choices, n)[1:]:
            edits = [
                {"start": int(start), "remove": int(cache.size[found[i]]), "pieces": options[pick][1]}
                for i, start, pick, options in zip(few, starts, picks, choices) if pick
            ]
            out.append({"lost": lost, "edits": edits})
        return out

    def run(rows: list) -> list[tuple]:
        out = []
        for some in text_groups(rows):
            # Encoding starts every text with a space.
            cut = [[u for part in slices(" " + t) for u in units(part)] if t else [] for t in some]
            for text, words, found in zip(some, cut, cache.find(cut)):
                ids = cache.join(found)
                exact = model.decode(ids.tolist()) == text.encode("utf-8", "replace")
                out.append((ids, runner_ups(words, found) if n > 1 else [], exact))
        return out

    return run


def add_pieces(df: DataFrame, model: bytes, text: str = "text", n: int = 3) -> DataFrame:
    """Add ``piece_ids``, ``runner_ups`` and ``exact`` for every whole text.

    ``piece_ids`` is the best segmentation, ``runner_ups`` the next ``n - 1``
    as changes to it with the log-probability they lose, and ``exact`` tells
    whether the ids decode to the very text. A null or empty text has no ids.
    """
    fields = {"piece_ids": pa.list_(pa.int32()), "runner_ups": pa.list_(RUNNER_UP), "exact": pa.bool_()}
    return score_texts(df, text, fields, lambda: make_segmenter(model, n))


def decode_pieces(df: DataFrame, model: bytes, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """Add ``text`` decoded from an array of piece ids; null ids give a null text."""
    from pyspark.sql import functions as F
    from pyspark.sql.functions import arrow_udf

    from claimsift.llm.texts import add_columns

    texts = parse_model(model).texts

    @arrow_udf(f"struct<`{text}`: string>")
    def decode(column: pa.Array) -> pa.Array:
        rows = [None if r is None else b"".join(map(texts.__getitem__, r))[1:].decode("utf-8", "replace") for r in column.to_pylist()]
        return pa.StructArray.from_arrays([pa.array(rows, pa.string())], [text])

    return add_columns(df, decode(F.col(f"`{ids}`")), [text])
