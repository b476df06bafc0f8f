"""Token ids in seekable zstandard files.

Every document is one independent zstandard frame of little-endian unsigned
32-bit ids. A last frame lists the document keys. Then follows the seek table of
the public seekable format, a skippable frame with the compressed size, the size
and a checksum of every frame. Any zstandard tool can unpack such a file, and a
reader fetches only the frames it is asked for.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.llm.texts import task_count
from claimsift.llm.unit_cache import UnitCache, slices, text_groups, units
from claimsift.session import ship_package

# Magic numbers and entry layout of the zstandard seekable format.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<IBI")
HAS_CHECKSUMS = 0x80
NULL_KEY = np.iinfo(np.int64).min


# A word of letters with the space that belongs to it; and what has to be encoded as a whole: runs of white space,
# apostrophes, which may start a contraction, and what may be a special token.
WORDS, WHOLE = regex.compile(r"( ?\p{L}+)"), regex.compile(r"\s\s|['<]")


class FrameError(ValueError):
    """A file is not in the expected format or fails a checksum."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to an open binary stream; ``close`` adds keys and seek table."""

    def __init__(self, out, level: int = 1):
        self.out, self.pack = out, zstandard.ZstdCompressor(level=level).compress
        self.keys: list[int] = []
        self.entries: list[bytes] = []

    def _frame(self, data: bytes) -> None:
        packed = self.pack(data)
        self.out.write(packed)
        self.entries.append(ENTRY.pack(len(packed), len(data), _checksum(data)))

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self._frame(ids.astype("<u4", copy=False).tobytes())
        self.keys.append(NULL_KEY if key is None else key)

    def close(self) -> None:
        self._frame(np.array(self.keys, "<i8").tobytes())
        table = b"".join(self.entries)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + FOOTER.size) + table)
        self.out.write(FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE))


class FrameReader:
    """Reads single documents of a file by position or key."""

    def __init__(self, source):
        self.source, self.unpack = source, zstandard.ZstdDecompressor().decompress
        end = source.seek(0, 2)
        count, flags, magic = FOOTER.unpack(self._at(end - FOOTER.size, FOOTER.size)) if end >= FOOTER.size else (0, 0, 0)
        if magic != SEEKABLE or not flags & HAS_CHECKSUMS or not count:
            raise FrameError("no seek table at the end of the file")
        table = self._at(end - FOOTER.size - count * ENTRY.size, count * ENTRY.size)
        self.packed, self.sizes, self.sums = np.frombuffer(table, "<u4").reshape(-1, 3).astype(np.int64).T
        self.starts = np.cumsum(self.packed) - self.packed
        self.keys = np.frombuffer(self._frame(count - 1), "<i8")

    def __len__(self) -> int:
        return len(self.keys)

    def _at(self, start: int, size: int) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def _frame(self, i: int) -> bytes:
        data = self.unpack(self._at(int(self.starts[i]), int(self.packed[i])), max_output_size=int(self.sizes[i]))
        if len(data) != self.sizes[i] or _checksum(data) != self.sums[i]:
            raise FrameError(f"frame {i} is damaged")
        return data

    def ids(self, i: int) -> bytes:
        """Ids of the document at position ``i``, as stored."""
        return self._frame(i)

    def find(self, key: int) -> list[np.ndarray]:
        """Ids of all documents with ``key``."""
        return [np.frombuffer(self._frame(int(i)), "<u4") for i in np.flatnonzero(self.keys == key)]


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it is visible, else one from U+0100 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def _unit_cache(tokenizer: str) -> UnitCache:
    """The cache of this Python worker; later tasks find the words of earlier ones in it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cluster already uses every core
    from tokenizers import Tokenizer, pre_tokenizers

    model = Tokenizer.from_str(tokenizer)
    letters, pieces = _byte_letters(), model.model.tokenize
    # A word of letters alone is one piece of text to such a tokenizer, and its model can be asked directly.
    plain = (
        model.normalizer is None and isinstance(model.pre_tokenizer, pre_tokenizers.ByteLevel)
        and not any(t.content.strip().isalpha() for t in model.get_added_tokens_decoder().values())
        and [t[0] for t in model.pre_tokenizer.pre_tokenize_str(" ab.")] == ["Ġab", "."]
    )

    def word(unit: str) -> list[int]:
        if unit.isascii():
            unit = "Ġ" + unit[1:] if unit[0] == " " else unit
        else:
            unit = unit.encode().decode("latin-1").translate(letters)
        return [t.id for t in pieces(unit)]

    @lru_cache(maxsize=1 << 16)
    def other(part: str) -> list[int]:
        return model.encode(part, add_special_tokens=False).ids

    def encode(unit: str) -> list[int]:
        if not plain:
            return other(unit)
        bare = unit[1:] if unit[:1] == " " else unit
        if bare.isalpha():
            return word(unit)
        if bare[-1:] in (".", ",") and bare[:-1].isalpha():
            return word(unit[:-1]) + other(unit[-1])
        parts = (unit,) if WHOLE.search(unit) else WORDS.split(unit)
        return [i for n, part in enumerate(parts) if part for i in (word(part) if n % 2 else other(part))]

    def solve(new: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = [encode(u) for u in new]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum())), sizes, np.zeros(len(new))

    return UnitCache(solve)


def make_encoder(tokenizer: str, end_id: int | None = 0):
    """A function from texts to id arrays, equal to encoding each whole text and appending ``end_id``.

    ``tokenizer`` is the JSON of a byte-level tokenizer whose words start at a space.
    """
    cache, end = _unit_cache(tokenizer), np.array([] if end_id is None else [end_id], np.int32)

    def encode(texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
        for some in text_groups(texts):
            if len(some) == 1:
                yield np.concatenate([*(cache.join(cache.find([units(part)])[0]) for part in slices(some[0])), end])
            else:
                for found in cache.find([units(t) for t in some]):
                    yield np.concatenate([cache.join(found), end])

    return encode


def write_tokens(
    df: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> list[dict]:
    """Encode every whole text and write one file per task to the new ``folder``, in ascending key order over all files.

    Returns a row per file, in order: path, n_docs, n_tokens and start, the ids
    of all documents before it. A null text is empty; null keys come first; rows
    with equal keys are ordered by text. ``folder`` must be reachable by all
    machines. A task that is run again replaces its own file as a whole.
    """
    ship_package(df.sparkSession)
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        encode = make_encoder(tokenizer, end_id)
        name = f"{root}/tokens-{TaskContext.get().partitionId():05d}.zst"
        own = f"{name}.{uuid.uuid4().hex}.part"
        total, docs = 0, 0
        with files.open_output_stream(own) as out:
            writer = FrameWriter(out)
            for batch in batches:
                texts = batch.column(1).cast(pa.binary())
                for at in range(0, len(batch), 256):
                    keys = batch.column(0).slice(at, 256).to_pylist()
                    for one, ids in zip(keys, encode(texts.slice(at, 256).to_pylist())):
                        writer.add(one, ids)
                        total += len(ids)
                        docs += 1
            writer.close()
        files.move(own, name)
        yield pa.RecordBatch.from_pydict({"path": [name], "n_docs": [docs], "n_tokens": [total]})

    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    done = (
        rows.repartitionByRange(task_count(df.sparkSession), "key").sortWithinPartitions("key", "text")
        .mapInArrow(write, "path string, n_docs long, n_tokens long").collect()
    )
    start, out = 0, []
    for r in sorted(done, key=lambda r: r["path"]):
        out.append(r.asDict() | {"start": start})
        start += r["n_tokens"]
    return out


def read_tokens(spark: SparkSession, folder: str, files: list[dict], key: str = "doc_id") -> DataFrame:
    """One row per document of ``files``: key, ``start``, ``n_tokens`` and ``ids`` (binary, little-endian unsigned 32 bit)."""
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = fs.FileSystem.from_uri(folder)[0]
        for number in (n for b in batches for n in b.column(0).to_pylist()):
            with store.open_input_file(files[number]["path"]) as source:
                reader, start = FrameReader(source), files[number]["start"]
                for at in range(0, len(reader), 512):
                    keys = [None if k == NULL_KEY else int(k) for k in reader.keys[at : at + 512]]
                    ids = [reader.ids(i) for i in range(at, at + len(keys))]
                    sizes = np.array([len(b) // 4 for b in ids])
                    begin = start + np.cumsum(sizes) - sizes
                    start += int(sizes.sum())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, pa.int64()), pa.array(begin, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                        [key, "start", "n_tokens", "ids"],
                    )

    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(
        read, f"`{key}` long, start long, n_tokens long, ids binary"
    )
