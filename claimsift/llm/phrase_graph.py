"""Collocations from a weighted de Bruijn graph of words.

Texts are lower-cased and cut at punctuation and line ends into pieces, pieces
into words. A node is a pair of neighbouring words, an edge joins the pairs of
three words in a row and weighs as much as these occur. Edges are all that is
counted and shuffled: a pair occurs as often as all edges leave its node, plus
the pieces that end with it, and a word as often as its nodes do, plus the
pieces that end with it.

Most edges hang on pairs too rare to matter. A first pass counts pairs by a hash
in a table of fixed size. Where a slot stays below the limit, all its pairs are
rare; edges to such a pair end before it, which leaves every other count as it is.

Nodes with one way in and one way out that carry all their flow make no choice.
Such paths are compacted into passages, which tell of what fixed text a phrase
is a part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.distributed import bounded_broadcast
from claimsift.llm.texts import ASCII_LOWER, saved, task_count
from claimsift.session import ship_package

# Bytes that end a piece, and those between words.
ENDS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
# About so many bytes of text are counted together before their edges leave the task.
CHUNK = 1 << 24
# Slots of the table of pairs, and the parts in which it is added up. One bit a slot, 16 MB, is sent to every executor.
SLOT_BITS, PART_BITS = 27, 8
NO_LANG, PIECE_END = "und", ""
EDGES = "lang string, node string, next string, n long"


def _kinds() -> np.ndarray:
    """Per byte: 0 part of a word, 1 blank, 2 end of a piece."""
    kinds = np.zeros(256, np.int8)
    kinds[list(BLANKS)] = 1
    kinds[list(ENDS)] = 2
    return kinds


def _grouped(*codes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of equally long code columns, and how often each occurs."""
    key, bases = codes[0].astype(np.int64), []
    for code in codes[1:]:
        base = int(code.max()) + 1
        if int(key.max()) + 1 > (1 << 62) // base:  # too many for one number: go on with the numbers of distinct keys
            distinct, key = np.unique(key, return_inverse=True)
            bases.append((None, distinct))
        key = key * base + code
        bases.append((base, None))
    key, counts = np.unique(key, return_counts=True)
    out = []
    for base, distinct in reversed(bases):
        if base is None:
            key = distinct[key]
        else:
            key, code = np.divmod(key, base)
            out.append(code)
    return [key, *reversed(out)], counts


class Words:
    """The words of some texts as numbers, with the piece and the language of each."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        self.langs = sorted(set(langs))
        number = {name: i for i, name in enumerate(self.langs)}
        data = np.frombuffer(b"\n".join(texts).translate(ASCII_LOWER), np.uint8)
        kind = _kinds()[data]
        edge = np.flatnonzero(np.diff(np.concatenate([[False], kind == 0, [False]])))
        starts, sizes = edge[::2], edge[1::2] - edge[::2]
        # The words without what is between them, as one Arrow array.
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[kind == 0])]
        ).dictionary_encode()
        self.word, self.names = words.indices.to_numpy(), words.dictionary
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
        text_at = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        self.lang = np.array([number[name] for name in langs], np.int32)[np.searchsorted(text_at, starts, side="right") - 1]

    def slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Which words have a next one in their piece, and the slot of each such pair."""
        mix = np.uint64(0x9E3779B97F4A7C15)
        word = np.array([xxhash.xxh3_64_intdigest(w) for w in self.names.to_pylist()], np.uint64)[self.word]
        lang = np.array([xxhash.xxh3_64_intdigest(name) for name in self.langs], np.uint64)[self.lang]
        paired = np.flatnonzero(self.piece[1:] == self.piece[:-1])
        key = ((word[paired] * mix) ^ lang[paired]) * mix + word[paired + 1]
        return paired, (key * mix) >> np.uint64(64 - SLOT_BITS)


def count_edges(words: Words, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Edges of some texts with their weights.

    ``node`` is a pair of words and ``next`` the word after it, empty where the
    piece ends or goes on with a rare pair. A word with nothing but that after
    it is a node of its own. ``frequent`` has one bit per slot.
    """
    if not len(words.word):
        return
    paired, slot = words.slots()
    linked = np.zeros(len(words.word) + 1, bool)
    linked[paired] = frequent[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
    # One word that stands for none fills up the edges.
    none = len(words.names)
    after = np.append(words.word[1:], none)
    second = np.where(linked[:-1], after, none)
    third = np.where(linked[:-1] & linked[1:], np.append(after[1:], none), none)
    (lang, first, second, third), counts = _grouped(words.lang, words.word, second, third)
    spelled = pa.concat_arrays([words.names, pa.array([None], pa.large_binary())]).cast(pa.large_string(), safe=False)
    space = pa.scalar(" ", pa.large_string())
    for at in range(0, len(counts), 1 << 16):
        part = slice(at, at + (1 << 16))
        node = pc.binary_join_element_wise(spelled.take(pa.array(first[part])), spelled.take(pa.array(second[part])), space, null_handling="skip")
        columns = [
            pa.array(words.langs).take(pa.array(lang[part])), node.cast(pa.string(), safe=False),
            spelled.take(pa.array(third[part])).fill_null(PIECE_END).cast(pa.string(), safe=False), pa.array(counts[part]),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "node", "next", "n"])


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of about CHUNK bytes of text at a time; a longer text stands alone."""
    langs, texts, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if size and size + len(text) > CHUNK:
                yield Words(langs, texts)
                langs, texts, size = [], [], 0
            langs.append(lang)
            texts.append(text)
            size += len(text)
    if texts:
        yield Words(langs, texts)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part of the table: the slots of a chunk's pairs within the part, and their counts up to 255."""
    low = SLOT_BITS - PART_BITS
    for words in chunks(batches):
        slot, counts = np.unique(words.slots()[1], return_counts=True)
        cuts = np.searchsorted(slot, np.arange((1 << PART_BITS) + 1, dtype=np.uint64) << np.uint64(low))
        inside, counts = (slot & np.uint64((1 << low) - 1)).astype("<u4"), np.minimum(counts, 255).astype(np.uint8)
        rows = [(i, inside[a:b].tobytes(), counts[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["part", "slots", "counts"])


def frequent_slots(texts: DataFrame, least: int) -> np.ndarray:
    """One bit per slot: whether its pairs occur ``least`` times or more together."""
    low, least = SLOT_BITS - PART_BITS, min(least, 255)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, slots, counts in zip(*[column.to_pylist() for column in batch.columns]):
                total, slots = sums.setdefault(part, np.zeros(1 << low, np.uint8)), np.frombuffer(slots, "<u4")
                total[slots] = np.minimum(total[slots].astype(np.int32) + np.frombuffer(counts, np.uint8), 255)
        if sums:
            bits = [np.packbits(total >= least, bitorder="little").tobytes() for total in sums.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(bits, pa.binary())], ["part", "bits"])

    counted = texts.mapInArrow(_count_slots, "part int, slots binary, counts binary")
    table = np.zeros((1 << PART_BITS, (1 << low) // 8), np.uint8)
    # At most 2^PART_BITS rows, 16 MB in all.
    for part, bits in counted.repartition(task_count(texts.sparkSession), "part").mapInArrow(add_up, "part int, bits binary").collect():
        table[part] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def count_graph(df: DataFrame, text: str, lang: str, least: int) -> DataFrame:
    """The graph's nodes and edges that occur at least ``least`` times, and all words.

    Rows are lang, node, next and n: an edge if ``next`` is given, else a node;
    a node of one word is that word with all its occurrences.
    """
    ship_package(df.sparkSession)
    texts = df.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANG)).alias("lang"), F.col(text).cast("binary").alias("text")).where("text is not null")
    frequent = df.sparkSession.sparkContext.broadcast(frequent_slots(texts, least))

    def edges_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in chunks(batches):
            yield from count_edges(words, frequent.value)

    edges = texts.mapInArrow(edges_of, EDGES).repartition(task_count(df.sparkSession), "lang", "node")
    # Every edge counts for itself and, without its last word, for its node.
    flows = edges.select("lang", "node", F.explode(F.array("next", F.lit(None))).alias("next"), "n").groupBy("lang", "node", "next").agg(F.sum("n").alias("n"))
    kept = flows.where(F.col("next").isNull() | ((F.col("next") != PIECE_END) & (F.col("n") >= least)))
    # Every node counts for its first word, and for itself if it is frequent.
    itself = F.struct("node", "next")
    word = F.struct(F.substring_index("node", " ", 1).alias("node"), F.lit(None).cast("string").alias("next"))
    alone = F.col("next").isNull() & ((F.col("n") < least) | ~F.contains("node", F.lit(" ")))
    counted = F.when(F.col("next").isNotNull(), F.array(itself)).when(alone, F.array(word)).otherwise(F.array(itself, word))
    rows = kept.select("lang", F.explode(counted).alias("of"), "n").select("lang", "of.node", "of.next", "n")
    return saved(rows.groupBy("lang", "node", "next").agg(F.sum("n").alias("n")))


def compact_paths(edges: DataFrame) -> DataFrame:
    """Passages of the nodes that lie on paths without a choice: lang, node and passage.

    ``edges`` has lang, node, into, n and the flows of both nodes. An edge that
    carries the whole flow of both its nodes belongs to a path, so no node has
    two such edges on one side. Each node learns how far away the end of its
    path is: the links double their length in every round. Pieces end, so
    paths have no cycles.
    """
    tight = saved(edges.where("n = flow and n = into_flow").select("lang", "node", "into"))
    ends = tight.select("lang", F.col("into").alias("node")).join(tight.select("lang", "node"), ["lang", "node"], "left_anti")
    links = saved(tight.withColumn("far", F.lit(1)).unionAll(ends.select("lang", "node", F.col("node").alias("into"), F.lit(0))))
    while True:
        onward = links.select("lang", F.col("node").alias("into"), F.col("into").alias("onto"), F.col("far").alias("more"))
        moved = saved(links.join(onward, ["lang", "into"]).select("lang", "node", F.col("onto").alias("into"), (F.col("far") + F.col("more")).alias("far"), "more"))
        links = moved.drop("more")
        if moved.where("more > 0").isEmpty():
            break
    # A path is as long as a piece at most. Every node adds its first word, the last one both.
    word = F.when(F.col("far") > 0, F.substring_index("node", " ", 1)).otherwise(F.col("node"))
    paths = links.groupBy("lang", "into").agg(F.array_sort(F.collect_list(F.struct((-F.col("far")).alias("at"), word.alias("word")))).alias("path"))
    passages = paths.select("lang", "into", F.array_join(F.transform("path", lambda p: p["word"]), " ").alias("passage"))
    return links.join(passages, ["lang", "into"]).select("lang", "node", "passage")


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of two or three words that hold together best, ranked per language.

    A phrase of ``a`` occurrences is cut where floor(1000000 a a / (l r)) is
    least, with ``l`` and ``r`` the occurrences of its parts; that is its score.
    It must occur ``least`` times and goes if a longer phrase around it has
    ``share`` percent of its occurrences. ``n`` counts the language's words and
    ``passage`` is the fixed text that the phrase is always a part of (null if
    there is none). Null languages count as ``und``; null and empty texts hold
    no words; repeated rows count as often as they come. Ties go by occurrences,
    then by the phrase. An empty table gives an empty result.
    """
    graph = count_graph(df, text, lang, least)
    words = graph.where("next is null and not contains(node, ' ')").select("lang", "node", "n")
    nodes = graph.where("next is null and contains(node, ' ')").select("lang", "node", F.col("n").alias("flow"))
    into = F.concat_ws(" ", F.substring_index("node", " ", -1), F.col("next"))
    edges = graph.where("next is not null").select("lang", "node", "next", "n", into.alias("into"))
    edges = saved(edges.join(nodes, ["lang", "node"]).join(nodes.select("lang", F.col("node").alias("into"), F.col("flow").alias("into_flow")), ["lang", "into"]))
    passages = compact_paths(edges)

    # A pair inside a triple that is frequent enough goes.
    around = edges.select("lang", "node", "n").unionAll(edges.select("lang", F.col("into").alias("node"), "n"))
    around = around.groupBy("lang", "node").agg(F.max("n").alias("around"))
    pairs = nodes.join(around, ["lang", "node"], "left").where(F.col("around").isNull() | (100 * F.col("around") < share * F.col("flow")))
    first, last = F.substring_index("node", " ", 1), F.substring_index("node", " ", -1)
    found = pairs.select(
        "lang", "node", F.col("node").alias("phrase"), F.col("flow").alias("a"), first.alias("first"), last.alias("last"),
        F.lit(None).cast("long").alias("head"), F.lit(None).cast("long").alias("tail"),
    ).unionAll(edges.select("lang", "node", F.concat_ws(" ", "node", "next"), "n", first, "next", "flow", "into_flow"))
    counts = words.select("lang", F.col("node").alias("first"), F.col("n").alias("f_first"))
    found = found.join(counts, ["lang", "first"]).join(counts.toDF("lang", "last", "f_last"), ["lang", "last"])

    def cut(left: str, right: str) -> F.Column:
        """Score of one cut in exact decimals: 38 digits hold a million times the square of 10^16 occurrences."""
        score = f"(cast(1000000 * cast(a as decimal(16,0)) * cast(a as decimal(16,0)) as decimal(38,0)) div (cast({left} as decimal(19,0)) * cast({right} as decimal(19,0))))"
        return F.expr(f"struct({score} as score, {left} as l, {right} as r)")

    one, two = cut("f_first", "coalesce(tail, f_last)"), cut("head", "f_last")
    best = F.when(F.col("head").isNotNull() & (two["score"] < one["score"]), two).otherwise(one)
    sizes = bounded_broadcast(words.groupBy("lang").agg(F.sum("n").alias("n")))
    # A triple belongs to the passage of its first pair only if the path goes on with it.
    node = F.when(F.col("head").isNull() | ((F.col("a") == F.col("head")) & (F.col("a") == F.col("tail"))), F.col("node"))
    ranked = found.select("lang", node.alias("node"), "phrase", "a", best.alias("best")).select("lang", "node", "phrase", "a", "best.*")
    # The limit is applied before rows meet, so no task gets more than the best of each other one.
    order = "row_number() over (partition by lang order by score desc, a desc, phrase)"
    listed = ranked.withColumn("rank", F.expr(order)).where(F.col("rank") <= top)
    return listed.join(sizes, "lang").join(passages, ["lang", "node"], "left").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "passage"
    )
