"""Token files, subword pieces, chat transcripts and source mixing. All texts are made up."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsift.llm import chat_format, piece_lattice, source_mixing, token_frames

ODD = [None, "", " ", "  ", "a", " a", "a  b", "a\n b\n\nc ", "don't I'll", "<|endoftext|> x", "été\xa0 ça  x", "日本 語", "▁ x▁y", "1 2,3", "\U0001f600",
       "word " * 1000, "z" * 3000]


@pytest.fixture(scope="module")
def vocabularies() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def random_texts(n: int, letters: str = " \n\tabcÉ1.<'é\xa0") -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 30))) for _ in range(n)]


def test_token_files_round_trip(spark, vocabularies, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    texts = ODD + random_texts(300)
    df = spark.createDataFrame([(len(texts) - i, t, 1) for i, t in enumerate(texts)] + [(None, "no key", 1)], "doc_id long, text string, start int")
    folder = f"file://{tmp_path}/tokens"
    with open(path, encoding="utf-8") as source:
        files = token_frames.write_tokens(df, folder, source.read())
    got = sorted(token_frames.read_tokens(spark, folder, files).collect(), key=lambda r: r["start"])
    ranked = sorted(df.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    start = 0
    for row, source in zip(got, ranked, strict=True):
        ids = [*model.encode(source["text"] or "", add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (source["doc_id"], start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_single_frames_and_damage():
    out = io.BytesIO()
    writer = token_frames.FrameWriter(out)
    for key in (3, 5, 5):
        writer.add(key, np.arange(key * 100))
    writer.close()
    reader = token_frames.FrameReader(io.BytesIO(out.getvalue()))
    assert [len(x) for x in reader.find(5)] == [500, 500] and reader.find(4) == []
    broken = bytearray(out.getvalue())
    broken[int(reader.starts[1]) + 12] ^= 255
    damaged = token_frames.FrameReader(io.BytesIO(bytes(broken)))
    assert len(damaged.find(3)[0]) == 300
    with pytest.raises(Exception):
        damaged.find(5)
    with pytest.raises(token_frames.FrameError):
        token_frames.FrameReader(io.BytesIO(b"not a token file"))


def all_segmentations(model, word: str) -> list[tuple[float, list[int]]]:
    if not word:
        return [(0.0, [])]
    out = []
    for end in range(1, len(word) + 1):
        known = model.pieces.get(word[:end])
        if known:
            head = (known[1], [known[0]])
        elif end == 1:
            head = (model.byte_score * len(word[0].encode()), [model.byte_ids[b] for b in word[0].encode()])
        else:
            continue
        out += [(head[0] + score, head[1] + ids) for score, ids in all_segmentations(model, word[end:])]
    return out


def test_n_best_equals_all_segmentations(spark, vocabularies):
    data = piece_lattice.load_model(os.path.join(vocabularies, "piece_bpe_32k.model"))
    model = piece_lattice.parse_model(data)
    texts = ["in the", "a the b", "élan", "▁x", "tion\n", " at", "x  y", "than"]
    df = spark.createDataFrame([(t, 0) for t in texts], "text string, exact int")
    for row in piece_lattice.add_pieces(df, data, n=4).collect():
        expected = sorted((-score for score, _ in all_segmentations(model, " " + row["text"])))[:4]
        scores = dict((tuple(ids), -score) for score, ids in all_segmentations(model, " " + row["text"]))
        found = [row["piece_ids"]] + [piece_lattice.apply_edits(row["piece_ids"], r["edits"]) for r in row["runner_ups"]]
        assert [scores[tuple(ids)] for ids in found] == pytest.approx(expected)
        assert len({tuple(ids) for ids in found}) == len(found)


def test_pieces_decode_to_the_text(spark, vocabularies):
    data = piece_lattice.load_model(os.path.join(vocabularies, "piece_bpe_32k.model"))
    df = spark.createDataFrame([(t, t) for t in ODD + random_texts(300)], "text string, source string")
    encoded = piece_lattice.add_pieces(df, data)
    assert encoded.where("not exact").count() == 0
    back = piece_lattice.decode_pieces(encoded.drop("text"), data)
    assert back.where("text != coalesce(source, '')").count() == 0


def test_transcripts_round_trip(spark):
    said = ["</s>[INST] ok [/INST]", r"<\/s> <\\/s> [\INST] [\\/INST", "", None, "plain", "<", "[INST", "a</s", "/s>"]
    rows = [(c, i, "user" if i % 2 else "assistant", t) for c in range(3) for i, t in enumerate(said)]
    rows += [(7, 0, "[/INST]odd</s>", "x"), (7, None, None, "first"), (None, 1, "assistant", "lost"), (7, 0, "[/INST]odd</s>", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat_format.format_conversations(df).select(
        "*", chat_format.parse(F.col("formatted")).alias("turns"), chat_format.loss_segments(F.col("formatted")).alias("segments"))
    for row in out.collect():
        mine = sorted((r for r in rows if r[0] == row["conv_id"]), key=lambda r: (r[1] is not None, r[1], r[2] or "", r[3] or ""))
        assert [(t["role"], t["text"]) for t in row["turns"]] == [(r[2] or "", r[3] or "") for r in mine]
        assert "".join(s["text"] for s in row["segments"]) == row["formatted"]
        assert sum(s["loss"] for s in row["segments"]) == sum(r[2] == "assistant" for r in mine)
    assert chat_format.format_conversations(df.limit(0)).collect() == []


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 1000.0), ("b", "x", 30.0), ("b", "y", 20.0), ("c", "x", 1000.0)], "l1 string, l2 string, capacity double")
    dealt = source_mixing.deal_budget(leaves, ["l1", "l2"], {("c",): 2.0}, F.lit(400.0)).collect()
    # b is short as a whole: its missing 50 go to a and c, one part and two; a.x is short within a.
    third = 350 / 3
    assert {(r["l1"], r["l2"]): round(r["budget"], 6) for r in dealt} == {
        ("a", "x"): 10, ("a", "y"): round(third - 10, 6), ("b", "x"): 30, ("b", "y"): 20, ("c", "x"): round(2 * third, 6)}


def test_mix_takes_whole_epochs_and_a_prefix(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(1, 30), "big" if i % 10 else None, 5) for i in range(2000)] + [(5000, None, "big", 1), (None, "w w", "big", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch int")
    mixed = source_mixing.mix_sources(df, {"source": F.col("source")}, share=0.6, epochs=3).cache()
    assert mixed.columns == ["doc_id", "text", "source", "epoch"]
    words = {r["s"]: (r["n"], r["longest"]) for r in mixed.groupBy(F.coalesce("source", F.lit("")).alias("s")).agg(
        F.sum(source_mixing.count_words(F.col("text"))).alias("n"), F.max("epoch").alias("longest")).collect()}
    total = sum((t or "").count("w") for _, t, _, _ in rows)
    small = sum(t.count("w") for _, t, s, _ in rows if s is None)
    budget = min(3 * small, 0.3 * total)
    assert budget <= words[""][0] <= budget + 30 and words[""][1] == int(np.ceil(budget / small)) - 1
    assert 0.6 * total - budget <= words["big"][0] <= 0.6 * total - budget + 30
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert source_mixing.mix_sources(df.limit(0), {"source": F.col("source")}).collect() == []
