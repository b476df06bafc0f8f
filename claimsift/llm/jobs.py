"""Corpus jobs over the tables of one folder: each applies one operator with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.llm import (
    chat_format, language_id, merkle_manifest, page_text, phrase_graph, piece_lattice, quality_gam, quality_rules, simhash_join,
    source_mixing, token_frames, toxicity, vector_range_join,
)
from claimsift.llm.texts import id_fold
from claimsift.session import work_dir
from claimsift.sources.tables import read_table


def embedding_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which embeddings say the same (cosine of 0.95 or more), and which one of each group stays?"""
    return vector_range_join.link_vectors(read_table(spark, tables, "embeddings"), "vec_id", "embedding", 0.95)


def document_language(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; documents of one id fold in four are held out of the training."""
    documents = read_table(spark, tables, "documents").withColumn("held_out", id_fold("doc_id", 4) == 2)
    model = language_id.train(documents.where("not held_out"), "lang")
    scored = language_id.add_language(documents.select("doc_id", "text", "held_out"), model)
    return scored.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic is every document? Labels of one id fold in five are held out of the training."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text", (id_fold("doc_id", 5) == 0).alias("held_out"))
    labels = read_table(spark, tables, "labels").where(id_fold("doc_id", 5) != 0)
    lexicon = toxicity.train(documents, labels, "toxic")
    return toxicity.add_toxicity(documents, lexicon).select("doc_id", "held_out", "score", "predicted", "n_hits")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, read them back and report each document's place, length and checksum."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        tokenizer = source.read()
    folder = work_dir(spark, "document_tokens")
    folder = folder if "://" in folder else f"file://{folder}"
    files = token_frames.write_tokens(read_table(spark, tables, "documents"), folder, tokenizer, end_id=0)
    return token_frames.read_tokens(spark, folder, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints of three-word shingles differ in at most 3 bits."""
    found = simhash_join.near_duplicates(read_table(spark, tables, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def formatted_conversations(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Render all conversations and report what parsing the rendered text gives back."""
    formatted = chat_format.format_conversations(conversations).select(
        "conv_id", "formatted", chat_format.parse(F.col("formatted")).alias("turns"),
        chat_format.loss_segments(F.col("formatted")).alias("segments"),
    )
    turns = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learned = F.concat_ws("", F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat_format.unescape(s["text"])))
    return formatted.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as subword pieces: the best segmentation and the two next best."""
    model = piece_lattice.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return piece_lattice.add_pieces(documents, model, n=3).drop("text")


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents pass the quality rules?"""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return quality_rules.apply_rules(documents).drop("text")


def domain(text: Column) -> Column:
    """Notes, articles or books, by the length of the text."""
    return F.when(F.length(text) < 1000, "notes").when(F.length(text) < 10_000, "articles").otherwise("books")


def mix_documents(documents: DataFrame) -> DataFrame:
    """Documents mixed by domain, language and source: articles count twice, all else alike, at most two epochs."""
    levels = {"domain": domain(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    return source_mixing.mix_sources(documents, levels, {("articles",): 2.0}, share=1.0, epochs=2)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents does the training mix take, and in which epochs?"""
    documents = read_table(spark, tables, "documents").select("doc_id", "text", "lang", "source")
    mixed = mix_documents(documents)
    return mixed.select("doc_id", domain(F.col("text")).alias("domain"), "lang", "source", "epoch")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """How good is every document? Labels of one id fold in five are held out of the training."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text", (id_fold("doc_id", 5) == 0).alias("held_out"))
    labels = read_table(spark, tables, "labels").where(id_fold("doc_id", 5) != 0)
    model = quality_gam.train(documents, labels, "quality")
    return quality_gam.add_quality(documents, model, threshold=0.3).select("doc_id", "held_out", "score", "predicted")


def audited_documents(documents: DataFrame, n_chars_found: str) -> DataFrame:
    """Which documents are still as the manifest recorded them?

    The manifest is made from ``documents``; column ``n_chars_found`` holds the
    length that an audit finds for the same row now.
    """
    def row_hash(n_chars: str) -> Column:
        return merkle_manifest.leaf_hash(*map(F.col, ("doc_id", "source", "lang", n_chars, "text")))

    text = merkle_manifest.hex_text
    manifest = merkle_manifest.build(
        documents, "doc_id", "lang", row_hash("n_chars"), {"found": row_hash(n_chars_found)}
    )
    root = F.lit(manifest.root)
    return merkle_manifest.climb(manifest, "found").select(
        F.col("key").alias("doc_id"), text(F.col("leaf")).alias("leaf"), text(F.col("subroot")).alias("subroot"), text(root).alias("root"),
        F.sha2(text(F.col("proof")), 256).alias("proof_sha256"),
        text(F.col("folded")).alias("folded_root"), (F.col("folded") == root).alias("verified"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return page_text.extract_text(pages).drop("html")


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest collocations of two and three words in each language."""
    return phrase_graph.collocations(read_table(spark, tables, "documents"))
