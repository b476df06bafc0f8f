"""Main text of made-up pages."""

from __future__ import annotations

import numpy as np
import pytest

from claimsift.llm.page_text import dense, extract_text, main_text, smoothed

PROSE = "Bridges carry roads over rivers, and the oldest ones still standing were built of stone by patient masons. " * 3
SAID = PROSE.strip()
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/c>Contact</a></ul>"


@pytest.mark.parametrize("around, inside", [
    (f"<nav>{MENU}</nav><article>%s</article><footer>&copy; us</footer>", True),
    (f"<header>{MENU}</header><main>%s</main><aside><p>{PROSE}</p></aside>", True),
    (f"<div id=top>{MENU}</div><div class=text>%s</div><div class='ad box'><p>{PROSE}</p></div>", False),
    (f"<article>%s<section id=comments><h3>Comments</h3><p>{PROSE}</p></section></article><form><p>{PROSE}</p></form>", True),
    (f"<script>var t='</p>';</script><style>p{{}}</style><nav>{MENU}<article>%s<div class=cookie-notice>{PROSE}</div></article>", True),
])
def test_keeps_the_article_and_nothing_else(around, inside):
    body = f"<h1>On  bridges</h1><p>{PROSE}</p><p>So it <b>is</b>.<p>{PROSE}"
    assert main_text(f"<html><head><title>T</title></head><body>{around % body}</body>") == f"On bridges {SAID} So it is. {SAID}"


def test_menus_without_telling_names_are_sparse():
    page = f"<div>{MENU}</div><p>{PROSE}</p><p>Yes.</p><p>{PROSE}</p><div>{MENU}</div>"
    assert main_text(page) == f"{SAID} Yes. {SAID}"


def test_white_space_references_and_line_breaks():
    assert main_text("<article><p> a&nbsp;&amp;\n\tb<br>c</p><p>&lt;d&gt; e<i>f</i></p></article>") == "a & b c <d> ef"


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain words", "plain words"), ("<p>", ""), ("<script>x", ""), ("a < b", "a < b"), ("<p>cut off <a href='", "cut off"),
    ("<p>seen</p><!-- never closed <p>x</p>", "seen"), ("</div></p>text</b>", "text"), ("<b>" * 50_000 + "deep", "deep"),
    ("<div>" * 50_000 + "deep" + "</p>" * 50_000, "deep"), ("<a " * 50_000, ""), ("<!--" * 50_000 + ">", ""),
])
def test_broken_pages(html, text):
    assert main_text(html) == text


def test_smoothing_keeps_constants_and_clusters_split():
    assert np.allclose(smoothed(np.full(9, 3.0)), 3.0)
    assert dense(np.array([1.0, 1.2, 8.0, 9.0, 1.1])).tolist() == [False, False, True, True, False]
    assert dense(np.full(4, 2.0)).all()


def test_rows_keep_their_columns(spark):
    rows = [(1, None, 5), (2, "", 6), (2, "", 6), (3, f"<p>{PROSE * 2000}", 7)]
    df = spark.createDataFrame(rows, "page_id long, html string, N_CHARS int")
    got = sorted((r["page_id"], r["n_chars"]) for r in extract_text(df).collect())
    assert got == [(1, 0), (2, 0), (2, 0), (3, len((PROSE * 2000).strip()))]
    assert extract_text(df.limit(0)).collect() == []
