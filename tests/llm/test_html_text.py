"""Main text of made-up pages with known articles."""

from __future__ import annotations

import pytest

from matchlens.llm.html_text import extract_text, main_text
from tests.llm.brute import frame

STORY = ["A short title", "First part &amp; more, with enough words to read like prose.", "Yes.", "Last&nbsp;part\n of   it, <b>bold</b>ly<br>told."]
WANT = "A short title\nFirst part & more, with enough words to read like prose.\nYes.\nLast part of it, boldly told."
BODY = f"<h1>{STORY[0]}</h1><p>{STORY[1]}</p><p>{STORY[2]}<p>{STORY[3]}</p>"
AROUND = (
    "<html><head><title>T</title><style>p{{}}</style><script>var t='</p><p>no';</script></head><body>"
    "<header><p>Site name and a long slogan that reads like prose, in full.</p></header>"
    "<nav><ul><li><a href=/a>Menu</a></li></ul></nav><div class='cookie-notice'>We use cookies and say so at length here.</div>"
    "{}"
    "<aside><p>Sidebar text that is long enough to be taken for an article.</p></aside>"
    "<form><label>Your name</label></form>"
    "<section id=comments><article class=comment><p>A reader's comment, rather long and well written too.</p></article></section>"
    "<!-- note --><footer>&copy; someone</footer></body></html>"
)


@pytest.mark.parametrize("body", [
    f"<article>{BODY}</article>", f"<main>{BODY}</main>", f"<div class=content>{BODY}</div>",
    f"<article><div>{BODY}</div><div class='share'>Share this</div><div class=ads>Buy now</div></article>",
])
def test_article_alone(body):
    assert main_text(AROUND.format(body)) == WANT


def test_headings_and_lists_stay_without_an_article():
    prose, item = "Words that read like prose. " * 15, "A point of the list that is worth keeping, number {}"
    parts, want = [], []
    for k in range(4):
        items = [item.format(i) for i in range(8)]
        parts.append(f"<h2>Heading number {k}</h2>\n<p>{prose}</p>\n<ul>\n" + "\n".join(f"<li>{i}</li>" for i in items) + "</ul>")
        want += [f"Heading number {k}", prose.strip(), *items]
    assert main_text(AROUND.format(f"<div>{''.join(parts)}</div>")) == "\n".join(want)


def test_links_at_the_end_of_an_article_go():
    prose = "<p>" + "Words that read like prose. " * 15 + "</p>"
    links = "\n".join(f"<li><a href=/{i}>Story {i}</a></li>" for i in range(20))
    text = main_text(f"<article>{prose * 3}<ul>{links}</ul></article>")
    assert text.count("prose") == 45 and "Story 9" not in text


@pytest.mark.parametrize("frame", [
    "<div class='has-sidebar'>{}</div>", "<div class=no-ads>{}</div>", "<div id=social-app><div class=banner-page>{}</div></div>",
    "<form action=/>{}</form>",
])
@pytest.mark.parametrize("body", [f"<article>{BODY}</article>", f"<main>{BODY}</main>", f"<div>{BODY}</div>"])
def test_names_of_the_page_frame_remove_nothing(frame, body):
    assert main_text(frame.format(AROUND.format(body))) == WANT
    assert main_text(AROUND.format(frame.format(body))) == WANT


def test_references_that_close_an_article_stay():
    prose = "<p>" + "Words that read like prose. " * 15 + "</p>"
    sources = "".join(f"<li><a href='https://example.org/{i}'>Source {i}</a></li>" for i in range(8))
    text = main_text(AROUND.format(f"<article>{prose * 3}<h2>Sources</h2><ol>{sources}</ol></article>"))
    assert text.splitlines()[3:] == ["Sources", *(f"Source {i}" for i in range(8))]


def test_unseen_parts_within_a_line_leave_it_whole():
    line = "One <script>var a = '<p>';</script>line <svg><title>icon</title></svg>of <span class=advert>Buy now!</span>text<span hidden>x</span>."
    assert main_text(f"<article><p>{line}</p></article>") == "One line of text."


def test_tiny_and_broken_pages():
    assert main_text(AROUND.format("<article><p>Hi.</p></article>")) == "Hi."
    assert main_text("<article><p>One<p>Two</article") == "One\nTwo"
    assert main_text("plain &lt;text&gt;") == "plain <text>"
    assert [main_text(x) for x in (None, "", "<![if x]>", "<nav>a</nav>", "<p></p>")] == [""] * 5
    assert main_text("<article>" + "<p>word" * 30_000).count("word") == 30_000


def test_frame(spark):
    pages = frame(spark, [(1, "<p>a</p>", "x"), (1, None, "x"), (None, "", None)], "page_id LONG, html STRING, text STRING")
    rows = extract_text(pages).collect()
    assert sorted((r.page_id or 0, r.text) for r in rows) == [(0, ""), (1, ""), (1, "a")]
    assert extract_text(frame(spark, [], "page_id LONG, html STRING")).collect() == []
