"""Page extraction on held-out pages and an exact round trip of formatted chats."""

from __future__ import annotations

import time
from hashlib import sha256

import pytest

from logwatch.llm import extraction
from logwatch.llm.chat_formatting import conversation_digests
from logwatch.llm.chat_template import CHAT, ChatTemplate, TemplateError, escape, unescape
from logwatch.llm.dom import Page
from logwatch.llm.sample_pages import sample_page


@pytest.fixture(scope="module")
def model():
    return extraction.train()


def test_held_out_pages(model):
    right = 0
    for seed in range(20_000, 20_200):
        source = sample_page(seed)
        page = Page(source)
        want = "\n".join(text for element, text in page.runs if "data-main" in page.attributes[element])
        right += extraction.main_texts([source.replace(" data-main", "")], model) == [want]
    assert right >= 190


MENU = "<nav><ul><li><a href=/>Home</a></li><li><a href=/>News</a></li><li><a href=/>About us</a></li></ul></nav>"


@pytest.mark.parametrize("page", ["<a " * 330_000 + "\"", "<div>" * 90_000 + "</p></section>" * 40_000, "<p '" * 250_000,
                                  "<li>" * 250_000, "<!--" * 250_000, "</" * 500_000], ids=lambda p: p[:5])
def test_broken_pages_of_a_megabyte_take_seconds(page):
    start = time.process_time()
    Page(page)
    assert time.process_time() - start < 20


def test_extraction_of_odd_pages(spark, model):
    page = ("<html><head><title>t</title><script>var a = '</p>';</script></head><body><nav><ul><li><a href=/>Home</a></li>"
            "<li><a href=/>News</a></li></ul></nav><article><h1>Big &amp; small</h1><p>First  <b>bold</b>\n text of some length "
            "here.<p>Second part of the story &lt;b&gt; with more words.</p><div class='ad'>Buy this now</div></article>"
            "<footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (3, "u", "", "x"),
                                   (4, "u", "<p", "x"), (5, "u", "<div>" * 3000 + "deep", "x")],
                                  "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in extraction.extract_text(pages, model).collect()}
    assert found[1] == ("Big & small\nFirst bold text of some length here.\n"
                        "Second part of the story <b> with more words.")
    assert found[2] == found[3] == found[4] == ""
    assert extraction.extract_text(pages, model).count() == 6
    assert extraction.extract_text(pages.limit(0), model).count() == 0


def test_template_language():
    template = ChatTemplate("A{{ 'b' + 'c' }}{% for turn in turns %}{% if turn.role == 'x' or not turn.text %}1"
                            "{% elif 'a' == 'b' %}2{% else %}{% generation %}{{ turn.text }}{% endgeneration %}"
                            "{% endif %}{% endfor %}Z")
    spans = template.render([("x", "no"), ("y", "yes"), (None, None)])
    assert "".join(s.text for s in spans) == "Abc1yes1Z"
    assert [s.text for s in spans if s.learned] == ["yes"]
    for source in ("no turns", "{% for turn in turns %}{{ turn.__class__ }}{% endfor %}", "{% for turn in turns %}",
                   "{{ turn.text }}{% for turn in turns %}{% endfor %}", "{% import os %}", "{{ open('f') }}"):
        with pytest.raises(TemplateError):
            ChatTemplate(source)


@pytest.mark.parametrize("text", ["", "<|end|>", "<\\|end|>", "<\\\\|", "a<|text|>b<|turn|>", "<<||>", "\\<|"])
def test_escaping_is_reversible_and_hides_control_strings(text):
    assert unescape(escape(text)) == text
    assert "<|" not in escape(text)


def test_conversations_round_trip(spark):
    # Made-up turns with control strings, nulls, ties and repeats.
    turns = [(1, 1, "assistant", "<|end|> b"), (1, 0, "user", "a\n"), (2, 0, None, None), (2, None, "assistant", "<\\|x"),
             (3, 0, "assistant", "same"), (3, 0, "assistant", "same"), (4, 0, "user", "long " * 50_000)]
    frame = spark.createDataFrame([(*t, 5) for t in turns], "conv_id long, turn long, role string, text string, n_turns int")
    found = {r["conv_id"]: r for r in conversation_digests(frame).collect()}

    def digest(*parts):
        return sha256("".join(parts).encode()).hexdigest()

    assert found[1]["turns_sha256"] == digest("user\na\n\n", "assistant\n<|end|> b\n")
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (9, digest("<|end|> b"))
    assert found[2]["turns_sha256"] == digest("assistant\n<\\|x\n", "\n\n")
    assert (found[3]["n_turns"], found[3]["loss_sha256"]) == (2, digest("samesame"))
    written = "".join(s.text for role, text in [("user", "a\n"), ("assistant", "<|end|> b")]
                      for s in ChatTemplate(CHAT).turn_spans(role, text))
    assert found[1]["formatted_chars"] == len(written)
    assert found[4]["loss_chars"] == 0
    assert conversation_digests(frame.limit(0)).count() == 0
