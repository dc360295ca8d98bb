"""Extract the main text of web pages with boosted trees over the DOM's elements.

A page's block elements are described by text density, links, depth, siblings
and the words of their attributes.  The model gives each element the odds that
it holds main text.  Decoding then picks the likeliest set of elements in
which an element is kept only together with all elements around it, so no
text is kept inside a part that is dropped.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from logwatch.llm.arrow import int64, map_slices, read_table, text_array
from logwatch.llm.boosting import Boosted, boost
from logwatch.llm.dom import Page, attribute_words
from logwatch.llm.sample_pages import sample_page

TAGS = (("nav", "menu"), ("header",), ("footer",), ("aside",), ("form", "button", "select", "fieldset", "dialog"),
        ("article", "main"), ("section",), ("p", "blockquote", "pre"), ("h1",), ("h2", "h3", "h4", "h5", "h6"),
        ("li",), ("ul", "ol", "dl"), ("table", "tr", "td", "th"))
# Words in class, id, role and label that tell what an element is for.
ATTRIBUTES = (
    ("article", "content", "post", "entry", "story", "body", "text", "main", "articlebody"),
    ("menu", "nav", "navigation", "navbar", "breadcrumb", "breadcrumbs", "toc", "links", "pagination", "pager"),
    ("header", "masthead", "banner", "logo", "topbar"),
    ("footer", "copyright", "contentinfo", "legal", "imprint"),
    ("sidebar", "side", "widget", "related", "recommended", "complementary", "aside", "rail", "trending", "popular"),
    ("notice", "cookie", "cookies", "consent", "alert", "popup", "modal", "newsletter", "subscribe", "disclaimer",
     "warning", "gdpr", "paywall", "overlay", "hidden", "message", "signup", "announcement"),
    ("ad", "ads", "advert", "advertisement", "adverts", "sponsor", "sponsored", "promo", "promotion", "adsense",
     "advertising", "commercial"),
    ("comment", "comments", "discussion", "reply", "replies", "respond", "responses", "disqus", "reviews"),
    ("share", "social", "tags", "login", "search", "sharing", "follow"))
TRAINING_PAGES = 1000


def describe(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Features of each element, and the characters of text in it with all it contains."""
    n = len(page.tag)
    parent = np.array(page.parent)
    own = np.zeros(n)
    np.add.at(own, [i for i, _ in page.runs], [len(text) for _, text in page.runs])
    chars, links, tags = own.copy(), np.array(page.link_chars, dtype=float), np.array(page.tags_inside, dtype=float)
    known = np.zeros((n, len(TAGS) + len(ATTRIBUTES)))
    for i in range(1, n):
        known[i, :len(TAGS)] = [page.tag[i] in group for group in TAGS]
        if page.attributes[i]:
            words = attribute_words(page.attributes[i])
            known[i, len(TAGS):] = [not words.isdisjoint(group) for group in ATTRIBUTES]
    around, depth = np.zeros_like(known), np.zeros(n)
    siblings, place, before = np.zeros(n), np.zeros(n), np.zeros(n)
    for i in range(1, n):
        p = parent[i]
        around[i] = np.maximum(around[p], known[p])
        depth[i], place[i] = depth[p] + 1, siblings[p]
        siblings[p] += 1
    for i in range(n - 1, 0, -1):
        chars[parent[i]] += chars[i]
        links[parent[i]] += links[i]
        tags[parent[i]] += tags[i]
    up = np.maximum(parent, 0)
    before = place / np.maximum(siblings[up], 1)
    figures = np.stack([np.log1p(own), np.log1p(chars), chars / (tags + 1), links / (chars + 1), depth, place, before,
                        siblings[up], siblings, chars / (chars[0] + 1), chars / (chars[up] + 1),
                        (chars[up] - chars) / np.maximum(siblings[up] - 1, 1)], axis=1)
    return np.concatenate([figures, known, around], axis=1), chars


def decode(page: Page, odds: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """The likeliest kept elements, none of them inside a dropped one."""
    odds = np.where(chars > 0, odds, 0.0)
    odds[0] = 0.0
    for i in range(len(odds) - 1, 0, -1):  # children come after their parents
        odds[page.parent[i]] += max(0.0, odds[i])
    kept = odds > 0
    kept[0] = True
    for i in range(1, len(odds)):
        kept[i] &= kept[page.parent[i]]
    return kept


def train(pages: int = TRAINING_PAGES) -> Boosted:
    """Fit on made-up pages, whose main text is known."""
    rows, labels = [], []
    for seed in range(pages):
        page = Page(sample_page(seed))
        described, chars = describe(page)
        holds = np.array(["data-main" in a for a in page.attributes])
        for i in range(len(holds) - 1, 0, -1):
            holds[page.parent[i]] |= holds[i]
        used = (chars > 0) & (np.arange(len(chars)) > 0)
        rows.append(described[used])
        labels.append(holds[used])
    return boost(np.concatenate(rows), np.concatenate(labels).astype(float))


def main_texts(sources: list[str | None], model: Boosted) -> list[str]:
    """The main text of each page: its blocks in page order, one to a line."""
    pages = [Page(s or "") for s in sources]
    described = [describe(p) for p in pages]
    odds = model.log_odds(np.concatenate([rows for rows, _ in described])) if pages else np.zeros(0)
    out, at = [], 0
    for page, (rows, chars) in zip(pages, described, strict=True):
        kept = decode(page, odds[at:at + len(rows)].copy(), chars)
        at += len(rows)
        out.append("\n".join(text for element, text in page.runs if kept[element]))
    return out


def extract_text(pages: DataFrame, model: Boosted) -> DataFrame:
    """`page_id, url, text, n_chars` for every row of `pages(page_id, url, html)`.

    Null and empty pages, and pages without main text, have an empty text.
    Repeated rows are extracted alike; other columns are not read.
    """

    def make():
        def apply(ids, urls, sources):
            texts = main_texts(sources, model)
            return {"page_id": int64(ids), "url": text_array(urls), "text": text_array(texts),
                    "n_chars": int64([len(t) for t in texts])}
        return apply

    return map_slices(pages.select("page_id", "url", "html"), make,
                      "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_text(read_table(spark, base_dir, "pages"), train())
