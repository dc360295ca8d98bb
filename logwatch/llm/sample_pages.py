"""Made-up web pages with marked main text, to train the extraction model on.

Pages vary in layout, element names, class names and amount of text.  The
words are random letters, so the model learns from structure alone.  Elements
of the main text carry the attribute `data-main`.
"""

from __future__ import annotations

import numpy as np

MAIN = ("article", "main", "section", 'div class="content"', 'div id="main-content"', 'div class="post-body"',
        'div class="entry"', 'div class="story text"', "div", 'article class="post"', 'div itemprop="articleBody"',
        'div role="main"', 'section class="page-body"')
MENUS = ("nav", 'div class="menu"', 'ul id="navigation"', 'div class="navbar"', 'nav class="breadcrumbs"',
         'div role="navigation"', 'div class="top-links"', 'div class="toc"')
HEADERS = ("header", 'div class="header"', 'div id="site-header"', 'div class="masthead"', 'header role="banner"')
FOOTERS = ("footer", 'div class="footer"', 'div id="site-footer"', 'div class="copyright"', 'div role="contentinfo"')
SIDES = ("aside", 'div class="sidebar"', 'div id="side"', 'aside class="widget"', 'div class="related"',
         'div class="recommended posts"', 'section class="related-articles"', 'div role="complementary"')
NOTICES = ('div class="notice"', 'div class="cookie-banner"', 'div id="consent"', 'div class="alert"',
           'section class="newsletter"', 'div class="popup modal"', 'div role="alert"', 'aside class="notice"',
           'p class="notice"', 'div class="disclaimer"', 'dialog')
ADVERTS = ('div class="ad"', 'div class="ads"', 'div class="advert"', 'aside class="sponsored"', 'div id="promo"',
           'div class="advertisement"', 'section class="sponsor"', 'p class="ad"', 'div class="banner-ad"')
COMMENTS = ('section id="comments"', 'div class="comments"', 'ol class="comment-list"', 'div class="reader-comments"',
            'section class="discussion"', 'div class="replies"', 'div id="respond"', 'section class="responses"')
FORMS = ("form", 'form class="search"', 'form id="login"', 'form class="subscribe"')
SHARES = ('div class="share"', 'ul class="social"', 'div class="tags"')


class _Writer:
    def __init__(self, seed: int):
        self.rng = np.random.default_rng(seed)

    def chance(self, p: float) -> bool:
        return bool(self.rng.random() < p)

    def pick(self, options):
        return options[int(self.rng.integers(len(options)))]

    def words(self, least: int, most: int) -> str:
        count = int(self.rng.integers(least, most + 1))
        letters = self.rng.integers(97, 123, (count, 8))
        return " ".join(bytes(row[:n].tolist()).decode() for row, n in
                        zip(letters, self.rng.integers(2, 9, count), strict=True)).capitalize() + "."

    def element(self, start: str, inside: str, main: bool = False) -> str:
        return f"<{start}{' data-main' * main}>{inside}</{start.split(' ')[0]}>"

    def links(self, least: int, most: int) -> str:
        items = "".join(f'<li><a href="/">{self.words(1, 3)}</a></li>' for _ in range(self.rng.integers(least, most)))
        return self.element("ul", items)

    def prose(self, main: bool, least: int, most: int) -> list[str]:
        """Paragraphs and, now and then, a heading, list, quote, table or code."""
        out = []
        for _ in range(self.rng.integers(least, most + 1)):
            kind = self.rng.random()
            if kind < 0.72:
                link = f' <a href="/">{self.words(1, 3)}</a> ' if self.chance(0.2) else " "
                out.append(self.element("p", self.words(1, 90) + link + self.words(1, 20), main))
            elif kind < 0.82:
                out.append(self.element(self.pick(("h2", "h3")), self.words(1, 6), main))
            elif kind < 0.9:
                items = "".join(self.element("li", self.words(1, 12), main) for _ in range(3))
                out.append(self.element(self.pick(("ul", "ol")), items))
            elif kind < 0.94:
                out.append(self.element("blockquote", self.element("p", self.words(5, 40), main)))
            elif kind < 0.97:
                cells = "".join(self.element("td", self.words(1, 3), main) for _ in range(3))
                out.append(self.element("table", self.element("tr", cells) * 2))
            else:
                out.append(self.element(self.pick(("pre", "div", "figcaption")), self.words(3, 40), main))
        return out

    def aside(self) -> str:
        """Something that is not main text and can stand anywhere."""
        kind = self.pick((SIDES, NOTICES, ADVERTS, ADVERTS, FORMS, SHARES))
        start = self.pick(kind)
        if kind is FORMS:
            return self.element(start, f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>")
        if kind is SHARES or kind is SIDES and self.chance(0.6):
            return self.element(start, (f"<h3>{self.words(1, 3)}</h3>" if self.chance(0.5) else "") + self.links(2, 8))
        text = self.words(2, 45)
        return self.element(start, text if start.startswith("p ") or self.chance(0.6) else f"<p>{text}</p>")

    def comments(self) -> str:
        posts = "".join(self.element(self.pick(('div class="comment"', "li", "article", "div")), "".join(
            self.prose(False, 1, 2))) for _ in range(self.rng.integers(1, 6)))
        return self.element(self.pick(COMMENTS), f"<h3>{self.words(1, 3)}</h3>" * self.chance(0.6) + posts)

    def short_page(self) -> str:
        """A few paragraphs, with or without a heading, an element around them and a menu or footer."""
        text = [self.element("p", self.words(1, 25), True) for _ in range(self.rng.integers(1, 4))]
        if self.chance(0.4):
            text.insert(0, self.element(self.pick(("h1", "h1", "h2")), self.words(1, 6), True))
        main = "".join(text)
        if self.chance(0.8):
            main = self.element(self.pick(MAIN), main)
        before = self.element(self.pick(MENUS), self.links(2, 8)) * self.chance(0.5)
        after = self.element(self.pick(FOOTERS), self.words(2, 12)) * self.chance(0.5)
        return f"<html><body>{before}{main}{after}</body></html>"

    def page(self) -> str:
        if self.chance(0.2):
            return self.short_page()
        heading = self.element("h1", self.words(2, 12), True)
        body = self.prose(True, 1, 14)
        if self.chance(0.3):  # a very short text is main text too
            styled = "<b>" * self.chance(0.4), "<br>" * self.chance(0.4)
            body = [self.element("p", self.words(1, 20).join(styled), True) for _ in range(self.rng.integers(1, 4))]
        for _ in range(self.rng.integers(0, 3)):
            body.insert(int(self.rng.integers(0, len(body) + 1)), self.aside())
        if self.chance(0.15):
            heading = self.element("header", heading)
        text = heading + "".join(body)
        if self.chance(0.12):
            text += self.comments()
        main = self.element(self.pick(MAIN), text)
        if self.chance(0.25):
            main = self.element(self.pick(("main", "div", 'div class="container"', 'div id="wrapper"')), main)
        parts = [self.element(self.pick(HEADERS), f"<p>{self.words(1, 9)}</p>" + self.links(0, 6) * self.chance(0.5)),
                 self.element(self.pick(MENUS), self.links(2, 10))]
        parts = [p for p in parts if self.chance(0.7)]
        parts += [self.aside() for _ in range(self.rng.integers(0, 3))] + [main]
        parts += [self.comments()] * self.chance(0.4) + [self.aside() for _ in range(self.rng.integers(0, 3))]
        if self.chance(0.85):
            parts.append(self.element(self.pick(FOOTERS), self.words(2, 25) + self.links(0, 5) * self.chance(0.4)))
        return "<html><body>" + "".join(parts) + "</body></html>"


def sample_page(seed: int) -> str:
    return _Writer(seed).page()
