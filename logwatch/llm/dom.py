"""A small tolerant HTML reader: block elements as a tree, text runs in page order."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var".split())
# Elements that hold no text of the page.
HIDDEN = ("script", "style", "template", "noscript", "svg", "iframe", "title", "textarea", "object", "math")
# An opening tag closes these open elements, up to the named containers.
ENDS_BEFORE = {"li": ({"li"}, {"ul", "ol", "menu"}), "tr": ({"tr", "td", "th"}, {"table"}),
               "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
               "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"})}
# A quote that nothing closes is part of its tag; what has matched is never tried in another way.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?>\"[^\"]*\"|'[^']*'|[^'\">]++|['\"])*+)(>|\Z)|<[!?/][^>]*+(?:>|\Z)",
                    re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")


class Page:
    """Block elements by number; `parent[i] < i`, and element 0 is the root."""

    def __init__(self, html: str):
        self.tag, self.attributes, self.parent, self.tags_inside = ["#root"], [""], [-1], [0]
        self.runs: list[tuple[int, str]] = []  # element, text between its child elements
        self.link_chars = [0]
        self._read(html)

    def _read(self, html: str) -> None:
        stack, pending, links, at = [0], [], 0, 0
        is_open = Counter()  # elements on the stack by name

        def flush() -> None:
            text = " ".join("".join(pending).split())
            if text:
                self.runs.append((stack[-1], text))
            pending.clear()

        def close(upto: int) -> None:
            flush()
            is_open.subtract(self.tag[i] for i in stack[upto:])
            del stack[upto:]

        while at < len(html):
            found = MARKUP.search(html, at)
            text = unescape(html[at:found.start() if found else len(html)])
            if text:
                pending.append(text)
                self.link_chars[stack[-1]] += len(text) if links else 0
            if not found:
                break
            at, tag = found.end(), (found[2] or "").lower()
            if not tag:
                continue
            if tag in HIDDEN:
                if not found[1] and not found[3].endswith("/"):
                    end = re.compile(rf"</{tag}\s*[^>]*(?:>|\Z)", re.I).search(html, at)
                    at = end.end() if end else len(html)
            elif tag in INLINE or tag in VOID:
                links = max(0, links + (-1 if found[1] else 1)) if tag == "a" else links
                self.tags_inside[stack[-1]] += 1
                if tag in VOID:
                    pending.append(" ")
            elif found[1]:
                for depth in range(len(stack) - 1, 0, -1) if is_open[tag] else ():
                    if self.tag[stack[depth]] == tag:
                        close(depth)
                        break
            else:
                links = 0
                flush()
                ends, within = ENDS_BEFORE.get(tag, ((), ()))
                for depth in range(len(stack) - 1, 0, -1):
                    name = self.tag[stack[depth]]
                    if name in within:
                        break
                    if name in ends or depth == len(stack) - 1 and name == "p":
                        close(depth)
                    elif not any(is_open[end] for end in ends):
                        break
                self.tag.append(tag)
                self.attributes.append(found[3])
                self.parent.append(stack[-1])
                self.tags_inside.append(1)
                self.link_chars.append(0)
                stack.append(len(self.tag) - 1)
                is_open[tag] += 1
        flush()


def attribute_words(source: str) -> set[str]:
    """The words of an element's class, id, role and label, in lower case."""
    words: set[str] = set()
    for name, *values in ATTRIBUTE.findall(source):
        if name.lower() in ("class", "id", "role", "aria-label", "itemprop"):
            parted = re.sub(r"([a-z])([A-Z])", r"\1 \2", unescape("".join(values)))
            words.update(re.findall(r"[a-z]+", parted.lower()))
        elif name.lower() == "hidden":
            words.add("hidden")
    return words
