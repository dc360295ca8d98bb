"""Compile chat templates to Python closures and format conversations with them.

The template language has text, `{{ expression }}`, `{% for turn in turns %}`,
`{% if %}` / `{% elif %}` / `{% else %}` and `{% generation %}` blocks, whose text is what a
model learns to write.  Expressions are string literals, `turn.role`,
`turn.text`, `==`, `!=`, `and`, `or`, `not` and `+`.  There are no calls, attributes of objects or imports, so a template from
anywhere can do nothing but text.

A template is parsed into a syntax tree, parts that depend on no turn are
folded into constants, and each remaining node becomes one closure.

Control strings are marked by `<|`.  Inside texts, `<` before any run of
backslashes and `|` gets one more backslash, so no text can form a control
string, and reading back takes it away again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*')|([A-Za-z_][\w.]*)|(==|!=|\+|\(|\)))")
TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
NAMES = ("turn.role", "turn.text")

CHAT = ("{% for turn in turns %}<|turn|>{{ turn.role }}<|text|>"
        "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text }}{% endgeneration %}"
        "{% else %}{{ turn.text }}{% endif %}<|end|>{% endfor %}")


class TemplateError(ValueError):
    """The template is not in the language."""


class Node(NamedTuple):
    kind: str  # const, name, not, ==, !=, and, or, +, out, if, generation, all, for
    value: object = None
    parts: tuple = ()


class Span(NamedTuple):
    text: str
    learned: bool


def escape(text: str) -> str:
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_expression(source: str) -> Node:
    tokens, at = [], 0
    while source[at:].strip():
        found = TOKEN.match(source, at)
        if not found:
            raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
        tokens.append(found)
        at = found.end()
    tokens.reverse()

    def ahead(*symbols: str) -> str | None:
        symbol = tokens[-1].group().strip() if tokens else None
        return symbol if symbol in symbols else None

    def chain(symbols: tuple[str, ...], part: Callable[[], Node]) -> Callable[[], Node]:
        def parse() -> Node:
            left = part()
            while symbol := ahead(*symbols):
                tokens.pop()
                left = Node(symbol, parts=(left, part()))
            return left
        return parse

    def single() -> Node:
        if not tokens:
            raise TemplateError(f"incomplete expression: {source!r}")
        token = tokens.pop()
        if token[1] is not None:
            return Node("const", re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], token[1][1:-1], flags=re.S))
        if token[2] == "not":
            return Node("not", parts=(compared(),))
        if token[2] in NAMES:
            return Node("name", token[2])
        if token[3] == "(":
            inner = either()
            if not ahead(")"):
                raise TemplateError(f"missing ) in {source!r}")
            tokens.pop()
            return inner
        raise TemplateError(f"unknown name {token.group().strip()!r}")

    compared = chain(("==", "!="), chain(("+",), single))
    either = chain(("or",), chain(("and",), compared))
    tree = either()
    if tokens:
        raise TemplateError(f"unexpected {tokens[-1].group().strip()!r} in {source!r}")
    return tree


def parse(template: str) -> Node:
    pieces = [p for p in TAG.split(template) if p][::-1]

    def block(*ends: str) -> tuple[Node, str]:
        found = []
        while pieces:
            piece = pieces.pop()
            if piece.startswith("{{"):
                found.append(Node("out", parts=(parse_expression(piece[2:-2]),)))
            elif not piece.startswith("{%"):
                found.append(Node("out", parts=(Node("const", piece),)))
            else:
                tag = " ".join(piece[2:-2].split())
                word = tag.split(" ")[0]
                if word in ends:
                    return Node("all", parts=tuple(found)), tag
                found.append(statement(tag, word))
        if ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        return Node("all", parts=tuple(found)), ""

    def condition(tag: str) -> Node:
        then, end = block("elif", "else", "endif")
        other = Node("all")
        if end.startswith("elif"):
            other = condition(end)
        elif end == "else":
            other, _ = block("endif")
        return Node("if", parts=(parse_expression(tag.split(" ", 1)[1] if " " in tag else ""), then, other))

    def statement(tag: str, word: str) -> Node:
        if word == "if":
            return condition(tag)
        if tag == "generation":
            return Node("generation", parts=(block("endgeneration")[0],))
        if tag == "for turn in turns":
            return Node("for", parts=(block("endfor")[0],))
        raise TemplateError(f"unknown statement {tag!r}")

    return block()[0]


OPERATIONS: dict[str, Callable] = {
    "not": lambda a: not a, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "+": lambda a, b: str(a) + str(b)}


def fold(node: Node) -> Node:
    """The same tree with constant expressions, branches and neighbouring texts computed."""
    parts = tuple(fold(p) for p in node.parts)
    if node.kind in OPERATIONS and all(p.kind == "const" for p in parts):
        return Node("const", OPERATIONS[node.kind](*(p.value for p in parts)))
    if node.kind == "if" and parts[0].kind == "const":
        return parts[1] if parts[0].value else parts[2]
    if node.kind == "all":
        flat: list[Node] = []
        for part in (q for p in parts for q in (p.parts if p.kind == "all" else (p,))):
            if flat and part.kind == flat[-1].kind == "out" and part.parts[0].kind == flat[-1].parts[0].kind == "const":
                flat[-1] = Node("out", parts=(Node("const", flat[-1].parts[0].value + part.parts[0].value),))
            else:
                flat.append(part)
        return flat[0] if len(flat) == 1 else Node("all", parts=tuple(flat))
    return node._replace(parts=parts)


def expression(node: Node) -> Callable[[dict], object]:
    if node.kind == "const":
        return lambda names, value=node.value: value
    if node.kind == "name":
        return lambda names, name=node.value: names[name]
    parts, apply = [expression(p) for p in node.parts], OPERATIONS[node.kind]
    return lambda names: apply(*(p(names) for p in parts))


def writer(node: Node) -> Callable[[dict, list[Span], bool], None]:
    """A closure that appends a node's spans for one turn's names."""
    if node.kind == "out":
        value = expression(node.parts[0])
        return lambda names, out, learned: out.append(Span(str(value(names)), learned))
    if node.kind == "if":
        test, then, other = expression(node.parts[0]), writer(node.parts[1]), writer(node.parts[2])
        return lambda names, out, learned: (then if test(names) else other)(names, out, learned)
    if node.kind == "generation":
        inner = writer(node.parts[0])
        return lambda names, out, learned: inner(names, out, True)
    if node.kind == "for":
        raise TemplateError("turns can be listed once, outside of other statements")
    parts = [writer(p) for p in node.parts]

    def each(names: dict, out: list[Span], learned: bool) -> None:
        for part in parts:
            part(names, out, learned)
    return each


class ChatTemplate:
    """A compiled template: the text before, for and after the turns."""

    def __init__(self, source: str):
        tree = fold(parse(source))
        parts = tree.parts if tree.kind == "all" else (tree,)
        loops = [i for i, p in enumerate(parts) if p.kind == "for"]
        if len(loops) != 1:
            raise TemplateError("a template lists its turns exactly once")
        at = loops[0]
        around = [parts[:at], parts[at].parts, parts[at + 1:]]
        before, self.turn, after = (writer(fold(Node("all", parts=p))) for p in around)
        self.before, self.after = self.constant(before), self.constant(after)

    @staticmethod
    def constant(write: Callable) -> str:
        out: list[Span] = []
        try:
            write({}, out, False)
        except KeyError as name:
            raise TemplateError(f"{name} is known inside the list of turns only") from None
        return "".join(span.text for span in out)

    def turn_spans(self, role: str | None, text: str | None) -> list[Span]:
        """One turn, its role and text escaped."""
        out: list[Span] = []
        self.turn({"turn.role": escape(role or ""), "turn.text": escape(text or "")}, out, False)
        return out

    def render(self, turns: Iterable[tuple[str | None, str | None]]) -> list[Span]:
        """A whole conversation."""
        spans = [span for role, text in turns for span in self.turn_spans(role, text)]
        return [Span(self.before, False), *spans, Span(self.after, False)]


def read_turn(text: str) -> tuple[str, str]:
    """Role and text of one turn written by the template `CHAT`."""
    role, _, rest = text.removeprefix("<|turn|>").partition("<|text|>")
    return unescape(role), unescape(rest.removesuffix("<|end|>"))
