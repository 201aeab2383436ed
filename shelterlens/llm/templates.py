"""Compiler for a small, sandboxed template language.

A template has text, ``{{ value }}`` outputs and the blocks ``for``, ``if``/``elif``/``else`` and
``generation`` (text that a model is trained to produce). Values are strings, names, fields
(``turn.role``), comparisons (== and !=), ``and``, ``or``, ``not``, ``+`` and the filters in
``FILTERS``. Nothing else can be reached from a template: no attributes, calls or imports.

The source is parsed into a syntax tree of tuples, constant parts are folded, and the tree becomes
nested Python closures. Rendering is lazy: it yields (text, generated) pieces while it reads the
data, so a long conversation is never held as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

PIECE = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([A-Za-z_]\w*)|(==|!=|[+|.()]))")
KEYWORDS = {"and", "or", "not"}


class TemplateError(ValueError):
    """The template does not follow the language."""


class Expression:
    """Recursive descent over one expression; ``tree`` is its folded syntax tree."""

    def __init__(self, source: str, filters: dict[str, Callable[[str], str]]):
        self.tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            m = TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(m[1] or m[2] or m[3])
            at = m.end()
        self.filters = filters
        self.tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")

    def take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def chain(self, part, *operators: str):
        left = part()
        while op := self.take(*operators):
            left = fold((op, left, part()))
        return left

    def either(self):
        return self.chain(lambda: self.chain(self.negated, "and"), "or")

    def negated(self):
        return fold(("not", self.negated())) if self.take("not") else self.chain(self.joined, "==", "!=")

    def joined(self):
        return self.chain(self.filtered, "+")

    def filtered(self):
        value = self.atom()
        while self.take("|"):
            name = self.tokens.pop(0) if self.tokens else ""
            if name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            value = fold(("filter", value, ("const", self.filters[name])))
        return value

    def atom(self):
        if self.take("("):
            inner = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return inner
        token = self.tokens.pop(0) if self.tokens else ""
        if token[:1] in ("'", '"') and token:
            return "const", token[1:-1]
        if not token.isidentifier() or token in KEYWORDS:
            raise TemplateError(f"expected a value, found {token!r}")
        value = ("name", token)
        while self.take("."):
            value = ("field", value, ("const", self.tokens.pop(0) if self.tokens else ""))
        return value


OPERATORS = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: str(a) + str(b),
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "filter": lambda a, f: f(str(a)),
    "field": lambda a, key: a.get(key, "") if isinstance(a, dict) else "",
    "not": lambda a: not a,
}


def fold(node: tuple) -> tuple:
    """Replace an operation on constants by its result."""
    if all(x[0] == "const" for x in node[1:]):
        return "const", OPERATORS[node[0]](*[x[1] for x in node[1:]])
    return node


def value_of(node: tuple) -> Callable[[dict], object]:
    """Closure that computes an expression."""
    kind = node[0]
    if kind == "const":
        return lambda env: node[1]
    if kind == "name":
        return lambda env: env.get(node[1], "")
    parts, apply = [value_of(x) for x in node[1:]], OPERATORS[kind]
    return lambda env: apply(*[p(env) for p in parts])


def parse(source: str, filters: dict[str, Callable[[str], str]]) -> list[tuple]:
    """The syntax tree of a template; adjacent constant text is joined."""
    pieces, at = [], 0
    for m in PIECE.finditer(source):
        pieces += [("text", source[at:m.start()]), ("out", m[1]) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    pieces.append(("text", source[at:]))

    def body(*ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []

        def add(node):
            if node[0] == "text" and nodes and nodes[-1][0] == "text":
                node = ("text", nodes.pop()[1] + node[1])
            if node != ("text", ""):
                nodes.append(node)

        while pieces:
            kind, content = pieces.pop(0)
            if kind == "text":
                add((kind, content))
            elif kind == "out":
                tree = Expression(content, filters).tree
                add(("text", str(tree[1])) if tree[0] == "const" else ("out", tree))
            elif content.split(" ")[0] in ends:
                return nodes, content
            elif m := re.fullmatch(r"for (\w+) in (.+)", content):
                add(("for", m[1], Expression(m[2], filters).tree, body("endfor")[0]))
            elif content == "generation":
                add(("generation", body("endgeneration")[0]))
            elif content.startswith("if "):
                branches, tag = [], content
                while tag != "endif":
                    test = ("const", True) if tag == "else" else Expression(tag.split(" ", 1)[1], filters).tree
                    inner, tag = body("elif", "else", "endif")
                    branches.append((test, inner))
                live = [b for b in branches if b[0][0] != "const" or b[0][1]]
                for node in live[0][1] if live and live[0][0][0] == "const" else [("if", live)]:
                    add(node)
            else:
                raise TemplateError(f"unknown tag {content!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    return body()[0]


Render = Callable[[dict, bool], Iterator[tuple[str, bool]]]


def closure(nodes: list[tuple]) -> Render:
    """One closure that renders a list of nodes in turn."""
    parts = [node_closure(n) for n in nodes]

    def run(env, generated):
        for part in parts:
            yield from part(env, generated)

    return run


def node_closure(node: tuple) -> Render:
    kind = node[0]
    if kind == "text":
        return lambda env, generated: iter([(node[1], generated)])
    if kind == "out":
        value = value_of(node[1])
        return lambda env, generated: iter([(str(value(env)), generated)])
    if kind == "generation":
        inner = closure(node[1])
        return lambda env, generated: inner(env, True)
    if kind == "for":
        items, each = value_of(node[2]), closure(node[3])

        def loop(env, generated):
            for item in items(env):
                yield from each(env | {node[1]: item}, generated)

        return loop
    branches = [(value_of(test), closure(inner)) for test, inner in node[1]]

    def choose(env, generated):
        for test, inner in branches:
            if test(env):
                yield from inner(env, generated)
                return

    return choose


def compile_template(source: str, filters: dict[str, Callable[[str], str]]) -> Callable[[dict], Iterator[tuple[str, bool]]]:
    """A function that renders data as (text, generated) pieces."""
    render = closure(parse(source, filters))
    return lambda data: render(data, False)
