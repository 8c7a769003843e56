"""Compiler of chat templates.

A template is text with ``{{ expression }}`` and ``{% statement %}`` parts.  Statements are
``for x in list``, ``if``/``elif``/``else``, ``set x = value`` and ``generation``, which marks
the text a model is trained to produce.  Expressions know strings, integers, names,
``a.b`` and ``a['b']`` (lookups in plain mappings and lists only), ``+``, ``==``, ``!=``,
``and``, ``or``, ``not``, parentheses and ``| filter``.  Nothing reaches Python objects,
attributes or calls, so a template from elsewhere is safe to run.

``compile_template`` parses the text into a syntax tree, computes what is constant, and
turns the rest into closures.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

Scope = dict[str, object]
Expression = Callable[[Scope], object]
Filter = Callable[[str], str]

_PART = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:(?P<string>'[^']*'|"[^"]*")|(?P<int>\d+)|(?P<name>\w+)|(?P<sign>==|!=|[-+.|()\[\]]))""")


class TemplateError(ValueError):
    """The template text is not well formed."""


@dataclass
class Rendered:
    """Rendered text, and the spans (start, end) of it that are marked as generated."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.parts)


# Syntax tree: tuples whose first item names the kind.
#   expressions: const value | name n | item base key | filter name arg | add, eq, ne, and, or: left right | not arg
#   statements:  text value | put expr | set name expr | for name expr body | if expr body other | generation body


class _Expressions:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        while source[at:].strip():
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()
        self.tokens.append(("end", ""))

    def parse(self) -> tuple:
        tree = self.either()
        if self.tokens[0][0] != "end":
            raise TemplateError(f"cannot read {self.source!r} after {self.tokens[0][1]!r}")
        return tree

    def take(self, *values: str) -> str | None:
        kind, value = self.tokens[0]
        if kind in ("name", "sign") and value in values:
            self.tokens.pop(0)
            return value
        return None

    def need(self, kind: str, value: str | None = None) -> str:
        found = self.tokens.pop(0)
        if found[0] != kind or value not in (None, found[1]):
            raise TemplateError(f"expected {value or kind} in {self.source!r}")
        return found[1]

    def either(self) -> tuple:
        tree = self.both()
        while self.take("or"):
            tree = ("or", tree, self.both())
        return tree

    def both(self) -> tuple:
        tree = self.negated()
        while self.take("and"):
            tree = ("and", tree, self.negated())
        return tree

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        tree = self.joined()
        while sign := self.take("==", "!="):
            tree = ("eq" if sign == "==" else "ne", tree, self.joined())
        return tree

    def joined(self) -> tuple:
        tree = self.filtered()
        while self.take("+"):
            tree = ("add", tree, self.filtered())
        return tree

    def filtered(self) -> tuple:
        tree = self.atom()
        while sign := self.take(".", "[", "|"):
            if sign == "|":
                tree = ("filter", self.need("name"), tree)
            elif sign == ".":
                tree = ("item", tree, ("const", self.need("name")))
            else:
                tree = ("item", tree, self.either())
                self.need("sign", "]")
        return tree

    def atom(self) -> tuple:
        if self.take("("):
            tree = self.either()
            self.need("sign", ")")
            return tree
        kind, value = self.tokens.pop(0)
        if kind == "string":
            return "const", value[1:-1]
        if kind == "int":
            return "const", int(value)
        if kind == "name":
            return {"true": ("const", True), "false": ("const", False)}.get(value, ("name", value))
        raise TemplateError(f"expected a value in {self.source!r}")


def parse(source: str) -> list[tuple]:
    """Syntax tree of a template."""
    items, at = [], 0
    for m in _PART.finditer(source):
        items += [("text", source[at:m.start()])] if m.start() > at else []
        items.append(("put", _Expressions(m[1]).parse()) if m[1] is not None else ("tag", m[2].strip()))
        at = m.end()
    items += [("text", source[at:])] if at < len(source) else []
    body, closing = _body(items)
    if closing:
        raise TemplateError(f"{closing!r} closes nothing")
    return body


def _body(items: list[tuple], *closers: str) -> tuple[list[tuple], str]:
    """Statements up to a tag that begins with one of ``closers``, and that tag."""
    body: list[tuple] = []
    while items:
        item = items.pop(0)
        if item[0] != "tag":
            body.append(item)
            continue
        word, _, rest = item[1].partition(" ")
        if word in closers or word in ("elif", "else") or word.startswith("end"):
            if word not in closers:
                raise TemplateError(f"unexpected {item[1]!r}")
            return body, item[1]
        if word == "for" and (m := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest, re.DOTALL)):
            body.append(("for", m[1], _Expressions(m[2]).parse(), _body(items, "endfor")[0]))
        elif word == "set" and (m := re.fullmatch(r"\s*(\w+)\s*=(?!=)(.+)", rest, re.DOTALL)):
            body.append(("set", m[1], _Expressions(m[2]).parse()))
        elif word == "generation":
            body.append(("generation", _body(items, "endgeneration")[0]))
        elif word == "if":
            body.append(_branches(items, rest))
        else:
            raise TemplateError(f"unknown statement {item[1]!r}")
    if closers:
        raise TemplateError(f"missing {closers[-1]}")
    return body, ""


def _branches(items: list[tuple], condition: str) -> tuple:
    then, closing = _body(items, "elif", "else", "endif")
    word, _, rest = closing.partition(" ")
    other = [_branches(items, rest)] if word == "elif" else _body(items, "endif")[0] if word == "else" else []
    return "if", _Expressions(condition).parse(), then, other


def fold(body: list[tuple], filters: Mapping[str, Filter]) -> list[tuple]:
    """The same statements with constant expressions computed, dead branches gone and texts joined."""
    out: list[tuple] = []
    for node in body:
        kind = node[0]
        if kind == "put":
            value = _fold_expression(node[1], filters)
            new = [("text", str(value[1]))] if value[0] == "const" else [("put", value)]
        elif kind == "set":
            new = [("set", node[1], _fold_expression(node[2], filters))]
        elif kind == "for":
            new = [("for", node[1], _fold_expression(node[2], filters), fold(node[3], filters))]
        elif kind == "generation":
            new = [("generation", fold(node[1], filters))]
        elif kind == "if":
            test = _fold_expression(node[1], filters)
            then, other = fold(node[2], filters), fold(node[3], filters)
            new = (then if test[1] else other) if test[0] == "const" else [("if", test, then, other)]
        else:
            new = [node]
        for item in new:
            if item[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + item[1])
            else:
                out.append(item)
    return out


def _fold_expression(tree: tuple, filters: Mapping[str, Filter]) -> tuple:
    folded = tuple(_fold_expression(x, filters) if isinstance(x, tuple) else x for x in tree)
    inner = [x for x in folded[1:] if isinstance(x, tuple)]
    if inner and all(x[0] == "const" for x in inner):
        return "const", _expression(folded, filters)({})
    return folded


def _lookup(base: object, key: object) -> object:
    if isinstance(base, dict):
        return base.get(key, "")
    if isinstance(base, list) and isinstance(key, int):
        return base[key] if key < len(base) else ""
    raise TemplateError(f"only mappings and lists have items, not {type(base).__name__}")


def _expression(tree: tuple, filters: Mapping[str, Filter]) -> Expression:
    kind = tree[0]
    if kind == "const":
        return lambda scope, value=tree[1]: value
    if kind == "name":
        return lambda scope, name=tree[1]: scope.get(name, "")
    if kind == "filter":
        if tree[1] not in filters:
            raise TemplateError(f"unknown filter {tree[1]!r}")
        arg, apply = _expression(tree[2], filters), filters[tree[1]]
        return lambda scope: apply(str(arg(scope)))
    if kind == "not":
        arg = _expression(tree[1], filters)
        return lambda scope: not arg(scope)
    left, right = _expression(tree[1], filters), _expression(tree[2], filters)
    return {
        "item": lambda scope: _lookup(left(scope), right(scope)),
        "add": lambda scope: left(scope) + right(scope),
        "eq": lambda scope: left(scope) == right(scope),
        "ne": lambda scope: left(scope) != right(scope),
        "and": lambda scope: left(scope) and right(scope),
        "or": lambda scope: left(scope) or right(scope),
    }[kind]


def _statements(body: list[tuple], filters: Mapping[str, Filter]) -> Callable[[Scope, Rendered], None]:
    steps = [_statement(node, filters) for node in body]

    def run(scope: Scope, out: Rendered) -> None:
        for step in steps:
            step(scope, out)

    return run


def _statement(node: tuple, filters: Mapping[str, Filter]) -> Callable[[Scope, Rendered], None]:
    kind = node[0]
    if kind == "text":
        return lambda scope, out, text=node[1]: out.write(text)
    if kind == "put":
        value = _expression(node[1], filters)
        return lambda scope, out: out.write(str(value(scope)))
    if kind == "set":
        value = _expression(node[2], filters)
        return lambda scope, out: scope.__setitem__(node[1], value(scope))
    if kind == "if":
        test, then, other = _expression(node[1], filters), _statements(node[2], filters), _statements(node[3], filters)
        return lambda scope, out: (then if test(scope) else other)(scope, out)
    if kind == "for":
        values, body = _expression(node[2], filters), _statements(node[3], filters)

        def loop(scope: Scope, out: Rendered) -> None:
            for value in values(scope):
                body({**scope, node[1]: value}, out)

        return loop
    inner = _statements(node[1], filters)

    def mark(scope: Scope, out: Rendered) -> None:
        start = out.length
        inner(scope, out)
        out.spans.append((start, out.length))

    return mark


def compile_template(source: str, filters: Mapping[str, Filter] | None = None) -> Callable[..., Rendered]:
    """Function that renders the template with the given names."""
    known = filters or {}
    run = _statements(fold(parse(source), known), known)

    def render(**names: object) -> Rendered:
        out = Rendered()
        run(dict(names), out)
        return out

    return render
