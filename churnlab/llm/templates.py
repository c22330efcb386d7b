"""A small template language for chat formats, compiled to Python closures.

    {% for turn in turns %}<|im_start|>{{ turn.role | escape }}<|im_sep|>
    {%- if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}
    {%- else %}{{ turn.text | escape }}{% endif %}<|im_end|>{% endfor %}

A template is parsed into a tree of tuples, constant parts are folded, and
each node becomes one closure.  Templates see only the variables they are given:
there are no calls, no attributes beyond mapping keys and no way to Python
objects.  ``{% generation %}`` marks the text that a model is trained to write.
``-`` inside a tag's brackets strips white space on that side.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

_TAG = re.compile(r"\{\{(-?)(.*?)(-?)\}\}|\{%(-?)(.*?)(-?)%\}|\{#.*?#\}", re.DOTALL)
_TOKEN = re.compile(r"\s*(?:(\d+)|('[^']*'|\"[^\"]*\")|([A-Za-z_]\w*)|(==|!=|[.|+()]))")


class TemplateError(ValueError):
    """The template doesn't follow the language."""


def escape(text: str) -> str:
    """Make control strings ordinary text: ``<`` before ``|`` gets one backslash more after it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


# Expressions: ("const", value) | ("name", n) | ("key", expr, k) | ("filter", expr, f) | ("not", e) | (operator, a, b)


class _Expression:
    """Recursive descent over one tag's tokens: or, and, not, comparison, +, filters, keys."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            match = _TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"unexpected text in a tag: {source[at:]!r}")
            self.tokens.append((match.lastindex, match[match.lastindex]))
            at = match.end()
        self.tokens.append((0, "end of the tag"))

    def take(self, *texts: str) -> str | None:
        if self.tokens[0][0] in (3, 4) and self.tokens[0][1] in texts:
            return self.tokens.pop(0)[1]
        return None

    def name(self) -> str:
        kind, text = self.tokens.pop(0)
        if kind != 3:
            raise TemplateError(f"expected a name, found {text!r}")
        return text

    def whole(self) -> tuple:
        node = self.binary(0)
        if len(self.tokens) > 1:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return fold(node)

    def binary(self, level: int) -> tuple:
        levels = (("or",), ("and",), ("==", "!="), ("+",))
        if level == 2 and self.take("not"):
            return ("not", self.binary(2))
        if level == len(levels):
            return self.operand()
        node = self.binary(level + 1)
        while operator := self.take(*levels[level]):
            node = (operator, node, self.binary(level + 1))
        return node

    def operand(self) -> tuple:
        if self.take("("):
            node = self.binary(0)
            if not self.take(")"):
                raise TemplateError("missing )")
        else:
            kind, text = self.tokens.pop(0)
            if kind not in (1, 2, 3):
                raise TemplateError(f"unexpected {text!r}")
            node = ("const", int(text)) if kind == 1 else ("const", text[1:-1]) if kind == 2 else ("name", text)
        while mark := self.take(".", "|"):
            node = ("key" if mark == "." else "filter", node, self.name())
            if mark == "|" and node[2] not in FILTERS:
                raise TemplateError(f"unknown filter {node[2]!r}")
        return node


def fold(node: tuple) -> tuple:
    """Replace operations on constants by their value."""
    parts = tuple(fold(x) if isinstance(x, tuple) else x for x in node)
    operands = [x for x in parts if isinstance(x, tuple)]
    if operands and parts[0] != "key" and all(x[0] == "const" for x in operands):
        return ("const", _value(parts)({}))
    return parts


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _value(node: tuple) -> Callable[[Mapping], object]:
    """The closure that computes an expression from the variables."""
    kind = node[0]
    if kind == "const":
        return lambda names, value=node[1]: value
    if kind == "name":
        return lambda names, name=node[1]: names.get(name)
    first = _value(node[1])
    if kind == "key":
        return lambda names, key=node[2]: found.get(key) if isinstance(found := first(names), Mapping) else None
    if kind == "filter":
        return lambda names, change=FILTERS[node[2]]: change(_text(first(names)))
    if kind == "not":
        return lambda names: not first(names)
    second = _value(node[2])
    return {"or": lambda names: first(names) or second(names), "and": lambda names: first(names) and second(names),
            "==": lambda names: first(names) == second(names), "!=": lambda names: first(names) != second(names),
            "+": lambda names: _text(first(names)) + _text(second(names))}[kind]


# Statements: ("text", s) | ("print", expr) | ("for", name, expr, body) | ("if", expr, body, other) | ("generation", body)


def parse(source: str) -> list[tuple]:
    """The template's statements, with constant text joined and constant branches chosen."""
    parts, at, strip = [], 0, False
    for match in _TAG.finditer(source):
        text = source[at:match.start()]
        text = text.lstrip() if strip else text
        parts.append(("text", text.rstrip() if match[1] or match[4] else text))
        if match[2] is not None:
            parts.append(("print", _Expression(match[2]).whole()))
        elif match[5] is not None:
            parts.append(("tag", match[5].strip()))
        at, strip = match.end(), bool(match[3] or match[6])
    parts.append(("text", source[at:].lstrip() if strip else source[at:]))
    body, end = _body(parts, ())
    return body


def _body(parts: list[tuple], ends: tuple[str, ...]) -> tuple[list[tuple], str]:
    """Statements up to one of the tags in ``ends``, and that tag."""
    body: list[tuple] = []
    while parts:
        part = parts.pop(0)
        if part[0] != "tag":
            _append(body, part)
            continue
        word, _, rest = part[1].partition(" ")
        if word in ends:
            return body, part[1]
        if word == "for":
            variable, _, listed = rest.partition(" in ")
            inner, _ = _body(parts, ("endfor",))
            _append(body, ("for", _Expression(variable).name(), _Expression(listed).whole(), inner))
        elif word == "if":
            _append(body, _branch(parts, rest))
        elif word == "generation":
            _append(body, ("generation", _body(parts, ("endgeneration",))[0]))
        else:
            raise TemplateError(f"unexpected tag {part[1]!r}")
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return body, ""


def _branch(parts: list[tuple], condition: str) -> tuple:
    inner, end = _body(parts, ("elif", "else", "endif"))
    other: list[tuple] = []
    if end.startswith("elif"):
        other = [_branch(parts, end[4:])]
    elif end == "else":
        other, _ = _body(parts, ("endif",))
    return ("if", _Expression(condition).whole(), inner, other)


def _append(body: list[tuple], node: tuple) -> None:
    if node[0] == "print" and node[1][0] == "const":
        node = ("text", _text(node[1][1]))
    if node[0] == "if" and node[1][0] == "const":
        for inner in node[2] if node[1][1] else node[3]:
            _append(body, inner)
    elif node[0] == "text" and body and body[-1][0] == "text":
        body[-1] = ("text", body[-1][1] + node[1])
    elif node != ("text", ""):
        body.append(node)


class _Output:
    """Collected text and the marked spans, in characters."""

    def __init__(self):
        self.pieces: list[str] = []
        self.size = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.size += len(text)


def _run(body: list[tuple]) -> Callable[[dict, _Output], None]:
    steps = [_step(node) for node in body]

    def run(names: dict, out: _Output) -> None:
        for step in steps:
            step(names, out)

    return run


def _step(node: tuple) -> Callable[[dict, _Output], None]:
    kind = node[0]
    if kind == "text":
        return lambda names, out, text=node[1]: out.write(text)
    if kind == "print":
        value = _value(node[1])
        return lambda names, out: out.write(_text(value(names)))
    if kind == "if":
        test, then, other = _value(node[1]), _run(node[2]), _run(node[3])
        return lambda names, out: then(names, out) if test(names) else other(names, out)
    if kind == "generation":
        inner = _run(node[1])

        def mark(names: dict, out: _Output) -> None:
            start = out.size
            inner(names, out)
            out.spans.append((start, out.size))

        return mark
    variable, listed, inner = node[1], _value(node[2]), _run(node[3])

    def loop(names: dict, out: _Output) -> None:
        for item in listed(names) or ():
            inner({**names, variable: item}, out)

    return loop


def compile_template(source: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's variables that returns the text and the marked spans."""
    run = _run(parse(source))

    def render(**names: object) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        run(names, out)
        return "".join(out.pieces), out.spans

    return render
