"""A small sandboxed template language for chat formats.

A template is text with ``{{ value }}``, ``{% for x in list %}``, ``{% if test %}``
with ``{% elif %}`` and ``{% else %}``, and ``{% generation %}``, which marks what the
model is to learn. Values are strings, numbers, names, fields (``message.role``),
``==``, ``!=``, ``+``, ``not``, ``and``, ``or``, parentheses and filters
(``| escape``). A template reaches nothing but the values given to it.

``compile_template`` parses the text into a syntax tree, folds what is constant
and builds nested Python closures that write the result piece by piece."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
TOKENS = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|([0-9]+)|([A-Za-z_]\w*)|(==|!=|[+().|]))""")

Write = Callable[[str, bool], None]


class TemplateError(ValueError):
    """The template does not parse, or asks for something it was not given."""


def escape(text: str) -> str:
    """Rewrite a text so that it holds no angle brackets; ``unescape`` undoes it."""
    return text.replace("\\", "\\\\").replace("<", "\\l").replace(">", "\\g")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"l": "<", "g": ">"}.get(m[1], m[1]), text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class Expression:
    """Recursive-descent parser of one expression into ``(kind, ...)`` tuples."""

    def __init__(self, source: str):
        self.items, at = [], 0
        source = source.strip()
        while at < len(source):
            match = TOKENS.match(source, at)
            if not match:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.items.append(match)
            at = match.end()

    def take(self, *words: str) -> str | None:
        if self.items and self.items[0][0].strip() in words:
            return self.items.pop(0)[0].strip()
        return None

    def parse(self) -> tuple:
        tree = self.either()
        if self.items:
            raise TemplateError(f"unexpected {self.items[0][0]!r}")
        return tree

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
        tree = self.added()
        while sign := self.take("==", "!="):
            tree = (sign, tree, self.added())
        return tree

    def added(self) -> tuple:
        tree = self.filtered()
        while self.take("+"):
            tree = ("+", tree, self.filtered())
        return tree

    def filtered(self) -> tuple:
        tree = self.single()
        while sign := self.take(".", "|"):
            name = self.items.pop(0)[3] if self.items else None
            if not name or (sign == "|" and name not in FILTERS):
                raise TemplateError(f"unknown name after {sign!r}")
            tree = ("field" if sign == "." else "filter", tree, name)
        return tree

    def single(self) -> tuple:
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return tree
        if not self.items:
            raise TemplateError("missing value")
        text, number, name, sign = self.items.pop(0).groups()
        if sign:
            raise TemplateError(f"unexpected {sign!r}")
        return ("name", name) if name else ("value", text[1:-1] if text else int(number))


OPERATIONS = {
    "or": lambda a, b: a or b, "and": lambda a, b: a and b, "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b, "+": lambda a, b: a + b, "not": lambda a: not a}


def fold(tree: tuple) -> tuple:
    """Replace every part that depends on no name by its value."""
    if tree[0] in ("name", "value"):
        return tree
    if tree[0] in ("field", "filter"):
        inner = fold(tree[1])
        constant = tree[0] == "filter" and inner[0] == "value"
        return ("value", FILTERS[tree[2]](inner[1])) if constant else (tree[0], inner, tree[2])
    parts = [fold(part) for part in tree[1:]]
    if all(part[0] == "value" for part in parts):
        return ("value", OPERATIONS[tree[0]](*(part[1] for part in parts)))
    return (tree[0], *parts)


def evaluator(tree: tuple) -> Callable[[dict], object]:
    kind = tree[0]
    if kind == "value":
        return lambda names: tree[1]
    if kind == "name":
        def named(names: dict) -> object:
            if tree[1] not in names:
                raise TemplateError(f"unknown name {tree[1]!r}")
            return names[tree[1]]
        return named
    inner = evaluator(tree[1])
    if kind == "field":
        return lambda names: inner(names)[tree[2]]
    if kind == "filter":
        return lambda names: FILTERS[tree[2]](inner(names))
    if kind == "not":
        return lambda names: not inner(names)
    other, apply = evaluator(tree[2]), OPERATIONS[kind]
    if kind in ("and", "or"):
        return lambda names: apply(inner(names), True) and other(names) if kind == "and" else inner(names) or other(names)
    return lambda names: apply(inner(names), other(names))


def parse_nodes(parts: list[str], ends: tuple[str, ...] = ()) -> tuple[list[tuple], str]:
    """Nodes up to one of the tags in ``ends``, and that tag."""
    nodes: list[tuple] = []
    while parts:
        part = parts.pop(0)
        if part.startswith("{{"):
            tree = fold(Expression(part[2:-2]).parse())
            nodes.append(("text", str(tree[1])) if tree[0] == "value" else ("put", tree))
        elif part.startswith("{%"):
            tag = part[2:-2].strip()
            word, _, rest = tag.partition(" ")
            if word in ends:
                return nodes, tag
            if word == "for":
                name, _, source = rest.partition(" in ")
                nodes.append(("for", name.strip(), fold(Expression(source).parse()), parse_nodes(parts, ("endfor",))[0]))
            elif word == "generation":
                nodes.append(("generation", parse_nodes(parts, ("endgeneration",))[0]))
            elif word == "if":
                nodes.append(parse_if(parts, rest))
            else:
                raise TemplateError(f"unexpected tag {tag!r}")
        elif part:
            nodes.append(("text", part))
    if ends:
        raise TemplateError(f"missing {ends[-1]!r}")
    return nodes, ""


def parse_if(parts: list[str], test: str) -> tuple:
    body, tag = parse_nodes(parts, ("elif", "else", "endif"))
    other: list[tuple] = []
    if tag.startswith("elif"):
        other = [parse_if(parts, tag[4:])]
    elif tag == "else":
        other = parse_nodes(parts, ("endif",))[0]
    return ("if", fold(Expression(test).parse()), body, other)


def joined(nodes: list[tuple]) -> list[tuple]:
    """Drop branches that constant tests decide, and join neighbouring texts."""
    out: list[tuple] = []
    for node in nodes:
        chosen = [node]
        if node[0] == "if" and node[1][0] == "value":
            chosen = joined(node[2] if node[1][1] else node[3])
        for one in chosen:
            if one[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + one[1])
            else:
                out.append(one)
    return out


def renderer(nodes: list[tuple], learn: bool = False) -> Callable[[dict, Write], None]:
    """A closure that writes the nodes' text, each piece with whether it is to be learned."""
    steps: list[Callable[[dict, Write], None]] = []
    for node in joined(nodes):
        kind = node[0]
        if kind == "text":
            steps.append(lambda names, write, text=node[1]: write(text, learn))
        elif kind == "put":
            steps.append(lambda names, write, value=evaluator(node[1]): write(str(value(names)), learn))
        elif kind == "generation":
            steps.append(renderer(node[1], True))
        elif kind == "if":
            def branch(names: dict, write: Write, test=evaluator(node[1]), yes=renderer(node[2], learn),
                       no=renderer(node[3], learn)) -> None:
                (yes if test(names) else no)(names, write)
            steps.append(branch)
        else:
            def loop(names: dict, write: Write, name=node[1], source=evaluator(node[2]), body=renderer(node[3], learn)) -> None:
                for item in source(names):
                    body({**names, name: item}, write)
            steps.append(loop)

    def run(names: dict, write: Write) -> None:
        for step in steps:
            step(names, write)

    return run


def compile_template(source: str) -> Callable[[Iterable[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages to (text, spans to learn), in code points."""
    run = renderer(parse_nodes(TAGS.split(source))[0])

    def render(messages: Iterable[dict]) -> tuple[str, list[tuple[int, int]]]:
        pieces: list[str] = []
        spans: list[tuple[int, int]] = []
        at = 0

        def write(text: str, learn: bool) -> None:
            nonlocal at
            if learn and text:
                spans.append((at, at + len(text)))
            pieces.append(text)
            at += len(text)

        run({"messages": messages}, write)
        return "".join(pieces), spans

    return render
