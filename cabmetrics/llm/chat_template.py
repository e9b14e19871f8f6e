"""Chat formatting with compiled templates.

A template is parsed into a syntax tree, constant parts are folded, and what is
left becomes nested Python closures that render a conversation. The language is
sandboxed: it reads the values it is given and has no calls, attributes of
Python objects or side effects.

Syntax: ``{{ expression }}``, ``{% for x in list %} ... {% endfor %}``,
``{% if condition %} ... {% else %} ... {% endif %}`` and
``{% generation %} ... {% endgeneration %}`` around what a model learns to
write. Expressions: strings, numbers, names, ``x.key``, ``+``, ``==``, ``!=``,
``not``, ``and``, ``or``, parentheses, and ``| raw`` to insert a value without
escaping.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHATML = (
    "{% for turn in turns %}{{ '<|im_start|>' | raw }}{{ turn.role }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text }}{% endgeneration %}{% else %}{{ turn.text }}{% endif %}"
    "{{ '<|im_end|>' | raw }}\n{% endfor %}"
)

#: Control strings start with ``<|``. In values a backslash goes between the two
#: characters, and one more into every run that already stands there.
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*')|(\d+)|(==|!=|[+.()|])|([A-Za-z_]\w*))")


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """Escape a role, which ends at the line's end in the output."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class TemplateError(ValueError):
    """The template isn't valid."""


# ---------------------------------------------------------------- parsing

Node = tuple  # (kind, ...): text, show, for, if, generation; const, name, key, not, raw, +, ==, !=, and, or


class _Parser:
    """Recursive descent over the parts of one template."""

    def __init__(self, source: str):
        self.parts = [p for p in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S) if p]
        self.at = 0
        self.tokens: list[tuple[str, str]] = []

    def block(self, *ends: str) -> tuple[list[Node], str]:
        """Nodes up to one of the tags ``ends``, and that tag."""
        nodes: list[Node] = []
        while self.at < len(self.parts):
            part = self.parts[self.at]
            self.at += 1
            if part.startswith("{{"):
                nodes.append(("show", self.expression(part[2:-2])))
            elif part.startswith("{%"):
                tag, _, rest = part[2:-2].strip().partition(" ")
                if tag in ends:
                    return nodes, tag
                nodes.append(self.statement(tag, rest))
            else:
                nodes.append(("text", part))
        if ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        return nodes, ""

    def statement(self, tag: str, rest: str) -> Node:
        if tag == "for" and (loop := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)):
            return "for", loop[1], self.expression(loop[2]), self.block("endfor")[0]
        if tag == "if":
            condition = self.expression(rest)
            then, end = self.block("else", "endif")
            return "if", condition, then, self.block("endif")[0] if end == "else" else []
        if tag == "generation":
            return "generation", self.block("endgeneration")[0]
        raise TemplateError(f"unknown tag: {tag} {rest}")

    def expression(self, source: str) -> Node:
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            if not (m := _TOKEN.match(source, at)):
                raise TemplateError(f"can't read {source[at:]!r}")
            kind = ("string", "number", "sign", "name")[m.lastindex - 1]
            self.tokens.append(("sign" if m[m.lastindex] in ("and", "or", "not") else kind, m[m.lastindex]))
            at = m.end()
        node = self.binary(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def take(self, *signs: str) -> str:
        return self.tokens.pop(0)[1] if self.tokens and self.tokens[0][0] == "sign" and self.tokens[0][1] in signs else ""

    def binary(self, level: int) -> Node:
        signs = (("or",), ("and",), ("==", "!="), ("+",))
        if level == len(signs):
            return self.single()
        node = self.binary(level + 1)
        while sign := self.take(*signs[level]):
            node = (sign, node, self.binary(level + 1))
        return node

    def single(self) -> Node:
        if self.take("not"):
            return "not", self.single()
        if self.take("("):
            node = self.binary(0)
            if not self.take(")"):
                raise TemplateError("missing )")
        elif not self.tokens or self.tokens[0][0] == "sign":
            raise TemplateError("an expression ends too early")
        else:
            kind, value = self.tokens.pop(0)
            texts = {"string": lambda: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], value[1:-1]), "number": lambda: int(value)}
            node = ("const", texts[kind]()) if kind in texts else ("name", value)
        while sign := self.take(".", "|"):
            if not self.tokens or self.tokens[0][0] != "name":
                raise TemplateError(f"a name must follow {sign}")
            key = self.tokens.pop(0)[1]
            if sign == "|" and key != "raw":
                raise TemplateError(f"unknown filter: {key}")
            node = ("raw", node) if sign == "|" else ("key", node, key)
        return node


# ---------------------------------------------------------------- folding

_BINARY = {"+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "and": lambda a, b: a and b, "or": lambda a, b: a or b}


def fold(node: Node) -> Node:
    """Compute what depends on no value."""
    kind = node[0]
    if kind in _BINARY:
        left, right = fold(node[1]), fold(node[2])
        return ("const", _BINARY[kind](left[1], right[1])) if left[0] == right[0] == "const" else (kind, left, right)
    if kind == "not":
        inner = fold(node[1])
        return ("const", not inner[1]) if inner[0] == "const" else ("not", inner)
    if kind in ("raw", "key"):
        return (kind, fold(node[1]), *node[2:])
    return node


def fold_block(nodes: list[Node]) -> list[Node]:
    """Fold expressions, turn constant output into text, drop dead branches and join neighbouring text."""
    out: list[Node] = []
    for node in nodes:
        kind = node[0]
        if kind == "show":
            value = fold(node[1])
            if value[0] == "const":
                folded = [("text", escape(str(value[1])))]
            elif value[0] == "raw" and value[1][0] == "const":
                folded = [("text", str(value[1][1]))]
            else:
                folded = [("show", value)]
        elif kind == "for":
            folded = [("for", node[1], fold(node[2]), fold_block(node[3]))]
        elif kind == "if":
            condition = fold(node[1])
            then, otherwise = fold_block(node[2]), fold_block(node[3])
            folded = (then if condition[1] else otherwise) if condition[0] == "const" else [("if", condition, then, otherwise)]
        elif kind == "generation":
            folded = [("generation", fold_block(node[1]))]
        else:
            folded = [node]
        for new in folded:
            if new[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + new[1])
            else:
                out.append(new)
    return out


# ---------------------------------------------------------------- closures


class _Output:
    """Rendered pieces, their length so far, and the spans to learn."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.learned: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def _value(node: Node) -> Callable[[dict[str, Any]], Any]:
    kind = node[0]
    if kind == "const":
        return lambda names, value=node[1]: value
    if kind == "name":
        return lambda names, name=node[1]: names.get(name, "")
    if kind == "key":
        inner, key = _value(node[1]), node[2]
        return lambda names: value.get(key, "") if isinstance(value := inner(names), dict) else ""
    if kind == "raw":
        return _value(node[1])
    if kind == "not":
        inner = _value(node[1])
        return lambda names: not inner(names)
    left, right = _value(node[1]), _value(node[2])
    if kind == "and":
        return lambda names: left(names) and right(names)
    if kind == "or":
        return lambda names: left(names) or right(names)
    compute = _BINARY[kind]
    return lambda names: compute(left(names), right(names))


def _writer(nodes: list[Node]) -> Callable[[dict[str, Any], _Output], None]:
    steps = [_step(node) for node in nodes]

    def write(names: dict[str, Any], out: _Output) -> None:
        for step in steps:
            step(names, out)

    return write


def _step(node: Node) -> Callable[[dict[str, Any], _Output], None]:
    kind = node[0]
    if kind == "text":
        return lambda names, out, text=node[1]: out.write(text)
    if kind == "show":
        value, safe = _value(node[1]), (lambda text: text) if node[1][0] == "raw" else escape
        name_of_role = node[1][0] == "key" and node[1][2] == "role"
        return lambda names, out: out.write((escape_role if name_of_role else safe)(str(value(names))))
    if kind == "for":
        name, items, body = node[1], _value(node[2]), _writer(node[3])

        def loop(names: dict[str, Any], out: _Output) -> None:
            for item in items(names) or ():
                body({**names, name: item}, out)

        return loop
    if kind == "if":
        condition, then, otherwise = _value(node[1]), _writer(node[2]), _writer(node[3])
        return lambda names, out: (then if condition(names) else otherwise)(names, out)
    body = _writer(node[1])

    def learn(names: dict[str, Any], out: _Output) -> None:
        start = out.length
        body(names, out)
        out.learned.append((start, out.length))

    return learn


def compile_template(source: str) -> Callable[[list[dict[str, str]]], tuple[str, list[tuple[int, int]]]]:
    """Compile a template to a function from turns (``role``, ``text``) to the output and its loss spans."""
    write = _writer(fold_block(_Parser(source).block()[0]))

    def render(turns: list[dict[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        write({"turns": turns}, out)
        return "".join(out.pieces), out.learned

    return render


# ---------------------------------------------------------------- tables

FORMATTED = "conv_id {id}, formatted string, loss_spans array<struct<start:bigint,end:bigint>>"


def format_conversations(
    turns: DataFrame, template: str = CHATML, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Render every conversation of a table with one row per turn.

    Returns ``conv_id``, ``formatted`` and ``loss_spans`` (character offsets of
    what the model learns). Turns are ordered by turn number, null last; equal
    numbers by role and text, and repeated rows all stay. Null roles and texts
    count as empty. Rows without a conversation id form one conversation. An
    empty table gives no rows; other columns are ignored.
    """
    compile_template(template)  # a faulty template fails here, not in a task
    turn = F.struct(
        F.col(turn_col).isNull().alias("last"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    rows = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            done = [write(one) for one in batch.column("turns").to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in learned] for _, learned in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([text for text, _ in done], pa.string()), pa.array(spans, spans_type)], ["conv_id", "formatted", "loss_spans"]
            )

    return rows.mapInArrow(render, FORMATTED.format(id=turns.schema[id_col].dataType.simpleString()))


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a conversation that ``CHATML`` rendered."""
    parts = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.S)
    return [(unescape_role(role), unescape(text)) for role, text in parts]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read ``CHATML`` output back and sum it up, to compare it with its source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each
    turn, each followed by a line feed), ``loss_chars`` and ``loss_sha256``
    (the unescaped text of all loss spans) and ``formatted_chars``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in batches:
            columns: list[list] = [[] for _ in names]
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
                turns = read_back(text)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                row = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text))
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, columns)], ["conv_id", *names])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(digest, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
