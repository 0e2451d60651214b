"""A small template language for conversations, compiled to Python closures.

Templates hold text, ``{{ expression }}``, ``{% for name in expression %}``,
``{% if %}``/``{% elif %}``/``{% else %}`` and ``{% generation %}`` around what
a model should learn to write; each block closes with ``{% end... %}``.
Expressions have Python's syntax for constants, names, fields, comparisons,
``and``/``or``/``not``, ``+``, ``x if c else y`` and filters (``text | escape``).
They call nothing and reach no Python attributes: a field is always a key of a
mapping.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable

_TAG = re.compile(r"{{(.*?)}}|{%(.*?)%}", re.S)
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le,
            ast.Gt: operator.gt, ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}

Value = Callable[[dict], object]
Writer = Callable[[dict, list, bool], None]


class _Constant:
    """A value that is known when the template is compiled."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __call__(self, names: dict) -> object:
        return self.value


class Template:
    def __init__(self, source: str, filters: dict[str, Callable] | None = None) -> None:
        self.filters = filters or {}
        self.tags = self._split(source)
        self.write = self._block(())
        if self.tags:
            raise ValueError(f"unexpected {{% {self.tags[0][1]} %}}")

    def render(self, **names) -> tuple[str, list[tuple[int, int]]]:
        """The text, and where in it the parts to learn begin and end, in code points."""
        out: list[tuple[str, bool]] = []
        self.write(names, out, False)
        spans, at = [], 0
        for text, learn in out:
            if learn and text:
                spans.append((at, at + len(text)))
            at += len(text)
        return "".join(text for text, _ in out), spans

    @staticmethod
    def _split(source: str) -> list[tuple[str, str]]:
        tags, last = [], 0
        for found in _TAG.finditer(source):
            tags.append(("text", source[last:found.start()]))
            tags.append(("value", found[1].strip()) if found[1] is not None else ("block", found[2].strip()))
            last = found.end()
        return [t for t in [*tags, ("text", source[last:])] if t != ("text", "")]

    # -- statements ----------------------------------------------------------
    def _block(self, ends: tuple[str, ...]) -> Writer:
        """Everything up to a tag that begins with one of ``ends``, which stays."""
        parts: list[Writer | str] = []
        while self.tags:
            kind, body = self.tags[0]
            word, _, rest = body.partition(" ")
            if kind == "block" and word in ends:
                break
            self.tags.pop(0)
            if kind == "text":
                parts.append(body)
            elif kind == "value":
                value = self._expression(body)
                parts.append(_text(value.value) if isinstance(value, _Constant) else _put(value))
            elif word == "for":
                name, _, items = rest.partition(" in ")
                parts.append(_loop(name.strip(), self._expression(items), self._inside("endfor")))
            elif word == "if":
                parts.append(self._choice(rest))
            elif word == "generation":
                parts.append(_learn(self._inside("endgeneration")))
            else:
                raise ValueError(f"unexpected {{% {body} %}}")
        else:
            if ends:
                raise ValueError(f"missing {{% {ends[-1]} %}}")
        return _sequence(parts)

    def _inside(self, end: str) -> Writer:
        body = self._block((end,))
        self.tags.pop(0)
        return body

    def _choice(self, condition: str) -> Writer:
        test, then = self._expression(condition), self._block(("elif", "else", "endif"))
        word, _, rest = self.tags.pop(0)[1].partition(" ")
        other = self._choice(rest) if word == "elif" else self._inside("endif") if word == "else" else _sequence([])
        if isinstance(test, _Constant):
            return then if test.value else other
        return lambda names, out, learn: (then if test(names) else other)(names, out, learn)

    # -- expressions ---------------------------------------------------------
    def _expression(self, source: str) -> Value:
        return self._value(ast.parse(source.strip(), mode="eval").body)

    def _value(self, node: ast.expr) -> Value:
        match node:
            case ast.Constant(value=value):
                return _Constant(value)
            case ast.Name(id=name):
                return lambda names: names[name]
            case ast.Attribute(value=of, attr=key):
                return _apply(lambda x: x[key], self._value(of))
            case ast.Subscript(value=of, slice=key):
                return _apply(operator.getitem, self._value(of), self._value(key))
            case ast.UnaryOp(op=ast.Not(), operand=of):
                return _apply(operator.not_, self._value(of))
            case ast.BoolOp(op=kind, values=values):
                found = [self._value(v) for v in values]
                stop = isinstance(kind, ast.Or)
                return _fold(lambda names: _first(found, names, stop), found)
            case ast.Compare(left=left, ops=[kind], comparators=[right]) if type(kind) in _COMPARE:
                return _apply(_COMPARE[type(kind)], self._value(left), self._value(right))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return _apply(operator.add, self._value(left), self._value(right))
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in self.filters:
                return _apply(self.filters[name], self._value(left))
            case ast.IfExp(test=test, body=then, orelse=other):
                found = [self._value(v) for v in (test, then, other)]
                return _fold(lambda names: found[1](names) if found[0](names) else found[2](names), found)
        raise ValueError(f"templates may not use {ast.unparse(node)}")


def _fold(value: Value, of: list[Value]) -> Value:
    return _Constant(value({})) if all(isinstance(v, _Constant) for v in of) else value


def _apply(work: Callable, *of: Value) -> Value:
    return _fold((lambda names: work(of[0](names))) if len(of) == 1 else
                 (lambda names: work(of[0](names), of[1](names))), list(of))


def _first(values: list[Value], names: dict, stop: bool) -> object:
    for value in values:
        found = value(names)
        if bool(found) == stop:
            break
    return found


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _put(value: Value) -> Writer:
    return lambda names, out, learn: out.append((_text(value(names)), learn))


def _learn(body: Writer) -> Writer:
    return lambda names, out, learn: body(names, out, True)


def _loop(name: str, items: Value, body: Writer) -> Writer:
    def write(names: dict, out: list, learn: bool) -> None:
        for item in items(names):
            body({**names, name: item}, out, learn)
    return write


def _sequence(parts: list[Writer | str]) -> Writer:
    """Writers one after another, with neighbouring texts joined."""
    joined: list[Writer | str] = []
    for part in parts:
        if isinstance(part, str) and joined and isinstance(joined[-1], str):
            joined[-1] += part
        else:
            joined.append(part)
    writers = [_put(_Constant(p)) if isinstance(p, str) else p for p in joined]

    def write(names: dict, out: list, learn: bool) -> None:
        for writer in writers:
            writer(names, out, learn)
    return writers[0] if len(writers) == 1 else write
