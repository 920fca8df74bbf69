"""A lexer for literal assignments in source code and configuration files.

It recognizes ``name = value``, ``"name": value``, ``name := value``, ``name => value``,
``name: type = value``, ``table["name"] = value``, ``--name=value`` and ``<name>value</name>``.
It also handles entries like ``key="name" value="value"``, calls like ``define("name", value)``
and ``setName(value)``, and the directives ``#define name value`` and ``ENV name value``.
A value is a literal, a previously assigned name, or several of these concatenated with ``+``.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Prefilter: every assignment contains a match, so texts without one can skip lexing.
ASSIGNMENT_HINT_PATTERN = r"[:=]|</|\w\(|#define|ENV"

_IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_.-]*+"
_TYPE_ANNOTATION = r"[ \t]*+:[ \t]*+&?(?:[Ss]tr(?:ing)?|bytes|Final)(?=[ \t]*+=)"
_ASSIGNMENT_OPERATOR = r"[\"']?[ \t]*+[:=][ \t]*+"
_CALLEE = "define|put|(?:get|set)(?:Property)?|(?i:(?:get|put|set)env)|setdefault"
_TARGET_GROUPS = ("tag", "entry", "argument", "property", "macro", "name")
_TARGET = re.compile(
    rf"<(?P<tag>{_IDENTIFIER})>(?P<content>[^<>\n]++)</(?P=tag)>"
    rf"|\b(?:(?:name|key){_ASSIGNMENT_OPERATOR}[\"']?(?P<entry>{_IDENTIFIER})[\"']?[\s,]++[\"']?value{_ASSIGNMENT_OPERATOR}"
    rf"|(?:{_CALLEE})\([ \t]*+[\"'](?P<argument>{_IDENTIFIER})[\"'][ \t]*+,[ \t]*+"
    r"|(?:set|with)(?P<property>[A-Z_]\w*+)\([ \t]*+(?=[\"']|[\w$]++\))"
    rf"|(?:(?<=#)define|(?<![^\n])ENV)[ \t]++(?P<macro>{_IDENTIFIER})[ \t]++(?!=))"
    rf"|(?<![A-Za-z0-9_.-])[.-]*+(?P<name>{_IDENTIFIER})[\"']?\]?(?:{_TYPE_ANNOTATION})?"
    r"[ \t]*+(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+"
)
_TERM = re.compile(
    r"""[bfru]?(?P<quote>(?P<triple>"{3}|'{3})|["'`])"""
    r"(?P<quoted>(?:\\(?s:.)|(?!(?P=quote))(?(triple)[^\\]|[^\\\n]))*+)(?P=quote)"
    rf"|\$\{{(?P<reference>{_IDENTIFIER})\}}"
    r"""|(?P<bare>[^\s"'`,;&(){}\[\]<>]++)(?P<call>[(\[])?"""
)
_CONCAT_OPERATOR = re.compile(r"[ \t]*+\+[ \t]*+")
_INTERPOLATION = re.compile(r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)")


class Literal(NamedTuple):
    """A literal's source text and its ``start`` and ``end`` offsets, excluding quotes."""

    start: int
    end: int
    value: str
    quoted: bool


@dataclass(frozen=True, eq=False)
class Value:
    """A concatenation of literals and earlier values, held by reference to keep memory linear."""

    parts: list["Literal | Value"]

    def __iter__(self) -> Iterator[Literal]:
        """Iterate over the distinct literals in order, including those in referenced values."""
        return self.new_literals(set())

    def new_literals(self, seen: set["Literal | Value"]) -> Iterator[Literal]:
        """Yield literals depth-first, skipping parts in ``seen`` and adding visited parts to it."""
        stack = [self]
        while stack:
            if (part := stack.pop()) in seen:
                continue
            seen.add(part)
            if isinstance(part, Value):
                stack.extend(reversed(part.parts))
            else:
                yield part


class Assignment(NamedTuple):
    name: str
    value: Value


def lex_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in source order, resolving each reference to its latest value."""
    constants: dict[str, list[Value]] = {}
    unquoted_end = 0
    for target in _TARGET.finditer(text):
        if target.start() < unquoted_end:
            continue
        if target["tag"]:
            parts = [Literal(*target.span("content"), target["content"], True)]
        else:
            terms = list(_iter_terms(text, target.end()))
            parts = [part for term in terms for part in _resolve_term(term, constants)]
            # Only quoted values can contain nested assignments, as in a connection string.
            unquoted_end = max((term.end("bare") for term in terms), default=0)
        name = next(filter(None, target.group(*_TARGET_GROUPS)))
        constants[name] = [Value(parts)] if parts else []
        if parts:
            yield Assignment(name, *constants[name])


def _iter_terms(text: str, pos: int) -> Iterator[re.Match]:
    while term := _TERM.match(text, pos):
        yield term
        if not (concat_match := _CONCAT_OPERATOR.match(text, term.end())):
            return
        pos = concat_match.end()


def _resolve_term(
    term: re.Match, constants: dict[str, list[Value]]
) -> list[Literal | Value]:
    if term["quote"]:
        value = term["quoted"]
        names = [
            braced or unbraced for braced, unbraced in _INTERPOLATION.findall(value)
        ]
        literals = (
            [Literal(*term.span("quoted"), value, True)]
            if _INTERPOLATION.sub("", value)
            else []
        )
        return literals + [
            resolved for name in names for resolved in constants.get(name, [])
        ]
    if term["call"]:
        return []
    name = term["reference"] or term["bare"].removeprefix("$")
    if name in constants or name != term["bare"]:
        return constants.get(name, [])
    return [Literal(*term.span("bare"), name, False)]
