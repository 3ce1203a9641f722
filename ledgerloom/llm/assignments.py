"""Lexer that extracts assigned names and their constant values from source code and configuration text.

A single lenient grammar covers Python, JavaScript, Java, Go, Ruby, shell and env files, JSON, YAML, TOML, INI and
XML. It anchors on assignment operators, so it tolerates surrounding prose and invalid syntax.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import regex

_OPERATOR = re.compile(
    r"""
    :[ ]*(?:&?str|[Ss]tring|bytes|Final|(?:Final|Optional)\[\w+\])[ ]*=(?!=)
    | := | => | :(?<!::)(?!:|//) | =(?<![=!<>+]=)(?![=~])
    | >(?=(?P<element>[^<>\n]+)</)
    """,
    re.VERBOSE,
)
_TARGET = regex.compile(r"""(?r)([A-Za-z_][\w.-]*)["']?\]?[ \t]*""")
_TERM = re.compile(
    r"""
    [ \t]*(?:\(\s*)?
    (?: (?P<prefix>[rbfu@]{0,2})(?P<quote>(?P<multiline>"{3}|'{3})|["'`])
        (?P<quoted>(?:\\[\s\S]|(?!(?P=quote))(?(multiline)[^\\]|[^\\\n]))*)(?P=quote)
      | (?P<variable>\$\{\w+\}|\$[A-Za-z_]\w*|%\(\w+\)s)
      | (?P<bare>[^\s"'`,;&=<>(){}\[\]\#][^\s"'`,;&=<>(){}\[\]]*(?:=+(?![^\s"',;]))?)(?P<call>[(\[=])?
    )
    """,
    re.VERBOSE,
)
_CONCATENATION = re.compile(
    r"""[ \t]*\+\s*|[ \t]+(?:\.\.?|\|\|)[ \t]+|(?<=["'])[ \t]+(?=["'])"""
)
# Matches the rest of a lookup such as ``os.getenv("NAME", `` up to its default value.
_DEFAULT_VALUE_PREFIX = re.compile(r"""(?<=\()\s*(["'])\w+\1\s*(?:,|\)\s*or\b)""")
_VARIABLE = re.compile(
    r"\$\{(\w+)\}|(?<!\w)\$([A-Z_][A-Z0-9_]*)\b|%\((\w+)\)s|\{\{ *([\w.]+) *\}\}"
)
_FORMAT_FIELD = re.compile(r"\{([\w.]+)\}")
_ATTRIBUTE_PATH = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]+)+")


@dataclass(frozen=True, eq=False)
class Constant:
    """A literal located at ``span`` in the text, or the concatenation of ``parts``.

    Only the length and distinct characters of a concatenation are computed, which avoids exponential
    cost when a chain of assignments repeatedly doubles a string.
    """

    length: float
    characters: frozenset[str]
    quoted: bool
    span: tuple[int, int] | None = None
    parts: tuple[Constant, ...] = ()

    @classmethod
    def literal(cls, text: str, start: int, end: int, quoted: bool) -> Constant:
        return cls(float(end - start), frozenset(text[start:end]), quoted, (start, end))

    @classmethod
    def concatenation(cls, parts: list[Constant]) -> Constant:
        parts = [part for part in parts if part.length]
        if len(parts) == 1:
            return parts[0]
        characters = frozenset().union(*(part.characters for part in parts))
        quoted = any(part.quoted for part in parts)
        return cls(
            sum(part.length for part in parts), characters, quoted, parts=tuple(parts)
        )


_UNKNOWN = Constant.concatenation([])


@dataclass(frozen=True)
class Assignment:
    """An assignment of ``value`` to ``name``, with its operator at ``position``. Non-constant terms are omitted."""

    name: str
    position: int
    value: Constant


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield the assignments in ``text`` in order, resolving each variable reference to its latest constant value."""
    constants: dict[str, Constant] = {}
    pending_name, consumed_end = None, 0
    for operator in _OPERATOR.finditer(text):
        target = operator.start() >= consumed_end and _TARGET.match(
            text, 0, operator.start()
        )
        if not target:
            continue
        if operator["element"]:
            value = _resolve_interpolation(
                text, *operator.span("element"), _VARIABLE, constants
            )
        else:
            value, consumed_end = _parse_expression(text, operator.end(), constants)
        # Manifests often split a setting across two entries: ``name: DB_PASSWORD`` followed by ``value: ...``.
        name = (
            pending_name if pending_name and target[1].lower() == "value" else target[1]
        )
        is_name_entry = (
            target[1].lower() in ("name", "key")
            and value.span
            and value.span[0] > operator.start()
        )
        pending_name = text[slice(*value.span)] if is_name_entry else None
        constants[name] = value
        yield Assignment(name, operator.start(), value)


def _parse_expression(
    text: str, position: int, constants: dict[str, Constant]
) -> tuple[Constant, int]:
    """Parse the concatenation at ``position`` and return it with the end offset of its last unquoted term.

    Quoted terms are not marked as consumed, because a connection string contains nested assignments.
    """
    parts, consumed_end = [], position
    while term := _TERM.match(text, position):
        parts.append(_parse_term(text, term, constants))
        consumed_end = term.end("bare") if term["bare"] else consumed_end
        separator = _CONCATENATION.match(
            text, term.end()
        ) or _DEFAULT_VALUE_PREFIX.match(text, term.end())
        if not separator:
            break
        position = separator.end()
    return Constant.concatenation(parts), consumed_end


def _parse_term(text: str, term: re.Match, constants: dict[str, Constant]) -> Constant:
    if term["quote"]:
        pattern = _FORMAT_FIELD if "f" in term["prefix"] else _VARIABLE
        return _resolve_interpolation(text, *term.span("quoted"), pattern, constants)
    if term["variable"]:
        return constants.get(re.search(r"\w+", term["variable"])[0], _UNKNOWN)
    names = term["bare"].split("+")
    if not term["call"] and all(name in constants for name in names):
        return Constant.concatenation([constants[name] for name in names])
    if term["call"] or _ATTRIBUTE_PATH.fullmatch(term["bare"]):
        return _UNKNOWN
    return Constant.literal(text, *term.span("bare"), quoted=False)


def _resolve_interpolation(
    text: str, start: int, end: int, pattern: re.Pattern, constants: dict[str, Constant]
) -> Constant:
    parts = []
    for placeholder in pattern.finditer(text, start, end):
        parts.append(Constant.literal(text, start, placeholder.start(), quoted=True))
        parts.append(constants.get(placeholder[placeholder.lastindex], _UNKNOWN))
        start = placeholder.end()
    return Constant.concatenation(
        [*parts, Constant.literal(text, start, end, quoted=True)]
    )
