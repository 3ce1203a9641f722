"""Credential detection and redaction.

Three fixed regexes provide a baseline. The scanner also parses assignments in the text, propagates constants
through variables, and scores each constant by the sensitivity of the name it is ultimately assigned to. This
detects passwords containing symbols, secrets assigned through non-sensitive variables and concatenated secrets.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from ledgerloom.llm.assignments import Constant, parse_assignments
from ledgerloom.llm.tasks import text_or_empty, temp_column_name, with_computed_columns

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal", "propagated")
MIN_SCORE = 0.5
REDACTED = "[REDACTED]"

# Maps each kind to (regex, capture group containing the secret, minimum secret length).
_BASE_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
# Every finding requires a match for this pattern, so texts without one can be skipped.
_PREFILTER_PATTERN = r"[:=]|</|AKIA|[0-9a-f]{24}"

# How strongly a word, or two adjacent words, in a name suggest that its value is a credential.
_NAME_WEIGHTS = {
    **dict.fromkeys("password passwd passphrase pwd secret".split(), 1.0),
    **dict.fromkeys(
        "apikey accesskey authkey encryptionkey masterkey privatekey secretkey signingkey".split(),
        1.0,
    ),
    **dict.fromkeys("token credential credentials".split(), 0.9),
    **dict.fromkeys("pass pw auth authorization bearer".split(), 0.7),
}
# A name ending in one of these words refers to credential metadata rather than the credential itself.
_DESCRIPTIVE_WORDS = frozenset(
    "count dir endpoint env expiry field file format header hint id label length limit method name path pattern "
    "policy prompt size timeout ttl type uri url user username".split()
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(?i)true|false|null|none|undefined|changeme|example|todo|your[\w -]*|[x*.]+|<.*>|\[.*\]"
)


class Finding(NamedTuple):
    """A detected secret spanning code points ``[start, end)``. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    name: str | None
    score: float


def name_weight(name: str) -> float:
    """Score from 0 to 1 how likely a variable or setting with this name is to hold a credential."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _DESCRIPTIVE_WORDS:
        return 0.0
    return max(
        _NAME_WEIGHTS.get(term, 0.0)
        for term in words + [a + b for a, b in zip(words, words[1:])]
    )


def _value_weight(text: str, value: Constant) -> float:
    """Score from 0 to 1 how likely ``value`` is to be a secret rather than a flag, placeholder or ordinary word."""
    if value.length < 4 or value.span and _PLACEHOLDER.fullmatch(text, *value.span):
        return 0.0
    is_quoted_token = value.quoted and " " not in value.characters
    has_digit_or_symbol = any(
        not character.isalpha() and character not in " .-!?"
        for character in value.characters
    )
    return (
        2
        + 3 * is_quoted_token
        + 3 * has_digit_or_symbol
        + (value.length >= 8)
        + (value.length >= 16)
    ) / 10


def _find_pattern_secrets(text: str) -> Iterator[Finding]:
    for kind, (pattern, group, min_length) in _BASE_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield Finding(
                    kind,
                    *match.span(),
                    match.start(group),
                    match[1] if group else None,
                    1.0,
                )


def _find_assigned_secrets(text: str, min_score: float) -> Iterator[Finding]:
    """Yield one finding per literal that propagates to a sensitive name, attributed to the first such name."""
    visited: set[Constant] = set()
    for assignment in parse_assignments(text):
        weight = name_weight(assignment.name)
        score = weight and weight * _value_weight(text, assignment.value)
        stack = [assignment.value] if score and score >= min_score else []
        while stack:
            value = stack.pop()
            if value not in visited:
                visited.add(value)
                stack.extend(value.parts)
                if value.span:
                    kind = (
                        "literal"
                        if value.span[0] > assignment.position
                        else "propagated"
                    )
                    yield Finding(
                        kind, *value.span, value.span[0], assignment.name, score
                    )


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return all findings in ``text``, sorted by start offset, then `KINDS` order. Different kinds may overlap."""
    findings = [*_find_pattern_secrets(text), *_find_assigned_secrets(text, min_score)]
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, position = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start > position or not parts:
            parts += [text[position:start], REDACTED]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def _scan_texts(
    texts: pa.Array, min_score: float
) -> Iterator[tuple[int, str, list[Finding]]]:
    """Yield (row index, text, findings) for each text with at least one finding."""
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[index].as_py()
        if findings := find_secrets(text, min_score):
            yield index, text, findings


def scan(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``secrets`` column listing every `Finding` in each row's full ``text``, without a shuffle.

    Null, empty and clean texts get an empty list. Each input row, including duplicates, produces one output row.
    Other columns pass through unchanged, including nulls; an existing ``secrets`` column is replaced.
    """

    def scan_chunk(texts: pa.Array):
        findings_by_index = {
            index: findings for index, _, findings in _scan_texts(texts, min_score)
        }
        return [[findings_by_index.get(index, []) for index in range(len(texts))]]

    finding_schema = "struct<kind string, start long, end long, value_start long, name string, score double>"
    return with_computed_columns(
        documents, text_or_empty(), scan_chunk, f"secrets array<{finding_schema}>"
    )


def redact(
    documents: DataFrame, min_score: float = MIN_SCORE, length_column: str | None = None
) -> DataFrame:
    """Replace each secret value detected by `scan` with `REDACTED`.

    Variable names, clean or null texts and other columns are unchanged, except that ``length_column``, if present
    in ``documents``, is updated to the new length of each redacted text.
    """

    def redact_chunk(texts: pa.Array):
        redacted = {
            index: _redact_text(text, findings)
            for index, text, findings in _scan_texts(texts, min_score)
        }
        return [[redacted.get(index) for index in range(len(texts))]]

    redacted_column = temp_column_name()
    scanned_df = with_computed_columns(
        documents, text_or_empty(), redact_chunk, f"{redacted_column} string"
    )
    if length_column in documents.columns:
        length = F.length(redacted_column).cast(
            documents.schema[length_column].dataType
        )
        scanned_df = scanned_df.withColumn(
            length_column, coalesce(length, length_column)
        )
    return scanned_df.withColumn("text", coalesce(redacted_column, "text")).drop(
        redacted_column
    )
