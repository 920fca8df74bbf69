"""Score each literal in a text by the most sensitive name it is assigned to, even indirectly."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

from paystrata.llm.assignments import Literal, Value, lex_assignments

MIN_SECRET_CHARS = 6
LONG_SECRET_CHARS = 20
SENTENCE_SPACE_THRESHOLD = 4

# How strongly a name (lowercased, with separators removed) indicates that it holds a secret.
NAME_WEIGHTS = (
    (
        r"(file|path|dir|url|uri|name|type|id|length|count|label|prompt|field|izer)s?$|^public",
        0.0,
    ),
    (r"passw(or)?d|passphrase|secret|(api|access|private|signing|encryption)key", 1.0),
    (r"token$|credential|authorization|bearer|pwd$|(db|user|admin|smtp)pass$", 0.9),
    (r"(key|auth|salt|cookie|signature)$", 0.5),
)

# Placeholder values used instead of real secrets.
PLACEHOLDER_PATTERN = r"(?i)^(?:<.*>|\{\{.*\}\}|%.*%|[x*.]+)$|change.?me|example|placeholder|redacted|^your"

# Spaces in PEM headers, footers and multiline indentation do not count towards sentence detection.
_PEM_FORMATTING_PATTERN = r"-----(?:BEGIN|END) [A-Z ]++-----|\n ++"

_CHARACTER_CLASSES = ("[a-z]", "(?<!^)[A-Z]", "[0-9]", "[!#$%&*+/=?@^~][A-Za-z0-9_]")


class _ValueFeatures(NamedTuple):
    """Features used to score a value. A concatenation's features are derived from its parts."""

    length: int = 0
    blanks: int = 0
    signs: frozenset[str] = frozenset()

    @classmethod
    def of(cls, literal: Literal) -> Self:
        if re.search(PLACEHOLDER_PATTERN, literal.value):
            return cls()
        char_classes = [
            pattern
            for pattern in _CHARACTER_CLASSES
            if re.search(pattern, literal.value)
        ]
        signals = frozenset(
            [*char_classes, "quoted"] if literal.quoted else char_classes
        )
        return cls(
            len(literal.value),
            re.sub(_PEM_FORMATTING_PATTERN, "", literal.value).count(" "),
            signals,
        )

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        """Merge features, capping counts at their thresholds since a value can double every line."""
        return cls(
            min(sum(part.length for part in parts), LONG_SECRET_CHARS),
            min(sum(part.blanks for part in parts), SENTENCE_SPACE_THRESHOLD),
            frozenset().union(*(part.signs for part in parts)),
        )

    def plausibility(self) -> float:
        """Return a score from 0 to 1, higher for quoted, long values with mixed character classes."""
        if self.length < MIN_SECRET_CHARS or self.blanks >= SENTENCE_SPACE_THRESHOLD:
            return 0.0
        return min(
            0.1 + 0.2 * (len(self.signs) + (self.length >= LONG_SECRET_CHARS)), 1.0
        )


def name_sensitivity(name: str) -> float:
    """Return the weight (0 to 1) of the first matching ``NAME_WEIGHTS`` pattern, or 0 if none."""
    normalized = re.sub("[^a-z]+", "", name.lower())
    return next(
        (weight for pattern, weight in NAME_WEIGHTS if re.search(pattern, normalized)),
        0.0,
    )


def score_literals(text: str) -> Iterator[dict]:
    """Yield ``start``, ``end``, best ``score`` and ``target`` name for each literal scoring above 0.

    Assignments are processed in descending score order, so each part is visited only once, however
    many names reference it.
    """
    features: dict[Value, _ValueFeatures] = {}
    scored_assignments = []
    for name, value in lex_assignments(text):
        parts = [
            features[part] if isinstance(part, Value) else _ValueFeatures.of(part)
            for part in value.parts
        ]
        features[value] = _ValueFeatures.joined(parts)
        if score := round(name_sensitivity(name) * features[value].plausibility(), 2):
            scored_assignments.append((score, name, value))
    visited = set()
    for score, name, value in sorted(
        scored_assignments, key=lambda item: (-item[0], item[1])
    ):
        for literal in value.new_literals(visited):
            yield {
                "start": literal.start,
                "end": literal.end,
                "score": score,
                "target": name,
            }
