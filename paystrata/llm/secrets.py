"""Detect credentials from the identifiers they are assigned to.

A lexer splits each text into identifiers and literals, and propagates constants across assignments.
Each value is scored on the sensitivity of its target's name and on whether it looks like a secret.
This catches passwords that are first assigned to a harmless name or built by concatenation.
Matches of three base regex detectors are always reported.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.assignments import ASSIGNMENT_HINT_PATTERN
from paystrata.llm.corpus import replace_text
from paystrata.llm.expressions import named_struct, text_or_empty
from paystrata.llm.literal_scores import MIN_SECRET_CHARS, score_literals
from paystrata.llm.spans import first_per_key, mask_spans, match_spans
from paystrata.llm.workers import make_arrow_udf

MIN_SCORE = 0.5

_KEYWORD_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)

# Maps each base kind to its regex and the validator that a match must pass.
_BASE_DETECTORS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "assign": (
        _KEYWORD_PATTERN + "[A-Za-z0-9+/_.=-]++",
        lambda match: F.length(F.regexp_replace(match, f"^{_KEYWORD_PATTERN}", ""))
        >= MIN_SECRET_CHARS,
    ),
    "access": ("AKIA[A-Z0-9]++", lambda match: F.length(match) >= 20),
    "hex": ("[0-9a-f]{24,}+", F.isnotnull),
}
BASE_KINDS = tuple(_BASE_DETECTORS)
LEXED_KIND = "literal"

_LITERALS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
            "target": pa.utf8(),
        }
    )
)


def _score_literals_batch(texts: pa.Array) -> pa.Array:
    has_assignment = pc.match_substring_regex(texts, ASSIGNMENT_HINT_PATTERN)
    candidate_texts = pc.if_else(has_assignment, texts, "").to_pylist()
    return pa.array(
        [list(score_literals(text)) for text in candidate_texts], _LITERALS_TYPE
    )


def _make_span(kind: str, match: Column, score: Column, target: Column) -> Column:
    return named_struct(
        kind=F.lit(kind), start=match.start, end=match.end, score=score, target=target
    )


def _find_base_spans(text: Column, kind: str) -> Column:
    pattern, is_valid = _BASE_DETECTORS[kind]
    matches = F.filter(match_spans(text, pattern), lambda match: is_valid(match.value))
    return F.transform(
        matches,
        lambda match: _make_span(kind, match, F.lit(1.0), F.lit(None).cast("string")),
    )


def _find_secret_spans(docs: DataFrame, min_score: float) -> Column:
    text = text_or_empty()
    kinds = F.lit([*BASE_KINDS, LEXED_KIND])
    literals = make_arrow_udf(docs.sparkSession, _score_literals_batch, _LITERALS_TYPE)(
        text
    )
    literal_spans = F.transform(
        literals, lambda match: _make_span(LEXED_KIND, match, match.score, match.target)
    )
    candidates = F.concat(
        *[_find_base_spans(text, kind) for kind in BASE_KINDS],
        F.filter(literal_spans, lambda span: span.score >= min_score),
    )
    return first_per_key(
        candidates,
        key=lambda span: named_struct(
            start=span.start, rank=F.array_position(kinds, span.kind)
        ),
        order=lambda span: -span.score,
    )


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start and then by kind.

    Each span has a ``kind`` (one of ``BASE_KINDS``, or ``LEXED_KIND``), ``start`` and ``end``
    offsets in code points, and a ``score``. Literal spans also have the highest-scoring ``target``
    name, with ties broken alphabetically. The secret values themselves are not returned.

    Null or empty text has no spans. Duplicate rows and null ids get no special handling. Other
    columns are ignored, and empty input yields an empty result.
    """
    return docs.select("doc_id", _find_secret_spans(docs, min_score).alias("spans"))


def mask_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each secret in ``text`` with a placeholder for its kind, keeping all rows and columns."""
    masked = mask_spans(
        F.col("text").cast("string"), _find_secret_spans(docs, min_score)
    )
    return replace_text(docs, masked)
