"""Detect licence notices using a positional inverted index of their rare words.

The first pass computes the document frequency of each template word. The index maps the words
with the highest IDF to their templates and positions. The second pass looks up each document's
words in the index. Each posting votes for a template start offset. Where two votes agree, the
template is aligned with the text and scored, and its key phrases are verified.

The index is no larger than the templates, so it is embedded in the query plan and documents are
never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.expressions import (
    ALPHANUMERIC_WORD,
    bind,
    typed_literal,
    find_all,
    named_struct,
    text_or_empty,
)
from paystrata.llm.licence_texts import TEMPLATES, Template

MIN_SCORE = 0.5
RARE_WORDS_PER_TEMPLATE = 4

# Maximum shift, in words, of each key phrase after the first, to allow for insertions and deletions.
PHRASE_SLACK = 6

# The only non-ASCII letters whose lowercase form contains an ASCII letter.
_LOWER_TO_ASCII = "\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, at: int>>>"
_CATALOGUE_SCHEMA = """array<struct<
    label: string, base: boolean, unless_next: array<string>,
    terms: array<struct<word: string, weight: double>>,
    phrases: array<struct<at: int, slack: int, words: array<string>>>>>"""


def _tokenize(text: str) -> list[str]:
    return re.findall(ALPHANUMERIC_WORD, text.lower())


def _tokenize_document() -> Column:
    text = text_or_empty()
    for letter in _LOWER_TO_ASCII:
        text = F.replace(text, F.lit(letter), F.lit("\N{REPLACEMENT CHARACTER}"))
    return find_all(F.lower(text), ALPHANUMERIC_WORD)


def _locate_key_phrases(template: Template) -> list[range]:
    """Return the range of word positions of each key phrase in the template."""
    words, spans = _tokenize(template.text), []
    for phrase in map(_tokenize, template.key_phrases or [template.text]):
        starts = [
            pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
        ]
        if len(phrase) < 2 or not starts:
            raise ValueError(
                f"{phrase} is not two or more words of the {template.label} template"
            )
        spans.append(range(starts[0], starts[0] + len(phrase)))
    return spans


def compute_idf(docs: DataFrame, templates: Sequence[Template]) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each template word across the corpus."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    matched_words = F.array_intersect(
        _tokenize_document(), typed_literal(vocabulary, "array<string>")
    )
    # Words are never empty, so the empty string is a safe sentinel for counting documents.
    words = F.explode(F.concat(matched_words, F.lit([""]))).alias("word")
    doc_freqs = dict(docs.select(words).groupBy("word").count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def build_rare_word_index(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    """Map each rare word to its postings: the ``template`` index and the word position ``at``.

    The two rarest words of a template's first key phrase are indexed along with its rarest words
    overall. Any text containing that phrase therefore gets two votes, so no match is missed.
    """
    index = defaultdict(list)
    for template_id, template in enumerate(templates):
        words, first_phrase = _tokenize(template.text), _locate_key_phrases(template)[0]
        positions_by_idf = sorted(
            range(len(words)), key=[-idf[word] for word in words].__getitem__
        )
        phrase_positions = [pos for pos in positions_by_idf if pos in first_phrase]
        for pos in sorted(
            {*positions_by_idf[:RARE_WORDS_PER_TEMPLATE], *phrase_positions[:2]}
        ):
            index[words[pos]].append({"template": template_id, "at": pos})
    return dict(index)


def _build_catalogue_entry(template: Template, idf: Mapping[str, float]) -> dict:
    words = _tokenize(template.text)
    total_idf = sum(idf[word] for word in words)
    return {
        "label": template.label,
        "base": template.base,
        "unless_next": template.unless_next,
        "terms": [{"word": word, "weight": idf[word] / total_idf} for word in words],
        "phrases": [
            {
                "at": span.start,
                "slack": PHRASE_SLACK * (i > 0),
                "words": words[span.start : span.stop],
            }
            for i, span in enumerate(_locate_key_phrases(template))
        ],
    }


def _find_alignments(words: Column, index: Mapping[str, list[dict]]) -> Column:
    """Return the distinct (``start``, ``template``) pairs supported by at least two postings."""
    postings = typed_literal(index, _POSTINGS_SCHEMA)

    def get_votes(word: Column, pos: Column) -> Column:
        votes = F.transform(
            postings[word],
            lambda p: named_struct(start=pos - p.at, template=p.template),
        )
        return F.when(word.isin(list(index)), votes)

    def keep_second_occurrences(sorted_votes: Column) -> Column:
        return F.filter(
            sorted_votes,
            lambda vote, i: vote.eqNullSafe(F.get(sorted_votes, i - 1))
            & ~vote.eqNullSafe(F.get(sorted_votes, i - 2)),
        )

    return bind(
        F.sort_array(F.flatten(F.array_compact(F.transform(words, get_votes)))),
        keep_second_occurrences,
    )


def _match_template(words: Column, start: Column, template: Column) -> Column:
    """Score the template aligned at ``start``, or return null if its constraints are not met."""

    def matches_at(phrase: Column, pos: Column) -> Column:
        return F.transform(
            phrase, lambda _, offset: F.get(words, pos + offset)
        ).eqNullSafe(phrase)

    def matches_within_slack(phrase: Column) -> Column:
        shifts = F.sequence(-phrase.slack, phrase.slack)
        return F.exists(
            shifts, lambda shift: matches_at(phrase.words, start + phrase.at + shift)
        )

    end = start + F.size(template.terms)
    has_excluded_suffix = F.exists(
        template.unless_next, lambda word: word.eqNullSafe(F.get(words, end))
    )
    matched_terms = F.filter(
        template.terms, lambda term, pos: term.word == F.get(words, start + pos)
    )
    score = F.aggregate(matched_terms, F.lit(0.0), lambda acc, term: acc + term.weight)
    match = named_struct(
        start=F.greatest(start, F.lit(0)),
        end=F.least(end, F.size(words)),
        label=template.label,
        score=F.round(score, 6),
        base=template.base,
    )
    return F.when(
        F.forall(template.phrases, matches_within_slack) & ~has_excluded_suffix, match
    )


def find_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the template ``matches``, in text order, for each row.

    Each match has ``start`` and ``end`` word offsets, the template's ``label`` and ``base``, and a
    ``score``: the IDF-weighted fraction of template words found at their expected positions.
    Matching ignores case and ASCII punctuation. Overlapping and tied matches are all reported.

    Null or empty text has no words. Duplicate rows and null ids get no special handling. Other
    columns are ignored, and empty input produces empty output.
    """
    idf = compute_idf(docs, templates)
    index = build_rare_word_index(templates, idf)
    catalogue = typed_literal(
        [_build_catalogue_entry(template, idf) for template in templates],
        _CATALOGUE_SCHEMA,
    )

    def scan(words: Column) -> Column:
        candidates = F.transform(
            _find_alignments(words, index),
            lambda hit: _match_template(words, hit.start, catalogue[hit.template]),
        )
        matches = F.filter(candidates, lambda match: match.score >= min_score)
        return named_struct(n_words=F.size(words).cast("long"), matches=matches)

    scanned = docs.select("doc_id", bind(_tokenize_document(), scan).alias("scan"))
    return scanned.select("doc_id", "scan.*")
