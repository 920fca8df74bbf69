"""Text quality statistics that measure how closely a text resembles prose."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystrata.llm.expressions import NON_WHITESPACE_WORD, bind, find_all, named_struct

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

_FEATURE_PATTERNS = {
    "symbols": SYMBOL_PATTERN,
    "exclamations": "[!?]",
    "pauses": "[.,;:]",
    "numbers": "[0-9]+",
    "shouts": "[A-Z]{2,}",
}


def text_statistics(text: Column) -> Column:
    """Return a struct of document-level counts, all 0 for an empty text.

    ``n_words`` counts words delimited by ASCII whitespace, ``word_chars`` their code points, and
    ``n_symbols`` the matches of ``SYMBOL_PATTERN``. ``n_lines`` counts non-blank lines, of which
    ``n_dup_lines`` duplicate an earlier line. ``n_repeat_words`` counts the words covered by a
    word trigram that occurs more than once.
    """

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
        }
        return named_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    return _bind_words_and_lines(text, compute_counts)


def text_features(text: Column) -> Column:
    """Return a struct of language-agnostic classifier features, all 0 for an empty text."""

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def duplicate_ratio(items: Column) -> Column:
        return bind(
            items, lambda a: ratio(F.size(a) - F.size(F.array_distinct(a)), F.size(a))
        )

    def compute_features(words: Column, lines: Column) -> Column:
        def matches_per_word(pattern: str) -> Column:
            return ratio(F.regexp_count(text, F.lit(pattern)), F.size(words))

        bigram_hashes = F.transform(
            words, lambda word, i: F.xxhash64(word, F.get(words, i + 1))
        )
        terminated_lines = F.filter(
            lines, lambda line: F.right(line, F.lit(1)).isin(".", "?", '"')
        )
        return named_struct(
            log_words=F.log1p(F.size(words)),
            word_length=ratio(F.length(F.concat_ws("", words)), F.size(words)),
            line_length=ratio(F.size(words), F.size(lines)),
            repeated_words=duplicate_ratio(words),
            repeated_pairs=duplicate_ratio(bigram_hashes),
            repeated_lines=duplicate_ratio(lines),
            finished_lines=ratio(F.size(terminated_lines), F.size(lines)),
            **{
                name: matches_per_word(pattern)
                for name, pattern in _FEATURE_PATTERNS.items()
            },
        )

    return _bind_words_and_lines(text, compute_features)


def _bind_words_and_lines(
    text: Column, func: Callable[[Column, Column], Column]
) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_WORD))
    parts = named_struct(words=find_all(text, NON_WHITESPACE_WORD), lines=lines)
    return bind(parts, lambda parts: func(parts.words, parts.lines))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        return named_struct(
            text=F.concat_ws(" ", *[words[start + k] for k in range(REPEAT_WINDOW)]),
            at=start,
        )

    def count_covered_words(ngrams: Column) -> Column:
        repeated = F.filter(
            ngrams,
            lambda ngram, i: (ngram.text == F.get(ngrams, i - 1).text)
            | (ngram.text == F.get(ngrams, i + 1).text),
        )
        positions = F.transform(
            repeated["at"], lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    last_start = F.size(words) - REPEAT_WINDOW
    ngrams = F.sort_array(F.transform(F.sequence(F.lit(0), last_start), build_ngram))
    return F.when(last_start > 0, bind(ngrams, count_covered_words)).otherwise(0)
