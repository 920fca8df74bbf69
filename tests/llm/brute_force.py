"""Brute-force reference implementations for verifying the operators on small corpora."""

import re
from collections import Counter
from itertools import combinations

from tests.llm.corpora import DocumentRow


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowercase_ascii(text))


def sliding_windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def compute_text_stats(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = tuple(split_on_whitespace(text))
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_baseline_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in detectors
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_baseline_pii(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value):
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * n, 10)) for n in reversed_digits[1::2]
        )
        return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    def is_valid_ipv4(value):
        return all(float(octet) <= 255 for octet in value.split("."))

    detectors = [
        ("email", "@", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", ".", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_valid_ipv4),
        ("card", "", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            "+",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, required_substring, pattern, is_valid in detectors
        if required_substring in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def build_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = tuple(split_on_whitespace(lowercase_ascii(text)))
    return set(sliding_windows(words, width) or [words]) - {()}


def find_near_duplicate_groups(
    rows: list[DocumentRow], width: int, threshold_pct: int
) -> list[tuple]:
    """Return (ID, shingle count, minimum ID in the group, whether the IDs match) for each row."""
    shingle_sets = [build_shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            groups[a] is not groups[b]
            and 100 * min_size >= threshold_pct * max_size > 0
        ):
            n_shared = len(shingle_sets[a] & shingle_sets[b])
            if 100 * n_shared >= threshold_pct * (min_size + max_size - n_shared):
                groups[a] |= groups[b]
                for member in groups[b]:
                    groups[member] = groups[a]
    group_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), group_id, row[0] == group_id)
        for row, shingles, group_id in zip(rows, shingle_sets, group_ids)
    ]


def find_contaminated_words(
    text: str | None, items: list[DocumentRow], ngram_size: int
) -> set[tuple[str | None, int]]:
    """Return (item ID, word position) for each word in an n-gram shared with a benchmark item."""
    words, hits = tuple(tokenize_words(text)), set()
    for item_id, item_text in items:
        item_words = tuple(tokenize_words(item_text))
        width = min(ngram_size, len(item_words))
        item_ngrams = set(sliding_windows(item_words, width))
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(words, width))
            if ngram in item_ngrams
        ]
        item_key = item_id if item_id is None else str(item_id)
        hits |= {
            (item_key, start + offset) for start in starts for offset in range(width)
        }
    return hits


def without_repeats(rows: list[DocumentRow], width: int) -> list[tuple]:
    """Return (ID, size in bytes, removed spans, remaining bytes) for each row."""
    ranked_texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, text in sorted(ranked_texts, reverse=True):
        min_rank_by_window.update(dict.fromkeys(sliding_windows(text, width), rank))
    result = []
    for (doc_id, _), (rank, text) in zip(rows, ranked_texts):
        removal_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, width)):
            if min_rank_by_window[window] < rank:
                removal_mask[start : start + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        result.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(b for b, is_removed in zip(text, removal_mask) if not is_removed),
            )
        )
    return result
