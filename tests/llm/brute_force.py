"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter
from itertools import combinations, pairwise

from tests.llm.corpora import Rows


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, length: int) -> list:
    return [items[i : i + length] for i in range(len(items) - length + 1)]


def dedup_sort_key(doc_id: int | None, text: str | None) -> tuple:
    return math.inf if doc_id is None else doc_id, sha256(text or "")


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_valid_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(_extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def compute_text_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = sliding_windows(tuple(words), 3)
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 50 or 100 * num_repeated_words > 50 * len(words),
    )


def _splitmix64(value: int) -> int:
    """Apply the output function of the SplitMix64 generator."""
    value %= 2**64
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value


def hash_ngram_features(text: str, num_buckets: int) -> list[int]:
    """Return the hash bucket of each unigram, bigram and word-shape bigram."""
    words = [word.encode() for word in split_words(text)]
    word_hashes = [
        sum(
            _splitmix64(
                _splitmix64(int.from_bytes(word[i : i + 8].rjust(8, b"\0"), "little"))
                + len(word)
                - i
            )
            for i in range(0, len(word), 8)
        )
        for word in words
    ]

    def classify_byte(byte: int) -> int:
        return next(
            (
                first
                for first, last in (b"az", b"AZ", b"09", b"\x80\xff")
                if first <= byte <= last
            ),
            byte,
        )

    trigrams = sliding_windows(words, 3)
    shapes = [
        512 * classify_byte(w[0])
        + 2 * classify_byte(w[-1])
        + (words[i : i + 3] in trigrams[:i])
        for i, w in enumerate(words)
    ]
    bigram_hashes = [
        _splitmix64(a * 0x9E3779B97F4A7C15 + b)
        for items in (word_hashes, shapes)
        for a, b in pairwise(items)
    ]
    return [
        (value % 2**64 >> 32) * num_buckets >> 32
        for value in word_hashes + bigram_hashes
    ]


def group_exact_duplicates(rows: Rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return -len(row[1] or ""), dedup_sort_key(*row)

    result = []
    contents = ["".join(split_words(text)) for _, text in rows]
    for row, content in zip(rows, contents):
        group = [
            other_row
            for other_row, other_content in zip(rows, contents)
            if other_content == content
        ]
        canonical = min(group, key=sort_key)
        result.append(
            (row[0], canonical[0], len(group), sort_key(row) == sort_key(canonical))
        )
    return result


def remove_duplicate_passages(rows: Rows, window_size: int) -> list[tuple]:
    first_doc_keys: dict[tuple, tuple] = {}
    for row in sorted(rows, key=lambda row: dedup_sort_key(*row), reverse=True):
        first_doc_keys |= dict.fromkeys(
            sliding_windows(tuple(split_words(row[1])), window_size),
            dedup_sort_key(*row),
        )
    result = []
    for doc_id, text in rows:
        words, doc_key = split_words(text), dedup_sort_key(doc_id, text)
        duplicate_starts = [
            i
            for i, passage in enumerate(sliding_windows(tuple(words), window_size))
            if first_doc_keys[passage] < doc_key
        ]
        removed_indices = {
            i + offset for i in duplicate_starts for offset in range(window_size)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        result.append((doc_id, len(words), len(removed_indices), deduplicated_text))
    return result


def remove_repeated_byte_spans(rows: Rows, window_size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(window) for text in texts for window in sliding_windows(text, window_size)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i, window in enumerate(sliding_windows(text, window_size)):
            if counts[hash(window)] > 1:
                removal_mask[i : i + window_size] = b"\x01" * window_size
        spans = tuple(match.span() for match in re.finditer(b"\x01+", removal_mask))
        result.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return result


def similar_rows(
    rows: Rows, shingle_size: int = 5, threshold: float = 0.8
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair at or above ``threshold``, keyed by row indices."""
    shingle_sets = [
        set(sliding_windows(words, shingle_size)) or {words}
        for words in (tuple(split_words(text)) for _, text in rows)
    ]
    similarities = {}
    for left, right in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        overlap = (
            len(shingle_sets[left] & shingle_sets[right])
            if min_size / max_size >= threshold
            else 0
        )
        if overlap / (min_size + max_size - overlap) >= threshold:
            similarities[left, right] = overlap / (min_size + max_size - overlap)
    return similarities


def similarity_classes(rows: Rows) -> list[tuple]:
    edges = similar_rows(rows)
    clusters = [{i} for i in range(len(rows))]
    for left, right in edges:
        if right not in clusters[left]:
            merged = clusters[left] | clusters[right]
            for i in merged:
                clusters[i] = merged
    degree = Counter(i for edge in edges for i in edge)
    canonical_rows = [
        min((rows[i] for i in members), key=lambda row: dedup_sort_key(*row))
        for members in clusters
    ]
    return [
        (
            row[0],
            canonical[0],
            degree[i],
            len(clusters[i]),
            dedup_sort_key(*row) == dedup_sort_key(*canonical),
        )
        for i, (row, canonical) in enumerate(zip(rows, canonical_rows))
    ]
