"""Brute-force reference implementations that compute expected reports from ``(doc_id, text)`` rows."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def windows(items, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def quality(rows):
    for doc_id, text in rows:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        counts = Counter(windows(words, 3))
        repeated_positions = {
            i + j
            for i, trigram in enumerate(windows(words, 3))
            if counts[trigram] > 1
            for j in range(3)
        }
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
        yield doc_id, len(words), sum(map(len, words)), n_symbols, len(lines) - len(
            set(lines)
        ), len(repeated_positions), failed


def find_contamination(rows, items, width: int = 10):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in windows(words, min(width, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), len(matched_positions), len(matched_ids), digest(
            ",".join(sorted(map(str, matched_ids)))
        ), bool(matched_positions)


def tokens(rows, tokenizer_file: str, eos_id: int = 1):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, (row[1] or "").encode())
    ):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]
        yield doc_id, offset, len(token_ids), zlib.crc32(
            np.array(token_ids, "<u4").tobytes()
        )
        offset += len(token_ids)


def near_duplicates(rows):
    shingle_sets = {}
    doc_ids_by_shingle = defaultdict(list)
    for doc_id, text in sorted(rows):
        words = split_words(ascii_lower(text))
        shingle_sets[doc_id] = (
            set(windows(words, min(5, len(words)))) if words else set()
        )
        for shingle in shingle_sets[doc_id]:
            doc_ids_by_shingle[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in {
        pair
        for ids in set(map(tuple, doc_ids_by_shingle.values()))
        for pair in combinations(ids, 2)
    }:
        if groups[a] is not groups[b] and 7 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b])):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def find_repeated_bytes(rows, width: int = 50):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - width + 1):
            first_seen.setdefault(data[start : start + width], doc_id)
    for doc_id, data in rows:
        starts = range(len(data) - width + 1) if doc_id is not None else ()
        duplicate_starts = (
            start
            for start in starts
            if first_seen[data[start : start + width]] < doc_id
        )
        removed_positions = {
            i for start in duplicate_starts for i in range(start, start + width)
        }
        deduplicated = bytes(
            byte for i, byte in enumerate(data) if i not in removed_positions
        )
        yield doc_id, len(data), len(removed_positions), sum(
            i - 1 not in removed_positions for i in removed_positions
        ), digest(deduplicated)


def find_repeated_words(rows, width: int = 20):
    first_seen = {}
    for doc_id, text in rows:
        for start, ngram in enumerate(
            windows(split_words(text), width) if doc_id is not None else ()
        ):
            first_seen[ngram] = min(
                first_seen.get(ngram, (doc_id, start)), (doc_id, start)
            )
    for doc_id, text in rows:
        words = split_words(text)
        doc_ngrams = enumerate(windows(words, width) if doc_id is not None else ())
        removed_positions = {
            i
            for start, ngram in doc_ngrams
            if first_seen[ngram] < (doc_id, start)
            for i in range(start, start + width)
        }
        yield doc_id, len(words), len(removed_positions), digest(
            " ".join(word for i, word in enumerate(words) if i not in removed_positions)
        )


def find_pii(rows):
    def extract_digits(match):
        return [int(character) for character in match[0] if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        _build_span_row(doc_id, rules, _find_spans(text, rules))
        for doc_id, text in rows
    ]


def secrets(rows):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, lambda match: len(match[2]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
    }
    return [
        _build_span_row(
            doc_id, rules, sorted(_find_spans(text, rules), key=lambda span: span[1])
        )
        for doc_id, text in rows
    ]


def _find_spans(text, rules):
    matches_by_kind = {
        kind: filter(is_valid, re.finditer(pattern, text or ""))
        for kind, (pattern, is_valid) in rules.items()
    }
    return [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]


def _build_span_row(doc_id, kinds, spans):
    counts = (sum(span[0] == kind for span in spans) for kind in kinds)
    return (
        doc_id,
        *counts,
        digest(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)),
    )
