"""Helpers for merging spans and removing them from text. A span is ``(start, end)``, with an exclusive end."""

from collections.abc import Iterable, Sequence

import numpy as np

Span = tuple[int, int]
SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def total_length(spans: Iterable[Span]) -> int:
    return sum(end - start for start, end in spans)


def remove_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    """Remove the given spans from the text. The spans must already be sorted and merged."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def to_byte_spans(text: bytes, word_spans: Sequence[Span]) -> list[Span]:
    """Convert word spans to byte spans, including trailing whitespace."""
    if not word_spans:
        return []
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    return [(start, end) for start, end in word_offsets[np.array(word_spans)].tolist()]
