"""Cutting a batch of texts into slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

SLICE_CHARS = 1_000_000


def text_slices(texts: Sequence[str | None], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order (null as ""), in lists of at most ``chars`` characters or one longer text."""
    part: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
