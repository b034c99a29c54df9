"""Spans of text that a detector reports, as (kind, start, end) in code points."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

Span = tuple[str, int, int]


def joined(spans: Iterable[Span]) -> str:
    return ",".join([f"{kind}:{start}:{end}" for kind, start, end in spans])


def digest(spans: Iterable[Span]) -> str:
    return hashlib.sha256(joined(spans).encode()).hexdigest()


def without_overlap(added: Iterable[Span], kept: Iterable[Span]) -> list[Span]:
    """The added spans that touch no kept one."""
    taken = sorted((start, end) for _, start, end in kept)
    out, i = [], 0
    for span in sorted(added, key=lambda s: s[1]):
        while i < len(taken) and taken[i][1] <= span[1]:
            i += 1
        if i == len(taken) or taken[i][0] >= span[2]:
            out.append(span)
    return out
