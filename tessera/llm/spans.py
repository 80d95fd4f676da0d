"""Text spans (kind, start, end) in code points: blanking them and printing them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Span = tuple[str, int, int]
SPANS = "array<struct<kind:string,start:long,end:long>>"


def replace_spans(text: str, spans: Iterable[Span], by) -> str:
    """The text with each span exchanged for ``by(span)``; of overlapping spans the first counts."""
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s[1], -s[2])):
        if span[1] >= done:
            out += [text[done:span[1]], by(span)]
            done = span[2]
    return "".join(out) + text[done:]


def blank(text: str, spans: Iterable[Span]) -> str:
    """The text with spaces in place of its spans, so that other places keep their offsets."""
    out, done = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if end > done:
            start = max(start, done)
            out += [text[done:start], " " * (end - start)]
            done = end
    return "".join(out) + text[done:] if out else text


def listing(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of the spans of these kinds, by start and then in the kinds' order."""
    order = F.array(*map(F.lit, kinds))
    places = F.transform(F.filter(spans, lambda s: s["kind"].isin(*kinds)), lambda s: F.struct(
        s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(places), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans have this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
