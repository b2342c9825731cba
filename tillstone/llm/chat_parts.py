"""Typed chat message parts and their token costs."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, fields
from itertools import groupby
from math import ceil
from typing import Protocol

PARTS_SCHEMA = (
    "array<struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>>"
)


class PartVisitor(Protocol):
    def visit_text(self, part: "Text") -> None: ...

    def visit_image(self, part: "Image") -> None: ...

    def visit_audio(self, part: "Audio") -> None: ...

    def visit_document(self, part: "Document") -> None: ...


@dataclass(frozen=True)
class Text:
    text: str

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document

_ATTACHMENT_TYPES = {"image": Image, "audio": Audio, "document": Document}


@dataclass(frozen=True)
class TokenCosts:
    """Number of tokens a model expands each placeholder to. Null or invalid sizes use defaults."""

    patch_pixels: int = 28
    default_side: int = 448
    tokens_per_second: float = 25
    default_seconds: float = 30
    tokens_per_page: int = 256

    def of_image(self, part: Image) -> int:
        width, height = (
            _size_or_default(side, self.default_side)
            for side in (part.width, part.height)
        )
        return ceil(width / self.patch_pixels) * ceil(height / self.patch_pixels)

    def of_audio(self, part: Audio) -> int:
        return ceil(
            _size_or_default(part.seconds, self.default_seconds)
            * self.tokens_per_second
        )

    def of_document(self, part: Document) -> int:
        return _size_or_default(part.pages, 1) * self.tokens_per_page


def parse_parts(records: Iterable[Mapping | None] | None) -> Iterator[Part]:
    """Parse a ``PARTS_SCHEMA`` value into typed parts, concatenating adjacent texts.

    Concatenating them prevents a control string split across parts from bypassing escaping. A part
    of unknown type is a document if it has a ``uri``, and text otherwise. Null parts are skipped.
    """
    for part_type, group in groupby(filter(None, records or ()), _resolve_part_type):
        if part_type is Text:
            yield Text("".join(record["text"] or "" for record in group))
        else:
            yield from (
                part_type(*(record[field.name] for field in fields(part_type)))
                for record in group
            )


def _resolve_part_type(record: Mapping) -> type[Part]:
    refers_to_file = record["type"] != "text" and record["uri"] is not None
    return _ATTACHMENT_TYPES.get(record["type"], Document if refers_to_file else Text)


def _size_or_default(size: float | None, default: float) -> float:
    return size if size is not None and 0 < size < 2**31 else default
