"""Typed message parts and a visitor that flattens them into a single string."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import singledispatchmethod

from holdfast.llm.chat_template import ChatTemplate

PART_TYPE = "struct<kind string, text string, uri string, width int, height int, seconds double, pages int>"
ATTACHMENT_KINDS = ("image", "audio", "document")


@dataclass(frozen=True)
class Text:
    text: str | None


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None


Part = Text | Image | Audio | Document


def typed_part(row: Mapping) -> Part:
    """Convert a ``PART_TYPE`` row to a typed part, falling back to text for unknown kinds."""
    match row["kind"]:
        case "image":
            return Image(row["uri"], row["width"], row["height"])
        case "audio":
            return Audio(row["uri"], row["seconds"])
        case "document":
            return Document(row["uri"], row["pages"])
    return Text(row["text"])


@dataclass(frozen=True)
class TokenCosts:
    """Settings for how many tokens a placeholder expands to. A missing or invalid size counts as one unit."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 576


class Flattener:
    """Visits the parts of consecutive turns, and builds their text, loss mask and list of attachments.

    Offsets are in code points. Placeholder numbering starts at ``attachment_offset + 1``.
    """

    def __init__(
        self, template: ChatTemplate, costs: TokenCosts, attachment_offset: int = 0
    ):
        self._template = template
        self._costs = costs
        self._attachments_before = attachment_offset
        self._pieces: list[str] = []
        self._length = 0
        self._pending: list[str] = []
        self._is_trained = False
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []
        self.text_runs: list[str] = []
        self.marker_count = 0

    @property
    def text(self) -> str:
        return "".join(self._pieces)

    def begin(self) -> None:
        self._add_marker(self._template.begin)

    def add_turn(self, role: str | None, parts: Iterable[Part]) -> None:
        start_marker, end_marker = self._template.markers(role)
        self._is_trained = role in self._template.trained_roles
        self._add_marker(start_marker)
        for part in parts:
            self.visit(part)
        self._end_text()
        self._add_marker(end_marker)

    @singledispatchmethod
    def visit(self, part: Part) -> None:
        raise TypeError(f"not a part of a message: {part!r}")

    @visit.register
    def _visit_text(self, part: Text) -> None:
        self._pending.append(part.text or "")

    @visit.register
    def _visit_image(self, part: Image) -> None:
        patch_cols, patch_rows = (
            math.ceil(_size_or_default(pixels) / self._costs.patch_pixels)
            for pixels in (part.width, part.height)
        )
        self._attach("image", part.uri, patch_cols * patch_rows)

    @visit.register
    def _visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            math.ceil(_size_or_default(part.seconds) * self._costs.tokens_per_second),
        )

    @visit.register
    def _visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _size_or_default(part.pages) * self._costs.tokens_per_page,
        )

    def _attach(self, kind: str, uri: str | None, token_count: int) -> None:
        self._end_text()
        number = self._attachments_before + len(self.attachments) + 1
        span = self._append(self._template.placeholder(kind, number))
        self.attachments.append(
            {"number": number, "kind": kind, "uri": uri, "tokens": token_count, **span}
        )

    def _end_text(self) -> None:
        """Flush buffered text parts, escaping them together because a control string could span adjacent parts."""
        if text_run := self._template.escape("".join(self._pending)):
            self.text_runs.append(text_run)
            span = self._append(text_run)
            if self._is_trained:
                self.loss_spans.append(span)
        self._pending = []

    def _add_marker(self, marker: str) -> None:
        self._append(marker)
        self.marker_count += 1

    def _append(self, piece: str) -> dict:
        self._pieces.append(piece)
        self._length += len(piece)
        return {"start": self._length - len(piece), "stop": self._length}


def _size_or_default(value: float | None) -> float:
    return value if value is not None and 0 < value < 1 << 31 else 1
