r"""Serialise and parse conversation turns using the chat template.

A turn is ``### role: content</turn>`` followed by a newline. An attachment appears in the content
as a placeholder such as ``<|image|>``. Roles and texts are escaped by doubling backslashes and
inserting a backslash after the first character of each control string (``<\/turn>``). This keeps
control strings out of user-supplied text, and ``unescape`` restores the original.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

TEXT_ESCAPE_PATTERN = re.compile(r"\\|#(?=##)|<(?=/turn>|\|)")
ROLE_ESCAPE_PATTERN = re.compile(TEXT_ESCAPE_PATTERN.pattern + r"|:(?= )")
ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
PLACEHOLDER_PATTERN = re.compile(r"<\|\w+\|>")
TURN_PATTERN = re.compile(f"{TURN_START}(.*?){ROLE_END}(.*?){TURN_END}", re.DOTALL)


@dataclass(frozen=True)
class AttachmentCosts:
    """Parameters that determine how many tokens each attachment placeholder expands to.

    ``unknown_size`` is the fallback token count for parts with a missing or invalid size.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    unknown_size: int = 256


def unescape(text: str) -> str:
    """Remove template escaping and return the original text."""
    return ESCAPE_SEQUENCE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, list[str]]]:
    """Yield each turn's role and its unescaped content, split on attachment placeholders."""
    for role, content in TURN_PATTERN.findall(formatted):
        yield unescape(role), [
            unescape(text) for text in PLACEHOLDER_PATTERN.split(content)
        ]


class PartFlattener:
    """Visitor that flattens turns with typed content parts into a single string.

    It records ``loss_spans`` for the text of the trained roles, and ``attachments`` in placeholder
    order. Offsets are in Unicode code points.
    """

    def __init__(self, trained_roles: Sequence[str], costs: AttachmentCosts):
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []
        self._trained_roles = trained_roles
        self._costs = costs
        self._written: list[str] = []
        self._waiting: list[str] = []
        self._length, self._in_loss = 0, False

    @property
    def formatted(self) -> str:
        return "".join(self._written)

    def visit_turn(self, role: str | None, parts: Sequence[dict | None] | None) -> None:
        self._in_loss = role in self._trained_roles
        self._write(
            TURN_START + ROLE_ESCAPE_PATTERN.sub(r"\g<0>\\", role or "") + ROLE_END
        )
        visitors = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
        }
        for part in filter(None, parts or []):
            visitors.get(part["type"] or "text", self.visit_document)(part)
        self._write_waiting_text()
        self._write(TURN_END)

    def visit_text(self, part: dict) -> None:
        """Buffer text so adjacent parts are escaped together, since a control string may span them."""
        self._waiting.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        patch_counts = [
            _count_units(part[dim], self._costs.patch_pixels)
            for dim in ("width", "height")
        ]
        self._attach("image", part, math.prod(patch_counts))

    def visit_audio(self, part: dict) -> None:
        n_tokens = _count_units((part["seconds"] or 0) * self._costs.tokens_per_second)
        self._attach("audio", part, n_tokens)

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document", part, _count_units(part["pages"]) * self._costs.tokens_per_page
        )

    def _attach(self, kind: str, part: dict, n_tokens: int) -> None:
        self._write_waiting_text()
        n_tokens = n_tokens or self._costs.unknown_size
        self.attachments.append(
            {
                "kind": kind,
                "uri": part["uri"],
                "start": self._length,
                "n_tokens": n_tokens,
            }
        )
        self._write(f"<|{kind}|>")

    def _write_waiting_text(self) -> None:
        start = self._length
        self._write(TEXT_ESCAPE_PATTERN.sub(r"\g<0>\\", "".join(self._waiting)))
        self._waiting.clear()
        if self._in_loss and self._length > start:
            self.loss_spans.append({"start": start, "end": self._length})

    def _write(self, text: str) -> None:
        self._written.append(text)
        self._length += len(text)


def _count_units(size: float | None, unit: int = 1) -> int:
    """Return ``ceil(size / unit)``, or 0 if ``size`` is missing or out of range."""
    return math.ceil(size / unit) if size and 0 < size < 2**31 else 0
