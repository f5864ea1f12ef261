"""Chat template that delimits conversation turns and escapes control tokens to prevent injection."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers for each role. Roles not in ``roles`` are written by name, prefixed with ``role_name``.

    Control tokens in message text are escaped by inserting a backslash after their first character,
    which also prevents a tokenizer from matching them. If backslashes are already present there, one
    more is added so that escaping is reversible. All other text is unchanged.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    role_name: str = "[ROLE]"
    other_role: tuple[str, str] = ("[TURN]", "[/TURN]")
    attachment: tuple[str, str] = ("<|", "|>")
    trained_roles: frozenset[str] = frozenset({"assistant"})

    def __post_init__(self):
        reserved = {token[:1] for token in self.controls} | {"\\"}
        if any(
            len(token) < 2 or token[0] == "\\" or reserved & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "markers need two characters, no backslash, and first characters that occur only there"
            )

    @cached_property
    def controls(self) -> tuple[str, ...]:
        markers = [
            marker
            for pair in (*self.roles.values(), self.other_role)
            for marker in pair
        ]
        return (self.begin, self.role_name, self.attachment[0], *markers)

    def markers(self, role: str | None) -> tuple[str, str]:
        """Return the opening and closing turn markers for ``role``."""
        if role in self.roles:
            return self.roles[role]
        prefix = "" if role is None else self.role_name + self.escape(role)
        return prefix + self.other_role[0], self.other_role[1]

    def placeholder(self, kind: str, index: int) -> str:
        return f"{self.attachment[0]}{kind}_{index}{self.attachment[1]}"

    def escape(self, text: str) -> str:
        return self._control_start.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped_start.sub(r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str | None, str]]:
        """Parse a formatted conversation into (role, text) pairs, leaving attachments as placeholders."""
        role_by_marker = {opening: role for role, (opening, _) in self.roles.items()}
        turns = []
        pos = len(self.begin) if formatted.startswith(self.begin) else 0
        while pos < len(formatted):
            if not (match := self._opening.match(formatted, pos)):
                raise ValueError(f"no turn starts at character {pos}")
            role = (
                role_by_marker.get(match["marker"])
                if match["name"] is None
                else self.unescape(match["name"])
            )
            closing = self.markers(role)[1]
            end = formatted.index(closing, match.end())
            turns.append((role, self.unescape(formatted[match.end() : end])))
            pos = end + len(closing)
        return turns

    @cached_property
    def _control_start(self) -> re.Pattern:
        return re.compile(
            "|".join(
                rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
                for token in self.controls
            )
        )

    @cached_property
    def _escaped_start(self) -> re.Pattern:
        return re.compile(rf"({self._control_start.pattern})\\")

    @cached_property
    def _opening(self) -> re.Pattern:
        markers = sorted(
            (opening for opening, _ in (*self.roles.values(), self.other_role)),
            key=len,
            reverse=True,
        )
        choices = "|".join(map(re.escape, markers))
        return re.compile(
            rf"(?:{re.escape(self.role_name)}(?P<name>.*?))?(?P<marker>{choices})",
            re.DOTALL,
        )
