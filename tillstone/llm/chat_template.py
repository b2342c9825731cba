"""A chat template that prevents marker injection and can parse its output back into turns."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

_TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
_CONTROL_STRING = re.compile(r"[<\[][^<>\[\]\\]+[>\]]")
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings used to format a conversation. Each should be one special token.

    A turn is wrapped in its role's opening and closing markers. For any other role, the role name
    is written between the first two markers of ``other_role``, and the third closes the turn.
    """

    begin: str = "<s>"
    turns: Mapping[str, tuple[str, str]] = field(default_factory=_TURN_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    placeholders: Mapping[str, str] = field(default_factory=_PLACEHOLDERS.copy)

    def __post_init__(self) -> None:
        # Strings of this form cannot overlap or span the boundary between text and a marker.
        if not all(map(_CONTROL_STRING.fullmatch, self.controls)):
            raise ValueError(
                "A control string has brackets at its ends only, and no backslash"
            )

    @cached_property
    def controls(self) -> list[str]:
        markers = [marker for pair in self.turns.values() for marker in pair]
        return [self.begin, *markers, *self.other_role, *self.placeholders.values()]

    @cached_property
    def _any_control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.controls)))

    def escape(self, text: str) -> str:
        """Double each backslash, and put one after the first character of each control string."""
        escaped = text.replace("\\", "\\\\")
        return self._any_control.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", escaped
        )

    def unescape(self, text: str) -> str:
        return _ESCAPE.sub(r"\1", text)

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and content of each turn. Attachments appear as their placeholders."""
        role_by_marker = {opening: role for role, (opening, _) in self.turns.items()}
        closing_markers = {
            self.other_role[2],
            *(closing for _, closing in self.turns.values()),
        }
        role, start = "", 0
        for match in self._any_control.finditer(formatted):
            if match[0] in self.placeholders.values():
                continue
            content = self.unescape(formatted[start : match.start()])
            if match[0] in closing_markers:
                yield role, content
            role = (
                content
                if match[0] == self.other_role[1]
                else role_by_marker.get(match[0], "")
            )
            start = match.end()
