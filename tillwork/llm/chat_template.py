"""A chat template that renders and parses conversations with the following grammar.

    conversation = turn*
    turn         = opener label separator text closer

The escape character makes the next character literal. Unescaped delimiters are recognized at any
position, as they would be by a model, so one inside a message changes how it is parsed.
"""

import re
from dataclasses import dataclass, field
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ChatSyntaxError(ValueError):
    """Raised when text cannot be parsed as a sequence of turns."""


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters and role labels of a chat format. Roles not in `labels` use their own name."""

    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>"
    between: str = "\n"
    escape: str = "\\"
    labels: dict[str, str] = field(
        default_factory=lambda: {
            "system": "System",
            "user": "User",
            "assistant": "Assistant",
        }
    )

    def __post_init__(self):
        delimiters = (self.opener, self.separator, self.closer)
        if len(self.escape) != 1 or any(
            not delim or self.escape in delim for delim in delimiters
        ):
            raise ValueError(
                "the escape must be one character that no control string holds"
            )

    def parse(self, formatted: str) -> list[Turn]:
        """Parse turns from left to right, without backtracking."""
        turns, pos = [], 0
        while pos < len(formatted):
            start = self._skip(formatted, pos, self.opener)
            pos = self._next_mark(formatted, start, self.separator)
            label = formatted[start:pos]
            start = self._skip(formatted, pos, self.separator)
            pos = self._next_mark(formatted, start)
            roles = (
                role for role, role_label in self.labels.items() if role_label == label
            )
            role = next(roles, self.unescape(label))
            turns.append(Turn(role, self.unescape(formatted[start:pos])))
            pos = self._skip(formatted, pos, self.closer + self.between)
        return turns

    def render(self, turn: Turn) -> tuple[str, str, str]:
        """Render a turn as (prefix, escaped text, suffix).

        Applies progressively more escaping until the output parses back to the original turn.
        A turn with no conflicts is left unescaped.
        """
        text_delimiters = (self.escape, self.opener, self.closer)
        label_delimiters = (*text_delimiters, self.separator)
        # An empty delimiter escapes every character, which resolves any conflict.
        attempts = (
            ((), ()),
            (label_delimiters, text_delimiters),
            (("",), text_delimiters),
            (("",), ("",)),
        )
        for escape_in_label, escape_in_text in attempts:
            label = self.labels.get(turn.role) or self._escaped(
                turn.role, escape_in_label
            )
            prefix = self.opener + label + self.separator
            body = self._escaped(turn.text, escape_in_text)
            if self._reads_as(prefix + body + self.closer + self.between, turn):
                return prefix, body, self.closer + self.between
        raise ValueError(f"the template cannot express the role {turn.role!r}")

    def unescape(self, escaped: str) -> str:
        """Replace each escape sequence with its literal character."""
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", escaped)

    def _escaped(self, content: str, delimiters: tuple[str, ...]) -> str:
        if not delimiters:
            return content
        pattern = f"(?s)(?=.)(?={'|'.join(map(re.escape, delimiters))})"
        return re.sub(pattern, lambda _: self.escape, content)

    def _reads_as(self, formatted: str, turn: Turn) -> bool:
        try:
            return self.parse(formatted) == [turn]
        except ChatSyntaxError:
            return False

    def _next_mark(self, formatted: str, pos: int, *extra_delimiters: str) -> int:
        """Return the index of the next unescaped delimiter."""
        pattern = re.compile(
            "|".join(
                map(
                    re.escape,
                    (self.escape, self.opener, self.closer, *extra_delimiters),
                )
            )
        )
        while match := pattern.search(formatted, pos):
            if match[0] != self.escape:
                return match.start()
            pos = match.end() + 1
        raise ChatSyntaxError("a turn is not closed")

    @staticmethod
    def _skip(formatted: str, pos: int, expected: str) -> int:
        if not formatted.startswith(expected, pos):
            raise ChatSyntaxError(f"expected {expected!r} at character {pos}")
        return pos + len(expected)
