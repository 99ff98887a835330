"""Chat template for formatting and parsing conversation turns.

Text is escaped to prevent turn marker injection: existing backslashes are doubled, and a backslash
is inserted after the first character of each control string. Escaping is always reversible.
"""

import re
from collections.abc import Iterator

BEGIN = "<s>"
SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Opening and closing markers for the standard roles. Custom role names go between role markers.
_ROLE_MARKERS = {
    SYSTEM: ("<<SYS>>", "<</SYS>>"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
_ROLE = "[ROLE]"
_END_OF_ROLE = "[/ROLE]"
_END_OF_TURN = "[/TURN]"

CONTROL_STRINGS = (
    BEGIN,
    *sum(_ROLE_MARKERS.values(), ()),
    _ROLE,
    _END_OF_ROLE,
    _END_OF_TURN,
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_OPENING_MARKER = {
    opening: role for role, (opening, _) in _ROLE_MARKERS.items()
}


def escape(text: str) -> str:
    """Escape ``text`` so that it contains no control strings."""
    return _CONTROL_PATTERN.sub(
        lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Restore text escaped by :func:`escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening marker, escaped text and closing marker."""
    opening, closing = _ROLE_MARKERS.get(role) or (
        f"{_ROLE}{escape(role)}{_END_OF_ROLE}",
        _END_OF_TURN,
    )
    return opening, escape(text), closing


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a formatted window."""
    parts = _CONTROL_PATTERN.split(formatted)
    role = ""
    for marker, content in zip(parts[1::2], parts[2::2]):
        if marker == _ROLE:
            role = unescape(content)
        elif marker == _END_OF_ROLE or marker in _ROLE_BY_OPENING_MARKER:
            yield _ROLE_BY_OPENING_MARKER.get(marker, role), unescape(content)
