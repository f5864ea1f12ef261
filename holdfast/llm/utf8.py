"""An incremental UTF-8 decoder for bytes that arrive in arbitrary chunks."""

from __future__ import annotations

_READY = "ready"
# Well-formed byte sequences per the Unicode standard. Maps each state to (low byte, high byte, next state) rules.
_TRANSITION_RULES = {
    _READY: [
        (0xC2, 0xDF, "1 more"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "2 more"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "2 more"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "3 more"),
        (0xF4, 0xF4, "after F4"),
    ],
    "1 more": [(0x80, 0xBF, _READY)],
    "2 more": [(0x80, 0xBF, "1 more")],
    "3 more": [(0x80, 0xBF, "2 more")],
    "after E0": [(0xA0, 0xBF, "1 more")],
    "after ED": [(0x80, 0x9F, "1 more")],
    "after F0": [(0x90, 0xBF, "2 more")],
    "after F4": [(0x80, 0x8F, "2 more")],
}
_TRANSITIONS = {
    state: {
        byte: next_state
        for low, high, next_state in rules
        for byte in range(low, high + 1)
    }
    for state, rules in _TRANSITION_RULES.items()
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Emits each character as soon as its last byte arrives, and U+FFFD for each ill-formed sequence."""

    def __init__(self):
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        data = self._unfinished + data
        # UTF-8 is self-synchronising, so the last three bytes alone determine the state.
        state, pending_length = _READY, 0
        for byte in data[-_MAX_PENDING_BYTES:]:
            if byte not in _TRANSITIONS[state]:
                state, pending_length = _READY, 0
            state = _TRANSITIONS[state].get(byte, _READY)
            pending_length = 0 if state == _READY else pending_length + 1
        complete_length = len(data) - pending_length
        self._unfinished = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def close(self) -> str:
        """Flush and reset the decoder, treating an incomplete trailing character as ill-formed."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")
