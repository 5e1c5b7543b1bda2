"""Incremental UTF-8 decoding for byte streams where a character may span chunks."""

from __future__ import annotations

_MAX_PENDING_BYTES = 3


class Utf8Stream:
    """An incremental UTF-8 decoder that tracks how many continuation bytes are still expected.

    UTF-8 resynchronises at every lead byte, so the state after a chunk depends only on its last three
    bytes. An incomplete trailing sequence is buffered. Invalid bytes are replaced with U+FFFD, exactly
    as if the whole stream were decoded at once.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Decode a chunk and return the complete characters, buffering any incomplete sequence."""
        buffer = self._held + chunk
        remaining = 0
        pending = 0
        for byte in buffer[-_MAX_PENDING_BYTES:]:
            if remaining and 0x80 <= byte <= 0xBF:
                remaining, pending = remaining - 1, pending + 1
            else:
                remaining = _count_continuation_bytes(byte)
                pending = 1
        boundary = len(buffer) - (pending if remaining else 0)
        self._held = buffer[boundary:]
        return buffer[:boundary].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream, replacing an incomplete sequence with U+FFFD."""
        buffer, self._held = self._held, b""
        return buffer.decode(errors="replace")


def _count_continuation_bytes(lead_byte: int) -> int:
    if not 0xC2 <= lead_byte <= 0xF4:
        return 0
    return 1 if lead_byte < 0xE0 else 2 if lead_byte < 0xF0 else 3
