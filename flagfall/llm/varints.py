"""Unsigned LEB128 varint encoding: seven bits per byte, least significant group first."""

from collections.abc import Iterator


def encode(value: int) -> bytes:
    buffer = bytearray()
    while value > 0x7F:
        buffer.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*buffer, value])


def decode(data: bytes, offset: int) -> tuple[int, int]:
    """Decode the varint at ``offset`` and return its value and the next offset."""
    value = shift = 0
    while True:
        byte = data[offset]
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
        if byte <= 0x7F:
            return value, offset


def decode_all(data: bytes) -> Iterator[int]:
    offset = 0
    while offset < len(data):
        value, offset = decode(data, offset)
        yield value
