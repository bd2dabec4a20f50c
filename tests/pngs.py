"""Tiny PNG files built with zlib and struct, for image tests."""

import struct
import zlib

COLOUR_TYPES = {1: 0, 3: 2, 4: 6}


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def png(pixels: list[list[tuple[int, ...]]], filter_type: int = 0) -> bytes:
    """An 8-bit PNG of ``pixels`` (rows of channel tuples: grey, RGB or RGBA)."""
    height, width, channels = len(pixels), len(pixels[0]), len(pixels[0][0])
    raw = bytearray()
    prev = bytes(width * channels)
    for row in pixels:
        line = bytes(v for px in row for v in px)
        raw.append(filter_type)
        if filter_type == 0:
            raw += line
        elif filter_type == 2:
            raw += bytes((a - b) & 0xFF for a, b in zip(line, prev))
        elif filter_type == 1:
            raw += bytes((line[i] - (line[i - channels] if i >= channels else 0)) & 0xFF
                         for i in range(len(line)))
        elif filter_type == 3:
            raw += bytes(
                (line[i] - (((line[i - channels] if i >= channels else 0) + prev[i]) >> 1)) & 0xFF
                for i in range(len(line)))
        elif filter_type == 4:
            raw += bytes(
                (line[i] - _paeth(line[i - channels] if i >= channels else 0, prev[i],
                                  prev[i - channels] if i >= channels else 0)) & 0xFF
                for i in range(len(line)))
        prev = line
    header = struct.pack(">IIBBBBB", width, height, 8, COLOUR_TYPES[channels], 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header)
            + _chunk(b"IDAT", zlib.compress(bytes(raw))) + _chunk(b"IEND", b""))
