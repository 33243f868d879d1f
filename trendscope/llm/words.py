"""Words of single texts as bytes, also of texts too long to split at once."""

from __future__ import annotations

from collections.abc import Iterator

#: A long text is split into words in pieces of about this many bytes.
PIECE_BYTES = 1 << 20


def byte_table(separators: bytes) -> bytes:
    """For bytes.translate: separators become blanks, and the letters A to Z lower case."""
    return bytes(0x20 if b in separators else ord(chr(b).lower()) if b < 0x80 else b for b in range(256))


#: Words end at a blank, tab, line feed, vertical tab, form feed or carriage return.
BLANKS = byte_table(bytes([0x20, *range(0x09, 0x0E)]))
#: Terms are runs of ASCII letters and digits and of characters outside ASCII.
PUNCTUATION = byte_table(bytes(b for b in range(0x80) if not chr(b).isalnum()))


def word_lists(text: bytes | None, table: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size. A null text has none."""
    data = (text or b"").translate(table)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = end if end >= 0 else len(data)
        if words := data[at:end].split():
            yield words
        at = end
