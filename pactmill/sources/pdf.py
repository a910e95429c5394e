"""Extract text from simple PDFs: one cross-reference table, plain or Flate streams, WinAnsi text.

Unsupported PDFs raise an error, so the file is quarantined for a full PDF library to decode.
"""

import codecs
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from pactmill.settings import PDF_STREAM_BYTES

HEADER_MARKER = b"%PDF-"
EOF_MARKER = b"%%EOF"

_REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R")
_OBJECT = re.compile(
    rb"\s*(\d+)\s+\d+\s+obj\s*(.*?)(?:\bstream\r?\n|endobj)", re.DOTALL
)
_VALUE = rb"\b\s*(\[[^\]]*\]|\d+\s+\d+\s+R|/?\w+)"
_TOKEN = re.compile(
    rb"""\((?P<plain>[^()\\\r]*)\) | (?P<string>\() | (?P<number>[-+]?(?:\d+\.?\d*|\.\d+))
       | %[^\r\n]* | /[^\s/\[\]()<>%]* | <[0-9A-Fa-f\s]*> | ID\s.*?\sEI\b
       | (?P<operator>[A-Za-z'"*]+)""",
    re.VERBOSE | re.DOTALL,
)
_BRACKET = re.compile(rb"\\.|[()]", re.DOTALL)
_ESCAPE = re.compile(rb"\\([0-7]{1,3})|\\(\r\n|.)|\r\n?", re.DOTALL)

# Backslash escape sequences in literal strings. An escaped line break is a line continuation.
_ESCAPE_SEQUENCES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}

# WinAnsi is Windows code page 1252, with the few unassigned codes mapped to bullets.
_WIN_ANSI = "".join(
    bytes([code]).decode("cp1252", "ignore") or "•" for code in range(256)
)


class TextRun(NamedTuple):
    """A positioned string. ``x`` increases rightwards and ``y``, the baseline, upwards."""

    x: float
    y: float
    height: float
    text: str


def read_pages(content: bytes) -> list[str]:
    """Return the text of each page, one line per text run, in content stream order."""
    return ["\n".join(run.text for run in page) for page in read_text_runs(content)]


def read_text_runs(content: bytes) -> list[list[TextRun]]:
    """Return the text runs of each page, in page-tree order."""
    document = _Document(content)
    return [
        list(_extract_text_runs(document.content_of(page))) for page in document.pages()
    ]


class _Document:
    """A PDF document that resolves objects through its cross-reference table."""

    def __init__(self, content: bytes):
        _, marker, tail = content.rpartition(b"startxref")
        if not marker or EOF_MARKER not in tail:
            raise ValueError("not a complete PDF")
        xref_table, _, self._trailer = content[int(tail.split()[0]) :].partition(
            b"trailer"
        )
        fields = iter(xref_table.split())
        if next(fields, None) != b"xref" or re.search(
            rb"/(Encrypt|Prev|XRefStm)\b", self._trailer
        ):
            raise ValueError(
                "not an unencrypted PDF with a single cross-reference table"
            )
        self._content, self._offsets = content, {}
        for first_number in fields:
            for object_number in range(
                int(first_number), int(first_number) + int(next(fields))
            ):
                offset = next(fields)
                _ = next(fields)
                entry_type = next(fields)
                if entry_type == b"n":
                    self._offsets[object_number] = int(offset)

    def pages(self) -> Iterator[bytes]:
        catalog = self._entry(self._trailer, b"Root")
        stack = _REFERENCE.findall(_get_raw_entry(catalog, b"Pages"))
        visited = set()
        if not stack:
            raise ValueError("there is no page tree")
        while stack:
            object_number = stack.pop()
            if object_number in visited:
                raise ValueError("the page tree has a loop")
            visited.add(object_number)
            node = self._object(object_number)[2]
            if kids := self._entry(node, b"Kids"):
                stack += reversed(_REFERENCE.findall(kids))
            else:
                yield node

    def content_of(self, page: bytes) -> bytes:
        contents = self._entry(page, b"Contents")
        references = (
            contents if contents.startswith(b"[") else _get_raw_entry(page, b"Contents")
        )
        return b"\n".join(map(self._stream, _REFERENCE.findall(references)))

    def _stream(self, object_number: bytes) -> bytes:
        header = self._object(object_number)
        data = self._content[
            header.end() : header.end() + int(self._entry(header[2], b"Length"))
        ]
        for filter_name in re.findall(rb"/(\w+)", self._entry(header[2], b"Filter")):
            if filter_name != b"FlateDecode":
                raise ValueError(f"unsupported stream filter {filter_name.decode()}")
            decompressor = zlib.decompressobj()
            data = decompressor.decompress(data, PDF_STREAM_BYTES.value_in_task())
            if not decompressor.eof:
                raise ValueError(
                    f"a stream is cut off or inflates beyond {PDF_STREAM_BYTES.key}"
                )
        return data

    def _entry(self, dictionary: bytes, key: bytes) -> bytes:
        value = _get_raw_entry(dictionary, key)
        reference = _REFERENCE.fullmatch(value)
        return self._object(reference[1])[2] if reference else value

    def _object(self, object_number: bytes) -> re.Match[bytes]:
        header = _OBJECT.match(self._content, self._offsets.get(int(object_number), 0))
        if not header or int(header[1]) != int(object_number):
            raise ValueError(f"object {int(object_number)} is not where the table says")
        return header


def _get_raw_entry(dictionary: bytes, key: bytes) -> bytes:
    entry_match = re.search(b"/" + key + _VALUE, dictionary)
    return entry_match[1] if entry_match else b""


def _extract_text_runs(stream: bytes) -> Iterator[TextRun]:
    """Interpret the text operators. Positions ignore rotation and the width of earlier strings."""
    x = y = leading = 0.0
    font_size = scale = 1.0
    for operator, numbers, strings in _parse_operations(stream):
        match operator, numbers:
            case b"BT", _:
                x, y, scale = 0.0, 0.0, 1.0
            case b"Tm", [_, _, _, y_scale, left, baseline]:
                x, y, scale = left, baseline, abs(y_scale) or 1.0
            case b"Td" | b"TD", [dx, dy]:
                x, y = x + dx * scale, y + dy * scale
                leading = -dy if operator == b"TD" else leading
            case b"TL", [spacing]:
                leading = spacing
            case b"Tf", [points]:
                font_size = points
            case b"T*" | b"'" | b'"', _:
                y -= leading * scale
        if operator in (b"Tj", b"TJ", b"'", b'"'):
            if not strings:
                raise ValueError("text is shown as glyph codes, not as literal strings")
            text, _ = codecs.charmap_decode(b"".join(strings), "strict", _WIN_ANSI)
            yield TextRun(x, y, font_size * scale, text)


def _parse_operations(
    stream: bytes,
) -> Iterator[tuple[bytes, list[float], list[bytes]]]:
    """Yield each operator with its numeric and literal string operands."""
    position, numbers, strings = 0, [], []
    while token := _TOKEN.search(stream, position):
        position = token.end()
        if token.lastgroup == "plain":
            strings.append(token["plain"])
        elif token.lastgroup == "string":
            position = _find_string_end(stream, position)
            strings.append(
                _ESCAPE.sub(_decode_escape, stream[token.end() : position - 1])
            )
        elif token.lastgroup == "number":
            numbers.append(float(token[0]))
        elif token.lastgroup == "operator":
            yield token[0], numbers, strings
            numbers, strings = [], []


def _find_string_end(stream: bytes, position: int) -> int:
    """Return the offset after a literal string, which may contain unescaped balanced brackets."""
    depth = 1
    for bracket in _BRACKET.finditer(stream, position):
        depth += (bracket[0] == b"(") - (bracket[0] == b")")
        if not depth:
            return bracket.end()
    raise ValueError("a string is never closed")


def _decode_escape(escape: re.Match[bytes]) -> bytes:
    octal, char = escape.groups()
    if octal:
        return bytes([int(octal, 8) % 256])
    return _ESCAPE_SEQUENCES.get(char, char) if char else b"\n"
