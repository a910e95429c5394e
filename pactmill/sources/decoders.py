"""The built-in decoder for files that are not UTF-8 text."""

import codecs
import re

from pactmill.sources import pdf

_CONTROL_BYTE = re.compile(rb"[\x00-\x08\x0e-\x1f]")


def read_any_format(content: bytes) -> list[str]:
    """Decode a simple PDF, UTF-16 text with a BOM, or Windows-1252 text into pages."""
    if content.startswith(pdf.HEADER_MARKER):
        return pdf.read_pages(content)
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16").split("\f")
    if _CONTROL_BYTE.search(content):
        raise ValueError("the file is binary")
    if _is_mostly_utf8(content):
        raise ValueError("the text is UTF-8 with damaged bytes")
    return content.decode("cp1252").split("\f")


def _is_mostly_utf8(content: bytes) -> bool:
    """Return whether most non-ASCII bytes are valid UTF-8, which is rare in Windows-1252 text."""
    num_valid_bytes = len(content.decode(errors="ignore").encode())
    num_ascii_bytes = len(content.decode("ascii", errors="ignore"))
    return num_valid_bytes - num_ascii_bytes > len(content) - num_valid_bytes
