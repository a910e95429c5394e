"""Helpers for building minimal PDFs as test input."""

import zlib


def encode_pdf_literal(text: str) -> bytes:
    """Encode text as a PDF literal string, octal-escaping special and non-ASCII bytes."""
    safe = set(range(32, 127)) - set(b"()\\")
    parts = (
        bytes([code]) if code in safe else b"\\%03o" % code
        for code in text.encode("cp1252")
    )
    return b"(" + b"".join(parts) + b")"


def make_lines_stream(lines: list[str]) -> bytes:
    text_ops = b"".join(encode_pdf_literal(line) + b" Tj T*\n" for line in lines)
    return b"BT /F1 10 Tf 12 TL 40 760 Td\n" + text_ops + b"ET"


def make_positioned_stream(runs: list[tuple[float, float, str]]) -> bytes:
    text_ops = (
        b"1 0 0 1 %g %g Tm %s Tj\n" % (x, y, encode_pdf_literal(text))
        for x, y, text in runs
    )
    return b"BT /F1 10 Tf\n" + b"".join(text_ops) + b"ET"


def make_pdf(
    streams: list[bytes], compress: bool = False, trailer: bytes = b""
) -> bytes:
    """Build a PDF with one page per stream, a nested page tree and objects in reverse order."""
    objects = {1: b"<< /Type /Catalog /Pages 2 0 R >>"}
    node_refs = []
    for index, stream in enumerate(streams):
        node_id, page_id, content_id, length_id = range(3 + 4 * index, 7 + 4 * index)
        data = zlib.compress(stream) if compress else stream
        filter_entry = b"/Filter [/FlateDecode]" if compress else b""
        node_refs.append(b"%d 0 R" % node_id)
        objects[node_id] = (
            b"<</Type/Pages/Parent 2 0 R/Count 1/Kids[%d 0 R]>>" % page_id
        )
        objects[page_id] = b"<< /Type /Page /Parent %d 0 R /Contents %d 0 R >>" % (
            node_id,
            content_id,
        )
        objects[content_id] = b"<</Length %d 0 R %s>>\nstream\n%s\nendstream" % (
            length_id,
            filter_entry,
            data,
        )
        objects[length_id] = b"%d" % len(data)
    objects[2] = b"<< /Type /Pages /Count %d /Kids [%s] >>" % (
        len(streams),
        b" ".join(node_refs),
    )

    body, offsets = b"%PDF-1.4\n", {}
    for obj_id in sorted(objects, reverse=True):
        offsets[obj_id] = len(body)
        body += b"%d 0 obj\n%s\nendobj\n" % (obj_id, objects[obj_id])
    size = len(objects) + 1
    xref_entries = b"".join(
        b"%010d 00000 n \n" % offsets[obj_id] for obj_id in sorted(offsets)
    )
    footer = b"trailer\n<< /Size %d /Root 1 0 R %s >>\nstartxref\n%d\n" % (
        size,
        trailer,
        len(body),
    )
    return (
        body
        + b"xref\n0 %d\n0000000000 65535 f \n" % size
        + xref_entries
        + footer
        + b"%%EOF\n"
    )
