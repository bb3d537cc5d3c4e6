"""Decoding one report file's bytes into text and a creation date.

These are the per-file helpers run inside ``mapInPandas``: plain text is decoded as UTF-8,
and Office Open XML packages (docx, pptx) are read with the standard library's zip and XML
parsers. Other formats need a caller-supplied decoder.
"""

from __future__ import annotations

import io
import re
import unicodedata
import zipfile
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

W_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
A_NS = "{http://schemas.openxmlformats.org/drawingml/2006/main}"
DCTERMS_CREATED = "{http://purl.org/dc/terms/}created"
CREATED_TEXT = re.compile(r"<dcterms:created\b[^>]*>([^<]*)</dcterms:created>")
SLIDE_NAME = re.compile(r"^ppt/slides/slide(\d+)\.xml$")

Decoder = Callable[[bytes], tuple[str, "str | None"]]


class DecodeError(Exception):
    """A file that cannot be turned into text."""


def decode_txt(data: bytes) -> tuple[str, None]:
    """UTF-8 text with a leading byte-order mark dropped; line ends are kept."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError as exc:
        raise DecodeError(f"not valid UTF-8: {exc.reason} at byte {exc.start}") from None
    if text.startswith("﻿"):
        text = text[1:]
    return text, None


# Charsets of old text files, the likeliest first.
LEGACY_CHARSETS = ("windows-1252", "macintosh", "ibm850")


def _small_letters(charset: str) -> tuple[bytes, bytes]:
    """The bytes from 80 (hex) up that are small letters in a charset, and the undefined ones."""
    found, undefined = bytearray(), bytearray()
    for value in range(0x80, 0x100):
        try:
            if unicodedata.category(bytes([value]).decode(charset)) == "Ll":
                found.append(value)
        except UnicodeDecodeError:
            undefined.append(value)
    return bytes(found), bytes(undefined)


_LEGACY = {charset: _small_letters(charset) for charset in LEGACY_CHARSETS}


def legacy_charset(data: bytes) -> str:
    """The charset of a text that isn't UTF-8: UTF-16 by its byte order mark, else the one
    that turns most bytes beyond ASCII into small letters, which accented letters mostly are.
    A charset that lacks one of the bytes is out."""
    if data[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return "utf-16"
    beyond = data.translate(None, bytes(range(0x80)))
    letters = {charset: len(beyond) - len(beyond.translate(None, small))
               for charset, (small, undefined) in _LEGACY.items()
               if len(beyond.translate(None, undefined)) == len(beyond)}
    return max(letters, key=letters.get)


def decode_legacy(data: bytes) -> tuple[str, str] | None:
    """``(charset, text)`` of a text file that isn't valid UTF-8, None for one that is."""
    try:
        data.decode("utf-8")
        return None
    except UnicodeDecodeError:
        charset = legacy_charset(data)
        return charset, data.decode(charset, "replace")


def _package(data: bytes) -> zipfile.ZipFile:
    try:
        return zipfile.ZipFile(io.BytesIO(data))
    except zipfile.BadZipFile as exc:
        raise DecodeError(f"broken package: {exc}") from None


def _xml(pkg: zipfile.ZipFile, name: str) -> ElementTree.Element:
    try:
        return ElementTree.fromstring(pkg.read(name))
    except KeyError:
        raise DecodeError(f"package has no {name}") from None
    except (ElementTree.ParseError, zipfile.BadZipFile, OSError) as exc:
        raise DecodeError(f"unreadable {name}: {exc}") from None


def package_created(pkg: zipfile.ZipFile) -> str | None:
    """``dcterms:created`` of ``docProps/core.xml``, or None.

    Some writers leave a namespace prefix undeclared, which a strict XML parser rejects;
    the element is then read from the raw text.
    """
    if "docProps/core.xml" not in pkg.namelist():
        return None
    try:
        raw = pkg.read("docProps/core.xml")
    except (zipfile.BadZipFile, OSError):
        return None
    try:
        node = ElementTree.fromstring(raw).find(".//" + DCTERMS_CREATED)
        return node.text if node is not None and node.text is not None else None
    except ElementTree.ParseError:
        m = CREATED_TEXT.search(raw.decode("utf-8", errors="replace"))
        return m.group(1) if m else None


def _own_texts(node: ElementTree.Element) -> Iterator[str]:
    """The ``w:t`` texts below a node, without those of paragraphs inside it (text boxes),
    which are paragraphs of their own."""
    for child in node:
        if child.tag == W_NS + "t":
            yield child.text or ""
        elif child.tag != W_NS + "p":
            yield from _own_texts(child)


def decode_docx(data: bytes) -> tuple[str, str | None]:
    """Paragraph texts (their ``w:t`` runs concatenated), joined by newlines."""
    pkg = _package(data)
    root = _xml(pkg, "word/document.xml")
    paragraphs = ["".join(_own_texts(p)) for p in root.iter(W_NS + "p")]
    return "\n".join(paragraphs), package_created(pkg)


def decode_pptx(data: bytes) -> tuple[str, str | None]:
    """The ``a:t`` texts of every slide, slides in number order, joined by newlines."""
    pkg = _package(data)
    slides = sorted((int(m.group(1)), n) for n in pkg.namelist() if (m := SLIDE_NAME.match(n)))
    texts = []
    for _, name in slides:
        texts.extend(t.text or "" for t in _xml(pkg, name).iter(A_NS + "t"))
    return "\n".join(texts), package_created(pkg)


DEFAULT_DECODERS: dict[str, Decoder] = {"txt": decode_txt, "docx": decode_docx,
                                        "pptx": decode_pptx}


def decode_file(ext: str, data: bytes | None,
                decoders: dict[str, Decoder]) -> tuple[str | None, str | None, str | None]:
    """``(text, created, error)`` for one file; exactly one of text and error is set."""
    if data is None or len(data) == 0:
        return None, None, "empty file"
    decoder = decoders.get(ext)
    if decoder is None:
        return None, None, f"no decoder for .{ext} files"
    try:
        text, created = decoder(bytes(data))
    except DecodeError as exc:
        return None, None, str(exc)
    except Exception as exc:
        return None, None, f"{type(exc).__name__}: {exc}"
    return text, created, None
