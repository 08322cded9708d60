"""SQL expressions to validate, decode and encode text in UTF-8, UTF-16 and single-byte code pages."""

import codecs
from dataclasses import dataclass

from jobloom.errors import InvalidDocument
from jobloom.functions.sql_text import literal, matches_fully

_LATIN_1 = "ISO-8859-1"
# Applied to bytes decoded as Latin-1. Match non-surrogate code units or valid surrogate pairs.
_BIG_ENDIAN = r"(?s)(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+"
_LITTLE_ENDIAN = r"(?s)(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"


@dataclass(frozen=True)
class Encoding:
    """SQL builder for UTF-8. :meth:`encode` outputs the Spark ``charset``; ``mark`` is the BOM that starts a file."""

    charset: str = "UTF-8"
    mark: bytes = b""

    def is_valid(self, content: str) -> str:
        return f"is_valid_utf8(CAST({content} AS STRING))"

    def decode(self, content: str) -> str:
        """Decode ``content``, which must be valid in this encoding."""
        return f"CAST({content} AS STRING)"

    def encode(self, text: str) -> str:
        return f"CAST({text} AS BINARY)"


@dataclass(frozen=True)
class _Utf16(Encoding):
    """UTF-16. If ``mark`` is set, a leading BOM sets the byte order and is stripped; no BOM means little-endian."""

    def is_valid(self, content: str) -> str:
        valid_be, valid_le = (
            matches_fully(f"decode({content}, '{_LATIN_1}')", pattern)
            for pattern in (_BIG_ENDIAN, _LITTLE_ENDIAN)
        )
        if self.mark:
            return f"if(substr({content}, 1, 2) = X'FEFF', {valid_be}, {valid_le})"
        return valid_be if self.charset == "UTF-16BE" else valid_le

    def decode(self, content: str) -> str:
        has_bom = (
            f"substr({content}, 1, 2) IN (X'FEFF', X'FFFE')" if self.mark else "false"
        )
        return f"decode({content}, if({has_bom}, 'UTF-16', '{self.charset}'))"

    def encode(self, text: str) -> str:
        return f"encode({text}, '{self.charset}')"


@dataclass(frozen=True)
class _SingleByteEncoding(Encoding):
    """A code page relative to Latin-1: characters in ``latin`` map to ``own``; those in ``unused`` are undefined."""

    latin: str = ""
    own: str = ""
    unused: str = ""

    def is_valid(self, content: str) -> str:
        undefined = "".join(rf"\x{ord(char):02X}" for char in self.unused)
        return (
            matches_fully(f"decode({content}, '{_LATIN_1}')", f"[^{undefined}]*+")
            if undefined
            else "true"
        )

    def decode(self, content: str) -> str:
        return f"translate(decode({content}, '{_LATIN_1}'), {literal(self.latin)}, {literal(self.own)})"

    def encode(self, text: str) -> str:
        return f"encode(translate({text}, {literal(self.own)}, {literal(self.latin)}), '{_LATIN_1}')"


_UNICODE_ENCODINGS = {
    "utf-8": Encoding(),
    "utf-16": _Utf16("UTF-16LE", codecs.BOM_UTF16_LE),
    "utf-16-le": _Utf16("UTF-16LE"),
    "utf-16-be": _Utf16("UTF-16BE"),
}


def get_encoding(name: str) -> Encoding:
    """By any of the names that Python knows it by, such as ``UTF-16``, ``latin1`` or ``windows-1252``."""
    try:
        codec = codecs.lookup(name)
    except LookupError as error:
        raise InvalidDocument(f"unknown encoding {name!r}") from error
    if codec.name in _UNICODE_ENCODINGS:
        return _UNICODE_ENCODINGS[codec.name]
    charmap = {
        chr(byte): codec.incrementaldecoder("replace").decode(bytes([byte]))
        for byte in range(256)
    }
    if any(
        len(decoded) != 1 or (latin.isascii() and latin != decoded)
        for latin, decoded in charmap.items()
    ):
        raise InvalidDocument(
            f"{name!r} is neither UTF-8, UTF-16 nor a one-byte extension of ASCII"
        )
    undefined = "".join(
        latin
        for latin, decoded in charmap.items()
        if decoded == "\N{REPLACEMENT CHARACTER}"
    )
    remapped = {
        latin: decoded
        for latin, decoded in charmap.items()
        if latin != decoded and latin not in undefined
    }
    return _SingleByteEncoding(
        _LATIN_1,
        latin="".join(remapped),
        own="".join(remapped.values()),
        unused=undefined,
    )
