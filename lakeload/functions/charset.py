"""Charset names and the decoding of raw line bytes.

A landed file's lines are kept as the bytes the sender wrote. These
expressions turn such bytes into text once the file's charset is known
(see ``lakeload.operators.charsets``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF16 = "UTF-16"
ASCII = "US-ASCII"
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

# Byte-order marks: UTF-8, UTF-16 little-endian, UTF-16 big-endian.
BOM_UTF8 = bytes.fromhex("EFBBBF")
BOM_UTF16LE = bytes.fromhex("FFFE")
BOM_UTF16BE = bytes.fromhex("FEFF")


def is_ascii(raw: Column) -> Column:
    """True when every byte is below 0x80: as Latin-1 text, any other takes two bytes."""
    return F.octet_length(F.decode(raw, "ISO-8859-1")) == F.octet_length(raw)


def starts_with_bytes(raw: Column, prefix: bytes) -> Column:
    return F.substring(raw, 1, len(prefix)) == F.lit(prefix)


def strip_bom(raw: Column, charset: Column, is_first_line: Column) -> Column:
    """Remove the byte-order mark that may open line 1 of a UTF file."""
    utf8_bom = (charset == UTF8) & starts_with_bytes(raw, BOM_UTF8)
    utf16_bom = (charset == UTF16) & (
        starts_with_bytes(raw, BOM_UTF16LE) | starts_with_bytes(raw, BOM_UTF16BE)
    )
    return (
        F.when(is_first_line & utf8_bom, F.substring(raw, 4, 2**31 - 1))
        .when(is_first_line & utf16_bom, F.substring(raw, 3, 2**31 - 1))
        .otherwise(raw)
    )


def decode_raw(raw: Column, charset: Column, big_endian: Column | None = None) -> Column:
    """Decode bytes (already stripped of a BOM) with the file's charset.

    UTF-16 lines are little-endian unless ``big_endian`` says otherwise.
    Detection guarantees UTF-8 is only used on valid UTF-8, so decoding never
    meets malformed input.
    """
    utf16 = F.decode(raw, "UTF-16LE")
    if big_endian is not None:
        utf16 = F.when(big_endian, F.decode(raw, "UTF-16BE")).otherwise(utf16)
    return (
        F.when(charset == UTF16, utf16)
        .when(charset == UTF8, F.decode(raw, "UTF-8"))
        .when(charset == ASCII, F.decode(raw, "US-ASCII"))
        .otherwise(F.decode(raw, "ISO-8859-1"))
    )


def encode_text(text: Column, charset: Column) -> Column:
    """Encode text back into a file's charset (the inverse of ``decode_raw``)."""
    return (
        F.when(charset == UTF16, F.encode(text, "UTF-16LE"))
        .when(charset == UTF8, F.encode(text, "UTF-8"))
        .when(charset == ASCII, F.encode(text, "US-ASCII"))
        .otherwise(F.encode(text, "ISO-8859-1"))
    )


def strip_cr(text: Column) -> Column:
    """Drop the carriage return that ends a CRLF line."""
    return F.regexp_replace(text, "\r\\z", "")
