"""Expressions that detect a file's type from its leading bytes.

Null content means that the file could not be read. Every expression here distinguishes unreadable
files from files of unknown type.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of leading bytes that a repair inspects per file.
HEADER_BYTES = 8

# Default magic numbers for a repair: JFIF JPEG and little-endian TIFF.
IMAGE_SIGNATURES = {"FFD8FFE0": "jpg", "49492A": "tif"}

# Magic numbers for any JPEG, classic TIFF, BigTIFF, big-endian TIFF, PNG and PDF.
WIDE_SIGNATURES = {
    "FFD8FF": "jpg",
    "49492A": "tif",
    "49492B00": "tif",
    "4D4D002A": "tif",
    "89504E47": "png",
    "25504446": "pdf",
}

DETECTED_KINDS = ("jpg", "tif", "unknown", "unreadable")


def check_signatures(signatures: Mapping[str, str]) -> None:
    """Raise ``ValueError`` unless every signature is hex, fits the header and has an extension."""
    for signature, extension in signatures.items():
        if not re.fullmatch(f"([0-9A-Fa-f]{{2}}){{1,{HEADER_BYTES}}}", signature):
            raise ValueError(
                f"signature {signature!r} is not 1 to {HEADER_BYTES} bytes of hex"
            )
        if not extension:
            raise ValueError(f"signature {signature} has no extension")


def extract_header(content: Column, n: int = HEADER_BYTES) -> Column:
    """Return the first ``n`` bytes, or the whole content if it is shorter."""
    return F.substring(content, 1, n)


def header_hex(content: Column, n: int = HEADER_BYTES) -> Column:
    """Return the first ``n`` bytes as uppercase hex, zero-padded if the file is shorter."""
    return F.rpad(F.hex(extract_header(content, n)), 2 * n, "0")


def detect_image_type(
    content: Column, signatures: Mapping[str, str] = IMAGE_SIGNATURES
) -> Column:
    """Return the extension of the longest matching signature; an empty string if none matches."""
    detected = F.when(content.isNull(), F.lit(None).cast("string"))
    for signature in sorted(signatures, key=len, reverse=True):
        matches = F.startswith(content, F.lit(bytes.fromhex(signature)))
        detected = detected.when(matches, signatures[signature])
    return detected.otherwise("")


def detect_file_kind(content: Column) -> Column:
    """Classify the content as one of ``DETECTED_KINDS`` for reporting; never null."""
    extension = detect_image_type(content)
    kind = F.when(content.isNull(), "unreadable").when(extension == "", "unknown")
    return kind.otherwise(extension)
