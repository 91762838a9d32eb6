"""Expressions over file names.

Names are not implicitly trimmed or normalised, and only the ASCII full stop counts as a dot.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps extension aliases to their canonical short form.
EXTENSION_ALIASES = {"jpeg": "jpg", "tiff": "tif"}


def has_dot(name: Column) -> Column:
    """Check for a dot anywhere in the name, even leading or trailing; null for a null name."""
    return name.contains(".")


def exceeds_utf16_length(text: Column, max_units: int) -> Column:
    """Check whether the text exceeds ``max_units`` UTF-16 code units, the platform's length unit."""
    # The UTF-8 byte count is an upper bound on UTF-16 code units, so only long texts need encoding.
    return (F.octet_length(text) > max_units) & (
        F.octet_length(F.encode(text, "UTF-16LE")) > 2 * max_units
    )


def truncate_utf16(text: Column, max_units: Column) -> Column:
    """Truncate the text to ``max_units`` UTF-16 code units without splitting a surrogate pair."""
    prefix = F.substring(F.encode(text, "UTF-16BE"), 1, 2 * max_units)
    splits_pair = F.hex(F.substring(prefix, -2, 1)).between("D8", "DB")
    truncated = F.when(
        splits_pair, F.substring(prefix, 1, 2 * max_units - 2)
    ).otherwise(prefix)
    return F.decode(truncated, "UTF-16BE")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # On pure ASCII, lower is equivalent to translate and several times faster.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def extract_extension(name: Column) -> Column:
    """Return the lowercased, possibly empty text after the last dot; null if there is no dot."""
    return F.when(has_dot(name), ascii_lower(F.substring_index(name, ".", -1)))


def extension_of(name: Column) -> Column:
    """Return the lowercased extension; null if the name has no dot or ends in one."""
    return F.when(~name.endswith("."), extract_extension(name))


def normalize_extension(extension: Column) -> Column:
    """Map a lowercase extension to its canonical short form."""
    result = extension
    for alias, canonical in EXTENSION_ALIASES.items():
        result = F.when(extension == alias, canonical).otherwise(result)
    return result


def strip_extension(name: Column) -> Column:
    """Remove the last dot and everything after it; names without a dot are unchanged."""
    stem_length = F.length(name) - F.length(F.substring_index(name, ".", -1)) - 1
    return F.when(has_dot(name), F.left(name, stem_length)).otherwise(name)


def append_extension(
    name: Column, extension: Column, on_unknown: str = "dot"
) -> Column:
    """Append a dot and the extension to the name; null if either input is null.

    An empty extension adds a trailing dot, or leaves the name unchanged with ``on_unknown="keep"``.
    """
    full_name = F.concat(name, F.lit("."), extension)
    if on_unknown == "keep":
        return F.when(extension == "", name).otherwise(full_name)
    return full_name
