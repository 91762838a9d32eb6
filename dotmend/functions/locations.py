r"""Expressions over catalog locations, which are UNC paths such as ``\\server\share\file``."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNC_SHARE_PATTERN = r"\A\\\\[^\\]+\\[^\\]+"
_PATH_TRAVERSAL_PATTERN = r"[\\/]\.\.([\\/]|\z)"


def share_of(location: Column) -> Column:
    """Extract the server and share prefix of a location; null if it is not a UNC path."""
    return F.regexp_substr(location, F.lit(_UNC_SHARE_PATTERN))


def extract_basename(location: Column) -> Column:
    """Return the text after the last backslash, or the whole location if there is none."""
    return F.substring_index(location, "\\", -1)


def build_mount_resolver(mounts: Mapping[str, str]) -> Callable[[Column], Column]:
    r"""Build a ``locate`` option from a mapping of shares to executor mount points or URIs.

    With ``{r"\\files\scans": "/mnt/scans"}``, the location ``\\files\scans\a\b`` resolves to
    ``/mnt/scans/a/b``. The longest matching prefix is used. Locations that match no prefix or
    contain a ``..`` segment resolve to null, so a catalog row cannot point outside the shares.
    """

    def resolve_path(location: Column) -> Column:
        path = F.when(
            location.rlike(_PATH_TRAVERSAL_PATTERN), F.lit(None).cast("string")
        )
        for unc_dir in sorted(mounts, key=len, reverse=True):
            prefix = unc_dir.rstrip("\\") + "\\"
            relative_path = F.translate(
                F.substr(location, F.lit(len(prefix) + 1)), "\\", "/"
            )
            mount_point = F.lit(mounts[unc_dir].rstrip("/") + "/")
            path = path.when(
                location.startswith(prefix), F.concat(mount_point, relative_path)
            )
        return path

    return resolve_path
