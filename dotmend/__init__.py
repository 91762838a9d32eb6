"""Restore the missing file-name extensions of a file catalog with Spark."""

from dotmend.options import RepairOptions
from dotmend.session import build_session

__all__ = ["RepairOptions", "build_session"]
