"""Configuration shared by all repair jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column

from dotmend.functions.signatures import IMAGE_SIGNATURES, check_signatures
from dotmend.schema import MAX_NAME_UNITS

# Default number of files that one worker call processes from a job's worklist.
BATCH_SIZE = 5000


@dataclass(frozen=True)
class RepairOptions:
    """Options that control how a repair selects, reads and renames files.

    Attributes:
        images_only: If True, repair only page images. Otherwise, repair files of any type.
        on_unknown: How to handle a file that matches no signature. ``"dot"`` appends a trailing
            dot so that later repairs don't reopen it; ``"keep"`` quarantines it unchanged.
        max_name_length: The maximum length of a new name, in UTF-16 code units.
        signatures: A mapping of hex prefixes to extensions. The longest matching prefix is used.
        locate: Maps a catalog location to a path that executors can open. If set, headers are
            read directly from the files, otherwise from the ``file_store`` table.
    """

    images_only: bool = True
    on_unknown: Literal["dot", "keep"] = "dot"
    max_name_length: int = MAX_NAME_UNITS
    signatures: Mapping[str, str] = field(default_factory=lambda: IMAGE_SIGNATURES)
    locate: Callable[[Column], Column] | None = None

    def __post_init__(self) -> None:
        if self.on_unknown not in ("dot", "keep"):
            raise ValueError(
                f"on_unknown must be 'dot' or 'keep', not {self.on_unknown!r}"
            )
        if self.max_name_length < 1:
            raise ValueError("max_name_length must be positive")
        check_signatures(self.signatures)


DEFAULTS = RepairOptions()
