"""Snapshot metadata that tracks the data directories of each warehouse table.

Plain Parquet cannot be overwritten safely during reads and has no multi-table atomicity. Each change
is therefore written to a new directory and committed by a small JSON snapshot listing every table's
directories. Readers see the previous snapshot until the new one exists. File listing is left to Spark,
so snapshot size grows with the number of writes rather than the number of files.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from millrace.storage import Location


class TablePart(NamedTuple):
    """A Parquet directory, its total file count and the names of files replaced by later writes."""

    path: str
    files: int
    replaced: list[str]


class StoredTable(NamedTuple):
    """A table's full schema and parts. With `fixed_layout`, the schema is externally owned and never evolves."""

    schema: str
    parts: list[TablePart]
    fixed_layout: bool = False


@dataclass
class Snapshot:
    """All tables and marks (such as cursors and completed jobs), committed together for consistency."""

    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, root: Location) -> Snapshot:
        latest_file = root.last("snapshots/*.json")
        if latest_file is None:
            return cls()
        metadata = json.loads(latest_file.read_text())
        tables = {
            name: StoredTable(
                schema, [TablePart(*part) for part in parts], fixed_layout
            )
            for name, (schema, parts, fixed_layout) in metadata["tables"].items()
        }
        return cls(metadata["number"], tables, metadata["marks"])

    def save(self, root: Location) -> None:
        (root / f"snapshots/{self.number:012d}.json").create_text(
            json.dumps(vars(self))
        )
