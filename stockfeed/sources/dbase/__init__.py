"""Read dBASE III files, decoding each with the layout declared in its header.

Files in a folder or a binary column are split into *slices*, the input to the scan and the audits.
The stock system's live ``directory`` is replicated into ``copies``, which are synced per slice.
"""

from stockfeed.sources.dbase.audits import (
    bad_cells,
    file_audit,
    schema_drift,
    unreadable_files,
)

__all__ = [
    "bad_cells",
    "file_audit",
    "schema_drift",
    "unreadable_files",
]
