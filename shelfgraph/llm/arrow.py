"""Reading text columns of Arrow batches."""

from __future__ import annotations

import pyarrow as pa


def byte_texts(column: pa.Array) -> list[bytes]:
    """The texts of a string column in UTF-8; a null counts as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]
