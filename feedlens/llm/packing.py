"""Arrays of numbers as compressed binary values, for rows that carry many numbers at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(values: np.ndarray, rising: bool = False) -> bytes:
    """An array of whole numbers or doubles, compressed with the first bytes of all numbers first, and so on.

    ``rising`` keeps the steps between whole numbers, which are shorter where numbers mostly rise.
    """
    values = values if values.dtype.kind == "f" else values.astype(np.int64, copy=False)
    kind = values.dtype.kind.encode()
    if rising:
        steps = np.diff(values, prepend=np.int64(0))
        values, kind = steps << 1 ^ steps >> 63, b"r"  # the sign goes to the lowest bit
    planes = values.view(np.uint8).reshape(len(values), 8).T.tobytes()
    return kind + len(values).to_bytes(7, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The array that ``packed`` was given."""
    n = int.from_bytes(data[1:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    values = np.ascontiguousarray(planes.reshape(8, n).T).view(np.float64 if data[:1] == b"f" else np.int64).reshape(n)
    if data[:1] != b"r":
        return values
    return np.cumsum((values.view(np.uint64) >> np.uint64(1)).view(np.int64) ^ -(values & 1))
