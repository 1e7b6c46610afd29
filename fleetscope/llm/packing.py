"""Integers as bytes that compress well, for columns of packed numbers."""

from __future__ import annotations

import numpy as np


def packed(values: np.ndarray) -> bytes:
    """Non-negative integers below 2**32 as bytes.  The four bytes of the
    numbers are stored apart, so that small numbers compress well."""
    return values.astype("<u4").view("u1").reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, "u1").reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)
