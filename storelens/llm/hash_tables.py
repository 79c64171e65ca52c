"""Sorted hash arrays in shared files, mapped into memory by the tasks that look
things up.

A table is one pair of files per range of keys.  The task that counts a range
writes it under a name of its own and then renames it, so a task that runs twice
leaves the same table.  Readers map the files: pages are loaded as lookups touch
them and are shared by all workers of a machine.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from storelens.llm.blocks import bucket_of


def local_path(folder: str) -> str:
    """The folder as a path for Python; it must be mounted on every executor."""
    scheme, colon, rest = folder.partition(":")
    if not colon:
        return folder
    if scheme != "file":
        raise ValueError(f"mapped tables need a shared folder that is mounted on every executor, not {folder}")
    return "/" + rest.lstrip("/")


def _save(path: str, values: np.ndarray) -> None:
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        np.save(f, values)
    os.replace(part, path)


def write_table(folder: str, name: str, keys: np.ndarray, values: np.ndarray, buckets: int) -> None:
    """Adds sorted ``keys`` with their ``values`` to a table, whole buckets only."""
    os.makedirs(folder, exist_ok=True)
    bucket = bucket_of(keys, buckets)
    begins = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(keys) else []
    for begin, end in zip(begins, [*begins[1:], len(keys)]):
        path = f"{folder}/{name}-{bucket[begin]:06d}"
        _save(f"{path}-values.npy", values[begin:end])
        _save(f"{path}-keys.npy", keys[begin:end])


@lru_cache(maxsize=4096)
def _mapped(path: str) -> tuple[np.ndarray, np.ndarray] | None:
    if not os.path.exists(f"{path}-keys.npy"):
        return None
    return np.load(f"{path}-keys.npy", mmap_mode="r"), np.load(f"{path}-values.npy", mmap_mode="r")


def _places(folder: str, name: str, keys: np.ndarray, buckets: int) -> Iterator[tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]]:
    """Each range of the table that ``keys`` fall into, the indexes of those keys and
    where the range has them or the next larger key."""
    order = np.argsort(keys)
    ranked = keys[order]
    bucket = bucket_of(ranked, buckets)
    begins = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(keys) else []
    for begin, end in zip(begins, [*begins[1:], len(keys)]):
        table = _mapped(f"{folder}/{name}-{bucket[begin]:06d}")
        if table is not None:
            yield table, order[begin:end], np.searchsorted(table[0], ranked[begin:end])


def look_up(folder: str, name: str, keys: np.ndarray, buckets: int, width: int = 1) -> np.ndarray:
    """The values of ``keys``, zeros where a key is missing; ``width`` numbers each."""
    found = np.zeros((len(keys), width), dtype=np.int64)
    for table, own, at in _places(folder, name, keys, buckets):
        at = np.minimum(at, len(table[0]) - 1)
        hit = np.flatnonzero(table[0][at] == keys[own])
        found[own[hit]] = table[1][at[hit]].reshape(len(hit), width)
    return found[:, 0] if width == 1 else found


def look_up_prefix(folder: str, name: str, keys: np.ndarray, low_bits: np.uint64, buckets: int, most: int) -> np.ndarray:
    """The values of the first ``most`` keys that equal each of ``keys`` but for the
    low bits, 32 at most; zeros where there are fewer."""
    found = np.zeros((len(keys), most), dtype=np.int64)
    prefix = keys >> low_bits
    for table, own, at in _places(folder, name, prefix << low_bits, buckets):
        for i in range(most):
            own, at = own[at < len(table[0])], at[at < len(table[0])]
            same = table[0][at] >> low_bits == prefix[own]
            own, at = own[same], at[same]
            found[own, i] = table[1][at]
            at = at + 1
    return found


def table_values(folder: str, name: str, bucket: int) -> np.ndarray:
    """All values of one range of keys."""
    table = _mapped(f"{folder}/{name}-{bucket:06d}")
    return np.empty(0, np.int64) if table is None else table[1]
