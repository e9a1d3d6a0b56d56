"""Removal of long byte strings that an earlier document already holds, by sorting suffixes.

Suffixes that may repeat are dealt to buckets (see :mod:`wardline.llm.repeats`); each bucket is
sorted deep and shallow: multikey quicksort on machine words orders suffixes to a shallow depth,
and blind tries order the groups that still share a long prefix.  A blind trie keeps only the
depths at which members part and the bytes there, so text common to a group is not compared
again for each member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.llm import repeats

WORD = 8
SHALLOW = 3 * WORD


def _leads(group: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))


class _Groups:
    """Suffixes in an order that keeps members of a group together; groups are split in place."""

    def __init__(self, starts: np.ndarray):
        self.order = np.arange(len(starts))
        self.starts = starts
        self.group = np.zeros(len(starts), dtype=np.int64)
        self.number = 1

    def split(self, places: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Sort the members at ``places`` (whole groups) by a key; returns those still tied."""
        own = self.group[places]
        own = np.cumsum(np.concatenate([[0], own[1:] != own[:-1]]))
        inner = np.argsort(key) if own[0] == own[-1] else np.lexsort((key, own))
        self.order[places] = self.order[places][inner]
        own, key = own[inner], key[inner]
        lead = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (key[1:] != key[:-1])]))
        members = np.diff(lead, append=len(own))
        self.group[places] = self.number + np.repeat(np.arange(len(lead)), members)
        self.number += len(lead)
        return places[np.repeat(members > 1, members)]


def sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes by their first ``depth`` bytes (24 at least).

    Returns an order of ``starts`` in which equal prefixes are adjacent, and the group number
    of every place in that order.  All suffixes must have ``depth`` bytes.
    """
    loaded = repeats.loads(text)
    found = _Groups(starts)

    def word(places: np.ndarray, offset: int) -> np.ndarray:
        return loaded[starts[found.order[places]] + offset].astype(np.uint64)

    # Shallow: multikey quicksort, one machine word per key; groups that agree are passed over.
    tied = np.arange(len(starts))
    for offset in range(0, SHALLOW, WORD):
        if len(tied):
            key, lead = word(tied, offset), _leads(found.group[tied])
            members = np.diff(lead, append=len(tied))
            differ = np.bitwise_or.reduceat(key ^ np.repeat(key[lead], members), lead) != 0
            differ = np.repeat(differ, members)
            agreed = tied[~differ]
            if differ.any():
                agreed = np.concatenate([agreed, found.split(tied[differ], key[differ])])
                agreed.sort()
            tied = agreed

    # Deep: blind tries over the groups still tied, all groups at once.
    while len(tied):
        lead = _leads(found.group[tied])
        members = np.diff(lead, append=len(tied))
        parts_at = np.full(len(lead), depth, dtype=np.int64)
        for offset in range(SHALLOW, depth, WORD):
            key = word(tied, offset)
            apart = np.bitwise_or.reduceat(key ^ np.repeat(key[lead], members), lead)
            if depth - offset < WORD:
                apart &= np.uint64(((1 << 8 * (depth - offset)) - 1) << 8 * (WORD - depth + offset))
            hit = np.flatnonzero((apart != 0) & (parts_at == depth))
            bytes_apart = apart[hit].astype(">u8").view(np.uint8).reshape(-1, WORD) != 0
            parts_at[hit] = offset + bytes_apart.argmax(axis=1)
        branching = np.repeat(parts_at < depth, members)
        if not branching.any():
            break
        places = tied[branching]
        skip = np.repeat(parts_at, members)[branching]
        tied = found.split(places, text[starts[found.order[places]] + skip])
    return found.order, found.group


def _held_earlier(depth: int):
    """Bit masks of the windows whose bytes also start in a document with a smaller id."""

    def resolve(texts: dict[str, np.ndarray]) -> np.ndarray:
        text, least = texts["text"], texts["least"]
        size, count = texts["size"].astype(np.int64), texts["count"].astype(np.int64)
        first = np.cumsum(size) - size
        # Equal texts from several blocks are sorted once, for the smallest of their documents.
        loaded = repeats.loads(text)
        ends = (repeats.byte_hashes(loaded, at, depth) for at in (first, first + count - 1))
        _, lead, place = np.unique(
            repeats.fold([count.astype(np.uint64), *ends]), return_index=True, return_inverse=True
        )
        owner = np.full(len(lead), np.iinfo(np.int64).max)
        np.minimum.at(owner, place, least)
        windows = count[lead]
        order, group = sort_suffixes(text, repeats.ranges(first[lead], windows), depth)
        runs = _leads(group)
        smallest = np.empty(len(order), dtype=np.int64)
        smallest[order] = np.repeat(
            np.minimum.reduceat(np.repeat(owner, windows)[order], runs), np.diff(runs, append=len(order))
        )
        before = np.cumsum(windows) - windows
        earlier = smallest[repeats.ranges(before[place], count)] < np.repeat(least, count)
        return repeats.masks(earlier, count)

    return resolve


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts in an earlier document.

    "Earlier" means a smaller id.  Overlapping strings all count, and strings are judged on the
    input, so the result does not depend on any order of removal.  Ids must be distinct, non-null
    integers.  Returns per document: ``id_col``, ``n_bytes``, ``n_removed``, ``spans`` (array of
    removed ``start``/``end`` byte offsets) and ``kept`` (the remaining bytes, which may cut a
    character).  A null text counts as empty; texts shorter than ``length`` stay whole; other
    columns are ignored, whatever their names.  ``length`` must be at least 32.
    """
    kind = repeats.Windows(length=length, seed=max(length - 26, 16))

    def finish(block, chosen, place, masks, least) -> pa.RecordBatch:
        gone = np.zeros(len(block.codes), dtype=bool)
        if len(chosen):
            copies = block.ids[block.doc[chosen]] > least[place]
            gone = repeats.covered(block, chosen, np.where(copies, np.uint32(0xFFFFFFFF), masks[place]))
        spans, removed = repeats.removed_spans(gone, block.ends)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(block.ids),
                pa.array(block.sizes),
                pa.array(removed),
                spans,
                repeats.binaries(block.body[~gone], block.sizes - removed),
            ],
            names=[id_col, "n_bytes", "n_removed", "spans", "kept"],
        )

    return repeats.repeated_windows(
        docs,
        id_col,
        text_col,
        kind,
        _held_earlier(length),
        finish,
        f"`{id_col}` long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary",
    )
