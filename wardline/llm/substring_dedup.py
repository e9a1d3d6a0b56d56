"""Removal of word passages that occur more than once, by seeds extended both ways.

Winnowed anchors are the seeds (see :mod:`wardline.llm.repeats`): documents that share a passage
share its anchors.  Around each shared anchor the match is extended word by word to the left and
to the right.  All partners of an anchor are extended at once by comparing hashes of the left and
right contexts, so no pairs of documents are formed.  Adjoining matches merge into maximal
repeats, and those of at least ``length`` words are removed everywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.llm import repeats


def _extend(length: int, seed: int):
    """Bit masks of the windows to which an anchor's match with another place extends."""

    def resolve(texts: dict[str, np.ndarray]) -> np.ndarray:
        text, count = texts["text"], texts["count"].astype(np.int64)
        starts, stops, size = repeats.words(text, np.cumsum(texts["size"].astype(np.int64)))
        codes = repeats.span_hashes(repeats.BYTE_CODES[text], starts, stops)
        first = np.cumsum(size) - size
        window = repeats.ranges(first, count)
        anchor = np.repeat(first + texts["offset"], count)
        to_left = repeats.span_hashes(codes, window, anchor + seed)
        to_right = repeats.span_hashes(codes, anchor, window + length)
        reach = np.repeat(texts["offset"].astype(np.int64), count) - (window - np.repeat(first, count))
        to_left ^= repeats.mix(reach.astype(np.uint64))
        order = np.lexsort((to_right, to_left))
        left, right = to_left[order], to_right[order]
        new = np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])])
        match = np.cumsum(new) - 1
        places = np.bincount(match, weights=np.repeat(texts["times"], count)[order])
        repeated = np.empty(len(order), dtype=bool)
        repeated[order] = places[match] > 1
        return repeats.masks(repeated, count)

    return resolve


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35
) -> DataFrame:
    """Remove every word covered by ``length`` consecutive words that also start anywhere else.

    Words are runs of characters other than ASCII white space, compared unchanged.  All copies
    go, within one document too, and passages are judged on the input.  Ids must be distinct,
    non-null integers.  Returns per document: ``id_col``, ``n_words``, ``n_removed``, ``spans``
    (array of maximal removed ``start``/``end`` word offsets) and ``kept`` (the remaining words
    joined by one space).  A null or blank text has no words; texts shorter than ``length``
    words stay whole; other columns are ignored, whatever their names.
    """
    seed = max(length - 27, 4)
    kind = repeats.Windows(length=length, seed=seed, by_word=True, across_documents=False)

    def finish(block, chosen, place, masks, _) -> pa.RecordBatch:
        gone = np.zeros(len(block.codes), dtype=bool)
        if len(chosen):
            gone = repeats.covered(block, chosen, masks[place])
        spans, removed = repeats.removed_spans(gone, block.ends)
        kept = np.flatnonzero(~gone)
        doc = np.searchsorted(block.ends, kept, side="right")
        # A word takes the byte after it along as its separator, but for a document's last one.
        size = block.stops[kept] - block.starts[kept]
        size[:-1] += doc[1:] == doc[:-1]
        text = block.body[repeats.ranges(block.starts[kept], size)]
        text[repeats.SPACE[text]] = ord(" ")
        sizes = np.bincount(doc, weights=size, minlength=len(block.ids)).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(block.ids),
                pa.array(block.sizes.astype(np.int64)),
                pa.array(removed),
                spans,
                repeats.binaries(text, sizes).cast(pa.string()),
            ],
            names=[id_col, "n_words", "n_removed", "spans", "kept"],
        )

    return repeats.repeated_windows(
        docs,
        id_col,
        text_col,
        kind,
        _extend(length, seed),
        finish,
        f"`{id_col}` long, n_words long, n_removed long, spans array<struct<start:long,end:long>>, kept string",
    )
