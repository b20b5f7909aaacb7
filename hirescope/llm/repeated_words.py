"""Remove word sequences that stand elsewhere in the corpus too, found through difference-cover anchors.

A difference cover modulo m is a small set of residues that holds, for any two positions, an equal
shift below m that brings both onto the set.  So it is enough to hash short windows at covered positions:
any two equal long windows have such an anchor at the same offset.  Only around anchors that occur twice
are the full windows compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hirescope.llm.arrow import map_rows
from hirescope.llm.repeats import NO_PLACES, covered, repeated_places, with_spans
from hirescope.llm.rolling import positions, range_hashes, word_sums
from hirescope.session import checkpoint_root

#: Difference covers by modulus: the differences of the residues give every number modulo m.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}


def kept_words(text: str | None, spans: list | None, window: int) -> tuple[int, list[bytes]]:
    """The number of words of a text, and those outside the repeated windows that start in the spans."""
    words = (text or "").encode().split()
    keep, at = [], 0
    for start, stop in zip(*covered(spans, window)):
        keep += words[at:start]
        at = stop
    return len(words), keep + words[at:]


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """Drop every word covered by ``window`` words in a row that also start anywhere else.

    Returns doc_id, n_words, n_removed and text, the kept words joined by single spaces.  All copies go, the
    first one included, and windows are judged on the input.  Words end at ASCII white space and are
    compared as they are.  Texts that are null, empty or shorter than a window lose nothing.  doc_id must be
    unique: repeated rows are copies of each other and lose all their windows.
    """
    checkpoint_root(docs.sparkSession)
    modulus = max(m for m in COVERS if m <= max(1, 0.6 * window))
    short = window - modulus + 1

    def anchors(data: bytes):
        sums = word_sums(np.frombuffer(data, np.uint8))
        last = len(sums) - 1 - window  # of the starts of full windows
        if last < 0:
            return NO_PLACES
        at = np.arange(len(sums) - short)
        at = at[np.isin(at % modulus, COVERS[modulus])]
        starts = np.maximum(at - modulus + 1, 0)
        # Anchors only propose places, so 48 bits do: rare false ones are found out, and rows get smaller.
        return range_hashes(sums, at, at + short) >> np.uint64(16), starts, np.minimum(at, last) - starts + 1

    def windows(data: bytes, spans: list | None):
        if not spans:
            return NO_PLACES
        sums = word_sums(np.frombuffer(data, np.uint8))
        at = positions(*covered(spans, 1))
        return range_hashes(sums, at, at + window), at, np.ones(len(at), np.int64)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    near, _ = with_spans(docs, repeated_places(docs, anchors).checkpoint())
    near, rest = with_spans(docs, repeated_places(near, windows).checkpoint())
    schema = StructType([StructField("doc_id", LongType()), StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("text", StringType())])

    def start():
        def row(doc_id, text, spans):
            n_words, kept = kept_words(text, spans, window)
            yield doc_id, n_words, n_words - len(kept), b" ".join(kept).decode()
        return row

    every = near.unionByName(rest, allowMissingColumns=True)
    return map_rows(every, ["doc_id", "text", "spans"], schema, start)
