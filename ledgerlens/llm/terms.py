"""Words of whole Arrow columns as dictionary codes, for counting with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerlens.llm.words import LOWER, Texts, spans

#: Bytes of text that are counted at a time. More save rows later and cost memory now.
BLOCK_BYTES = 1 << 23


def encode_words(part: Texts, gap: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of bytes at which ``gap`` is false, with A-Z in lower case: each run's code,
    the distinct words that the codes number, where runs start and end, and the number of
    each text's first run, as ``spans`` gives them."""
    starts, ends, bounds = spans(part, gap)
    offsets = np.concatenate([[0], np.cumsum(ends - starts, dtype=np.int64)])
    data = np.ascontiguousarray(LOWER[part.data[~gap]])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary, starts, ends, bounds
