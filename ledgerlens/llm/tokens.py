"""Token ids of texts by a byte-level BPE tokenizer, with a memory for repeated words."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

import numpy as np
from tokenizers import Tokenizer

#: Where a space does not simply begin a new unit: between white space and at the end after it.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
_MARKS = r"[!-&(-/:-@\[-`{-~]"  # ASCII punctuation but the apostrophe
_LATIN = r"A-Za-z0-9\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F"  # digits and Latin letters
#: Units never reach over a space, nor from Latin letters or digits to marks or a single line
#: feed, or back. Anything else up to the next space is one piece.
_PIECE = re.compile(
    rf" ?[{_LATIN}]++(?![^\x00-\x7F]|')"
    rf"|(?: ?{_MARKS}++\n?+|\n)(?=[{_LATIN} ]|\Z)"
    r"| [^ ]*|[^ ]+"
)


class WordEncoder:
    """Encodes whole texts to little-endian 32-bit ids, equal to the tokenizer's own
    output without special tokens.

    A byte-level tokenizer with the usual word pattern cuts a text into units before it
    joins bytes. Cutting at some of the same places and encoding each distinct piece once
    gives the same ids. Texts with white space that such cuts would change, or with the text
    of a special token, are encoded whole."""

    def __init__(self, path: str, remember: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark fills the cores
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [t.content for t in added]
        self.known: dict[str, bytes] = {}
        self.remember = remember

    def __call__(self, text: str) -> bytes:
        if _INNER_SPACE.search(text) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        pieces = _PIECE.findall(text)
        if len(self.known) > self.remember:  # bounds memory; frequent pieces soon return
            self.known = {}
        if new := list(set(pieces).difference(self.known)):
            encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.known.update((p, pack(f"<{len(ids := e.ids)}I", *ids)) for p, e in zip(new, encoded))
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, whose memory serves all tasks that run in it."""
    return WordEncoder(path)
