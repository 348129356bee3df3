"""Token ids of texts equal the tokenizer's own output."""

import os
import random

import numpy as np
import pytest

from ledgerlens.llm.tokens import WordEncoder

PARTS = ["a", "s", "the", "Ll", "'", "'s", " ", " ", "  ", "\n", "\n", "\t", "\r", "\xa0", ".", ",", '"', "“", "_", "-"]
PARTS += ["é", "ß", "1", "²", "Ⅷ", "漢", "́", "😀", "\x00", "\x1c"]


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), remember=100)


def own_ids(encoder, text):
    return np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("text", ["", " ", "end  ", "end\n ", "a\n\nb", "x \n y", "it's. 'Tis", "<|endoftext|> a", "3.14"])
def test_odd_texts(encoder, text):
    assert encoder(text) == own_ids(encoder, text)


def test_random_texts(encoder):
    draw = random.Random(3)
    for _ in range(20_000):
        text = "".join(draw.choices(PARTS, k=draw.randint(1, 9)))
        assert encoder(text) == own_ids(encoder, text), repr(text)
