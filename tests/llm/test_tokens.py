"""Word by word, texts get the ids that the tokenizer gives to whole texts."""

import random

import numpy as np
import pytest

from seqforge.llm.queries import tokenizer_file
from seqforge.llm.tokens import WordEncoder


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(tokenizer_file("word_bpe_49k.json"))


def test_ids_of_mixed_texts(encoder):
    # Made-up texts of letters whose small forms or accents are special, and of odd white space.
    parts = [*"aAbZé ÉßµİΣσςJ̌ǰ̇eE  \n\n\t.,!'’—12٣ŉȺ中жЖ\0\x1c\x85　", "'s", "'LL", " don't", "<|endoftext|>", "</w>"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5000)]
    found = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [encoder.encode(t) for t in texts] == [np.asarray(f.ids, "<u4").tobytes() for f in found]


def test_a_word_is_learnt_once_however_it_is_written(encoder):
    encoder.forget()
    encoder.encode("Word word\nWORD  word\nword")
    assert set(encoder.words) == {"word", ""}
