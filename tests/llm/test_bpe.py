"""Encoding and decoding against the tokenizers library."""

import os
import random

import pytest

from tests.llm.conftest import ODD_TEXTS, prose, table
from tierline.llm.bpe import PrefixTreeEncoder, encode_and_decode


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def random_texts():
    draw = random.Random(5)
    letters = "aabcdehilnorst eeinnth.,'!?0 5éÉßΣσς\n"
    return ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(2000)]


def test_ids_and_texts_equal_the_library(path, library):
    texts = [
        *(t or "" for t in ODD_TEXTS), *random_texts(), "It's 'S don't they'd've ''s !'s", "aaaa aaaaaaaaaaaa",
        "a<|endoftext|>B <|startoftext|> <|other|>", "ΣΑΣ Σ İstanbul ﬁ é", "12½³ ١",
    ]
    encoder = PrefixTreeEncoder(path)
    for text, ids in zip(texts, encoder.encode_texts(texts), strict=True):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert ids == wanted, text[:80]
        assert encoder.decode(ids) == library.decode(wanted, skip_special_tokens=False)


def test_frames(spark, odd_docs, no_docs, path, library):
    docs = odd_docs.unionByName(table(spark, [prose(3, 5000)]))
    rows = encode_and_decode(docs, "doc_id", "text", path).collect()
    assert len(rows) == docs.count()
    assert sorted(r.ids for r in rows) == sorted(
        library.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()
    )
    assert encode_and_decode(no_docs, "doc_id", "text", path).count() == 0
