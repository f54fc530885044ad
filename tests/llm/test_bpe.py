"""Exact agreement with the tokenizers library, and round trips."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from voltstack.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts that stress the splitter and the merge order.
ODD = [
    "", " ", "  ", "a", " a", "a  b", "a \n b\n\nc ", "\tx y z", "don't we'll I'D", "aaaaaaaaaaaaaaaaaaaaaaa",
    "x<|endoftext|>y <|endoftext|>", "naïve café 東京 🙂👩‍👩‍👧", "%%%### the*** 12345 3.14", "éèê ñandú ßtraße",
    "hello " * 50, "ab" * 3000, " wide  space", "trailing ",
]


@pytest.fixture(scope="module")
def pair():
    with open(PATH, encoding="utf-8") as f:
        spec = f.read()
    return bpe.PrefixEncoder(spec), bpe.Decoder(spec), Tokenizer.from_file(PATH)


def agree(pair, text):
    own, decoder, library = pair
    expected = library.encode(text, add_special_tokens=False).ids
    assert own.encode(text).tolist() == expected
    assert decoder.decode(own.encode(text)) == library.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(pair, text):
    agree(pair, text)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from("abehinorstT '\n.1é<|>"), max_size=60))
def test_random_letters(pair, text):
    agree(pair, text)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.characters(codec="utf-8", max_codepoint=0x2FFF, categories=["L", "N", "P", "S", "Zs"]), max_size=40))
def test_random_unicode(pair, text):
    agree(pair, text)


def test_frames_keep_rows_and_columns(spark, pair):
    rows = [(i, t) for i, t in enumerate([*ODD, None, *ODD[:3]])]
    df = spark.createDataFrame(rows, "ids long, text string")
    encoded = bpe.encode(df.withColumnRenamed("ids", "n"), PATH)
    assert encoded.columns == ["n", "text", "ids"]
    back = bpe.decode(encoded.drop("text"), PATH).collect()
    assert {r["n"]: r["text"] for r in back} == {i: t or "" for i, t in rows}
    both = bpe.encode(df, PATH, ids="tokens", decoded="text")
    assert both.columns == ["ids", "tokens", "text"]
    assert {r["ids"]: r["text"] for r in both.collect()} == {i: t or "" for i, t in rows}
    assert bpe.encode(df.limit(0), PATH).count() == 0
