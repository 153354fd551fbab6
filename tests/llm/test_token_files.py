"""Token-id files against the tokenizer itself, on texts made up for these tests."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clearwell.llm import token_files
from clearwell.session import work_dir

TEXTS = [
    None, "", " ", "\n\n", "One two.\nThree, four!?  five   six \n seven\n \neight", "don't we'll 'so 's x's", "3.14 a.. b_c __ a1b2 ½ x² Ünï çé",
    "tab\there\r\nnbsp x  wide \x1c!\x1c", "<|endoftext|> a<|endoftext|>b", "日本語 テキスト、はい。", "éa ​zero 😀😀 ok", "word " * 3000, " lead trail ",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_tokenizer(name):
    with open(path(name)) as file:
        ids = token_files.TextIds(file.read())
    plain = Tokenizer.from_file(path(name))
    plain.encode_special_tokens = True
    for text in filter(None, TEXTS):
        assert np.frombuffer(ids.of(text), np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids, text
    assert "".join(token_files._parts("ab cd  ef gh " * 50, 20)) == "ab cd  ef gh " * 50


@pytest.mark.parametrize("planes", ["byte", "bit"])
@pytest.mark.parametrize("n", [1, 8, 1001])
def test_planes_round_trip(planes, n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids, planes), n) == ids).all()


@pytest.mark.parametrize("planes,block", [("byte", 1000), ("bit", 7)])
def test_documents_read_back_from_files(spark, planes, block):
    rows = [(k * 37 % 101, text, "x") for k, text in enumerate(TEXTS * 3)] + [(None, "no id", "x"), (5, "twice", "x"), (5, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    out = work_dir(spark, "token-test")
    token_files.write_ids(docs, out, path("byte_bpe_50k.json"), block=block, planes=planes)
    plain = Tokenizer.from_file(path("byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    want, start, everything = [], 0, []
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1])):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((key, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
        everything += ids.tolist()
    assert sorted(map(tuple, token_files.document_ids(spark, out).collect()), key=lambda r: r[1]) == want
    assert token_files.read_ids(spark, out, 990, 2010).tolist() == everything[990:2010]


def test_no_documents_give_no_rows(spark):
    out = work_dir(spark, "token-test")
    token_files.write_ids(spark.createDataFrame([], "doc_id long, text string"), out, path("byte_bpe_50k.json"))
    assert token_files.document_ids(spark, out).count() == 0
