"""Token alignment against walking both token lists, and the encoders against the tokenizer libraries."""

from __future__ import annotations

import os

import brute
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventlens.llm import token_alignment

#: Invented texts: special tokens as plain text, runs of one character, characters of several bytes, odd blanks.
TEXTS = [
    "Some plain words, and 1234 numbers.", "<|endoftext|> and </s> <s> <unk> <0x41>", "-" * 3001, "a" * 777 + "!", " \t\n  \r\n", "Éè ñ 漢字かな 🙂🙂 ﷽",
    "  two blanks  ", "low ▁ line", "x\x00y", "tab\tsep    nbsp", "Some plain words, and 1234 numbers.", "", None, "=" * 200 + " " * 300 + "=",
]


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain(models):
    bpe = Tokenizer.from_buffer(models[0])
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    encoders = token_alignment.byte_level_encoder(models[0]), token_alignment.piece_encoder(models[1])
    table = [e.pieces.to_pylist() for e in encoders]
    return (
        lambda text: [(i, table[0][i]) for i in bpe.encode(" " + text, add_special_tokens=False).ids],
        lambda text: [(i, table[1][i]) for i in pieces.encode(text)],
    )


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, plain, folder):
    path = os.path.join(data_root, folder)
    texts = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    assert rows(token_alignment.token_alignment(spark, path)) == sorted(brute.token_alignment(texts, *plain), key=repr)


@pytest.mark.parametrize("share", [0.2, 2.0])
def test_odd_texts_with_few_or_no_frequent_pairs(spark, documents, models, plain, monkeypatch, share):
    monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", share)
    texts = [*enumerate(TEXTS), (None, "no id"), (3, "same id"), (3, "same id")]
    assert rows(token_alignment.align_tokens(documents(texts), *models)) == sorted(brute.token_alignment(texts, *plain), key=repr)


def test_empty_tables(spark, documents, models):
    assert token_alignment.align_tokens(documents([]), *models).collect() == []
    assert rows(token_alignment.align_tokens(documents([(1, None)]), *models)) == [(1, 0, 0, 0, 0, 0, 0, "")]
