"""Encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import os
import random

import sentencepiece
from pyspark.sql import functions as F

from dimforge.llm.token_pieces import MODEL_FILE, Pieces, decode, encode, encode_and_decode
from dimforge.sources.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=PATH)


def test_matches_library_on_odd_and_random_texts():
    pieces = Pieces(open(PATH, "rb").read())
    # Made up: spaces in runs, marks and special names as plain text, characters outside the vocabulary.
    texts = ["", " ", "   ", "\n", " \n a", "a" * 300, " " * 37 + "x", "tab\tand\x00null", "<s> </s> <0x0A> <unk>", "▁ ▁▁a",
             "\U0001f600 naïve ༀ�", "Ünïcödé ß", "1234567890" * 9, "no_spaces_" * 500, "\r\n\x0b\x85 x"]
    rng = random.Random(5)
    texts += ["".join(rng.choice(" \n aeintshr.TH(;=é中") for _ in range(rng.randrange(90))) for _ in range(3000)]
    for text in texts:
        ids = LIBRARY.encode(text)
        got = [int.from_bytes(pieces.encode(text)[i:i + 4], "little") for i in range(0, 4 * len(ids) + 4, 4)][:-1]
        assert got == ids and len(pieces.encode(text)) == 4 * len(ids), text
        assert pieces.decode(ids) == LIBRARY.decode(ids), text
    for _ in range(2000):
        ids = [rng.randrange(3, 32000) for _ in range(rng.randrange(6))]
        assert pieces.decode(ids) == LIBRARY.decode(ids), ids


def test_columns_match_library(spark, small):
    docs = read_table(spark, small, "documents").select("text").union(
        spark.createDataFrame([(None,), ("",), (None,)], "text string"))
    got = docs.select("text", encode(F.col("text"), PATH).alias("ids")).select("*", decode(F.col("ids"), PATH).alias("back")).collect()
    assert len(got) > 3
    both = docs.select(encode_and_decode(F.col("text"), PATH).alias("c")).select("c.*").collect()
    assert [tuple(r) for r in both] == [(r["ids"], r["back"]) for r in got]
    for row in got:
        assert row["ids"] == LIBRARY.encode(row["text"] or "")
        assert row["back"] == LIBRARY.decode(row["ids"])


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(encode(F.col("text"), PATH)).count() == 0
