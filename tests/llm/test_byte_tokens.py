"""Byte-level BPE against the tokenizer library on the whole text, and exact round trips."""

import random

import pytest

from coverwise.llm.byte_tokens import ByteTokenizer, decode_tokens, default_rank_file, encode_texts, safe_parts

# made-up scraps: contractions, scripts without spaces, odd white space, symbols and unassigned characters
SCRAPS = ["a", "B", "9", " ", "  ", "\n", "'s", "'", "don't", "é", "漢字", "。", "、", "　", "\x1c", "\x85", "...", "🙂",
          " \t", " " * 1500, "\n" * 1100, "\xa0", "٣", "͸"]


@pytest.fixture(scope="module")
def tokenizer():
    with open(default_rank_file(), "rb") as file:
        return ByteTokenizer(file.read())


@pytest.mark.parametrize("part", [1, 7, 50])
def test_parts_encode_like_the_whole_text(tokenizer, part):
    rng = random.Random(part)
    for _ in range(500):
        text = "".join(rng.choices(SCRAPS, k=rng.randint(0, 60)))
        parts = list(safe_parts(text, part))
        assert "".join(p for p, _ in parts) == text
        ids = [i for p, one in parts for i in (tokenizer._whole if one else tokenizer._by_pattern).encode_ordinary(p)]
        assert ids == tokenizer._by_pattern.encode_ordinary(text)


@pytest.mark.parametrize("text", [" " * 2_000_000 + "x", "\n" * 1_000_000, "ab" * 300_000, "x y" * 300_000, "漢字" * 200_000])
def test_very_long_texts_round_trip(tokenizer, text):
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_tables_keep_rows_and_columns(spark, tokenizer):
    rows = [(1, "Hello there, <|endoftext|>!", "old", "a"), (1, "Hello there, <|endoftext|>!", "old", "a"), (2, "", None, "b"),
            (3, None, "old", None), (None, "naïve 漢字 " * 5000, "old", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded string")
    encoded = encode_texts(docs)
    assert encoded.columns == ["doc_id", "text", "decoded", "ids"]
    got = decode_tokens(encoded).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted((i or 0, t or "") for i, t, _, _ in rows)
    for r in got:
        assert r.ids == tokenizer.encode(r.text or "") and r.decoded == (r.text or "").encode()
    assert encode_texts(docs.limit(0)).count() == 0
    assert decode_tokens(spark.createDataFrame([(None,)], "ids array<int>")).first().decoded == b""


def test_text_column_may_be_replaced_by_its_ids(spark, tokenizer):
    docs = spark.createDataFrame([("one two", 7)], "text string, n int")
    assert encode_texts(docs, ids_col="text").select("n", "text").first() == (7, tokenizer.encode("one two"))
