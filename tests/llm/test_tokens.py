"""Chunked token counts against encoding the whole text at once."""

import os
import random

from tokenizers import Tokenizer

from paysift.llm.tokens import CHUNK, count_tokens, document_token_counts, long_count
from paysift.sources.tables import table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_chunks_agree_with_whole_text():
    tokenizer = Tokenizer.from_file(FILE)
    rng = random.Random(11)
    parts = ["don't", "we'll", " ", "  ", "\n\n ", "<|endoftext|>", "é", "日本語", "12", "345", "!!", "'", "word", "a" * 90, " " * 90, "😀"]
    for _ in range(60):
        text = "".join(rng.choices(parts, k=rng.choice([30, 300, 900])))
        whole = len(tokenizer.encode(text, add_special_tokens=False))
        assert long_count(tokenizer, text, chunk=rng.choice([150, 400, 1000]), overlap=rng.choice([66, 80, 128])) == whole
    for text in ("x" * 5000, " " * 5000, "é" * 3000 + " end"):
        assert long_count(tokenizer, text, chunk=300, overlap=80) == len(tokenizer.encode(text, add_special_tokens=False))


def test_documents(spark, small):
    tokenizer = Tokenizer.from_file(FILE)
    rows = [(r.doc_id, r.text) for r in table(spark, small, "documents").collect()]
    long = " ".join(t for _, t in rows if t)
    rows += [(-1, None), (-2, ""), (-3, long[: 3 * CHUNK])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in rows}
    got = count_tokens(docs, FILE).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)
    assert document_token_counts(spark, small).count() == len(rows) - 3


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []
