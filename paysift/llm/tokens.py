"""Exact token counts of whole texts, also of huge ones.

A huge text is encoded in overlapping chunks. A tokenizer first splits a text into pieces from
left to right and looks only a few characters ahead. So once two neighbouring chunks start a
piece at the same place, away from the end of the left one, both go on alike: the counts are
spliced there. A chunk that starts inside a piece soon falls into step; where it does not
within the overlap, the overlap is doubled. Memory stays bounded by the chunk, unless a text
has no such place at all.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.text import slices
from paysift.sources.tables import table

#: Characters of a chunk and of the first overlap, and characters that are encoded together.
CHUNK, OVERLAP, BATCH = 1 << 16, 256, 1 << 19
#: Characters before a chunk's end where a piece may still depend on what follows.
LOOK_AHEAD = 64


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _pieces(tokenizer, text: str) -> tuple[int, dict[int, int]]:
    """Number of tokens, and for each place where a piece starts the tokens before it."""
    found = tokenizer.encode(text, add_special_tokens=False)
    starts, before = {}, None
    for k, (piece, (start, _)) in enumerate(zip(found.word_ids, found.offsets, strict=True)):
        if piece != before:
            starts[start] = k
        before = piece
    return len(found), starts


def long_count(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoded chunk by chunk."""
    total, at, skip, size = 0, 0, 0, chunk
    n, starts = _pieces(tokenizer, text[:size])
    while at + size < len(text):
        end = at + size
        shared = overlap
        while shared < size:
            following = end - shared
            n_next, starts_next = _pieces(tokenizer, text[following : following + chunk + shared])
            common = next((p for p in sorted(starts_next) if p and p + following <= end - LOOK_AHEAD
                           and starts.get(p + following - at, -1) >= skip), None)
            if common is not None:
                total += starts[common + following - at] - skip
                at, size, skip, n, starts = following, chunk + shared, starts_next[common], n_next, starts_next
                break
            shared *= 2
        else:  # no common start in the whole chunk: go on with a larger one
            size *= 2
            n, starts = _pieces(tokenizer, text[at : at + size])
    return total + n - skip


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each document.

    ``tokenizer_file`` is a tokenizers definition (.json) that the driver can read; its bytes
    go to the tasks. Tokens are those the library gives by default for the whole text, without
    added special tokens, truncation or padding. Null and empty texts have none. Other columns
    are not read; repeated rows are counted each.
    """
    with open(tokenizer_file, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in slices(batches):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            counts = [0] * len(texts)
            held, size = [], 0
            for k, text in enumerate(texts):
                if len(text) > CHUNK:
                    counts[k] = long_count(tokenizer, text)
                else:
                    held.append(k)
                    size += len(text)
                if held and (size >= BATCH or k == len(texts) - 1):
                    found = tokenizer.encode_batch_fast([texts[i] for i in held], add_special_tokens=False)
                    for i, encoding in zip(held, found, strict=True):
                        counts[i] = len(encoding)
                    held, size = [], 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long") \
                .withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents with the 50,257-entry byte-level vocabulary.

    ``tokenizer_dir`` defaults to the folder named by the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
