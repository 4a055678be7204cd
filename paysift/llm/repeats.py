"""Remove passages that an earlier document already holds, with prefix-partitioned suffix trees.

Every position where a passage of ``size`` words fits is a suffix of the corpus. Suffixes are
split by the words they begin with: prefixes shared by few suffixes are gathered into one group,
prefixes shared by many are lengthened word by word until each group fits in memory. A task
builds its group's tree down to depth ``size`` as a sorted array of suffix fingerprints; equal
neighbours are the internal nodes at that depth, the repeated passages. Overlapping repeated
passages of a document merge into its maximal repeats, and their words go.

Suffixes travel as packed, sorted fingerprints for each group and block of neighbouring
documents, once per block however often a passage occurs there. So a passage that a third of
all documents share stays small, and the shuffle carries about six bytes a word. Two different
passages count as equal with probability 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.text import slices, windows, words
from paysift.sources.tables import table

#: Suffixes of a group, and bytes of text of a block of documents: each is one unit of a task's memory.
GROUP_SUFFIXES, BLOCK_BYTES = 1 << 20, 8 << 20
#: Suffixes packed together by a map task.
PACKED_SUFFIXES = 4 << 20
_LAST = np.iinfo(np.int64).max


def _pack(values: np.ndarray) -> bytes:
    """Sorted 64-bit numbers as byte planes of their differences, whose high planes compress to nothing."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _digits(hashes: np.ndarray, at: np.ndarray, word: int) -> np.ndarray:
    """Eight bits of the word that stands ``word`` words after each suffix's start."""
    return (hashes[at + word] >> np.uint64(56)).astype(np.int64)


class _Groups:
    """Variable-length prefixes: two words at first, and further ones where many suffixes share them."""

    def __init__(self, census: np.ndarray, limit: int):
        self.bits = np.ceil(np.log2(np.maximum(census / limit, 1))).astype(np.int64)
        light = np.where(self.bits == 0, census, 0)
        gathered = np.cumsum(light) // limit
        heavy = np.cumsum(np.where(self.bits > 0, 1 << self.bits, 0))
        self.first = np.where(self.bits > 0, gathered[-1] + 1 + heavy - (1 << self.bits), gathered)

    def of(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        prefix = _digits(hashes, at, 0) << 8 | _digits(hashes, at, 1)
        longer = np.zeros(len(at), np.int64)
        for word in range(2, 6):
            longer = longer << 8 | _digits(hashes, at, word)
        return self.first[prefix] + (longer >> (32 - np.minimum(self.bits[prefix], 32)))


class _Blocks:
    """Ranges of doc_id that hold about equally many documents each."""

    def __init__(self, cuts: list[int], parts: int):
        self.cuts, self.parts = np.unique(np.array(cuts, np.int64)), parts

    def of(self, ids: np.ndarray) -> np.ndarray:
        left = np.clip(np.searchsorted(self.cuts, ids, "right") - 1, 0, max(len(self.cuts) - 2, 0))
        low, high = self.cuts[left], self.cuts[np.minimum(left + 1, len(self.cuts) - 1)]
        share = (ids.astype(float) - low) / np.maximum(high.astype(float) - low, 1)
        return left * self.parts + np.clip((share * self.parts).astype(np.int64), 0, self.parts - 1)


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(_LAST).to_numpy(zero_copy_only=False).astype(np.int64)


def remove_repeats(docs: DataFrame, size: int = 13, group_suffixes: int = GROUP_SUFFIXES,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, text, n_words, n_removed): each document without the passages that earlier ones hold.

    Words are runs of characters other than ASCII white space. A word goes when a passage of
    ``size`` words around it also occurs in a document with a smaller doc_id; all passages are
    judged on the given texts. ``text`` holds the words that stay, joined by single spaces.
    Null and empty texts give an empty text and no words. A row without doc_id counts as the
    last; rows with the same doc_id do not count as earlier than each other. Other columns of
    ``docs`` are not read; an empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def census(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in slices(batches):
            found = words(batch.column("text"))
            at, _ = windows(found, size)
            total += np.bincount(_digits(found.hash, at, 0) << 8 | _digits(found.hash, at, min(1, size - 1)),
                                 minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["prefix", "n"])

    counts = np.zeros(1 << 16, np.int64)
    for row in docs.select("text").mapInArrow(census, "prefix long, n long").groupBy("prefix").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    groups = _Groups(counts, group_suffixes)
    span = docs.agg(F.sum(F.octet_length("text")).alias("bytes"),
                    F.percentile_approx("doc_id", [i / 256 for i in range(257)], 10_000).alias("cuts")).first()
    n_blocks = max(1, -(-(span["bytes"] or 0) // block_bytes))
    step = max(1, 256 // n_blocks)
    cuts = (span["cuts"] or [0])[::step]
    blocks = _Blocks(cuts, max(1, round(n_blocks / 256)))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def packed() -> pa.RecordBatch:
            unit, code = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.lexsort((code, unit))
            unit, code = unit[order], code[order]
            new = np.ones(len(unit), bool)
            new[1:] = (unit[1:] != unit[:-1]) | (code[1:] != code[:-1])
            unit, code = unit[new], code[new]
            at = np.flatnonzero(np.diff(unit, prepend=-1))
            blobs = [_pack(x) for x in np.split(code, at[1:])]
            return pa.RecordBatch.from_arrays([pa.array(unit[at] >> 32), pa.array(unit[at] & 0xFFFFFFFF),
                                               pa.array(blobs, pa.binary())], ["unit", "block", "codes"])

        for batch in slices(batches):
            found = words(batch.column("text"))
            at, code = windows(found, size)
            if len(at):
                block = blocks.of(_ids(batch.column("doc_id")))[found.text[at]]
                held.append((groups.of(found.hash, at) << 32 | block, code))
                n += len(at)
            if n >= PACKED_SUFFIXES:
                yield packed()
                held, n = [], 0
        if held:
            yield packed()

    def repeated(group: pa.Table) -> pa.Table:
        """Nodes at depth ``size``, for every block that holds them but the first."""
        codes = [_unpack(x) for x in group.column("codes").to_pylist()]
        block = np.repeat(group.column("block").to_numpy(), [len(x) for x in codes])
        code = np.concatenate(codes)
        order = np.lexsort((block, code))
        block, code = block[order], code[order]
        later = np.zeros(len(code), bool)
        later[1:] = (code[1:] == code[:-1]) & (block[1:] != block[:-1])
        first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
        earliest = np.repeat(block[first], np.diff(np.append(first, len(code))))
        later &= block > earliest
        order = np.lexsort((code[later], block[later]))
        block, code = block[later][order], code[later][order]
        at = np.flatnonzero(np.diff(block, prepend=-1))
        blobs = [_pack(x) for x in np.split(code, at[1:])] if len(at) else []
        return pa.table({"block": pa.array(block[at], pa.int64()), "codes": pa.array(blobs, pa.binary())})

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        ids = _ids(texts.column("doc_id").combine_chunks())
        texts, ids = texts.take(np.argsort(ids, kind="stable")).combine_chunks(), np.sort(ids)
        known = np.concatenate([np.zeros(0, np.uint64), *(_unpack(x) for x in marks.column("codes").to_pylist())])
        parts, row, start = [], 0, 0
        lengths = np.zeros(len(ids), np.int64)
        for batch in slices(texts.to_batches()):
            found = words(batch.column("text"))
            lengths[row : row + batch.num_rows] = np.bincount(found.text, minlength=batch.num_rows)
            at, code = windows(found, size)
            parts.append((at + start, code, ids[found.text[at] + row]))
            row, start = row + batch.num_rows, start + len(found.hash)
        removed = np.zeros(start + 1, np.int64)
        if parts:
            at, code, owner = (np.concatenate(x) for x in zip(*parts, strict=True))
            _, first, which = np.unique(code, return_index=True, return_inverse=True)
            hit = at[np.isin(code, known) | (owner > owner[first][which])] if len(at) else at
            np.add.at(removed, hit, 1)
            np.add.at(removed, hit + size, -1)
        keep = np.cumsum(removed)[:-1] == 0
        ends = np.cumsum(lengths)
        gone = lengths - np.diff(np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])])
        kept = [b" ".join(compress((x or b"").split(), keep[e - n : e].tolist()))
                for x, e, n in zip(texts.column("text").cast(pa.binary()).to_pylist(), ends, lengths, strict=True)]
        return pa.table({"doc_id": texts.column("doc_id"), "text": pa.array(kept, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(lengths), "n_removed": pa.array(gone)})

    @F.pandas_udf("long")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(blocks.of(ids.to_numpy(np.int64)))

    marks = docs.mapInArrow(suffixes, "unit long, block long, codes binary").groupBy("unit") \
                .applyInArrow(repeated, "block long, codes binary")
    placed = docs.withColumn("block", block_of(F.coalesce("doc_id", F.lit(int(_LAST)))))
    return placed.groupBy("block").cogroup(marks.groupBy("block")) \
                 .applyInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents after removal of the 13-word passages that an earlier document holds, as counts and a digest."""
    left = remove_repeats(table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
