"""Document fingerprints that tell how much of two texts is alike, and near copies found by them.

A text is read by a random walk that all texts share: at each step the walk shows what stands at its
place and then stays or moves on one character, as a random bit for that step and character says.
Two texts that differ in few places are shown alike at most steps, because walks that an edit
has set apart soon meet again. So the edit distance of texts becomes a count of differing steps.

A fingerprint samples steps whose distance doubles with the length of the walk: texts of any length
can be compared, long ones take little more space than short ones. Near copies agree in most
samples, so some of several bands of samples agree wholly. Documents with a common band are candidates, and
their edit distance decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from paysift.llm.rows import with_ids
from paysift.llm.text import mix, slices
from paysift.operators.graph import connected_components
from paysift.session import cut_lineage, release

#: Bytes shown at a step, samples of each stretch of the walk, steps after which the random bits repeat.
SHOWN, SAMPLES, PERIOD = 8, 32, 32
#: Stretches double in length: steps 0 to 63, 64 to 127, 128 to 255, and so on.
FIRST, STRETCHES = 64, 34
#: Bytes that are walked in one go, and bytes before them from which their first step is guessed.
PIECE, RUN_UP = 4096, 512

_rng = np.random.default_rng(71)
#: Order of a stretch's samples in which neighbours are far apart in the text.
_MIXED = _rng.permutation(SAMPLES)


def _stays() -> np.ndarray:
    """Steps that the walk stays at a byte it reaches at a step, at [step % PERIOD * 256 + byte]."""
    moves = _rng.random((PERIOD, 256)) < 0.5
    moves[0] = True  # no endless stay
    stay = np.ones((PERIOD, 256), np.int64)
    for _ in range(2):  # the second round carries stays over the end of the period
        for step in range(PERIOD - 1, -1, -1):
            stay[step] = np.where(moves[step], 1, 1 + stay[(step + 1) % PERIOD])
    return stay.ravel().astype(np.int32)


def _sampled() -> np.ndarray:
    """The steps that fingerprints show, ascending, SAMPLES in each stretch."""
    ends = [0] + [FIRST << k for k in range(STRETCHES)]
    return np.concatenate([low + np.sort(_rng.choice(min(high - low, 1 << 20), SAMPLES, False)) * max(1, (high - low) >> 20)
                           for low, high in zip(ends, ends[1:])])


_STAYS, STEPS = _stays(), _sampled()
#: Characters of the runs that near copies must have in common.
GRAM = 6
#: Bands of a stretch.
BANDS = 16
#: Two of the bytes shown: short texts would hardly ever look alike on more.
_SHORT = np.uint64(0xFFFF)
#: Steps that each sample stands for.
_WEIGHTS = np.repeat([FIRST, *(FIRST << k for k in range(STRETCHES - 1))], SAMPLES) / SAMPLES


def _walked(data: np.ndarray, start: np.ndarray, size: np.ndarray, phase: np.ndarray, left: np.ndarray | None = None) -> np.ndarray:
    """Steps that walks over pieces of ``data`` take, all at once; ``left`` gets those until each byte is left."""
    order = np.argsort(-size, kind="stable")
    at, step, sizes = start[order], phase[order].astype(np.int32), -size[order]
    for k in range(-int(sizes[0]) if len(sizes) else 0):
        n = int(np.searchsorted(sizes, -k))  # pieces with more than k bytes
        step[:n] += _STAYS[((step[:n] & (PERIOD - 1)) << 8) + data[at[:n]]]
        if left is not None:
            left[at[:n]] = step[:n]
        at[:n] += 1
    steps = np.empty_like(phase)
    steps[order] = step
    return steps - phase


def walks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text, steps of its walk and number of sampled steps among them; per sample, its number and the bytes shown.

    Long texts are cut into pieces that are walked side by side. The bits repeat, so a piece only needs
    to know its first step within the period. A walk over the bytes before it guesses that step, since walks
    over the same bytes soon meet; wherever the piece before ends on another one, the piece is walked again.
    """
    data = np.frombuffer(b"".join(texts) + bytes(SHOWN), np.uint8)
    size = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(size) - size
    pieces = -(-size // PIECE)
    text = np.repeat(np.arange(len(texts)), pieces)
    number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start, length = begin[text] + number * PIECE, np.minimum(PIECE, size[text] - number * PIECE)
    phase, later = np.zeros(len(text), np.int64), np.flatnonzero(number)
    phase[later] = _walked(data, start[later] - RUN_UP, np.full(len(later), RUN_UP), phase[later]) % PERIOD
    left, steps, again = np.zeros(len(data), np.int64), np.zeros(len(text), np.int64), np.arange(len(text))
    while len(again):
        steps[again] = _walked(data, start[again], length[again], phase[again], left)
        ends = (phase[later - 1] + steps[later - 1]) % PERIOD
        wrong = ends != phase[later]
        again = later[wrong]
        phase[again] = ends[wrong]
    total = np.bincount(text, steps, len(texts)).astype(np.int64)
    # One after another, the walks make a single ascending row in which all samples are looked up at once.
    left[: int(size.sum())] += np.repeat(np.cumsum(steps) - steps - phase, length)
    samples = np.searchsorted(STEPS, total)
    of = np.repeat(np.arange(len(texts)), samples)
    sample = np.arange(len(of)) - np.repeat(np.cumsum(samples) - samples, samples)
    at = np.searchsorted(left[: int(size.sum())], (np.cumsum(total) - total)[of] + STEPS[sample], "right")
    shown = at[:, None] + np.arange(SHOWN)
    shown = np.where(shown < (begin + size)[of][:, None], data[np.minimum(shown, len(data) - 1)], np.uint8(0))
    return total, samples, sample, shown.view(np.uint64)[:, 0]


def with_fingerprints(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """``df`` with a fingerprint of each text column in ``names``, which maps them to the new columns.

    A fingerprint has a hexadecimal digit for each sampled step. Equal texts have equal fingerprints;
    null texts count as empty and have an empty one.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, *names):
            columns = {name: [(t or "").encode() for t in batch.column(name).to_pylist()] for name in names}
            texts = list({t: None for column in columns.values() for t in column})  # a text that comes more than once is walked once
            _, samples, sample, shown = walks(texts)
            shown = mix(np.where(sample < SAMPLES, shown & _SHORT, shown) + np.uint64(1))
            digits = np.frombuffer(b"0123456789abcdef", np.uint8)[(shown >> np.uint64(60)).astype(np.int64)].tobytes().decode()
            ends = np.cumsum(samples).tolist()
            found = {t: digits[end - n : end] for t, end, n in zip(texts, ends, samples.tolist())}
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array([found[t] for t in c], pa.string()) for c in columns.values())],
                                             [*batch.schema.names, *names.values()])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema] + [f"`{name}` string" for name in names.values()]
    return df.mapInArrow(add, ", ".join(kinds))


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Share of steps, from 0 to 1, at which two fingerprints' texts look alike; null counts as empty.

    Samples count by the steps that they stand for, steps that only the longer walk has are
    unlike, and agreement by chance (a sixteenth) is taken off.
    """
    def alike(a: str | None, b: str | None) -> float:
        a, b = sorted((a or "", b or ""), key=len)
        if a == b:
            return 1.0
        same = np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8)[: len(a)]
        share = float(_WEIGHTS[: len(a)][same].sum() / _WEIGHTS[: len(b)].sum())
        return max(0.0, (16 * share - 1) / 15)

    return pd.Series([alike(a, b) for a, b in zip(one, other)], dtype=float)


def edit_distance_within(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` characters need to be inserted, deleted or replaced to turn ``a`` into ``b``.

    Follows the furthest places that each number of edits reaches on all diagonals at once; how far
    equal characters carry on from there is found with hashes of beginnings, by halving.
    """
    if abs(len(a) - len(b)) > most:
        return False
    codes = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in (a, b)]
    base = np.uint64(0x9E3779B97F4A7C15)
    power = np.ones(max(map(len, codes)) + 1, np.uint64)
    power[1:] = base
    power = np.multiply.accumulate(power)
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(c.astype(np.uint64) + np.uint64(1)) * power[: len(c)])]) for c in codes]
    halves = [1 << k for k in range(max(1, min(map(len, codes))).bit_length() - 1, -1, -1)]

    def slid(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """``x`` moved on over equal characters of a from x and b from y."""
        going = np.flatnonzero((x >= 0) & (y >= 0) & (x < len(a)) & (y < len(b)))
        going = going[codes[0][x[going]] == codes[1][y[going]]]  # few, as most places differ at once
        reached, x, y = x.copy(), x[going], y[going]
        shift = np.abs(x - y)
        for half in halves:
            inside = (x + half <= len(a)) & (y + half <= len(b))
            x1, y1 = np.minimum(x + half, len(a)), np.minimum(y + half, len(b))
            left, right = sums[0][x1] - sums[0][x], sums[1][y1] - sums[1][y]
            equal = np.where(y > x, left * power[shift] == right, left == right * power[shift]) & inside
            x, y = x + half * equal, y + half * equal
        reached[going] = x
        return reached

    goal = len(b) - len(a)
    reach = slid(np.zeros(1, np.int64), np.zeros(1, np.int64))  # on diagonals -edits..edits, as places in a
    for edits in range(most + 1):
        if abs(goal) <= edits and reach[goal + edits] >= len(a):
            return True
        if edits == most:
            return False
        far = np.full(len(reach) + 4, -1, np.int64)
        far[2:-2] = reach
        diagonal = np.arange(-edits - 1, edits + 2)
        inserted, replaced, deleted = far[:-2], far[1:-1] + 1, far[2:] + 1
        x = np.maximum(np.maximum(inserted, np.where(far[1:-1] >= 0, replaced, -1)), np.where(far[2:] >= 0, deleted, -1))
        x = np.minimum(np.minimum(x, len(a)), len(b) - diagonal)
        reach = slid(np.where(x + diagonal >= 0, x, -1), x + diagonal)
    return False


def _near(a: str, b: str, most: int) -> bool:
    """The same, told from the number of common runs of GRAM characters where they are too few: an edit breaks GRAM at most."""
    runs = [Counter(t[k : k + GRAM] for k in range(len(t) - GRAM + 1)) for t in (a, b)]
    if (runs[0] & runs[1]).total() < max(len(a), len(b)) - GRAM + 1 - GRAM * most:
        return False
    return edit_distance_within(a, b, most)


def _bands(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, size, samples) with the samples (stretch, hashes) in which near copies are looked for.

    The last three stretches that a walk fills give them, so texts of somewhat different length have some in common.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            length, samples, _, shown = walks([(t or "").encode() for t in batch.column("text").to_pylist()])
            out = []
            for steps, hashes in zip(length.tolist(), np.split(mix(shown + np.uint64(1)).view(np.int64), np.cumsum(samples)[:-1])):
                full = max(0, (steps // FIRST).bit_length() - 1)  # stretches up to this one end before the walk does
                out.append([{"stretch": k, "hashes": h[_MIXED].tolist()} for k in range(max(0, full - 2), full + 1)
                            if len(h := hashes[k * SAMPLES : (k + 1) * SAMPLES]) == SAMPLES])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), batch.column("size"), pa.array(out, kind)],
                                             ["doc_id", "digest", "size", "samples"])

    kind = pa.list_(pa.struct([("stretch", pa.int32()), ("hashes", pa.list_(pa.int64()))]))
    return docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.length("text").alias("size"), "text") \
               .mapInArrow(sample, "doc_id long, digest binary, size int, samples array<struct<stretch:int,hashes:array<long>>>")


def _verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The (src, dst) pairs whose texts differ in at most ``percent`` of the longer one's characters."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch.column("text").to_pylist(), batch.column("other").to_pylist())
            good = pa.array([_near(a, b, percent * max(len(a), len(b)) // 100) for a, b in sides], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(good) for c in ("src", "dst")], ["src", "dst"])

    ids = cut_lineage(pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct(), "ids")
    texts = with_ids(docs, ids).groupBy("doc_id").agg(F.min("text").alias("text"))
    both = pairs.join(texts.toDF("src", "text"), "src").join(texts.toDF("dst", "other"), "dst")
    links = cut_lineage(both.select("src", "dst", "text", "other").mapInArrow(compare, "src long, dst long"), "links")
    release(ids)
    return links


def near_copies(docs: DataFrame, percent: int = 10) -> DataFrame:
    """(doc_id, component_id) for every document.

    Two texts are near copies when turning one into the other takes edits of at most ``percent`` of
    the longer one's characters; component_id is the smallest doc_id that near copies lead to.
    Links that are returned are exact, but the search can miss pairs, the more the nearer they are to
    the limit. Texts of fewer than about 30 bytes are linked only with equal ones. Null texts
    count as empty. Of rows with one doc_id and different texts the first text in order counts for
    comparisons; rows without doc_id get the component of an equal text, if any. Other columns are not read.

    The documents with a common band meet one of them only. Those unlike it form narrower bands, until none share one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    read = cut_lineage(_bands(docs), "samples")
    texts = cut_lineage(read.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("samples").alias("samples")), "texts")
    bands = texts.select("id", F.explode("samples").alias("s")).select("id", "s", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    links, width = None, 1
    while True:
        twice = F.concat("s.hashes", "s.hashes")
        keyed = bands.select("id", "band", F.col("s.stretch").alias("stretch"), F.xxhash64(
            "s.stretch", "band", F.slice(twice, F.col("band") + 1, F.lit(width)), F.slice(twice, F.col("band") + BANDS + 1, F.lit(width))).alias("key"))
        hubs = keyed.groupBy("key").agg(F.min_by("id", F.xxhash64("id", "band")).alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
        met = cut_lineage(keyed.join(hubs, "key").where("id != hub").drop("key"), "met")
        if met.isEmpty():
            break
        found = _verified(met.select(F.col("id").alias("src"), F.col("hub").alias("dst")).distinct(), docs, percent)
        links = found if links is None else links.unionByName(found)
        unlike = met.join(found.toDF("id", "hub"), ["id", "hub"], "left_anti").select("id", "stretch", "band")
        bands = unlike.join(texts.select("id", F.explode("samples").alias("s")), "id").where("stretch = s.stretch").select("id", "s", "band")
        width = min(width + 1, BANDS)
    result = read.select("doc_id", "digest").join(texts.select("digest", "id"), "digest", "left")
    if links is None:
        return result.select("doc_id", F.col("id").alias("component_id"))
    return result.join(connected_components(links), "id", "left").select("doc_id", F.coalesce("component", "id").alias("component_id"))
