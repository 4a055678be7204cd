"""Personal data in texts: fixed patterns, and identifiers found from their context.

E-mail addresses, IP addresses, payment cards and phone numbers that follow the known forms are
the seeds. The two words before a seed are a lexical pattern, in which an identifier counts as one
word whatever its characters, so lists of identifiers have patterns too. Patterns and the identifier-like
strings that follow them form a graph: a pattern is as trustworthy for a kind as the strings it
precedes are known to be of that kind, and a string is as credible as its best pattern. Both are
worked out in turns, and strings of unknown form that trusted patterns precede become new spans.

All steps are built-in column functions and joins. The texts are read once; what goes on from
there are the few strings with digits or an at sign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.session import cut_lineage, release
from paysift.sources.tables import table

KINDS = ("email", "ip", "card", "phone")
#: Turns of scoring, different seeds a pattern needs, and the trust from which it finds new spans.
TURNS, SEEDS, TRUST = 3, 5, 0.8
_SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"

# The lookbehinds only skip places where a match would have begun earlier, which keeps the search linear.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"  # the last + keeps Java from recursing
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9][0-9 -]*[0-9]"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_STRING = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: Hyphens and then spaces in a row of separators, where a card number cannot go on. A private character keeps the hyphens' places.
_HYPHEN = "\ue000"
_DOUBLE_HYPHEN, _DOUBLE_SPACE = r"(?<=[ -])-|-(?=[ -])", f"(?<=[ {_HYPHEN}-]) | (?=[ {_HYPHEN}-])"
#: An identifier within the text before another one.
_EARLIER = r"\S*@\S*|[^\s0-9]*[0-9](?:[ ().-]*[0-9]){3,}\S*"
#: Characters before a string that are looked at.
_BEFORE = 80


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    digit = lambda at: F.substring(digits, at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum_, at: sum_ + digit(at) - F.when(digit(at) > 9, 9).otherwise(0))
    return total % 10 == 0


def _matches(text: Column, pattern: str, kind: str, good) -> Column:
    """Spans, in code points, of the pattern's matches that are ``good``, with the text just before."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = lambda seen, x: seen["at"] + F.length(x["gap"])
    before = lambda seen, x: F.right(F.concat(seen["tail"], F.right(x["gap"], F.lit(_BEFORE))), F.lit(_BEFORE))
    span = lambda seen, x: F.array(F.struct(
        F.lit(kind).alias("kind"), start(seen, x).alias("start"), (start(seen, x) + F.length(x["value"])).alias("end"),
        x["value"].alias("value"), before(seen, x).alias("before")))
    step = lambda seen, x: F.struct(
        (start(seen, x) + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
        F.right(F.concat(before(seen, x), F.coalesce(x["value"], F.lit(""))), F.lit(_BEFORE)).alias("tail"),
        F.when(x["value"].isNotNull() & good(x["value"]), F.concat(seen["spans"], span(seen, x))).otherwise(seen["spans"]).alias("spans"))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.array().cast(_SPANS).alias("spans")), step)["spans"]


def _between(value: Column, low: int, high: int) -> Column:
    return F.length(_digits(value)).between(low, high)


def known_forms(text: Column) -> Column:
    """Spans of the four fixed kinds, leftmost and non-overlapping for each kind, by start and kind."""
    none = F.array().cast(_SPANS)
    some = lambda test, spans: F.when(text.rlike(test), spans).otherwise(none)
    single = F.regexp_replace(F.regexp_replace(text, _DOUBLE_HYPHEN, _HYPHEN), _DOUBLE_SPACE, "\n")
    spans = F.concat(
        some("@", _matches(text, _EMAIL, "email", lambda v: F.lit(True))),
        some(r"[0-9]\.[0-9]", _matches(text, _IP, "ip", lambda v: F.forall(F.split(v, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3) & (part.cast("decimal(38,0)") <= 255)))),
        some("[0-9][0-9 -]{10}", _matches(single, _CARD, "card", lambda v: _between(v, 12, 19) & _luhn(v))),
        some(r"\+[0-9]", _matches(text, _PHONE, "phone", lambda v: _between(v, 9, 15))))
    order = lambda s: s["start"].cast("long") * len(KINDS) + F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    return F.array_sort(spans, lambda a, b: F.when(order(a) < order(b), -1).when(order(a) > order(b), 1).otherwise(0))


def _trusted(strings: DataFrame) -> DataFrame:
    """(pattern, kind, trust) of the patterns good enough to find new spans."""
    edges = cut_lineage(strings.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "patterns")
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("strings"))
    believed = edges.where("kind is not null").select("pattern", "value", "kind", F.lit(1.0).alias("belief"))
    seeds = believed.groupBy("pattern", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= SEEDS)
    trust = None
    for turn in range(TURNS):
        scores = believed.groupBy("pattern", "kind").agg(F.sum("belief").alias("belief")).join(seeds, ["pattern", "kind"]) \
                         .join(sizes, "pattern").select("pattern", "kind", (F.col("belief") / (F.col("strings") + 1)).alias("trust"))
        earlier, trust = trust, cut_lineage(scores, "trust")
        if earlier is not None:
            release(earlier)
        if turn < TURNS - 1:
            credible = edges.where("kind is null").drop("kind").join(trust, "pattern").groupBy("value", "kind").agg(F.max("trust").alias("belief"))
            found = edges.where("kind is null").drop("kind").join(credible, "value")
            believed = edges.where("kind is not null").select("pattern", "value", "kind", F.lit(1.0).alias("belief")) \
                            .unionByName(found.select("pattern", "value", "kind", "belief"))
    return trust.where(F.col("trust") >= TRUST)


def _with_spans(docs: DataFrame, columns: list[str]) -> DataFrame:
    """(own, known, spans) for every row; ``own`` holds the columns asked for.

    Rows are told apart by a number that is stored with them, so ids may be null or repeated.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    strings = F.when(text.rlike("[0-9@]"), _matches(text, _STRING, "", lambda v: (F.length(_digits(v)) >= 4) | v.contains("@"))) \
               .otherwise(F.array().cast(_SPANS))
    read = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in columns)).alias("own"),
                                    known_forms(text).alias("known"), strings.alias("strings")), "personal")
    # Two words before a seed, or before a string that no seed overlaps, are its pattern.
    unknown = F.filter("strings", lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (k["end"] > s["start"])))
    context = F.regexp_replace(F.lower(F.translate("s.before", _HYPHEN, "-")), _EARLIER, "#")
    shown = read.select("row", F.explode(F.concat("known", unknown)).alias("s")) \
                .select("row", "s.start", "s.end", "s.value", F.nullif("s.kind", F.lit("")).alias("kind"),
                        F.regexp_replace(F.regexp_extract(context, r"(\S+\s+\S+)\s*$", 1), r"\s+", " ").alias("pattern"))
    shown = cut_lineage(shown.where("pattern != ''"), "strings")
    best = F.max_by(F.struct("kind"), F.struct("trust", "kind"))["kind"]
    found = shown.where("kind is null").drop("kind").join(_trusted(shown), "pattern") \
                 .groupBy("row", "start", "end").agg(best.alias("kind")) \
                 .groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("found"))
    found = cut_lineage(found, "found")  # its size is known then, and a small one leaves the texts where they are
    known = F.transform("known", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    sortable = F.transform(F.concat(known, F.coalesce("found", F.array().cast("array<struct<kind:string,start:int,end:int>>"))),
                           lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    spans = F.transform(F.array_sort(sortable), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return read.join(found, "row", "left").select("own", known.alias("known"), spans.alias("spans"))


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, known, spans) for every row; both are arrays of (kind, start, end).

    ``known`` has the spans of fixed forms, ``spans`` those and the ones found from context, by
    start and then kind. Offsets count code points, ends are exclusive. Null and empty texts
    have none. Other columns are not read.
    """
    return _with_spans(docs, ["doc_id"]).select("own.doc_id", "known", "spans")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """All documents, with each span of personal data replaced by its kind in brackets."""
    own = F.col("own.text")
    done = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), lambda seen, s: F.struct(
        F.greatest(seen["at"], s["end"]).alias("at"),
        F.when(s["start"] < seen["at"], seen["text"])
         .otherwise(F.concat(seen["text"], F.substring(own, seen["at"] + 1, s["start"] - seen["at"]), F.lit("["), s["kind"], F.lit("]"))).alias("text")))
    text = F.when(F.size("spans") == 0, own).otherwise(F.concat(done["text"], F.substring(own, done["at"] + 1, F.length(own))))
    return _with_spans(docs, docs.columns).select(*((text if c == "text" else F.col(f"own.`{c}`")).alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data(table(spark, base_dir, "documents")) \
        .select("doc_id", *map(count, KINDS), F.sha2(joined("known").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
