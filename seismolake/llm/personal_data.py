"""Find personal data by fixed forms, then by the contexts that these appear in.

Emails, IP addresses, card and phone numbers, and keys written as long
hexadecimal numbers are found by their form. They seed a search for identifiers
that no form covers: every word with a digit or an ``@`` is an instance, and each
place it stands in gives three lexical patterns: the two words before it, the
words on both sides, and the word before with the instance's outline. Patterns are
scored by how surely their instances are identifiers, instances by the patterns of
other places they occur in, in turns: no place vouches for itself. Instances of
patterns that end with a high score and enough seeds are reported as well.

Everything is built from DataFrame functions. Matches are worked off in blocks, so
that the work for a text grows with its length, whatever it holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.llm.components import free_name, number_rows, settle

KINDS = ("email", "ip", "card", "phone")
#: A seed that is reported with what contexts find, not with the fixed forms.
SECRET = "secret"
ROUNDS = 3
#: Share of a pattern's distinct instances that must be identifiers, and how many seeds it needs.
LEAST_SCORE = 0.8
LEAST_SEEDS = 5

_LOCAL = "[A-Za-z0-9._%+-]"
#: The forms, written so that the leftmost match is found in linear time: a match
#: starts where a run of its characters starts, or where the last match ended.
FORMS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    SECRET: r"(?<![0-9A-Za-z])(?=[0-9]*+[a-f])(?=[a-f]*+[0-9])[0-9a-f]{32,}+(?![0-9A-Za-z])",
}
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
INSTANCE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: Matches or spans that are worked off together.
BLOCK = 128
_SPANS = "array<struct<kind:int,start:int,end:int>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items, the last one shorter."""
    last = F.ceil(F.size(items) / BLOCK).cast("int") - 1
    return F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda at: F.slice(items, at * BLOCK + 1, F.lit(BLOCK)))


def _found(text: Column, form: str) -> Column:
    """All matches with their start, end (in characters, exclusive), value and the text before and after."""
    kind = "array<struct<start:int,end:int,value:string,before:string,after:string>>"

    def place(done: Column, match: Column) -> Column:
        start = done["at"] + F.length(match["before"])
        end = start + F.length(match["value"])
        span = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"), match["before"].alias("before"), match["after"].alias("after"))
        return F.struct(end.alias("at"), F.array_append(done["found"], span).alias("found"))

    def shift(done: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda span: F.struct(
            (span["start"] + done["at"]).alias("start"), (span["end"] + done["at"]).alias("end"), span["value"].alias("value"), span["before"].alias("before"), span["after"].alias("after"),
        ))
        return F.struct((done["at"] + block["at"]).alias("at"), F.array_append(done["found"], moved).alias("found"))

    def placed(parts: Column) -> Column:
        size = F.size(parts["values"])
        around = F.arrays_zip(F.slice(parts["gaps"], 1, size).alias("before"), F.slice(parts["gaps"], 2, size).alias("after"), parts["values"].alias("value"))
        none = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))
        located = F.transform(_with(around, _blocks), lambda block: F.aggregate(block, none, place))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("found"))
        return F.flatten(F.aggregate(located, start, shift)["found"])

    return _with(F.struct(F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("values"), F.split(text, form, -1).alias("gaps")), placed)


def _passes_luhn(value: Column) -> Column:
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "")
    doubled = F.transform(F.filter(digits, lambda d: d != ""), lambda d, at: d.cast("int") * (1 + at % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d.cast("int") - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _is_kind(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return _passes_luhn(value)
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def _fixed_spans(text: Column) -> Column:
    """Spans of all fixed forms, by kind and then start. ``kind`` is its place in ``KINDS``."""
    return F.concat(*(_spans_of(text, kind, at) for at, kind in enumerate(KINDS)))


def _spans_of(text: Column, kind: str, at: int) -> Column:
    """Spans of one form. Most texts hold none, which a plain search for a mark tells at once."""
    marks = {"email": text.contains("@"), "ip": text.contains("."), "phone": text.contains("+")}
    digit = text.rlike("[0-9]")
    good = F.filter(_found(text, FORMS[kind]), lambda span: _is_kind(kind, span["value"]))
    spans = F.transform(good, lambda span: F.struct(F.lit(at).alias("kind"), span["start"].alias("start"), span["end"].alias("end")))
    return F.when(marks.get(kind, digit), spans).otherwise(F.array().cast(_SPANS))


def _instances(text: Column, spans: Column) -> Column:
    """Words with a digit or ``@``: place, value, lexical patterns, the word before, and the kind of a span they overlap."""
    overlap = lambda span, start, end: (span["start"] < end) & (start < span["end"])

    def describe(word: Column, near: Column) -> Column:
        own = F.filter(near, lambda span: overlap(span, word["start"], word["end"]))
        outline = F.regexp_replace(F.regexp_replace(word["value"], "[0-9]", "0"), r"\p{L}+", "a")
        two = F.regexp_replace(F.lower(F.regexp_extract(word["before"], r"(?<!\S)\S++\s++\S++\s*+$", 0)), r"\s+", " ")
        one, after = F.lower(F.regexp_extract(word["before"], r"(?<!\S)(\S++)\s*+$", 1)), F.lower(F.regexp_extract(word["after"], r"^\s*+(\S++)", 1))
        patterns = F.array(
            F.when(two != "", F.xxhash64(F.lit("two"), two)), F.when((one != "") & (after != ""), F.xxhash64(F.lit("around"), one, after)), F.xxhash64(F.lit("outline"), one, outline)
        )
        return F.struct(
            word["start"].alias("start"), word["end"].alias("end"), F.xxhash64(word["value"]).alias("instance"),
            F.array_compact(patterns).alias("patterns"), F.xxhash64(one).alias("place"), F.get(own, F.lit(0))["kind"].alias("kind"),
        )

    def block(words: Column, spans: Column) -> Column:
        start, end = F.get(words, F.lit(0))["start"], F.element_at(words, -1)["end"]
        near = F.filter(spans, lambda span: overlap(span, start, end))
        return _with(near, lambda near: F.transform(words, lambda word: describe(word, near)))

    def described(both: Column) -> Column:
        return F.flatten(F.transform(_with(both["found"], _blocks), lambda words: block(words, both["spans"])))

    none = F.array().cast("array<struct<start:int,end:int,instance:bigint,patterns:array<bigint>,place:bigint,kind:int>>")
    both = F.struct(_found(text, INSTANCE).alias("found"), spans.alias("spans"))
    words = _with(both, lambda both: F.when(F.size(both["found"]) > 0, described(both)).otherwise(none))
    return F.when(text.rlike("[0-9@]"), words).otherwise(none)


def _trusted_patterns(instances: DataFrame) -> DataFrame:
    """``pattern`` and ``kind`` of the lexical patterns that end with a high score."""
    pairs = settle(instances.groupBy("pattern", "place", "instance").agg(F.max("kind").alias("kind")))
    about = pairs.groupBy("instance").agg((F.count("kind") > 0).alias("known"), (F.min("place") < F.max("place")).alias("places"))
    pairs = settle(pairs.join(about.hint("merge"), "instance"))
    # Only unknown instances that stand in different places can gain a score.
    shared = pairs.where("not known and places").select("pattern", "place", "instance")
    scores = shared.withColumn("score", F.lit(0.0))
    fixed = pairs.groupBy("pattern").agg(
        F.count_if("known").alias("sure"), F.count("*").alias("n"), F.count("kind").alias("seeds"), F.mode("kind", True).alias("main")
    )
    fixed = settle(fixed)
    for turn in range(ROUNDS):
        gained = scores.groupBy("pattern").agg(F.sum("score").alias("gained"))
        # One more instance than seen: a pattern with few instances can't be sure.
        trust = (F.col("sure") + F.coalesce("gained", F.lit(0.0))) / (F.col("n") + 1)
        patterns = settle(fixed.join(gained.hint("merge"), "pattern", "left").withColumn("trust", trust))
        if turn < ROUNDS - 1:
            weighed = shared.join(patterns.select("pattern", "trust").hint("merge"), "pattern")
            best = weighed.groupBy("instance").agg(F.max(F.struct("trust", "place")).alias("best"))
            weighed = weighed.join(best.hint("merge"), "instance")
            second = weighed.where("place <> best.place").groupBy("instance").agg(F.max("trust").alias("second"))
            score = F.when(F.col("place") == F.col("best.place"), F.col("second")).otherwise(F.col("best.trust"))
            scores = weighed.join(second.hint("merge"), "instance").select("pattern", "instance", score.alias("score"))
    return patterns.where((F.col("trust") >= LEAST_SCORE) & (F.col("seeds") >= LEAST_SEEDS)).select("pattern", "trust", F.col("main").alias("kind"))


def find_personal_data(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every text, one row for each input row.

    Returns ``key``, ``fixed`` (spans of the kinds in ``KINDS`` found by form) and
    ``spans`` (these, secrets, and what is found by context), both as arrays of
    ``kind``, ``start`` and ``end`` in order of kind and start. A null text counts
    as empty and has no spans. Keys may be null or repeated; other columns are left
    out. An empty table gives an empty result.
    """
    texts = df.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    found = texts.select("key", "text", _fixed_spans(F.col("text")).alias("fixed"), _spans_of(F.col("text"), SECRET, len(KINDS)).alias("secrets"))
    words = _instances(F.col("text"), F.concat("fixed", "secrets"))
    found = number_rows(found.select("key", "fixed", "secrets", words.alias("words")), "row")
    words = found.select("row", F.explode("words").alias("word")).select("row", "word.*").withColumn("pattern", F.explode("patterns"))
    trusted = _trusted_patterns(words.select("instance", "pattern", "place", "kind"))
    # A word may stand in several trusted patterns; the most trusted names its kind.
    kind = F.max_by("kind", F.struct("trust", "pattern")).alias("kind")
    unknown = words.where("kind is null").select("row", "start", "end", "pattern")
    more = (unknown.join(trusted, "pattern").groupBy("row", "start", "end").agg(kind)
            .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more")))
    spans = F.array_sort(F.concat("fixed", "secrets", F.coalesce("more", F.array().cast(_SPANS))))
    return found.select("row", "key", "fixed", "secrets").join(more, "row", "left").select(F.col("key").alias(key), "fixed", spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, (*KINDS, SECRET)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of each kind by form, a digest of these spans, and all spans as text."""
    kinds = F.col("fixed")["kind"]
    counts = [
        (F.size("fixed") - F.size(F.array_remove(kinds, at))).cast("bigint").alias(f"n_{kind}") for at, kind in enumerate(KINDS)
    ]
    return find_personal_data(df, key, text).select(
        key, *counts, F.sha2(span_list(F.col("fixed")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans count as one."""
    names = F.array(*(F.lit(f"<{kind.upper()}>") for kind in (*KINDS, SECRET)))
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def within(part: Column, block: Column) -> Column:
        """The masked text of a part that begins at ``from`` and ends with the last span of the block."""

        def add(done: Column, span: Column) -> Column:
            new = F.concat(part["text"].substr(done["at"] - part["from"] + 1, span["start"] - done["at"]), F.get(names, span["kind"]))
            fresh = span["start"] >= done["at"]
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(fresh, F.array_append(done["parts"], new)).otherwise(done["parts"]).alias("parts"))

        return F.array_join(F.aggregate(block, F.struct(part["from"].alias("at"), F.array().cast("array<string>").alias("parts")), add)["parts"], "")

    def add_block(done: Column, block: Column) -> Column:
        end = F.greatest(done["at"], F.array_max(F.transform(block, lambda span: span["end"])))
        part = F.struct(done["at"].alias("from"), text.substr(done["at"] + 1, end - done["at"]).alias("text"))
        return F.struct(end.alias("at"), F.array_append(done["parts"], _with(part, lambda part: within(part, block))).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    finish = lambda done: F.concat(F.array_join(done["parts"], ""), text.substr(done["at"] + 1, F.length(text)))
    return F.aggregate(_with(by_start, _blocks), start, add_block, finish)


def mask_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the personal data in ``text`` replaced by ``<EMAIL>``, ``<IP>``, ``<CARD>``, ``<PHONE>`` or ``<SECRET>``.

    All rows and columns stay, null texts too. No column needs to be unique or
    filled: each row is masked by what is found in its own text.
    """
    row, found = free_name(df, "row"), free_name(df, "found")
    numbered = number_rows(df, row)
    spans = find_personal_data(numbered, row, text).where(F.size("spans") > 0)
    joined = numbered.join(settle(spans.select(row, F.col("spans").alias(found))).hint("merge"), row, "left")
    masked = F.when(F.col(found).isNull(), F.col(text)).otherwise(_masked(F.col(text), F.col(found)))
    return joined.withColumn(text, masked).select(df.columns)
