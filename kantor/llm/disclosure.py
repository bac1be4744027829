"""Removes personal data from texts, and the words that would give it away.

Email addresses, IP addresses, payment cards and phone numbers are found by their form.  Each
value is an entity to protect.  Taking it out is not enough where other words point to it: a
nickname or a street that the corpus holds next to one phone number and hardly anywhere else
still tells whose number it was.  How much a word reveals is estimated over all documents.
With N documents, n(c) of them holding the entity, n(t) the word and n(c,t) the word within
``REACH`` words of the entity, the word tells log(N n(c,t) / (n(c) n(t))) about the entity, of
log(N / n(c)) that there is to know.  A word whose share exceeds the threshold is treated in
every text where it stands near that entity, at all of its places:

* a number is generalised to its first digit and its length, if that form is common enough,
* any other word is removed.

One passage that many documents quote is one observation, so a word must stand near the entity
in ``LEAST_CONTEXTS`` different surroundings before it can reveal anything.

Everything is an expression or join of Spark, without Python in the tasks.  Null counts as
empty, long texts are read whole, repeated rows give the same result each, and an empty table
an empty one.  Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kantor.session import store

REACH = 8
REACH_CHARS = 120
LEAST_CONTEXTS = 3
THRESHOLD = 0.8
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
RUN = 1000  # matches whose positions are summed up at once


class Kind(NamedTuple):
    """One form of personal data: its pattern, a text that every match holds, which matches count, and what names the entity."""

    name: str
    pattern: str
    holds: str
    valid: Callable[[Column], Column]
    entity: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.translate(value, "+ ().-", "")


# Possessive quantifiers keep long runs of one kind of character from being read again and again.
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda value: F.lit(True), F.lower),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", lambda value: value.rlike(rf"^(?:{_BYTE}\.){{3}}{_BYTE}$"), lambda value: value),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", lambda value: F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value)), _digits),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda value: F.length(_digits(value)).between(9, 15), _digits),
]
TERM = "term"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str) -> Column:
    """All matches from left to right, each with the text before it; the last entry holds the rest of the text."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.zip_with(values, F.split(text, pattern, -1), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))


def _places(matches: Column, valid: Callable[[Column], Column]) -> Column:
    """Start and end of the valid matches, in code points."""
    def size(match: Column) -> Column:
        return F.char_length(match["gap"]) + F.coalesce(F.char_length(match["value"]), F.lit(0))

    def place(state: Column, match: Column) -> Column:
        end = state["at"] + size(match)
        found = F.array(F.struct((end - F.char_length(match["value"])).alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(match["value"].isNotNull() & valid(match["value"]), F.concat(state["found"], found)).otherwise(
            state["found"]).alias("found"))

    def in_runs(runs: Column) -> Column:
        sizes = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda total, match: total + size(match)))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda found, n: F.concat(found, F.array(F.element_at(found, -1) + n)))
        none = F.array().cast("array<struct<start:int,end:int>>")
        return _let(starts, lambda before: F.flatten(F.transform(runs, lambda run, i: F.aggregate(
            run, F.struct(before[i].alias("at"), none.alias("found")), place, lambda state: state["found"]))))

    return _let(matches, lambda all_: _let(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / RUN).cast("int")), lambda i: F.slice(all_, i * RUN + 1, F.lit(RUN))), in_runs))


def personal_spans(text: Column, kind: Kind) -> Column:
    """Start and end, in code points, of one kind of personal data."""
    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.when(F.contains(text, F.lit(kind.holds)), _places(_matches(text, kind.pattern), kind.valid)).otherwise(none)


def _replace(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """The text with every match exchanged for a text that follows from it."""
    return F.array_join(F.transform(_matches(text, pattern), lambda match: F.concat(
        match["gap"], F.when(match["value"].isNull(), "").otherwise(new(match["value"])))), "")


def _replace_personal(text: Column, new: Callable[[Kind, Column], Column]) -> Column:
    def one(text: Column, kind: Kind) -> Column:
        return _let(text, lambda whole: F.when(F.contains(whole, F.lit(kind.holds)), _replace(
            whole, kind.pattern, lambda value: F.when(kind.valid(value), new(kind, value)).otherwise(value))).otherwise(whole))

    return reduce(one, KINDS, text)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _near(gap: Column, after: bool) -> Column:
    """The whole words of a gap that lie within reach of its end, or of its start."""
    cut = F.substring(gap, 1, REACH_CHARS) if after else F.right(gap, F.lit(REACH_CHARS))
    whole = F.regexp_replace(cut, f"{WORD}$" if after else f"^{WORD}", "")
    return _let(_words(F.when(F.char_length(gap) > REACH_CHARS, whole).otherwise(cut)), lambda words: F.slice(
        words, F.lit(1) if after else F.greatest(F.size(words) - REACH + 1, F.lit(1)), F.lit(REACH)))


def _observations(text: Column) -> Column:
    """What a text tells about entities, each once: 'entity', 'entity word' and 'entity word surroundings'."""
    def of_kind(kind: Kind) -> Column:
        def around(matches: Column) -> Column:
            pairs = F.zip_with(matches, F.slice(matches, F.lit(2), F.size(matches)), lambda match, following: F.struct(
                match["value"].alias("value"), match["gap"].alias("gap"), following["gap"].alias("rest")))
            valid = F.filter(pairs, lambda m: m["value"].isNotNull() & kind.valid(m["value"]))
            return F.flatten(F.transform(valid, lambda m: _let(F.struct(
                F.concat(F.lit(f"{kind.name}:"), kind.entity(m["value"])).alias("entity"), _near(m["gap"], False).alias("before"),
                _near(m["rest"], True).alias("after")), observe)))

        none = F.array().cast("array<string>")
        return F.when(F.contains(text, F.lit(kind.holds)), _let(_matches(text, kind.pattern), around)).otherwise(none)

    def observe(mention: Column) -> Column:
        surroundings = F.hex(F.xxhash64(F.slice(F.reverse(mention["before"]), 1, 2), F.slice(mention["after"], 1, 2)))
        pairs = F.transform(F.concat(mention["before"], mention["after"]), lambda word: F.concat_ws(" ", mention["entity"], word))
        return F.concat(F.array(mention["entity"]), pairs, F.transform(pairs, lambda pair: F.concat_ws(" ", pair, surroundings)))

    return F.array_distinct(F.concat(*[of_kind(kind) for kind in KINDS]))


def general_form(word: Column) -> Column:
    """The first digit of a number and its length; null for words that are no numbers."""
    return F.when(word.rlike("^[0-9]{2,}$"), F.concat(F.substring(word, 1, 1), F.regexp_replace(F.substring(word, 2, 1 << 30), "[0-9]", "#")))


def revealing_words(docs: DataFrame, observed: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(pair, word, general): the words that reveal an entity, and the general form that does not, if there is one.

    ``docs`` has a column text; ``observed`` has one row per document and observation.
    """
    seen = observed.groupBy("seen").agg(F.count(F.lit(1)).alias("n"))
    parts = F.split("seen", " ")
    seen = store(seen.select(F.get(parts, F.lit(0)).alias("entity"), F.get(parts, F.lit(1)).alias("word"), F.get(parts, F.lit(2)).alias("surroundings"), "n"), "observations")
    entities = seen.where("word is null").select("entity", F.col("n").alias("n_entity"))
    pairs = seen.where("word is not null").groupBy("entity", "word").agg(
        F.max(F.when(F.col("surroundings").isNull(), F.col("n"))).alias("n_both"), F.count("surroundings").alias("n_contexts"))
    pairs = store(pairs.where(F.col("n_contexts") >= LEAST_CONTEXTS).join(entities, "entity"), "frequent-pairs")
    words = docs.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    words = words.where(F.col("n_word") >= 1)
    numbers = words.withColumn("general", general_form(F.col("word"))).where("general is not null").groupBy("general").agg(
        F.sum("n_word").alias("n_general"))
    total = F.lit(float(docs.count()))

    def share(n: str) -> Column:
        return F.log(total * F.col("n_both") / (F.col("n_entity") * F.col(n))) / F.log(total / F.col("n_entity"))

    revealing = pairs.join(words, "word").where((F.col("n_entity") < total) & (share("n_word") > threshold))
    revealing = revealing.withColumn("general", general_form(F.col("word"))).join(numbers, "general", "left")
    return revealing.select(F.concat_ws(" ", "entity", "word").alias("pair"), "word", F.when(share("n_general") <= threshold, F.col("general")).alias("general"))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """(id, email, ip, card, phone, term, clean_text) of every document.

    The middle columns list start and end of what was found, in code points; ``term`` holds the revealing words.
    In ``clean_text`` personal data is replaced by its kind in angle brackets.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    key = F.md5("text")  # equal texts have equal results
    observed = store(texts.select(key.alias("key"), _observations(F.col("text")).alias("seen")).where(F.size("seen") > 0), "personal-data")
    observed = observed.select("key", F.explode("seen").alias("seen"))
    revealing = store(revealing_words(texts, observed, threshold), "revealing-words")
    found = observed.join(revealing, observed["seen"] == revealing["pair"]).groupBy("key").agg(
        F.map_from_entries(F.collect_set(F.struct("word", F.coalesce("general", F.lit(""))))).alias("words"))
    found = store(found, "revealed-texts")
    rows = texts.withColumn("key", key).join(found, "key", "left")
    text, words = F.col("text"), F.col("words")
    hidden = _replace_personal(text, lambda kind, value: F.repeat(F.lit(" "), F.char_length(value)))
    terms = F.when(words.isNotNull(), _places(_matches(hidden, WORD), lambda value: F.map_contains_key(words, F.lower(value))))
    cleaned = _replace_personal(text, lambda kind, value: F.lit(f"<{kind.name}>"))
    cleaned = F.when(words.isNull(), cleaned).otherwise(_replace(
        cleaned, rf"(?<![<0-9A-Za-z\x{{80}}-\x{{10FFFF}}]){WORD}", lambda value: F.coalesce(words[F.lower(value)], value)))
    return rows.select(
        F.col("id").alias(id_col), *[personal_spans(text, kind).alias(kind.name) for kind in KINDS],
        F.coalesce(terms, F.array().cast("array<struct<start:int,end:int>>")).alias(TERM), cleaned.alias("clean_text"))


def span_list(*kinds: str) -> Column:
    """The spans of some kinds as kind:start:end, by start and then by kind as listed, joined by commas."""
    def numbered(at: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(at).alias("kind"), s["end"].alias("end")))

    spans = F.array_sort(F.concat(*[numbered(at, kind) for at, kind in enumerate(kinds)]))
    names = F.array(*[F.lit(kind) for kind in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
