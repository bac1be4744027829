"""Licence scan with a positional index of rare words.

Licence texts, notices and phrases are templates.  An index lists, for each of their mandatory
words, the templates that hold it and where.  How rare a word is follows from the documents of
the whole corpus.  In each text, the rarest mandatory words of every template that it could hold
are looked up: each of their places in the text, less the place in the template, gives a
position where the template would begin.  Positions that all looked-up words agree on are
candidates, and a candidate is a find when every mandatory key phrase stands there word for word.

A template needs all its mandatory words, so the rarest of them are in every text that holds it,
and no place is missed.  Null and empty texts have no finds, long texts are read whole, repeated
rows give the same finds each, an empty table none, and further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

WORD = rb"[0-9a-z\x80-\xff]+"
# Short phrases and the label of each; every place counts.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices and licence texts by label: the wording, in which the parts between braces are mandatory.
NOTICES = {
    "mit": [
        "{permission is hereby granted free of charge to any person obtaining a copy} of this software and associated documentation files the "
        "software to deal in the software without restriction including without limitation the rights to {use copy modify merge publish "
        "distribute sublicense and or sell copies} of the software and to permit persons to whom the software is furnished to do so subject to "
        "the following conditions the above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the software the software is {provided as is without warranty of any kind}",
        "released under the {mit license}", "{permission is hereby granted free of charge to any person obtaining a copy} of this software and associated documentation files"],
    "apache-2.0": ["licensed under the {apache license version 2 0}"],
    "cc-by-nc": ["licensed under {cc by nc}", "{creative commons attribution noncommercial}"],
    "cc-by-sa": ["licensed under {cc by sa}", "{creative commons attribution sharealike}"],
    "cc0": ["{cc0 1 0} universal", "{creative commons zero}"],
    "gpl-2.0": ["licensed under the gnu {general public license version 2}"],
    "gpl-3.0": ["licensed under the gnu {general public license version 3}"],
    "lgpl": ["gnu {lesser general public license}"],
    "agpl": ["gnu {affero general public license}"],
    "mpl-2.0": ["subject to the terms of the {mozilla public license}"],
    "bsd": [
        "{redistribution and use in source and binary forms} with or without modification are permitted provided that the following conditions "
        "are met {redistributions of source code must retain the above copyright notice} this list of conditions and the following disclaimer",
        "{redistribution and use in source and binary forms} with or without modification are permitted", "released under the {bsd license}"],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the "
        "{above copyright notice and this permission notice appear in all copies}",
        "{permission to use copy modify and or distribute this software} for any purpose with or without fee is hereby granted"],
    "unlicense": ["this is free and unencumbered software released into the {public domain}"],
}


class Template(NamedTuple):
    """Words of a notice, the places that must match, and the label."""

    label: str
    words: tuple[bytes, ...]
    mandatory: tuple[int, ...]
    phrase: bool


def templates() -> list[Template]:
    """All phrases and notices."""
    found = [Template(label, tuple(p.encode().split()), tuple(range(len(p.split()))), True) for p, label in PHRASES.items()]
    for label, notices in NOTICES.items():
        for notice in notices:
            words, mandatory = [], []
            for part, text in enumerate(re.split("[{}]", notice)):  # every other part stands between braces
                mandatory += range(len(words), len(words) + len(text.split())) if part % 2 else []
                words += text.encode().split()
            found.append(Template(label, tuple(words), tuple(mandatory), False))
    return found


def text_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, A-Z as a-z, in UTF-8."""
    return re.findall(WORD, (text or "").encode().lower())


def document_frequencies(docs: DataFrame, text_col: str = "text") -> dict[bytes, int]:
    """In how many documents of the whole corpus each licence word occurs."""
    vocabulary = sorted({w for t in templates() for w in t.words})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for known in totals.keys() & set(text_words(text)):
                    totals[known] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.binary()), pa.array(list(totals.values()), pa.int64())], names=["word", "n"])

    rows = docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r.word): r.n for r in rows}  # one row per licence word


LOOKED_UP = 3  # words of a template that must agree on its position


class Index(NamedTuple):
    """Posting lists: for each mandatory word the numbers of the templates that hold it and its first mandatory place there."""

    templates: list[Template]
    needed: list[int]  # how many different mandatory words each template has
    postings: dict[bytes, dict[int, int]]
    frequencies: dict[bytes, int]
    rarest: frozenset[bytes]  # one word of each template, without which it cannot be there


def _rare_first(words: set[bytes], frequencies: dict[bytes, int]) -> list[bytes]:
    return sorted(words, key=lambda word: (frequencies.get(word, 0), word))


def rare_word_index(frequencies: dict[bytes, int]) -> Index:
    """The positional index of all templates."""
    known, needed, rarest = templates(), [], set()
    postings: dict[bytes, dict[int, int]] = {}
    for no, template in enumerate(known):
        for place in template.mandatory:
            postings.setdefault(template.words[place], {}).setdefault(no, place)
        words = {template.words[place] for place in template.mandatory}
        needed.append(len(words))
        rarest.add(_rare_first(words, frequencies)[0])
    return Index(known, needed, postings, frequencies, frozenset(rarest))


def find_licenses(words: list[bytes], index: Index) -> list[dict]:
    """Every place where a template's mandatory words stand, in the order of the text."""
    if index.rarest.isdisjoint(words):
        return []
    present = _rare_first(index.postings.keys() & set(words), index.frequencies)
    held: dict[int, list[bytes]] = {}
    for word in present:
        for no in index.postings[word]:
            held.setdefault(no, []).append(word)
    possible = {no: rare[:LOOKED_UP] for no, rare in held.items() if len(rare) == index.needed[no]}
    places: dict[bytes, list[int]] = {word: [] for rare in possible.values() for word in rare}
    for at, word in enumerate(words):
        if word in places:
            places[word].append(at)
    found = []
    for no, rare in possible.items():
        template = index.templates[no]
        starts = set.intersection(*[{at - index.postings[word][no] for at in places[word]} for word in rare])
        for start in starts:
            if all(0 <= start + i < len(words) and words[start + i] == template.words[i] for i in template.mandatory):
                fits = sum(0 <= start + i < len(words) and words[start + i] == word for i, word in enumerate(template.words))
                first, last = template.mandatory[0], template.mandatory[-1]
                found.append({"label": template.label, "start": start + first, "length": last - first + 1,
                              "phrase": template.phrase, "share": fits / len(template.words)})
    return sorted(found, key=lambda f: (f["start"], f["label"], f["length"]))


def scan_licenses(docs: DataFrame, frequencies: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, finds): each find has label, start, length, phrase and share.

    ``start`` and ``length`` are the mandatory words of the find, counted from 0; ``phrase`` tells
    short phrases from notices; ``share`` is the part of the template's words that are in place.
    """
    schema = StructType([docs.schema[id_col], StructField("n_words", LongType()), StructField("finds", ArrayType(StructType([
        StructField("label", StringType()), StructField("start", LongType()), StructField("length", LongType()),
        StructField("phrase", BooleanType()), StructField("share", DoubleType())])))])
    index = rare_word_index(frequencies)
    finds_type = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("length", pa.int64()),
                                     ("phrase", pa.bool_()), ("share", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, finds = [], []
            for text in batch.column(1).to_pylist():
                words = text_words(text)
                sizes.append(len(words))
                finds.append(find_licenses(words, index))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(finds, finds_type)], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(scan, schema)
