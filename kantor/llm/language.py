"""Language identification by rank order of letter n-grams.

Each language has a profile: its most frequent n-grams of one to three letters, in order.
A text's own n-grams are ranked the same way, and its distance to a profile sums how far
each of them is out of place; an n-gram that the profile lacks counts as far as can be.
The nearest profile names the language.  N-grams that no profile holds shift all distances
alike; they do not change the name, but lower the score of texts in other languages.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from kantor.llm.words import text_slices

PROFILE_SIZE = 300
UNKNOWN = "und"
LETTER = r"\p{L}"
CACHE_ENTRIES = 400_000
LEARN_BYTES = 16 << 20
PREDICT_BYTES = 3 << 20
COUNTS_AT_ONCE = 4 << 20  # texts times n-grams, whatever the number of languages


def ngrams(word: str) -> list[str]:
    """All runs of one to three letters of a word, whose ends are marked; a mark alone is none."""
    marked = f"_{word}_"
    return [*word, *(marked[i:i + n] for n in (2, 3) for i in range(len(marked) - n + 1))]


def learn_profiles(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, list[str]]:
    """The ``PROFILE_SIZE`` most frequent n-grams of each language, counted over all labelled texts.

    Rows without language are passed over.  Equal counts go by the n-gram's text.
    """
    counts = (
        labelled.where(F.col(lang_col).isNotNull()).select(lang_col, text_col)
        .mapInArrow(_count_ngrams, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[str]] = {}
    for row in counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE_SIZE).orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify_languages(docs: DataFrame, profiles: dict[str, list[str]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row.

    ``score`` is 1 for a text in perfect order and 0 for one that shares no n-gram with any
    profile.  Null texts, texts without a letter and all texts when nothing was learned
    get ``und`` and 0.  Of equally near languages the first by name is taken.
    """
    names = sorted(profiles)
    grams = sorted({g for p in profiles.values() for g in p})
    number = {g: i for i, g in enumerate(grams)}
    ranks = np.full((len(names), len(grams)), -1, np.int32)
    for row, name in enumerate(names):
        ranks[row, [number[g] for g in profiles[name]]] = np.arange(len(profiles[name]))
    schema = StructType([docs.schema[id_col], StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[bytes, bytes]] = {}
        others: dict[str, int] = {}
        for batch in batches:
            best, score = [], []
            for codes, starts in text_slices(pc.utf8_lower(batch.column(1).cast(pa.large_string())), PREDICT_BYTES, max(1, COUNTS_AT_ONCE // len(grams))):
                if max(len(known), len(others)) > CACHE_ENTRIES:
                    known.clear()
                    others.clear()
                distance = _distances(*_counts(codes, starts, number, known, others), ranks)
                best.append(distance.argmin(axis=1))
                score.append(1 - distance.min(axis=1))
            nearest = np.concatenate(best) if best else np.zeros(0, np.int64)
            scores = np.concatenate(score) if score else np.zeros(0)
            named = np.array([*names, UNKNOWN], object)[nearest]
            wordless = ~pc.match_substring_regex(batch.column(1), LETTER).fill_null(False).to_numpy(zero_copy_only=False)
            named[wordless], scores[wordless] = UNKNOWN, 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(named, pa.string()), pa.array(scores)], names=schema.names)

    if not names:
        return docs.select(id_col, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select(id_col, text_col).mapInArrow(identify, schema)


def _word_runs(codes: np.ndarray, starts: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The bytes cut into words and what stands between them, and the number of runs before each text."""
    letter = (codes >= 0x80) | ((codes >= 97) & (codes < 123))
    cut = np.ones(len(codes) + 1, bool)
    cut[1:-1] = letter[1:] != letter[:-1]
    cut[starts] = True
    bounds = np.flatnonzero(cut)
    runs = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(codes)])
    return runs.dictionary_encode(), np.searchsorted(bounds, starts)


def _run_ngrams(run: bytes) -> list[str]:
    """The n-grams of a run of bytes; signs beyond ASCII that are no letters separate words."""
    if not (run[:1] >= b"\x80" or b"a" <= run[:1] <= b"z"):
        return []
    text = run.decode()
    if not text.isalpha():
        text = "".join(c if c.isalpha() or unicodedata.category(c)[0] == "M" else " " for c in text)
    return [gram for word in text.split() for gram in ngrams(word)]


def _counts(codes: np.ndarray, starts: np.ndarray, number: dict[str, int], known: dict[bytes, tuple[bytes, bytes]],
            others: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each text has each n-gram of the profiles; text and count of every other n-gram."""
    n_texts, width = len(starts) - 1, len(number)
    if not len(codes):
        return np.zeros((n_texts, width), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs, before = _word_runs(codes, starts)
    distinct = runs.dictionary.to_pylist()
    for run in distinct:
        if run not in known:
            grams = _run_ngrams(run)
            found = [number[g] for g in grams if g in number]
            rest = [others.setdefault(g, len(others)) for g in grams if g not in number]
            known[run] = np.array(found, "<u4").tobytes(), np.array(rest, "<u4").tobytes()

    def keys(part: int, width: int) -> np.ndarray:
        """text * width + number for every n-gram."""
        grams = pa.array([known[r][part] for r in distinct], pa.large_binary()).take(runs.indices)
        ends = np.frombuffer(grams.buffers()[1], np.int64)[:len(grams) + 1][before] // 4
        out = np.repeat(np.arange(n_texts) * width, np.diff(ends))
        out += np.frombuffer(grams.buffers()[2] or b"", "<u4", int(ends[-1]))
        return out

    counts = np.bincount(keys(0, width), minlength=n_texts * width).reshape(n_texts, width)
    rest = keys(1, len(others))
    rest.sort()
    first = np.flatnonzero(np.diff(rest, prepend=-1))
    return counts, rest[first] // max(len(others), 1), np.diff(first, append=len(rest))


def _distances(counts: np.ndarray, other_text: np.ndarray, other_count: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Mean out-of-place distance of each text to each profile, from 0 to 1.

    Of equally frequent n-grams of a text, those that a profile holds come first.
    """
    top = np.argsort(-counts, axis=1, kind="stable")[:, :PROFILE_SIZE]
    times = np.take_along_axis(counts, top, axis=1)
    text, most = np.arange(len(counts))[:, None], int(max(counts.max(initial=0), other_count.max(initial=0))) + 1
    order = np.sort(other_text * most + most - 1 - other_count)  # by text, the most frequent first
    begin = np.searchsorted(order, text * most)
    own = np.arange(top.shape[1]) + np.searchsorted(order, text * most + most - 1 - times) - begin
    present = (times > 0) & (own < PROFILE_SIZE)
    total = np.minimum((counts > 0).sum(axis=1) + np.bincount(other_text, minlength=len(counts)), PROFILE_SIZE)
    foreign = (total - present.sum(axis=1)) * PROFILE_SIZE
    out = np.ones((len(counts), len(ranks)))
    for language, rank in enumerate(ranks):
        theirs = rank[top]
        away = np.where(theirs < 0, PROFILE_SIZE, np.abs(theirs - own)) * present
        np.divide(away.sum(axis=1) + foreign, total * PROFILE_SIZE, out=out[:, language], where=total > 0)
    return out


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.utf8_lower(batch.column(1).cast(pa.large_string()))
        for lang in pc.unique(batch.column(0)).to_pylist():
            grams: Counter[str] = Counter()
            for codes, starts in text_slices(texts.filter(pc.equal(batch.column(0), lang)), LEARN_BYTES):
                if len(codes):
                    runs, _ = _word_runs(codes, starts)
                    times = np.bincount(runs.indices.to_numpy()).tolist()
                    for run, n in zip(runs.dictionary.to_pylist(), times, strict=True):
                        for gram in _run_ngrams(run):
                            grams[gram] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(list(grams), pa.string()), pa.array(list(grams.values()), pa.int64())],
                names=["lang", "gram", "n"])
