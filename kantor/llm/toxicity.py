"""Toxicity scores from a small bidirectional gated recurrent network, written in numpy.

A text is read in overlapping windows of words.  Each word enters as its own embedding,
zero for words not known from training, and the mean embedding of its letter trigrams, so
unseen forms of known words still count.  A gated recurrent layer reads the window in both
directions, attention pools its states, and the highest window decides the text.

Labels mark whole texts, of which only some words may be toxic.  The training windows of a
text are therefore those whose words are most typical of toxic texts, which teaches the
network the marks of toxic ones and the worst look-alikes among the clean.  After some
updates the network itself chooses the window of each text that it scores highest.  Half of
the toxic examples are clean windows with the most typical word of a toxic text put in, so
that the word counts in any surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from kantor.llm.words import letter_trigrams, spread, text_slices, word_hashes, word_spans

WINDOW, STRIDE = 24, 12
SIZE = 8  # of each embedding and of the state in each direction
TRIGRAMS = 4096
WINDOWS_AT_ONCE = 1536
KNOWN_IN = 3  # training texts that must hold a word before it gets an embedding
UPDATES, BATCH, RATE, DECAY = 400, 160, 0.01, 0.002
CHOOSE_AGAIN = 80  # updates after which the training windows are chosen by the network itself
UNTRAINED_SCORE = 0.0
Weights = dict[str, np.ndarray]


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of every window; a text without words has one empty window."""
    lengths = np.diff(bounds)
    n = 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(lengths)), n)
    first = bounds[text] + STRIDE * spread(np.zeros(len(n), np.int64), n)
    return first, np.minimum(WINDOW, bounds[text + 1] - first), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run_layer(projected: np.ndarray, mask: np.ndarray, recurrent: np.ndarray, reverse: bool, keep: list | None = None) -> np.ndarray:
    """States (steps, windows, SIZE) of one direction; ``keep`` gets what the gradient needs."""
    steps, n, _ = projected.shape
    out, state = np.zeros((steps, n, SIZE), np.float32), np.zeros((n, SIZE), np.float32)
    for t in range(steps)[::-1 if reverse else 1]:
        inner = state @ recurrent
        gates = _sigmoid(projected[t, :, :2 * SIZE] + inner[:, :2 * SIZE])
        update, reset = gates[:, :SIZE], gates[:, SIZE:]
        new = np.tanh(projected[t, :, 2 * SIZE:] + reset * inner[:, 2 * SIZE:])
        change = (1 - update) * mask[t]
        if keep is not None:
            keep.append((t, state, update, reset, new, inner[:, 2 * SIZE:]))
        state = state + change * (new - state)
        out[t] = state
    return out


def _layer_gradient(keep: list, outer: np.ndarray, mask: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of the recurrent weights."""
    projected = np.zeros((*outer.shape[:2], 3 * SIZE), np.float32)
    weights, back = np.zeros_like(recurrent), np.zeros(outer.shape[1:], np.float32)
    for t, state, update, reset, new, inner in reversed(keep):
        back = back + outer[t]
        change = (1 - update) * mask[t]
        d_new = back * change * (1 - new ** 2)
        d_update = -back * mask[t] * (new - state) * update * (1 - update)
        d_reset = d_new * inner * reset * (1 - reset)
        projected[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
        d_inner = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        weights += state.T @ d_inner
        back = back * (1 - change) + d_inner @ recurrent.T
    return projected, weights


def forward(weights: Weights, inputs: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Logit of each window from its projected inputs (steps, windows, both directions)."""
    parts = []
    for side, reverse in (("ahead", False), ("back", True)):
        own = inputs[:, :, 3 * SIZE * reverse:3 * SIZE * (1 + reverse)]
        parts.append(run_layer(own, mask, weights[side], reverse, keep.setdefault(side, []) if keep is not None else None))
    states = np.concatenate(parts, axis=2)
    focus = np.exp(np.clip(states @ weights["attention"], -30, 30)) * mask[:, :, 0]
    focus /= np.maximum(focus.sum(axis=0), 1e-9)
    pooled = (focus[:, :, None] * states).sum(axis=0)
    if keep is not None:
        keep.update(states=states, focus=focus, pooled=pooled)
    return pooled @ weights["out"] + weights["bias"]


def gradient(weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradients of the mean logistic loss by weight, and by projected input."""
    keep: dict = {}
    wrong = (_sigmoid(forward(weights, inputs, mask, keep)) - labels).astype(np.float32) / len(labels)
    states, focus, pooled = keep["states"], keep["focus"], keep["pooled"]
    d_pooled = wrong[:, None] * weights["out"]
    d_score = focus * ((states - pooled) * d_pooled).sum(axis=2)
    d_states = focus[:, :, None] * d_pooled + d_score[:, :, None] * weights["attention"]
    ahead, d_ahead = _layer_gradient(keep["ahead"], d_states[:, :, :SIZE], mask, weights["ahead"])
    back, d_back = _layer_gradient(keep["back"], d_states[:, :, SIZE:], mask, weights["back"])
    found = {"ahead": d_ahead, "back": d_back, "out": pooled.T @ wrong, "bias": wrong.sum(keepdims=True),
             "attention": np.einsum("tn,tni->i", d_score, states)}
    return found, np.concatenate([ahead, back], axis=2)


class Words:
    """The distinct words of a slice of texts and their inputs to the network."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray):
        first, last, self.bounds = word_spans(codes, starts)
        self.hashes, where, self.index = np.unique(word_hashes(codes, first, last), return_index=True, return_inverse=True)
        grams, self.n_grams = letter_trigrams(codes, first[where], last[where])
        self.grams = (grams % np.uint64(TRIGRAMS)).astype(np.int64)

    def embed(self, weights: Weights, known: np.ndarray) -> np.ndarray:
        """Own embedding next to the mean of the trigrams'."""
        if not len(self.hashes):
            return np.zeros((0, 2 * SIZE), np.float32)
        sums = np.add.reduceat(weights["trigrams"][self.grams], np.cumsum(self.n_grams) - self.n_grams)
        return np.hstack([weights["words"][lookup(known, self.hashes)], sums / self.n_grams[:, None]]).astype(np.float32)


def lookup(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The number of each known word; those not known get 0."""
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at + 1, 0)


def _steps(first: np.ndarray, length: np.ndarray, index: np.ndarray, empty: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word at each step of each window, and 1 where there is one."""
    steps = np.arange(WINDOW)[:, None]
    inside = steps < length
    padded = np.append(index, empty)
    return np.where(inside, padded[np.minimum(first + steps, len(index))], empty), inside[:, :, None].astype(np.float32)


def train(texts: list[str], labels: np.ndarray, seed: int = 3) -> tuple[Weights, np.ndarray]:
    """Weights and the sorted hashes of the known words, from texts and their 0/1 labels."""
    (codes, starts), = text_slices(pa.array(texts, pa.large_string()), 1 << 40)
    words, rng = Words(codes, starts), np.random.default_rng(seed)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    seen = np.unique(owner * len(words.hashes) + words.index)  # each word once a text
    text, word = seen // max(len(words.hashes), 1), seen % max(len(words.hashes), 1)
    toxic = np.bincount(word, labels[text], len(words.hashes))
    clean = np.bincount(word, 1 - labels[text], len(words.hashes))
    expected = (clean + 0.5) / ((1 - labels).sum() + 1) * labels.sum()
    lean = (toxic - expected) / np.sqrt(expected + 1)  # how far a word is from as common in toxic texts as in clean ones
    known = words.hashes[toxic + clean >= KNOWN_IN]
    first, length, text = windows(words.bounds)
    leaning = np.full(len(first), -np.inf)
    full = np.flatnonzero(length)
    if len(full):
        each = lean[words.index[spread(first[full], length[full])]]
        leaning[full] = np.maximum.reduceat(each, np.cumsum(length[full]) - length[full])

    def start(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    weights = {
        "words": 0.1 * rng.standard_normal((len(known) + 1, SIZE)).astype(np.float32), "trigrams": 0.1 * rng.standard_normal((TRIGRAMS, SIZE)).astype(np.float32),
        "inputs": start(2 * SIZE, 6 * SIZE), "input_bias": np.zeros(6 * SIZE, np.float32), "ahead": start(SIZE, 3 * SIZE), "back": start(SIZE, 3 * SIZE),
        "attention": start(2 * SIZE), "out": start(2 * SIZE), "bias": np.zeros(1, np.float32),
    }
    weights["words"][0] = 0
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    number = lookup(known, words.hashes)
    by_lean = np.lexsort((-lean[words.index], owner))
    mark = np.full(len(texts), -1)  # the word of each text that is most typical of toxic ones
    mark[owner[by_lean][::-1]] = words.index[by_lean][::-1]
    gram_ends = np.cumsum(words.n_grams)
    for update in range(1, UPDATES + 1):
        if update % CHOOSE_AGAIN == 1:
            if update > 1:
                leaning = window_logits(weights, known, words, first, length)
            order = np.lexsort((-leaning, text))
            chosen = order[np.flatnonzero(np.diff(text[order], prepend=-1))]  # the highest window of each text
            sides = [chosen[labels[text[chosen]] == label] for label in (0, 1)]
        batch = np.concatenate([rng.choice(side, BATCH * share // 4) for side, share in zip(sides, (3, 1), strict=True)])
        length_now = length[batch]
        length_now[:2] = 0  # empty windows are clean
        steps, mask = _steps(first[batch], length_now, words.index, len(words.hashes))
        for column in np.flatnonzero((labels[text[batch]] == 1) & (mark[text[batch]] >= 0))[::2]:
            clean_one, place = rng.integers(2, BATCH // 2), rng.integers(WINDOW)
            steps[:, column], mask[:, column] = steps[:, clean_one], mask[:, clean_one]
            steps[place, column], mask[place, column] = mark[text[batch[column]]], 1
        used, at = np.unique(steps, return_inverse=True)
        real = used[used < len(words.hashes)]
        grams = words.grams[spread(gram_ends[real] - words.n_grams[real], words.n_grams[real])]
        part = np.repeat(1 / words.n_grams[real], words.n_grams[real]).astype(np.float32)[:, None]
        of = np.repeat(np.arange(len(real)), words.n_grams[real])
        embedded = np.zeros((len(used), 2 * SIZE), np.float32)
        embedded[:len(real), :SIZE] = weights["words"][number[real]]
        np.add.at(embedded[:, SIZE:], of, weights["trigrams"][grams] * part)
        inputs = (embedded @ weights["inputs"] + weights["input_bias"])[at.reshape(steps.shape)]
        found, d_inputs = gradient(weights, inputs, mask, labels[text[batch]])
        d_used = np.zeros((len(used), 6 * SIZE), np.float32)
        np.add.at(d_used, at.ravel(), d_inputs.reshape(-1, 6 * SIZE))
        d_embedded = d_used @ weights["inputs"].T
        found |= {"inputs": embedded.T @ d_used, "input_bias": d_used.sum(axis=0),
                  "words": np.zeros_like(weights["words"]), "trigrams": np.zeros_like(weights["trigrams"])}
        np.add.at(found["words"], number[real], d_embedded[:len(real), :SIZE])
        np.add.at(found["trigrams"], grams, d_embedded[of, SIZE:] * part)
        found["words"][0] = 0
        for name, slope in found.items():  # Adam
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            weights[name] *= 1 - DECAY
            weights[name] -= RATE * mean / (1 - 0.9 ** update) / (np.sqrt(square / (1 - 0.999 ** update)) + 1e-6)
    return weights, known


def window_logits(weights: Weights, known: np.ndarray, words: Words, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    table = words.embed(weights, known) @ weights["inputs"] + weights["input_bias"]
    table = np.vstack([table, np.zeros((1, 6 * SIZE), np.float32)])
    logits = np.zeros(len(first))
    for at in range(0, len(first), WINDOWS_AT_ONCE):
        part = slice(at, at + WINDOWS_AT_ONCE)
        steps, mask = _steps(first[part], length[part], words.index, len(table) - 1)
        logits[part] = forward(weights, table[steps], mask)
    return logits


def score_texts(weights: Weights, known: np.ndarray, texts: pa.Array) -> np.ndarray:
    """The highest window score of each text."""
    out = []
    for codes, starts in text_slices(texts):
        words = Words(codes, starts)
        first, length, text = windows(words.bounds)
        logits = window_logits(weights, known, words, first, length)
        out.append(_sigmoid(np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(starts) - 1)))))
    return np.concatenate(out) if out else np.zeros(0)


def learn_toxicity(docs: DataFrame, labels: DataFrame, texts_per_label: int = 2000, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> tuple[Weights, np.ndarray] | None:
    """A network trained on at most ``texts_per_label`` labelled texts of each label.

    The texts are those whose ids have the smallest hashes; rows without label are passed over.
    One task trains on this bounded sample, and only the network comes back.  Without texts of
    both labels there is nothing to tell apart, and no network.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias("_label"))
    known = docs.select(id_col).join(marked, id_col).distinct()
    chosen = [known.where(F.col("_label") == label).orderBy(F.xxhash64(id_col), id_col).limit(texts_per_label) for label in (0, 1)]
    # The chosen ids are few by the given bound; their texts alone travel.
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen[0].unionByName(chosen[1])), id_col)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
        if len({label for _, label in rows}) < 2:
            return
        weights, known = train([text or "" for text, _ in rows], np.array([label for _, label in rows], np.float32))
        found = weights | {"known": known}
        yield pa.RecordBatch.from_arrays([
            pa.array(list(found)), pa.array([str(a.dtype) for a in found.values()]), pa.array([list(a.shape) for a in found.values()], pa.list_(pa.int64())),
            pa.array([a.tobytes() for a in found.values()], pa.binary()),
        ], names=["name", "kind", "shape", "data"])

    one_task = sample.repartition(1).sortWithinPartitions(id_col, text_col).select(text_col, F.col("_label").cast("int"))
    rows = one_task.mapInArrow(fit, "name string, kind string, shape array<long>, data binary").collect()  # the network, some MB
    if not rows:
        return None
    found = {r.name: np.frombuffer(r.data, r.kind).reshape(r.shape) for r in rows}
    known = found.pop("known")
    return found, known


def score_toxicity(docs: DataFrame, model: tuple[Weights, np.ndarray] | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row, from 0 (clean) to 1 (toxic); null counts as empty.

    Without a network every score is ``UNTRAINED_SCORE``, which marks no text.
    """
    if model is None:
        return docs.select(id_col, F.lit(UNTRAINED_SCORE).alias("score"))
    schema = StructType([docs.schema[id_col], StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(*model, batch.column(1)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(score, schema)
