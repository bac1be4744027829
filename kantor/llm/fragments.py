"""Fast, exact tokenization by cutting texts where no token can reach across.

A text is cut into fragments at places that are certain token boundaries, each
distinct fragment is encoded once, and the ids of the fragments are concatenated.  The
result equals encoding the whole text with the ``tokenizers`` library.

Two tables of allowed cuts exist, indexed by the byte before and the byte after:

* ``forced_cuts`` for byte-level vocabularies: a pair of bytes that occurs inside no
  token of the vocabulary can never be merged.  A cut must also leave the split
  pattern of the tokenizer unaffected, so it never separates white space from the
  word after it, never falls inside a character, and stands before an apostrophe only
  where a letter or digit precedes it.
* ``word_cuts`` for vocabularies with word ends, which drop white space: words end at
  white space and between ASCII letters or digits and ASCII punctuation.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

ASCII_SPACE = [9, 10, 11, 12, 13, 32]
ASCII_SPACES = "\t\n\v\f\r "
APOSTROPHE = 0x27
LATIN_1_END = "\xff"
WORD_END = "</w>"
# The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_ENTRIES = 600_000
SLICE_BYTES = 8 << 20


def read_tokenizer(tokenizer_dir: str | None, name: str) -> str:
    """The JSON text of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies print for each byte, and its byte.

    Printable bytes of Latin-1 stand for themselves, the others for code points from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary, by id."""
    spec = json.loads(tokenizer_json)
    alphabet = byte_alphabet()
    table = {i: bytes(alphabet[c] for c in token) for token, i in spec["model"]["vocab"].items()
             if all(c in alphabet for c in token)}
    table |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [table.get(i, b"") for i in range(max(table) + 1)]


def _is_alnum() -> np.ndarray:
    return np.array([chr(b).isalnum() and b < 128 for b in range(256)])


def forced_cuts(tokenizer_json: str) -> np.ndarray:
    """256 x 256 table: True where a byte-level vocabulary certainly has a token boundary."""
    inside = np.zeros((256, 256), bool)
    for token in token_bytes(tokenizer_json):
        codes = np.frombuffer(token, np.uint8)
        inside[codes[:-1], codes[1:]] = True
    cuts = ~inside
    space = np.isin(np.arange(256), ASCII_SPACE)
    # The last byte of a character beyond ASCII may end a white-space character.
    unsure = space | (np.arange(256) >= 0x80)
    cuts[np.ix_(unsure, ~space)] = False
    cuts[:, 0x80:0xC0] = False
    cuts[~_is_alnum(), APOSTROPHE] = False
    return cuts


def word_cuts() -> np.ndarray:
    """256 x 256 table: True where a vocabulary with word ends certainly has a word boundary."""
    alnum, codes = _is_alnum(), np.arange(256)
    mark = (codes > 32) & (codes < 127) & ~alnum & (codes != APOSTROPHE)
    cuts = np.zeros((256, 256), bool)
    cuts[:, ASCII_SPACE] = True
    cuts[np.ix_(alnum, mark)] = True
    cuts[np.ix_(mark, alnum)] = True
    return cuts


class FragmentEncoder:
    """Encodes columns of texts and remembers the ids of fragments it has seen.

    Memory is bounded: texts are taken in slices of about ``SLICE_BYTES``, and the
    remembered fragments are forgotten when they reach ``CACHE_ENTRIES``.  Neither changes
    a result.
    """

    def __init__(self, tokenizer_json: str, cuts: np.ndarray, encode_new: Callable[[list[bytes]], list[bytes]]):
        from tokenizers import Tokenizer

        self._encode_new = encode_new
        self._cuts = cuts.ravel()
        added = Tokenizer.from_str(tokenizer_json).get_added_tokens_decoder()
        self._added = [t.content.encode() for t in added.values()]
        self._seen: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers; null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        out: list[bytes] = []
        while len(out) < len(texts):
            done = len(out)
            upto = max(done + 1, int(np.searchsorted(starts, starts[done] + SLICE_BYTES, "right")) - 1)
            raw = data[int(starts[done]):int(starts[upto])] if data else b""
            out += self._encode_slice(raw, starts[done:upto + 1] - starts[done])
        return out

    def _encode_slice(self, data: pa.Buffer, starts: np.ndarray) -> list[bytes]:
        if not starts[-1]:
            return [b""] * (len(starts) - 1)
        codes = np.frombuffer(data, np.uint8)
        cut = np.zeros(len(codes) + 1, bool)
        cut[1:-1] = self._cuts[(codes[:-1].astype(np.uint16) << 8) | codes[1:]]
        self._isolate_added_tokens(data.to_pybytes(), cut)
        cut[starts] = True
        bounds = np.flatnonzero(cut)
        fragments = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), data])
        distinct = fragments.dictionary_encode()
        ids = pa.array(self._ids(distinct.dictionary.to_pylist()), pa.large_binary()).take(distinct.indices)
        _, offsets, joined = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[np.searchsorted(bounds, starts)].tolist()
        joined = joined.to_pybytes() if joined else b""
        return [joined[a:b] for a, b in zip(ends, ends[1:], strict=False)]

    def _isolate_added_tokens(self, raw: bytes, cut: np.ndarray) -> None:
        """The tokenizer takes these strings as tokens wherever they stand in a text."""
        for token in self._added:
            at = raw.find(token)
            while at >= 0:
                cut[at + 1:at + len(token)] = False
                cut[[at, at + len(token)]] = True
                at = raw.find(token, at + len(token))

    def _ids(self, fragments: list[bytes]) -> list[bytes]:
        if len(self._seen) > CACHE_ENTRIES:
            self._seen.clear()
        new = [f for f in fragments if f not in self._seen]
        self._seen.update(zip(new, self._encode_new(new), strict=True))
        return [self._seen[f] for f in fragments]


def _packed(ids) -> bytes:
    return array("I", ids).tobytes()


def _whole(tokenizer_json: str) -> Callable[[list[bytes]], list[bytes]]:
    """Encodes fragments with the tokenizers library itself."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda fragments: [_packed(tokenizer.encode(f.decode(), add_special_tokens=False).ids) for f in fragments]


def byte_level_encoder(tokenizer_json: str) -> FragmentEncoder:
    """Encoder for a byte-level vocabulary whose ids follow the order of its merges.

    New fragments go through tiktoken, which holds the same vocabulary as ranks and is
    several times faster on short strings; fragments with added tokens go through tokenizers.
    """
    import tiktoken

    added = {t["id"]: t["content"].encode() for t in json.loads(tokenizer_json)["added_tokens"]}
    ranks = {token: i for i, token in enumerate(token_bytes(tokenizer_json)) if i not in added}
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    whole, special = _whole(tokenizer_json), set(added.values())

    def encode_new(fragments: list[bytes]) -> list[bytes]:
        return [whole([f])[0] if f in special else _packed(fast.encode_ordinary(f.decode())) for f in fragments]

    return FragmentEncoder(tokenizer_json, forced_cuts(tokenizer_json), encode_new)


def word_encoder(tokenizer_json: str) -> FragmentEncoder:
    """Encoder for a lower-casing vocabulary with word ends whose ids follow the order of its merges.

    New words of Latin letters are encoded together by tiktoken, with a line feed as word
    end: the vocabulary drops white space, so no other line feed can occur.  Fragments with
    any other character go through the tokenizers library.
    """
    import tiktoken

    alphabet, ranks = byte_alphabet(), {}
    for token, i in json.loads(tokenizer_json)["model"]["vocab"].items():
        ends = token.endswith(WORD_END) and token != WORD_END
        plain = token[:-len(WORD_END)] if ends else token
        if all(c in alphabet for c in plain):
            ranks[bytes(alphabet[c] for c in plain) + b"\n" * ends] = i
    fast = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
    last = np.zeros(max(ranks.values()) + 1, bool)
    last[[i for token, i in ranks.items() if len(token) > 1 and token.endswith(b"\n")]] = True
    whole = _whole(tokenizer_json)

    def encode_new(fragments: list[bytes]) -> list[bytes]:
        found: dict[bytes, bytes] = {}
        words = {f: f.decode().strip(ASCII_SPACES) for f in fragments}
        plain = [f for f, word in words.items() if word.isalpha() and max(word) <= LATIN_1_END]
        if plain:
            ids = np.array(fast.encode_ordinary("".join(words[f].lower() + "\n" for f in plain)), "<u4")
            ends = (4 * (np.flatnonzero(last[ids]) + 1)).tolist()
            packed = ids.tobytes()
            found = {f: packed[a:b] for f, a, b in zip(plain, [0, *ends], ends, strict=False)}
        rest = [f for f in fragments if f not in found]
        found.update(zip(rest, whole(rest), strict=True))
        return [found[f] for f in fragments]

    return FragmentEncoder(tokenizer_json, word_cuts(), encode_new)
