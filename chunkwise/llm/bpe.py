"""Byte-level BPE as a deterministic tokenization automaton.

A BPE merge list decides which token sequences can be the result of encoding.
Applying the merges one after another to the automaton that accepts every
sequence removes, for each merge (x, y), the paths on which x is followed by y
at the moment the merge is due. What is left is a deterministic automaton: its
state is the token read last, and an arc labelled with the next token exists
exactly when no merge would have joined the two across their border. Each
string is spelled by a single path, so encoding a word means following the
table of arcs, and decoding means writing out the arcs' labels.

Arcs are worked out from the merge gadgets when a word first needs them and
kept; a full table would hold the square of the vocabulary.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm.words import WHITE_SPACE, joined_parts, slices

#: How byte-level BPE cuts text into words before any merge.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: Stretches of text and arcs that a worker remembers before it starts over, and the longest such stretch.
REMEMBERED, REMEMBERED_BYTES = 1_000_000, 100

#: Kinds of bytes: white space, letter, digit, apostrophe, other ASCII, part of another character.
_SPACE, _LETTER, _DIGIT, _APOSTROPHE, _SIGN, _OTHER = range(6)
_KIND = np.array([_SPACE if WHITE_SPACE[b] else _OTHER if b >= 128 else _APOSTROPHE if b == ord("'")
                  else _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _SIGN for b in range(256)])
#: Whether a word always ends between two bytes of these kinds.
_BORDER = np.zeros((6, 6), bool)
_BORDER[[_LETTER, _DIGIT], :_OTHER] = True
_BORDER[[_APOSTROPHE, _SIGN], _DIGIT] = _BORDER[_SIGN, _LETTER] = _BORDER[1:, _SPACE] = True

#: The second byte from the end of all white space outside ASCII.
_MAYBE_WHITE_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])

#: Rows of token ids decoded together.
ROWS_DECODED = 100

_IDS = pa.list_(pa.int32())
_NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizationAutomaton:
    """Encodes and decodes text with the merges of a tokenizer file's JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, letters = spec["model"], _byte_letters()
        as_bytes = {name: bytes(letters[c] for c in name) for name in model["vocab"]}
        self.labels: dict[int, bytes] = {i: as_bytes[name] for name, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.labels |= {i: text.encode() for text, i in self.special.items()}
        self._merge_rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (model["vocab"][left], model["vocab"][right])
            joined = model["vocab"][left + right]
            if joined in parts:
                raise ValueError(f"two merges make the token {left + right!r}")
            self._merge_rank[pair] = rank
            parts[joined] = (*pair, rank)
        self._last_pieces = {i: self._edge(i, parts, 1) for i in model["vocab"].values()}
        self._first_pieces = {i: self._edge(i, parts, 0) for i in model["vocab"].values()}
        self._arcs: dict[int, bool] = {}
        self._trie = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._token_at: dict[str, int] = {}
        self._fill_trie({as_bytes[name].decode("latin-1"): i for name, i in model["vocab"].items()})
        self._length = {i: len(label) for i, label in self.labels.items()}
        self._longest_label = max(self._length.values())
        self._shorter = {i: self._token_at[as_bytes[name][:-1].decode("latin-1")] for name, i in model["vocab"].items()}
        self._split = regex.compile(WORD_PATTERN).findall
        self._special_tokens = {text.encode(): array("i", [i]) for text, i in self.special.items()}
        longest_first = sorted(self._special_tokens, key=len, reverse=True)
        self._find_special = re.compile(b"|".join(map(re.escape, longest_first))).finditer if longest_first else None
        self._stretches: dict[bytes, array] = {}
        by_id = [self.labels.get(i, b"") for i in range(max(self.labels) + 1)]
        self._label_bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self._label_ends = np.cumsum([0, *map(len, by_id)])

    @staticmethod
    def _edge(token: int, parts: dict[int, tuple[int, int, int]], side: int) -> list[tuple[int, int]]:
        """The pieces that lie at one edge of a token, each with the rank of the merge that used it up."""
        pieces = [(token, _NEVER)]
        while token in parts:
            rank = parts[token][2]
            token = parts[token][side]
            pieces.append((token, rank))
        return pieces

    def _fill_trie(self, tokens: dict[str, int]) -> None:
        """Store the tokens, and for each of their beginnings the longest token that it begins with."""
        self._token_at[""] = -1
        for text in sorted(tokens):  # a beginning comes before what it begins
            self._trie.add_word(text, 1)
            found = -1
            for end in range(1, len(text) + 1):
                found = self._token_at.setdefault(text[:end], tokens.get(text[:end], found))

    def _has_arc(self, token: int, following: int) -> bool:
        """Whether ``following`` may come after ``token``.

        A merge joins two pieces across the border if it is due before either
        piece is used up inside its own token; merges of equal rank run from
        left to right, so the border wins against the right token's merge.
        """
        for x, x_used in self._last_pieces[token]:
            for y, y_used in self._first_pieces[following]:
                rank = self._merge_rank.get((x, y), _NEVER)
                if rank < x_used and rank <= y_used and rank < _NEVER:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """The tokens on the one path that spells ``word``, which has a character for each byte.

        The longest token is tried first at each place. A place that cannot be
        left again is dead for good, as only one path leads to it.
        """
        path: list[int] = []
        dead = set()
        start, token, arcs, length, shorter = 0, self._longest(word, 0), self._arcs, self._length, self._shorter
        while start < len(word):
            if token < 0:
                dead.add(start)
                token = path.pop()
                start -= length[token]
                token = shorter[token]
                continue
            if start + length[token] in dead:
                token = shorter[token]
                continue
            if path:
                border = path[-1] << 32 | token
                arc = arcs.get(border)
                if arc is None:
                    arc = arcs[border] = self._has_arc(path[-1], token)
                if not arc:
                    token = shorter[token]
                    continue
            path.append(token)
            start += length[token]
            token = self._longest(word, start)
        return path

    def _longest(self, word: str, start: int) -> int:
        """The longest token that ``word`` has at ``start``."""
        ahead = word[start:start + self._longest_label]
        return self._token_at[ahead[:self._trie.longest_prefix(ahead)]]

    def _tokens(self, stretch: bytes) -> array:
        """The tokens of one stretch, which is a special token or begins where a word does."""
        known = self._stretches.get(stretch)
        if known is not None:
            return known
        if stretch in self._special_tokens:
            return self._special_tokens[stretch]
        tokens = array("i")
        for word in self._split(stretch.decode()):
            tokens.extend(self.encode_word(word.encode().decode("latin-1")))
        if len(stretch) <= REMEMBERED_BYTES:
            self._stretches[stretch] = tokens
        return tokens

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the stretches of the texts begin, and the end: borders of words that two neighbouring bytes give away.

        White space after anything else always begins a word too, but
        characters that may be white space themselves, going by their second
        byte from the end, stay with what follows them.
        """
        kinds = _KIND[data]
        at = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        at = at[_BORDER[kinds[at - 1], kinds[at]]]
        unsure = (data[at - 1] >= 0x80) & _MAYBE_WHITE_SPACE[data[np.maximum(at - 2, 0)]]
        cut = np.zeros(len(data) + 1, bool)
        cut[at[~unsure]] = True
        if self._find_special:
            raw = data.tobytes()
            for a, b in zip(offsets, offsets[1:]):
                for found in self._find_special(raw, a, b):
                    cut[found.start():found.end()] = False
                    cut[[found.start(), found.end()]] = True
        cut[offsets] = True
        return np.flatnonzero(cut)

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(token ids, offsets of the rows) for consecutive rows; special tokens written in a text become their own id.

        Every distinct stretch of text is encoded once.
        """
        for _, data, offsets in slices(texts):
            if len(self._stretches) + len(self._arcs) > REMEMBERED:
                self._stretches.clear()
                self._arcs.clear()
            cuts = self._cuts(data, offsets)
            coded = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [
                None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
            tokens = [self._tokens(stretch) for stretch in coded.dictionary.to_pylist()]
            length = np.fromiter(map(len, tokens), np.int64, len(tokens))
            which = np.asarray(coded.indices)
            ids = joined_parts(np.frombuffer(b"".join(tokens), np.int32), (np.cumsum(length) - length)[which], length[which])
            ends = np.concatenate([[0], np.cumsum(length[which])])
            yield ids, ends[np.searchsorted(cuts, offsets)]

    def decode_texts(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts that rows of token ids stand for."""
        length = self._label_ends[ids + 1] - self._label_ends[ids]
        data = joined_parts(self._label_bytes, self._label_ends[ids], length)
        ends = np.concatenate([[0], np.cumsum(length)])[offsets].astype(np.int64)
        texts = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # tokens may end inside a character
            return pa.array([t.decode("utf-8", errors="replace") for t in texts.to_pylist()], pa.string())


def _id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


@functools.lru_cache(maxsize=2)
def _compiled(definition: str) -> TokenizationAutomaton:
    """One automaton for each Python worker."""
    return TokenizationAutomaton(definition)


def token_ids(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """An ``array<int>`` column with the tokens of ``text``; null and empty texts have none.

    ``tokenizer_file`` is read on Spark's driver; workers get its content.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], _IDS), *(_id_lists(*part) for part in _compiled(definition.value).encode_texts(texts))])

    return encode(text)


def round_trip(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """A ``struct<ids, decoded>`` column: the tokens of ``text``, and the text that they decode to."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def code(texts: pa.Array) -> pa.Array:
        automaton = _compiled(definition.value)
        ids, decoded = [pa.array([], _IDS)], [pa.array([], pa.string())]
        for part in automaton.encode_texts(texts):
            ids.append(_id_lists(*part))
            decoded.append(automaton.decode_texts(*part))
        return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(decoded)], names=["ids", "decoded"])

    return code(text)


def decoded_text(spark: SparkSession, ids: Column, tokenizer_file: str) -> Column:
    """The text that an ``array<int>`` column of tokens stands for; null ids give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        automaton = _compiled(definition.value)
        texts = [pa.array([], pa.string())]
        for k in range(0, len(rows), ROWS_DECODED):
            part = rows.slice(k, ROWS_DECODED)
            offsets = np.concatenate([[0], np.cumsum(np.asarray(part.value_lengths().fill_null(0)))])
            texts.append(automaton.decode_texts(np.asarray(part.flatten()), offsets))
        return pa.concat_arrays(texts)

    return decode(ids)
