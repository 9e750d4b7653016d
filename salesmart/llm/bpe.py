"""Byte-pair encoding and decoding of whole texts by a tokenization automaton.

The automaton's arcs are labelled with tokens, and its paths are exactly the
token sequences that the merges can leave. It starts as one state with an arc
for every symbol. Each merge (a, b) then adds a gadget: the arcs labelled ``a``
go to a copy of their state without the arc ``b``, and wherever ``a`` can be
followed by ``b`` there is an arc for the joined token. A word has one path,
found from left to right by the arcs that spell it; the labels along a path
give the text back.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from string import ascii_letters
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How many results a task remembers of each kind, and the greatest length of such a piece of text.
REMEMBERED, LONGEST = 300_000, 64


class Remembered(dict):
    """Results of a function of short keys. When there is no more room, those
    that are not asked for again before the next such time are forgotten."""

    def __init__(self, function: Callable):
        self.function, self.before = function, {}

    def __missing__(self, key):
        result = self.before.get(key, self)
        if result is self:
            result = self.function(key)
        if isinstance(key, int) or len(key) <= LONGEST:
            self.keep(key, result)
        return result

    def keep(self, key, result) -> None:
        if len(self) >= REMEMBERED // 2:
            self.before = dict(self)
            self.clear()
        self[key] = result


class TokenAutomaton:
    """The automaton of a list of merges, in order.

    State ``n`` is the copy that merge ``n`` makes, state 0 the first one. A
    copy is kept as the state it comes from and the arc it lacks; its row of
    missing arcs is put together when a path first gets there.
    """

    def __init__(self, merges: list[tuple[str, str]]):
        self.target, self.made, self.head = {}, {}, {}
        self.origin, self.lacks, seen = [0], [""], set()
        for n, (a, b) in enumerate(merges, 1):
            token = a + b
            seen |= {a, b}
            if token in seen:
                raise ValueError(f"merge {n} makes {token!r}, which is there already or was used before")
            seen.add(token)
            self.made[token], self.head[token] = n, a
            self.origin.append(self.target.get(a, 0))
            self.lacks.append(b)
            self.target[token] = self.target.get(b, 0)
            self.target[a] = n
        self.missing = lru_cache(2048)(self._missing)
        self.possible = lru_cache(None)(self._possible)

    def _missing(self, state: int) -> dict[str, int]:
        """The arcs that a state lacks, each with the merge that took it first."""
        row = {}
        while state:
            row[self.lacks[state]] = state
            state = self.origin[state]
        return row

    def _possible(self, token: str) -> bool:
        """Whether the two parts of a token ever stand side by side."""
        n = self.made.get(token)
        return n is None or (self.possible(self.head[token]) and self.step(self.origin[n], self.lacks[n]) is not None)

    def step(self, state: int, token: str) -> int | None:
        """Where the arc ``token`` leads from a state; None if it has no such arc."""
        if not self.possible(token):
            return None
        missing, never = self.missing(state), len(self.lacks)
        part, until = token, never - 1
        while missing.get(part, never) > until:
            if part not in self.made:
                return self.target.get(token, 0)
            until, part = self.made[part], self.head[part]  # a joined token has an arc where its first part had one then
        return None


def reach_of(tokens: Iterable[str]) -> dict[str, int]:
    """The length of the longest token with each start of three letters."""
    reach = {}
    for token in tokens:
        reach[token[:3]] = max(reach.get(token[:3], 3), len(token))
    return reach


class Codec:
    """Encodes and decodes by a tokenizer file (JSON) with a BPE model."""

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(definition)
        parts = json.loads(definition)
        model = parts["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("unk_token") or model.get("ignore_merges"):
            raise ValueError("only plain BPE models can be compiled")
        self.ids = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.reach = reach_of(self.ids)
        self.merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.split = re.compile("|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True)) or "(?!)")
        self.packed = {t: i.to_bytes(4, "little") for t, i in (self.ids | self.added).items()}
        self.labels = {i: t for t, i in (self.ids | self.added).items()}
        self.of_word, self.of_piece = Remembered(self.encode_word), Remembered(self.encode_piece)
        # where white space only separates words, texts are taken apart there
        self.apart = self.words("a \n b") == self.words("a") + self.words("b") and not any(re.search(r"\s", t) for t in self.added)

        # a run of the letters A-Z is then one word, perhaps in lower case
        self.plain = next((f for f in (str, str.lower) if self.apart and self.words(ascii_letters) == [f(ascii_letters)]), None)

    @cached_property
    def automaton(self) -> TokenAutomaton:
        return TokenAutomaton(self.merges)

    @cached_property
    def letters(self) -> set[str]:
        return {t for t in self.ids if len(t) == 1}

    @cached_property
    def arcs(self) -> Remembered:
        """Where the arc of a token (lower 32 bits) leads from a state (upper bits)."""
        tokens, step = {i: t for t, i in self.ids.items()}, self.automaton.step
        return Remembered(lambda at: step(at >> 32, tokens[at & 0xFFFFFFFF]))

    def words(self, text: str) -> list[str]:
        """The words that are encoded one by one, as the file's rules split them."""
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(text)] if text else []

    def encode_word(self, word: str) -> bytes:
        """Follow the arcs that spell the word, longer tokens first, and turn
        back where a state has no way on. No place is reached twice, as the
        part of the word before it has one path too."""
        number, step, reach, suffix = self.ids.get, self.arcs, self.reach.get, self.suffix
        if not (self.letters.issuperset(word) and word[-1] + suffix in self.ids):
            word, suffix = self.known_letters(word)
        text, n = word + suffix, len(word)
        path, low, high, state = [], 0, min(reach(text[:3], 3), n), 0
        while low < n:
            while high > low:
                token = number(text[low:high] if high < n else text[low:])
                if token is not None and (to := step[state << 32 | token]) is not None:
                    path.append((token, low, high, state))
                    low, high, state = high, min(high + reach(text[high : high + 3], 3), n), to
                    break
                high -= 1
            else:
                _, low, high, state = path.pop()
                high -= 1
        return pack(f"<{len(path)}I", *[at[0] for at in path])

    def known_letters(self, word: str) -> tuple[str, str]:
        """The letters of a word that have tokens, and the end that its last one has."""
        last = word[-1] + self.suffix in self.ids
        return "".join([c for c in word[:-1] if c in self.ids]) + word[-1] * last, self.suffix * last

    def is_plain(self, piece: bytes) -> bool:
        return self.plain is not None and piece.isalpha() and piece.isascii()

    def words_of_each(self, pieces: list[str]) -> list[list[str]]:
        """The words of pieces that white space would separate, found in one go."""
        text = " ".join(pieces)
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        sizes = list(map(len, text.split(" ")))
        if len(sizes) != len(pieces):  # there is white space of other kinds within pieces
            return list(map(self.words, pieces))
        found, at, end = [[]], 0, sizes[0]
        for word, (start, _) in self.library.pre_tokenizer.pre_tokenize_str(text):
            while start > end:
                at += 1
                end += sizes[at] + 1
                found.append([])
            found[-1].append(word)
        return found + [[] for _ in range(len(pieces) - len(found))]

    def encode_piece(self, piece: bytes) -> bytes:
        if self.is_plain(piece):
            return self.of_word[self.plain(piece.decode())]
        text, found, at = piece.decode(), [], 0
        for m in self.split.finditer(text):
            found += map(self.of_word.__getitem__, self.words(text[at : m.start()]))
            found.append(self.packed[m[0]])
            at = m.end()
        return b"".join([*found, *map(self.of_word.__getitem__, self.words(text[at:]))])

    def encode(self, text: bytes) -> bytes:
        """The token ids of a text, each as four bytes, lowest first."""
        if not self.apart:
            return self.encode_piece(text)
        pieces, known = text.split(), self.of_piece
        new = [p for p in set(pieces) if p not in known and p not in known.before and len(p) <= LONGEST and not self.is_plain(p)]
        if len(new) > 1:
            new = [p for p in map(bytes.decode, new) if not self.split.search(p)]
            for piece, words in zip(new, self.words_of_each(new)):
                known.keep(piece.encode(), b"".join(map(self.of_word.__getitem__, words)))
        return b"".join(map(known.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The text of token ids: the labels of their arcs, joined as the file says."""
        labels = list(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return self.library.decoder.decode(labels) if self.library.decoder else " ".join(labels)


@lru_cache(1)
def codec_of(definition: bytes) -> Codec:
    """The codec of a tokenizer file; a Python worker keeps it, and what it
    remembers, from one task to the next."""
    return Codec(definition)


def _definition(tokenizer_file: str) -> bytes:
    with open(tokenizer_file, "rb") as f:
        return f.read()


def with_token_ids(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids``: the tokens of each whole text, without tokens around
    it, as one binary value of four bytes an id (lowest first).

    A null or empty text has an empty value. Special tokens that a text spells
    out become those tokens. An input column of this name is replaced. The file
    (about two megabytes) is read here and sent along with the tasks.
    """
    definition = _definition(tokenizer_file)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(definition)
        for texts in batches:
            yield pa.array([codec.encode(t.as_py() or b"") for t in texts], pa.binary())

    return docs.withColumn("token_ids", encode(F.col("text").cast("binary")))


def with_decoded_text(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``: the text of ``token_ids``, special tokens included.
    Null ids have a null text; an input column of this name is replaced."""
    definition = _definition(tokenizer_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(definition)
        for ids in batches:
            yield pa.array([None if i is None else codec.decode(i) for i in ids.to_pylist()], pa.string())

    return encoded.withColumn("decoded", decode("token_ids"))


def with_round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids`` and, decoded from them, ``decoded``, as the two
    functions above do, but with one pass of each text through Python."""
    definition = _definition(tokenizer_file)

    @F.arrow_udf("struct<token_ids:binary,decoded:string>")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(definition)
        for texts in batches:
            ids = pa.array((codec.encode(t.as_py() or b"") for t in texts), pa.binary())
            decoded = pa.array((codec.decode(i.as_py()) for i in ids), pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    both = docs.withColumn("_coded", there_and_back(F.col("text").cast("binary")))
    return both.withColumns({"token_ids": F.col("_coded.token_ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")
