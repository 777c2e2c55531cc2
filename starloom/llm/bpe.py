"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

A batch's different words are laid out in one flat array of symbols. In each round every word finds its
adjacent pair of lowest rank, by binary search over the sorted pair keys, and merges it wherever it
occurs; the rounds end when no word has a mergeable pair. Texts are then put together from their words'
tokens. The vocabulary is a fixed file of some megabytes, so it is broadcast; texts are never shuffled.

A null text counts as empty: no tokens, and it decodes to an empty text. Texts are encoded whole, in
groups of bounded size, so a very long text costs memory in proportion to itself only.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: The word pattern of byte-level vocabularies: contractions, letters, numbers, other signs, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
GROUP_CHARS = 1_000_000
CACHED_WORDS = 150_000


@lru_cache
def _byte_of_sign() -> dict[str, int]:
    """The printable sign that stands for each byte in vocabulary files, as sign to byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all spans, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class BpeModel:
    """A byte-level BPE vocabulary with its special tokens, read from a tokenizer's JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        signs = _byte_of_sign()
        self.special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        size = 1 + max([*vocab.values(), *self.special.values()])
        self.token_bytes = [b""] * size
        for token, at in vocab.items():
            self.token_bytes[at] = bytes(signs[s] for s in token)
        for token, at in self.special.items():
            self.token_bytes[at] = token.encode()
        self.first = np.array([vocab[s] for s, _ in sorted(signs.items(), key=lambda x: x[1])], np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.size, self.keys, self.ranks = size, keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self._reset()

    def _reset(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.lengths, self.tokens = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    @cached_property
    def _special_pattern(self) -> regex.Pattern | None:
        names = sorted(self.special, key=len, reverse=True)
        return regex.compile("|".join(map(regex.escape, names))) if names else None

    def merge_rounds(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in one flat array, and how many each word has. Words aren't empty."""
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_words = [], []
        none = len(self.merged)
        while len(symbols):
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.where((self.keys[at] == pair) & (word[:-1] == word[1:]), self.ranks[at], none)
            rank = np.append(rank, none)
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(rank, heads)
            of_word = np.repeat(lowest, np.diff(np.append(heads, len(word))))
            ready = of_word == none
            done_symbols.append(symbols[ready])
            done_words.append(word[ready])
            symbols, word, rank, of_word = symbols[~ready], word[~ready], rank[~ready], of_word[~ready]
            hit = np.flatnonzero(rank == of_word)
            # In a run such as "aaa" the pairs overlap: every second one merges, from the left.
            run = np.cumsum(np.append(True, np.diff(hit) != 1)) if len(hit) else hit
            first = np.searchsorted(run, run)
            hit = hit[(np.arange(len(hit)) - first) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, word = symbols[keep], word[keep]
        flat, owner = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_words, word])
        return flat[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _learn(self, words: list[str]) -> None:
        """Adds the tokens of words not seen before; starts anew when the store is full."""
        if len(self.known) > CACHED_WORDS:
            self._reset()
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            tokens, counts = self.merge_rounds([w.encode() for w in new])
            ends = np.cumsum(counts)
            self.starts = np.concatenate([self.starts, len(self.tokens) + ends - counts])
            self.lengths, self.tokens = np.concatenate([self.lengths, counts]), np.concatenate([self.tokens, tokens])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text; strings of special tokens inside texts become those tokens."""
        parts: list[list[str]] = []
        specials: list[list[tuple[int, int]]] = []
        pattern = self._special_pattern
        for text in texts:
            words, found, at = [], [], 0
            for m in pattern.finditer(text) if pattern and any(s in text for s in self.special) else ():
                words += regex.findall(WORDS, text[at : m.start()])
                found.append((len(words), self.special[m[0]]))
                at = m.end()
            words += regex.findall(WORDS, text[at:] if at else text)
            parts.append(words)
            specials.append(found)
        everything = [w for words in parts for w in words]
        self._learn(everything)
        known = np.fromiter(map(self.known.__getitem__, everything), np.int64, len(everything))
        lengths = self.lengths[known]
        flat = self.tokens[_spans(self.starts[known], lengths)]
        ends, out, word = np.append(0, np.cumsum(lengths)), [], 0
        for words, found in zip(parts, specials, strict=True):
            ids = flat[ends[word] : ends[word + len(words)]]
            if found:
                ids = np.insert(ids, [ends[word + n] - ends[word] for n, _ in found], [token for _, token in found])
            out.append(ids)
            word += len(words)
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included; broken UTF-8 becomes replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


_models: dict[int, BpeModel] = {}


def _model(shared: Broadcast) -> BpeModel:
    """The worker's own copy of a broadcast vocabulary, built once."""
    if shared.value and (key := hash(shared.value)) not in _models:
        _models.clear()
        _models[key] = BpeModel(shared.value)
    return _models[hash(shared.value)]


def groups(texts: list[str], most: int = GROUP_CHARS) -> Iterator[tuple[int, int]]:
    """Cuts a list of texts into ranges of about ``most`` characters; a longer text is alone."""
    start, chars = 0, 0
    for i, text in enumerate(texts):
        if i > start and chars + len(text) > most:
            yield start, i
            start, chars = i, 0
        chars += len(text)
    if len(texts) > start:
        yield start, len(texts)


def tokenized(documents: DataFrame, tokenizer_file: str, make: Callable[[np.ndarray, str], dict], schema: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encodes and decodes every text; ``make(ids, decoded)`` gives the new columns named in ``schema``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())
    kept = documents.select(*keep)
    fields = [x.split()[0] for x in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared)
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
            for a, b in groups(texts):
                made = [make(ids, model.decode(ids)) for ids in model.encode(texts[a:b])]
                rest = [batch.column(i).slice(a, b - a) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*rest, *[pa.array([m[f] for m in made]) for f in fields]], names=[*keep, *fields])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return documents.select(*keep, text).mapInArrow(run, f"{types}, {schema}")


def encode_texts(documents: DataFrame, tokenizer_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Adds ``ids`` (array of int) and the ``decoded`` text to the kept columns."""
    return tokenized(documents, tokenizer_file, lambda ids, decoded: {"ids": ids.astype(np.int32), "decoded": decoded}, "ids array<int>, decoded string", text, keep)
