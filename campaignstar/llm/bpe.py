"""Byte-pair encoding and decoding of many texts at a time.

All new words of a batch are encoded together. Their symbols lie in one flat
array; each round looks up the rank of every changed pair by binary search in
the sorted pair keys, and merges the pair of lowest rank in each word. What
lies between two spaces is remembered with its ids and not encoded again.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignstar.llm.batches import map_texts
from campaignstar.llm.tokens import SPLIT

NO_RANK = np.iinfo(np.int32).max
MOST_CHUNKS = 300_000
GROUP = 20_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in a vocabulary file: printable
    bytes stand for themselves, the others for characters from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAC + 1), *range(0xAE, 0xFF + 1)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


def numbering() -> dict:
    """A dictionary that gives each new key the next number from 0."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


class Lists:
    """Many lists of numbers in one flat array."""

    def __init__(self, flat: np.ndarray = np.zeros(0, np.int32), sizes: np.ndarray = np.zeros(0, np.int64)):
        self.flat, self.sizes, self.starts = flat, sizes, np.cumsum(sizes) - sizes

    def extend(self, other: "Lists") -> None:
        self.starts = np.append(self.starts, other.starts + len(self.flat))
        self.flat, self.sizes = np.append(self.flat, other.flat), np.append(self.sizes, other.sizes)

    def joined(self, numbers: np.ndarray, groups: list[int]) -> "Lists":
        """The lists with these numbers; so many in a row as `groups` says are
        joined to one."""
        sizes = self.sizes[numbers]
        ends = np.append(0, np.cumsum(sizes))
        flat = self.flat[np.repeat(self.starts[numbers] - ends[:-1], sizes) + np.arange(ends[-1])]
        return Lists(flat, np.diff(ends[np.cumsum([0, *groups])]))


class BytePairEncoder:
    """Encoder and decoder for a byte-level vocabulary file with merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        characters = byte_characters()
        self.byte_ids = np.array([vocabulary[c] for c in characters], np.int32)
        pairs = [tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in merges]
        keys = self._key(*(np.array([vocabulary[pair[side]] for pair in pairs], np.int32) for side in (0, 1)))
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary["".join(pair)] for pair in pairs], np.int32)

        byte_of = {c: byte for byte, c in enumerate(characters)}
        self.specials = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.specials.items()}
        self.words = regex.compile(SPLIT)
        self.special = regex.compile(f"({'|'.join(map(regex.escape, self.specials))})") if self.specials else None
        self._forget()

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _forget(self) -> None:
        self.numbers, self.ids = numbering(), Lists()
        self.opens, self.closes = np.zeros(0, bool), np.zeros(0, bool)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = self._key(left, right)
        places = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[places] == wanted, self.ranks[places], NO_RANK)

    def merge_words(self, words: list[bytes]) -> Lists:
        """The ids of each word."""
        owners = np.repeat(np.arange(len(words)), [len(word) for word in words])
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full(len(symbols), NO_RANK, np.int32)
        changed = np.flatnonzero(owners[:-1] == owners[1:])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
            first = np.flatnonzero(np.diff(owners, prepend=-1))
            lengths = np.diff(first, append=len(owners))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), lengths)
            over = lowest == NO_RANK
            if over.any():
                done.append((owners[over], symbols[over]))
                owners, symbols, ranks, lowest = owners[~over], symbols[~over], ranks[~over], lowest[~over]
            hits = np.flatnonzero(ranks == lowest)
            if not len(hits):
                break
            # Of a run of overlapping hits, as in "aaa", every other one merges.
            run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            hits = hits[(np.arange(len(hits)) - np.repeat(run, np.diff(run, append=len(hits)))) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            owners, symbols, ranks = owners[kept], symbols[kept], ranks[kept]
            hits -= np.arange(len(hits))
            touched = np.zeros(len(symbols), bool)
            touched[hits] = touched[hits[hits > 0] - 1] = True
            ranks[touched] = NO_RANK
            inside = np.flatnonzero(touched[:-1])
            changed = inside[owners[inside] == owners[inside + 1]]
        owners, symbols = (np.concatenate(x) for x in zip(*done)) if done else (owners, symbols)
        return Lists(symbols[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words)))

    def _encode_words(self, texts: list[str]) -> Lists:
        """Split texts into words by the vocabulary's pattern and encode each
        distinct word once."""
        words = [self.words.findall(text) for text in texts]
        numbers = numbering()
        places = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64)
        distinct, ids = [word.encode() for word in numbers], Lists()
        for start in range(0, len(distinct), GROUP):
            ids.extend(self.merge_words(distinct[start:start + GROUP]))
        return ids.joined(places, [len(found) for found in words])

    def _learn(self, chunks: list) -> None:
        texts = [" " + chunk if isinstance(chunk, str) else chunk[0] for chunk in chunks]
        self.ids.extend(self._encode_words(texts))
        self.opens = np.append(self.opens, [text[1:2].isspace() or text == " " for text in texts])
        self.closes = np.append(self.closes, [text[-1:].isspace() for text in texts])

    def _encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        """Encode texts without special tokens.

        The vocabulary's pattern starts a new word at every space, except
        inside longer white space. So texts are cut before their spaces and
        the chunks looked up; the few texts with a space between other white
        space are encoded as a whole.
        """
        if len(self.numbers) > MOST_CHUNKS:
            self._forget()
        known, chunks = len(self.numbers), [text.split(" ") for text in texts]
        for found in chunks:
            found[0] = (found[0],)  # the only chunk without a space before it
        sizes = [len(found) for found in chunks]
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(chunks)), np.int64, sum(sizes))
        if len(self.numbers) > known:
            self._learn(list(islice(self.numbers, known, None)))
        found = self.ids.joined(numbers, sizes)
        between = np.flatnonzero(self.closes[numbers[:-1]] & self.opens[numbers[1:]]) + 1
        whole = np.unique(np.searchsorted(np.cumsum(sizes), between, side="right"))
        result = [found.flat[a:a + n] for a, n in zip(found.starts, found.sizes)]
        if len(whole):
            again = self._encode_words([texts[i] for i in whole])
            for i, a, n in zip(whole, again.starts, again.sizes):
                result[i] = again.flat[a:a + n]
        return result

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids, unsigned 32-bit numbers. Special tokens in a text
        are single ids."""
        parts = [self.special.split(text) if self.special else [text] for text in texts]
        plain = iter(self._encode_plain([part for found in parts for part in found[::2]]))
        result = []
        for found in parts:
            ids = [next(plain) if i % 2 == 0 else [self.specials[part]] for i, part in enumerate(found)]
            result.append((ids[0] if len(ids) == 1 else np.concatenate(ids)).astype(np.uint32))
        return result

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder(path: str) -> BytePairEncoder:
    return BytePairEncoder(path)


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file's path in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """(doc_id, ids, text) for every row: ids as little-endian unsigned 32-bit
    numbers in a binary column, and the text that these ids decode to. A NULL
    text counts as empty and has no ids. `path` is the vocabulary file,
    readable on every executor."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = encoder(path or vocabulary_file())
        found = coder.encode([t or "" for t in batch.column(0).to_pylist()])
        return pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array([ids.astype("<u4").tobytes() for ids in found], pa.binary()),
             pa.array(map(coder.decode, found), pa.string())], names=["doc_id", "ids", "text"])

    return map_texts(docs.select(F.col(text).alias("text"), F.col(key).cast("long").alias("doc_id")), run,
                     "doc_id long, ids binary, text string")


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, ids, text) for rows of `encode_documents`."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        decode = encoder(path or vocabulary_file()).decode
        texts = [decode(np.frombuffer(ids, "<u4")) for ids in batch.column(0).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(1), batch.column(0), pa.array(texts, pa.string())],
                                          names=["doc_id", "ids", "text"])

    return map_texts(encoded.select("ids", "doc_id"), run, "doc_id long, ids binary, text string")
