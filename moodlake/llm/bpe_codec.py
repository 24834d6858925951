"""BPE encoding and decoding of whole texts, merging through an index of pair positions.

A task encodes all new words of a batch together. The index maps each pair of
neighbouring symbols to all its positions. Ranks that occur are applied in
ascending order, each at all its positions at once, and only the lists of the
neighbouring pairs change.
"""

from __future__ import annotations

import heapq
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.bpe_file import BpeFile, byte_letters, tokenizer_path
from moodlake.llm.words import PIECE_BYTES, slices
from moodlake.sources.tables import read_table

# The split pattern of tokenizers that mark word ends; white space is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Encoded words kept by a task; a full table is dropped and built anew.
MAX_WORDS = 1 << 19


class Merges:
    """The merge rules, with a pair of symbols packed into one number."""

    def __init__(self, tables: BpeFile) -> None:
        vocab = tables.vocab
        self.shift = max(vocab.values()).bit_length()
        self.pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in sorted(tables.ranks, key=tables.ranks.get)]
        self.ranks = {a << self.shift | b: rank for rank, (a, b, _) in enumerate(self.pairs)}

    def apply(self, words: list[list[int]]) -> list[list[int]]:
        """Merge all words together, rank by rank."""
        rank_of, shift = self.ranks.get, self.shift
        symbols = [s for word in words for s in (*word, -1)]
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        index: dict[int, list[int]] = {}
        for at, (left, right) in enumerate(zip(symbols, symbols[1:])):
            if right >= 0 <= left and (rank := rank_of(left << shift | right)) is not None:
                index.setdefault(rank, []).append(at)
        active = list(index)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            first, second, merged = self.pairs[rank]
            for at in sorted(index.pop(rank)):
                taken = after[at]
                if symbols[at] != first or symbols[taken] != second:
                    continue
                symbols[at], symbols[taken] = merged, -2
                after[at] = end = after[taken]
                before[end] = at
                changed = []
                if symbols[end] >= 0:
                    changed.append((at, merged << shift | symbols[end]))
                if at and symbols[before[at]] >= 0:
                    changed.append((before[at], symbols[before[at]] << shift | merged))
                for place, pair in changed:
                    if (new := rank_of(pair)) is not None:
                        if new in index:
                            index[new].append(place)
                        else:
                            index[new] = [place]
                            heapq.heappush(active, new)
        done, word = [], []
        for symbol in symbols:
            if symbol >= 0:
                word.append(symbol)
            elif symbol == -1:
                done.append(word)
                word = []
        return done


def pack_ids(ids: list[int]) -> bytes:
    """Token ids as 32-bit numbers, a third of a list's size."""
    return array("i", ids).tobytes()


class Encoder(dict):
    """Token ids of words as packed 32-bit numbers, kept across batches."""

    def __init__(self, tables: BpeFile) -> None:
        super().__init__()
        self.specials = tables.special
        self.merges = Merges(tables)
        self.special = regex.compile("(" + "|".join(map(regex.escape, tables.special)) + ")")
        letters = byte_letters()
        self.inner = [tables.vocab[letter] for letter in letters]
        self.last = [tables.vocab[letter + tables.word_end] for letter in letters]
        tokens = {number: token for token, number in (tables.vocab | tables.special).items()}
        self.tokens = pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)])

    def _words(self, text: str) -> list[str]:
        """A text's words after normalisation; special strings stay whole."""
        words: list[str] = []
        for piece in self.special.split(text) if "<|" in text else (text,):
            if piece in self.specials:
                words.append(piece)
            else:
                # Unlike str.lower, the tokenizer has no final form of sigma.
                words += WORDS.findall(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower())
        return words

    def learn(self, words: set[str]) -> None:
        """Encode the words not seen before, all in one pass over their shared pair index."""
        if len(self) > MAX_WORDS:
            self.clear()
        self.update((name, pack_ids([number])) for name, number in self.specials.items())
        fresh = [word for word in words if word not in self]
        data = [word.encode() for word in fresh]
        self.update(zip(fresh, map(pack_ids, self.merges.apply(
            [[*map(self.inner.__getitem__, word[:-1]), self.last[word[-1]]] for word in data]))))

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Token ids of every text; a null text has none."""
        words = [self._words(text or "") for text in texts]
        self.learn(set(chain.from_iterable(words)))
        ids = [b"".join(map(self.__getitem__, own)) for own in words]
        bounds = np.cumsum([0, *map(len, ids)]) // np.dtype(np.int32).itemsize
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> Encoder:
    """A worker's encoder, kept from task to task."""
    return Encoder(BpeFile.read(tokenizer_file))


def decode(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """Texts of token ids; this kind of tokenizer joins its tokens by a space."""
    named = pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values))
    return pc.binary_join(named, " ")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Columns doc_id, token_ids, decoded: one row per row of ``docs``.

    Ids equal the tokenizer's own without begin or end tokens, truncation or
    padding; special strings inside a text become their own ids. A null text has no
    ids and decodes to an empty text. Repeated rows are encoded each time, and a null
    doc_id stays null. Other columns are ignored. Workers read ``tokenizer_file`` themselves.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in slices(batches, size=PIECE_BYTES):
            ids = encoder.encode(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, decode(ids, encoder.tokens)],
                                             names=["doc_id", "token_ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, token_ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text for the whole documents table."""
    coded = encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return coded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
