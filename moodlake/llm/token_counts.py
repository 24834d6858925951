"""Exact token counts from a byte-level BPE tokenizer compiled to a transducer.

The transducer reads a word byte by byte. A transition carries the change in the
number of tokens: joining two tokens gives a negative change. A text is counted in
chunks. A chunk maps the unfinished text it is entered with to the unfinished text
it leaves and the tokens emitted on the way; such maps compose in any grouping, so
they are combined pairwise, as a parallel prefix scan does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.bpe_file import BpeFile, byte_letters, tokenizer_path
from moodlake.llm.words import slices
from moodlake.sources.tables import read_table

# The split pattern of byte-level tokenizers of this family.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No word holds white space after anything else, so a text can always be cut here.
CUT = regex.compile(r"(?<=\S)(?=\s)")
LAST_CUT = regex.compile(r"(?r)(?<=\S)(?=\s)")

CHUNK = 1 << 16
TOKEN_LIMIT = 512
# States and counted words kept by a task; a full table is dropped and built anew.
MAX_STATES = 1 << 18
MAX_WORDS = 1 << 19


class MergeTransducer:
    """Counts the tokens of one word, compiling states when they are first reached.

    The last token of a prefix decides which token can follow it. A state lists the
    endings that some token still continues, each with the last token before it and
    the number of tokens up to there, relative to the present one.
    """

    def __init__(self, tables: BpeFile) -> None:
        self.ranks = tables.ranks
        self.vocab = tables.vocab
        self.prefixes = {token[:i] for token in tables.vocab for i in range(len(token))}
        self.letters = byte_letters()
        self.made = {a + b: (rank, (a, b)) for (a, b), rank in reversed(tables.ranks.items())}
        self.edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        start = (("", None, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.fits.clear()
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The symbols that stood at one end of a token while it was built, and the rank that took each."""
        key = (token, side)
        if key not in self.edges:
            rank, parts = self.made.get(token, (0, None))
            self.edges[key] = [(token, len(self.ranks)), *(
                [] if parts is None else [(parts[side], rank), *self._edge(parts[side], side)[1:]])]
        return self.edges[key]

    def _follows(self, last: str | None, token: str) -> bool:
        """Whether ``token`` stays a token of its own after ``last``.

        It does unless some pair across the border merges before either symbol is
        taken by its own token. Among equal ranks the leftmost pair merges first.
        """
        if last is None:
            return True
        key = (last, token)
        if key not in self.fits:
            none = len(self.ranks)
            self.fits[key] = not any(
                (rank := self.ranks.get((left, right), none)) < taken and rank <= gone and rank < none
                for left, taken in self._edge(last, -1) for right, gone in self._edge(token, 0))
        return self.fits[key]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        letter = self.letters[byte]
        grown = [(ending + letter, last, count) for ending, last, count in self.states[state]]
        token, _, before = next(g for g in grown if g[0] in self.vocab and self._follows(g[1], g[0]))
        change = before + 1
        new = (*((ending, last, count - change) for ending, last, count in grown if ending in self.prefixes),
               ("", token, 0))
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
            self.moves.append({})
        self.moves[state][byte] = found = (self.numbers[new], change)
        return found

    def count(self, word: bytes) -> int:
        if len(self.states) > MAX_STATES:
            self.reset()
        state = total = 0
        for byte in word:
            state, change = self.moves[state].get(byte) or self._compile(state, byte)
            total += change
        return total


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does to the text pending before it.

    ``head`` completes the pending text, ``tokens`` come after it, and ``tail`` is
    left pending. A chunk that can't be cut only adds its ``head`` to the pending text.
    """

    head: str
    tokens: int = 0
    tail: str | None = None


class TokenCounter(dict):
    """Counts of whole texts; the dictionary holds the counts of words seen before."""

    def __init__(self, tables: BpeFile) -> None:
        super().__init__()
        self.transducer = MergeTransducer(tables)
        self.special = regex.compile("|".join(map(regex.escape, tables.special)) or r"(?!)")

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = n = self.transducer.count(word.encode())
        return n

    def tokens(self, text: str) -> int:
        """Tokens of text between two cuts; a special string inside is one token."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, WORDS.findall(part))) for part in parts)

    def chunk(self, text: str) -> ChunkMap:
        first = CUT.search(text)
        if first is None:
            return ChunkMap(text)
        last = LAST_CUT.search(text).start()
        return ChunkMap(text[:first.start()], self.tokens(text[first.start():last]), text[last:])

    def compose(self, one: ChunkMap, two: ChunkMap) -> ChunkMap:
        if one.tail is None:
            return ChunkMap(one.head + two.head, two.tokens, two.tail)
        if two.tail is None:
            return ChunkMap(one.head, one.tokens, one.tail + two.head)
        return ChunkMap(one.head, one.tokens + self.tokens(one.tail + two.head) + two.tokens, two.tail)

    def count(self, text: str) -> int:
        maps = [self.chunk(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK)] or [ChunkMap("")]
        while len(maps) > 1:
            maps = [self.compose(*pair) if len(pair) == 2 else pair[0]
                    for pair in (maps[i:i + 2] for i in range(0, len(maps), 2))]
        return self.tokens(maps[0].head) + maps[0].tokens + self.tokens(maps[0].tail or "")


@lru_cache(maxsize=2)
def token_counter(tokenizer_file: str) -> TokenCounter:
    """A worker's counter, kept from task to task."""
    return TokenCounter(BpeFile.read(tokenizer_file))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Columns doc_id, n_bytes, n_tokens, over_limit: one row per row of ``docs``.

    Counts equal the tokenizer's own without begin or end tokens, truncation or
    padding; special strings inside a text are one token each. A null text is
    empty, repeated rows are counted each time, and a null doc_id stays null. Other
    columns are ignored. Workers read ``tokenizer_file`` themselves.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_file)
        for batch in slices(batches):
            counts = [counter.count(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                              "n_tokens": pa.array(counts, pa.int64())})

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return sized.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the whole documents table."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
