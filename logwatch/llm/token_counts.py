"""Count a text's tokens with a finite-state transducer compiled from the tokenizer.

The greedy merges of a byte-pair vocabulary have a local property: a sequence
of tokens is the encoding of its text exactly when every two neighbours are
the encoding of theirs.  So the encoding of a prefix ends in one certain
token, and the last tokens of a few earlier prefixes decide the next one.
`CountingTransducer` turns that into a deterministic machine over the bytes of
a word, whose transitions carry the change in the number of tokens.  States
are made when a text first needs them, and texts share them.

A token never spans the end of a word, so each place where white space begins
puts the machine back to its start.  That makes long texts divisible: a chunk,
cut anywhere, is summed up by `ChunkCount`, and neighbours combine in any
grouping into the count of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from logwatch.llm.arrow import int64, map_slices, once_per_worker, read_table

# White space as the tokenizer's pattern sees it, and one stretch: white space, then a word.
SPACE = "\t-\r \x85\xa0" + "".join(map(chr, (
    0x1680, *range(0x2000, 0x200b), 0x2028, 0x2029, 0x202f, 0x205f, 0x3000)))
STRETCH = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WORD_END = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")

CHUNK_CHARS = 1 << 20
# Remembered stretches and states; both are dropped and made anew beyond this many.
REMEMBERED = 600_000


class CountingTransducer:
    """The number of tokens of one word, given as the tokenizer's byte characters."""

    def __init__(self, merges: list[tuple[str, str]], vocabulary: dict[str, int]):
        self.merges = merges
        self.rank = {pair: rank for rank, pair in enumerate(merges)}
        self.made = {left + right: rank for rank, (left, right) in enumerate(merges)}
        self.next: list[dict[str, int]] = [{}]  # a trie of the tokens
        self.token: list[str | None] = [None]
        for token in vocabulary:
            node = 0
            for char in token:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    self.token.append(None)
                node = self.next[node][char]
            self.token[node] = token
        self.pairs: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        # A state lists the token prefixes that end here: trie node, last token
        # before it, and tokens up to there less the tokens up to here.
        key = ((0, None, 0),)
        self.start: dict = {}
        self.states, self.keys = {key: self.start}, {id(self.start): key}
        self.pairs.clear()

    def neighbours(self, left: str | None, right: str) -> bool:
        """Whether `left`, `right` is how their joint text is encoded.

        Merges are taken back, latest first, at the border of the two.  If a
        merge across the border ranks before the one just taken back, the
        encoder would have crossed the border.
        """
        if left is None:
            return True
        pair = (left, right)
        if pair not in self.pairs:
            latest = len(self.rank)
            while valid := self.rank.get((left, right), latest) >= latest:
                in_left, in_right = self.made.get(left, -1), self.made.get(right, -1)
                if in_left == in_right == -1:
                    break
                if in_left > in_right:
                    latest, left = in_left, self.merges[in_left][1]
                else:  # of equal merges the left one comes first
                    latest, right = in_right + 1, self.merges[in_right][0]
            self.pairs[pair] = valid
        return self.pairs[pair]

    def transition(self, state: dict, char: str) -> tuple[dict, int]:
        reached, last, change = [], None, 0
        for node, before, tokens in self.keys[id(state)]:
            node = self.next[node].get(char)
            if node is None:
                continue
            if last is None and self.token[node] and self.neighbours(before, self.token[node]):
                last, change = self.token[node], tokens + 1
            if self.next[node]:
                reached.append((node, before, tokens))
        key = (*((node, before, tokens - change) for node, before, tokens in reached), (0, last, 0))
        if key not in self.states:
            self.states[key] = new = {}
            self.keys[id(new)] = key
        state[char] = found = (self.states[key], change)
        return found

    def count(self, word: str) -> int:
        if len(self.states) > REMEMBERED // 2:
            self.reset()
        state, tokens = self.start, 0
        for char in word:
            state, change = state.get(char) or self.transition(state, char)
            tokens += change
        return tokens


class ChunkCount(NamedTuple):
    """A chunk of text: what precedes its first word end, the tokens after that, what is open at its end.

    `tokens` is None while the chunk has no word end; all of it is then in `head`.
    """

    head: str
    tokens: int | None = None
    tail: str = ""


class TokenCounter:
    """Token counts equal to the tokenizer's own for whole texts.

    Special tokens written in a text count as one token each, as the library's
    default has it.
    """

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            stored = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in stored["model"]["merges"]]
        self.split = Tokenizer.from_file(tokenizer_path).pre_tokenizer.pre_tokenize_str
        self.transducer = CountingTransducer(merges, stored["model"]["vocab"])
        special = [re.escape(t["content"]) for t in stored["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.known: dict[str, int] = {}
        self.counted: dict[str, int] = {}

    def stretch(self, text: str) -> int:
        """Tokens of white space and the word after it."""
        plain = self.special.split(text)
        tokens = len(plain) - 1
        for part in plain:
            for word, _ in self.split(part) if part else ():
                if word not in self.counted:
                    self.counted[word] = self.transducer.count(word)
                tokens += self.counted[word]
        return tokens

    def words(self, text: str) -> int:
        known = self.known
        stretches = STRETCH.findall(text)
        try:
            return sum(map(known.__getitem__, stretches))
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            if len(self.counted) > REMEMBERED:
                self.counted.clear()
            for new in stretches:
                if new not in known:
                    known[new] = self.stretch(new)
            return sum(map(known.__getitem__, stretches))

    def chunk(self, text: str) -> ChunkCount:
        first = WORD_END.search(text)
        if not first:
            return ChunkCount(text)
        last = len(text)
        while not WORD_END.match(text, last):
            last -= 1
        return ChunkCount(text[:first.end()], self.words(text[first.end():last]), text[last:])

    def combine(self, left: ChunkCount, right: ChunkCount) -> ChunkCount:
        """The count of two neighbouring chunks as one; associative."""
        if left.tokens is None or right.tokens is None:
            # One side has no word end, but one may lie where the two meet.
            if left.tokens is None and right.tokens is None:
                return self.chunk(left.head + right.head)
            if left.tokens is None:
                joined = self.chunk(left.head + right.head)
                if joined.tokens is None:
                    return ChunkCount(joined.head, right.tokens, right.tail)
                return ChunkCount(joined.head, joined.tokens + self.words(joined.tail) + right.tokens,
                                  right.tail)
            joined = self.chunk(left.tail + right.head)
            if joined.tokens is None:
                return left._replace(tail=joined.head)
            return ChunkCount(left.head, left.tokens + self.words(joined.head) + joined.tokens, joined.tail)
        return ChunkCount(left.head, left.tokens + self.words(left.tail + right.head) + right.tokens,
                          right.tail)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(text) <= CHUNK_CHARS:
            return self.words(text)
        chunks = (self.chunk(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS))
        whole = reduce(self.combine, chunks)
        return self.words(whole.head) + (whole.tokens or 0) + self.words(whole.tail)


@once_per_worker
def token_counter(tokenizer_path: str) -> TokenCounter:
    return TokenCounter(tokenizer_path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """`doc_id, n_bytes, n_tokens, over_limit` for every row of `docs(doc_id, text)`.

    Null and empty texts have 0 bytes and tokens.  Rows are counted one by
    one, so repeated rows and null ids stay as they are; other columns are
    not read.
    """

    def make():
        counter = token_counter(tokenizer_path)

        def apply(ids, texts):
            tokens = [counter.count(t) for t in texts]
            return {"doc_id": int64(ids), "n_bytes": int64([len((t or "").encode()) for t in texts]),
                    "n_tokens": int64(tokens), "over_limit": pa.array([n > limit for n in tokens])}
        return apply

    return map_slices(docs.select("doc_id", "text"), make,
                      "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the byte-level vocabulary, flagged over 512 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
