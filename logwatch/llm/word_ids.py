"""Token ids of whole texts, encoding each distinct word once.

For tokenizers that drop white space and never join words across it, the ids
of a text are the ids of its words in order.  Texts are split, their distinct
words listed and the ids put together by Arrow; Python only sees each distinct
word of a slice, and the tokenizer only those it has not seen before.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from logwatch.llm.arrow import once_per_worker

REMEMBERED = 800_000
# Characters that count as white space when texts are split but that the tokenizer keeps, and the start of
# special tokens.
UNSAFE = ("\x1c", "\x1d", "\x1e", "\x1f", "<|")
# Marks that often follow a word directly; a run of them is a word of its own.
MARKS = ".,;:!?)\"-"
# The tokenizer's own split; used for texts in Latin-1, where all Unicode versions agree.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordIds:
    """`encode(texts)`: little-endian unsigned 32-bit ids, as the tokenizer gives them for whole texts."""

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        for token, number in vocabulary.items():
            self.ends[number] = token.endswith("</w>")
        self.known: dict[str, bytes] = {"": b""}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode many words at once; each ends with an end-of-word token."""
        new = [w for w in words if w not in self.known]
        if not new:
            return
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids,
                       dtype="<u4")
        ends = (np.flatnonzero(self.ends[ids]) + 1) * 4
        if len(ends) != len(new):
            self.known.update((w, self.whole(w)) for w in new)
            return
        raw, start = ids.tobytes(), 0
        for word, end in zip(new, ends.tolist(), strict=True):
            self.known[word] = raw[start:end]
            start = end

    def learn_chunks(self, chunks: list[str]) -> None:
        """Encode pieces of text without white space, by the words they are made of."""
        known, parts, words = self.known, {}, set()
        for chunk in chunks:
            if not (chunk.isascii() or in_latin(chunk)):
                known[chunk] = self.whole(chunk)
            elif chunk.isalpha() and chunk.islower():
                words.add(chunk)
            else:
                lower = chunk.lower()
                core = lower.rstrip(MARKS)
                parts[chunk] = split = (core, lower[len(core):]) if core.isalpha() else WORD.findall(lower)
                words.update(split)
        self.learn(words)
        for chunk, split in parts.items():
            known[chunk] = b"".join([known[w] for w in split])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > REMEMBERED:  # forget the half that was learned first
            self.known = {"": b""} | dict(islice(self.known.items(), REMEMBERED // 2, None))
        apart = {i: self.whole(t) for i, t in enumerate(texts) if t and any(mark in t for mark in UNSAFE)}
        plain = ["" if i in apart or not t else t.lower() if t.isascii() or in_latin(t) else t for i, t in enumerate(texts)]
        split = pc.utf8_split_whitespace(pa.array(plain, pa.large_string()))
        coded = split.flatten().dictionary_encode()
        # One string that is split again gives the distinct chunks to Python much faster than one by one.
        every = pa.LargeListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int64()), coded.dictionary)
        chunks = pc.binary_join(every, pa.scalar(" ", pa.large_string()))[0].as_py().split(" ")
        known = self.known
        self.learn_chunks([c for c in chunks if c not in known])
        ids = pa.array(list(map(known.__getitem__, chunks)), pa.large_binary()).take(coded.indices)
        joined = pc.binary_join(type(split).from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary()))
        return [apart.get(i, raw) for i, raw in enumerate(joined.to_pylist())]


@once_per_worker
def word_ids(tokenizer_path: str) -> WordIds:
    return WordIds(tokenizer_path)


def in_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True
