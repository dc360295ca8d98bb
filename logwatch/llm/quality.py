"""Keep documents that read like text, judged by how a public tokenizer cuts them.

Natural text in a language the vocabulary knows gives a steady number of
characters per token, few single-byte fallbacks and a broad mix of tokens.
Symbol noise, shouting, tables of fragments and broken encodings do not.  Each
language (or script, for other languages) has fixed limits, and documents
outside them are rejected.  So a verdict depends on the document alone: what
else a corpus holds, and how often, changes nothing.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logwatch.llm.arrow import int64, map_slices, once_per_worker, read_table

# Least letters and digits per token, least bits of token entropy and most single-byte
# fallbacks of a long text, under the vocabulary of `piece_bpe_32k.model`.  Those of de, en,
# es and fr lie just outside all of 3,093 distinct documents labelled good.  For the others
# there are no labels: their limits leave wide room around article 1 of the Universal
# Declaration of Human Rights.
LIMITS = {
    "de": (1.75, 6.5, 0.1), "en": (1.75, 6.5, 0.1), "es": (1.75, 6.5, 0.1), "fr": (1.75, 6.5, 0.1),
    "it": (1.5, 6.5, 0.1), "nl": (1.5, 6.5, 0.1), "pl": (1.2, 6.5, 0.1), "pt": (1.5, 6.5, 0.1),
    "ru": (1.3, 6.5, 0.1), "ja": (0.5, 5.5, 0.35), "zh": (0.5, 5.5, 0.35),
    "latin": (0.75, 5.5, 0.1), "cyrillic": (1.0, 5.5, 0.1), "greek": (0.5, 3.9, 0.1), "arabic": (0.5, 3.9, 0.1),
    "han": (0.5, 5.5, 0.35), "other": (0.25, 3.9, 1.0)}
# No text of any language has more letters per token or bits than this.
MOST_CHARS, MOST_BITS = 7.0, 12.0
# Of a long text's characters, at most this share are `SYMBOLS`; the documents labelled good
# have none, those labelled bad mostly 8 % and more.
MOST_SYMBOLS = 0.05
# Figures of short texts are unsteady: limits widen by this share over the root of the number of tokens.
SHORT_TEXT_ROOM = 2.8
SCRIPTS = {"latin": "[A-Za-z\\u00c0-\\u024f]", "cyrillic": "[\\u0400-\\u04ff]", "greek": "[\\u0370-\\u03ff]",
           "arabic": "[\\u0600-\\u06ff]", "han": "[\\u3040-\\u30ff\\u4e00-\\u9fff]"}
NOT_TEXT = bytes(b for b in range(128) if not chr(b).isalnum())
SYMBOLS = "#*$%&|<>"
REMEMBERED = 600_000
LANGUAGES = LIMITS.keys() - SCRIPTS.keys() - {"other"}
METRICS = ("chars_per_token", "byte_share", "entropy")


def repeated_window_words(codes: np.ndarray, size: int = 5) -> int:
    """How many words lie in windows of `size` words found at least twice; `codes` number the words."""
    n = len(codes) - size + 1
    if n < 2:
        return 0
    starts, window, distinct = np.arange(n), codes[:n], int(codes.max()) + 1
    for i in range(1, size):  # number the runs of each length in turn; one that is found once can't grow into a repeat
        window = np.unique(window * distinct + codes[starts + i], return_inverse=True)[1]
        twice = np.bincount(window, minlength=1)[window] > 1
        starts, window = starts[twice], window[twice]
    covered = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + size, -1)
    return int((np.cumsum(covered) > 0).sum())


def number_words(words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words, and for each of `words` its place among them."""
    numbers = dict(zip(dict.fromkeys(words), range(len(words)), strict=False))
    return list(numbers), np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))


class Fertility:
    """Letters and digits per token, share of byte fallbacks and token entropy of a text's words."""

    def __init__(self, model_path: str):
        self.model = SentencePieceProcessor(model_file=model_path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(words - self.known.keys())
        if new:  # even an empty call starts threads
            ids = self.model.encode([w.decode() for w in new], num_threads=1)
            self.known.update(zip(new, [array("i", i).tobytes() for i in ids], strict=True))

    def measure(self, words: list[bytes], codes: np.ndarray, letters: int) -> tuple[int, float, float, float]:
        """The figures of a text from its distinct, learned words and its words as places among them."""
        tokens = [self.known[w] for w in words]
        ids = np.frombuffer(b"".join(tokens), dtype=np.int32)
        if not len(ids):
            return 0, 0.0, 0.0, 0.0
        times = np.repeat(np.bincount(codes), [len(t) // 4 for t in tokens])
        kinds, places = np.unique(ids, return_inverse=True)
        counts = np.bincount(places, times)
        n = int(counts.sum())
        share = counts / n
        return (n, letters / n, float(share[self.is_byte[kinds]].sum()),
                float(-(share * np.log2(share)).sum() / np.log2(n + 1)))


@once_per_worker
def fertility_of(model_path: str) -> Fertility:
    return Fertility(model_path)


def measure_text(docs: DataFrame, model_path: str) -> DataFrame:
    """One row of counts and tokenizer figures per row of `docs(doc_id, text, lang)`."""

    def make():
        fertility = fertility_of(model_path)
        scripts = {name: re.compile(pattern) for name, pattern in SCRIPTS.items()}

        def row(text: str, lang: str | None) -> tuple:
            words = text.encode().split()
            letters = len(b"".join(words).translate(None, NOT_TEXT).decode())
            distinct, codes = number_words(words)
            word_chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
            lines = [line for line in text.split("\n") if line.encode().strip()]
            group = lang
            if lang not in LANGUAGES:
                found = {name: len(script.findall(text)) for name, script in scripts.items()}
                group = max(found, key=found.get)
                if 2 * found[group] < letters:
                    group = "other"
            return (len(codes), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
                    repeated_window_words(codes), group, *fertility.measure(distinct, codes, letters))

        def apply(ids, texts, langs):
            fertility.learn({word for t in texts if t for word in t.encode().split()})
            rows = list(zip(*(row(t or "", lang) for t, lang in zip(texts, langs, strict=True)), strict=True))
            names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "band",
                     "n_tokens", *METRICS)
            return {"doc_id": int64(ids)} | {
                n: pa.array(v, pa.string() if n == "band" else pa.float64() if n in METRICS else pa.int64())
                for n, v in zip(names, rows, strict=True)}
        return apply

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return map_slices(docs.select("doc_id", "text", lang.alias("lang")), make,
                      "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                      "n_repeat_words long, band string, n_tokens long, chars_per_token double, "
                      "byte_share double, entropy double")


def judge(measured: DataFrame) -> DataFrame:
    """`measured` with `base_failed` and `kept`, each row judged by itself."""
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    limits = F.create_map(*(c for band, values in LIMITS.items() for c in (F.lit(band), F.array(*map(F.lit, values)))))
    least_chars, least_bits, most_bytes = (limits[F.col("band")][i] for i in range(3))
    room = F.lit(SHORT_TEXT_ROOM) / F.sqrt(F.greatest("n_tokens", F.lit(1)))
    bits = F.col("entropy") * F.log2(F.col("n_tokens") + 1)
    normal = (F.col("chars_per_token").between(least_chars * (1 - room), MOST_CHARS * (1 + room))
              & bits.between(least_bits * (1 - room), F.lit(MOST_BITS))
              & (F.col("byte_share") <= most_bytes * (1 + room))
              & (F.col("n_symbols") <= MOST_SYMBOLS * (1 + room) * F.col("word_chars")))
    return measured.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & normal)


def quality_verdicts(docs: DataFrame, model_path: str) -> DataFrame:
    """Counts, tokenizer figures and verdict for every row of `docs(doc_id, text[, lang])`.

    Null and empty texts have no words and fail the base rules.  A null or
    unknown language uses the limits of the text's main script.  Repeated rows
    are judged alike and each returned; other columns are not read.  An empty
    table gives an empty result.
    """
    return judge(measure_text(docs, model_path)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "band", "n_tokens", *METRICS)


def document_quality(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The quality verdict of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return quality_verdicts(read_table(spark, base_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
