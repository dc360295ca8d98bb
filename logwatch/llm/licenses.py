"""Find licence texts and notices in documents with a positional rare-word index.

Every template is indexed under its rarest words, by their frequency over the
whole corpus, with their positions.  A document's licence words are looked up,
each hit names a template and the place where it would start, and hits that
agree on a place are counted.  A place with enough of them is verified on the
template's key phrase.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwatch.llm.arrow import int64, map_slices, read_table, text_array


class Template(NamedTuple):
    label: str
    phrase: str  # must stand in the document, word for word, at its place in the template
    text: str


# Names of licences: each place counts, and the text is the key phrase itself.
NAMES = tuple(Template(label, phrase, phrase) for phrase, label in (
    ("gnu general public license", "gpl"), ("apache license", "apache"),
    ("cc by", "cc-by"), ("mit license", "mit")))

# Opening passages of public licence texts and notices.
TEXTS = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy",
             "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files the software to deal in the software without restriction"),
    Template("isc", "permission to use copy modify and or distribute this software",
             "permission to use copy modify and or distribute this software for any purpose with or without fee "
             "is hereby granted provided that the above copyright notice and this permission notice appear"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met redistributions of source code must retain"),
    Template("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general",
             "this program is free software you can redistribute it and or modify it under the terms of the "
             "gnu general public license as published by the free software foundation"),
    Template("lgpl", "gnu lesser general public license",
             "under the terms of the gnu lesser general public license as published by the free software foundation"),
    Template("agpl", "gnu affero general public license",
             "under the terms of the gnu affero general public license as published by the free software foundation"),
    Template("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    Template("gpl-3.0", "gnu general public license version 3",
             "licensed under the gnu general public license version 3"),
    Template("gpl-2.0", "gnu general public license version 2",
             "licensed under the gnu general public license version 2"),
    Template("mpl-2.0", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Template("unlicense", "released into the public domain",
             "this is free and unencumbered software released into the public domain"),
)
TEMPLATES = NAMES + TEXTS

# Words of a template kept in the index, and the share of them that must agree on a place.
INDEXED_WORDS = 8
AGREEING = 0.5
# Templates of at least this many words need agreeing words beside their key phrase.
LONG_TEXT = 20

# Words are runs of a-z, 0-9 and anything beyond ASCII.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class Found(NamedTuple):
    template: int
    start: int  # of the key phrase, in words
    score: float


class RareWordIndex:
    def __init__(self, templates: tuple[Template, ...], rarity: dict[bytes, float]):
        self.templates = templates
        self.phrases = [words_of(t.phrase) for t in templates]
        self.at, self.needed, self.size = [], [], []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, template in enumerate(templates):
            words, phrase = words_of(template.text), self.phrases[number]
            self.at.append(next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase))
            # The rarest word of the key phrase is always indexed, so that no place is missed.
            rarest = sorted(set(words), key=lambda w: (-rarity.get(w, math.inf), w))
            kept = {*rarest[:INDEXED_WORDS], next(w for w in rarest if w in phrase)}
            places = [(w, i) for i, w in enumerate(words) if w in kept]
            self.size.append(len(places))
            # Names and short notices are decided by their key phrase; long texts need agreeing words too.
            self.needed.append(1 if len(words) < LONG_TEXT else int(AGREEING * len(places)))
            for word, i in places:
                self.postings[word].append((number, i))

    def find(self, words: list[bytes]) -> list[Found]:
        """Every verified place of a template's key phrase."""
        if self.postings.keys().isdisjoint(words):
            return []
        agreeing: Counter = Counter()
        for i, word in enumerate(words):
            if word in self.postings:
                agreeing.update((number, i - offset) for number, offset in self.postings[word])
        found = []
        for (number, start), hits in agreeing.items():
            at, phrase = start + self.at[number], self.phrases[number]
            if at >= 0 and hits >= self.needed[number] and words[at:at + len(phrase)] == phrase:
                found.append(Found(number, at, hits / self.size[number]))
        return found


def word_rarity(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[bytes, float]:
    """Inverse document frequency of the templates' words over all of `docs`."""
    vocabulary = frozenset(w for t in templates for w in words_of(t.text))

    def make():
        def apply(texts):
            seen: Counter = Counter()
            for text in texts:
                seen.update(vocabulary.intersection(words_of(text)))
            seen[b""] = len(texts)
            return {"word": text_array([w.decode() for w in seen]), "docs": int64(list(seen.values()))}
        return apply

    counts = map_slices(docs.select("text"), make, "word string, docs long").groupBy("word").agg(
        F.sum("docs").alias("docs"))
    # One row per word of the templates, however large the corpus.
    number = {r["word"].encode(): r["docs"] for r in counts.collect()}
    total = number.pop(b"", 0)
    return {w: math.log((1 + total) / (1 + number.get(w, 0))) for w in vocabulary}


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licence names and texts found in every row of `docs(doc_id, text)`.

    `n_base`, `first_word`, `last_word` and `base_labels` tell of licence
    names; `labels` adds the texts' and notices' own labels; `score` is the
    share of the best template's indexed words found in place.  Null and
    empty texts have no words and no labels, a score of 0 and null places.
    Repeated rows are scanned alike; other columns are not read.
    """
    rarity = word_rarity(docs, templates)

    def make():
        index = RareWordIndex(templates, rarity)

        def row(text: str | None) -> tuple:
            words = words_of(text)
            found = index.find(words)
            names = [f for f in found if templates[f.template].text == templates[f.template].phrase]
            starts = [f.start for f in names]
            labels = [",".join(sorted({templates[f.template].label for f in some})) for some in (names, found)]
            return (len(words), len(names), min(starts, default=None), max(starts, default=None), *labels,
                    max((f.score for f in found), default=0.0))

        def apply(ids, texts):
            n, base, first, last, base_labels, labels, score = zip(*map(row, texts), strict=True)
            return {"doc_id": int64(ids), "n_words": int64(n), "n_base": int64(base), "first_word": int64(first),
                    "last_word": int64(last), "base_labels": text_array(base_labels),
                    "labels": text_array(labels), "score": pa.array(score, pa.float64())}
        return apply

    return map_slices(docs.select("doc_id", "text"), make,
                      "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                      "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences named or quoted in each document."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
