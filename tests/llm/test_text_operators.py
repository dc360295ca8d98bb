"""Operators on document texts against brute-force versions, on small made-up rows."""

from __future__ import annotations

import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logwatch.llm import decontamination, licenses, line_dedup, packing, quality, simhash, token_counts, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
DOCS = "doc_id long, text string, lang string, fingerprint string, component string"
LONG = "word " * 30_000 + "end"
# Made up: odd characters, control strings, nulls, repeated rows and a very long text.
ODD = [None, "", " \n\t ", "one", "Two words", "a\x1cb \xa0 c\x85d", "<|endoftext|> x<|endoftext|>", "'Don't 'S 日本語 İ ß",
       "tie tie tie tie tie tie tie tie", LONG, "x" * 5000, "🙂" * 40, "line\n\n\nline\nline\r\nline"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en" if i % 2 else None, "clash", None) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[4], rows[4]], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def by_id(frame, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in frame.collect()}


def test_token_counts_equal_the_library(odd, none, monkeypatch):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD)}
    counted = token_counts.count_tokens(odd, path)
    assert counted.count() == len(ODD) + 2
    assert by_id(counted, "n_tokens") == want
    assert token_counts.count_tokens(none, path).count() == 0
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 5)  # every text is summed up from many chunks
    counter = token_counts.TokenCounter(path)
    assert [counter.count(t) for t in ODD if t != LONG] == [want[i] for i, t in enumerate(ODD) if t != LONG]


def test_packed_pieces_hold_every_token_once(spark, odd, none):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.token_pieces(odd, path).checkpoint()
    packed = packing.pack_pieces(pieces, island_pieces=4).toPandas().sort_values(["sequence_id", "offset"])
    sizes = packed.groupby("sequence_id").length
    assert sizes.sum().max() <= 4096
    assert (sizes.cumsum() - packed.length == packed.offset).all()
    assert len(sizes) == -(-packed.length.sum() // 4096)
    for doc_id, text in enumerate(ODD):
        rows = packed[packed.doc_id == doc_id].drop_duplicates("piece").sort_values("piece")
        ids = np.frombuffer(b"".join(map(bytes, rows.ids)), dtype="<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    whole = packing.sequence_ids(packing.pack_pieces(pieces)).toPandas()
    assert sum(map(len, whole.ids)) == 4 * packed.length.sum()
    assert packing.pack_documents(none, path).count() == 0


def test_packed_documents_make_up_training_sequences(spark, odd, tmp_path):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    packed = packing.pack_documents(odd, path).checkpoint()
    sequences = {r.sequence_id: bytes(r.ids) for r in packing.sequence_ids(packed).collect()}
    rows = packed.collect()
    assert sum(map(len, sequences.values())) == 4 * sum(r.length for r in rows)
    for r in rows:
        assert sequences[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == bytes(r.ids)
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    sums = packing.packed_documents(spark, str(tmp_path), TOKENIZERS).collect()
    assert sorted((r.doc_id, r.piece, r.ids_crc32) for r in sums) == sorted(
        (r.doc_id, r.piece, crc32(r.ids)) for r in rows)


def test_packing_needs_no_more_sequences_than_space(spark):
    lengths = np.random.default_rng(3).integers(1, 3000, 2000).tolist()
    pieces = spark.createDataFrame([(n,) for n in lengths], "length long")
    packed = packing.pack_pieces(pieces, island_pieces=300).toPandas()
    assert len(packed) == 2000
    assert packed.sequence_id.nunique() <= 1.02 * sum(lengths) / 4096 + 1


def plain_fingerprint(text: str | None) -> int:
    """Each bit in turn, set if over half of all three-word shingles have it in their XXH64 of seed 42."""
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_components_equal_brute_force(spark, odd, none):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [*ODD, *(base + f" tail{i}" for i in range(12)), base, base, "quite another text of its own"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = simhash.near_duplicates(docs).toPandas().set_index("doc_id").sort_index()
    prints = [plain_fingerprint(t) for t in texts]
    assert [f % (1 << 64) for f in found.fingerprint.tolist()] == prints
    least = list(range(len(texts)))
    for _ in texts:
        least = [min(least[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3)
                 for i in range(len(texts))]
    assert found.component_id.tolist() == least
    assert prints[0] == prints[1] == prints[2] == 0
    assert simhash.near_duplicates(odd).count() == len(ODD) + 2
    assert simhash.near_duplicates(none).count() == 0


def test_lines_lose_later_copies_of_passages_only(spark, odd, none):
    texts = ["a\nb\nc\nd", "x\n a\nb\nc\ny", "b\nc\nd", "b\nc", "k\nk\nk\nk\nk", None, "", "q\n\nr\ns", "q\nr\n\ns\nt"]
    docs = spark.createDataFrame([(i, t, "same", 9) for i, t in enumerate(texts)],
                                 "doc_id long, text string, gone string, n_chars long")
    kept = line_dedup.remove_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert by_id(kept, "text") == {
        0: "a\nb\nc\nd", 1: "x\ny", 2: "", 3: "b\nc", 4: "k", 5: None, 6: "", 7: "q\n\nr\ns", 8: "\nt"}
    assert line_dedup.remove_repeated_lines(odd).count() == len(ODD) + 2
    assert line_dedup.remove_repeated_lines(none).count() == 0


def test_removed_lines_equal_a_plain_search(spark):
    rng = np.random.default_rng(6)
    lines = ["alpha", " beta", "gamma\t", "delta", "", "beta ", "  "]
    texts = ["\n".join(rng.choice(lines, rng.integers(1, 14))) for _ in range(80)]
    texts += ["\n".join(f"only {i} {j}" for j in range(5)) for i in range(5)]
    seen, want = set(), {}
    for doc_id, text in enumerate(texts):
        split = text.split("\n")
        filled = [i for i, line in enumerate(split) if line.strip()]
        gone = set()
        for i in range(len(filled) - 2):
            window = tuple(split[n].strip() for n in filled[i:i + 3])
            if window in seen:
                gone.update(filled[i:i + 3])
            seen.add(window)
        want[doc_id] = "\n".join(line for i, line in enumerate(split) if i not in gone)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    assert by_id(line_dedup.remove_repeated_lines(docs), "text") == want


def test_quality_counts_and_verdicts(spark, odd, none):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    assert SentencePieceProcessor(model_file=model).vocab_size() == 32_000
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered))

    judged = quality.quality_verdicts(odd, model)
    assert by_id(judged, *columns) == {i: brute(t) for i, t in enumerate(ODD)}
    assert quality.quality_verdicts(none, model).count() == 0
    rng = np.random.default_rng(1)
    common = "the people of this town have often walked along a quiet river in early morning light with old friends".split()
    good = [" ".join(rng.permutation(common * 3)[:50]) for _ in range(60)]
    noisy = ["&&& ".join(rng.permutation(common * 3)[:50]) for _ in range(3)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + noisy)], "doc_id long, text string, lang string")
    kept = by_id(quality.quality_verdicts(docs, model), "kept")
    assert all(kept[i] for i in range(60))
    assert not any(kept[i] for i in range(60, 63))


def test_copies_of_a_document_reject_no_other(spark):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    copied = ("The committee met on Tuesday to hear what the engineers had found under the old bridge, and after a long "
              "debate its members agreed that the northern pillar should be rebuilt before winter. ")
    other = ("My grandmother kept bees behind the house; each summer we sold honey at the market, bought shoes with the "
             "money, then walked home singing while swallows dived low over fields of ripening barley. ")
    end = "Nobody objected, so work began at once with borrowed tools."
    docs = spark.createDataFrame([(i, (copied if i < 40 else other) + end, "en") for i in range(41)],
                                 "doc_id long, text string, lang string")
    assert by_id(quality.quality_verdicts(docs, model), "kept") == dict.fromkeys(range(41), True)


def test_common_or_lonely_junk_is_rejected(spark):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    rng = np.random.default_rng(4)
    parts = "price size colour weight order total street number region customer delivery invoice".split()
    # Made up: fragments of tables, most of the rows, and one very long text of noise.
    junk = [" | ".join(f"{w}{i}" for w in rng.permutation(parts * 6) for i in rng.integers(0, 90, 1)) for _ in range(30)]
    noise = " ".join(f"{w}{i}$$$" for i, w in enumerate(rng.permutation(parts * 500)))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*junk, noise])],
                                 "doc_id long, text string, lang string")
    assert by_id(quality.quality_verdicts(docs, model), "base_failed", "kept") == dict.fromkeys(range(31), (False, False))


def test_short_texts_are_judged_too(spark):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    docs = spark.createDataFrame([  # the second and third are made-up noise
        (1, "We left early because the last train home was already full.", "en"),
        (2, "We&&& left$$$ early*** because the### last train&&& home was$$$ full.", "en"),
        (3, "x~ q~ x~ z~ q~ q~ z~ x~ x~ z~ z~ q~ z~ q~ x~ x~", "en")], "doc_id long, text string, lang string")
    judged = quality.quality_verdicts(docs, model)
    assert judged.where("n_tokens < 50 and not base_failed").count() == 3
    assert by_id(judged, "kept") == {1: True, 2: False, 3: False}


def test_license_names_equal_a_plain_search(spark):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    rng = np.random.default_rng(7)
    parts = ["gnu", "General", "public", "LICENSE", "apache", "mit", "cc", "by", "é", "x1", *phrases]
    texts = ["".join(str(w) + rng.choice([" ", "\n", ", ", "-", ""], p=[0.6, 0.1, 0.1, 0.1, 0.1]) for w in rng.choice(parts, 25))
             for _ in range(300)]

    def plain(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        return (len(words), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted({label for _, label in places})))

    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert by_id(found, "n_words", "n_base", "first_word", "last_word", "base_labels") == {
        i: plain(t) for i, t in enumerate(texts)}


def test_license_names_and_texts(spark, odd, none):
    texts = ["Released under the MIT License.", "gnu General-Public license; MIT license mit license", "cc by", None,
             "cc-by-nc 4.0", "the license", "Licensed under the Apache License, Version 2.0.", "GNU\nGENERAL PUBLIC\tLICENSE",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the Software), to deal in the Software without restriction"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.scan_licenses(docs), "n_base", "first_word", "last_word", "base_labels", "labels")
    assert found[0] == (1, 3, 3, "mit", "mit")
    assert found[1] == (3, 0, 6, "gpl,mit", "gpl,mit")
    assert found[2][3] == "cc-by" and found[3] == (0, None, None, "", "")
    assert found[4][4] == "cc-by,cc-by-nc" and found[5][4] == ""
    assert found[6][4] == "apache,apache-2.0" and found[7][3] == "gpl"
    assert found[8] == (0, None, None, "", "mit")
    assert licenses.scan_licenses(odd).count() == len(ODD) + 2
    assert licenses.scan_licenses(none).count() == 0


def test_benchmark_items_are_found_whole_and_reordered(spark, odd, none):
    words = [f"term{i}" for i in range(40)]
    items = [(1, " ".join(words)), (1, " ".join(words)), (2, None), (3, "too short"), (4, "again " * 30)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Before, " + ", ".join(words).upper() + " after"), (2, " ".join(words[20:] + ["gap"] + words[:20])),
        (3, " ".join(words[:10])), (4, " ".join(words[::-1])), (5, "again " * 500), (6, None)], "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs.unionAll(docs.where("doc_id = 2")), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["n_tiles"]) for r in found) == [(1, 1, 1), (2, 1, 2), (2, 1, 2), (5, 4, 1)]
    assert decontamination.benchmark_leaks(odd, benchmark).count() == 0
    assert decontamination.benchmark_leaks(none, benchmark).count() == 0
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def exhaustive_tiling(item: list, text: list, least: int) -> int:
    """Words covered when every common passage is tried, the longest first."""
    free_item, free_text, covered = set(range(len(item))), set(range(len(text))), 0
    for size in range(len(item), least - 1, -1):
        for i in range(len(item) + 1 - size):
            for j in range(len(text) + 1 - size):
                if item[i:i + size] == text[j:j + size]:
                    a, b = set(range(i, i + size)), set(range(j, j + size))
                    if a <= free_item and b <= free_text:
                        free_item, free_text, covered = free_item - a, free_text - b, covered + size
    return covered


def test_leaks_equal_tiling_every_pair(spark):
    rng = np.random.default_rng(9)
    items = [rng.integers(0, 50, rng.integers(3, 30)).tolist() for _ in range(12)]
    texts = []
    for i in range(60):
        item = items[i % 12]
        cut = int(rng.integers(0, len(item)))
        texts.append([*rng.integers(0, 50, 8), *item[cut:], *rng.integers(0, 50, i % 3), *item[:cut - i % 5]])

    def table(rows, name):
        return spark.createDataFrame([(i, " ".join(f"w{w}" for w in r)) for i, r in enumerate(rows)], f"{name} long, text string")

    want = {(d, i): exhaustive_tiling(item, text, 5) / len(item) for d, text in enumerate(texts) for i, item in enumerate(items)}
    want = {pair: share for pair, share in want.items() if share >= 0.6}
    assert 20 < len(want) < 60
    for filter_bits in (15, 28):  # the smaller one lets many seeds through that match nothing
        found = decontamination.benchmark_leaks(table(texts, "doc_id"), table(items, "item_id"), filter_bits=filter_bits)
        assert {(r["doc_id"], r["item_id"]): r["coverage"] for r in found.collect()} == want


def test_tiles_cover_as_much_as_exhaustive_tiling():
    rng = np.random.default_rng(5)
    for _ in range(200):
        item, text = (rng.integers(0, 3, n).tolist() for n in (12, 25))
        tiles = decontamination.tile(item, text, 3)
        want = exhaustive_tiling(item, text, 3)
        assert all(item[i:i + n] == text[j:j + n] for i, j, n in tiles)
        assert sum(n for _, _, n in tiles) == want


def test_toxicity_on_held_out_documents(spark, odd, none):
    rng = np.random.default_rng(2)
    plain, rude = [f"plain{i}" for i in range(300)], ["nastyword", "vileword", "crudeword", "meanword"]  # made up
    rows = []
    for i in range(1600):
        bad = i % 5 == 0
        words = [*rng.choice(plain, 60), *(rng.choice(rude, 2) if bad else [])]
        rows.append((i, " ".join(rng.permutation(words)), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.where("doc_id < 1000").select("doc_id", "toxic"))
    found = by_id(toxicity.severity(docs, model), "toxic")
    held_out = [found[i] == bool(bad) for i, _, bad in rows if i >= 1000]
    assert np.mean(held_out) > 0.98
    assert toxicity.severity(odd, model).count() == len(ODD) + 2
    assert toxicity.severity(none, model).count() == 0
    assert (toxicity.train(none, none.selectExpr("doc_id", "1 as toxic")).weights == 0).all()
