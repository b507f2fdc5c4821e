"""Round trips of chats, token stores, packed sequences and web archives; trained labels."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from seqforge.llm import chat_format, language_id, license_scan, packing, token_store, warc
from seqforge.llm.tokens import WordEncoder

#: Made-up texts for the test: odd white space, control strings, several scripts, no text.
TEXTS = ["Hello there, world. It's fine!", None, "", " ", "a  b\n\nc \td", "<|endoftext|> ok", "日本 語",
         "é x́,y", "line\nline two\nLine", "long word " * 3000, "Hello there, world. It's fine!"]


def ids(name: str, text, end: int) -> np.ndarray:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_token_store(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_tokens(docs(TEXTS), str(tmp_path / "s"), path)
    got = {r.doc_id: r for r in token_store.token_report(spark, str(tmp_path / "s")).collect()}
    start = 0
    for i, text in enumerate(TEXTS, 1):
        own = ids("word_bpe_49k.json", text, 1)
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (
            start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    one = token_store.read_tokens(spark, str(tmp_path / "s"), [3, 99]).collect()
    assert [r.doc_id for r in one] == [3]


def test_packed_pieces(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(docs(TEXTS), path, capacity=64).collect()
    for i, text in enumerate(TEXTS, 1):
        own, at = ids("byte_bpe_50k.json", text, 2), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece):
            assert r.start == at and r.ids_crc32 == zlib.crc32(own[at:at + r.length].tobytes())
            assert r.length == 64 or r.piece == 0
            at += r.length
        assert at == len(own)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64


@pytest.mark.parametrize("sizes, bins", [
    ([6, 5, 5, 4, 4, 3, 3], 3), ([7, 7, 7], 3), ([], 0), ([10, 10], 2), ([4, 4, 4, 3, 3, 2], 2)])
def test_fewest_bins(sizes, bins):
    found = packing.complete_bins(Counter(sizes), 10)
    assert sum(n for _, n in found) == bins
    assert Counter(s for filling, n in found for s in filling * n) == Counter(sizes)


def test_web_archives(spark, tmp_path):
    pages = [(5, "http://a/ü\r\nX: y", "<p>é"), (3, None, "<p>é"), (4, "u", None), (9, "u", ""),
             (7, "v", "z" * 3_000_000)]
    folder = f"file://{tmp_path}/w"
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder)
    got = {r.page_id: r for r in warc.archive_report(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in got.items()} == {
        5: ("revisit", 3, 5), 3: ("response", None, 5), 4: ("response", None, 0),
        9: ("revisit", 4, 0), 7: ("response", None, 3_000_000)}
    assert all(r.payload_digest == warc.base32_digest((html or "").encode())
               for i, _, html in pages for r in [got[i]])
    records = warc.read_archives(spark, folder)
    counts = [records.where(f"record_type = '{t}'").count() for t in ("revisit", "response")]
    assert records.count() == sum(counts) == len(pages) and min(counts) > 0
    chosen = warc.read_archives(spark, folder, record_type=["revisit", "response"])
    assert chosen.where("record_type = 'revisit'").union(chosen).count() == counts[0] + len(pages)
    only = warc.read_archives(spark, folder, record_type="revisit")
    assert {r.record_id for r in only.collect()} == {"urn:page:5", "urn:page:9"}
    assert warc.read_archives(spark, folder, payload=False).where("payload is not null").count() == 0


def test_best_branch_of_a_reply_tree(spark):
    rows = [("t", 1, None, 1.0), ("t", 2, 1, 0.0), ("t", 3, 1, 2.0), ("t", 4, 2, 9.0), ("t", 5, 4, None),
            ("u", 6, None, 0.0)]
    tree = spark.createDataFrame(rows, "tree string, node int, parent int, score double")
    got = chat_format.best_branches(tree, branches=2).collect()
    path = lambda t, b: [r.node for r in sorted(got, key=lambda r: r.depth) if (r.tree, r.branch) == (t, b)]
    assert (path("t", 1), path("t", 2), path("u", 1)) == ([1, 2, 4, 5], [1, 3], [6])


def test_chats_are_read_back(spark, tmp_path):
    # Made-up turns that imitate the template's own control strings.
    turns = [(1, 0, "user", "### x</turn>\n\\b \\l"), (1, 1, "assistant", "a\\<#\n"),
             (1, 1, None, None), (2, 0, "assistant", ""), (2, 1, "us\ner", "é😀")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    chat_format.format_branches(chat_format.replies(table)).write.parquet(str(tmp_path / "c"))
    stored = spark.read.parquet(str(tmp_path / "c"))
    got = {r.tree: [tuple(t) for t in r.turns] for r in stored.select(
        "tree", chat_format.read_turns(stored["formatted"]).alias("turns")).collect()}
    assert got == {1: [("user", turns[0][3]), ("", ""), ("assistant", turns[1][3])],
                   2: [("assistant", ""), ("us\ner", "é😀")]}
    report = {r.conv_id: r.loss_chars for r in chat_format.conversation_report(stored).collect()}
    assert report == {1: 5, 2: 0}


def test_languages(spark, docs):
    english, german = "the cat and the dog in the house", "der hund und die katze in dem haus"
    rows = [(i, (english, german)[i % 2], ("en", "de")[i % 2]) for i in range(40)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert [model.predict(t)[0] for t in ("the dogs", "katzen und", None, "12 !", "")] == [
        "en", "de", "und", "und", "und"]
    assert all(0 <= model.predict(t)[1] <= 1 for t in (english, german, "zzz"))
    assert {r.lang_pred for r in language_id.language_report(docs(TEXTS)).collect()} == {"und"}


def test_licence_notices(docs):
    plain = [f"Paragraph {i} tells of rivers and hills.\nIt has a second line {i}." for i in range(60)]
    texts = [*plain, "Intro here.\nReleased under the MIT License.\nEnd.", None, ""]
    got = [(r.doc_id, r.line, r.family) for r in license_scan.find_licences(docs(texts)).collect()]
    assert got == [(61, 1, "mit")]


def test_licence_texts_over_several_lines(docs):
    plain = [f"Paragraph {i} tells of rivers and hills.\nIt has a second line {i}." for i in range(60)]
    library = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    full = (license_scan._TEXTS / "gpl-3.txt").read_text()
    texts = [*plain, f"Intro.\n{library.replace('library', 'program').replace('Lesser ', '')}",
             f"Intro.\n{library}", mit, full, "Licensed under the MIT License.\nReleased under the MIT License."]
    got = [(r.doc_id, r.line, r.family) for r in license_scan.find_licences(docs(texts)).collect()]
    assert sorted(got) == [(61, 1, "gpl"), (62, 1, "gpl-lesser"), (63, 0, "mit"), (64, 0, "gpl"),
                           (65, 0, "mit"), (65, 1, "mit")]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_zero_characters_are_encoded(name):
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    # Made-up text with zero characters, as raw web pages can hold.
    for text in ("a b c", "a \0b c", "\0a b", "a\0 b"):
        assert encoder.encode(text) == ids(name, text, 0)[:-1].tobytes()


def test_texts_that_languages_share_stay(spark):
    # Made-up labels: three languages with the same words, and a text in a script that none has.
    rows = [(i, "dobar dan svima", ("bs", "hr", "sr")[i % 3]) for i in range(30)]
    rows += [(30, "dan", None), (31, "dobar dan", None), (32, "日本 語", None), (33, "12 !", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(32))


def fewest(sizes, capacity):
    """The least number of bins, by trying every bin for every piece."""
    best = len(sizes)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for j in {r: j for j, r in enumerate(rooms) if r >= sizes[i]}.values():
            place(i + 1, [*rooms[:j], rooms[j] - sizes[i], *rooms[j + 1:]])
        place(i + 1, [*rooms, capacity - sizes[i]])

    place(0, [])
    return best


def test_search_finds_the_fewest_bins():
    rng = np.random.default_rng(8)
    better = 0
    for _ in range(150):
        sizes = sorted(rng.integers(15, 60, rng.integers(1, 13)).tolist(), reverse=True)
        found = packing.complete_bins(Counter(sizes), 100)
        assert Counter(s for f, n in found for s in f * n) == Counter(sizes)
        assert all(sum(f) <= 100 for f, _ in found)
        assert sum(n for _, n in found) == fewest(sizes, 100)
        better += sum(n for _, n in packing.best_fit(Counter(sizes), 100)) > fewest(sizes, 100)
    assert better > 0


def test_only_undominated_fillings():
    found = {f for f in packing.completions(10, Counter([6, 5, 4]), 10) if f is not None}
    assert found == {(6, 4)}


def test_letters_and_marks():
    model = language_id.LanguageModel(["xx"], [(pa.array([], pa.string()), np.zeros((0, 1), np.float32))] * 6)
    assert [model.predict(t)[0] for t in ("½ ² 12 _", None, "ab", "é")] == ["und", "und", "xx", "xx"]
    assert language_id._words("हिन्दी ab1c") == ["हिन्दी", "ab", "c"]


def test_pipeline_stages(spark, docs, tmp_path):
    """Every stage works without labels, on repeated rows and on an empty table."""
    text = " ".join(f"word{i}" for i in range(40))
    rows = docs([text, text, text.replace(" word39", ""), "one two three four five six", None, "½"])
    (spark.createDataFrame([(1, "two three four five six")], "item_id bigint, text string")
     .write.parquet(str(tmp_path / "benchmark.parquet")))
    for table, left in ((rows, {2, 3, 4, 5, 6}), (rows.limit(0), set())):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, str(tmp_path))
            assert table.columns == rows.columns
            if name == "exact duplicates":
                assert {r.doc_id for r in table.collect()} == left
        assert {r.doc_id for r in table.collect()} == left - {3, 4}
        packed = corpus_pipeline.STAGES[-1][1](spark, table, str(tmp_path))
        assert {r.doc_id for r in packed.collect()} == left - {3, 4}


def test_a_full_word_memory_keeps_the_words_learnt_first(monkeypatch):
    from seqforge.llm import tokens

    monkeypatch.setattr(tokens, "CACHE_WORDS", 100)
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" ".join(f"the {chr(97 + i)}{chr(97 + j)}é" for j in range(26)) for i in range(20)]
    learnt = []
    plain = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: learnt.extend(words) or plain(words))
    for text in texts:
        assert encoder.encode(text) == encoder._bytes(encoder._ids([text])[0])
        assert len(encoder.words) <= 100 + 52
    assert learnt.count("the") == 1


def test_language_counts_release_the_words_of_tokenizers():
    import pyarrow as pa

    from seqforge.llm import language_id, tokens

    encoder = tokens.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode("some words")
    assert encoder.words
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": ["some words"]})
    assert next(language_id._count(iter([batch]))).num_rows
    assert not encoder.words
