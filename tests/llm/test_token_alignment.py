"""Token alignment of two tokenizers against pairwise comparison of all byte ranges."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

from seqforge.llm import token_alignment
from seqforge.llm.token_alignment import TokenizerPair, align, alignment_report, pair_counts

#: Made-up texts for the test: odd white space, control strings, zero characters, several scripts.
TEXTS = ["Hello there, world. It's fine!", None, "", " ", "a  b\n\nc \td", "<|endoftext|> <s> ok</s>",
         "日本 語 ½ ﬁ", "é x́,y", "line\nline two\nLine", "zero\0 here", "▁ under ▁x",
         "unhappily unhappily unhappily 12345", "Hello there, world. It's fine!", "long word " * 300,
         "\nfirst", "last\n", "x y", "🙂 smile"]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name)
            for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens):
    ends = list(accumulate(map(len, tokens)))
    return [(end - len(t), end) for t, end in zip(tokens, ends)]


def brute_force(texts):
    """Groups as text and links of each text, from the tokens' byte ranges."""
    pair = TokenizerPair(*files())
    for text in texts:
        a, b = (ids.tolist() for ids in pair.encode(" " + (text or "")))
        tokens_a, tokens_b = [pair.bytes_a[i] for i in a], [pair.bytes_b[i] for i in b]
        raw = (" " + (text or "")).encode()
        if not text or b"".join(tokens_a) != raw or b"".join(tokens_b) != raw:
            yield 0, 0, "", []
            continue
        at_a, at_b = spans(tokens_a), spans(tokens_b)
        groups, low = [], 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, at) if low < e <= end)
                                   for ids, at in ((a, at_a), (b, at_b))))
            low = end
        links, j = [], 0
        for i, (start, end) in zip(a, at_a):
            while at_b[j][1] <= start:
                j += 1
            k = j
            while k < len(b) and at_b[k][0] < end:
                links.append((i, b[k]))
                k += 1
        yield len(a), len(b), ";".join(groups), links


def check(spark, docs, texts):
    found = list(brute_force(texts))
    documents, links = Counter(), Counter()
    for *_, own in found:
        documents.update(set(own))
        links.update(own)
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    want = {i: (n_a, n_b, groups.count(";") + 1 if groups else 0, len(own),
                sum(documents[link] == most[link[0]] for link in own), sum(documents[x] for x in own),
                hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for i, (n_a, n_b, groups, own) in enumerate(found, 1)}
    got = alignment_report(docs(texts), *files())
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want
    counts = pair_counts(align(docs(texts), *files())).collect()
    assert {(r.a, r.b): (r.documents, r.links) for r in counts} == {
        link: (documents[link], links[link]) for link in links}


def test_report_equals_brute_force(spark, docs):
    check(spark, docs, TEXTS)


def test_bitmaps_and_several_segments(spark, docs, monkeypatch):
    """Many documents with a link are marked in a bitmap, and segments that end early add up."""
    texts = [f"the same words {i % 7} the the" for i in range(1400)]
    check(spark, docs, texts + TEXTS)
    long = align(docs(texts).coalesce(1), *files()).where("plane = 0").selectExpr(
        f"max(octet_length(bits)) = {token_alignment.BITMAP} as full").first()
    assert long.full


def test_without_documents(spark, docs):
    assert alignment_report(docs(["x"]).limit(0), *files()).count() == 0
    assert [tuple(r)[1:] for r in alignment_report(docs([None, ""]), *files()).collect()] == [
        (0, 0, 0, 0, 0, 0, "")] * 2


def test_words_beside_one_that_loses_bytes():
    """The second tokenizer turns the made-up word after a line break into a space; its neighbours stay known."""
    aligner = token_alignment.Aligner(*files())
    texts = ["first\n▁x zz", "first zz", "zz\nfirst"]
    want = [(n_a, n_b, groups) for n_a, n_b, groups, _ in brute_force(texts)]
    found = [(n_a, n_b, groups) for n_a, n_b, _, groups, _ in aligner.documents(texts[:1])]
    found += [(n_a, n_b, groups) for n_a, n_b, _, groups, _ in aligner.documents(texts[1:])]
    assert found == want
    assert [aligner.known[w] >= 0 for w in ("first", "\n▁x", "zz")] == [True, False, True]
