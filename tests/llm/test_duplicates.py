"""Exact copies, similar documents, leaks and repeated passages against brute force."""

import random

import pytest

from seqforge.llm import jaccard_join
from seqforge.llm.components import connected_components
from seqforge.llm.decontamination import drop_leaks, find_leaks
from seqforge.llm.exact_dedup import drop_exact_duplicates, duplicate_report
from seqforge.llm.jaccard_join import similar_documents
from seqforge.llm.line_dedup import drop_repeated_passages


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


def shingles(text, size):
    own = (text or "").lower().split()
    return {tuple(own[i:i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()


def test_exact_copies(docs):
    texts = ["Same text", "same TEXT", None, "", "other", "É", "é", "x" * 100_000, "X" * 100_000]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in duplicate_report(docs(texts)).collect()}
    assert got == {1: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True),
                   5: (5, 1, True), 6: (6, 1, True), 7: (7, 1, True), 8: (9, 2, False),
                   9: (9, 2, True)}
    kept = drop_exact_duplicates(docs(texts))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6, 7, 9]
    assert kept.columns == docs(texts).columns


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (102, 100)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == {
        **{i: 1 for i in range(1, 41)}, 100: 100, 101: 100, 102: 100}


def near_copies() -> list:
    """A text, near copies at all distances around the threshold, copies and odd rows."""
    base, texts = words(1, 120), []
    for i in range(60):
        own = list(base)
        rng = random.Random(i)
        for place in rng.sample(range(len(own)), i % 9):
            own[place] = f"new{i}x{place}"
        texts.append(" ".join(own))
    passage = " ".join(words(2, 12))
    texts += [f"{' '.join(words(100 + i, 40))} {passage}" for i in range(20)]
    return texts + [None, "", "  ", "two words", "Two  WORDS", "one", " ".join(base).upper()]


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_similar_documents(docs, size, percent):
    texts = near_copies()
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in similar_documents(docs(texts), size, percent).collect()}
    assert got == {i + 1: (len(s), root[i] + 1) for i, s in enumerate(sets)}


def test_no_documents(docs):
    empty = docs(["x"]).limit(0)
    assert similar_documents(empty).count() == duplicate_report(empty).count() == 0
    assert drop_repeated_passages(empty).count() == 0


def test_leaks(spark, docs):
    items = [" ".join(words(50 + i, n)) for i, n in enumerate((5, 9, 14, 30, 60, 200))]
    texts = [None, "", "short"]
    for i, item in enumerate(items):
        own = item.upper().split()
        texts += [" ".join([*words(i, 3000), *own, *words(i + 70, 500)]), item,
                  " ".join([*words(i, 50), *own[:len(own) // 2]])]
    table = spark.createDataFrame([*enumerate([*items, None, "short"])], "item_id bigint, text string")
    want = {(d, i) for d, t in enumerate(texts, 1) for i, item in enumerate([*items, None, "short"])
            if (own := shingles(item, 5)) and 100 * len(own & shingles(t, 5)) >= 80 * len(own)}
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs(texts), table).collect()} == want
    clean = {r.doc_id for r in drop_leaks(docs(texts), table).collect()}
    assert clean == set(range(1, len(texts) + 1)) - {d for d, _ in want}


def test_repeated_passages(docs):
    passage = [" ".join(words(i, 12)) for i in range(30)]
    own = [[f"own {d} {i}" for i in range(6)] for d in range(3)]
    texts = ["\n".join([*own[0], *passage, "end"]), "\n".join([*own[1][:3], *passage, *own[1][3:]]),
             "\n".join(own[2]), None, ""]
    got = {r.doc_id: r for r in drop_repeated_passages(docs(texts)).collect()}
    assert [got[i].text for i in (1, 3, 4, 5)] == [texts[0], texts[2], None, ""]
    left = got[2].text.split("\n")
    assert set(own[1]) <= set(left) and got[2].removed_lines >= 20
    assert len(left) + got[2].removed_lines == 36


def brute_force_runs(texts):
    """Lines by text and place that lie in a run of lines with more than 50 words which an earlier text
    has too."""
    lines = [(t or "").split("\n") for t in texts]
    found = set()
    for d, own in enumerate(lines):
        for other in lines[:d]:
            for i in range(len(own)):
                for j in range(len(other)):
                    if own[i] != other[j] or (i and j and own[i - 1] == other[j - 1]):
                        continue
                    n = 0
                    while i + n < len(own) and j + n < len(other) and own[i + n] == other[j + n]:
                        n += 1
                    if sum(len(line.split()) for line in own[i:i + n]) > 50:
                        found |= {(d, k) for k in range(i, i + n)}
    return found


def test_repeated_passages_equal_brute_force(docs):
    """Passages of all lengths in other surroundings: nearly all their lines go, and no others."""
    rng = random.Random(4)
    passages = [[" ".join(words(1000 * i + j, rng.choice([3, 20, 27, 60]))) for j in range(rng.choice([1, 2, 3, 6, 20]))]
                for i in range(60)]
    texts = []
    for d in range(150):
        own = [[" ".join(words(10 ** 6 + 100 * d + i, rng.randrange(2, 30)))] for i in range(4)]
        parts = own + rng.sample(passages, 2)
        rng.shuffle(parts)
        texts.append("\n".join(line for part in parts for line in part))
    want = brute_force_runs(texts)
    got = {r.doc_id - 1: r for r in drop_repeated_passages(docs(texts)).collect()}
    kept = {d: r.text.split("\n") for d, r in got.items()}
    gone = {(d, i) for d, t in enumerate(texts) for i, line in enumerate(t.split("\n")) if line not in kept[d]}
    assert gone <= want and len(gone) >= 0.95 * len(want) > 500
    assert sum(r.removed_lines for r in got.values()) == len(gone)


def test_source_code_stays_whole(docs):
    """Made-up functions that share only short lines lose none of them."""
    texts = [f"int f{i}(int a) {{\n  for (;;) {{\n    g{i}(a);\n  }}\n}}\n\n\treturn 0;\n}}" for i in range(30)]
    rows = drop_repeated_passages(docs(texts).withColumnRenamed("n", "removed_lines")).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts, 1))
    assert {(r.removed_lines, r.removed_lines_) for r in rows} == {(0, 0)}


def test_dropping_repeated_rows(docs):
    """Rows that repeat id and text leave one; the same id with another text is another document."""
    rows = docs(["same", "same", "Same", "other", "x", None, "same"], [1, 1, 1, 1, 5, 5, None])
    left = sorted((r.doc_id or 0, (r.text or "").lower()) for r in drop_exact_duplicates(rows).collect())
    assert left == [(0, "same"), (1, "other"), (1, "same"), (5, ""), (5, "x")]


def test_pairs_are_verified_once(docs, monkeypatch):
    seen = []
    verify = jaccard_join._verify
    monkeypatch.setattr(jaccard_join, "_verify", lambda pairs, *args: (
        seen.extend(tuple(sorted((r.a, r.b))) for r in pairs.collect()), verify(pairs, *args))[1])
    similar_documents(docs(near_copies()), 4, 85).count()
    assert len(seen) == len(set(seen)) > 10


def test_the_join_that_finds_pairs_runs_once(docs, monkeypatch):
    """Pairs are used twice when they are verified, so they must be stored by then."""
    plans, verify = [], jaccard_join._verify

    def seen(pairs, *args):
        plans.append(pairs._jdf.queryExecution().executedPlan().toString())
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verify", seen)
    similar_documents(docs(near_copies()[:12]), 4, 85).collect()
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
