"""Scores of published weights against a forward pass written out for one sequence at a time."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from seqforge.plans import published


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def weights(spark, root):
    """Matrices by model and name, and each model's token places."""
    rows = defaultdict(lambda: defaultdict(dict))
    tokens = defaultdict(dict)
    for r in spark.read.parquet(f"{root}/model_weights.parquet").collect():
        rows[r["model"]][r["name"]][r["row_no"]] = r["weights"]
        if r["name"] == "embedding":
            tokens[r["model"]][r["row_no"]] = r["token"]
    return {m: {n: np.array([x for _, x in sorted(v.items())], np.float64) for n, v in named.items()}
            for m, named in rows.items()}, tokens


def norm(x, w, name):
    return ((x - x.mean(-1, keepdims=True)) / np.sqrt(x.var(-1, keepdims=True) + 1e-12)
            * w[f"{name}_gamma"][0] + w[f"{name}_beta"][0])


def dense(x, w, name):
    return x @ w[f"{name}_kernel"] + w[f"{name}_bias"][0]


gelu = np.vectorize(lambda v: 0.5 * v * (1 + math.erf(v / math.sqrt(2))))


def cloze_logits(w, context):
    """Scores at a [MASK] after ``context``."""
    x = norm(w["embedding"][[*context, len(w["embedding"]) - 1]] + w["position"][:len(context) + 1],
             w, "input_norm")
    for k in (0, 1):
        heads = []
        for part in (slice(0, 32), slice(32, 64)):
            q, key, v = (dense(x, w, f"{name}_{k}")[:, part] for name in ("query", "key", "value"))
            a = np.exp(q @ key.T / math.sqrt(32))
            heads.append(a / a.sum(1, keepdims=True) @ v)
        x = norm(x + dense(np.hstack(heads), w, f"attention_{k}"), w, f"attention_norm_{k}")
        x = norm(x + dense(gelu(dense(x, w, f"inner_{k}")), w, f"outer_{k}"), w, f"outer_norm_{k}")
    return w["embedding"] @ norm(gelu(dense(x[-1], w, "head")), w, "head_norm") + w["output_bias"].ravel()


def next_item_logits(w, context):
    h = np.zeros(64)
    sigmoid = lambda v: 1 / (1 + np.exp(-v))
    for i in context:
        a, b = w["embedding"][i] @ w["kernel"] + w["bias"][0], h @ w["recurrent_kernel"] + w["bias"][1]
        z, r = sigmoid(a[:64] + b[:64]), sigmoid(a[64:128] + b[64:128])
        h = z * h + (1 - z) * np.tanh(a[128:] + r * b[128:])
    return w["embedding"] @ h


def places(tokens, model):
    return {int(t): i for i, t in tokens[model].items() if t.isdigit()}


def test_recommendations(spark, root, weights):
    matrices, tokens = weights
    index, names = places(tokens, "cloze"), tokens["cloze"]
    histories = defaultdict(list)
    for r in spark.read.parquet(f"{root}/ratings.parquet").collect():
        if r["ts"] is not None and r["item_id"] is not None and r["item_id"] > 0:
            histories[r["user_id"]].append((r["ts"], r["item_id"]))
    got = {r["user_id"]: r["top_items"] for r in published.recommend_next_items(spark, root).collect()}
    assert got.keys() == histories.keys()
    longest = sorted(histories, key=lambda u: -len(histories[u]))
    for user in [*longest[:5], *longest[5::max(1, len(longest) // 60)]]:
        context = [index.get(i, 0) for _, i in sorted(histories[user])[-199:]]
        logits = cloze_logits(matrices["cloze"], context)
        order = np.argsort(-logits, kind="stable")[:10]
        chosen = [next(i for i, t in names.items() if t == token) for token in got[user]]
        assert np.abs(logits[order] - logits[chosen]).max() < 1e-4


def test_metrics_and_ranks(spark, root, weights):
    matrices, tokens = weights
    ranks = {r["sample_id"]: r for r in published.compare_published_models(spark, root).collect()}
    want, losses, expected = [], [], 0
    for r in spark.read.parquet(f"{root}/next_item_records.parquet").where("split = 'test'").collect():
        if not len(r["input_ids"]) == len(r["input_mask"]) == 200 or len(r["label"]) != 1:
            continue
        expected += 1
        context = r["input_ids"][:sum(r["input_mask"])]
        for model, scorer in (("next_item", next_item_logits), ("cloze", cloze_logits)):
            index = places(tokens, model)
            label = index.get(r["label"][0], 0)
            logits = scorer(matrices[model], [index.get(i, 0) for i in context[-199:]])
            low, high = (logits > logits[label] + 1e-4).sum(), (logits >= logits[label] - 1e-4).sum()
            assert low < ranks[r["sample_id"]][f"{model}_rank"] <= high
            if model == "next_item":
                logits = scorer(matrices[model], [index.get(i, 0) for i in context])
                want.append(1 + (logits > logits[label]).sum() + (logits[:label] == logits[label]).sum())
                losses.append(np.log(np.exp(logits).sum()) - logits[label])
    assert len(ranks) == expected
    found = published.evaluate_published_model(spark, root).first()
    want = np.array(want)
    assert found["loss"] == pytest.approx(np.mean(losses), abs=1e-6)
    assert found["recall_at_10"] == pytest.approx((want <= 10).mean(), abs=1e-9)
    assert found["masked_map_at_10"] == pytest.approx(((want <= 10) / want).mean(), abs=1e-9)


def test_embedded_inputs(spark, root, weights):
    matrices, tokens = weights
    w, index = matrices["cloze"], places(tokens, "cloze")
    got = {(r["sample_id"], r["pos"]): r["embedding"]
           for r in published.embed_cloze_inputs(spark, root).where("xxhash64(sample_id) % 40 = 0").collect()}
    want = {(r["sample_id"], pos): 8 * w["embedding"][index.get(item, 0)] + w["position"][pos]
            for r in spark.read.parquet(f"{root}/cloze_records.parquet").where("xxhash64(sample_id) % 40 = 0").collect()
            for pos, (item, filled) in enumerate(zip(r["input_ids"], r["input_mask"]))
            if filled == 1 and pos < 200}
    assert got.keys() == want.keys()
    assert max(np.abs(np.array(got[k]) - want[k]).max() for k in want) < 1e-5
