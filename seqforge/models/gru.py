"""Next-item model: item embedding, one GRU layer, scores against the same embedding.

``logits = h E^T`` where ``h`` is the GRU state after the last real context position
(the zero state for an empty context) and ``E`` has ``V + 1`` rows, so one spare output
decodes to the unknown token.  The GRU uses update and reset gates with sigmoid, a tanh
candidate, and applies the reset gate after the recurrent product; gate blocks are
ordered ``[z, r, n]``.  Forward and backward passes are NumPy kernels run inside Spark
tasks; the loss is the mean softmax cross-entropy of the label.
"""

from __future__ import annotations

import numpy as np

from seqforge.models.softmax import softmax_loss


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


class NextItemGRU:
    family = "next_item"

    def __init__(self, vocab_size: int, hidden: int = 64, init_range: float = 0.05):
        self.vocab_size = int(vocab_size)
        self.hidden = int(hidden)
        self.init_range = float(init_range)

    def config(self) -> dict:
        return {"family": self.family, "vocab_size": self.vocab_size, "hidden": self.hidden,
                "init_range": self.init_range}

    def init(self, seed: int, dtype=np.float32) -> dict[str, np.ndarray]:
        rng = np.random.default_rng(seed)
        h, v = self.hidden, self.vocab_size + 1
        u = self.init_range
        return {
            "embedding": rng.uniform(-u, u, (v, h)).astype(dtype),
            "kernel": rng.uniform(-u, u, (h, 3 * h)).astype(dtype),
            "recurrent": rng.uniform(-u, u, (h, 3 * h)).astype(dtype),
            "bias": np.zeros(3 * h, dtype),
            "recurrent_bias": np.zeros(3 * h, dtype),
        }

    @staticmethod
    def no_decay() -> set[str]:
        return {"bias", "recurrent_bias"}

    def _forward(self, p, ids, mask, keep=True):
        """States after the last filled place, and what the gradients need unless ``keep`` is off."""
        b, t_max = ids.shape
        h_dim = self.hidden
        lengths = mask.sum(axis=1)
        t_run = int(lengths.max()) if b else 0
        h = np.zeros((b, h_dim), p["embedding"].dtype)
        cache = []
        for t in range(t_run):
            x = p["embedding"][ids[:, t]]
            a = x @ p["kernel"] + p["bias"]
            u = h @ p["recurrent"] + p["recurrent_bias"]
            z = _sigmoid(a[:, :h_dim] + u[:, :h_dim])
            r = _sigmoid(a[:, h_dim:2 * h_dim] + u[:, h_dim:2 * h_dim])
            n = np.tanh(a[:, 2 * h_dim:] + r * u[:, 2 * h_dim:])
            h_new = z * h + (1 - z) * n
            m = (t < lengths)[:, None].astype(h.dtype)
            if keep:
                cache.append((x, h, z, r, n, u, m))
            h = m * h_new + (1 - m) * h
        return h, cache

    def logits(self, p, batch) -> np.ndarray:
        """``[B, V+1]`` scores of every output index."""
        h, _ = self._forward(p, batch["input_ids"], batch["input_mask"], keep=False)
        return h @ p["embedding"].T

    def row_bytes(self, length: int, slots: int = 1) -> int:
        """About how much memory the scores of one row take."""
        return 8 * (3 * (self.vocab_size + 1) + 12 * self.hidden)

    def slot_logits(self, p, batch):
        """Scores per prediction slot: ``(logits [S, V+1], labels [S], weights [S], row [S])``."""
        lg = self.logits(p, batch)
        n = lg.shape[0]
        return lg, batch["label"], np.ones(n, lg.dtype), np.arange(n)

    def loss_and_grads(self, p, batch, rng=None):
        ids, mask, label = batch["input_ids"], batch["input_mask"], batch["label"]
        b = ids.shape[0]
        h_dim = self.hidden
        h, cache = self._forward(p, ids, mask)
        g = {k: np.zeros_like(v) for k, v in p.items() if k != "embedding"}
        loss, dh, g["embedding"], _ = softmax_loss(h, p["embedding"], None, label, np.full(b, 1 / b, h.dtype))
        for t in range(len(cache) - 1, -1, -1):
            x, h_prev, z, r, n, u, m = cache[t]
            dh_new = dh * m
            dh_prev = dh * (1 - m)
            dz = dh_new * (h_prev - n)
            dn = dh_new * (1 - z)
            dh_prev = dh_prev + dh_new * z
            dpre_n = dn * (1 - n * n)
            dr = dpre_n * u[:, 2 * h_dim:]
            dpre_z = dz * z * (1 - z)
            dpre_r = dr * r * (1 - r)
            da = np.concatenate([dpre_z, dpre_r, dpre_n], axis=1)
            du = np.concatenate([dpre_z, dpre_r, dpre_n * r], axis=1)
            g["kernel"] += x.T @ da
            g["bias"] += da.sum(axis=0)
            g["recurrent"] += h_prev.T @ du
            g["recurrent_bias"] += du.sum(axis=0)
            np.add.at(g["embedding"], ids[:, t], da @ p["kernel"].T)
            dh = dh_prev + du @ p["recurrent"].T
        return loss, g
