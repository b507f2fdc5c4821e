"""Parameter presets of the two model families."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ClozePreset:
    """Masked-item (cloze) preprocessing: windows of ``max_len`` sliding by
    ``proportion * max_len``; ``duplication`` random copies with up to
    ``max_predictions`` masks at ratio ``mask_ratio``, plus one last-item copy."""

    max_len: int = 200
    duplication: int = 10
    max_predictions: int = 40
    mask_ratio: float = 0.2
    proportion: float | None = 0.5
    step_override: int | None = None
    min_count: int = 5
    rating_threshold: float | None = None
    seed: int = 42


@dataclass(frozen=True)
class NextItemPreset:
    """Next-item preprocessing: every prefix (step 1) of windows of ``max_len``."""

    max_len: int = 200
    step_override: int | None = 1
    proportion: float | None = None
    min_count: int = 5
    rating_threshold: float | None = None
    seed: int = 42


CLOZE = ClozePreset()
NEXT_ITEM = NextItemPreset()
BATCH_SIZE = 256
