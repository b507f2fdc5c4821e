"""Licence notices in documents: a trained paragraph classifier, confirmed against templates.

A softmax regression on hashed words and word pairs tells licence families from ordinary text.  It is
trained on the notices below and the paragraphs of full licence texts, with words left out and ordinary
words around them, against paragraphs of a bounded sample of the corpus.  Held-out paragraphs set the
least probability from which a text counts as a notice; all below is unknown.  It gets the family whose
templates, held to the most part, cover most of its word pairs.

Notices are often wrapped over lines, so neighbouring lines with word pairs that ordinary text lacks are
also judged together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.llm.shingles import mix, slices, word_hashes
from seqforge.session import ship_package

_GNU = ("This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU "
        "{2}General Public License as published by the Free Software Foundation{3} either version {4} of the "
        "License, or (at your option) any later version.")
_GNU_COPY = ("You should have received a copy of the GNU {0}General Public License along with this {1}. "
             "If not, see <https://www.gnu.org/licenses/>.")
_GNU_WARRANTY = ("This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
                 "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
                 "{1}General Public License for more details.")
_AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
          "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. ")
#: Notices by which works name their licence, and the full text of short licences.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
               "in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0",
               "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
               "agreements. See the NOTICE file distributed with this work for additional information "
               "regarding copyright ownership."],
    "artistic": ["Licensed under the Artistic License 2.0.",
                 "This is free software; you can redistribute it and/or modify it under the same terms as Perl "
                 "itself."],
    "boost": ["Distributed under the Boost Software License, Version 1.0.",
              "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of "
              "the software and accompanying documentation covered by this license (the \"Software\") to use, "
              "reproduce, display, distribute, execute, and transmit the Software"],
    "bsd": ["Licensed under the BSD 3-Clause License.", "Licensed under the BSD 2-Clause License.",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
            "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and "
            "the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
            "and the following disclaimer in the documentation and/or other materials provided with the "
            "distribution.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
            "or promote products derived from this software without specific prior written permission.",
            'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR '
            "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
            "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."],
    "creative-commons": ["Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.",
                         "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-ND 4.0.",
                         "Licensed under CC BY-NC-SA 4.0.", "Licensed under CC BY-NC-ND 4.0.",
                         "This work is licensed under a Creative Commons Attribution License.",
                         *[f"This work is licensed under a Creative Commons {kind} 4.0 International License."
                           for kind in ("Attribution", "Attribution-ShareAlike", "Attribution-NonCommercial",
                                        "Attribution-NonCommercial-ShareAlike")]],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software under the terms of the GNU General Public License.",
            _GNU.format("program", ":", "", ",", 3), _GNU.format("program", ";", "", ";", 2),
            _GNU_WARRANTY.format("program", ""), _GNU_COPY.format("", "program")],
    "gpl-affero": ["This work is licensed under the GNU Affero General Public License, version 3.",
                   "The GNU Affero General Public License is a free, copyleft license for software and other "
                   "kinds of works, specifically designed to ensure cooperation with the community in the case "
                   "of network server software.",
                   _GNU.format("program", ":", "Affero ", ",", 3), _GNU_WARRANTY.format("program", "Affero "),
                   _GNU_COPY.format("Affero ", "program")],
    "gpl-lesser": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                   _GNU.format("library", ";", "Lesser ", ";", 2.1), _GNU.format("program", ":", "Lesser ", ",", 3),
                   _GNU_WARRANTY.format("library", "Lesser "), _GNU_COPY.format("Lesser ", "library")],
    "isc": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies.",
            'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
            "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, '
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
            "furnished to do so, subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
            _AS_IS + "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
            "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
            "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."],
    "mozilla": ["This file is subject to the terms of the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "public-domain": ["Released under CC0 1.0 Universal.", "Licensed under the Unlicense.",
                      "This is free and unencumbered software released into the public domain.",
                      "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
                      "either in source code form or as a compiled binary, for any purpose, commercial or "
                      "non-commercial, and by any means."],
    "zlib": ["Licensed under the zlib License.",
             "Permission is granted to anyone to use this software for any purpose, including commercial "
             "applications, and to alter it and redistribute it freely, subject to the following restrictions:"],
}
FAMILIES = sorted(NOTICES)
#: Full texts, in files whose names start with the family.
_TEXTS = Path(__file__).with_name("licences")
#: Documents whose paragraphs stand for ordinary text in training, and examples of each notice.
SAMPLE_DOCUMENTS, COPIES = 500, 60
#: Examples of each paragraph of a full licence text, and the least words of such a paragraph.
PARAGRAPH_COPIES, PARAGRAPH_WORDS = 2, 12
SLOTS = 1 << 15
#: Share of held-out ordinary paragraphs that may be taken for a notice.
FALSE_ALARMS = 0.001
#: Share of a notice's word pairs that a paragraph must hold.
LEAST_SIMILARITY = 0.6
#: Words that may stand between two telling word pairs of one notice.
GAP = 12
#: Signs of comments, which stand between the words of a wrapped notice.
_SIGNS = "# ## * ** // /* /** */ -- ; ;; % > | <!-- --> dnl rem"


@dataclass
class Features:
    """Hashed words and word pairs of many paragraphs, and where each paragraph starts."""

    words: np.ndarray
    pairs: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def _pairs(hashes: np.ndarray, counts: np.ndarray) -> Features:
    starts = np.cumsum(counts) - counts
    pairs = mix(hashes * np.uint64(3) + np.append(hashes[1:], np.uint64(0))[:len(hashes)])
    last = (starts + counts - 1)[counts > 0]
    pairs[last] = mix(hashes[last])
    return Features(hashes, pairs, starts, counts)


@cache
def _sign_hashes() -> np.ndarray:
    data = np.frombuffer(_SIGNS.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]))[0]


def _features(data: np.ndarray, bounds: np.ndarray) -> Features:
    hashes, counts = word_hashes(data, bounds)
    word = ~np.isin(hashes, _sign_hashes())
    before = np.append(0, np.cumsum(word))
    ends = np.cumsum(counts)
    return _pairs(hashes[word], before[ends] - before[ends - counts])


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def _probabilities(weights: np.ndarray, found: Features) -> np.ndarray:
    """Class probabilities of every paragraph; class 0 is unknown, also for empty ones."""
    odds = np.zeros((len(found.counts), weights.shape[1]))
    odds[:, 0] = 1
    full = found.counts > 0
    if full.any():
        total = np.add.reduceat(weights[_slot(found.words)] + weights[_slot(found.pairs)],
                                found.starts[full], axis=0)
        score = total / np.sqrt(2 * found.counts[full])[:, None]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        odds[full] = score / score.sum(axis=1, keepdims=True)
    return odds


def _paragraphs() -> list[tuple[int, str]]:
    """Family and text of every longer paragraph of the full licence texts."""
    found = []
    for path in sorted(_TEXTS.glob("*.txt")):
        family = max((f for f in FAMILIES if path.name.startswith(f)), key=len)
        found += [(FAMILIES.index(family), " ".join(p.split())) for p in path.read_text().split("\n\n")
                  if len(p.split()) >= PARAGRAPH_WORDS]
    return found


class Templates:
    """Finds the families of which a text holds most word pairs of a notice or paragraph."""

    def __init__(self):
        texts = [(f, n) for f, name in enumerate(FAMILIES) for n in NOTICES[name]] + _paragraphs()
        found = _of_texts([t for _, t in texts])
        sets = [np.unique(found.pairs[s:s + n - 1]) for s, n in zip(found.starts, found.counts)]
        self.family = np.array([f for f, _ in texts])
        self.size = np.array([len(s) for s in sets])
        keys, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.size)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner = keys[order], owner[order]
        #: Word pairs that ordinary text lacks.
        self.telling = np.unique(keys)

    def held(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each template's share in ``pairs``, and which pair stands in which template."""
        low, high = (np.searchsorted(self.keys, pairs, side) for side in ("left", "right"))
        count = high - low
        at = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        owner = self.owner[at]
        return (np.bincount(owner, minlength=len(self.size)) / self.size, np.repeat(
            np.arange(len(pairs)), count), owner)

    def families(self, pairs: np.ndarray, odds: np.ndarray) -> list[tuple[int, float]]:
        """Families and similarities, the one that covers most first; each needs pairs of its own."""
        pairs, found = np.unique(pairs), []
        while len(pairs):
            share, pair, owner = self.held(pairs)
            good = share[owner] >= LEAST_SIMILARITY
            if not good.any():
                break
            covered = np.unique(np.stack([self.family[owner[good]], pair[good]]), axis=1)
            sizes = np.bincount(covered[0], minlength=len(FAMILIES))
            best = max(range(len(FAMILIES)), key=lambda f: (sizes[f], odds[f]))
            found.append((best, float(share[self.family == best].max())))
            pairs = np.delete(pairs, covered[1][covered[0] == best])
        return found


def _of_texts(texts: list[str]) -> Features:
    data = "\n".join(texts).encode()
    sizes = [len(t.encode()) + 1 for t in texts]
    bounds = np.cumsum([0, *sizes])
    bounds[-1] = len(data)
    return _features(np.frombuffer(data, np.uint8), bounds)


def train(ordinary: list[str], seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights by slot and class, and the least probability from which a family is believed."""
    rng = np.random.default_rng(seed)
    vocabulary = np.array([w for p in ordinary for w in p.split()] or ["the"])
    texts, classes = list(ordinary), [0] * len(ordinary)
    for family, name in enumerate(FAMILIES, 1):
        for notice in NOTICES[name]:
            for copy in range(COPIES):
                kept = [w for w in notice.split() if copy == 0 or rng.random() > 0.1]
                around = rng.choice(vocabulary, 2 * rng.integers(0, 4)).tolist()
                half = len(around) // 2
                texts.append(" ".join([*around[:half], *kept, *around[half:]]))
                classes.append(family)
    for family, paragraph in _paragraphs():
        for copy in range(PARAGRAPH_COPIES):
            texts.append(" ".join(w for w in paragraph.split() if copy == 0 or rng.random() > 0.1))
            classes.append(family + 1)
    target = np.eye(len(FAMILIES) + 1)[classes]
    held = rng.random(len(texts)) < 0.3
    found = _of_texts(texts)
    rows = np.repeat(np.arange(len(texts)), found.counts)
    slots = np.concatenate([_slot(found.words), _slot(found.pairs)])
    rows = np.concatenate([rows, rows])
    scale = 1 / np.sqrt(2 * np.maximum(found.counts, 1))
    balance = (1 / np.maximum(target.sum(axis=0), 1))[classes] * (~held)
    weights = np.zeros((SLOTS, target.shape[1]))
    step = np.zeros_like(weights)
    for _ in range(200):
        error = (target - _probabilities(weights, found)) * (balance * scale)[:, None]
        gradient = np.stack([np.bincount(slots, error[rows, c], minlength=SLOTS)
                             for c in range(target.shape[1])], axis=1)
        step = 0.9 * step + gradient - 1e-5 * weights
        weights += 5 * step
    judged = 1 - _probabilities(weights, found)[held & (target[:, 0] == 1), 0]
    least = float(np.quantile(judged, 1 - FALSE_ALARMS)) if len(judged) else 0.5
    return weights.astype(np.float32), max(0.5, least)


def _regions(found: Features, owner: np.ndarray, telling: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """First line, last line and words of texts over several lines that hold telling word pairs."""
    line = np.repeat(np.arange(len(found.counts)), found.counts)
    flow = mix(found.words[:-1] * np.uint64(3) + found.words[1:])
    marks = np.flatnonzero(np.isin(flow, telling) & (owner[line[:-1]] == owner[line[1:]]))
    if not len(marks):
        return []
    cuts = np.flatnonzero((np.diff(marks) > GAP) | (np.diff(owner[line[marks]]) != 0)) + 1
    return [(int(line[group[0]]), int(line[group[-1] + 1]), found.words[group[0]:group[-1] + 2])
            for group in np.split(marks, cuts)
            if len(group) > 2 and line[group[0]] != line[group[-1] + 1]]


def notices(found: Features, owner: np.ndarray, model) -> list[tuple[int, int, float, float]]:
    """Line, family, probability and similarity of all notices; ``owner`` is each line's text."""
    weights, least, templates = model
    odds = _probabilities(weights, found)
    rows = []
    for i in np.flatnonzero(1 - odds[:, 0] >= least).tolist():
        own = found.pairs[found.starts[i]:found.starts[i] + found.counts[i]]
        rows += [(i, family, float(odds[i, family + 1]), alike)
                 for family, alike in templates.families(own, odds[i, 1:])]
    regions = _regions(found, owner, templates.telling)
    if regions:
        joined = _pairs(np.concatenate([r[2] for r in regions]), np.array([len(r[2]) for r in regions]))
        odds = _probabilities(weights, joined)
        alone, rows = rows, []
        for i in np.flatnonzero(1 - odds[:, 0] >= least).tolist():
            first, last, _ = regions[i]
            own = joined.pairs[joined.starts[i]:joined.starts[i] + joined.counts[i]]
            listed = templates.families(own, odds[i, 1:])
            # A line that two licences share belongs to the one that holds the text around it.
            alone = [r for r in alone if not first <= r[0] <= last or r[1] in [f for f, _ in listed]]
            for family, alike in listed:
                inside = [r for r in alone if first <= r[0] <= last and r[1] == family]
                if inside:
                    # Lines that are notices by themselves stay so, unless the notice goes on around them.
                    known = np.concatenate([found.pairs[found.starts[r[0]]:found.starts[r[0]]
                                                        + found.counts[r[0]]] for r in inside])
                    rest = templates.families(np.setdiff1d(own, known), odds[i, 1:])
                    if family not in [f for f, _ in rest]:
                        continue
                    alone = [r for r in alone if r not in inside]
                rows.append((first, family, float(odds[i, family + 1]), alike))
        rows += alone
    return sorted(rows)


def _scan(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, first = [], 0
        for data, texts in slices(batch.column(1)):
            bounds = np.union1d(np.flatnonzero(data == 10) + 1, texts)
            owner = np.searchsorted(texts, bounds[:-1], side="right") - 1
            for i, family, probability, alike in notices(_features(data, bounds), owner, shared.value):
                line = i - int(np.searchsorted(bounds, texts[owner[i]]))
                rows.append((batch.column(0)[first + int(owner[i])].as_py(), line,
                             FAMILIES[family], probability, alike))
            first += len(texts) - 1
        types = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
            ["doc_id", "line", "family", "probability", "similarity"])


def learn(lines: list[str]) -> tuple[np.ndarray, float, Templates]:
    """What ``notices`` needs, from lines of the corpus; those that hold a notice are left out."""
    templates = Templates()
    found = _of_texts(lines)
    ordinary, pairs = [], []
    for line, start, count in zip(lines, found.starts, found.counts):
        own = np.unique(found.pairs[start:start + count])
        if templates.held(own)[0].max() < 0.3:
            ordinary.append(line)
            pairs.append(own)
    if pairs:
        templates.telling = np.setdiff1d(templates.telling, np.concatenate(pairs))
    return *train(ordinary), templates


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, line, family, probability, similarity`` of every licence notice.

    Lines are numbered from 0; a notice over several lines has the number of its first one.  Null and
    empty texts have none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (docs.where("doc_id is not null").select("doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))
    ids = [r[0] for r in chosen.collect()]
    sample = (docs.where(F.col("doc_id").isin(ids)).where(F.length("text") < 20_000)
              .select("text").limit(SAMPLE_DOCUMENTS).collect())
    lines = [line for r in sample for line in r["text"].split("\n") if line.strip()]
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scan, spark.sparkContext.broadcast(learn(lines))),
        "doc_id bigint, line int, family string, probability double, similarity double")
