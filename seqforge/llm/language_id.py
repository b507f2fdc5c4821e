"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training scores by its log frequency in each language.  An unseen word is covered
from its start by the longest n-grams that training saw, at most ``LONGEST`` characters and at last
single ones, and scores by theirs.  A text gets the language with the highest total over all its
words.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.llm.tokens import forget_words
from seqforge.session import ship_package

UNDETERMINED = "und"
#: Labelled texts per language that a model learns from, as expected number.
TEXTS_PER_LANGUAGE = 2000
#: Words and n-grams that a model keeps, the most frequent ones.
MODEL_WORDS, MODEL_GRAMS = 100_000, 200_000
LONGEST = 5
#: Words whose scores a task remembers before it starts anew.
CACHE_WORDS = 250_000
_WORD_KIND = 0


@cache
def _word_pattern() -> re.Pattern:
    """Letters with the marks that belong to them; numerals such as one half are no letters."""
    kinds = "".join(unicodedata.category(chr(c))[0] for c in range(0x110000))
    letters, marks = ("".join(f"{re.escape(chr(m.start()))}-{re.escape(chr(m.end() - 1))}"
                              for m in re.finditer(f"{kind}+", kinds)) for kind in "LM")
    return re.compile(f"[{letters}][{letters}{marks}]*")


#: Finds the same words in texts without numerals like one half and without marks, but faster.
_PLAIN_WORD = re.compile(r"[^\W\d_]+")
_NOT_PLAIN = re.compile("[²³¹¼½¾\u0300-\U0010ffff]")


def _words(text: str) -> list[str]:
    text = text.lower()
    plain = text.isascii() or not _NOT_PLAIN.search(text)
    return (_PLAIN_WORD if plain else _word_pattern()).findall(text)


def _grams(word: str) -> Iterator[tuple[int, str]]:
    marked = f"<{word}>"
    for n in range(1, LONGEST + 1):
        for i in range(len(marked) - n + 1):
            yield n, marked[i:i + n]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, text`` to ``lang, kind, item, n``; kind 0 are words, the others n-grams."""
    # Earlier work of this process may have left a tokenizer's words, which take as much memory as this.
    forget_words()
    for batch in batches:
        words: dict[str, Counter] = {}
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            words.setdefault(lang, Counter()).update(_words(text))
        rows = []
        for lang, own in words.items():
            grams: Counter = Counter()
            for word, n in own.items():
                for key in _grams(word):
                    grams[key] += n
            rows += [(lang, _WORD_KIND, w, n) for w, n in own.items()]
            rows += [(lang, kind, g, n) for (kind, g), n in grams.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(
                zip(*rows) if rows else [[]] * 4,
                [pa.string(), pa.int32(), pa.string(), pa.int64()])], ["lang", "kind", "item", "n"])


@dataclass
class LanguageModel:
    """Log frequencies by language: ``tables[0]`` of words, ``tables[n]`` of n-grams.

    A table is an Arrow array of its items and a matrix with one row each; a worker builds the
    dictionaries that find an item's row when it first predicts.
    """

    languages: list[str]
    tables: list[tuple[pa.Array, np.ndarray]]
    _places: list[dict[str, int]] | None = None
    _rows: dict[str, int] = field(default_factory=dict)
    _scores: np.ndarray | None = None

    def _find(self, kind: int, item: str) -> np.ndarray | None:
        at = self._places[kind].get(item)
        return None if at is None else self.tables[kind][1][at]

    def _score_word(self, word: str) -> np.ndarray:
        """Scores by language, and 1 if training saw the word or a part of it, else 0."""
        if self._places is None:
            self._places = [{item: i for i, item in enumerate(items.to_pylist())}
                            for items, _ in self.tables]
        known = self._find(_WORD_KIND, word)
        if known is not None:
            return np.append(known, np.float32(1))
        marked, at, total = f"<{word}>", 0, np.zeros(len(self.languages), np.float32)
        seen = False
        while at < len(marked):
            for n in range(min(LONGEST, len(marked) - at), 0, -1):
                found = self._find(n, marked[at:at + n])
                if found is not None:
                    total = total + found
                    seen = seen or marked[at:at + n] not in ("<", ">")
                    break
            at += n
        return np.append(total, np.float32(seen))

    def _rows_of(self, words: list[str]) -> list[int]:
        """Where the scores of ``words`` stand in ``_scores``; new words are scored first."""
        rows = self._rows
        try:
            return [rows[w] for w in words]
        except KeyError:
            if len(rows) > CACHE_WORDS or self._scores is None:
                rows.clear()
                self._scores = np.empty((1 << 16, len(self.languages) + 1), np.float32)
            new = [w for w in dict.fromkeys(words) if w not in rows]
            while len(rows) + len(new) > len(self._scores):
                self._scores = np.concatenate([self._scores, np.empty_like(self._scores)])
            for word in new:
                self._scores[len(rows)] = self._score_word(word)
                rows[word] = len(rows)
            return [rows[w] for w in words]

    def forget(self) -> None:
        """Release what was built for predictions; the next one builds it again."""
        self._places, self._rows, self._scores = None, {}, None

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """The language of a text, a score from 0 to 1 and the share of words that are known in part."""
        words = _words(text or "")
        if not words or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        rows = self._rows_of(words)
        *total, known = self._scores[rows].sum(axis=0, dtype=np.float64)
        total = np.array(total)
        # Neighbouring words are no independent evidence, so their number counts by its root.
        odds = np.exp((total - total.max()) / np.sqrt(len(words)))
        best = int(np.argmax(total))
        return self.languages[best], float(odds[best] / odds.sum()), known / len(words)


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE,
        model_words: int = MODEL_WORDS, model_grams: int = MODEL_GRAMS) -> LanguageModel:
    """Learn from ``doc_id, text, lang`` rows; rows with a null text or language are left out.

    At most about ``texts_per_language`` texts of each language are read, chosen by a hash of
    ``doc_id``.  The model keeps the ``model_words`` most frequent words and as many n-grams as
    ``model_grams``; a word that it does not keep is scored by its n-grams.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], [])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, texts_per_language / n))])
    items = (known.where(draw < share[F.col("lang")]).select("lang", "text")
             .mapInArrow(_count, "lang string, kind int, item string, n bigint")
             .groupBy("kind", "item")
             .agg(F.sum("n").alias("total"),
                  *[F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("n"))), F.lit(0))
                    .alias(f"n{i}") for i, lang in enumerate(languages)])
             .where("total > 1 or kind = 1"))
    best = F.col("total").desc(), F.col("item")
    kept = (items.where("kind = 0").orderBy(*best).limit(model_words)
            .unionAll(items.where("kind > 0").orderBy(*best).limit(model_grams)).toArrow())
    tables = []
    for kind in range(LONGEST + 1):
        own = kept.filter(pc.equal(kept["kind"], kind))
        found = np.stack([own[f"n{i}"].to_numpy() for i in range(len(languages))], axis=1) + 0.5
        logs = np.log(found / np.maximum(found.sum(axis=0), 1)).astype(np.float32)
        tables.append((own["item"].combine_chunks(), logs))
    return LanguageModel(languages, tables)


def language(text: Column, model: LanguageModel, spark) -> Column:
    """``lang_pred, score, known`` of a text column: ``und`` and 0 if a text is null or has no letter.

    ``score`` is low where languages are alike; ``known`` is the share of words that training saw at
    least in part, whatever their language.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, known double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forget_words()
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts],
                               columns=["lang_pred", "score", "known"])
        # An idle worker would keep the memory from later stages.
        shared.value.forget()
        pa.default_memory_pool().release_unused()

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def language_report(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out and predict all documents.

    Rows that repeat an id are reported each; an empty table gives an empty result.  Without any
    labels, every language is ``und``.
    """
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    found = language(F.col("text"), model, docs.sparkSession)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       found.alias("found")).select("doc_id", "held_out", "found.lang_pred", "found.score")
