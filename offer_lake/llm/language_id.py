"""Language identification: known words first, character n-grams for the rest.

Every word a text uses is scored per language by its log frequency there.  A
word the model has not seen is scored by the longest character n-grams it
shares with the training words, backing off from four characters to one.
"""

from __future__ import annotations

import re
import sys
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offer_lake.llm.texts import MEMO_WORDS, as_bytes, kept_in_worker, slices

#: Distinct texts of each language the frequencies are learned from, about.
FIT_ROWS = 10_000
#: Most frequent words kept in the model, and those kept of each language in any case.
KNOWN_WORDS, OWN_WORDS = 50_000, 10_000
#: Most frequent n-grams kept for each length, and those kept of each language in any case.
KNOWN_GRAMS, OWN_GRAMS = 20_000, 5_000
LONGEST_GRAM = 4
UNDETERMINED = "und"

# Letters only: digits of all scripts, fractions and other number signs are no words.
_NUMBERS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha())
_WORD = re.compile(rf"[^\W_{_NUMBERS}]+")


class LanguageModel:
    """Log frequencies of words and n-grams, one column per language."""

    def __init__(self, languages: list[str], words: dict[str, np.ndarray], grams: list[dict[str, np.ndarray]]):
        self.languages = languages
        rows = [np.zeros((1, len(languages)))]  # row 0 is for words nothing is known of
        self.places: list[dict[str, int]] = []
        start = 1
        for table in (words, *grams):
            self.places.append({item: start + i for i, item in enumerate(table)})
            rows.append(np.array(list(table.values()), float).reshape(len(table), len(languages)))
            start += len(table)
        self.table = np.vstack(rows)

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log frequency of each lower-case word per language.

        A known word has its own; another gets the mean of its longest known
        n-grams, those of four characters if there are any, else of three,
        and so on.
        """
        known, *grams = self.places
        chosen: list[int] = []
        counts: list[int] = []
        for word in words:
            place = known.get(word)
            if place is not None:
                chosen.append(place)
                counts.append(1)
                continue
            marked = f" {word} "
            found = [0]
            for size in range(len(grams), 0, -1):
                get = grams[size - 1].get
                if places := [p for i in range(len(marked) - size + 1) if (p := get(marked[i:i + size]))]:
                    found = places
                    break
            chosen += found
            counts.append(len(found))
        if not words:
            return np.zeros((0, len(self.languages)))
        count = np.array(counts)
        return np.add.reduceat(self.table[chosen], np.cumsum(count) - count) / count[:, None]


def _log_frequencies(counts: dict[str, dict[str, int]], languages: list[str]) -> dict[str, np.ndarray]:
    """Smoothed log frequency of each item per language."""
    n = np.array([[per.get(lang, 0) for lang in languages] for per in counts.values()], float).reshape(len(counts), len(languages))
    return dict(zip(counts, np.log((n + 0.5) / (n.sum(axis=0) + 0.5 * (len(n) + 1)))))


def fit_languages(
    documents: DataFrame, fit_rows: int = FIT_ROWS, known_words: int = KNOWN_WORDS, known_grams: int = KNOWN_GRAMS
) -> LanguageModel:
    """Learn the frequencies of words, and of their n-grams, from ``text`` and ``lang``.

    About ``fit_rows`` distinct texts of each language are used, drawn by
    their hash, or all it has.  The model holds the most frequent words and
    n-grams of all languages together and of each one, so it stays small
    whatever the size of the corpus, and rare languages are learned too.
    """
    known = documents.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("draw"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("draw", 0.02).alias("texts"))
    place = F.pmod("draw", F.lit(1 << 40)) / (1 << 40)
    drawn = known.join(F.broadcast(sizes), "lang").where(place * F.col("texts") < fit_rows).dropDuplicates(["lang", "draw"])
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    words = (
        drawn.select("lang", F.explode(letters).alias("word")).groupBy("word", "lang").agg(F.count("*").alias("n"))
        .groupBy("word").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n"))
        .persist()
    )
    languages = sorted(row.lang for row in words.select(F.explode(F.map_keys("n")).alias("lang")).distinct().collect())
    counts = {row.word: row.n for row in words.orderBy(F.desc("total"), "word").limit(known_words).collect()}
    for lang in languages:
        own = words.withColumn("own", F.col("n")[lang]).where("own is not null")
        counts |= {row.word: row.n for row in own.orderBy(F.desc("own"), "word").limit(OWN_WORDS).collect()}
    words.unpersist()
    grams = []
    for size in range(1, LONGEST_GRAM + 1):
        table: dict[str, dict[str, int]] = {}
        for word, per_language in counts.items():
            marked = f" {word} "
            for i in range(len(marked) - size + 1):
                if marked[i:i + size] == " ":
                    continue
                row = table.setdefault(marked[i:i + size], {})
                for lang, n in per_language.items():
                    row[lang] = row.get(lang, 0) + n
        top = sorted(table, key=lambda gram: (-sum(table[gram].values()), gram))[:known_grams]
        for lang in languages:
            own = (gram for gram in table if lang in table[gram])
            top += sorted(own, key=lambda gram: (-table[gram][lang], gram))[:OWN_GRAMS]
        grams.append(_log_frequencies({gram: table[gram] for gram in top}, languages))
    return LanguageModel(languages, _log_frequencies(counts, languages), grams)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and its probability ``score``.

    The whole text is read.  A null text, one without a letter, and any text
    under a model without languages give ``und`` and score 0.  Equal scores
    go to the language first in the alphabet.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    key = uuid.uuid4().hex

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = shared.value
        width = len(found.languages)
        # The last column of the table counts words with a letter.
        memo = kept_in_worker("language", key, lambda: {"place": {}, "table": np.zeros((MEMO_WORDS, width + 1))})
        out = []
        for part in slices(texts):
            split = [text.split() for text in part]
            used = set().union(*split)
            if len(memo["place"]) + len(used) > len(memo["table"]):
                memo["place"] = {}
                if len(used) > len(memo["table"]):
                    memo["table"] = np.zeros((len(used), width + 1))
            place, table = memo["place"], memo["table"]
            fresh = list(used.difference(place))
            letters = [_WORD.findall(word.decode("utf-8", "replace").lower()) for word in fresh]
            owner = np.repeat(np.arange(len(fresh)), [len(found_in) for found_in in letters])
            scored = found.score_words([word for found_in in letters for word in found_in])
            rows = np.zeros((len(fresh), width + 1))
            np.add.at(rows, owner, np.hstack([scored, np.ones((len(scored), 1))]))
            table[len(place):len(place) + len(fresh)] = rows
            place.update(zip(fresh, range(len(place), len(place) + len(fresh))))
            for words in split:
                total = table[np.fromiter(map(place.__getitem__, words), np.int64, len(words))].sum(axis=0)
                if total[-1] == 0 or not width:
                    out.append((UNDETERMINED, 0.0))
                    continue
                best = int(total[:-1].argmax())
                out.append((found.languages[best], float(1 / np.exp(total[:-1] - total[best]).sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    judged = documents.drop("lang_pred", "score", "_language").withColumn("_language", identify(as_bytes()))
    return judged.select("*", "_language.*").drop("_language")
