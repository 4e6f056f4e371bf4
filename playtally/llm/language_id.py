"""Language identification by known words first, then by ever shorter pieces of unknown ones.

A model holds, per language, the log frequencies of words and of character n-grams. Each word
of a text that the model knows adds the log frequencies of the word. For a word it does not
know, the longest n-grams of which any is known count instead, five characters first, then
four, down to single ones. The language with the largest sum wins.

A word is a run of letters and combining marks, in lower case. N-grams see the start and the end
of a word as a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playtally.llm.text_blocks import WordBlock, mix, word_blocks

UNDETERMINED = "und"
LONGEST_NGRAM = 5
# Training texts of each language, chosen by a hash of their ids; about as many are read.
TEXTS_PER_LANGUAGE = 1_000
# The model keeps the languages with the most labelled texts and, over all its languages, the
# most frequent words and n-grams.
MAX_LANGUAGES = 200
MAX_TERMS = 400_000
# Occurrences that an unseen word or n-gram counts for in a language.
SMOOTHING = 0.1


def in_held_out_fifth(id_col: str = "doc_id") -> Column:
    """True for the fifth of the ids (crc32 of the id as text, modulo 5, is 0) kept for tests."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _letters_only(texts: pa.Array) -> pa.Array:
    """Lower-case words between single spaces; the text begins and ends with one."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    edge, nothing = (pa.scalar(s, pa.large_string()) for s in (" ", ""))
    return pc.replace_substring_regex(pc.binary_join_element_wise(edge, lower, edge, nothing), r"[^\p{L}\p{M}]+", " ")


def _distinct_words(block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each distinct word, and each word's place among them."""
    hashes, firsts, places = np.unique(block.word_hashes(), return_index=True, return_inverse=True)
    return hashes, block.starts[firsts], block.ends[firsts], places


@dataclass
class WordChars:
    """Words with the space on either side: word ``i`` is ``first[i]:last[i]`` of the characters
    that begin at the bytes ``chars`` of its block."""

    block: WordBlock
    chars: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all n-grams of the words, and which word each belongs to."""
        counts = np.maximum(self.last - self.first - length + 1, 0)
        owners = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(owners)) + np.repeat(self.first - np.cumsum(counts) + counts, counts)
        return mix(self.block.hash_spans(self.chars[at], self.chars[at + length]) + np.uint64(length)), owners

    def only(self, words: np.ndarray) -> WordChars:
        return WordChars(self.block, self.chars, self.first[words], self.last[words])


def _word_chars(block: WordBlock, starts: np.ndarray, ends: np.ndarray) -> WordChars:
    begins = (block.data & 0xC0) != 0x80
    number = np.concatenate([[0], np.cumsum(begins)])
    return WordChars(block, np.append(np.flatnonzero(begins), len(block.data)), number[starts - 1], number[ends + 1])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``language, length, key, count`` of the words (length 0) and n-grams of ``text, lang`` rows."""
    for batch in batches:
        names = batch.column(1).dictionary_encode()
        languages = names.indices.to_numpy()
        for block in word_blocks(_letters_only(batch.column(0))):
            rows = np.repeat(np.arange(len(block)), np.diff(block.bounds)) + block.first
            hashes, starts, ends, places = _distinct_words(block)
            words = _word_chars(block, starts, ends)
            for language in np.unique(languages[block.first : block.first + len(block)]):
                counts = np.bincount(places[languages[rows] == language], minlength=len(hashes))
                seen = np.flatnonzero(counts)
                found = [(0, hashes[seen], counts[seen])]
                for length in range(1, LONGEST_NGRAM + 1):
                    keys, owners = words.only(seen).ngrams(length)
                    keys, where = np.unique(keys, return_inverse=True)
                    found.append((length, keys, np.bincount(where, counts[seen][owners], len(keys)).astype(np.int64)))
                for length, keys, totals in found:
                    same = [pa.array([value] * len(keys), kind) for value, kind in ((names.dictionary[int(language)].as_py(), pa.string()), (length, pa.int32()))]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(keys.view(np.int64)), pa.array(totals)], ["language", "length", "key", "count"])


@dataclass
class LanguageModel:
    """``scores[i, l]`` is the log frequency of the word or n-gram ``keys[i]`` in language ``l``."""

    languages: list[str]
    keys: np.ndarray
    scores: np.ndarray

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        places = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return places, self.keys[places] == keys

    def word_scores(self, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the block's distinct words, and each word's place among them."""
        hashes, starts, ends, which = _distinct_words(block)
        scores = np.zeros((len(hashes), len(self.languages)))
        places, known = self._find(mix(hashes))
        scores[known] = self.scores[places[known]]
        unknown, words = np.flatnonzero(~known), _word_chars(block, starts, ends)
        for length in range(LONGEST_NGRAM, 0, -1):
            keys, owners = words.only(unknown).ngrams(length)
            places, known = self._find(keys)
            places, owners = places[known], owners[known]
            hits = np.bincount(owners, minlength=len(unknown))
            reached = hits > 0
            for language in range(len(self.languages)):
                sums = np.bincount(owners, self.scores[places, language], len(unknown))
                scores[unknown[reached], language] = sums[reached] / hits[reached]
            unknown = unknown[~reached]
        return scores, which

    def predict(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Language and its probability for each text."""
        best, sure = [], []
        for block in word_blocks(_letters_only(texts)) if self.languages else ():
            scores, which = self.word_scores(block)
            sums = np.zeros((len(which) + 1, len(self.languages)))
            np.cumsum(scores[which], axis=0, out=sums[1:])
            total = sums[block.bounds[1:]] - sums[block.bounds[:-1]]
            chance = np.exp(total - total.max(axis=1, keepdims=True))
            empty = block.bounds[1:] == block.bounds[:-1]
            best.append(np.where(empty, len(self.languages), chance.argmax(axis=1)))
            sure.append(np.where(empty, 0.0, 1 / chance.sum(axis=1)))
        if not best:
            return pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))
        return pa.array([*self.languages, UNDETERMINED]).take(pa.array(np.concatenate(best))), pa.array(np.concatenate(sure))


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Learn from rows with a text and a language, about ``TEXTS_PER_LANGUAGE`` of each language.

    Words and n-grams are counted in Spark; at most ``MAX_TERMS`` of them come back. Without any
    labelled text the model knows no language and calls every text undetermined.
    """
    spark = docs.sparkSession
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"), F.col(id_col).alias("id")).where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    if not sizes:
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((0, 0)))
    shares = spark.createDataFrame([(r["lang"], TEXTS_PER_LANGUAGE / r["count"]) for r in sizes], "lang string, share double")
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    # One row per language, at most MAX_LANGUAGES.
    chosen = labelled.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("text", "lang")
    counted = chosen.mapInArrow(_count_terms, "language string, length int, key bigint, count bigint").groupBy("length", "key", "language").agg(F.sum("count").alias("count"))
    terms = counted.groupBy("length", "key").agg(F.sum("count").alias("total"), F.collect_list(F.struct("language", "count")).alias("by_language"))
    languages = sorted(r["lang"] for r in sizes)
    kept = terms.where("total > 1").orderBy(F.desc("total"), "length", "key").limit(min(MAX_TERMS, 8 * MAX_TERMS // len(languages)))
    table = kept.select("length", "key", F.explode("by_language").alias("c")).select("length", "key", "c.language", "c.count").toArrow()
    lengths, keys = table["length"].to_numpy(), table["key"].to_numpy().view(np.uint64)
    keys = np.where(lengths == 0, mix(keys), keys)
    codes = np.searchsorted(np.array(languages), np.array(table["language"].to_pylist(), dtype=np.array(languages).dtype)) if len(keys) else np.zeros(0, np.int64)
    keys, places = np.unique(keys, return_inverse=True)
    counts = np.zeros((len(keys), len(languages)))
    np.add.at(counts, (places, codes), table["count"].to_numpy())
    level = np.zeros(len(keys), np.int64)
    level[places] = lengths
    totals = np.stack([counts[level == n].sum(axis=0) for n in range(LONGEST_NGRAM + 1)])
    return LanguageModel(languages, keys, np.log(counts + SMOOTHING) - np.log(totals[level] + SMOOTHING * len(keys)))


def with_language(df: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add the most likely language of every text and its probability among the model's languages.

    A text that is null or has no letter is ``und`` with score 0; equal chances go to the first
    language by name. Other columns are kept, but those named like an added one are replaced.
    """
    df = df.drop(lang_col, score_col)
    place = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *model.predict(batch.column(place))], [*batch.schema.names, lang_col, score_col])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(lang_col, T.StringType()), T.StructField(score_col, T.DoubleType())]))
