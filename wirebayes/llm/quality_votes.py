"""Document quality by weak supervision: rules vote, and how far each can be trusted is learnt from all votes."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.llm.shingles import NOT_SPACE, byte_parts, mix, window_hashes, word_hashes
from wirebayes.session import materialize
from wirebayes.sources.tables import read_table

NOT_NEWLINE = np.arange(256) != 10
#: Bytes that begin a character, so that characters can be counted in UTF-8.
FIRST_BYTE = np.arange(256) & 0xC0 != 0x80


def byte_set(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


SYMBOLS = byte_set("#*$%&|<>")
UPPER, LOWER = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), byte_set("abcdefghijklmnopqrstuvwxyz")
LETTERS = UPPER | LOWER | (np.arange(256) >= 128)
CLOSING = byte_set(".!?:;\"')")

#: What is counted in each text; see ``measure_texts``.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_closed_lines",
          "n_letter_words", "n_letters", "n_upper", "n_lower"]

#: name -> (condition of a vote for good, condition of a vote for bad). Neither: the rule abstains.
RULES = {
    "symbols": ("n_symbols = 0", "n_symbols > 0.1 * n_words"),
    "capitals": ("n_lower > 0 and n_upper < 0.2 * n_lower", "n_upper > n_lower"),
    "word_length": ("word_chars between 3 * n_words and 9 * n_words", "word_chars < 2 * n_words or word_chars > 14 * n_words"),
    "letters": ("n_letters > 0.9 * word_chars", "n_letters < 0.75 * word_chars"),
    "real_words": ("n_letter_words > 0.9 * n_words", "n_letter_words < 0.7 * n_words"),
    "line_ends": ("n_closed_lines > 0.7 * n_lines", "n_closed_lines < 0.2 * n_lines"),
    "repeated_lines": ("n_lines > 3 and n_dup_lines = 0", "n_dup_lines > 0.3 * n_lines"),
    "repeated_words": ("n_words >= 20 and n_repeat_words < 0.1 * n_words", "n_repeat_words > 0.3 * n_words"),
}


def measure_texts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """COUNTS of every text, from its UTF-8 bytes.

    Words are runs between white space. Repeated words stand in a run of three words that
    occurs more than once in the text, the first time included; repeated lines have a word
    and equal an earlier line. Closed lines end in a closing punctuation mark.
    """
    words, starts, ends, bounds = word_hashes(data, offsets, fold_case=False)
    lines, first, last, _ = word_hashes(data, offsets, fold_case=False, word_bytes=NOT_NEWLINE)

    def before(at: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(at, dtype=np.int64)])

    def per_text(at: np.ndarray, edges: np.ndarray = offsets) -> np.ndarray:
        return np.diff(before(at)[edges])

    with_word = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    lines, first, last = lines[with_word], first[with_word], last[with_word]
    line_bounds = np.searchsorted(first, offsets)
    line_text = np.searchsorted(offsets, first, side="right").astype(np.uint64)
    new_line = np.zeros(len(lines), dtype=bool)
    new_line[np.unique(lines ^ mix(line_text), return_index=True)[1]] = True
    # The last byte of each line that belongs to a word closes the line.
    final = data[ends[np.searchsorted(starts, last) - 1] - 1]

    runs, at = window_hashes(words, bounds, 3)
    run_text = np.searchsorted(bounds, at, side="right").astype(np.uint64)
    _, which, times = np.unique(runs ^ mix(run_text), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    repeated = np.zeros(len(words), dtype=bool)
    for i in range(3):
        repeated[again + i] = True

    letters = before(LETTERS[data])
    return [
        np.diff(bounds), per_text(FIRST_BYTE[data] & NOT_SPACE[data]), per_text(SYMBOLS[data]),
        per_text(~new_line, line_bounds), per_text(repeated, bounds), np.diff(line_bounds),
        per_text(CLOSING[final], line_bounds), per_text(letters[ends] > letters[starts], bounds),
        per_text(LETTERS[data] & FIRST_BYTE[data]), per_text(UPPER[data]), per_text(LOWER[data]),
    ]


def text_counts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id and COUNTS of every whole text; all are 0 for a NULL text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in byte_parts(batch.column(1)):
                ids = batch.column(0).slice(at, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, measure_texts(data, offsets))], ["id", *COUNTS])

    schema = "id long, " + ", ".join(f"{c} long" for c in COUNTS)
    return documents.select(id_column, text_column).mapInArrow(measure, schema).withColumnRenamed("id", id_column)


def votes(rules: Mapping[str, tuple[str, str]]) -> dict[str, Column]:
    """Per rule its vote on a row of counts: 1 for good, -1 for bad, 0 if it abstains."""
    return {name: F.when(F.expr(good), 1).when(F.expr(bad), -1).otherwise(0) for name, (good, bad) in rules.items()}


@dataclass
class VoteModel:
    """The share of good documents and, per rule, how often its votes are right on good and on bad documents."""

    prior: float
    right_on_good: dict[str, float]
    right_on_bad: dict[str, float]

    def quality(self, vote: Mapping[str, Column]) -> Column:
        """The probability that a document is good, given the votes on it."""
        odds = [F.lit(math.log(self.prior / (1 - self.prior)))]
        for name, v in vote.items():
            good, bad = self.right_on_good[name], self.right_on_bad[name]
            odds.append(F.when(v == 1, math.log(good / (1 - bad))).when(v == -1, math.log((1 - good) / bad)).otherwise(0.0))
        return 1 / (1 + F.exp(-reduce(add, odds)))


def learn_accuracies(names: list[str], patterns: np.ndarray, times: np.ndarray, rounds: int = 500) -> VoteModel:
    """Expectation-maximisation over the patterns of votes: (patterns, rules) and how many documents have each.

    The first guess is that a document is good unless some rule votes against it: most
    faults are seen by one rule only, so the majority would outvote it. Rules are taken to
    be wrong independently of each other, and at least as likely to vote for a good document
    as for a bad one. With no votes at all, every rule is worth a coin toss.
    """
    good_votes, bad_votes = (patterns == 1).astype(float), (patterns == -1).astype(float)
    p = np.where((patterns == -1).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        on_good, on_bad = times * p, times * (1 - p)
        prior = (on_good.sum() + 1) / (times.sum() + 2)
        # One document of each kind more, right and wrong, keeps the shares away from 0 and 1.
        good = (on_good @ good_votes + 1) / (on_good @ (good_votes + bad_votes) + 2)
        bad = (on_bad @ bad_votes + 1) / (on_bad @ (good_votes + bad_votes) + 2)
        good = np.maximum(good, 1 - bad)
        odds = math.log(prior / (1 - prior)) + good_votes @ np.log(good / (1 - bad)) + bad_votes @ np.log((1 - good) / bad)
        before, p = p, 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
        if np.abs(p - before).max(initial=0) < 1e-9:
            break
    return VoteModel(float(prior), dict(zip(names, good.tolist())), dict(zip(names, bad.tolist())))


def judge_quality(
    documents: DataFrame,
    rules: Mapping[str, tuple[str, str]] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Judge every document by rules that vote or abstain: id, COUNTS, a column ``vote_<rule>`` each, and quality.

    No rule decides alone. Expectation-maximisation over the votes on all documents tells
    how often each rule is right, without any labels; quality is the probability that a
    document is good, given all votes on it. A fault that only one rule can see is hard to
    tell from an error of that rule, so give every kind of fault two rules. What comes to the driver is one row per
    pattern of votes, at most 3 ** rules.

    A NULL or empty text has no words; rules with ratios abstain or vote on counts of 0
    like on any other. Repeated rows get one result each; other columns are ignored.
    """
    vote = votes(rules)
    judged = materialize(text_counts(documents, id_column, text_column).withColumns({f"vote_{n}": v for n, v in vote.items()}))
    columns = {name: F.col(f"vote_{name}") for name in rules}
    seen = judged.groupBy(*columns.values()).count().collect()
    patterns = np.array([r[:-1] for r in seen], dtype=int).reshape(len(seen), len(rules))
    model = learn_accuracies(list(rules), patterns, np.array([r[-1] for r in seen], dtype=float))
    return judged.withColumn("quality", model.quality(columns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep: not too short, not mostly repeated words, and more likely good than bad."""
    judged = judge_quality(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= 0.5)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality",
        *[f"vote_{name}" for name in RULES],
    )
