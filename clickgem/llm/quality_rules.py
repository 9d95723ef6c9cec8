"""Quality rules whose cutoffs carry a guarantee on wrongly rejected documents.

Each rule measures a share of a text and divides it by a limit that ordinary text seldom
exceeds. The worst of these is the document's score. Documents labelled good show, for every
cutoff of a fixed grid, how many of them it would reject. A cutoff may be used in a stratum
only if the exact binomial upper bound on that share is within the risk allowed. Cutoffs are
tested from the mildest on up to the first that fails, so the tests of a stratum need no
correction among each other; the doubt is divided by the number of strata, and all
guarantees hold together. Of the cutoffs that may be used, the one that rejects most
documents labelled bad is taken, the mildest of equal ones. With fewer than 80 good labels
in a stratum no cutoff may be used and nothing is rejected there.

A null text has no words. Labels that are null are not used; a document labelled both good
and bad counts as bad. Repeated rows are judged alike. Other columns are never read.
"""

from __future__ import annotations

import math
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgem.llm.text import WORD_GAPS, extended, hash_runs, hash_words, per_batch, texts

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")

# What each rule measures, as a share from 0 to 1, and the share that ordinary text seldom exceeds.
RULES = {
    "n_symbols / word_chars": 0.1,
    "n_dup_lines / n_lines": 0.3,
    "n_repeat_words / n_words": 0.3,
    "n_capitals / word_chars": 0.3,
    "n_marks / word_chars": 0.1,
}
# Steps of the score's grid: this many up to the limit, and the highest that a share of 1 can reach.
STEPS = 20
CUTOFFS = 200
# Strata are text lengths in words; each starts here.
STRATA = (0, 200, 1000)

RISK = 0.05
CONFIDENCE = 0.95

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), range(65, 91))
_MARKS = np.isin(np.arange(256), list(b"!?|"))
_CHARACTERS = ((np.arange(256) & 0xC0) != 0x80) & ~WORD_GAPS


def measure(text: bytes) -> tuple[int, ...]:
    """The counts named in ``COUNTS``."""
    content, words = np.frombuffer(text, np.uint8), hash_words(text)
    repeated = 0
    if len(words) > 2:
        _, kind, times = np.unique(hash_runs(words, 3), return_inverse=True, return_counts=True)
        twice = times[kind] > 1
        covered = np.zeros(len(words), bool)
        for i in range(3):
            covered[i:i + len(twice)] |= twice
        repeated = int(covered.sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    sums = [int(np.count_nonzero(table[content])) for table in (_CHARACTERS, _SYMBOLS, _CAPITALS, _MARKS)]
    return len(words), sums[0], sums[1], len(lines) - len(set(lines)), repeated, len(lines), sums[2], sums[3]


def text_counts(docs: DataFrame, text: str = "text", keep: list[str | Column] = ()) -> DataFrame:
    """Columns ``keep`` of every row, then the ``COUNTS`` of its text."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.array([measure(t) for t in texts(batch, "_text")], np.int64)
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, counts.T)], [*batch.schema.names[:-1], *COUNTS])

    schema = extended(docs.select(*keep).schema, ", ".join(f"{name} long" for name in COUNTS))
    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(per_batch(convert), schema)


def within_risk(rejected: int, good: int, risk: float, doubt: float) -> bool:
    """Whether the exact upper bound on the share of good documents rejected is ``risk`` or less.

    That is so if ``rejected`` or fewer of ``good`` would be seen with probability ``doubt``
    at most, were the true share ``risk``.
    """
    if rejected >= risk * good:
        return False
    log = lambda k: (math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
                     + k * math.log(risk) + (good - k) * math.log1p(-risk))
    return math.fsum(math.exp(log(k)) for k in range(rejected + 1)) <= doubt


def _stratum() -> Column:
    found = F.lit(0)
    for i, start in enumerate(STRATA):
        found = F.when(F.col("n_words") >= start, i).otherwise(found)
    return found


def _step() -> Column:
    """The score as a step of the grid; a score of 0 is never rejected."""
    shares = [F.try_divide(*map(F.col, rule.split(" / "))) / limit for rule, limit in RULES.items()]
    return F.least(F.coalesce(F.ceil(F.greatest(*shares) * STEPS), F.lit(0)), F.lit(CUTOFFS))


def choose_cutoffs(labelled: DataFrame, risk: float = RISK, confidence: float = CONFIDENCE) -> dict[int, int]:
    """For each stratum the lowest grid step that is rejected, if any is.

    ``labelled`` holds the counts of documents with a column ``good`` (1 or 0). Only their
    histogram, at most 2 x strata x steps rows, comes to the driver.
    """
    histogram = np.zeros((2, len(STRATA), CUTOFFS + 1), np.int64)
    for good, stratum, step, n in labelled.groupBy("good", _stratum().alias("stratum"), _step().alias("step")).count().collect():
        histogram[int(good), stratum, step] += n
    rejected = histogram[..., ::-1].cumsum(-1)[..., ::-1]  # by the cutoff at each step
    doubt = (1 - confidence) / len(STRATA)
    chosen = {}
    for stratum in range(len(STRATA)):
        bad, good = rejected[:, stratum].tolist()
        allowed = list(takewhile(lambda c: within_risk(good[c], good[0], risk, doubt), range(CUTOFFS, 0, -1)))
        best = max(allowed, key=lambda c: (bad[c], c), default=None)
        if best and bad[best]:
            chosen[stratum] = best
    return chosen


def passes(cutoffs: dict[int, int]) -> Column:
    """Whether a row of counts stays below its stratum's cutoff."""
    rejected = F.lit(False)
    for stratum, cutoff in cutoffs.items():
        rejected |= (_stratum() == stratum) & (_step() >= cutoff)
    return ~rejected


def judge(counts: DataFrame, labels: DataFrame, usable: Column, doc_id: str = "doc_id", quality: str = "quality") -> DataFrame:
    """``counts`` with the column ``passed``; cutoffs come from the rows that are ``usable`` and labelled."""
    known = labels.where(F.col(quality).isNotNull()).groupBy(F.col(doc_id)).agg(F.min(quality).alias("good"))
    return counts.withColumn("passed", passes(choose_cutoffs(counts.where(usable).join(known, doc_id))))
