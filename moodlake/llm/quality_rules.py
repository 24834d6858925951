"""Quality rules whose cutoffs are certified on labelled documents.

Each rule compares a measure with a usual limit. A document is as bad as its worst
rule, and is rejected when that passes a cutoff. For every stratum (language), cutoffs
are tried from lenient to strict on the documents labelled good. A cutoff holds if an
exact binomial test shows that it rejects few enough of them; the first that fails ends
the sequence, so trying many costs nothing. One cutoff for all rules leaves the whole
allowance of false rejections to it, so that small languages can be certified too: with
four languages, 86 good labels are enough. The error level is divided by the number of strata.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.words import Words, pieces, text_buffers
from moodlake.operators.prefix import materialize
from moodlake.sources.tables import read_table

REPEAT_WORDS = 5
# Share of good documents that may be rejected, and the chance that more are.
FALSE_REJECTIONS = 0.05
ERROR_LEVEL = 0.05
# Cutoffs lie a tenth of the usual limit apart, up to ten times the limit.
STEPS = 100
STEPS_PER_LIMIT = 10

# Measures, larger for worse texts, and their usual limits.
RULES = {
    "n_symbols / n_words": 0.1,
    "n_dup_lines / n_lines": 0.3,
    "n_repeat_words / n_words": 0.2,
    "n_capitals / word_chars": 0.1,
}

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(flags)]
    return total[edges[1:]] - total[edges[:-1]]


def repeated_words(words: Words) -> np.ndarray:
    """For each text, how many words lie in a 5-word window that it holds twice or more."""
    grams, at = words.grams(REPEAT_WORDS)
    order = np.lexsort((grams, words.owner[at]))
    ranked, owner = grams[order], words.owner[at[order]]
    same = (ranked[1:] == ranked[:-1]) & (owner[1:] == owner[:-1])
    twice = at[order[np.r_[same, False] | np.r_[False, same]]] if len(at) else at
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + REPEAT_WORDS, -1)
    return _per_text(np.cumsum(change[:-1]) > 0, words.first)


def repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    return len(lines), len(lines) - len(set(lines))


def measure(docs: DataFrame) -> DataFrame:
    """Columns doc_id, lang and the counts that rules use, for whole texts."""
    symbols = np.isin(np.arange(256), list(b"#*$%&|<>"))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, _ = text_buffers(batch["text"])
            for words in pieces(batch["text"]):
                part = batch.slice(words.rows.start, len(words.rows))
                edges = bounds[words.rows.start:words.rows.stop + 1] - bounds[words.rows.start]
                change = np.zeros(len(words.data) + 1, np.int8)
                change[words.start] += 1
                change[words.end] -= 1
                inside = np.cumsum(change[:-1], dtype=np.int8) > 0
                lines = np.array([repeated_lines(text or "") for text in part["text"].to_pylist()])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "lang": part["lang"], "n_words": words.counts,
                    "word_chars": _per_text(inside & (words.data & 0xC0 != 0x80), edges),
                    "n_symbols": _per_text(symbols[words.data], edges), "n_dup_lines": lines[:, 1],
                    "n_repeat_words": repeated_words(words), "n_lines": lines[:, 0],
                    "n_capitals": _per_text((words.data >= 65) & (words.data <= 90), edges)})

    return docs.select("doc_id", "lang", "text").mapInArrow(
        counts, "doc_id bigint, lang string, " + ", ".join(f"{name} bigint" for name in _COUNTS))


def at_most(k: int, n: int, share: float) -> float:
    """Exact chance of ``k`` or fewer hits in ``n`` trials that each hit with ``share``."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            + i * math.log(share) + (n - i) * math.log1p(-share) for i in range(k + 1)]
    return min(1.0, math.fsum(map(math.exp, logs)))


def strictest_cutoff(rejected: list[int], total: int, share: float, level: float) -> int | None:
    """Position of the last cutoff, from lenient to strict, certified to reject at most ``share``."""
    best = None
    for i, k in enumerate(rejected):
        if at_most(k, total, share) > level:
            break
        best = i
    return best


def certify(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """(lang, cutoff): the strictest certified cutoffs from documents labelled good."""
    good = measured.where("not base_failed").join(
        labels.where("quality = 1").select("doc_id").distinct(), "doc_id")
    tallied = materialize(good.groupBy("lang", "badness").agg(F.count("*").alias("n")), "tallies")
    level = ERROR_LEVEL / max(1, tallied.select("lang").distinct().count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        by_step = np.bincount(rows["badness"], rows["n"], STEPS + 1).astype(int)
        rejected = np.cumsum(by_step[::-1])[:STEPS].tolist()
        best = strictest_cutoff(rejected, int(by_step.sum()), FALSE_REJECTIONS, level)
        return rows[["lang"]].head(0 if best is None else 1).assign(cutoff=STEPS - (best or 0))

    return tallied.groupBy("lang").applyInPandas(choose, "lang string, cutoff int")


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Columns doc_id, the counts, base_failed and kept: one row per row of ``docs``.

    A document fails the base rule with fewer than ten words, or when more than a
    fifth of its words lie in repeated 5-word windows. Others are kept unless their
    worst measure reaches the cutoff certified for their language. A language without enough
    labels has no cutoff, so nothing more is rejected there; a null language is a
    stratum of its own. Null texts have no words. Labels without a document, null
    labels and repeated labels change nothing. Other columns are ignored.
    """
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    worst = F.greatest(*[F.expr(rule) / limit for rule, limit in RULES.items()])
    badness = F.when(F.col("n_words") > 0, F.least(F.lit(STEPS), F.floor(worst * STEPS_PER_LIMIT))).otherwise(0)
    measured = materialize(measure(docs).withColumns({
        "lang": F.coalesce("lang", F.lit("")), "base_failed": failed, "badness": badness.cast("int")}), "measures")
    cutoffs = materialize(certify(measured, labels), "cutoffs")
    passed = F.coalesce(F.col("badness") < F.col("cutoff"), F.lit(True))
    return measured.join(cutoffs, "lang", "left").select(
        "doc_id", *_COUNTS[:5], "base_failed", (~F.col("base_failed") & passed).alias("kept"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the whole documents table."""
    return judge_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that pass; a document without an id is kept, as no verdict can name it."""
    rejected = materialize(judge_documents(docs, labels).where("not kept").select("doc_id"), "rejected")
    return docs.join(rejected.distinct(), "doc_id", "left_anti").select(docs.columns)
