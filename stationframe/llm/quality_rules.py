"""Quality rules: fixed limits, then a decision list learned from labelled documents.

The list is learned by sequential covering.  A rule is a conjunction of
thresholds on text statistics, such as ``upper_share > 0.4 and repeat_share > 0.2``.
It grows one condition at a time on part of the labelled rows, is pruned on the
rest, and is kept only if it is precise there.  The rows it covers are removed
and the next rule is learned.  The finished list is one ordered Spark
``CASE WHEN`` expression, so applying it costs no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import make_room
from .words import shingles, text_blocks

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks")
STATISTICS = "struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">"

#: Texts with fewer words, or with a larger percentage of words in repeated
#: three-word windows, fail whatever the learned rules say.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Most labelled documents that the rules are learned from.
MAX_LABELLED = 20_000


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(characters)] = 1
    return table


SYMBOLS = _table(b"#*$%&|<>")
UPPER = _table(bytes(range(65, 91)))
DIGITS = _table(bytes(range(48, 58)))
MARKS = _table(b"!?.,;:'\"()[]{}-_=+/\\@^~`")
FIRST_BYTES = (np.arange(256) & 0xC0 != 0x80).astype(np.int64)


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per value: does it occur more than once, and has it occurred before?"""
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, shared = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return shared, again


def _block_statistics(block) -> list[np.ndarray]:
    size = int(block.bounds[-1])
    data = block.data[:size]
    starts, ends, text = block.words()
    n_words = np.bincount(text, minlength=block.n)
    letters = np.concatenate(([0], np.cumsum(FIRST_BYTES[data])))
    word_chars = np.bincount(text, letters[ends] - letters[starts], block.n).astype(np.int64)

    feed = np.zeros(256, bool)
    feed[10] = True
    line_starts, line_ends = block.split(feed)
    first_word = np.searchsorted(starts, line_starts)
    worded = np.append(starts, size + 1)[first_word] < line_ends
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_text = np.searchsorted(block.bounds, line_starts, "right") - 1
    salt = line_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, again = _repeated(block.hashes(line_starts, line_ends) + salt)

    windows, at = shingles(block.hashes(starts, ends), text, 3)
    shared, _ = _repeated(windows + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    in_repeat = np.zeros(len(starts) + 3, bool)
    for k in range(3):
        in_repeat[at[shared] + k] = True

    return [n_words, word_chars, _per_text(SYMBOLS[data], block.bounds),
            np.bincount(line_text[again], minlength=block.n),
            np.bincount(text[in_repeat[:len(text)]], minlength=block.n),
            np.bincount(line_text, minlength=block.n),
            *(_per_text(t[data], block.bounds) for t in (UPPER, DIGITS, MARKS))]


def text_statistics(text: Column) -> Column:
    """The counts of ``COUNTS`` for a whole text, as a struct; a null text is empty.

    Lines are compared exactly and count only if they hold a word.  Words of
    three-word windows found twice or more in the text are repeat words, the
    first occurrence included.
    """
    @F.arrow_udf(STATISTICS)
    def count(texts: pa.Array) -> pa.Array:
        parts = [_block_statistics(block) for _, block in text_blocks(texts)]
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * len(COUNTS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))

    # Not to be run twice when a later filter reads the counts.
    return count.asNondeterministic()(text)


#: What the learned rules may test: each is a share computed from the counts.
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        v = values[self.feature]
        return v > self.threshold if self.above else v <= self.threshold

    def column(self, counts: Column) -> Column:
        top, bottom = FEATURES[self.feature]
        share = F.coalesce(F.try_divide(counts[top].cast("double"), counts[bottom].cast("double")), F.lit(0.0))
        return share > self.threshold if self.above else share <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Sequence[Condition], values: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for condition in rule:
        out &= condition.holds(values)
    return out


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the condition with the highest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (~bad[inside]).any():
        p, n = bad[inside].sum(), inside.sum()
        best, gain = None, 0.0
        for feature, v in values.items():
            order = np.argsort(v[inside], kind="stable")
            x, hits = v[inside][order], np.cumsum(bad[inside][order])
            cuts = np.flatnonzero(x[1:] > x[:-1])
            for above in (False, True):
                hit = p - hits[cuts] if above else hits[cuts]
                size = n - cuts - 1 if above else cuts + 1
                with np.errstate(divide="ignore", invalid="ignore"):
                    score = np.where(hit > 0, hit * (np.log2(hit / size) - np.log2(p / n)), 0.0)
                if len(cuts) and score.max() > gain:
                    k = cuts[score.argmax()]
                    best, gain = Condition(feature, above, float((x[k] + x[k + 1]) / 2)), float(score.max())
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(values)
    return tuple(rule)


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.95,
                max_rules: int = 12, max_conditions: int = 4, seed: int = 7) -> list[Rule]:
    """Rules that find the bad rows, in the order in which they were learned.

    Two thirds of the remaining rows grow a rule and one third prunes it: the
    last conditions go as long as that does not lower its worth there.  Learning
    stops at a rule that covers fewer than three bad rows of the pruning part or
    is less precise than ``min_precision``.  No rows, or none that are bad, give
    no rules.
    """
    rng, rules = np.random.default_rng(seed), []
    while len(rules) < max_rules and bad.any():
        grow = rng.random(len(bad)) < 2 / 3
        rule = _grow({k: v[grow] for k, v in values.items()}, bad[grow], max_conditions)
        held, held_bad = {k: v[~grow] for k, v in values.items()}, bad[~grow]

        def worth(r: Rule) -> float:
            hit = _covers(r, held, len(held_bad))
            return (2 * held_bad[hit].sum() - hit.sum()) / max(1, hit.sum())

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (worth(r), -len(r)), default=())
        hit = _covers(rule, held, len(held_bad))
        if not rule or held_bad[hit].sum() < 3 or held_bad[hit].mean() < min_precision:
            break
        rules.append(rule)
        left = ~_covers(rule, values, len(bad))
        values, bad = {k: v[left] for k, v in values.items()}, bad[left]
    return rules


def rules_column(rules: Sequence[Rule], counts: Column) -> Column:
    """True unless a rule covers the text: one ordered conditional expression."""
    verdict = None
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column(counts)
        verdict = F.when(test, F.lit(False)) if verdict is None else verdict.when(test, F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def fit_quality_rules(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn the rules from ``labels`` (doc_id, quality: 1 good, 0 bad).

    At most ``max_labelled`` labelled documents are used, picked by a hash of
    their id.  Null ids and qualities are left out.  Rows in ``labels`` that
    repeat an id count once each.
    """
    picked = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select(text_statistics(F.col("text")).alias("s"), "quality").select("s.*", "quality").toPandas())
    values = {f: np.nan_to_num(rows[a].to_numpy(float) / np.maximum(rows[b].to_numpy(float), 1e-9))
              if len(rows) else np.empty(0) for f, (a, b) in FEATURES.items()}
    usable = (rows["n_words"] >= MIN_WORDS).to_numpy(bool)
    return learn_rules({k: v[usable] for k, v in values.items()}, rows["quality"].to_numpy()[usable] == 0)


def judge(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``documents`` with a struct ``judged``: the counts, ``base_failed`` and ``kept``.

    An existing column of that name is replaced.  Null and empty texts have no
    words and fail.
    """
    counts = documents.withColumn("judged", text_statistics(F.col("text")))
    s = F.col("judged")
    failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])
    return counts.withColumn("judged", s.withField("base_failed", failed)
                             .withField("kept", ~failed & rules_column(rules, s)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text statistics and whether the quality rules keep it."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    rules = fit_quality_rules(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judge(documents.select("doc_id", "text"), rules).select(
        "doc_id", *(f"judged.{c}" for c in (*COUNTS[:5], "base_failed", "kept")))


def drop_poor_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality rules keep, with their own columns only."""
    rules = fit_quality_rules(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    moved, own = make_room(documents, "judged")
    return judge(moved, rules).where("judged.kept").select(*own.values())
