"""Heuristic quality rules, with per-document results recorded in a ledger table.

Texts are scanned once. The ledger stores the metrics and one failure bit per rule, so applying a new policy
or measuring a rule's impact only needs a few integers per document.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.arrays import RaggedArray, factorize_rows, make_struct_array
from tapehouse.llm.words import (
    NOT_SPACE,
    byte_class,
    in_byte_class,
    split_words,
    make_text_udf,
)

METRICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur more than once",
    "n_lines": "lines with a word",
    "dup_line_words": "words in the lines that repeat an earlier one",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_letter_words": "words that hold a letter",
    "n_upper_words": "words whose letters are all capitals",
    "n_exclamations": "exclamation marks",
}

# Failure condition of each rule. A rule's position determines its bit in stored ledgers, so append new rules at the end.
RULES = {
    "too_short": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "short_words": lambda m: m.word_chars < 3 * m.n_words,
    "long_words": lambda m: m.word_chars > 12 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "few_letter_words": lambda m: 100 * m.n_letter_words < 80 * m.n_words,
    "repeated_lines": lambda m: 100 * m.dup_line_words > 40 * m.n_words,
    "bullet_list": lambda m: (m.n_lines > 2)
    & (100 * m.n_bullet_lines > 90 * m.n_lines),
    "cut_off_lines": lambda m: (m.n_lines > 2)
    & (100 * m.n_ellipsis_lines > 50 * m.n_lines),
    "shouting": lambda m: 100 * m.n_upper_words > 30 * m.n_words,
    "exclaiming": lambda m: 100 * m.n_exclamations > 30 * m.n_words,
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A filter policy that rejects documents failing any of ``rules``. A version must not change once it has been used."""

    version: int
    rules: Sequence[str]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return reduce(operator.or_, (RULE_BITS[name] for name in self.rules), 0)

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with these failure bits passes the policy."""
        return failure_bits.bitwiseAND(self.mask) == 0


MINIMAL_POLICY = Policy(1, ("too_short", "repeated_phrases"))
PROSE_POLICY = Policy(
    2,
    (
        *MINIMAL_POLICY.rules,
        "short_words",
        "long_words",
        "many_symbols",
        "few_letter_words",
        "repeated_lines",
    ),
)
CURRENT_POLICY = Policy(
    3, (*PROSE_POLICY.rules, "bullet_list", "cut_off_lines", "shouting", "exclaiming")
)

_IS_WORD_CHAR_START = byte_class(
    lambda byte: NOT_SPACE[byte[0]] and byte[0] >> 6 != 0b10
)
_IS_SYMBOL = byte_class(lambda byte: byte in b"#*$%&|<>")
_IS_NOT_NEWLINE = byte_class(lambda byte: byte != b"\n")


def _repeated_ngram_mask(words: RaggedArray) -> np.ndarray:
    rows, ids = words.rows(), words.values
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    trigram_ids = factorize_rows(
        ids[starts], ids[starts + 1], ids[starts + 2], rows[starts]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(ids), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _compute_metrics(texts: RaggedArray) -> pa.Array:
    words = split_words(texts)
    lines = split_words(texts, _IS_NOT_NEWLINE)
    vocab = words.distinct.cast(pa.string())

    def to_word_mask(vocab_mask: pa.Array) -> np.ndarray:
        return vocab_mask.to_numpy(zero_copy_only=False)[words.ids.values]

    first_word = np.searchsorted(words.starts, lines.starts)
    end_word = np.searchsorted(words.starts, lines.ends)
    has_words = end_word > first_word
    is_duplicate = has_words.copy()
    is_duplicate[
        np.unique(
            factorize_rows(lines.ids.values, lines.ids.rows()), return_index=True
        )[1]
    ] = False

    def count_matching_lines(word_indices: np.ndarray, pattern: str) -> np.ndarray:
        is_match = has_words.copy()
        is_match[has_words] = pc.match_substring_regex(
            vocab.take(words.ids.values[word_indices[has_words]]), pattern
        )
        return lines.ids.count(is_match)

    return make_struct_array(
        n_words=words.ids.lengths,
        word_chars=texts.count(in_byte_class(texts.values, _IS_WORD_CHAR_START)),
        n_symbols=texts.count(in_byte_class(texts.values, _IS_SYMBOL)),
        n_dup_lines=lines.ids.count(is_duplicate),
        n_repeat_words=words.ids.count(_repeated_ngram_mask(words.ids)),
        n_lines=lines.ids.count(has_words),
        dup_line_words=lines.ids.total((end_word - first_word) * is_duplicate),
        n_bullet_lines=count_matching_lines(first_word, r"^([-*]$|[•‣▪●◦])"),
        n_ellipsis_lines=count_matching_lines(end_word - 1, r"(\.\.\.|…)$"),
        n_letter_words=words.ids.count(
            to_word_mask(pc.match_substring_regex(vocab, r"\pL"))
        ),
        n_upper_words=words.ids.count(to_word_mask(pc.utf8_is_upper(vocab))),
        n_exclamations=texts.count(texts.values == ord("!")),
    )


def quality_metrics(text: Column | str) -> Column:
    """Return a struct column of ``METRICS``. All are 0 for a null or empty text, which fails only ``too_short``."""
    return make_text_udf(
        _compute_metrics, ", ".join(f"{name} bigint" for name in METRICS)
    )(text)


def failure_bits(metrics: Column) -> Column:
    """Return the bitmask of the rules that a text with these metrics fails."""
    return reduce(
        Column.bitwiseOR,
        (
            predicate(metrics).cast("bigint") * RULE_BITS[name]
            for name, predicate in RULES.items()
        ),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the metrics and ``failure_bits`` for every row, including duplicate rows and null ids.

    A null text is treated as empty. Long texts are not truncated, and other columns are ignored.
    """
    metrics_df = docs.select("doc_id", quality_metrics("text").alias("measured"))
    return metrics_df.select(
        "doc_id", "measured.*", failure_bits(F.col("measured")).alias("failure_bits")
    )


def apply_policy(ledger_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and ``policy_version`` to a ledger, overwriting any existing values."""
    return ledger_df.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass ``policy``, with all their columns and without a shuffle."""
    return docs.filter(policy.keeps(failure_bits(quality_metrics("text"))))


def compute_rule_ablations(
    ledger_df: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Compute each rule's impact on the corpus from its ledger. An empty ledger yields no rows.

    ``n_failing`` documents fail the rule. ``n_decided`` of them, with ``words_decided`` words, fail no other rule
    of the policy: removing the rule would restore them, and adding it would drop them. ``always_with`` is the bitmask
    of the other rules that all of its failing documents also fail, any of which makes it redundant.
    """
    failure_counts = ledger_df.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = F.array(
        *(
            F.struct(F.lit(name).alias("rule"), F.lit(bit).alias("bit"))
            for name, bit in RULE_BITS.items()
        )
    )
    fails_rule = "(failure_bits & bit) != 0"
    is_sole_failure = f"{fails_rule} AND (failure_bits & ~bit & {policy.mask}) = 0"
    return (
        failure_counts.select("*", F.inline(rules))
        .groupBy("rule", F.expr(f"(bit & {policy.mask}) != 0 AS in_policy"))
        .agg(
            F.expr(f"sum(if({fails_rule}, n_docs, 0)) AS n_failing"),
            F.expr(f"sum(if({is_sole_failure}, n_docs, 0)) AS n_decided"),
            F.expr(f"sum(if({is_sole_failure}, n_words, 0)) AS words_decided"),
            F.expr(
                f"coalesce(bit_and(failure_bits & ~bit) FILTER (WHERE {fails_rule}), 0) AS always_with"
            ),
        )
    )
