import random
import re
from collections import Counter

from tapehouse.llm import quality_rules, queries
from tapehouse.llm.quality_rules import (
    RULE_BITS,
    CURRENT_POLICY,
    MINIMAL_POLICY,
    PROSE_POLICY,
    Policy,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_prose,
    stored,
    words,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples

BASIC_METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD_RE = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(doc_id, text):
    doc_words = WORD_RE.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_RE.search(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        doc_id,
        len(doc_words),
        len("".join(doc_words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_text_per_rule():
    rng = random.Random(1)
    return {
        "too_short": random_prose(rng, 49),
        "repeated_phrases": " ".join([random_prose(rng, 16)] * 2 + words(rng, 31)),
        "short_words": " ".join(a + b for a in "abcdefgh" for b in "ijklmnop"),
        "long_words": " ".join(word * 3 for word in words(rng, 60)),
        "many_symbols": random_prose(rng, 60) + "#" * 7,
        "few_letter_words": " ".join([*words(rng, 47), *map(str, range(1000, 1013))]),
        "repeated_lines": "\n".join(
            f"same line\n{random_prose(rng, 2)}" for _ in range(20)
        ),
        "bullet_list": "\n".join(f" • {random_prose(rng, 20)}" for _ in range(3)),
        "cut_off_lines": "\n".join(f"{random_prose(rng, 20)}... " for _ in range(3)),
        "shouting": f"{random_prose(rng, 19).upper()} {random_prose(rng, 41)}",
        "exclaiming": random_prose(rng, 60) + "!" * 19,
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            "".join(
                rng.choices(["a", "é", "#", " ", " ", "\n", "\r"], k=rng.randrange(90))
            ),
        )
        for n in range(300)
    ]
    rows += make_edge_case_rows()
    assert_rows_equal(
        quality_rules.ledger(documents(spark, rows)).select(*BASIC_METRIC_COLUMNS),
        [reference_metrics(*row) for row in rows],
    )


def test_each_rule_sets_its_own_bit(spark):
    rng = random.Random(2)
    rows = [(RULE_BITS[name], text) for name, text in make_text_per_rule().items()]
    rows += [
        (0, random_prose(rng, 50)),
        (0, " ".join([random_prose(rng, 16)] * 2 + words(rng, 32))),
        (RULE_BITS["too_short"], None),
    ]
    assert set(make_text_per_rule()) == set(RULE_BITS)
    metrics_df = quality_rules.ledger(documents(spark, rows))
    assert_rows_equal(
        metrics_df.select("doc_id", "failure_bits"), [(bit, bit) for bit, _ in rows]
    )


def test_policies_and_ablations_need_only_persisted_metrics(spark, data_dir, tmp_path):
    quality_rules.ledger(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).write.parquet(str(tmp_path / "ledger"))
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    failure_masks = [bits for (bits,) in collect_tuples(metrics_df, "failure_bits")]

    def count_passing(rules):
        return sum(
            not any(bits & RULE_BITS[name] for name in rules) for bits in failure_masks
        )

    for policy in (MINIMAL_POLICY, PROSE_POLICY, CURRENT_POLICY, Policy(9, ())):
        evaluated_df = quality_rules.apply_policy(
            quality_rules.apply_policy(metrics_df), policy
        )
        assert evaluated_df.filter(
            f"kept AND policy_version = {policy.version}"
        ).count() == count_passing(policy.rules)
    ablations = quality_rules.compute_rule_ablations(metrics_df, PROSE_POLICY).collect()
    assert len(ablations) == len(RULE_BITS)
    for row in ablations:
        assert row.in_policy == (row.rule in PROSE_POLICY.rules)
        assert row.n_failing == len(failure_masks) - count_passing([row.rule])
        assert row.n_decided == count_passing(
            set(PROSE_POLICY.rules) - {row.rule}
        ) - count_passing({*PROSE_POLICY.rules, row.rule})
        assert all(
            bits & row.always_with == row.always_with
            for bits in failure_masks
            if bits & RULE_BITS[row.rule]
        )


def test_handles_empty_input(spark):
    assert (
        quality_rules.compute_rule_ablations(
            quality_rules.ledger(documents(spark, []))
        ).count()
        == 0
    )


def test_filter_matches_labels_and_computes_metrics_once(spark, data_dir):
    filtered_df = quality_rules.filter_by_policy(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    passing_ids = {doc_id for (doc_id,) in collect_tuples(filtered_df, "doc_id")}
    long_doc_ids = {
        doc_id
        for doc_id, text in stored(data_dir, "documents", "doc_id", "text")
        if len(text.split()) >= 50
    }
    labels = [
        row
        for row in stored(data_dir, "labels", "doc_id", "quality")
        if row[0] in long_doc_ids
    ]
    assert sum(
        (doc_id in passing_ids) == quality for doc_id, quality in labels
    ) > 0.95 * len(labels)
    plan = get_executed_plan(filtered_df)
    assert "Exchange" not in plan and plan.count("in_portions(") == 1


def test_query_matches_reference_on_sample_corpus(spark, data_dir):
    expected_metrics = [
        reference_metrics(*row)
        for row in stored(data_dir, "documents", "doc_id", "text")
    ]
    result_df = queries.quality_verdicts(spark, data_dir)
    assert_rows_equal(
        result_df.select(*BASIC_METRIC_COLUMNS, "base_failed"),
        [(*m, m[1] < 50 or 2 * m[5] > m[1]) for m in expected_metrics],
    )
    assert result_df.filter("kept AND base_failed").isEmpty()
