"""Tests for secret detection and redaction. All keys, tokens and passwords in this file are fake."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase, digits

import pyspark
import pytest

from tapehouse.llm import queries, randomness, secret_scan
from tests.llm.corpora import documents, make_edge_case_rows, stored
from tests.support import assert_rows_equal, get_executed_plan, frame, collect_tuples

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
IDENTIFIER_PARTS = "get set user account manager factory request handler default service value index buffer stream".split()


def reference_secret_spans(text):
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text or "")
        if len(match[2]) >= 12
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 18),
        ("hex", "[0-9a-f]+", 16),
    ):
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text or "")
            if len(match[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def plain_battery(token):
    """Return the token's stratum (encoding, length band), its three randomness p-values and their Simes combination."""
    encoding, alphabet = next(
        entry for entry in randomness.ALPHABETS.items() if set(token) <= set(entry[1])
    )
    n, k = len(token), len(alphabet)

    def normal_sf(z):
        return 1 / (1 + math.exp(min(1.5976 * z + 0.070566 * z**3, 700)))

    counts = Counter(token)
    chi_square = sum((counts[symbol] - n / k) ** 2 for symbol in alphabet) * k / n
    variance = 2 * (k - 1) * (n - 1) / n
    dof = 8 * variance**3 / (4 * (k - 1) * (n - 1) * (2 * n + k - 6) / n**2) ** 2
    ratio = 1 + (chi_square - (k - 1)) * math.sqrt(2 / (dof * variance))
    lag_products = [
        left * right
        for left, right in pairwise(
            alphabet.index(symbol) - (k - 1) / 2 for symbol in token
        )
    ]
    p_values = [
        normal_sf((math.cbrt(ratio) - 1 + 2 / (9 * dof)) / math.sqrt(2 / (9 * dof))),
        2
        * normal_sf(
            abs(sum(1 if product > 0 else -1 for product in lag_products))
            / math.sqrt(n - 1)
        ),
        2 * normal_sf(abs(sum(lag_products)) * 12 / (k * k - 1) / math.sqrt(n - 1)),
    ]
    return (
        encoding,
        n.bit_length() - 1,
        *p_values,
        min(3 * p / rank for rank, p in enumerate(sorted(p_values), 1)),
    )


def is_candidate_key(token):
    letter_bits = {
        letter: n
        for letters, n in secret_scan._LETTER_BITS.items()
        for letter in letters
    }
    total_bits = sum(
        (letter_bits | dict.fromkeys(digits, 3.3)).get(symbol, 0)
        for symbol in token.lower()
    )
    if all(
        re.fullmatch("[A-Z]?[a-z]*|[A-Z]+|[0-9]+", word)
        for word in re.split("[+/_-]", token)
    ):
        is_single_case_with_consonant_run = re.fullmatch(
            "[a-z]+|[A-Z]+", token
        ) and re.search("[^aeiouy]{4}", token.lower())
        normalized = re.sub("s?ch|[pst]h|pf|tz|ck|ng", "t", token.lower())
        return (
            is_single_case_with_consonant_run
            and sum(map(letter_bits.get, normalized)) >= 4.7 * len(normalized) + 4
        )
    alphabet_sizes = [
        len(alphabet)
        for alphabet in randomness.ALPHABETS.values()
        if set(token) <= set(alphabet)
    ]
    num_segments = len(re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+", token))
    return alphabet_sizes and total_bits + 5 * num_segments >= (
        math.log2(alphabet_sizes[0]) + 0.5
    ) * len(token)


def reference_cutoff(p_values):
    for cutoff in randomness.P_VALUE_CUTOFFS:
        n_reported = sum(p >= cutoff for p in p_values)
        n_random = 2 * sum(p >= 0.5 for p in p_values) + 3 * math.sqrt(n_reported)
        if n_reported - n_random * (1 - cutoff) <= 0.05 * n_reported:
            return cutoff
    return math.inf


def reference_scan(rows):
    """Yield (doc_id, spans) for each row, covering both pattern matches and random tokens."""
    results_by_doc = []
    p_values_by_stratum = defaultdict(dict)
    for _, text in rows:
        candidates = [
            match
            for match in re.finditer("[A-Za-z0-9+/_-]{16,}", text or "")
            if is_candidate_key(match[0])
        ]
        results_by_doc.append(
            [(match.span(), plain_battery(match[0])) for match in candidates]
        )
        for match, (_, result) in zip(candidates, results_by_doc[-1]):
            p_values_by_stratum[result[:2]][match[0]] = result[-1]
    cutoffs = {
        stratum: reference_cutoff(by_token.values())
        for stratum, by_token in p_values_by_stratum.items()
    }
    for (doc_id, text), doc_results in zip(rows, results_by_doc):
        random_spans = [
            ("random", *span)
            for span, result in doc_results
            if result[-1] >= cutoffs[result[:2]]
        ]
        yield doc_id, sorted(
            reference_secret_spans(text) + random_spans, key=lambda span: span[1]
        )


def get_pyspark_identifiers():
    """Return the PySpark class and function names that are at least 16 characters long."""
    sources = (
        path.read_text(encoding="utf-8")
        for path in Path(pyspark.__file__).parent.rglob("*.py")
    )
    return sorted(
        {
            name
            for source in sources
            for name in re.findall(r"(?a)(?:class|def) (\w{16,})", source)
        }
    )


def run_scan(spark, rows):
    results = collect_tuples(secret_scan.find_secrets(documents(spark, rows)))
    return [
        (doc_id, [tuple(span.values()) for span in spans]) for doc_id, spans in results
    ]


def random_token(rng, encoding, length):
    return "".join(rng.choices(randomness.ALPHABETS[encoding], k=length))


def test_patterns_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_Key",
        "paſſword",
        "=",
        ":",
        " ",
        "'",
        "AKIA",
        "ABCDEF7",
        "0123abcd",
        "😀",
        "é\n",
        "x.y",
    ]
    rows = [
        (
            n,
            "".join(
                rng.choices(fragments, [4, 2, 1, 5, 2, 2, 1, 3, 6, 8, 1, 1, 1], k=60)
            ),
        )
        for n in range(400)
    ]
    rows += [
        *make_edge_case_rows(),
        (1, "é 0123456789abcdef " * 5000),
        (2, "token=token:abcdefghijkl secret=12345678901"),
    ]
    pattern_matches = [
        (doc_id, [span for span in spans if span[0] != "random"])
        for doc_id, spans in run_scan(spark, rows)
    ]
    assert {span[0] for _, spans in pattern_matches for span in spans} == set(
        secret_scan.PATTERNS
    )
    assert_rows_equal(
        pattern_matches,
        [(doc_id, reference_secret_spans(text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize(
    ("encoding", "length"),
    [("hex", 40), ("base32", 64), ("base62", 24), ("base64", 400)],
)
def test_p_values_of_random_tokens_are_approximately_uniform(spark, encoding, length):
    rng = random.Random(length)
    tokens_df = frame(
        spark,
        "value STRING",
        [(random_token(rng, encoding, length),) for _ in range(2000)],
    )
    results_pdf = (
        tokens_df.selectExpr(f"{randomness.randomness_tests('value')} AS test")
        .select("test.*")
        .toPandas()
    )
    assert (results_pdf.encoding == encoding).mean() > 0.99
    for column in ("uniformity", "runs", "serial", "p_value"):
        assert (
            0.05 < (results_pdf[column] < 0.1).mean() < 0.15
            and (results_pdf[column] < 0.001).mean() < 0.006
        )


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens = {
        "uniformity": "0f00ff0f0fff000f0ff00f0ff0f00f0f",
        "runs": "08192a3b4c5d6e7f" * 2,
        "serial": "0123456789abcdef" * 2,
    }
    results_df = frame(spark, "name STRING, value STRING", tokens.items()).selectExpr(
        "name", randomness.randomness_tests("value")
    )
    assert all(result[name] < 0.001 for name, result in results_df.collect())


def test_fdr_cutoff_rises_only_in_strata_with_many_non_random_tokens(spark):
    uniform_p_values = [(n + 0.5) / 1000 for n in range(1000)]
    rows = (
        [("hex", band, p) for band in (4, 5) for p in uniform_p_values]
        + [("hex", 4, 0.02)] * 500
        + [("hex", 6, 0.002)]
    )
    cutoffs_df = randomness.compute_fdr_cutoffs(
        frame(spark, "encoding STRING, length_band INT, p_value DOUBLE", rows), 0.05
    )
    assert_rows_equal(
        cutoffs_df, [("hex", 4, 0.03), ("hex", 5, 0.001), ("hex", 6, 0.001)]
    )


def test_stratum_of_non_random_tokens_reports_no_secrets(spark):
    rows = [("base62", 4, (n / 1000) ** 3 / 2) for n in range(1000)]
    cutoffs_df = randomness.compute_fdr_cutoffs(
        frame(spark, "encoding STRING, length_band INT, p_value DOUBLE", rows), 0.05
    )
    assert_rows_equal(cutoffs_df, [("base62", 4, None)])

    # These serial numbers use only half of their alphabet, but each is too short to reveal that bias on its own.
    rng = random.Random(7)
    serials = [
        (n, "".join(rng.choices("BDFHJLNPRTVXZ357", k=23)) + "3") for n in range(2000)
    ]
    assert sum(plain_battery(serial)[-1] > 0.2 for _, serial in serials) > 50
    assert not any(spans for _, spans in run_scan(spark, serials))

    borderline_serial = next(
        serial for _, serial in serials if 0.2 < plain_battery(serial)[-1] < 0.5
    )
    keys = [(n, random_token(rng, "base32", 24)) for n in range(40)]
    assert (
        sum(
            bool(spans)
            for n, spans in run_scan(spark, keys + [(None, borderline_serial)] * 2000)
            if n is not None
        )
        > 36
    )


def test_randomness_tests_match_reference(spark):
    rng = random.Random(5)
    tokens = [
        random_token(rng, encoding, rng.randrange(16, 90))
        for encoding in randomness.ALPHABETS
        for _ in range(20)
    ]
    tokens += ["NullPointerException", "0" * 16, "ab" * 50]
    results_df = frame(spark, "value STRING", zip(tokens)).selectExpr(
        f"inline(array({randomness.randomness_tests('value')}))"
    )
    assert_rows_equal(results_df, map(plain_battery, tokens))


def test_real_identifiers_are_rarely_flagged_with_or_without_keys_present(spark):
    rng = random.Random(6)
    identifiers = ["NullPointerException", *get_pyspark_identifiers()]
    keys = [
        random_token(rng, encoding, rng.randrange(16, 48))
        for encoding in ["base32", "base62", "base64", "base64url"] * 75
    ]
    assert sum(name != name.lower() for name in identifiers) > 800
    for tokens in (identifiers, identifiers + keys):
        rows = [(n, f"A {token} is thrown") for n, token in enumerate(tokens)]
        results = run_scan(spark, rows)
        assert_rows_equal(results, reference_scan(rows))
        flagged_ids = [doc_id for doc_id, spans in results if spans]
        n_false_positives = sum(doc_id < len(identifiers) for doc_id in flagged_ids)
        assert 0 not in flagged_ids and n_false_positives < 0.005 * len(identifiers)
        assert len(flagged_ids) - n_false_positives >= 0.95 * (
            len(tokens) - len(identifiers)
        )


def test_detects_random_keys_among_identifiers(spark):
    rng = random.Random(3)
    keys = [
        random_token(
            rng, rng.choice(list(randomness.ALPHABETS)), rng.choice([28, 40, 64])
        )
        for _ in range(600)
    ]
    pascal_case_names = [
        "".join(map(str.title, rng.choices(IDENTIFIER_PARTS, k=6))) + str(n)
        for n in range(1500)
    ]
    lowercase_names = [
        rng.choice(["", "-", "_", "/"]).join(rng.choices(IDENTIFIER_PARTS, k=6))
        for _ in range(1500)
    ]
    results = run_scan(
        spark,
        [
            (n, f"é {token}, and so on")
            for n, token in enumerate(keys + pascal_case_names + lowercase_names)
        ],
    )
    flagged_ids = {
        doc_id
        for doc_id, spans in results
        if any(span[0] == "random" for span in spans)
    }
    assert sum(doc_id < len(keys) for doc_id in flagged_ids) > 0.95 * max(
        len(keys), len(flagged_ids)
    )
    assert max(flagged_ids) < len(keys + pascal_case_names)
    assert all(
        ("random", 2, 2 + len(keys[n])) in spans
        for n, spans in results
        if n in flagged_ids and n < len(keys)
    )


def test_redacts_short_and_single_case_keys_but_not_long_words(spark):
    rng = random.Random(4)
    short_keys = [
        random_token(rng, rng.choice(["base32", "base62"]), rng.randrange(16, 20))
        for _ in range(400)
    ]
    single_case_keys = [
        "".join(rng.choices(alphabet, k=20))
        for alphabet in (ascii_lowercase, ascii_uppercase)
        for _ in range(200)
    ]
    words = "internationalization straightforwardness geschwindigkeitsbegrenzung electroencephalography".split()
    words += ["zwetschgenschnaps", "kopfschmerzpflaster"]
    token_groups = [
        short_keys,
        single_case_keys,
        [*words, *map(str.upper, words), *map(str.title, words)],
    ]
    docs_df = documents(
        spark,
        [
            (group_id, f"see {token}.")
            for group_id, tokens in enumerate(token_groups)
            for token in tokens
        ],
    )
    redacted_rows = collect_tuples(secret_scan.redact(docs_df, "<x>"), "doc_id", "text")
    redaction_rates = [
        redacted_rows.count((group_id, "see <x>.")) / len(tokens)
        for group_id, tokens in enumerate(token_groups)
    ]
    assert (
        redaction_rates[0] > 0.95
        and redaction_rates[1] > 0.85
        and redaction_rates[2] == 0
    )


def test_redaction_replaces_overlapping_secrets_once(spark):
    key = random_token(random.Random(1), "base62", 40)
    docs_df = documents(
        spark,
        [
            (1, f"é token='{'0a1b' * 5}' 😀 {key}"),
            (2, "plain"),
            (3, None),
            (4, "0" * 16),
        ],
    )
    redacted_df = secret_scan.redact(docs_df, "<x>")
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        collect_tuples(redacted_df, "doc_id", "text"),
        [(1, "é <x>' 😀 <x>"), (2, "plain"), (3, None), (4, "<x>")],
    )


def test_handles_very_long_tokens(spark):
    key = random_token(random.Random(2), "base64", 300_000)
    assert_rows_equal(
        run_scan(spark, [(1, key), (2, "ox-" * 100_000 + "X9x")]),
        [(1, [("random", 0, len(key))]), (2, [])],
    )


def test_handles_empty_input(spark):
    assert run_scan(spark, []) == []


def test_query_matches_reference_on_sample_corpus(spark, data_dir):
    expected = []
    for doc_id, spans in reference_scan(
        stored(data_dir, "documents", "doc_id", "text")
    ):
        counts, formatted_spans = Counter(kind for kind, *_ in spans), [
            "%s:%d:%d" % span for span in spans
        ]
        digest = hashlib.sha256(
            ",".join(span for span in formatted_spans if "random" not in span).encode()
        ).hexdigest()
        *pattern_counts, n_random = (counts[kind] for kind in secret_scan.SECRET_KINDS)
        expected.append(
            (doc_id, *pattern_counts, digest, ",".join(formatted_spans), n_random)
        )
    result_df = queries.secret_spans(spark, data_dir)
    assert_rows_equal(result_df, expected)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
