"""Detect and redact secrets using only built-in Spark functions.

Regex patterns match the well-known formats. Any other token of 16 or more characters that does not look like words and
numbers, however they are joined, is reported as a ``random`` secret if it passes the ``randomness`` tests at the
corpus-wide cutoff for its encoding and length. No text is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import quoted
from tapehouse.llm import randomness
from tapehouse.llm.spans import let, regex_match_spans, replace_spans

FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[REDACTED]"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Maps each kind to its regex and an extra SQL condition on the match. A span covers the whole match.
PATTERNS = {
    "assign": (
        _ASSIGNMENT_PATTERN,
        f"length(regexp_extract(span.found, {quoted(_ASSIGNMENT_PATTERN)}, 2)) >= 12",
    ),
    "access": ("AKIA[A-Z0-9]{14,}", "true"),
    "hex": ("[0-9a-f]{16,}", "true"),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*PATTERNS, RANDOM_KIND)

_LONG_TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
# Words and numbers, alone or joined by separators, are not treated as encoded data, regardless of length.
_WORD_PATTERN = "(?>[A-Z]?[a-z]++|[A-Z]++|[0-9]++)"
_PLAIN_WORDS_PATTERN = f"^[+/_-]*+(?:{_WORD_PATTERN}(?:[+/_-]++|$))*+$"
# A key may happen to contain only letters of one case. Unlike most words, it then has a long run of consonants.
_UNPRONOUNCEABLE_PATTERN = "^(?=[a-z]++$|[A-Z]++$).*?(?i:[^aeiouy]{4})"
# Approximate information content of each letter in English, German, French and Spanish prose. A random one has 4.7 bits.
_LETTER_BITS = {
    "e": 3,
    "ansitrodl": 4,
    "uchm": 5,
    "pgbfv": 6,
    "wykq": 7,
    "zj": 8,
    "x": 9,
}
# Letter clusters that behave like a single common consonant in those languages.
_CONSONANT_CLUSTER_PATTERN = "(?i)s?ch|[pst]h|pf|tz|ck|ng"
# Matches the parts of an identifier such as "toUTF8String". The costs below are in bits per digit and per part.
_IDENTIFIER_PART_PATTERN = "[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+"
_DIGIT_BITS = 3.3
_PART_BITS = 5


def _natural_language_bits(token: str) -> str:
    return " + ".join(
        f"{bits}L * regexp_count({token}, '(?i)[{letters}]')"
        for letters, bits in _LETTER_BITS.items()
    )


def _is_key_candidate(token: str) -> str:
    """Return a SQL predicate for tokens that take clearly more bits to encode as words than as random characters.

    A token that matches ``_PLAIN_WORDS_PATTERN`` must also be an unpronounceable string of letters of one case.
    """
    normalized = f"regexp_replace({token}, {quoted(_CONSONANT_CLUSTER_PATTERN)}, 't')"
    is_gibberish = f"{token} RLIKE {quoted(_UNPRONOUNCEABLE_PATTERN)} AND {_natural_language_bits(normalized)} >= 4.7d * length({normalized}) + 4"
    n_digits, n_parts = (
        f"regexp_count({token}, {quoted(pattern)})"
        for pattern in ("[0-9]", _IDENTIFIER_PART_PATTERN)
    )
    identifier_bits = f"{_natural_language_bits(token)} + {_DIGIT_BITS}d * {n_digits} + {_PART_BITS}L * {n_parts}"
    is_not_identifier = f"{identifier_bits} >= (log2({randomness.alphabet_size(token)}) + 0.5d) * length({token})"
    return f"if({token} RLIKE {quoted(_PLAIN_WORDS_PATTERN)}, {is_gibberish}, {is_not_identifier})"


def _build_cutoff_map(docs: DataFrame, false_discovery_rate: float) -> str:
    """Build a SQL map literal from stratum to p-value cutoff, with at most 31 length bands per encoding.

    Tokens are deduplicated so that repeats of one token cannot bias its stratum.
    """
    tokens = docs.selectExpr(
        f"explode_outer(regexp_extract_all(text, {quoted(_LONG_TOKEN_PATTERN)}, 0)) AS candidate"
    )
    candidates = tokens.filter(_is_key_candidate("candidate"))
    test_results = candidates.selectExpr(
        "xxhash64(candidate)",
        f"inline(array({randomness.randomness_tests('candidate')}))",
    ).distinct()
    strata = sorted(
        randomness.compute_fdr_cutoffs(test_results, false_discovery_rate)
        .dropna()
        .collect()
    )
    entries = (f"'{encoding}:{band}', {cutoff}d" for encoding, band, cutoff in strata)
    return f"cast(map({', '.join(entries)}) AS map<string, double>)"


def _find_secret_spans(
    kind: str, pattern: str, condition: str, length_function: str
) -> str:
    span_struct = f"named_struct('start', span.start, 'rank', {SECRET_KINDS.index(kind)}, 'end', span.end, 'kind', '{kind}')"
    return f"transform(filter({regex_match_spans('text', pattern, length_function)}, span -> {condition}), span -> {span_struct})"


def _secrets_expr(
    docs: DataFrame, false_discovery_rate: float, length_function: str
) -> str:
    is_random = let(
        "test.p_value >= try_element_at(table, concat(test.encoding, ':', test.length_band))",
        test=randomness.randomness_tests("span.found"),
        table=_build_cutoff_map(docs, false_discovery_rate),
    )
    random_spans = _find_secret_spans(
        RANDOM_KIND,
        _LONG_TOKEN_PATTERN,
        f"{_is_key_candidate('span.found')} AND {is_random}",
        length_function,
    )
    pattern_spans = (
        _find_secret_spans(kind, pattern, condition, length_function)
        for kind, (pattern, condition) in PATTERNS.items()
    )
    sorted_spans = f"sort_array(concat({', '.join(pattern_spans)}, {random_spans}))"
    return f"transform({sorted_spans}, span -> named_struct('kind', span.kind, 'start', span.start, 'end', span.end))"


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for every row, including duplicate rows and null ids.

    Each secret is a ``kind, start, end`` struct with offsets in code points, sorted by start and then in
    ``SECRET_KINDS`` order. Spans of different kinds may overlap. A null or empty text has no secrets, long texts are
    not truncated, and other columns are ignored.
    """
    return docs.selectExpr(
        "doc_id", f"{_secrets_expr(docs, false_discovery_rate, 'length')} AS secrets"
    )


def redact(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each contiguous run of secrets in ``text`` with one ``placeholder``. All rows and null texts are preserved."""
    secrets = _secrets_expr(docs, false_discovery_rate, "octet_length")
    return docs.withColumn("text", F.expr(replace_spans("text", secrets, placeholder)))
