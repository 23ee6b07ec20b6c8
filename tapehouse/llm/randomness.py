"""Statistical tests, in pure Spark SQL, of whether a token was drawn at random from the alphabet of its encoding.

Machine-generated keys and passwords pass the tests; identifiers, paths and counters fail them. A high p-value
therefore means that a token looks like a secret.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame

from tapehouse.functions import aliased_columns, quoted, map_value
from tapehouse.llm.spans import let

# A token's encoding is the first entry whose alphabet contains all of its characters.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "letters": ascii_lowercase,
    "upper_letters": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
# Candidate minimum p-values for reporting a stratum's tokens, and the p-value at or above which all are assumed random.
P_VALUE_CUTOFFS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2)
_NULL_P_VALUE_THRESHOLD = 0.5


def _case_by_encoding(token: str, value_fn: Callable[[str], str]) -> str:
    cases = (
        f"WHEN btrim({token}, {quoted(chars)}) = '' THEN {value_fn(name)}"
        for name, chars in ALPHABETS.items()
    )
    return f"CASE {' '.join(cases)} END"


def alphabet_size(token: str) -> str:
    """Return SQL for the alphabet size of a token's encoding, which is null if no encoding matches."""
    return _case_by_encoding(token, lambda name: str(len(ALPHABETS[name])))


def _normal_survival(z_score: str) -> str:
    """Return SQL for the standard normal survival function at ``z_score``, accurate to four decimals (Page, 1977)."""
    return let("1 / (1 + exp(1.5976d * z + 0.070566d * z * z * z))", z=z_score)


def _uniformity_test() -> str:
    """Return SQL for the p-value of Pearson's chi-squared test on the character counts.

    Tokens are often shorter than their alphabet, so the statistic is matched to a chi-squared distribution by its
    exact first three moments at that length, then normalized with the Wilson-Hilferty cube root transformation.
    """
    char_count = "n - length(replace(token, substring(alphabet, symbol, 1), ''))"
    return let(
        _normal_survival(
            "(cbrt(matched / freedom) - 1 + 2 / (9 * freedom)) / sqrt(2 / (9 * freedom))"
        ),
        statistic=f"k / n * aggregate(sequence(1, length(alphabet)), 0d, (sum, symbol) -> sum + pow({char_count}, 2)) - n",
        variance="2 * (k - 1) * (n - 1) / n",
        freedom="8 * pow(variance, 3) / pow(4 * (k - 1) * (n - 1) * (2 * n + k - 6) / (n * n), 2)",
        matched="freedom + (statistic - k + 1) * sqrt(2 * freedom / variance)",
    )


def _serial_correlation_test(sql_function: str, stddev: str) -> str:
    """Return SQL for the two-sided p-value of a serial correlation test.

    Each term is ``sql_function`` applied to the product of two adjacent characters' offsets from the middle of the
    alphabet. In random tokens, the terms must have mean 0 and standard deviation ``stddev``.
    """
    left, right = (
        f"(instr(alphabet, string(substring(bytes, {position}, 1))) - (k + 1) / 2)"
        for position in ("i - 1", "i")
    )
    total = f"aggregate(sequence(2, length(bytes)), 0d, (sum, i) -> sum + {sql_function}({left} * {right}))"
    return f"2 * {_normal_survival(f'abs({total}) / ({stddev} * sqrt(n - 1))')}"


def randomness_tests(token: str) -> str:
    """Return SQL for a struct of test results for a token of two or more characters.

    The struct contains the token's ``encoding`` and ``length_band`` (the floor of log2 of its length), the p-values
    ``uniformity``, ``runs`` (of symbols in one half of the alphabet) and ``serial`` (correlation of adjacent symbols),
    and ``p_value``, which combines them by Simes' method to allow for dependence between the last two. The encoding
    and the p-values are null if no alphabet matches.
    """
    runs_test = _serial_correlation_test("sign", "1")
    serial_test = _serial_correlation_test("double", "(k * k - 1) / 12")
    return let(
        "named_struct('encoding', encoding, 'length_band', length(bin(length(token))) - 1, "
        "'uniformity', tests[0], 'runs', tests[1], 'serial', tests[2], "
        "'p_value', array_min(transform(array_sort(tests), (p, rank) -> p * 3 / (rank + 1))))",
        token=token,
        encoding=_case_by_encoding("token", quoted),
        alphabet=map_value("encoding", ALPHABETS),
        n="cast(length(token) AS double)",
        k="cast(length(alphabet) AS double)",
        bytes="cast(token AS binary)",
        tests=f"array({_uniformity_test()}, {runs_test}, {serial_test})",
    )


def compute_fdr_cutoffs(
    test_results: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return, per ``encoding`` and ``length_band``, the lowest p-value ``cutoff`` that meets the false discovery rate.

    The tests gain power with token length, so each stratum gets its own cutoff. The p-values of random tokens are
    uniform while the others cluster near 0, so the upper half gives an estimate of the number of random tokens
    (Storey, 2002). Any excess above a cutoff counts as false discoveries. If it is too large at every cutoff, the
    stratum gets null and reports nothing. The estimate is raised by three standard errors so that sampling noise alone
    does not suppress a stratum.
    """
    threshold = _NULL_P_VALUE_THRESHOLD
    cutoff_counts = ", ".join(
        f"named_struct('cutoff', {cutoff}d, 'n', count_if(p_value >= {cutoff}d))"
        for cutoff in P_VALUE_CUTOFFS
    )
    n_random = f"(n_top + 3 * sqrt({threshold * (1 - threshold)}d * level.n)) / {1 - threshold}d"
    valid_levels = f"filter(levels, level -> (1 - level.cutoff) * {n_random} >= {1 - false_discovery_rate}d * level.n)"
    aggregations = aliased_columns(
        levels=f"array({cutoff_counts})", n_top=f"count_if(p_value >= {threshold}d)"
    )
    strata = test_results.groupBy("encoding", "length_band").agg(*aggregations)
    return strata.select(
        "encoding",
        "length_band",
        *aliased_columns(cutoff=f"get({valid_levels}, 0).cutoff"),
    )
