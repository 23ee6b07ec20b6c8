"""Language identification from subword features, in the style of fastText (Joulin et al., 2017).

Every character n-gram of length one to four, including word boundaries, is hashed to a bucket of an embedding table. A
text is represented by the mean of its embeddings, which a linear layer and softmax map to a probability per language.
Both are trained with stochastic gradient descent on a bounded sample of passages that Spark draws from all labelled text.

Mean pooling discards the amount of evidence, so held-out passages are used to fit a softmax temperature that decreases
with text length, and then a score threshold below which predictions are rejected.

A softmax only compares the known languages and can be confident about a text that is in none of them. A prediction is
therefore also rejected as an outlier if the text's subwords are rarer in the predicted language than those of nearly
all held-out text in that language.
"""

from dataclasses import dataclass, replace
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions import aliased_columns, quoted
from tapehouse.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    lengths_to_offsets,
    iter_chunk_ranges,
    concat_ranges,
    mix64,
    make_struct_array,
)
from tapehouse.llm.staging import broadcast, store
from tapehouse.llm.words import Words, byte_class, split_words, make_text_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
PASSAGE_BYTES = 256

_HAS_LETTER = r"coalesce(text RLIKE r'\p{L}', false)"
_IS_WORD_BYTE = byte_class(lambda byte: byte.isalpha() or not byte.isascii())
_MAX_SUBWORD_LENGTH = 4
_WORD_BYTES_PER_BATCH = 1 << 17
_EMBEDDING_LEARNING_RATE = 0.5
_OUTPUT_LEARNING_RATE = 0.005
_HOLDOUT_MODULUS = 8
_CALIBRATION_EXAMPLES = 6000
_SHARPNESS_GRID = np.geomspace(0.25, 16, 13)
_HALF_LENGTH_GRID = (0, *np.geomspace(4, 256, 7))
# Rarity (surprisal) is quantized to eighths of a bit and takes one byte per language and bucket, so at most 64 MB.
_RARITY_BUCKETS = 1 << 16
_STEPS_PER_BIT = 8


@dataclass(frozen=True)
class TrainingConfig:
    """``max_passages`` caps the sample, which is split evenly across languages and is the only text ever collected.

    ``max_error`` is the maximum error rate among accepted predictions on held-out text. ``max_foreign`` is the
    approximate fraction of held-out text that is rejected as an outlier for its own language.
    """

    max_passages: int = 24_000
    steps: int = 40_000
    buckets: int = 1 << 18
    dimensions: int = 12
    max_error: float = 0.02
    max_foreign: float = 0.02
    seed: int = 0


def _hash_subwords(words: RaggedArray, n_buckets: int) -> RaggedArray:
    """Return the hash buckets of each word's subwords. A lone boundary marker is uninformative and is skipped."""
    padded_words = pc.binary_join_element_wise(
        " ", pc.utf8_lower(words.to_binary(pa.string())), " ", ""
    )
    code_points = np.frombuffer(
        RaggedArray.of_binary(padded_words)
        .values.tobytes()
        .decode()
        .encode("utf-32-le"),
        "<u4",
    )
    lengths = pc.utf8_length(padded_words).to_numpy()
    offsets = lengths_to_offsets(lengths)
    is_valid = (offsets[1:].repeat(lengths) - np.arange(len(code_points)))[
        :, None
    ] > np.arange(_MAX_SUBWORD_LENGTH)
    is_valid[:, 0] = code_points != ord(" ")

    buckets = np.empty(is_valid.shape, np.int64)
    char_hashes = mix64(code_points)
    hashes = np.uint64(0)
    for shift in range(_MAX_SUBWORD_LENGTH):
        hashes = (hashes + np.roll(char_hashes, -shift)) * HASH_MULTIPLIER
        buckets[:, shift] = (hashes >> np.uint64(32)) * np.uint64(
            n_buckets
        ) >> np.uint64(32)
    return RaggedArray(
        buckets[is_valid], lengths_to_offsets(is_valid.sum(axis=1))[offsets]
    )


def _sum_embedding_bags(table: np.ndarray, bags: RaggedArray) -> np.ndarray:
    """Sum the columns of ``table`` indexed by each bag, returning one column per bag."""
    sums = np.zeros((len(table), len(bags)))
    is_nonempty = bags.lengths > 0
    starts = bags.offsets[:-1][is_nonempty]
    indices = bags.values.astype(np.intp, copy=False)
    for sum_row, table_row in zip(sums, table):
        sum_row[is_nonempty] = np.add.reduceat(table_row.take(indices), starts)
    return sums


def _sum_word_embeddings(
    table: np.ndarray, words: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each word, the sum of its subwords' columns in ``table`` and its subword count."""
    sums = np.zeros((len(table), len(words)))
    n_subwords = np.zeros(len(words), np.int64)
    for start, stop in iter_chunk_ranges(words.offsets, _WORD_BYTES_PER_BATCH):
        subwords = _hash_subwords(words.slice(start, stop), table.shape[1])
        sums[:, start:stop], n_subwords[start:stop] = (
            _sum_embedding_bags(table, subwords),
            subwords.lengths,
        )
    return sums, n_subwords


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per language, the surprisal of each hashed subword (``rarities``) and its typical mean over a text (``usual``)."""

    rarities: np.ndarray
    usual: np.ndarray

    @classmethod
    def counted(
        cls, words: Words, labels: np.ndarray, passage_idx: np.ndarray, n_languages: int
    ) -> Self:
        """Build profiles from the selected passages of a labelled sample. No text is an outlier until calibration."""
        word_buckets = _hash_subwords(
            RaggedArray.of_binary(words.distinct), _RARITY_BUCKETS
        )
        rarities = []
        for language in range(n_languages):
            language_passages = words.ids.take(
                passage_idx[labels[passage_idx] == language]
            )
            counts = (
                np.bincount(
                    word_buckets.take(language_passages.values).values,
                    minlength=_RARITY_BUCKETS,
                )
                + 0.5
            )
            rarities.append(
                (_STEPS_PER_BIT * np.log2(counts.sum() / counts))
                .round()
                .clip(max=255)
                .astype(np.uint8)
            )
        return cls(np.array(rarities), np.full(n_languages, 255.0))

    def totals(
        self, vocabulary: RaggedArray, texts: RaggedArray, languages: np.ndarray
    ) -> np.ndarray:
        """Return the total rarity of each text (a row of word IDs) under its entry in ``languages``."""
        totals = np.zeros(len(texts), np.int64)
        for language in np.unique(languages):
            language_texts = texts.take(np.flatnonzero(languages == language))
            word_rarities = np.zeros(len(vocabulary), np.int64)
            word_ids = np.flatnonzero(np.bincount(language_texts.values))
            word_rarities[word_ids] = _sum_word_embeddings(
                self.rarities[[language]].astype(np.int64), vocabulary.take(word_ids)
            )[0][0]
            totals[languages == language] = language_texts.total(
                word_rarities[language_texts.values]
            )
        return totals

    def foreignness(
        self, totals: np.ndarray, n_subwords: np.ndarray, languages: np.ndarray
    ) -> np.ndarray:
        """Return each text's outlier score: its mean rarity above the typical one, scaled by the spread for its length.

        Texts vary by topic however long they are, so the spread never falls below that of a single passage.
        """
        n_subwords = n_subwords.clip(min=1)
        spread = np.sqrt(1 / n_subwords + 1 / (_MAX_SUBWORD_LENGTH * PASSAGE_BYTES))
        return (totals / n_subwords - self.usual[languages]) / spread


@dataclass(frozen=True)
class Model:
    """A language classifier. ``embeddings`` has one column per hash bucket and ``weights`` one per language.

    Logits are scaled by an inverse temperature that approaches ``sharpness`` for long texts and is half that at
    ``half_length`` subwords. Acceptance needs a score of at least ``threshold`` and an outlier score within ``tolerance``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    profiles: LanguageProfiles
    sharpness: float = 1.0
    half_length: float = 0.0
    threshold: float = 0.0
    tolerance: float = 0.0

    def probabilities(
        self, embedding_sums: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        """Return one row of language probabilities per text, given its summed embeddings and subword count."""
        logits = (embedding_sums / n_subwords.clip(min=1)).T @ self.weights
        length_factor = n_subwords / (n_subwords + self.half_length).clip(min=1)
        return _softmax(logits * self.sharpness * length_factor[:, None])

    def predict(self, texts: RaggedArray) -> pa.Array:
        """Predict each text's most likely ``lang``, its ``score``, and whether the text is an outlier (``is_foreign``).

        Each distinct word is embedded only once.
        """
        words = split_words(texts, _IS_WORD_BYTE)
        vocabulary = RaggedArray.of_binary(words.distinct)
        word_embeddings, subwords_per_word = _sum_word_embeddings(
            self.embeddings, vocabulary
        )
        n_subwords = words.ids.total(subwords_per_word[words.ids.values])
        probs = self.probabilities(
            _sum_embedding_bags(word_embeddings, words.ids), n_subwords
        )
        predicted_labels = probs.argmax(axis=1)
        outlier_scores = self.profiles.foreignness(
            self.profiles.totals(vocabulary, words.ids, predicted_labels),
            n_subwords,
            predicted_labels,
        )
        predicted_languages = pa.array(self.languages).take(predicted_labels)
        return make_struct_array(
            lang=predicted_languages,
            score=probs.max(axis=1),
            is_foreign=outlier_scores > self.tolerance,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        matrices = {
            name: getattr(self, name).astype("<f4").tobytes()
            for name in ("embeddings", "weights")
        }
        profiles = {
            "rarities": self.profiles.rarities.tobytes(),
            "usual": self.profiles.usual.tolist(),
        }
        row = {
            **vars(self),
            **matrices,
            "profiles": profiles,
            "dimensions": len(self.weights),
        }
        store(spark.createDataFrame(pa.Table.from_pylist([row])), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        row = spark.read.parquet(path).first().asDict()
        dimensions = row.pop("dimensions")
        matrices = {
            name: np.frombuffer(row[name], "<f4").reshape(dimensions, -1)
            for name in ("embeddings", "weights")
        }
        rarities = np.frombuffer(row["profiles"].rarities, np.uint8).reshape(
            len(row["languages"]), -1
        )
        profiles = LanguageProfiles(rarities, np.array(row["profiles"].usual))
        return cls(
            **{
                **row,
                **matrices,
                "profiles": profiles,
                "languages": tuple(row["languages"]),
            }
        )


@dataclass(frozen=True)
class _TrainingSample:
    """Sampled passages as word IDs into ``vocabulary``, the subwords of each word occurrence, and a label per passage."""

    vocabulary: RaggedArray
    words: RaggedArray
    subwords: RaggedArray
    labels: np.ndarray

    def examples(
        self, passage_idx: np.ndarray, n_examples: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, ...]:
        """Sample spans from one word to a whole passage, returning labels and start and end offsets into ``subwords``.

        Sampling is balanced across languages.
        """
        sample_weights = (
            1 / np.bincount(self.labels[passage_idx])[self.labels[passage_idx]]
        )
        sampled_idx = rng.choice(
            passage_idx, n_examples, p=sample_weights / sample_weights.sum()
        )
        passage_lengths = self.words.lengths[sampled_idx]
        n_words = np.minimum(
            (2 * passage_lengths) ** rng.random(n_examples), passage_lengths
        ).astype(np.int64)
        word_starts = self.words.offsets[sampled_idx] + rng.integers(
            passage_lengths - n_words + 1
        )
        return (
            self.labels[sampled_idx],
            self.subwords.offsets[word_starts],
            self.subwords.offsets[word_starts + n_words],
        )


def _sample_passages(labelled_df: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample ``lang, passage, origin`` rows uniformly within each language, counting duplicate texts once."""
    texts_df = labelled_df.filter(f"lang IS NOT NULL AND {_HAS_LETTER}").selectExpr(
        "string(lang) AS lang",
        "binary(text) AS text",
        f"ceil(octet_length(text) / {PASSAGE_BYTES}) AS n_passages",
    )
    # Deduplicate so that heavily duplicated texts cannot lower their language's sampling rate. Only hashes are shuffled.
    distinct_df = texts_df.selectExpr("lang", "xxhash64(text)", "n_passages").distinct()
    passage_counts = (
        distinct_df.groupBy("lang")
        .agg(*aliased_columns(n="sum(n_passages)"))
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(passage_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} values of lang.")
    quota = config.max_passages / max(len(passage_counts), 1)
    passage_expr = f"make_valid_utf8(string(substring(text, place * {PASSAGE_BYTES} + 1, {PASSAGE_BYTES})))"
    return (
        texts_df.join(
            F.broadcast(labelled_df.sparkSession.createDataFrame(passage_counts)),
            "lang",
        )
        .selectExpr("*", f"xxhash64(text, {config.seed}) AS origin")
        .selectExpr("*", "explode(sequence(0, int(n_passages) - 1)) AS place")
        .selectExpr(
            "*", f"(xxhash64(origin, place) / pow(2, 64) + 0.5) * n / {quota}d AS draw"
        )
        .filter("draw <= 1")
        .selectExpr("draw", "lang", "origin", f"btrim({passage_expr}, '�') AS passage")
        .distinct()
        .orderBy("draw", "lang", "passage")
        .limit(config.max_passages)
        .toArrow()
    )


def _run_sgd(
    model: Model, sample: _TrainingSample, examples: tuple[np.ndarray, ...]
) -> None:
    """Update the model in place with one SGD step per example, decaying the learning rate linearly to zero.

    Embedding updates are scaled so that the mean embedding moves equally far for a single word and for a passage.
    """
    embeddings = np.ascontiguousarray(model.embeddings.T)
    weights = model.weights
    for lr_scale, label, start, end in zip(
        np.linspace(1, 0, len(examples[0]), endpoint=False), *examples
    ):
        buckets, counts = np.unique(
            sample.subwords.values[start:end], return_counts=True
        )
        frequencies = counts / (end - start)
        vectors = embeddings[buckets]
        mean_embedding = frequencies @ vectors
        grad_logits = _softmax(mean_embedding @ weights)
        grad_logits[label] -= 1
        embeddings[buckets] = vectors - np.outer(
            frequencies
            * (lr_scale * _EMBEDDING_LEARNING_RATE / (frequencies @ frequencies)),
            weights @ grad_logits,
        )
        weights -= (
            lr_scale * _OUTPUT_LEARNING_RATE * np.outer(mean_embedding, grad_logits)
        )
    model.embeddings[:] = embeddings.T


def _calibrate(
    model: Model,
    sample: _TrainingSample,
    examples: tuple[np.ndarray, ...],
    max_error: float,
) -> Model:
    labels, starts, ends = examples
    n_subwords = ends - starts
    embedding_sums = _sum_embedding_bags(
        model.embeddings,
        RaggedArray(
            sample.subwords.values[concat_ranges(starts, n_subwords)],
            lengths_to_offsets(n_subwords),
        ),
    )

    def log_loss(candidate: Model) -> float:
        return -np.log(
            candidate.probabilities(embedding_sums, n_subwords)[
                np.arange(len(labels)), labels
            ]
            + 1e-4
        ).mean()

    grid = product(_SHARPNESS_GRID, _HALF_LENGTH_GRID)
    model = min(
        (
            replace(model, sharpness=float(sharpness), half_length=float(half_length))
            for sharpness, half_length in grid
        ),
        key=log_loss,
    )
    probs = model.probabilities(embedding_sums, n_subwords)
    confidence_order = np.argsort(-probs.max(axis=1), stable=True)
    cumulative_errors = np.cumsum((probs.argmax(axis=1) != labels)[confidence_order])
    valid_thresholds = probs.max(axis=1)[confidence_order][
        cumulative_errors <= max_error * np.arange(1, len(labels) + 1)
    ]
    return replace(
        model, threshold=max(model.threshold, float(valid_thresholds.min(initial=1)))
    )


def _fit_outlier_tolerance(
    model: Model,
    sample: _TrainingSample,
    examples: tuple[np.ndarray, ...],
    max_outlier_rate: float,
) -> Model:
    """Fit each language's typical rarity and the outlier tolerance. Medians are robust to noisy held-out text."""
    labels, starts, ends = examples
    word_starts, word_ends = np.searchsorted(sample.subwords.offsets, (starts, ends))
    texts = RaggedArray(
        sample.words.values[concat_ranges(word_starts, word_ends - word_starts)],
        lengths_to_offsets(word_ends - word_starts),
    )
    totals = model.profiles.totals(sample.vocabulary, texts, labels)
    typical_rarity = model.profiles.usual.copy()
    for language in np.unique(labels):
        typical_rarity[language] = np.median(
            (totals / (ends - starts))[labels == language]
        )
    profiles = replace(model.profiles, usual=typical_rarity)
    tolerance = np.quantile(
        profiles.foreignness(totals, ends - starts, labels), 1 - max_outlier_rate
    )
    return replace(model, profiles=profiles, tolerance=float(tolerance))


def train(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Model | None:
    """Train a model using only the ``text`` and ``lang`` columns. The same rows always produce the same model.

    Rows with a null ``lang`` or no letters are skipped, and ``None`` is returned if no rows remain. Whole texts are held
    out for calibration, but never all texts of a language. If there are too few to hold any out, scores stay
    uncalibrated and no text is flagged as an outlier. The threshold is at least halfway between chance level and 1.
    """
    passages = _sample_passages(labelled_df, config)
    words = split_words(RaggedArray.of_binary(passages["passage"]), _IS_WORD_BYTE)
    nonempty_idx = np.flatnonzero(words.ids.lengths)
    if not len(nonempty_idx):
        return None
    languages, labels = np.unique(passages["lang"].to_numpy(), return_inverse=True)
    vocabulary = RaggedArray.of_binary(words.distinct)
    subwords = _hash_subwords(vocabulary, config.buckets).take(words.ids.values)
    sample = _TrainingSample(vocabulary, words.ids, subwords, labels)
    rng = np.random.default_rng(config.seed)
    is_holdout = passages["origin"].to_numpy()[nonempty_idx] % _HOLDOUT_MODULUS == 0
    is_holdout &= np.isin(labels[nonempty_idx], labels[nonempty_idx[~is_holdout]])

    # Initialize embeddings to zero so that unseen subwords do not favour any language.
    embeddings = np.zeros((config.dimensions, config.buckets), np.float32)
    weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, len(languages))
    ).astype(np.float32)
    profiles = LanguageProfiles.counted(
        words, labels, nonempty_idx[~is_holdout], len(languages)
    )
    model = Model(
        tuple(languages),
        embeddings,
        weights,
        profiles,
        threshold=(1 + 1 / len(languages)) / 2,
    )
    _run_sgd(
        model, sample, sample.examples(nonempty_idx[~is_holdout], config.steps, rng)
    )
    if not is_holdout.any():
        return model
    holdout_examples = sample.examples(
        nonempty_idx[is_holdout], _CALIBRATION_EXAMPLES, rng
    )
    model = _calibrate(model, sample, holdout_examples, config.max_error)
    return _fit_outlier_tolerance(model, sample, holdout_examples, config.max_foreign)


def identify_languages(docs_df: DataFrame, model: Model | None) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred``, its ``score``, and ``accepted`` for every row.

    A prediction is accepted if its score reaches the model's threshold and the text is not an outlier for that language.
    Texts are never truncated, and ties are broken by language name. Texts that are null or have no letters get ``und``
    with a score of 0, as do all texts if ``model`` is ``None``. IDs may be null or duplicated, and other columns are
    ignored.
    """
    if model is None:
        return docs_df.select(
            "doc_id",
            *aliased_columns(
                lang_pred=quoted(UNDETERMINED), score="0d", accepted="false"
            ),
        )
    broadcast_model = broadcast(docs_df.sparkSession, model)
    prediction_schema = "lang string, score double, is_foreign boolean"
    prediction_col = make_text_udf(
        lambda texts: broadcast_model.value.predict(texts), prediction_schema
    )("text")
    return docs_df.select(
        "doc_id", *aliased_columns(has_letter=_HAS_LETTER), prediction_col.alias("best")
    ).select(
        "doc_id",
        *aliased_columns(
            lang_pred=f"if(has_letter, best.lang, {quoted(UNDETERMINED)})",
            score="if(has_letter, best.score, 0d)",
            accepted=f"has_letter AND best.score >= {model.threshold!r}d AND NOT best.is_foreign",
        ),
    )
