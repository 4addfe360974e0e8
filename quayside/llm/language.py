"""Hierarchical language identification: predict the language family, then the language within it.

Every classifier is a linear support vector machine (SVM) over hashed character n-grams of the full text. Each family
has a one-vs-rest classifier, and each pair of related languages has a one-vs-one classifier that learns only what
distinguishes the two. Classifiers are trained in parallel on the executors; prediction is map-only.
"""

import math
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.frames import expand_struct
from quayside.llm.text import valid_utf8_text
from quayside.llm.workers import make_scalar_udf
from quayside.operators.small_tables import collect_bounded, from_records

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 * 1024**2

# ISO 639-1 codes by family. An unlisted label is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "fo", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "uz"),
}

_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SCORE_STEEPNESS = 2.0
_MAX_EPOCHS, _TOLERANCE = 50, 0.05

LanguageGroup = tuple[str, ...]
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, and SVM weight vectors keyed by (positive class, negative class)."""

    families: tuple[LanguageGroup, ...]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]
    feature_bits: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the predicted language and a confidence based on the smallest of its family and pairwise margins."""
        if text is None or not self.families:
            return UNDETERMINED, 0.0
        indices, values = ngram_features(text, self.feature_bits)

        def compute_margin(class_pair: tuple[LanguageGroup, LanguageGroup]) -> float:
            return float(self.machines[class_pair][indices] @ values)

        family_margins = {
            class_pair[0]: compute_margin(class_pair)
            for class_pair in _family_classifier_pairs(self.families)
        }
        family = max(
            self.families, key=lambda members: family_margins.get(members, math.inf)
        )
        pairwise_margins = {language: [] for language in family}
        for (lang_a,), (lang_b,) in _one_vs_one_pairs(family):
            pairwise_margins[lang_a].append(compute_margin(((lang_a,), (lang_b,))))
            pairwise_margins[lang_b].append(-pairwise_margins[lang_a][-1])
        best_lang = max(
            family,
            key=lambda language: (
                sum(margin > 0 for margin in pairwise_margins[language]),
                sum(pairwise_margins[language]),
            ),
        )
        min_margin = min(
            [family_margins.get(family, math.inf), *pairwise_margins[best_lang]]
        )
        return best_lang, 0.5 + 0.5 * math.tanh(_SCORE_STEEPNESS * min_margin)


def ngram_features(text: str, feature_bits: int) -> Features:
    """Return a sparse unit vector of square-rooted hashed n-gram frequencies. Non-letter runs count as one space."""
    code_points = _build_letter_lookup().take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    )
    code_points = code_points.compress(
        np.append(True, (code_points[1:] | code_points[:-1]) != 0)
    )
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            ((ngram_hashes[-1][:-1] >> 7) + code_points[length:] + length)
            * _HASH_MULTIPLIER
        )
    indices, counts = np.unique(
        np.concatenate(ngram_hashes) >> (32 - feature_bits), return_counts=True
    )
    return indices.astype(np.int32), np.sqrt(counts / counts.sum(), dtype=np.float32)


def train_language_model(
    labelled_df: DataFrame,
    *,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_examples: int = 1000,
    feature_bits: int = 16,
    cost: float = 4.0,
) -> LanguageModel:
    """Train a model on `text` and `lang`, skipping rows with no label or no letters. No other column is read.

    Each class of a classifier uses at most `max_examples` distinct texts, split evenly among its languages and
    sampled by text hash. This bounds the size of a training task regardless of corpus size. `cost` is the SVM
    C parameter, which trades off errors against margin width. Without training data, the model predicts `und` for
    every text. Raises ValueError if there are too many labels for the model to fit in `MAX_MODEL_BYTES`.
    """
    spark = labelled_df.sparkSession
    valid_df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter())
    valid_df = valid_df.select(
        "lang", valid_utf8_text().alias("text"), F.xxhash64("text").alias("draw")
    )
    lang_counts, is_complete = collect_bounded(
        valid_df.groupBy("lang").agg(F.count_distinct("draw").alias("n_texts"))
    )
    family_groups = _group_by_family(lang_counts["lang"].to_pylist(), families)
    n_classifiers = len(family_groups) + sum(
        len(_one_vs_one_pairs(family)) for family in family_groups
    )
    if not is_complete or n_classifiers * 4 << feature_bits > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {n_classifiers} machines or more is too large to broadcast; lower feature_bits"
        )
    class_pairs = [
        *_family_classifier_pairs(family_groups),
        *(pair for family in family_groups for pair in _one_vs_one_pairs(family)),
    ]
    assignments = [
        {
            "machine": classifier_id,
            "lang": language,
            "sign": sign,
            "quota": max(max_examples // len(group), 1),
        }
        for classifier_id, class_pair in enumerate(class_pairs)
        for group, sign in zip(class_pair, (1, -1))
        for language in group
    ]
    examples_df = _sample_training_examples(
        valid_df,
        from_records(spark, lang_counts.to_pylist(), "lang string, n_texts long"),
        max_examples,
    )
    vector_type = "struct<indices: array<int>, values: array<float>>"
    features_udf = make_scalar_udf(
        spark, partial(ngram_features, feature_bits=feature_bits), vector_type
    )
    vectors_df = examples_df.select(
        "lang", "number", features_udf("text").alias("vector")
    )
    training_df = vectors_df.join(
        from_records(
            spark, assignments, "machine int, lang string, sign int, quota int"
        ),
        "lang",
    )

    def fit_classifier(table: pa.Table) -> pa.Table:
        table = table.sort_by([("lang", "ascending"), ("number", "ascending")])
        features = [
            (row["indices"].values.to_numpy(), row["values"].values.to_numpy())
            for row in table["vector"]
        ]
        weights = fit_svm(features, table["sign"].to_pylist(), 1 << feature_bits, cost)
        return pa.table(
            {"machine": table["machine"][:1], "weights": [weights.tobytes()]}
        )

    by_classifier = training_df.filter(F.col("number") <= F.col("quota")).groupBy(
        "machine"
    )
    weights_df = by_classifier.applyInArrow(
        fit_classifier, "machine int, weights binary"
    )
    classifiers = {
        class_pairs[row.machine]: np.frombuffer(row.weights, np.float32)
        for row in weights_df.collect()
    }
    return LanguageModel(family_groups, classifiers, feature_bits)


def fit_svm(
    examples: Sequence[Features], labels: Sequence[int], n_features: int, cost: float
) -> np.ndarray:
    """Fit the weights of a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Examples must be unit vectors. There is no intercept, so text in an unknown script gets a margin near zero.
    """
    weights = np.zeros(n_features, np.float32)
    duals = [0.0] * len(examples)
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            gradient = (
                labels[i] * float(weights[indices] @ values) - 1 + ridge * duals[i]
            )
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights[indices] += step * labels[i] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, based only on each row's text.

    Text that is null or has no letters gets `und` with score 0. Ties go to the first label in code point order.
    """
    return expand_struct(docs, _predict_language(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.6,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score` and is in `languages`, if given.

    Text with near-zero margins for all classifiers, such as text in an unknown script, scores about 0.5.
    """
    prediction = _predict_language(docs, model)
    language = prediction["lang_pred"]
    is_allowed = (
        language != UNDETERMINED
        if languages is None
        else language.isin(list(languages))
    )
    return docs.filter(is_allowed & (prediction["score"] >= min_score))


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = make_scalar_udf(
        spark,
        lambda text: broadcast_model.value.predict(text),
        "struct<lang_pred: string, score: double>",
    )
    return predict_udf(F.when(_has_letter(), valid_utf8_text()))


def _sample_training_examples(
    valid_df: DataFrame, lang_counts_df: DataFrame, max_examples: int
) -> DataFrame:
    """Select and number the distinct texts with the smallest hashes per language.

    A pre-filter on the hash drops most other rows before the shuffle.
    """
    sample_fraction = (2 * max_examples + 100) / F.col("n_texts")
    candidates_df = valid_df.join(F.broadcast(lang_counts_df), "lang").filter(
        F.col("draw") / 2.0**64 + 0.5 <= sample_fraction
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates_df.dropDuplicates(["lang", "draw"])
        .withColumn("number", row_number)
        .filter(F.col("number") <= max_examples)
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


@cache
def _build_letter_lookup() -> np.ndarray:
    """Build a lookup table that maps letters and combining marks to themselves and all other code points to 0."""
    code_points = range(sys.maxunicode + 1)
    return np.fromiter(
        (code * (unicodedata.category(chr(code))[0] in "LM") for code in code_points),
        np.uint32,
    )


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> tuple[LanguageGroup, ...]:
    family_by_language = {
        language: tuple(members)
        for members in families.values()
        for language in members
    }
    family_groups = defaultdict(list)
    for language in sorted(languages):
        family_groups[family_by_language.get(language, (language,))].append(language)
    return tuple(map(tuple, family_groups.values()))


@cache
def _family_classifier_pairs(
    families: tuple[LanguageGroup, ...],
) -> list[tuple[LanguageGroup, LanguageGroup]]:
    class_pairs = [
        (family, sum((other for other in families if other != family), ()))
        for family in families
    ]
    return class_pairs if len(families) > 1 else []


def _one_vs_one_pairs(
    family: LanguageGroup,
) -> list[tuple[LanguageGroup, LanguageGroup]]:
    return [((lang_a,), (lang_b,)) for lang_a, lang_b in combinations(family, 2)]
