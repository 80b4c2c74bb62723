"""Train a toxicity classifier on labelled documents and score a corpus.

Identity terms often occur in abusive text, so a naive classifier learns to flag the terms
themselves. To reduce this bias, each identity term in a labelled sentence is replaced with the
other terms in its category, and any resulting change in the sentence's score is penalised.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.support.expressions import or_empty
from viewtally.llm.support.sampling import balanced_sample
from viewtally.llm.toxicity.features import (
    IDENTITY_TERMS,
    beginning,
    filter_by_prefix,
    counterfactual_changes,
    extract_features,
    build_substitution_map,
    count_words,
)
from viewtally.llm.toxicity.regression import SparseMatrixEntries, fit_weights
from viewtally.sources.scratch import materialize, scratch_scope

DEFAULT_THRESHOLD = 0.3

# Candidate features must be at least this many times as frequent in toxic as in clean documents.
_MIN_LIFT = 3
_COUNT_BATCH_SIZE = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a text's toxicity logit is the bias plus the weights of its features."""

    bias: float
    weights: dict[str, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is treated as empty text."""
        bias, weights = self.bias, self.weights
        prefixes = set(map(beginning, weights))

        def predict_proba(doc: str) -> float:
            word_counts = count_words(doc)
            features = extract_features(
                filter_by_prefix(word_counts, prefixes), word_counts.total()
            )
            logit = math.fsum([bias, *(weights.get(name, 0) for name in features)])
            return 0.5 + 0.5 * math.tanh(logit / 2)

        @F.arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array((predict_proba(doc.as_py()) for doc in texts), pa.float64())

        return score_batch(F.make_valid_utf8(or_empty(text)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_documents: int = 12_000,
    max_features: int = 2048,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_documents`` labelled ids are sampled, balanced by class where possible, and
    reweighted to the original class distribution. Spark selects the ``max_features`` most
    discriminative words and stems. ``fairness`` weights the counterfactual penalty relative to
    the classification loss; 0 disables it.

    Null ids and labels are ignored. An id with conflicting labels is treated as toxic, and an id
    with several texts uses the last in sort order. If either class is missing, the model predicts
    a constant score.
    """
    doc_labels = labels.dropna(subset="doc_id").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
    sampled_labels = balanced_sample(
        doc_labels, "toxic", F.xxhash64(F.lit(seed), "doc_id"), max_documents
    )
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "toxic", "stands_for")
            .agg(F.make_valid_utf8(or_empty(F.max("text"))).alias("text"))
        )
        class_counts = Counter(dict(sample.groupBy("toxic").count().collect()))
        if not (class_counts[0] and class_counts[1]):
            return ToxicityModel(
                math.log((class_counts[1] + 0.1) / (class_counts[0] + 0.9)), {}
            )
        vocabulary = _select_predictive_features(
            sample, class_counts[0], class_counts[1], max_features
        )
        encoded = (
            _encode_sample(sample, vocabulary, identity_terms)
            .toArrow()
            .sort_by("doc_id")
        )

    sample_weights = encoded["stands_for"].to_numpy()
    changes, change_weights = _deduplicate_changes(encoded["changes"])
    bias, weights = fit_weights(
        len(vocabulary),
        _entries(encoded["features"]),
        encoded["toxic"].to_numpy(),
        sample_weights / sample_weights.mean(),
        changes,
        fairness * change_weights,
    )
    return ToxicityModel(
        bias, {n: w for n, w in zip(vocabulary, weights.tolist()) if w > 0}
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) without a shuffle.

    Null and empty texts are scored from the bias alone, and long texts are not truncated. Duplicate
    rows get identical scores. Existing ``score`` and ``predicted`` columns are replaced; other
    columns pass through unchanged, including nulls. Empty input returns no rows.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    return docs.filter(model.score("text") < threshold)


def _select_predictive_features(
    sample: DataFrame, n_clean: int, n_toxic: int, limit: int
) -> list[str]:
    """Return the features most predictive of toxicity, strongest first."""

    def to_record_batch(counts: Counter, label: int) -> pa.RecordBatch:
        features = pa.array(counts, pa.string())
        doc_counts = pa.array(counts.values(), pa.int64())
        labels = pa.repeat(label, len(counts))
        return pa.record_batch(
            [features, labels, doc_counts], ["feature", "toxic", "documents"]
        )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter(), Counter()]
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
                counts[label].update(extract_features(count_words(text.as_py())))
                if len(counts[label]) >= _COUNT_BATCH_SIZE:
                    yield to_record_batch(counts[label], label)
                    counts[label].clear()
        yield from map(to_record_batch, counts, (0, 1))

    counts = sample.mapInArrow(
        count_features, "feature STRING, toxic BIGINT, documents BIGINT"
    )
    counts = counts.groupBy("feature").agg(
        F.sum(F.col("documents") * F.col("toxic")).alias("in_toxic"),
        F.sum(F.col("documents") * (1 - F.col("toxic"))).alias("in_clean"),
    )
    lift = (F.col("in_toxic") / n_toxic) / ((F.col("in_clean") + 0.25) / n_clean)
    candidates = counts.filter(
        (lift >= _MIN_LIFT) & (F.col("in_toxic") >= min(2, n_toxic))
    )
    selected = candidates.orderBy(
        F.desc(F.col("in_toxic") * F.log(lift)), "feature"
    ).limit(limit)
    return [row["feature"] for row in selected.collect()]


def _encode_sample(
    sample: DataFrame, vocabulary: list[str], identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Replace each text in the sample with its feature ids and counterfactual changes.

    Feature ids are 1-based. In a change, a negative id marks a feature the substitution removes.
    """
    feature_ids = {feature: n for n, feature in enumerate(vocabulary, 1)}
    substitutions = build_substitution_map(identity_terms)
    result_type = pa.struct(
        {"features": pa.list_(pa.int32()), "changes": pa.list_(pa.list_(pa.int32()))}
    )

    def to_ids(features: set[str] | frozenset[str], sign: int = 1) -> tuple[int, ...]:
        return tuple(
            sorted(sign * feature_ids[name] for name in features if name in feature_ids)
        )

    def encode(text: str) -> tuple[tuple[int, ...], list[tuple[int, ...]]]:
        changes = set(counterfactual_changes(text, substitutions))
        signed_ids = sorted(
            to_ids(removed, -1) + to_ids(added) for removed, added in changes
        )
        return to_ids(extract_features(count_words(text))), signed_ids

    @F.arrow_udf("features ARRAY<INT>, changes ARRAY<ARRAY<INT>>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.array((encode(text.as_py()) for text in texts), result_type)

    sample = sample.withColumn("encoded", encode_batch("text"))
    return sample.select("doc_id", "toxic", "stands_for", "encoded.*")


def _deduplicate_changes(
    changes_by_document: pa.ChunkedArray,
) -> tuple[SparseMatrixEntries, np.ndarray]:
    """Return the distinct changes and their weights, normalised to sum to 1 per document."""
    weights = Counter()
    for changes in changes_by_document:
        for change in changes.as_py():
            weights[tuple(change)] += 1 / len(changes)
    return _entries(pa.array(weights, pa.list_(pa.int32()))), np.array(
        list(weights.values()), float
    )


def _entries(id_lists: pa.Array | pa.ChunkedArray) -> SparseMatrixEntries:
    signed_ids = pc.list_flatten(id_lists).to_numpy()
    rows = np.repeat(
        np.arange(len(id_lists)), pc.list_value_length(id_lists).to_numpy()
    )
    return SparseMatrixEntries(rows, np.abs(signed_ids) - 1, np.sign(signed_ids))
