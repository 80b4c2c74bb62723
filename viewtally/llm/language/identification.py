"""Training and inference for language identification.

Each text is split into consecutive windows of UTF-8 bytes, which are processed in both directions.
The model predicts language probabilities per byte, then mean-pools them over the document.
Windows are batched across texts, so a long text takes no more memory than short ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.names import unique_column_names
from viewtally.llm.language.network import (
    PADDING,
    Weights,
    position_probabilities,
    train,
)
from viewtally.llm.support.expressions import or_empty
from viewtally.llm.support.sampling import balanced_sample

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_WINDOWS_PER_BATCH = 1024
_EXCERPT_BYTES = 8 * _WINDOW_BYTES

# Lowercase ASCII letters so that all-caps text is not mistaken for a different language.
_BYTE_TO_SYMBOL = np.array(list(bytes(range(256)).lower()))


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and network weights. Weights are None without training data."""

    languages: tuple[str, ...]
    weights: Weights | None


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 8192,
    units: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on ``text`` and non-null ``lang`` labels, for up to 256 languages.

    Samples at most ``max_documents``, roughly balanced by language, and takes an excerpt of up
    to 512 bytes from each at a seeded offset. Texts with no letters are excluded from training.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    start = F.pmod(
        sample_hash, F.greatest(F.octet_length("text") - _EXCERPT_BYTES + 1, F.lit(1))
    )
    excerpt = F.substring(_to_bytes("text"), start.cast("int") + 1, _EXCERPT_BYTES)
    docs = docs.select(
        "lang",
        sample_hash.alias("draw"),
        F.when(_has_letter(), excerpt).alias("excerpt"),
    )
    sample = balanced_sample(docs, "lang", F.col("draw"), max_documents)
    rows = sorted(sample.select("lang", "excerpt").dropna().collect())
    if not rows:
        return LanguageModel((), None)
    languages = tuple(sorted({lang for lang, _ in rows}))
    labels = np.array([languages.index(lang) for lang, _ in rows])
    text_indices, symbols = zip(
        *_iter_window_batches(pa.array([text for _, text in rows], pa.binary()))
    )
    weights = train(
        np.hstack(symbols), labels[np.concatenate(text_indices)], units, steps, seed
    )
    return LanguageModel(languages, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and the map ``lang_probabilities``.

    Only ``text`` is read, and no row is shuffled. A text that is null or has no letter is ``und``
    with score 0 and a null map, and so is every text if the model knows no language. A tie goes
    to the language that sorts first.

    Every byte of a long text counts, and repeated rows get the same language. Columns named like
    one of the three results are replaced, and all others pass through. An empty table gives no
    rows.
    """

    @F.arrow_udf("array<double>")
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        totals = np.zeros((len(texts), len(model.languages)))
        for text_indices, probabilities, _ in _predict_windows(texts, model):
            np.add.at(totals, text_indices, probabilities.sum(axis=1).T)
        totals /= totals.sum(axis=1, keepdims=True).clip(min=1e-30)
        return pa.array(list(totals), pa.list_(pa.float64()))

    (probs_col,) = unique_column_names(docs, "shares")
    is_classifiable = _has_letter() & F.lit(bool(model.languages))
    docs = docs.withColumn(
        probs_col, F.when(is_classifiable, predict_probabilities(_to_bytes("text")))
    )
    languages = F.lit(list(model.languages)).cast("array<string>")
    max_prob = F.array_max(probs_col)
    predicted_lang = F.get(
        languages, F.array_position(probs_col, max_prob).cast("int") - 1
    )
    output_columns = {
        "lang_pred": F.coalesce(predicted_lang, F.lit(UNDETERMINED)),
        "score": F.coalesce(max_prob, F.lit(0.0)),
        "lang_probabilities": F.map_from_arrays(languages, probs_col),
    }
    return docs.withColumns(output_columns).drop(probs_col)


def position_labels(text: Column | str, model: LanguageModel) -> Column:
    """Predict the language of each UTF-8 byte, as a one-byte index into ``model.languages``.

    This shows where a document switches language. Null text yields an empty byte string.
    """
    if not model.languages:
        raise ValueError("the model knows no language")

    @F.arrow_udf("binary")
    def predict_byte_labels(texts: pa.Array) -> pa.Array:
        labels = [bytearray() for _ in texts]
        for text_indices, probabilities, lengths in _predict_windows(texts, model):
            predictions = probabilities.argmax(axis=0).T.astype(np.uint8)
            for text_index, window_labels, length in zip(
                text_indices, predictions, lengths
            ):
                labels[text_index] += window_labels[:length].tobytes()
        return pa.array(labels, pa.binary())

    return predict_byte_labels(_to_bytes(text))


def _predict_windows(
    texts: pa.Array, model: LanguageModel
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text indices, probabilities and unpadded lengths for each batch of windows."""
    for text_indices, symbols in _iter_window_batches(texts) if model.languages else ():
        lengths = np.count_nonzero(symbols != PADDING, axis=0)
        yield text_indices, position_probabilities(model.weights, symbols), lengths


def _iter_window_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split texts into padded windows and yield batches of (text indices, symbols) in order."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)
    window_offsets = np.r_[0, np.cumsum(-(-np.diff(offsets) // _WINDOW_BYTES))]
    for batch_start in range(0, window_offsets[-1], _WINDOWS_PER_BATCH):
        windows = np.arange(
            batch_start, min(batch_start + _WINDOWS_PER_BATCH, window_offsets[-1])
        )
        text_indices = np.searchsorted(window_offsets, windows, side="right") - 1
        starts = (
            offsets[text_indices]
            + (windows - window_offsets[text_indices]) * _WINDOW_BYTES
        )
        byte_indices = starts + np.arange(_WINDOW_BYTES)[:, None]
        symbols = _BYTE_TO_SYMBOL.take(data.take(byte_indices, mode="clip"))
        symbols[byte_indices >= offsets[text_indices + 1]] = PADDING
        yield text_indices, symbols


def _to_bytes(text: Column | str) -> Column:
    return or_empty(text).cast("binary")


def _has_letter() -> Column:
    return or_empty("text").rlike(r"\p{L}")
