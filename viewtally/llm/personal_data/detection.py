"""Detect and redact personal data using only built-in Spark functions.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts
each vote pattern; the kinds and labelers limit the number of distinct patterns to about 20,000.
A classifier is fitted to those counts and applied as a column expression to score the spans.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.personal_data.kinds import BASE_KINDS
from viewtally.llm.personal_data.labelers import LABELERS, candidate_spans
from viewtally.llm.personal_data.model import SpanClassifier, fit_from_votes
from viewtally.llm.support.expressions import bind, running_max


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on all candidate spans, falling back to the priors if there are none."""
    candidates = docs.select(F.inline(candidate_spans("text")))
    return fit_from_votes(
        sorted(candidates.groupBy("kind", "evidence").count().collect())
    )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add ``spans`` (``kind``, ``start``, ``end``, ``probability``), ordered by kind and start.

    Offsets are 0-based code points with an exclusive end. The base kinds (emails, IP addresses,
    card numbers and international phone numbers) are reported if and only if they pass validation.
    Other kinds are reported if their probability is at least ``threshold``. By default, the
    classifier is fitted on ``docs``. Spans of different kinds may overlap. Null or empty text has
    no spans, and text is never truncated.

    Only ``text`` is read. Other columns may be null and are preserved, except that ``spans`` is
    overwritten. Duplicate rows get identical spans, and empty input returns no rows.
    """
    classifier = classifier or fit_span_classifier(docs)

    def score_span(span: Column) -> Column:
        check_passed = (span["evidence"][LABELERS.index("check")] > 0).cast("double")
        is_base = span["kind"].isin(*BASE_KINDS)
        probability = F.when(is_base, check_passed).otherwise(
            classifier.probability(span)
        )
        return span.withField("probability", probability).dropFields("evidence")

    spans = F.transform(candidate_spans("text"), score_span)
    return docs.withColumn(
        "spans", F.filter(spans, lambda span: span["probability"] >= threshold)
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[kind]``. Null text stays null.

    Overlapping spans are merged and labeled with the kind of the span that starts first.
    """

    def to_sort_key(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    def build_redacted_text(
        chars: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def extract_gap(i: Column, end: Column) -> Column:
            start = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                start <= end, F.array_join(F.slice(chars, start + 1, end - start), "")
            )

        def build_segment(span: Column, i: Column) -> Column:
            return F.concat(
                extract_gap(i, span["start"]), F.lit("["), span["kind"], F.lit("]")
            )

        redacted_prefix = F.array_join(F.transform(sorted_spans, build_segment), "")
        return F.concat(
            redacted_prefix, extract_gap(F.size(sorted_spans), F.size(chars))
        )

    spans_by_start = F.sort_array(F.transform(spans, to_sort_key))
    # Slice a character array, because substring would rescan the text for every span.
    redacted = bind(
        F.struct(F.split(text, "").alias("chars"), spans_by_start.alias("spans")),
        lambda doc: bind(
            running_max(doc["spans"]["end"]),
            lambda ends: build_redacted_text(doc["chars"], doc["spans"], ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
