"""Extract candidate spans with labeler votes: 1 (positive), -1 (negative) or 0 (abstain)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtally.llm.personal_data.kinds import NON_PII_CUES, KINDS, PersonalDataKind
from viewtally.llm.support.expressions import bind, or_empty, running_totals

# Two regex labelers, a gazetteer labeler and two context labelers.
LABELERS = ("layout", "check", "gazetteer", "cue", "border")

# Classifier features used in addition to a span's kind and votes.
AUXILIARY_FEATURES = ("long", "assigned", "opens_sentence")

_CONTEXT_CHARS = 32
_LONG_CHARS = 24


def candidate_spans(text: Column | str) -> Column:
    """Return all candidate spans in the text, ordered by kind and then start.

    Each span has a ``kind``, a 0-based ``start`` and exclusive ``end`` in code points, and
    ``evidence``: the ``LABELERS`` votes followed by the ``AUXILIARY_FEATURES`` as 0 or 1.
    """
    text = or_empty(text)

    def extract_spans(kind: PersonalDataKind, has_digit: Column) -> Column:
        may_match = text.contains(kind.marker) & (
            has_digit if kind.needs_digit else F.lit(True)
        )
        matches = F.when(may_match, F.regexp_extract_all(text, F.lit(kind.pattern), 0))
        spans = bind(
            matches,
            lambda arr: F.when(F.size(arr) > 0, _locate_matches(text, arr, kind)),
        )
        return F.coalesce(spans, F.array())

    return bind(
        text.rlike("[0-9]"),
        lambda has_digit: F.concat(*(extract_spans(kind, has_digit) for kind in KINDS)),
    )


def _locate_matches(text: Column, matches: Column, kind: PersonalDataKind) -> Column:
    """Convert regex matches to spans, deriving offsets and context from the gaps between them."""

    def build_spans(gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            prefix = F.right(gaps[i], F.lit(_CONTEXT_CHARS))
            suffix = F.left(gaps[i + 1], F.lit(2))
            return F.struct(
                F.lit(kind.name).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                _evidence(kind, matches[i], prefix, suffix).alias("evidence"),
            )

        strides = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(running_totals(strides), build_span)

    return bind(F.split(text, kind.pattern), build_spans)


def _evidence(
    kind: PersonalDataKind, value: Column, prefix: Column, suffix: Column
) -> Column:
    always_false = F.lit(False)

    def matches(pattern: str | None) -> Column:
        return value.rlike(pattern) if pattern else always_false

    def vote(positive: Column, negative: Column) -> Column:
        return F.when(negative, -1).when(positive, 1).otherwise(0)

    def vote_on_condition(condition: Column | None) -> Column:
        return F.lit(0) if condition is None else F.when(condition, 1).otherwise(-1)

    in_gazetteer = matches(kind.listed)
    has_cue = prefix.rlike(kind.cues)
    lacks_evidence = ~in_gazetteer & ~has_cue if kind.doubtful else always_false
    is_embedded = prefix.rlike(r"[\p{L}\p{N}]\z") | suffix.rlike(
        r"\A(?:[\p{L}\p{N}]|\.[0-9])"
    )
    evidence = {
        "layout": vote_on_condition(matches(kind.layout) if kind.layout else None),
        "check": vote_on_condition(kind.check(value) if kind.check else None),
        "gazetteer": vote(in_gazetteer, matches(kind.unlisted)),
        "cue": vote(has_cue, lacks_evidence | (prefix.rlike(NON_PII_CUES) & ~has_cue)),
        "border": vote(always_false, is_embedded),
        "long": F.length(value) >= _LONG_CHARS,
        "assigned": prefix.rlike(r"""[:=] ?["']?\z"""),
        "opens_sentence": prefix.rlike(r"(?:\A|\n|[.!?] )\z"),
    }
    return F.array(
        *(evidence[name].cast("int") for name in (*LABELERS, *AUXILIARY_FEATURES))
    )
