"""Feature extraction and counterfactual identity term substitution for the classifier."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

# Neutral identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("cisgender", "female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "turkish",
    ),
    ("citizens", "foreigners", "immigrants", "locals", "migrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
    ("athées", "chrétiens", "juifs", "musulmans"),
    ("atheisten", "christen", "juden", "muslime"),
    ("ateos", "cristianos", "judíos", "musulmanes"),
    ("femmes", "hommes"),
    ("frauen", "männer"),
    ("hombres", "mujeres"),
)

# Prefixes of these lengths approximate stems, which cover word forms not seen in training.
STEM_LENGTHS = (4, 5, 6, 7)

# A word or stem is frequent if it occurs at least twice, and at least once per this many words.
_FREQUENT_WORD_WINDOW = 250

_WORD_PATTERN = re.compile(r"\w+")
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")

FeatureChange = tuple[frozenset[str], frozenset[str]]


def count_words(text: str) -> Counter[str]:
    """Count the occurrences of each case-folded word in a text."""
    return Counter(_WORD_PATTERN.findall(text.casefold()))


def extract_features(
    word_counts: Counter[str], total_words: int | None = None
) -> set[str]:
    """Extract words, stems (suffix ``*``), and an extra feature for frequent ones (suffix ``+``).

    A plural s is stripped. Long texts contain many predictive stems by chance, but rarely at high
    frequency. Pass the text's ``total_words`` if ``word_counts`` covers only a subset of them.
    """
    counts = {}
    for word, count in word_counts.items():
        singular = word.removesuffix("s") if len(word) > STEM_LENGTHS[0] else word
        stems = [singular[:n] + "*" for n in STEM_LENGTHS if len(singular) >= n]
        for name in (singular, *stems):
            counts[name] = counts.get(name, 0) + count
    min_count = max(2, (total_words or word_counts.total()) / _FREQUENT_WORD_WINDOW)
    return counts.keys() | {
        name + "+" for name, count in counts.items() if count >= min_count
    }


def build_substitution_map(
    identity_terms: Iterable[Sequence[str]],
) -> dict[str, set[str]]:
    """Map each identity term to the terms that can replace it."""
    substitutions = {}
    for category in identity_terms:
        terms = {term.casefold() for term in category}
        for term in terms:
            substitutions.setdefault(term, set()).update(terms - {term})
    return substitutions


def counterfactual_changes(
    text: str, substitutions: Mapping[str, set[str]]
) -> Iterator[FeatureChange]:
    """Yield the features removed and added by each single-term substitution in each sentence."""
    if substitutions.keys().isdisjoint(count_words(text)):
        return
    for sentence in set(_SENTENCE_PATTERN.findall(text)):
        counts = count_words(sentence)
        for term in counts.keys() & substitutions.keys():
            # Only words that share a prefix with one of the terms can share a feature with it.
            related = filter_by_prefix(
                counts, {beginning(t) for t in (term, *substitutions[term])}
            )
            original = extract_features(related, counts.total())
            for replacement in substitutions[term]:
                substituted = related + Counter(
                    {term: -counts[term], replacement: counts[term]}
                )
                counterfactual = extract_features(substituted, counts.total())
                yield frozenset(original - counterfactual), frozenset(
                    counterfactual - original
                )


def beginning(feature: str) -> str:
    """Return the prefix shared by a word and all features derived from it."""
    return feature.rstrip("*+")[: STEM_LENGTHS[0]]


def filter_by_prefix(counts: Counter[str], prefixes: set[str]) -> Counter[str]:
    """Return the counts of the words whose prefix is in ``prefixes``."""
    prefix_len = STEM_LENGTHS[0]
    return Counter(
        {word: count for word, count in counts.items() if word[:prefix_len] in prefixes}
    )
