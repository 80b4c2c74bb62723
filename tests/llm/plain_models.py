"""Brute-force reference implementations of the operators in pure Python."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations

# Reference patterns for the base PII types, not optimized for speed.
_BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_base_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in reversed(value) if digit in "0123456789"]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in _BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(words, width):
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_near_duplicate_rows(docs, width):
    """Return (doc_id, n_shingles, component_id, kept) for each document. Ids must be distinct."""
    lowercased = {
        n: re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for n, text in docs
    }
    shingle_sets = {
        n: shingle_set(split_on_whitespace(text), width)
        for n, text in lowercased.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if 100 * n >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    roots = connected_components(shingle_sets, edges)
    return sorted(
        (n, len(shingle_sets[n]), roots[n], n == roots[n]) for n in shingle_sets
    )


def find_contained_items(text, items):
    """Return (item_id, containment) for items with at least 80% of their word 5-grams in the text."""

    def tokenize(raw_text):
        return re.findall(r"[^\W_]+", (raw_text or "").lower())

    shingles_by_width = {
        width: shingle_set(tokenize(text), width) for width in range(1, 6)
    }
    matches = []
    for item_id, item in set(items):
        if item_shingles := shingle_set(tokenize(item), 5):
            overlap = len(
                item_shingles & shingles_by_width[min(len(tokenize(item)), 5)]
            )
            if 5 * overlap >= 4 * len(item_shingles):
                matches.append((item_id, overlap / len(item_shingles)))
    return sorted(matches)


def minimax_partition_sum(sizes, max_parts):
    """Return the smallest possible maximum sum over at most ``max_parts`` contiguous partitions."""
    prefix_sums = [0, *accumulate(sizes)]
    best = prefix_sums
    for _ in range(max_parts - 1):
        best = [
            min(
                max(best[split], prefix_sum - prefix_sums[split])
                for split in range(n + 1)
            )
            for n, prefix_sum in enumerate(prefix_sums)
        ]
    return best[-1]
