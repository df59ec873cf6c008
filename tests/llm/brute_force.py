"""Pure-Python reference implementations of the operators, used to validate the Spark jobs."""

import hashlib
import math
import re
import string
from collections import Counter
from itertools import combinations

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    return words((text or "").translate(_ASCII_LOWER))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text):
    w = lowercase_words(text)
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def is_similar(a, b):
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


def near_duplicate_groups(texts):
    """Map each document ID to its shingle count and the lowest ID in its connected component."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in combinations(texts, 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if 4 * min_size >= 3 * max_size and not shingle_sets[a].isdisjoint(
            shingle_sets[b]
        ):
            if is_similar(shingle_sets[a], shingle_sets[b]):
                low, high = sorted([find_root(a), find_root(b)])
                parent[high] = low
    return {doc_id: (len(shingle_sets[doc_id]), find_root(doc_id)) for doc_id in texts}


def is_luhn_valid(digits):
    weighted_digits = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def find_baseline_pii_spans(text):
    """Return (kind, start, end) spans for the four PII types that are always reported."""

    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    def is_card(match):
        return 16 <= len(extract_digits(match)) <= 19 and is_luhn_valid(
            extract_digits(match)
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_text_metrics(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    w = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(w),
        sum(map(len, w)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def tokens(text):
    return [*lowercase_words(text), ""]


def compute_unigram_stats(training_texts, texts):
    """Return total, in-vocabulary and training token counts and add-one log score per text."""
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total()
    return [
        (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            ),
        )
        for doc_tokens in map(tokens, texts)
    ]


def compute_mix_targets(sizes, weights, volume, max_epochs):
    """Allocate the volume by weight, redistributing any excess over a source's epoch cap."""
    capped = {}
    while True:
        active = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget = volume * sum(sizes.values()) - sum(capped.values())
        shares = {
            s: budget * weight / (sum(active.values()) or 1)
            for s, weight in active.items()
        }
        over_cap = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap
