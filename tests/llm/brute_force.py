"""Brute-force reference implementations that compute each operator's expected output."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return list(zip(*(sequence[start:] for start in range(width))))


def find_repeated_positions(texts: Sequence[str | None], width: int) -> list[set[int]]:
    """Return, for each text, the word positions covered by an n-gram that occurs more than once in the corpus."""
    ngrams_by_text = [windows(words(text), width) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [
        {
            position
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for position in range(start, start + width)
        }
        for ngrams in ngrams_by_text
    ]


def remove_repeated_passages(
    texts: Sequence[str | None], width: int
) -> list[list[str]]:
    return [
        [
            word
            for position, word in enumerate(words(text))
            if position not in repeated_positions
        ]
        for text, repeated_positions in zip(
            texts, find_repeated_positions(texts, width)
        )
    ]


def compute_base_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeated = len(find_repeated_positions([text], 3)[0])
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_ASCII_LOWER))
    return set(windows(tokens, width)) or ({tuple(tokens)} if tokens else set())


def compute_component_labels(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    labels: dict[int, int] = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in labels:
                labels[node] = start
                frontier.extend(neighbours[node])
    return labels


def jaccard_components(
    docs: Sequence[tuple], width: int = 5, min_percent: int = 75
) -> list[tuple]:
    """Return the ID, shingle count and component of each ``(id, text)``, comparing all pairs that share a shingle."""
    shingle_sets = [get_shingles(text, width) for _, text in docs]
    inverted_index, edges = defaultdict(list), []
    for i, shingles in enumerate(shingle_sets):
        if docs[i][0] is None:
            continue
        for j, overlap in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            if 100 * overlap >= min_percent * (
                len(shingles) + len(shingle_sets[j]) - overlap
            ):
                edges.append((docs[i][0], docs[j][0]))
        for shingle in shingles:
            inverted_index[shingle].append(i)
    labels = compute_component_labels(edges)
    return [
        (doc_id, len(shingles), labels.get(doc_id, doc_id))
        for (doc_id, _), shingles in zip(docs, shingle_sets)
    ]


def find_nearest_neighbours(
    rows: dict[int, int], queries: dict[int, int], k: int
) -> list[tuple[int, int, int, int]]:
    """Return (query ID, rank, row ID, Hamming distance) for the top ``k`` matches. Codes are non-negative integers."""
    return [
        (query_id, rank, row_id, distance)
        for query_id, code in sorted(queries.items())
        for rank, (distance, row_id) in enumerate(
            sorted(((code ^ rows[row_id]).bit_count(), row_id) for row_id in rows)[:k],
            1,
        )
    ]


def classify_url(
    url: str | None, rules: Iterable[tuple[str, str, str]]
) -> tuple[str, str, str | None, str]:
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = address.partition("/")
    host, path = host.translate(_ASCII_LOWER), slash + rest
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict
