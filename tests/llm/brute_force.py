"""Brute-force, single-machine implementations of operators that have no reference SQL."""

from collections import Counter
from itertools import combinations

import numpy as np
import xxhash


def repeated_passages(rows: list[tuple], window_size: int) -> list[tuple]:
    """Remove repeated byte windows and return each row's ID, removed spans and remaining bytes."""
    contents = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        c[i : i + window_size]
        for c in contents
        for i in range(len(c) - window_size + 1)
    )
    results = []
    for (doc_id, _), content in zip(rows, contents):
        duplicate_mask = np.zeros(len(content), bool)
        for start in range(len(content) - window_size + 1):
            if window_counts[content[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        remaining_bytes = np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes()
        results.append((doc_id, spans.tolist(), remaining_bytes))
    return results


def simhash(text: str | None) -> int:
    """Compute a 64-bit SimHash as the bitwise majority of the word shingle hashes."""
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicates(rows: list[tuple], max_distance: int) -> list[tuple]:
    """Cluster rows by pairwise Hamming distance between their SimHash fingerprints.

    Return each row's ID, fingerprint, cluster ID and whether it is the cluster representative.
    """
    fingerprints = [simhash(text) for _, text in rows]
    indices = range(len(rows))
    pairs = combinations(indices, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    components = connected_components(indices, edges)
    representatives = [
        min(components[i], key=lambda j: (rows[j][0] is None, rows[j][0], j))
        for i in indices
    ]
    return [
        (
            rows[i][0],
            fingerprints[i],
            rows[representatives[i]][0],
            representatives[i] == i,
        )
        for i in indices
    ]
