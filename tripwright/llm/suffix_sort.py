"""Deep-shallow sorting of short suffixes: multikey quicksort first, blind tries for what stays tied."""

from __future__ import annotations

import numpy as np

CHARACTER = 8  # bytes that the shallow sort compares at once


def sort_suffixes(suffixes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort equally long suffixes (one a row, as bytes) within their groups.

    Returns the order, and for each place in it the length of the prefix shared with the
    place before (-1 at the start of a group).
    """
    if not len(suffixes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    shallow = np.ascontiguousarray(suffixes[:, :CHARACTER]).view(">u8").reshape(-1).astype(np.uint64)
    order = np.lexsort((shallow, group))
    tied = (np.diff(group[order]) == 0) & (np.diff(shallow[order]) == 0)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], tied, [False]]).astype(np.int8)))
    for start, stop in edges.reshape(-1, 2):  # places start to stop share the first bytes
        members = order[start : stop + 1]
        order[start : stop + 1] = members[_blind_trie_order([suffixes[i, CHARACTER:].tobytes() for i in members])]
    ordered = suffixes[order]
    differs = ordered[1:] != ordered[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), suffixes.shape[1])
    return order, np.concatenate([[-1], np.where(np.diff(group[order]) == 0, shared, -1)])


def _blind_trie_order(strings: list[bytes]) -> list[int]:
    """Order of equally long strings, from a trie that keeps only the places where they branch.

    Descending looks at branching bytes alone; one full comparison with the leaf that is
    reached then tells where the string belongs.
    """
    same: dict[bytes, list[int]] = {}
    for i, s in enumerate(strings):
        same.setdefault(s, []).append(i)
    distinct = list(same)
    root: tuple | bytes = distinct[0]  # a leaf is its string; a branch is (place, {byte: child})
    for s in distinct[1:]:
        node = root
        while type(node) is tuple:
            place, children = node
            node = children.get(s[place]) or next(iter(children.values()))
        apart = int.from_bytes(s, "big") ^ int.from_bytes(node, "big")
        place = len(s) - (apart.bit_length() + 7) // 8
        above, below = None, root
        while type(below) is tuple and below[0] < place:
            above, below = below, below[1][s[below[0]]]
        if type(below) is tuple and below[0] == place:
            below[1][s[place]] = s
            continue
        branch = (place, {s[place]: s, node[place]: below})
        if above is None:
            root = branch
        else:
            above[1][s[above[0]]] = branch
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if type(node) is tuple:
            stack.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
        else:
            out.extend(same[node])
    return out
