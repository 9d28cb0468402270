"""Brute-force reference implementations used to verify the more complex operators."""

from collections import defaultdict
from functools import cache


def wildcard_match(pattern, text, multi_char_wildcards="%"):
    """Return whether the pattern matches the entire text."""

    @cache
    def matches_from(p, t):
        if p == len(pattern):
            return t == len(text)
        if pattern[p] in multi_char_wildcards:
            return any(
                matches_from(p + 1, next_t) for next_t in range(t, len(text) + 1)
            )
        if t == len(text):
            return False
        if pattern[p] == "[":
            end = pattern.find("]", p)
            class_matches = end > 0 and _matches_char_class(
                pattern[p + 1 : end], text[t]
            )
            return class_matches and matches_from(end + 1, t + 1)
        return pattern[p] in ("_", text[t]) and matches_from(p + 1, t + 1)

    return matches_from(0, 0)


def _matches_char_class(members, character):
    negated = members.startswith("^")
    members = members.removeprefix("^")
    while members:
        size = 3 if len(members) >= 3 and members[1] == "-" else 1
        if members[0] <= character <= members[size - 1]:
            return not negated
        members = members[size:]
    return negated


def shortest_distances(edges, start):
    """Return the minimum hop count (at least one) from ``start`` to each reachable node."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            target for node in frontier for target in adjacency[node]
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]
