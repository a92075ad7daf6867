"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Multikey quicksort compares only the leading bytes. Suffixes that are still tied tend to share long
prefixes, so each tied group is sorted with a blind trie, which compares each suffix with only one
other.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

_SHALLOW_DEPTH = 32
# Number of bytes that multikey quicksort compares at each level.
_STEP = 8


def sort_suffixes(suffixes: Sequence[bytes]) -> list[int]:
    """Return the suffix array: the indices of the suffixes in lexicographic order."""
    suffix_array: list[int] = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        indices, depth = stack.pop()
        if len(indices) < 2:
            suffix_array += indices
        elif depth >= _SHALLOW_DEPTH:
            suffix_array += _blind_sort(suffixes, indices)
        else:
            smaller, equal, larger = _partition(suffixes, indices, depth)
            stack += [(larger, depth), (equal, depth + _STEP), (smaller, depth)]
    return suffix_array


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix (LCP) in bytes."""
    size = min(len(first), len(second))
    difference = int.from_bytes(first[:size]) ^ int.from_bytes(second[:size])
    return size - (difference.bit_length() + 7) // 8


def lcp_intervals(lcp: Sequence[int]) -> Iterator[tuple[int, slice]]:
    """Yield (prefix length, slice) for each maximal suffix array range with a common prefix.

    ``lcp[i]`` is the common prefix length of the suffixes at ``i`` and ``i + 1``.
    """
    stack = [(0, 0)]
    for last, depth in enumerate([*lcp, 0]):
        first = last
        while stack[-1][0] > depth:
            prefix_length, first = stack.pop()
            yield prefix_length, slice(first, last + 1)
        if stack[-1][0] < depth:
            stack.append((depth, first))


def _partition(
    suffixes: Sequence[bytes], indices: list[int], depth: int
) -> tuple[list[int], list[int], list[int]]:
    """Three-way partition the indices by their keys at ``depth``, using a median-of-three pivot."""
    keys = [suffixes[index][depth : depth + _STEP] for index in indices]
    pivot = sorted((keys[0], keys[len(indices) // 2], keys[-1]))[1]
    smaller, equal, larger = [], [], []
    for index, key in zip(indices, keys):
        (smaller if key < pivot else equal if key == pivot else larger).append(index)
    return smaller, equal, larger


@dataclass
class _Branch:
    """Internal trie node that branches on the byte at ``depth``. Leaves list duplicate suffixes."""

    depth: int
    children: dict[bytes, "_Node"]

    def label(self, suffix: bytes) -> bytes:
        return suffix[self.depth : self.depth + 1]


_Node = _Branch | list[int]


def _blind_sort(suffixes: Sequence[bytes], indices: list[int]) -> list[int]:
    root: _Node = indices[:1]
    for index in indices[1:]:
        root = _insert(root, suffixes, index)
    sorted_indices, stack = [], [root]
    while stack:
        if isinstance(node := stack.pop(), _Branch):
            stack += [
                node.children[label] for label in sorted(node.children, reverse=True)
            ]
        else:
            sorted_indices += node
    return sorted_indices


def _insert(root: _Node, suffixes: Sequence[bytes], index: int) -> _Node:
    """Insert a suffix by blind search to a leaf, branching at the first mismatch with that leaf."""
    suffix, leaf = suffixes[index], root
    while isinstance(leaf, _Branch):
        leaf = leaf.children.get(leaf.label(suffix)) or next(
            iter(leaf.children.values())
        )
    leaf_suffix = suffixes[leaf[0]]
    if suffix == leaf_suffix:
        leaf.append(index)
        return root

    depth = common_prefix_length(suffix, leaf_suffix)
    parent, node = None, root
    while isinstance(node, _Branch) and node.depth < depth:
        parent = node
        node = node.children[node.label(suffix)]
    if not (isinstance(node, _Branch) and node.depth == depth):
        node = _Branch(depth, {leaf_suffix[depth : depth + 1]: node})
    node.children[node.label(suffix)] = [index]
    if parent is None:
        return node
    parent.children[parent.label(suffix)] = node
    return root
