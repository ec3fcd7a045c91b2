"""A Patricia trie of byte strings that stores the minimum ID and occurrence count for each key."""

from __future__ import annotations

from collections.abc import Iterator

Terminal = tuple[bytes, int | None, int]

# Approximate node memory overhead per key, excluding the key's own bytes.
NODE_BYTES = 400


class _Node:
    __slots__ = ("label", "children", "smallest", "count", "weight", "spilled")

    def __init__(self, label: bytes, weight: int = 0, spilled: bool = False):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.smallest: int | None = None
        self.count = 0
        self.weight = weight
        self.spilled = spilled


class RadixTrie:
    """A path-compressed trie with byte-string edge labels and at most two nodes per key."""

    def __init__(self) -> None:
        self._root = _Node(b"")

    @property
    def weight(self) -> int:
        """Estimated upper bound on memory usage, in bytes."""
        return self._root.weight

    def insert(self, key: bytes, identifier: int | None, count: int) -> bool:
        """Record ``count`` occurrences of ``key``; return False if its subtree was spilled."""
        node, depth, path = self._root, 0, [self._root]
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
            elif child.spilled:
                return False
            elif not key.startswith(child.label, depth):
                prefix_len = _common_prefix_length(child.label, key, depth)
                split_node = _Node(child.label[:prefix_len], child.weight)
                child.label = child.label[prefix_len:]
                split_node.children[child.label[0]] = child
                child = node.children[key[depth]] = split_node
            node, depth = child, depth + len(child.label)
            path.append(node)
        if not node.count:
            for ancestor in path:
                ancestor.weight += len(key) + NODE_BYTES
        node.count += count
        if identifier is not None and (
            node.smallest is None or identifier < node.smallest
        ):
            node.smallest = identifier
        return True

    def spill(self) -> Iterator[Terminal]:
        """Evict a large subtree of at most half the total weight and return its entries.

        Later inserts into that subtree are rejected.
        """
        path = [self._root]
        while 2 * path[-1].weight > self.weight:
            if not path[-1].children:
                return iter(())
            path.append(max(path[-1].children.values(), key=lambda child: child.weight))
        subtree = path.pop()
        path[-1].children[subtree.label[0]] = _Node(subtree.label[:1], spilled=True)
        for ancestor in path:
            ancestor.weight -= subtree.weight
        return _iter_terminals(subtree, b"".join(ancestor.label for ancestor in path))

    def __iter__(self) -> Iterator[Terminal]:
        """Yield (key, minimum ID, count) for each key still in memory."""
        return _iter_terminals(self._root, b"")


def _iter_terminals(root: _Node, prefix: bytes) -> Iterator[Terminal]:
    stack = [(root, prefix)]
    while stack:
        node, prefix = stack.pop()
        key = prefix + node.label
        if node.count:
            yield key, node.smallest, node.count
        for child in node.children.values():
            stack.append((child, key))


def _common_prefix_length(label: bytes, key: bytes, depth: int) -> int:
    """Return the common prefix length of ``label`` and ``key[depth:]`` using galloping search."""
    prefix_len, step = 0, 1
    while step:
        if prefix_len + step <= len(label) and key.startswith(
            label[prefix_len : prefix_len + step], depth + prefix_len
        ):
            prefix_len, step = prefix_len + step, 2 * step
        else:
            step //= 2
    return prefix_len
