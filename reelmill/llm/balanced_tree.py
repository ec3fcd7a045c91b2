"""An ordered set backed by an AVL tree, with O(log n) insertion, deletion and lookup."""

from __future__ import annotations

from typing import Any

_LEFT, _RIGHT = 0, 1


class _Node:
    __slots__ = ("key", "children", "height")

    def __init__(self, key: Any):
        self.key = key
        self.children: list[_Node | None] = [None, None]
        self.height = 1


class BalancedTree:
    """An AVL tree of unique, comparable keys."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest root-to-leaf path."""
        return _height(self._root)

    def add(self, key: Any) -> None:
        """Insert ``key``, which must not already be in the tree."""
        self._root = _insert(self._root, key)

    def remove(self, key: Any) -> None:
        """Delete ``key``, which must be in the tree."""
        self._root = _delete(self._root, key)

    def ceiling(self, key: Any) -> Any | None:
        """Return the smallest key greater than or equal to ``key``, or None if there is none."""
        node, candidate = self._root, None
        while node:
            if node.key >= key:
                candidate = node.key
            node = node.children[node.key < key]
        return candidate

    def largest(self) -> Any:
        """Return the maximum key. The tree must not be empty."""
        return _extreme_key(self._root, _RIGHT)


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _Node(key)
    side = key > node.key
    node.children[side] = _insert(node.children[side], key)
    return _rebalance(node)


def _delete(node: _Node, key: Any) -> _Node | None:
    if key == node.key:
        left, right = node.children
        if not (left and right):
            return left or right
        key = node.key = _extreme_key(right, _LEFT)
    side = key >= node.key
    node.children[side] = _delete(node.children[side], key)
    return _rebalance(node)


def _extreme_key(node: _Node, side: int) -> Any:
    while node.children[side]:
        node = node.children[side]
    return node.key


def _rebalance(node: _Node) -> _Node:
    left_height, right_height = map(_height, node.children)
    if abs(left_height - right_height) < 2:
        node.height = 1 + max(left_height, right_height)
        return node
    heavy_side = _LEFT if left_height > right_height else _RIGHT
    child = node.children[heavy_side]
    if _height(child.children[1 - heavy_side]) > _height(child.children[heavy_side]):
        node.children[heavy_side] = _rotate(child, 1 - heavy_side)
    return _rotate(node, heavy_side)


def _rotate(node: _Node, side: int) -> _Node:
    """Rotate the subtree at ``node`` so that its child on ``side`` becomes the root."""
    child = node.children[side]
    node.children[side], child.children[1 - side] = child.children[1 - side], node
    for rotated_node in (node, child):
        rotated_node.height = 1 + max(map(_height, rotated_node.children))
    return child


def _height(node: _Node | None) -> int:
    return node.height if node else 0
