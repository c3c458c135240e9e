"""An adaptive radix tree over byte strings.

Nodes grow with their number of children: up to 16 stand in a list that is
searched, up to 48 behind an index of 256 bytes, more in an array of 256.  A
chain of nodes with one child each is one node with a longer ``path``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator


class Few:
    """Up to 16 children, beside the bytes that lead to them."""

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> Few | Some:
        if len(self.nodes) == 16:
            return _grown(Some(), self, byte, node)
        self.bytes.append(byte)
        self.nodes.append(node)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return iter(sorted(zip(self.bytes, self.nodes), key=lambda item: item[0]))


class Some:
    """Up to 48 children, found through one byte for each of the 256 that may lead to them."""

    def __init__(self):
        self.index, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        return self.nodes[self.index[byte] - 1] if self.index[byte] else None

    def put(self, byte: int, node: Node) -> Some | Many:
        if len(self.nodes) == 48:
            return _grown(Many(), self, byte, node)
        self.nodes.append(node)
        self.index[byte] = len(self.nodes)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, self.nodes[at - 1]) for byte, at in enumerate(self.index) if at)


class Many:
    """A place for each of 256 children."""

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Many:
        self.nodes[byte] = node
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node)


def _grown(larger: Some | Many, full: Few | Some, byte: int, node: Node) -> Some | Many:
    for item in (*full.items(), (byte, node)):
        larger.put(*item)
    return larger


class Node:
    """``path``: the bytes between the one that led here and the node; ``values``: what was stored under its key."""

    __slots__ = ("path", "children", "values", "sums")

    def __init__(self, path: bytes = b""):
        self.path, self.children, self.values, self.sums = path, Few(), [], None

    def at(self, key: bytes) -> Node:
        """The node of ``key`` below this one, made if missing."""
        node, done = self, 0
        while True:
            own = key[done:done + len(node.path)]
            if own != node.path:
                node._split(len(os.path.commonprefix([own, node.path])))
            done += len(node.path)
            if done == len(key):
                return node
            child = node.children.get(key[done])
            if child is None:
                child = Node(key[done + 1:])
                node.children = node.children.put(key[done], child)
                return child
            node, done = child, done + 1

    def _split(self, common: int) -> None:
        """Keep ``common`` bytes of the path; the rest, with all that is below, becomes the only child."""
        lower = Node(self.path[common + 1:])
        lower.children, lower.values = self.children, self.values
        self.children, self.values = Few().put(self.path[common], lower), []
        self.path = self.path[:common]

    def walk(self) -> Iterator[tuple[Node, Node | None, int]]:
        """Every node before those below it, in key order, with its parent and the length of its key."""
        stack = [(self, None, len(self.path))]
        while stack:
            node, parent, end = stack.pop()
            yield node, parent, end
            stack += [(child, node, end + 1 + len(child.path)) for _, child in reversed([*node.children.items()])]
