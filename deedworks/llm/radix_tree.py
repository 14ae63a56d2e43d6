"""An adaptive radix tree over byte strings (Leis, Kemper and Neumann, "The adaptive radix tree", 2013).

A node starts with capacity for 4 children and grows to layouts for 16, 48 and 256 as it fills. Path
compression collapses a chain of single-child nodes into the ``prefix`` of the last one.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from os.path import commonprefix
from typing import Any


class Node:
    """A tree node with its compressed path from the parent, an optional value, and its children."""

    __slots__ = ("children", "prefix", "value")

    def __init__(
        self, prefix: bytes, value: Any = None, children: "Layout | None" = None
    ):
        self.prefix = prefix
        self.value = value
        self.children = children

    def adopt(self, child: "Node") -> None:
        """Add a child keyed by the first byte of its prefix, growing the layout if it is full."""
        if self.children is None:
            self.children = SortedNode(4)
        elif self.children.size == self.children.capacity:
            self.children = self.children.grown()
        self.children.add(child)


class Layout:
    """Base class for fixed-capacity containers of child nodes."""

    def __init__(self, capacity: int):
        self.capacity, self.size = capacity, 0
        self.slots: list[Node | None] = [None] * capacity

    def grown(self) -> "Layout":
        """Return the next larger layout, populated with the same children."""
        larger = (
            SortedNode(16)
            if self.capacity == 4
            else IndexedNode(48) if self.capacity == 16 else DirectNode(256)
        )
        for child in self.slots:
            larger.add(child)
        return larger


class SortedNode(Layout):
    """Node4 and Node16 layout: sorted key bytes, looked up by binary search."""

    def __init__(self, capacity: int):
        super().__init__(capacity)
        self.keys = bytearray(capacity)

    def find(self, byte: int) -> Node | None:
        pos = bisect_left(self.keys, byte, 0, self.size)
        return self.slots[pos] if pos < self.size and self.keys[pos] == byte else None

    def add(self, child: Node) -> None:
        pos = bisect_left(self.keys, child.prefix[0], 0, self.size)
        for array, item in ((self.keys, child.prefix[0]), (self.slots, child)):
            array[pos : self.size + 1] = [item, *array[pos : self.size]]
        self.size += 1

    def ordered(self) -> list[Node]:
        return self.slots[: self.size]


class IndexedNode(Layout):
    """Node48 layout: a 256-entry index from key byte to 1-based slot number."""

    def __init__(self, capacity: int):
        super().__init__(capacity)
        self.index = bytearray(256)

    def find(self, byte: int) -> Node | None:
        return self.slots[self.index[byte] - 1] if self.index[byte] else None

    def add(self, child: Node) -> None:
        self.slots[self.size] = child
        self.index[child.prefix[0]] = self.size = self.size + 1

    def ordered(self) -> list[Node]:
        return [self.slots[slot - 1] for slot in self.index if slot]


class DirectNode(Layout):
    """Node256 layout: one slot per key byte."""

    def find(self, byte: int) -> Node | None:
        return self.slots[byte]

    def add(self, child: Node) -> None:
        self.slots[child.prefix[0]] = child
        self.size += 1

    def ordered(self) -> list[Node]:
        return list(filter(None, self.slots))


class RadixTree:
    """A map from byte strings to values. A key may be empty or a prefix of another key."""

    def __init__(self, items: Iterable[tuple[bytes, Any]] = ()):
        self.root = Node(b"")
        for key, value in items:
            self.insert(key, value)

    def insert(self, key: bytes, value: Any) -> None:
        """Set the value of ``key``."""
        node, offset = self.root, 0
        while True:
            if not key.startswith(node.prefix, offset):
                common_prefix = commonprefix(
                    [node.prefix, key[offset : offset + len(node.prefix)]]
                )
                suffix_node = Node(
                    node.prefix[len(common_prefix) :], node.value, node.children
                )
                node.prefix, node.value, node.children = common_prefix, None, None
                node.adopt(suffix_node)
            offset += len(node.prefix)
            if offset == len(key):
                node.value = value
                return
            child = node.children and node.children.find(key[offset])
            if child is None:
                node.adopt(Node(key[offset:], value))
                return
            node = child

    def aligned(self, width: int) -> Iterator[tuple[int, bytes, Any]]:
        """Yield every prefix of whole ``width``-byte symbols in order, including those inside compressed paths.

        Each item is a tuple of the prefix's symbol count, its last symbol, and its value if it is a key.
        """
        yield 0, b"", self.root.value
        path, stack = bytearray(), [(self.root, 0)]
        while stack:
            node, start = stack.pop()
            path[start:] = node.prefix
            for end in range(start - start % width + width, len(path) + 1, width):
                yield end // width, bytes(path[end - width : end]), (
                    node.value if end == len(path) else None
                )
            if node.children:
                stack += [
                    (child, len(path)) for child in reversed(node.children.ordered())
                ]
