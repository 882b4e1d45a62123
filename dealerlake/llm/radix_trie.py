"""A compressed radix (Patricia) trie of byte strings that tracks duplicates at terminal nodes."""

from collections.abc import Iterable, Iterator

# Approximate memory overhead of one key's nodes and of one identifier.
_BYTES_PER_KEY = 600
_BYTES_PER_IDENTIFIER = 40


class Node:
    """A node and its incoming edge. If terminal, ``owner`` is the minimum of ``identifiers``."""

    __slots__ = ("edge", "children", "owner", "identifiers", "copies")

    def __init__(self, edge: bytes):
        self.edge = edge
        self.children: dict[int, Node] = {}
        self.owner: int | None = None
        self.identifiers: list[int] = []
        self.copies = 0


class RadixTrie:
    """A trie whose subtrees can be evicted by first key byte. Keys must not be empty."""

    def __init__(self):
        self._root = Node(b"")
        self._weights = [0] * 256
        self.weight = 0

    @property
    def subtrees(self) -> int:
        return len(self._root.children)

    def insert(self, key: bytes, identifier: int, count: int = 1) -> None:
        """Record ``count`` occurrences of ``key``, represented by ``identifier``."""
        node = self._root
        depth = 0
        added_bytes = _BYTES_PER_IDENTIFIER
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = Node(key[depth:])
                added_bytes += len(child.edge)
            elif not key.startswith(child.edge, depth):
                child = node.children[key[depth]] = _split_edge(child, key, depth)
            node, depth = child, depth + len(child.edge)
        if node.owner is None:
            node.owner, added_bytes = identifier, added_bytes + _BYTES_PER_KEY
        node.owner = min(node.owner, identifier)
        node.identifiers.append(identifier)
        node.copies += count
        self._weights[key[0]] += added_bytes
        self.weight += added_bytes

    def terminals(self) -> Iterator[tuple[bytes, Node]]:
        """Iterate over all keys and their terminal nodes."""
        return _iter_terminal_nodes(self._root.children.values())

    def pop_heaviest(self) -> tuple[int, Iterator[tuple[bytes, Node]]]:
        """Remove the subtree using the most memory and return its first byte and terminal nodes."""
        first_byte = max(self._root.children, key=self._weights.__getitem__)
        self.weight -= self._weights[first_byte]
        self._weights[first_byte] = 0
        return first_byte, _iter_terminal_nodes([self._root.children.pop(first_byte)])


def _split_edge(node: Node, key: bytes, depth: int) -> Node:
    """Split ``node``'s edge where it diverges from ``key[depth:]`` and return the new parent."""
    low, high = 1, len(node.edge)
    while high - low > 1:
        mid = min(2 * low, (low + high) // 2)
        if key.startswith(node.edge[low:mid], depth + low):
            low = mid
        else:
            high = mid
    parent = Node(node.edge[:low])
    node.edge = node.edge[low:]
    parent.children[node.edge[0]] = node
    return parent


def _iter_terminal_nodes(roots: Iterable[Node]) -> Iterator[tuple[bytes, Node]]:
    stack = [(0, node) for node in roots]
    key = b""
    while stack:
        depth, node = stack.pop()
        key = key[:depth] + node.edge
        if node.owner is not None:
            yield key, node
        stack.extend((len(key), child) for child in node.children.values())
