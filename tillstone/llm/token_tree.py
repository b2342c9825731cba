"""A segment tree of code point and token counts, where each leaf covers a few whole pre-tokens."""

import numpy as np

_SUM_TYPE = np.dtype("<i4")


class TokenTree:
    """An array-backed segment tree rooted at node 1, where node ``n`` sums ``2n`` and ``2n + 1``.

    Leaves may be empty, so an edit can move text between adjacent leaves without a rebuild.
    """

    def __init__(self, sums: np.ndarray) -> None:
        self._sums = sums
        self._chars, self._tokens = sums
        self._first_leaf = sums.shape[1] // 2

    @classmethod
    def build(cls, leaves: np.ndarray) -> "TokenTree":
        """Build a tree from ``leaves``, whose two rows hold code point counts and token counts."""
        width = 1 << max(0, leaves.shape[1] - 1).bit_length()
        sums = np.zeros((2, 2 * width), _SUM_TYPE)
        sums[:, width : width + leaves.shape[1]] = leaves
        while width > 1:
            level = sums[:, width : 2 * width]
            np.add(level[:, ::2], level[:, 1::2], out=sums[:, width // 2 : width])
            width //= 2
        return cls(sums)

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenTree":
        return cls(np.frombuffer(data, _SUM_TYPE).reshape(2, -1).copy())

    def to_bytes(self) -> bytes:
        return self._sums.tobytes()

    @property
    def chars(self) -> int:
        return int(self._chars[1])

    @property
    def tokens(self) -> int:
        return int(self._tokens[1])

    @property
    def leaves(self) -> np.ndarray:
        return self._sums[:, self._first_leaf :]

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return (index, start, end) of the leaf at ``position``, which is clipped to the text."""
        position = min(max(position, 0), self.chars - 1)
        node, start = 1, 0
        while node < self._first_leaf:
            node *= 2
            if position >= start + self._chars[node]:
                start += int(self._chars[node])
                node += 1
        return node - self._first_leaf, start, start + int(self._chars[node])

    def overwrite(self, start_index: int, leaves: np.ndarray) -> None:
        """Overwrite the leaves starting at ``start_index`` and recompute only their ancestors."""
        low = self._first_leaf + start_index
        high = low + leaves.shape[1]
        self._sums[:, low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self._sums[:, 2 * low : 2 * high]
            self._sums[:, low:high] = children[:, ::2] + children[:, 1::2]
