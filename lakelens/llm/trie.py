"""A compact n-gram trie over hashed words, read through memory maps.

The trie's nodes are pairs (context, successor). Contexts are sorted; the
successors of one context lie next to each other, sorted, and an Elias-Fano list
of monotone pointers says where each context's successors begin. A successor
carries its frequency as a 16-bit code on a logarithmic scale, exact to 0.05%.
A lookup finds the context and then searches among that context's successors."""

from __future__ import annotations

import tempfile

import numpy as np

from lakelens.llm.eliasfano import EliasFano

# Codes per doubling of a frequency; code 0 stands for "not in the trie".
STEPS = 1000


def encode_count(count: np.ndarray) -> np.ndarray:
    return np.where(count > 0, 1 + np.round(STEPS * np.log2(np.maximum(count, 1))), 0).astype(np.uint16)


def decode_count(code: np.ndarray) -> np.ndarray:
    return np.where(code > 0, np.exp2((code.astype(np.float64) - 1) / STEPS), 0.0)


def mapped(array: np.ndarray) -> np.ndarray:
    """The array in a temporary file of this task, mapped into memory. The file
    has no name any more, so it goes when the map does."""
    if not array.size:
        return array
    with tempfile.TemporaryFile() as file:
        file.write(np.ascontiguousarray(array).data)
        file.flush()
        return np.memmap(file, array.dtype, "r", shape=array.shape)


class Trie:
    """Built from distinct (context, successor) pairs in sorted order."""

    def __init__(self, context: np.ndarray, successor: np.ndarray, count: np.ndarray):
        first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(context) else np.zeros(0, int)
        self.contexts = mapped(context[first])
        self.pointers = EliasFano(np.append(first, len(context)))
        for name, array in self.pointers.arrays().items():
            setattr(self.pointers, name, mapped(array))
        self.successors = mapped(successor)
        self.codes = mapped(encode_count(count))

    def find(self, context: np.ndarray, fan: np.ndarray, successor: np.ndarray) -> np.ndarray:
        """Frequency codes of the pairs whose i-th context has ``fan[i]``
        successors listed in ``successor``; 0 where the trie lacks a pair."""
        if not len(self.contexts) or not len(successor):
            return np.zeros(len(successor), np.uint16)
        node = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        begin, end = self.pointers.get(node), self.pointers.get(node + 1)
        end = np.where(self.contexts[node] == context, end, begin)
        low, limit = np.repeat(begin, fan), np.repeat(end, fan)
        open_, high = np.flatnonzero(low < limit), limit.copy()
        while len(open_):  # binary search among each context's successors
            middle = (low[open_] + high[open_]) >> 1
            right = self.successors[middle] < successor[open_]
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
            open_ = open_[low[open_] < high[open_]]
        at = np.minimum(low, len(self.successors) - 1)
        return np.where((low < limit) & (self.successors[at] == successor), self.codes[at], 0).astype(np.uint16)
