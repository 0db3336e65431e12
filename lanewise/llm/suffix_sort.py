"""Deep-shallow sorting of suffixes.

Suffixes are first ordered by multikey quicksort, one word of eight bytes at a
time: only suffixes equal so far are compared by their next word.  Groups still
equal at the shallow depth mostly share a long prefix, where comparing whole
words again and again is slow.  A blind trie orders each of them: it stores just
the places where suffixes differ, so adding one takes a single full comparison.
"""

import numpy as np

SHALLOW_WORDS = 3
WORD_BYTES = 8


def words_at(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """The eight bytes from each offset as big-endian integers; `data` must reach that far."""
    view = np.ndarray((len(data) - WORD_BYTES + 1,), "<u8", data, strides=(1,))
    return view[offsets].byteswap()


def sort_suffixes(data: bytes, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes of `data` at `starts` by their first `depth` bytes.

    Every start must have `depth` bytes after it, and `depth` be at least 32.
    Returns the order, as indexes into `starts`, and for each place in it the
    number of its class: suffixes of one class are equal up to `depth`.
    """
    order = np.argsort(words := words_at(data, starts)) if len(starts) else np.zeros(0, np.int64)
    words = words[order] if len(starts) else np.zeros(0, np.uint64)
    new = np.r_[True, words[1:] != words[:-1]][: len(order)]
    for level in range(1, SHALLOW_WORDS):
        group = np.cumsum(new)
        tied = ~new | ~np.r_[new[1:], True][: len(new)]
        at = np.flatnonzero(tied)
        words = words_at(data, starts[order[at]] + level * WORD_BYTES)
        inner = np.lexsort((words, group[at]))
        order[at], words = order[at[inner]], words[inner]
        new[at[1:]] |= (words[1:] != words[:-1]) & (group[at[1:]] == group[at[:-1]])

    firsts = np.flatnonzero(new)
    sizes = np.diff(np.r_[firsts, len(order)])
    firsts, sizes = firsts[sizes > 1], sizes[sizes > 1]
    skip = SHALLOW_WORDS * WORD_BYTES
    if len(firsts):
        # Groups of copies, equal to the last byte, are in order as they are.
        ends = np.cumsum(sizes)
        members = starts[order[np.arange(ends[-1]) + np.repeat(firsts - ends + sizes, sizes)]]
        heads = np.repeat(starts[order[firsts]], sizes)
        same = np.ones(len(members), bool)
        for offset in (*range(skip, depth - WORD_BYTES, WORD_BYTES), depth - WORD_BYTES):
            same &= words_at(data, members + offset) == words_at(data, heads + offset)
        differ = ~np.logical_and.reduceat(same, ends - sizes)
        firsts, sizes = firsts[differ], sizes[differ]
    for first, size in zip(firsts.tolist(), sizes.tolist(), strict=True):
        members = order[first : first + size].tolist()
        offsets = starts[order[first : first + size]].tolist()
        place = first
        for same in blind_trie_order([data[i + skip : i + depth] for i in offsets]):
            new[place] = True
            for member in same:
                order[place] = members[member]
                place += 1
    return order, np.cumsum(new) - 1


def blind_trie_order(suffixes: list[bytes]) -> list[list[int]]:
    """Indexes of `suffixes`, all of one length, grouped by equal bytes, in order.

    An inner node holds the bit at which its two sides first differ, counted
    from the end, and a leaf the number of a group.
    """
    keys = [int.from_bytes(suffixes[0])]
    groups = [[0]]
    root: list | int = 0
    for i in range(1, len(suffixes)):
        key = int.from_bytes(suffixes[i])
        node = root
        while type(node) is list:
            node = node[1 + (key >> node[0] & 1)]
        differing = key ^ keys[node]
        if not differing:
            groups[node].append(i)
            continue
        bit = differing.bit_length() - 1
        parent, side, node = None, 0, root
        while type(node) is list and node[0] > bit:
            parent, side = node, 1 + (key >> node[0] & 1)
            node = node[side]
        leaf = len(keys)
        keys.append(key)
        groups.append([i])
        branch = [bit, node, leaf] if key >> bit & 1 else [bit, leaf, node]
        if parent is None:
            root = branch
        else:
            parent[side] = branch
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if type(node) is list:
            stack += (node[2], node[1])
        else:
            out.append(groups[node])
    return out
