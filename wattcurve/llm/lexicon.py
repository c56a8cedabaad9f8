"""Map words to token ids with a memory-mapped, minimal acyclic finite-state transducer (FST).

Token ids are emitted as soon as a word's prefix determines them, and equivalent states are merged,
so words share both prefixes and suffixes (Mihov and Maurel, 2000).
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from wattcurve.llm.batches import to_byte_buffer, offsets, ranges

# End-of-word marker, read after the last byte. Its arc emits any remaining token ids.
_END_LABEL = 256
_NUM_LABELS = 257
_HEADER_LENGTH = 3


def compile_lexicon(ids_by_word: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Build the FST and serialize it as a header followed by arc keys, targets and outputs."""
    states: dict[tuple, int] = {}

    def build_state(entries: list[tuple], depth: int, num_emitted: int) -> int:
        """Return the state id for entries that share ``depth`` labels and ``num_emitted`` ids."""
        arcs = []
        remaining = (entry for entry in entries if depth < len(entry[0]))
        for label, group in groupby(remaining, lambda entry: entry[0][depth]):
            group = list(group)
            prefix = commonprefix([ids for _, ids in group])
            arcs.append(
                (
                    label,
                    build_state(group, depth + 1, len(prefix)),
                    prefix[num_emitted:],
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    root = build_state(
        sorted(((*word, _END_LABEL), ids) for word, ids in ids_by_word.items()), 0, 0
    )
    arcs = [(state_id, *arc) for arcs, state_id in states.items() for arc in arcs]
    outputs = [output for *_, output in arcs]
    sections = (
        [root, len(states), len(arcs)],
        [state_id * _NUM_LABELS + label for state_id, label, *_ in arcs],
        [target for _, _, target, _ in arcs],
        offsets([len(output) for output in outputs]).tolist(),
        chain.from_iterable(outputs),
    )
    return np.array(list(chain(*sections)), "<i4").tobytes()


class Lexicon:
    """A compiled lexicon, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str) -> None:
        buffer = np.asarray(np.memmap(path, "<i4", mode="r"))
        self._root, self.states, num_arcs = buffer[:_HEADER_LENGTH].tolist()
        self._keys, self._targets, self._output_cuts, self._outputs = np.split(
            buffer[_HEADER_LENGTH:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )

    def look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Look up token ids in one vectorized traversal. Unknown words get an empty list."""
        data, word_offsets = to_byte_buffer(words)
        labels = np.insert(data.astype(np.int32), word_offsets[1:], _END_LABEL)
        active = np.arange(len(words) if len(self._keys) else 0)
        positions = word_offsets[active] + active
        states = np.full(len(active), self._root, np.int32)
        arc_by_position = np.zeros(len(labels), np.int64)
        is_known = np.zeros(len(words), bool)
        while len(active):
            keys = states * _NUM_LABELS + labels[positions]
            arcs = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
            found = self._keys[arcs] == keys
            at_end = labels[positions] == _END_LABEL
            arc_by_position[positions], is_known[active[found & at_end]] = arcs, True
            has_next = found & ~at_end
            active = active[has_next]
            positions = positions[has_next] + 1
            states = self._targets[arcs[has_next]]

        path_lengths = np.where(is_known, np.diff(word_offsets) + 1, 0)
        arcs = arc_by_position[
            ranges(word_offsets[:-1] + np.arange(len(words)), path_lengths)
        ]
        output_lengths = self._output_cuts[arcs + 1] - self._output_cuts[arcs]
        ids = self._outputs[ranges(self._output_cuts[arcs], output_lengths)]
        return pa.LargeListArray.from_arrays(
            offsets(output_lengths)[offsets(path_lengths)], ids
        )
