"""Suffix arrays and repeats against plain sorting."""

import random
from collections import Counter

import numpy as np
import pytest

from campusflow.llm.suffixes import repeated_starts, suffix_array


@pytest.mark.parametrize("letters", [b"a", b"ab", b"\x00\xff", bytes(range(256))])
def test_order_and_repeats(letters):
    pick = random.Random(5)
    for size in (0, 1, 2, 9, 50, 700):
        text = bytes(pick.choices(letters, k=size))
        text += text[: size // 2]
        array = np.frombuffer(text, np.uint8)
        order = suffix_array(array, len(text) + 8)
        padded = text + bytes(2 * len(text) + 8)
        assert sorted(order) == list(range(len(text)))
        keys = [padded[i:i + len(text)] for i in order]
        assert keys == sorted(keys)
        for length in (8, 13, 40):
            starts = np.arange(len(text)) + length <= len(text)
            times = Counter(text[i:i + length] for i in np.flatnonzero(starts))
            expected = [s and times[text[i:i + length]] > 1 for i, s in enumerate(starts.tolist())]
            again = np.arange(len(text)) % 9 == 4
            assert repeated_starts(array, starts, again & False, length).tolist() == expected
            assert repeated_starts(array, starts, again, length).tolist() == (np.array(expected, bool) | again & starts).tolist()
