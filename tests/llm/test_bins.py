"""The number of bins that packing needs, against best fit piece by piece and the true optimum."""

from functools import cache
import random

import numpy as np
import pytest

from starmart.llm import packing


def counted(lengths: list[int], capacity: int) -> np.ndarray:
    return np.bincount(lengths, minlength=capacity + 1)


def plain_best_fit(lengths: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - n)
    return len(rooms)


def optimum(lengths: list[int], capacity: int) -> int:
    @cache
    def least(left: int) -> tuple[int, int]:
        """Full bins and the fill of the open one, for the pieces in a bit set."""
        if not left:
            return 1, 0
        found = []
        for k, n in enumerate(lengths):
            if left >> k & 1:
                bins, fill = least(left & ~(1 << k))
                found.append((bins, fill + n) if fill + n <= capacity else (bins + 1, n))
        return min(found)

    return least((1 << len(lengths)) - 1)[0]


def bins(lengths: list[int], capacity: int) -> int:
    packed = packing.fewest_bins(counted(lengths, capacity))
    held: list[int] = []
    for filling, times in packed:
        assert sum(n * each for n, each in filling) <= capacity and times > 0
        held += [n for n, each in filling for _ in range(each * times)]
    assert sorted(held) == sorted(lengths)
    return sum(times for _, times in packed)


def test_small_sets_need_the_fewest_bins():
    rng = random.Random(1)
    assert bins([7, 7, 6, 6, 5, 5, 5, 3], 15) == 3
    for _ in range(300):
        capacity = rng.randint(5, 40)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]
        assert bins(lengths, capacity) == optimum(lengths, capacity), (lengths, capacity)


@pytest.mark.parametrize("pieces", [30, 300, 1000])
def test_never_more_bins_than_best_fit(pieces):
    rng = random.Random(pieces)
    for _ in range(3):
        capacity = rng.randint(20, 200)
        lengths = [rng.randint(capacity // 6, capacity) for _ in range(pieces)]
        plain = plain_best_fit(lengths, capacity)
        alike = packing.best_fit(counted(lengths, capacity))
        assert sum(times for _, times in alike) == plain
        assert bins(lengths, capacity) <= plain


def test_nothing_to_pack():
    assert packing.fewest_bins(np.zeros(9, np.int64)) == []
