"""Python workers wait between tasks, so what one task leaves in memory adds to every later one."""

from __future__ import annotations

import gc
import tracemalloc

import pyarrow as pa

from touchcredit.llm.words import find_words


def test_hashing_many_words_leaves_nothing_large():
    find_words(pa.array(["one two"])).windows(2)
    tracemalloc.start()
    try:
        for words in (300_000, 600_000, 1_200_000):
            at, keys = find_words(pa.array(["a b " * (words // 2)])).windows(5)
            assert len(at) == words - 4 and len(set(keys[:2].tolist())) == 2 and (keys[2:] == keys[:-2]).all()
            del at, keys
        gc.collect()
        assert tracemalloc.get_traced_memory()[0] < 8_000_000
    finally:
        tracemalloc.stop()
