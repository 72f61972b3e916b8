"""Working memory of the Python steps over texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from lakelens.llm import near_duplicates
from lakelens.llm.network import ByteNetwork
from lakelens.llm.words import gathered


def peak_mb(work) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_shingle_sets_of_a_large_batch_need_little_memory():
    rng = random.Random(1)
    texts = [" ".join(str(rng.randrange(10**5)) for _ in range(350)) for _ in range(3000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})

    def work():
        for table in gathered(iter([batch]), "text", near_duplicates.TABLE_BYTES):
            near_duplicates.Sets(table["text"]).keys()

    assert peak_mb(work) < 60


def test_reading_words_keeps_no_learning_state():
    network, codes = ByteNetwork(4), np.full((24, 8192), 97, np.uint8)
    assert peak_mb(lambda: network.probabilities(codes)) < 80
