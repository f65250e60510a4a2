import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import rows
from tests.llm.corpora import documents
from trafficsift.llm import blocks
from trafficsift.llm.arrays import mix64


def collect_number_frequencies(text_blocks):
    """Return each number in the texts with the global frequency passed to its block."""

    def parse_numbers(block):
        return np.array(
            [int(n) for text in block["text"].to_pylist() for n in text.split()], "u8"
        )

    def attach_frequencies(block, get_frequency):
        numbers = parse_numbers(block)
        return pa.table(
            {"number": numbers.view(np.int64), "n": get_frequency(mix64(numbers))}
        )

    def hash_numbers(block):
        return mix64(parse_numbers(block))

    return text_blocks.with_frequencies(
        hash_numbers, attach_frequencies, "number long, n long"
    )


@pytest.mark.parametrize(
    ("max_direct", "teams"), [(80, None), (79, blocks.RelayGroups(9))]
)
def test_every_block_receives_exact_frequencies(spark, monkeypatch, max_direct, teams):
    rng = random.Random(4)
    number_lists = [
        [0, 10_000 + i, *rng.sample(range(1, 5000), 5)] for i in range(2000)
    ]
    docs = [
        (i, " ".join(map(str, numbers)).ljust(40))
        for i, numbers in enumerate(number_lists)
    ]

    monkeypatch.setattr(blocks, "MAX_DIRECT_BLOCKS", max_direct)
    text_blocks = blocks.TextBlocks.of(
        documents(spark, [*docs, *docs[:9], (None, None)]), 1000
    )
    assert (text_blocks.n_blocks, text_blocks.teams) == (80, teams)
    result = rows(collect_number_frequencies(text_blocks).distinct())
    assert sorted(result) == sorted(
        Counter(n for numbers in number_lists for n in numbers).items()
    )


def test_hot_key_is_distributed_across_relays():
    n_blocks = 1_000_003
    relay_groups = blocks.TextBlocks(None, n_blocks).teams
    blocks_per_relay = Counter(
        relay_groups.relays(block, 7) for block in range(n_blocks)
    )
    assert max(blocks_per_relay.values()) == relay_groups.size == 1001
    assert len(blocks_per_relay) <= relay_groups.size
