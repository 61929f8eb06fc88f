import random
from collections import Counter, defaultdict
from itertools import accumulate

from pyspark.sql.functions import lit

from tagtide.llm.packing import pack_best_fit, find_cheapest_plan, pack_sequences
from tests.building import frame
from tests.comparing import assert_rows

LENGTH_SCHEMA = "doc_id BIGINT, n_tokens BIGINT"


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert pack_best_fit([7, 5, 4, 1], [10], [10]).bins == [0, 1, 1, 1]


def test_best_fit_bin_fills_match_linear_search():
    lengths, fills = (
        sorted(random.Random(1).choices(range(1, 101), k=500), reverse=True),
        [],
    )
    for length in lengths:
        best_fill = max((fill for fill in fills if fill + length <= 100), default=0)
        fills = [
            *(Counter(fills) - Counter([best_fill])).elements(),
            best_fill + length,
        ]
    assert sorted(pack_best_fit(lengths, [100], [100]).fills) == sorted(fills)


def test_plan_uses_lowest_cost_per_token_and_downsizes_last_bin():
    assert find_cheapest_plan([4] * 9, {4: 6, 16: 17, 64: 90}).capacities == [16, 16, 4]


def test_plan_uses_costlier_capacity_when_chunks_fit_better():
    assert find_cheapest_plan([9] * 14, {16: 16, 64: 70}).capacities == [64, 64]


def test_packs_each_token_once_using_smallest_sufficient_capacity(spark):
    rng = random.Random(1)
    costs = {32: 40, 64: 70, 128: 135}
    rows = [(doc_id, int(rng.expovariate(1 / 40)) + 1) for doc_id in range(2000)]
    rows += [(None, 50), (7, 128), (8, 256), (9, 100_001), *[(5, 30)] * 1000]
    docs = frame(spark, LENGTH_SCHEMA, rows).withColumns(
        {"shard": lit("x"), "row_key": lit(1)}
    )
    chunks = pack_sequences(docs, costs, shard_pieces=1000).collect()

    expected = [
        (doc_id, start, min(128, n_tokens - start))
        for doc_id, n_tokens in rows
        for start in range(0, n_tokens, 128)
    ]
    assert Counter(
        (chunk.doc_id, chunk.token_start, chunk.n_tokens) for chunk in chunks
    ) == Counter(expected)
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.sequence_offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *offsets, fill = accumulate((chunk.n_tokens for chunk in sequence), initial=0)
        assert [chunk.sequence_offset for chunk in sequence] == offsets
        min_capacity = min(size for size in costs if size >= fill)
        assert {(chunk.sequence_tokens, chunk.capacity) for chunk in sequence} == {
            (fill, min_capacity)
        }
    assert sum(n_tokens for _, n_tokens in rows) > 0.99 * sum(
        sequence[0].capacity for sequence in sequences.values()
    )


def test_rows_without_tokens_are_not_assigned_to_a_sequence(spark):
    unassigned_rows = [
        (doc_id, 0, 0, 0, None, None, None, None) for doc_id in (1, 2, 3)
    ]
    assert_rows(
        pack_sequences(frame(spark, LENGTH_SCHEMA, [(1, None), (2, 0), (3, -4)])),
        unassigned_rows,
    )
    assert_rows(pack_sequences(frame(spark, LENGTH_SCHEMA, [])), [])
