"""Test the Pfair lag bound on the schedule itself and on mixed documents."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lockweave.llm.mixing import (
    earliest_deadline_first,
    mix_sources,
    temperature_sampling_weights,
    compute_integer_quotas,
)
from tests.llm.support import documents, make_edge_case_documents, make_edge_case_rows
from tests.support import collect_multiset, collect_rows

SOURCE_SIZES = {"web": 300, "books": 40, None: 7, "spam": 20}
SOURCE_WEIGHTS = {"web": 0.5, "books": 0.35, None: 0.15, "spam": 0, "absent": 3}


@pytest.fixture
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")


def compute_max_lag(source_order, shares):
    counts, max_lag = Counter(), 0
    for num_slots, source in enumerate(source_order, 1):
        counts[source] += 1
        max_lag = max(
            max_lag,
            *(abs(counts[key] - num_slots * share) for key, share in shares.items()),
        )
    return max_lag


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_lag_is_below_one_block_for_every_prefix(quotas):
    slots_by_source = earliest_deadline_first(quotas)
    schedule = sorted(
        (slot, source) for source, slots in enumerate(slots_by_source) for slot in slots
    )
    shares = {
        source: Fraction(quota, sum(quotas)) for source, quota in enumerate(quotas)
    }
    assert [len(slots) for slots in slots_by_source] == quotas
    assert compute_max_lag([source for _, source in schedule], shares) < 1


def test_weights_reduce_to_smallest_integer_quotas():
    assert compute_integer_quotas([0.5, 0.35, 0.15]) == [10, 7, 3]
    assert compute_integer_quotas([1 / 3, 2 / 3]) == [1, 2]
    assert compute_integer_quotas([1, 2**0.5]) == [41_421, 58_579]


def test_mix_respects_weights_and_samples_every_document(docs):
    mixed_rows = (
        mix_sources(docs, SOURCE_WEIGHTS, block_docs=4).orderBy("position").collect()
    )
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    assert all(row.release <= row.slot < row.deadline for row in mixed_rows)
    shares = {
        source: Fraction(str(SOURCE_WEIGHTS[source]))
        for source in ("web", "books", None)
    }
    assert compute_max_lag([row.source for row in mixed_rows[::4]], shares) < 1
    for source in shares:
        source_rows, size = [
            row for row in mixed_rows if row.source == source
        ], SOURCE_SIZES[source]
        assert len({row.doc_id for row in source_rows[:size]}) == size
        expected = [
            (source_rows[i % size].doc_id, i // size) for i in range(len(source_rows))
        ]
        assert [(row.doc_id, row.epoch) for row in source_rows] == expected


def test_slot_limit_returns_prefix_regardless_of_partitioning(docs):
    full_df = mix_sources(docs, SOURCE_WEIGHTS, block_docs=4)
    limited_df = mix_sources(
        docs.repartition(7), SOURCE_WEIGHTS, block_docs=4, slots=23
    )
    assert collect_multiset(limited_df) == collect_multiset(full_df.filter("slot < 23"))


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "slot", "rank", "size", "stream")
    weights = temperature_sampling_weights(docs)
    assert weights == {None: 3022, "b": 1745, "web": 5234}
    first_epoch_df = mix_sources(docs, weights).filter("epoch = 0")
    expected = Counter(
        (row[0], row[1], "kept", "kept") for row in make_edge_case_rows()
    )
    assert (
        collect_multiset(first_epoch_df.select("doc_id", "text", "rank", "`a.b`"))
        == expected
    )


def test_empty_input_and_negative_weights(spark, docs):
    empty_df = documents(spark, [])
    assert (
        collect_rows(mix_sources(empty_df, temperature_sampling_weights(empty_df)))
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"web": -1})
