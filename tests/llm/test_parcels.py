import numpy as np
import pyarrow as pa
import pytest

from tapehouse.llm.arrays import mix64
from tapehouse.llm.parcels import DocumentBlocks, pack, receive, records, totals
from tests.llm.corpora import DOCS_SCHEMA
from tests.support import assert_rows_equal, get_executed_plan, frame


def test_grouped_map_count_is_independent_of_block_count(spark):
    docs_df = frame(spark, DOCS_SCHEMA, [(n, "x" * 5000) for n in range(10)])

    def count_by_parity(rows):
        return np.unique(mix64(rows["doc_id"].to_numpy() % 2 + 1), return_counts=True)

    def read_totals(block, rows, messages):
        return pa.table({"total": totals(messages).astype(np.int64)})

    grouped_map_counts = []
    for block_bytes in (1 << 20, 1):
        blocks = DocumentBlocks.of(docs_df, block_bytes)
        totals_df = blocks.visit(
            blocks.tally(count_by_parity), read_totals, "total bigint"
        ).distinct()
        assert_rows_equal(totals_df, [(5,)])
        grouped_map_counts.append(
            get_executed_plan(totals_df).count("FlatMapGroupsInArrow")
        )
    assert grouped_map_counts == [2, 2]


@pytest.mark.parametrize("n_targets", [1, 70, 100_000])
def test_messages_of_any_size_round_trip_in_order(n_targets):
    rng = np.random.default_rng(n_targets)
    dtype = np.dtype([("number", "<i8")])
    targets = rng.integers(n_targets, size=(3, 4500)) - 1
    packed_tables = [
        pack(records(dtype, number=np.arange(4500)), targets[sender], sender)
        for sender in (2, 0, 1)
    ]
    messages = pa.concat_tables(packed_tables)
    assert (
        sum(messages["is_compressed"].to_pylist())
        <= targets.size * dtype.itemsize / 512
    )
    for target in [*targets[0, :30], n_targets]:
        payload, senders = receive(
            messages.filter(messages["target"].to_numpy() == target), dtype
        )
        assert np.array_equal(
            (senders, payload["number"]), np.nonzero(targets == target)
        )
