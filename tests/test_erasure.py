"""Test that erasure deletes a user's rows from every table, even when interrupted or rerun."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from fairtouch.plans.erasure import ErasableStore
from fairtouch.runtime import create_local_df
from tests.support import (
    T0,
    assert_same_rows,
    make_channel,
    make_event,
    create_table_df,
)


@pytest.fixture
def store(spark, tmp_path):
    sources = {1: "a", 2: "a", 3: "b", 4: "b", 5: "c", None: "c"}
    events = [
        make_event(2 * i, user_id, T0, source)
        for i, (user_id, source) in enumerate(sources.items())
    ]
    events += [
        make_event(2 * i + 1, user_id, T0, goal="1")
        for i, user_id in enumerate(sources)
    ]
    identity_links = [(1, 9), (2, 9), (2, 3), (3, None), (4, None), (4, 5)]
    store = ErasableStore(spark, str(tmp_path))
    store.fill(
        create_table_df(spark, "touch_events", events + events[:1]),
        create_local_df(spark, identity_links, "user_id long, linked_user_id long"),
    )
    return store


def create_erasure_requests(spark, *user_ids):
    return create_local_df(spark, [[user_id] for user_id in user_ids], "user_id long")


def read_stored_user_ids(root):
    tables = (
        pq.ParquetFile(file).read().to_pydict() for file in root.rglob("*.parquet")
    )
    return set().union(
        *(table[name] for table in tables for name in table if "user_id" in name)
    )


@pytest.mark.parametrize("stop_at", ["_staged/links", "events", "report"])
def test_interrupted_erasure_resumes_and_deletes_all_linked_ids(
    spark, tmp_path, store, stop_at
):
    original_write = ErasableStore._write

    def write_or_fail(self, df, folder, *mode):
        if folder == stop_at:
            raise RuntimeError("stopped by the test")
        original_write(self, df, folder, *mode)

    with patch.object(ErasableStore, "_write", write_or_fail), pytest.raises(
        RuntimeError, match="stopped"
    ):
        store.erase(create_erasure_requests(spark, 1, None))
    for _ in range(2):
        deleted_counts = ErasableStore(spark, str(tmp_path)).erase(
            create_erasure_requests(spark, 1, 1)
        )
        assert deleted_counts == {"events": 7, "links": 4}
    assert read_stored_user_ids(tmp_path) == {4, 5, None}
    assert (store.read("events").count(), store.read("links").count()) == (6, 2)
    expected = [
        (make_channel("a"), 2.0, 0.0),
        (make_channel("b"), 2.0, 1.0),
        (make_channel("c"), 1.0, 1.0),
    ]
    assert_same_rows(store.report(), expected, tolerance=0)


def test_subsequent_erasure_leaves_no_stale_versions(spark, tmp_path, store):
    store.erase(create_erasure_requests(spark, 3, *range(100, 200)))
    assert store.erase(create_erasure_requests(spark, 5)) == {"events": 4, "links": 2}
    assert read_stored_user_ids(tmp_path) == {None}
    assert {row.credit_after for row in store.report().collect()} == {0}
