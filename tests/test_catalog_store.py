"""The bucketed granule store against a plain dictionary of the latest records."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

from polarframe.sources.store import current_buckets, merge_into_store, read_store

SCHEMA = (
    "granule_id string, concept_id string, collection_id string, time_start timestamp_ntz, time_end timestamp_ntz,"
    " updated timestamp_ntz, size_mb double, min_lat double, max_lat double, n_links int"
)


def made_up_records(rng, count):
    """Invented records; some lack their id or the time of their update."""
    start = datetime(2022, 1, 1)
    for _ in range(count):
        updated = start + timedelta(days=rng.randrange(50)) if rng.random() < 0.9 else None
        granule = f"g{rng.randrange(200)}" if rng.random() < 0.98 else None
        yield granule, f"c{rng.randrange(10**6)}", "x", start, None, updated, 1.0, None, None, 3


def order(record):
    return record[5] or datetime.min, record[1]


def test_batches_leave_the_latest_record_of_each_granule(spark):
    rng, latest = random.Random(8), {}
    path = tempfile.mkdtemp(prefix="catalog-", dir="/tmp") + "/store"
    for count in (150, 60, 3):
        batch = list(made_up_records(rng, count))
        before = current_buckets(spark, path)
        rewritten = merge_into_store(spark.createDataFrame(batch, SCHEMA), path, buckets=16)
        changed = set()
        for record in batch:
            if record[0] not in latest or order(record) > order(latest[record[0]]):
                latest[record[0]] = record
                changed.add(record[0])
        after = current_buckets(spark, path)
        assert len(after) == 16 and len(rewritten) <= len(changed)
        assert all(after[b] == before[b] for b in before if b not in rewritten)
        assert {r["granule_id"]: tuple(r) for r in read_store(spark, path, SCHEMA).collect()} == latest
        # The same batch again has nothing new.
        assert merge_into_store(spark.createDataFrame(batch, SCHEMA), path) == []
        assert current_buckets(spark, path) == after
    wanted = [g for g in latest if g][:3]
    assert {r["granule_id"] for r in read_store(spark, path, SCHEMA, wanted).collect()} == set(wanted)


def test_empty_batches(spark):
    path = tempfile.mkdtemp(prefix="catalog-", dir="/tmp") + "/store"
    none = spark.createDataFrame([], SCHEMA)
    assert merge_into_store(none, path, buckets=4) == [] and merge_into_store(none, path) == []
    assert current_buckets(spark, path) == dict.fromkeys(range(4)) and read_store(spark, path, SCHEMA).count() == 0
