"""The daily snapshot belongs to the version it was derived from."""

from __future__ import annotations

from starforge.jobs.refresh import new_store
from starforge.plans.snapshots import SNAPSHOT, publish_with_snapshot
from starforge.schema import MARKET_WATCH


def test_snapshot_is_published_with_its_version(spark, sf_small):
    store, given = new_store(spark, sf_small)
    assert store.derived(SNAPSHOT) is None
    version = publish_with_snapshot(store)
    assert store.derived(SNAPSHOT).count() > 0 and store.derived(SNAPSHOT, given) is None
    before, after = store.read(given), store.read(version)
    assert set(after.tables) == set(MARKET_WATCH.tables)
    assert after[MARKET_WATCH.fact].exceptAll(before[MARKET_WATCH.fact]).isEmpty()
    # Facts added later would make the snapshot wrong, so the next version doesn't take it over.
    later = store.publish({}, base=version)
    assert store.derived(SNAPSHOT, later) is None and store.derived(SNAPSHOT, version) is not None
