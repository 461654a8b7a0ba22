"""Properties of the vault build: repeated records and partitioning do not
change hubs, links, satellites or the mart."""

from sparkvault.plans import declarations as D
from sparkvault.sources.feeds import read_feeds


def _rows(df):
    return sorted(tuple("<null>" if v is None else str(v) for v in r) for r in df.collect())


def test_repeated_records_leave_vault_and_mart_unchanged(spark, small_root):
    feeds = read_feeds(spark, small_root)
    doubled = {k: v.unionAll(v) for k, v in feeds.items()}
    base = D.build_vault(D.consolidate_feeds(feeds))
    again = D.build_vault(D.consolidate_feeds(doubled))
    for name in D.VAULT_TABLES:
        assert _rows(base[name]) == _rows(again[name]), name
    assert _rows(D.dashboard_mart(base)) == _rows(D.dashboard_mart(again))


def test_partitioning_does_not_change_the_mart(spark, small_root):
    feeds = read_feeds(spark, small_root)
    shuffled = {k: v.repartition(7) for k, v in feeds.items()}
    a = D.dashboard_mart(D.build_vault(D.consolidate_feeds(feeds)))
    b = D.dashboard_mart(D.build_vault(D.consolidate_feeds(shuffled)))
    assert _rows(a) == _rows(b)


