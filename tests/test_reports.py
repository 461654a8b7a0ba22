"""Reports whose columns follow the tables they describe."""

from sparkvault.plans import declarations as D
from sparkvault.plans import reports as R
from sparkvault.sources.feeds import read_feeds, read_labels


def test_feed_profiles_count_every_column(spark, odd_root):
    tables = read_feeds(spark, odd_root) | {"wide": D.wide_table(spark, odd_root)}
    expected = set()
    for name, df in tables.items():
        rows = df.toPandas()
        expected |= {(name, c, i + 1, kind, int(rows[c].notna().sum()), len(rows)) for i, (c, kind) in enumerate(df.dtypes)}
    assert {tuple(r) for r in R.feed_profiles(spark, odd_root).collect()} == expected


def test_labelled_wide_table_keeps_its_rows(spark, small_root):
    wide = D.wide_table(spark, small_root)
    labels = {r[0]: r[1] for r in read_labels(spark, small_root).collect()}
    shown = R.display_labels(spark, small_root).orderBy("ordinal").collect()
    for labelled in (R.labelled_wide_table(spark, small_root), spark.table("wide_labelled")):
        assert labelled.columns == [labels.get(c, c) for c in wide.columns] == [r["display_name"] for r in shown]
        assert sorted(map(repr, map(tuple, labelled.collect()))) == sorted(map(repr, map(tuple, wide.collect())))
