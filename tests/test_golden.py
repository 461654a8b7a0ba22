"""A hand-checked seven-row wide table through the vault and the mart."""

import pytest

from sparkvault.plans import declarations as D

WIDE_SCHEMA = (
    "year int, state_agency string, name string, position string, position_standard string,"
    " family string, own_id bigint, type string, own_type string, meters string,"
    " country string, own_published_at timestamp_ntz, use_id bigint, use_type string,"
    " use_meters string, use_country string, use_published_at timestamp_ntz, car_id bigint,"
    " car string, car_brands string, car_published_at timestamp_ntz, income_id bigint,"
    " state_agency_short string, state_agency_full string, position_category string,"
    " position_group string, gender string, married string, children int, extra string,"
    " coef decimal(8,4), total_income_official decimal(18,2),"
    " total_income_spouse decimal(18,2), total_income_child decimal(18,2),"
    " other_income_official decimal(18,2), other_income_spouse decimal(18,2),"
    " other_income_child decimal(18,2), base_income_official decimal(18,2),"
    " base_income_spouse decimal(18,2), base_income_child decimal(18,2),"
    " monthly_income_official decimal(18,2), monthly_income_spouse decimal(18,2),"
    " monthly_income_child decimal(18,2), income_published_at timestamp_ntz")

# (name, monthly official income, type, own_type, meters, country, use_type,
#  use_meters, car); made-up rows that pin the key and mart rules.
GOLDEN = [
    ("A", 600000, "flat", "sole", "50.5", "Россия", None, None, None),
    ("A", 600000, "house", "sole", "100", "Испания", None, None, None),
    ("B", 543101, None, None, None, None, None, None, None),
    ("C", 156730, "garage", "sole", "18", "Россия", None, None, "Lada"),
    ("D", None, None, None, None, None, "dacha", "30", None),
    ("E", 156731, "flat", "shared", "70", "Италия", None, None, None),
    ("F", 1000, "plot", "sole", "45,5", "Российская Федерация", None, None, None),
]


@pytest.fixture(scope="module")
def vault(spark):
    from decimal import Decimal
    columns = spark.createDataFrame([], WIDE_SCHEMA).columns
    rows = []
    for i, (name, monthly, typ, own_type, meters, country, use_type, use_m, car) in \
            enumerate(GOLDEN, start=1):
        row = dict.fromkeys(columns)
        row.update(year=2019, name=name, type=typ, own_type=own_type, meters=meters,
                   country=country, use_type=use_type, use_meters=use_m, car=car,
                   income_id=i,
                   monthly_income_official=None if monthly is None else Decimal(monthly))
        rows.append(tuple(row[c] for c in columns))
    wide = spark.createDataFrame(rows, WIDE_SCHEMA)
    return D.build_vault(wide)


def test_vault_sizes(vault):
    sizes = {k: v.count() for k, v in vault.items()}
    assert sizes["h_person"] == 6
    assert sizes["h_declaration"] == 6
    assert sizes["h_asset"] == 5
    assert sizes["s_asset_own_realty"] == 3
    assert sizes["s_asset_use_realty"] == 1
    assert sizes["s_asset_car"] == 1
    assert sizes["l_person_declaration"] == 6
    assert sizes["l_declaration_asset"] == 6


def test_golden_mart(vault):
    mart = D.dashboard_mart(vault)
    got = {r["name"]: (r["total_own_m2"], r["own_properties_count"], r["foreign_properties"],
                       r["total_use_m2"], r["car_count"], r["income_category"])
           for r in mart.collect()}
    assert got == {
        "A": (150.5, 2, 1, 0.0, 0, "high"),
        "B": (0.0, 0, 0, 0.0, 0, "medium"),
        "C": (0.0, 0, 0, 0.0, 1, "low"),
        "D": (0.0, 0, 0, 30.0, 0, "low"),
        "E": (50.5, 1, 0, 0.0, 0, "medium"),
        "F": (0.0, 1, 0, 0.0, 0, "low"),
    }


def test_repeated_links_scale_additive_measures(vault):
    # As in the join-then-group formulation: a repeated link row repeats the
    # owned area and count, while distinct counts stay.
    doubled = dict(vault)
    doubled["l_declaration_asset"] = vault["l_declaration_asset"].unionAll(
        vault["l_declaration_asset"])
    got = {r["name"]: (r["total_own_m2"], r["own_properties_count"], r["foreign_properties"],
                       r["car_count"])
           for r in D.dashboard_mart(doubled).collect()}
    assert got["A"] == (301.0, 4, 1, 0)
    assert got["C"] == (0.0, 0, 0, 1)
