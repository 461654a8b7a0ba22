"""Reference SQL (DuckDB dialect) for the declarations jobs.

Each constant states in plain SQL what the matching Spark job returns, over
the feeds registered as views ``own_realty``, ``use_realty``, ``cars``,
``incomes`` (and ``field_labels``).  The test suite runs them in DuckDB and
compares the rows with the Spark jobs.  They share the common table
expressions below, which build the wide table and the vault.
"""

_K5 = ("year", "state_agency", "name", "position", "position_standard")
_K6 = _K5 + ("family",)


def _on(a: str, b: str, keys) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in keys)


def _keys(a: str, b: str, keys) -> str:
    return ", ".join(f"coalesce({a}.{k}, {b}.{k}) AS {k}" for k in keys)


_MEASURES = [f"{m}_income_{r}" for m in ("total", "other", "base", "monthly")
             for r in ("official", "spouse", "child")]


def _bk(cols, sep: str) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'nan')" for c in cols)
    return f"concat_ws('{sep}', {parts})"


_PERSON_BK = _bk(["name", "gender", "married", "children", "position",
                  "state_agency_short"], "_")
_DECL_BK = _bk(_MEASURES + ["extra", "coef", "state_agency_short", "year"], "_")
_ASSET_TAG = ("CASE WHEN car IS NOT NULL THEN 'CAR' WHEN use_type IS NOT NULL THEN "
              "'USE_REALTY' WHEN type IS NOT NULL AND own_type IS NOT NULL THEN "
              "'OWN_REALTY' END")
_ASSET_BK = ("CASE WHEN car IS NOT NULL THEN 'CAR|' || car || '|' || "
             "coalesce(CAST(year AS VARCHAR), 'nan') "
             "WHEN use_type IS NOT NULL THEN 'USE_REALTY|' || use_type || '|' || "
             "coalesce(CAST(year AS VARCHAR), 'nan') "
             "WHEN type IS NOT NULL AND own_type IS NOT NULL THEN 'OWN_REALTY|' || type "
             "|| '|' || coalesce(CAST(year AS VARCHAR), 'nan') END")
_ORDER = ("coalesce(income_id, -1), coalesce(own_id, -1), coalesce(use_id, -1), "
          "coalesce(car_id, -1)")
LOAD_DATE = "TIMESTAMP '2024-01-01 00:00:00'"


def feeds_cte(where: str = "") -> str:
    """The four feeds, optionally restricted by a condition on their rows."""
    return ",\n".join(f"{alias} AS (SELECT * FROM {table} {where})" for alias, table in
                      (("own_f", "own_realty"), ("use_f", "use_realty"),
                       ("cars_f", "cars"), ("inc_f", "incomes")))


# Owned x used x cars per member, null-safe full outer joins.
ASSETS_BODY = f"""
ou AS (
  SELECT {_keys('o', 'u', _K6)},
         o.own_id, o.type, o.own_type, o.meters, o.country,
         o.published_at AS own_published_at,
         u.use_id, u.use_type, u.use_meters, u.use_country,
         u.published_at AS use_published_at
  FROM own_f o FULL OUTER JOIN use_f u ON {_on('o', 'u', _K6)}
),
ouc AS (
  SELECT {_keys('a', 'c', _K6)},
         a.own_id, a.type, a.own_type, a.meters, a.country, a.own_published_at,
         a.use_id, a.use_type, a.use_meters, a.use_country, a.use_published_at,
         c.car_id, c.car, c.car_brands, c.published_at AS car_published_at
  FROM ou a FULL OUTER JOIN cars_f c ON {_on('a', 'c', _K6)}
)"""

WIDE_BODY = ASSETS_BODY + f""",
wide AS (
  SELECT {_keys('a', 'i', _K5)}, a.family,
         a.own_id, a.type, a.own_type, a.meters, a.country, a.own_published_at,
         a.use_id, a.use_type, a.use_meters, a.use_country, a.use_published_at,
         a.car_id, a.car, a.car_brands, a.car_published_at,
         i.income_id, i.state_agency_short, i.state_agency_full, i.position_category,
         i.position_group, i.gender, i.married, i.children, i.extra, i.coef,
         {', '.join('i.' + m for m in _MEASURES)},
         i.published_at AS income_published_at
  FROM ouc a FULL OUTER JOIN inc_f i ON {_on('a', 'i', _K5)}
)"""

# Wide rows with hashes, then the ten vault tables.
VAULT_BODY = WIDE_BODY + f""",
staged AS (
  SELECT *,
         {_PERSON_BK} AS person_business_key,
         sha256({_PERSON_BK}) AS person_hash,
         {_DECL_BK} AS declaration_business_key,
         sha256({_DECL_BK}) AS declaration_hash,
         {_ASSET_TAG} AS asset_type,
         {_ASSET_BK} AS asset_business_key,
         sha256({_ASSET_BK}) AS asset_hash,
         row_number() OVER (ORDER BY {_ORDER}) AS wide_pos
  FROM wide
),
h_person AS (
  SELECT DISTINCT person_hash, person_business_key, {LOAD_DATE} AS load_date,
         'DECLARATIONS' AS source FROM staged
),
h_declaration AS (
  SELECT DISTINCT declaration_hash, declaration_business_key, {LOAD_DATE} AS load_date,
         'DECLARATIONS' AS source FROM staged
),
h_asset AS (
  SELECT DISTINCT asset_hash, asset_business_key, {LOAD_DATE} AS load_date,
         'DECLARATIONS' AS source FROM staged WHERE asset_hash IS NOT NULL
),
s_person AS (
  SELECT person_hash, name, gender, married, children, position, state_agency_short,
         {LOAD_DATE} AS load_date, 'DECLARATIONS' AS source
  FROM (SELECT *, row_number() OVER (PARTITION BY person_hash ORDER BY wide_pos) AS rn
        FROM staged) WHERE rn = 1
),
s_declaration AS (
  SELECT declaration_hash, {', '.join(_MEASURES)}, extra, coef, state_agency_short, year,
         {LOAD_DATE} AS load_date, 'DECLARATIONS' AS source
  FROM (SELECT *, row_number() OVER (PARTITION BY declaration_hash ORDER BY wide_pos)
        AS rn FROM staged) WHERE rn = 1
),
s_asset_own_realty AS (
  SELECT asset_hash, meters, country, own_type, year,
         {LOAD_DATE} AS load_date, 'DECLARATIONS' AS source
  FROM (SELECT *, row_number() OVER (PARTITION BY asset_hash ORDER BY wide_pos) AS rn
        FROM staged WHERE asset_type = 'OWN_REALTY') WHERE rn = 1
),
s_asset_use_realty AS (
  SELECT asset_hash, use_meters, use_country, use_type, year,
         {LOAD_DATE} AS load_date, 'DECLARATIONS' AS source
  FROM (SELECT *, row_number() OVER (PARTITION BY asset_hash ORDER BY wide_pos) AS rn
        FROM staged WHERE asset_type = 'USE_REALTY') WHERE rn = 1
),
s_asset_car AS (
  SELECT asset_hash, car, car_brands, year,
         {LOAD_DATE} AS load_date, 'DECLARATIONS' AS source
  FROM (SELECT *, row_number() OVER (PARTITION BY asset_hash ORDER BY wide_pos) AS rn
        FROM staged WHERE asset_type = 'CAR') WHERE rn = 1
),
l_person_declaration AS (
  SELECT sha256(person_hash || declaration_hash) AS l_person_declaration_hash,
         person_hash, declaration_hash, {LOAD_DATE} AS load_date,
         'DECLARATIONS' AS source
  FROM (SELECT DISTINCT person_hash, declaration_hash FROM staged)
),
l_declaration_asset AS (
  SELECT sha256(declaration_hash || asset_hash) AS l_declaration_asset_hash,
         declaration_hash, asset_hash, {LOAD_DATE} AS load_date,
         'DECLARATIONS' AS source
  FROM (SELECT DISTINCT declaration_hash, asset_hash FROM staged
        WHERE asset_hash IS NOT NULL)
)"""

_AREA = ("CASE WHEN regexp_full_match({c}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
         "THEN CAST({c} AS DECIMAL(18,4)) ELSE 0 END")

# What each asset adds to a declaration that links it, one row per satellite
# row; a load has one version per key.  The mart adds the sums to the links
# between declarations and persons.
MART_BODY = VAULT_BODY + f""",
contribution AS (
  SELECT asset_hash, {_AREA.format(c='meters')} AS own_area, 0 AS used_area, 1 AS owned, 0 AS cars,
         CAST(coalesce(country NOT IN ('Россия', 'Российская Федерация'), false) AS INT) AS abroad
  FROM s_asset_own_realty
  UNION ALL SELECT asset_hash, 0, {_AREA.format(c='use_meters')}, 0, 0, 0 FROM s_asset_use_realty
  UNION ALL SELECT asset_hash, 0, 0, 0, 1, 0 FROM s_asset_car
),
holdings AS (
  SELECT declaration_hash, sum(own_area) AS own_area, sum(used_area) AS used_area,
         sum(owned) AS owned, sum(cars) AS cars, sum(abroad) AS abroad
  FROM contribution JOIN l_declaration_asset USING (asset_hash) GROUP BY ALL
),
totals AS (
  SELECT declaration_hash, CAST(coalesce(own_area, 0) AS DOUBLE) AS total_own_m2,
         CAST(coalesce(owned, 0) AS BIGINT) AS own_properties_count,
         CAST(coalesce(abroad, 0) AS BIGINT) AS foreign_properties,
         CAST(coalesce(used_area, 0) AS DOUBLE) AS total_use_m2,
         CAST(coalesce(cars, 0) AS BIGINT) AS car_count
  FROM h_declaration LEFT JOIN holdings USING (declaration_hash)
),
mart AS (
  SELECT declaration_hash, person_hash, figures.year, who.name, who.state_agency_short AS ministry,
         who.position, who.gender, who.married, who.children,
         figures.monthly_income_official AS income_official,
         figures.monthly_income_spouse AS income_spouse, figures.monthly_income_child AS income_child,
         total_own_m2, own_properties_count, foreign_properties, total_use_m2, car_count,
         figures.extra, figures.coef,
         CASE WHEN figures.monthly_income_official > 543101 THEN 'high'
              WHEN figures.monthly_income_official > 156730 THEN 'medium' ELSE 'low' END AS income_category,
         hub.load_date AS declaration_load_date
  FROM l_person_declaration
  JOIN totals USING (declaration_hash)
  JOIN h_declaration hub USING (declaration_hash)
  JOIN s_declaration figures USING (declaration_hash)
  JOIN s_person who USING (person_hash)
)"""

ASSETS_CTE = feeds_cte() + "," + ASSETS_BODY
WIDE_CTE = feeds_cte() + "," + WIDE_BODY
VAULT_CTE = feeds_cte() + "," + VAULT_BODY
MART_CTE = feeds_cte() + "," + MART_BODY


def vault_cte_as_of(moment: str, inclusive: bool = True) -> str:
    """The vault's CTEs over feed records published by ``moment`` (SQL literal)."""
    op = "<=" if inclusive else "<"
    return (feeds_cte(f"WHERE published_at IS NOT NULL AND published_at {op} {moment}")
            + "," + VAULT_BODY)


def mart_cte_as_of(moment: str, inclusive: bool = True) -> str:
    """The mart's CTEs over feed records published by ``moment`` (SQL literal)."""
    op = "<=" if inclusive else "<"
    return (feeds_cte(f"WHERE published_at IS NOT NULL AND published_at {op} {moment}")
            + "," + MART_BODY)


_WIDE_COLS = ("year, state_agency, name, position, position_standard, family, own_id, "
              "type, own_type, meters, country, own_published_at, use_id, use_type, "
              "use_meters, use_country, use_published_at, car_id, car, car_brands, "
              "car_published_at, income_id, state_agency_short, state_agency_full, "
              "position_category, position_group, gender, married, children, extra, coef, "
              + ", ".join(_MEASURES) + ", income_published_at")

CONSOLIDATE_FEEDS_SQL = f"WITH {WIDE_CTE} SELECT {_WIDE_COLS} FROM wide"

MERGE_ASSET_FEEDS_SQL = f"""WITH {ASSETS_CTE}
SELECT year, state_agency, name, position, position_standard, family,
       own_id, type, own_type, meters, country, use_id, use_type, use_meters, use_country,
       car_id, car, car_brands FROM ouc"""

DASHBOARD_MART_SQL = f"WITH {MART_CTE} SELECT * FROM mart"

BUILD_VAULT_SQL = f"""WITH {VAULT_CTE}
SELECT 'h_person' AS table_name, count(*) AS row_count FROM h_person
UNION ALL SELECT 'h_declaration', count(*) FROM h_declaration
UNION ALL SELECT 'h_asset', count(*) FROM h_asset
UNION ALL SELECT 's_person', count(*) FROM s_person
UNION ALL SELECT 's_declaration', count(*) FROM s_declaration
UNION ALL SELECT 's_asset_own_realty', count(*) FROM s_asset_own_realty
UNION ALL SELECT 's_asset_use_realty', count(*) FROM s_asset_use_realty
UNION ALL SELECT 's_asset_car', count(*) FROM s_asset_car
UNION ALL SELECT 'l_person_declaration', count(*) FROM l_person_declaration
UNION ALL SELECT 'l_declaration_asset', count(*) FROM l_declaration_asset"""

VAULT_ETL_RUN_SQL = f"""WITH counts AS ({BUILD_VAULT_SQL})
SELECT CASE substr(table_name, 1, 2) WHEN 'h_' THEN 'hub' WHEN 'l_' THEN 'link'
       ELSE 'satellite' END AS layer, table_name, row_count FROM counts"""


def vault_table_sql(table: str) -> str:
    """Rows of one vault table."""
    return f"WITH {VAULT_CTE} SELECT * FROM {table}"


VAULT_H_PERSON_SQL = vault_table_sql("h_person")
VAULT_H_DECLARATION_SQL = vault_table_sql("h_declaration")
VAULT_H_ASSET_SQL = vault_table_sql("h_asset")
VAULT_S_PERSON_SQL = vault_table_sql("s_person")
VAULT_S_DECLARATION_SQL = vault_table_sql("s_declaration")
VAULT_S_ASSET_OWN_REALTY_SQL = vault_table_sql("s_asset_own_realty")
VAULT_S_ASSET_USE_REALTY_SQL = vault_table_sql("s_asset_use_realty")
VAULT_S_ASSET_CAR_SQL = vault_table_sql("s_asset_car")
VAULT_L_PERSON_DECLARATION_SQL = vault_table_sql("l_person_declaration")
VAULT_L_DECLARATION_ASSET_SQL = vault_table_sql("l_declaration_asset")

_AS_OF_2022 = "TIMESTAMP '2022-01-01 00:00:00'"
POINT_IN_TIME_MART_SQL = f"WITH {mart_cte_as_of(_AS_OF_2022)} SELECT * FROM mart"


def _nullif_blank(cols: str) -> str:
    """The wide columns with empty strings read back as NULL."""
    text = {"state_agency", "name", "position", "position_standard", "family", "type",
            "own_type", "meters", "country", "use_type", "use_meters", "use_country", "car",
            "car_brands", "state_agency_short", "state_agency_full", "position_category",
            "position_group", "gender", "married", "extra"}
    return ", ".join(f"nullif({c}, '') AS {c}" if c in text else c
                     for c in (x.strip() for x in cols.split(",")))


# The wide table as it reads back from delimited text: empty strings are NULL.
SINK_CSV_ROUNDTRIP_SQL = f"WITH {WIDE_CTE} SELECT {_nullif_blank(_WIDE_COLS)} FROM wide"


# The serving table: the mart with narrow types and two derived columns.
SERVING_SELECT = """
SELECT declaration_hash, person_hash, CAST(year AS SMALLINT) AS year, name, ministry,
       position, gender, married, CAST(children AS VARCHAR) AS children,
       CAST(income_official AS DOUBLE) AS income_official,
       CAST(income_spouse AS DOUBLE) AS income_spouse,
       CAST(income_child AS DOUBLE) AS income_child, total_own_m2,
       CAST(own_properties_count AS INTEGER) AS own_properties_count,
       CAST(foreign_properties AS INTEGER) AS foreign_properties, total_use_m2,
       CAST(car_count AS INTEGER) AS car_count, extra, CAST(coef AS DOUBLE) AS coef,
       income_category, date_trunc('second', declaration_load_date) AS declaration_load_date,
       CASE WHEN own_properties_count > 0 THEN total_own_m2 / own_properties_count
            ELSE 0.0 END AS avg_property_size,
       CAST(CASE WHEN foreign_properties > 0 THEN 1 ELSE 0 END AS TINYINT)
         AS has_foreign_property
FROM mart"""
SERVING_MART_SQL = f"WITH {MART_CTE} {SERVING_SELECT}"

# The source system's positional declaration-asset pairing.
LEGACY_POSITIONAL_LINKS_SQL = f"""WITH {VAULT_CTE},
d AS (SELECT wide_pos AS position, declaration_hash FROM staged),
a AS (SELECT row_number() OVER (ORDER BY wide_pos) AS position, asset_hash FROM staged
      WHERE asset_hash IS NOT NULL)
SELECT d.position, sha256(d.declaration_hash || a.asset_hash) AS l_declaration_asset_hash,
       d.declaration_hash, a.asset_hash, {LOAD_DATE} AS load_date,
       'DECLARATIONS' AS source
FROM d LEFT JOIN a ON d.position = a.position"""

# Display label of every wide column, the name itself when unlabelled.
DISPLAY_LABELS_SQL = ("WITH cols(ordinal, column_name) AS (VALUES "
                      + ", ".join(f"({i + 1}, '{c.strip()}')"
                                  for i, c in enumerate(_WIDE_COLS.split(",")))
                      + ") SELECT c.ordinal, c.column_name, "
                        "coalesce(l.label, c.column_name) AS display_name "
                        "FROM cols c LEFT JOIN field_labels l "
                        "ON l.column_name = c.column_name")


_IDS = "income_id, own_id, use_id, car_id"
_AUDIT = f"{LOAD_DATE} AS load_date, 'DECLARATIONS' AS source"

STAGE_PERSON_SQL = f"""WITH {VAULT_CTE}
SELECT {_IDS}, name, gender, married, children, position, state_agency_short,
       person_business_key, person_hash, {_AUDIT} FROM staged"""

STAGE_DECLARATION_SQL = f"""WITH {VAULT_CTE}
SELECT {_IDS}, {', '.join(_MEASURES)}, extra, coef, state_agency_short, year,
       declaration_business_key, declaration_hash, {_AUDIT} FROM staged"""

STAGE_ASSETS_SQL = f"""WITH {VAULT_CTE}
SELECT {_IDS}, asset_type, asset_business_key, asset_hash, type, own_type, meters, country,
       use_type, use_meters, use_country, car, car_brands, year, {_AUDIT}
FROM staged WHERE asset_type IS NOT NULL"""

_PERSON_NATURAL_BK = _bk(["name", "state_agency", "gender"], "_")
_DECL_NATURAL_BK = _bk(["name", "state_agency", "year", "family"], "_")

STAGE_PERSON_NATURAL_SQL = f"""WITH {WIDE_CTE}
SELECT {_IDS}, name, state_agency, gender, {_PERSON_NATURAL_BK} AS person_business_key,
       sha256({_PERSON_NATURAL_BK}) AS person_hash, {_AUDIT} FROM wide"""

STAGE_DECLARATION_NATURAL_SQL = f"""WITH {WIDE_CTE}
SELECT {_IDS}, name, state_agency, year, family,
       {_DECL_NATURAL_BK} AS declaration_business_key,
       sha256({_DECL_NATURAL_BK}) AS declaration_hash, {_AUDIT} FROM wide"""
