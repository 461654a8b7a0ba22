"""Reference SQL (DuckDB dialect) for the reports, over the feed views.

Each constant states what the report of the same name returns; the test
suite runs it in DuckDB and compares the rows with the Spark job.
"""

from sparkvault.plans.declarations_sql import MART_CTE, VAULT_CTE, WIDE_CTE, _DECL_BK

_AREA_RE = "'([0-9]+\\.?[0-9]*|\\.[0-9]+)'"


def _area(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, {_AREA_RE}) "
            f"THEN CAST({c} AS DECIMAL(18,4)) ELSE CAST(0 AS DECIMAL(18,4)) END")


_K5 = "year, state_agency, name, position, position_standard"

WIDE_COVERAGE_COUNTS_SQL = f"""WITH {WIDE_CTE}
SELECT count(*) AS wide_rows,
       count(*) FILTER (WHERE car IS NULL AND use_type IS NULL
                        AND (type IS NULL OR own_type IS NULL)) AS untagged_rows,
       count(*) FILTER (WHERE income_id IS NULL) AS no_income_rows,
       count(*) FILTER (WHERE own_id IS NULL AND use_id IS NULL AND car_id IS NULL)
         AS no_asset_record_rows,
       count(*) FILTER (WHERE year IS NULL OR state_agency IS NULL OR name IS NULL
                        OR position IS NULL OR position_standard IS NULL) AS null_key_rows
FROM wide"""

INCOME_QUARTILE_REPORT_SQL = f"""WITH {WIDE_CTE},
q AS (SELECT quantile_cont(CAST(monthly_income_official AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(monthly_income_official AS DOUBLE), 0.5) AS q2,
             quantile_cont(CAST(monthly_income_official AS DOUBLE), 0.75) AS q3
      FROM wide WHERE monthly_income_official IS NOT NULL),
b AS (SELECT 'low' AS band, CAST(NULL AS DOUBLE) AS lower, q1 AS upper, q2 AS median FROM q
      UNION ALL SELECT 'medium', q1, q3, q2 FROM q
      UNION ALL SELECT 'high', q3, CAST(NULL AS DOUBLE), q2 FROM q)
SELECT band, lower, upper, median,
       CASE WHEN lower IS NOT NULL THEN format('{{:,.0f}}', lower) END AS lower_text,
       CASE WHEN upper IS NOT NULL THEN format('{{:,.0f}}', upper) END AS upper_text
FROM b"""

MONTHLY_INCOME_VALUE_COUNTS_SQL = f"""WITH {WIDE_CTE},
c AS (SELECT monthly_income_official AS value, count(*) AS count FROM wide
      WHERE monthly_income_official IS NOT NULL GROUP BY 1)
SELECT value, count, CAST(row_number() OVER (ORDER BY count DESC, value ASC) AS INTEGER)
       AS rank FROM c"""

POSITION_DICTIONARY_SQL = f"""WITH {WIDE_CTE}
SELECT DISTINCT position, position_standard, position_category, position_group,
       concat_ws('|', coalesce(position, 'nan'), coalesce(position_standard, 'nan'),
                 coalesce(position_category, 'nan'), coalesce(position_group, 'nan'))
         AS position_id
FROM wide"""

AGENCY_DICTIONARY_SQL = f"""WITH {WIDE_CTE}
SELECT DISTINCT state_agency, state_agency_short, state_agency_full,
       concat_ws('|', coalesce(state_agency_short, 'nan'), coalesce(state_agency, 'nan'),
                 coalesce(state_agency_full, 'nan')) AS agency_id
FROM wide"""

_ROLE = ("CASE lower(trim(family)) WHEN 'чиновник' THEN 'official' "
         "WHEN 'супруг(a)' THEN 'spouse' WHEN 'супруг(а)' THEN 'spouse' "
         "WHEN 'супруга' THEN 'spouse' WHEN 'ребенок' THEN 'child' "
         "WHEN 'несовершеннолетний ребенок' THEN 'child' END")

FAMILY_ROLES_SQL = f"""
SELECT 'own_realty' AS feed, own_id AS record_id, family, {_ROLE} AS role FROM own_realty
UNION ALL SELECT 'use_realty', use_id, family, {_ROLE} FROM use_realty
UNION ALL SELECT 'cars', car_id, family, {_ROLE} FROM cars"""

LATEST_SATELLITE_ROWS_SQL = f"""
SELECT income_id, {_K5}, published_at FROM (
  SELECT *, max(published_at) OVER (PARTITION BY {_K5}) AS m FROM incomes)
WHERE published_at = m"""

PARSED_AREAS_SQL = f"""
SELECT 'own_realty' AS feed, own_id AS record_id, meters AS area_text,
       {_area('meters')} AS area FROM own_realty
UNION ALL
SELECT 'use_realty', use_id, use_meters, {_area('use_meters')} FROM use_realty"""

FOREIGN_PROPERTY_FLAGS_SQL = """
SELECT own_id, country,
       coalesce(country IS NOT NULL AND country NOT IN ('Россия', 'Российская Федерация'),
                false) AS is_foreign
FROM own_realty"""

FEED_HEADS_SQL = """
SELECT * FROM (
  SELECT 'own_realty' AS feed, CAST(row_number() OVER (ORDER BY own_id) AS INTEGER) AS rank,
         own_id AS record_id, year, state_agency, name FROM own_realty
  UNION ALL SELECT 'use_realty', CAST(row_number() OVER (ORDER BY use_id) AS INTEGER),
         use_id, year, state_agency, name FROM use_realty
  UNION ALL SELECT 'cars', CAST(row_number() OVER (ORDER BY car_id) AS INTEGER),
         car_id, year, state_agency, name FROM cars
  UNION ALL SELECT 'incomes', CAST(row_number() OVER (ORDER BY income_id) AS INTEGER),
         income_id, year, state_agency, name FROM incomes)
WHERE rank <= 5"""


def _dups(feed: str, ident: str, cols: str) -> str:
    return (f"SELECT '{feed}' AS feed, min({ident}) AS first_id, count(*) AS copies, "
            f"min(published_at) AS first_published, max(published_at) AS last_published "
            f"FROM {feed} GROUP BY {cols} HAVING count(*) > 1")


_MEMBER = _K5 + ", family"
_INC_COLS = (_K5 + ", state_agency_short, state_agency_full, position_category, "
             "position_group, gender, married, children, extra, coef, "
             + ", ".join(f"{m}_income_{r}" for m in ("total", "other", "base", "monthly")
                         for r in ("official", "spouse", "child"))
             + ", diff_monthly_income_official, diff_monthly_income_spouse, "
               "diff_monthly_income_child")

DUPLICATE_FEED_RECORDS_SQL = "\nUNION ALL\n".join([
    _dups("own_realty", "own_id", _MEMBER + ", type, own_type, meters, country"),
    _dups("use_realty", "use_id", _MEMBER + ", use_type, use_meters, use_country"),
    _dups("cars", "car_id", _MEMBER + ", car, car_brands"),
    _dups("incomes", "income_id", _INC_COLS),
])

VALIDITY_INTERVALS_SQL = """
SELECT income_id, valid_from, valid_to, valid_to IS NULL AS is_current FROM (
  SELECT a.income_id, a.published_at AS valid_from,
         (SELECT min(b.published_at) FROM incomes b
          WHERE b.name IS NOT DISTINCT FROM a.name
            AND b.state_agency IS NOT DISTINCT FROM a.state_agency
            AND b.year IS NOT DISTINCT FROM a.year
            AND b.published_at > a.published_at) AS valid_to
  FROM incomes a WHERE a.published_at IS NOT NULL)"""


def _late(feed: str) -> str:
    return (f"SELECT '{feed}' AS feed, year, count(*) AS records, "
            f"count(*) FILTER (WHERE published_at IS NULL) AS unpublished, "
            f"count(*) FILTER (WHERE year IS NOT NULL AND published_at >= "
            f"make_timestamp(year + 1, 7, 1, 0, 0, 0)) AS late FROM {feed} GROUP BY year")


LATE_RECORD_COUNTS_SQL = "\nUNION ALL\n".join(
    _late(f) for f in ("own_realty", "use_realty", "cars", "incomes"))

_PAYLOAD = ", ".join([f"{m}_income_{r}" for m in ("total", "other", "base", "monthly")
                      for r in ("official", "spouse", "child")] + ["extra", "coef"])

INCOME_CORRECTIONS_SQL = f"""
WITH g AS (
  SELECT {_K5}, count(*) AS records,
         count(DISTINCT ({_PAYLOAD})) AS versions,
         arg_min(income_id, (published_at IS NULL, published_at, income_id)) AS first_income_id,
         arg_max(income_id, (published_at, income_id))
           FILTER (WHERE published_at IS NOT NULL) AS last_income_id
  FROM incomes GROUP BY {_K5})
SELECT g.{_K5.replace(', ', ', g.')}, records, versions, first_income_id, last_income_id,
       f.monthly_income_official AS first_monthly_official,
       l.monthly_income_official AS last_monthly_official
FROM g JOIN incomes f ON f.income_id = g.first_income_id
LEFT JOIN incomes l ON l.income_id = g.last_income_id
WHERE versions > 1"""

YEAR_OVER_YEAR_INCOME_CHANGE_SQL = """
WITH cur AS (
  SELECT name, state_agency, year,
         arg_max(income_id, (published_at, income_id)) AS income_id
  FROM incomes WHERE name IS NOT NULL AND state_agency IS NOT NULL AND year IS NOT NULL
    AND published_at IS NOT NULL
  GROUP BY name, state_agency, year),
v AS (SELECT c.*, i.monthly_income_official AS m FROM cur c
      JOIN incomes i ON i.income_id = c.income_id)
SELECT a.name, a.state_agency, a.year, a.income_id, b.income_id AS prev_income_id,
       a.m AS monthly_official, b.m AS prev_monthly_official,
       CAST(a.m - b.m AS DECIMAL(19,2)) AS change,
       CASE WHEN b.m > 0 THEN CAST(a.m - b.m AS DOUBLE) / CAST(b.m AS DOUBLE) END
         AS pct_change
FROM v a JOIN v b ON a.name = b.name AND a.state_agency = b.state_agency
  AND a.year = b.year + 1"""

PROPERTY_KIND_AREA_STATS_SQL = f"""
SELECT type, count(*) AS records,
       count(*) FILTER (WHERE regexp_full_match(meters, {_AREA_RE})) AS readable,
       CAST(coalesce(sum({_area('meters')}), 0) AS DECIMAL(28,4)) AS total_area,
       CASE WHEN count(*) FILTER (WHERE regexp_full_match(meters, {_AREA_RE})) > 0
            THEN CAST(sum({_area('meters')}) AS DOUBLE)
                 / count(*) FILTER (WHERE regexp_full_match(meters, {_AREA_RE})) END
         AS mean_area
FROM own_realty GROUP BY type"""

AGENCY_NAME_VARIANTS_SQL = """
SELECT state_agency, count(DISTINCT state_agency_short) AS short_names,
       count(DISTINCT state_agency_full) AS full_names
FROM incomes WHERE state_agency IS NOT NULL GROUP BY state_agency
HAVING count(DISTINCT state_agency_short) > 1 OR count(DISTINCT state_agency_full) > 1"""

# --- over the vault and the mart ---------------------------------------------------

DECLARATION_ASSET_TOTALS_SQL = f"WITH {MART_CTE} SELECT * FROM totals"

SPLIT_ASSET_KEY_SQL = f"""WITH {VAULT_CTE}
SELECT asset_hash,
       split_part(asset_business_key, '|', 1) AS asset_type,
       substr(asset_business_key, strpos(asset_business_key, '|') + 1,
              length(asset_business_key) - strpos(asset_business_key, '|')
              - strpos(reverse(asset_business_key), '|')) AS descriptor,
       reverse(split_part(reverse(asset_business_key), '|', 1)) AS year_text
FROM h_asset"""

CHECK_NOT_NULL_SQL = f"""WITH {VAULT_CTE}
SELECT 'h_person' AS table_name, 'person_hash' AS column_name,
       count(*) FILTER (WHERE person_hash IS NULL) AS null_count FROM h_person
UNION ALL SELECT 'h_declaration', 'declaration_hash',
       count(*) FILTER (WHERE declaration_hash IS NULL) FROM h_declaration
UNION ALL SELECT 'h_asset', 'asset_hash', count(*) FILTER (WHERE asset_hash IS NULL)
  FROM h_asset
UNION ALL SELECT 's_person', 'person_hash', count(*) FILTER (WHERE person_hash IS NULL)
  FROM s_person
UNION ALL SELECT 's_declaration', 'declaration_hash',
       count(*) FILTER (WHERE declaration_hash IS NULL) FROM s_declaration
UNION ALL SELECT 's_asset_own_realty', 'asset_hash',
       count(*) FILTER (WHERE asset_hash IS NULL) FROM s_asset_own_realty
UNION ALL SELECT 's_asset_use_realty', 'asset_hash',
       count(*) FILTER (WHERE asset_hash IS NULL) FROM s_asset_use_realty
UNION ALL SELECT 's_asset_car', 'asset_hash', count(*) FILTER (WHERE asset_hash IS NULL)
  FROM s_asset_car
UNION ALL SELECT 'l_person_declaration', 'l_person_declaration_hash',
       count(*) FILTER (WHERE l_person_declaration_hash IS NULL) FROM l_person_declaration
UNION ALL SELECT 'l_person_declaration', 'person_hash',
       count(*) FILTER (WHERE person_hash IS NULL) FROM l_person_declaration
UNION ALL SELECT 'l_person_declaration', 'declaration_hash',
       count(*) FILTER (WHERE declaration_hash IS NULL) FROM l_person_declaration
UNION ALL SELECT 'l_declaration_asset', 'l_declaration_asset_hash',
       count(*) FILTER (WHERE l_declaration_asset_hash IS NULL) FROM l_declaration_asset
UNION ALL SELECT 'l_declaration_asset', 'declaration_hash',
       count(*) FILTER (WHERE declaration_hash IS NULL) FROM l_declaration_asset
UNION ALL SELECT 'l_declaration_asset', 'asset_hash',
       count(*) FILTER (WHERE asset_hash IS NULL) FROM l_declaration_asset"""

ASSET_KEY_SKEW_SQL = f"""WITH {VAULT_CTE},
n AS (SELECT asset_hash, count(*) AS c FROM l_declaration_asset GROUP BY asset_hash),
tot AS (SELECT count(*) AS t FROM l_declaration_asset)
SELECT h.asset_hash, h.asset_business_key, coalesce(n.c, 0) AS declarations,
       CASE WHEN tot.t > 0 THEN coalesce(n.c, 0) / tot.t ELSE 0.0 END AS share
FROM h_asset h LEFT JOIN n ON h.asset_hash = n.asset_hash, tot"""

PERSON_KEY_FRAGMENTATION_SQL = f"""WITH {VAULT_CTE}
SELECT name, state_agency, gender, count(DISTINCT person_hash) AS person_keys,
       count(DISTINCT year) AS years
FROM staged GROUP BY name, state_agency, gender HAVING count(DISTINCT person_hash) > 1"""

INCOME_BAND_COUNTS_SQL = f"""WITH {MART_CTE}
SELECT year, ministry, income_category, count(*) AS rows,
       count(DISTINCT person_hash) AS persons
FROM mart GROUP BY year, ministry, income_category"""

AGENCY_ASSET_SUMMARY_SQL = f"""WITH {MART_CTE}
SELECT ministry, year, count(*) AS declarations, sum(total_own_m2) AS total_own_m2,
       sum(own_properties_count) AS own_properties,
       sum(foreign_properties) AS foreign_properties, sum(total_use_m2) AS total_use_m2,
       sum(car_count) AS cars, avg(CAST(income_official AS DOUBLE)) AS mean_income_official
FROM mart GROUP BY ministry, year"""

FOREIGN_PROPERTY_SHARE_SQL = f"""WITH {MART_CTE}
SELECT ministry, count(*) AS rows, count(*) FILTER (WHERE foreign_properties > 0)
       AS with_foreign,
       count(*) FILTER (WHERE foreign_properties > 0) / count(*) AS share
FROM mart GROUP BY ministry"""

INCOME_QUARTILES_BY_MINISTRY_YEAR_SQL = f"""WITH {MART_CTE}
SELECT ministry, year, count(income_official) AS incomes,
       quantile_cont(CAST(income_official AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(income_official AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(income_official AS DOUBLE), 0.75) AS q3
FROM mart GROUP BY ministry, year"""

TOP_EARNERS_PER_MINISTRY_SQL = f"""WITH {MART_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY ministry, year
        ORDER BY income_official DESC, declaration_hash, person_hash) AS rn
      FROM mart WHERE income_official IS NOT NULL)
SELECT ministry, year, CAST(rn AS INTEGER) AS rank, declaration_hash, person_hash, name,
       income_official
FROM r WHERE rn <= 10"""

INCOME_BANDS_BY_GROUP_SQL = f"""WITH {MART_CTE},
q AS (SELECT ministry, year,
             quantile_cont(CAST(income_official AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(income_official AS DOUBLE), 0.75) AS q3
      FROM mart GROUP BY ministry, year)
SELECT m.declaration_hash, m.person_hash, m.ministry, m.year, m.income_official,
       q.q1, q.q3,
       CASE WHEN q.q3 IS NULL THEN 'low'
            WHEN m.income_official > q.q3 THEN 'high'
            WHEN m.income_official > q.q1 THEN 'medium' ELSE 'low' END AS group_band
FROM mart m LEFT JOIN q ON m.ministry IS NOT DISTINCT FROM q.ministry
  AND m.year IS NOT DISTINCT FROM q.year"""

PUBLICATION_STREAM_COUNTS_SQL = """
SELECT feed, state_agency, CAST(date_trunc('month', published_at) AS DATE) AS month,
       count(*) AS records
FROM (SELECT 'own_realty' AS feed, state_agency, published_at FROM own_realty
      UNION ALL SELECT 'use_realty', state_agency, published_at FROM use_realty
      UNION ALL SELECT 'cars', state_agency, published_at FROM cars
      UNION ALL SELECT 'incomes', state_agency, published_at FROM incomes)
WHERE published_at IS NOT NULL
GROUP BY 1, 2, 3"""

_PAYLOAD_STRUCT = "struct_pack(" + ", ".join(
    f"{c} := {c}" for c in [f"{m}_income_{r}" for m in ("total", "other", "base", "monthly")
                            for r in ("official", "spouse", "child")]
    + ["extra", "coef", "state_agency_short", "year"]) + ")"

DECLARATION_SATELLITE_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, {_PAYLOAD_STRUCT} AS payload,
         lag({_PAYLOAD_STRUCT}) OVER w AS prev, row_number() OVER w AS rn
  FROM incomes WHERE published_at IS NOT NULL
  WINDOW w AS (PARTITION BY name, state_agency, year ORDER BY published_at, income_id))
SELECT income_id, name, state_agency, year, published_at AS load_date,
       sha256({_DECL_BK}) AS declaration_hash
FROM r WHERE rn = 1 OR prev IS DISTINCT FROM payload"""

# Every asset record by what became of it: loaded, incomplete or hidden.
RECONCILE_VAULT_WITH_FEEDS_SQL = f"""WITH {VAULT_CTE},
records AS (
  SELECT 'own_realty' AS feed, year, type IS NULL OR own_type IS NULL AS lacking,
         own_id IN (SELECT own_id FROM staged WHERE asset_type = 'OWN_REALTY' AND own_id IS NOT NULL) AS found FROM own_realty
  UNION ALL SELECT 'use_realty', year, use_type IS NULL,
         use_id IN (SELECT use_id FROM staged WHERE asset_type = 'USE_REALTY' AND use_id IS NOT NULL) FROM use_realty
  UNION ALL SELECT 'cars', year, car IS NULL,
         car_id IN (SELECT car_id FROM staged WHERE asset_type = 'CAR' AND car_id IS NOT NULL) FROM cars)
SELECT feed, year, count(*) AS records, count(*) FILTER (found) AS loaded,
       count(*) FILTER (NOT found AND lacking) AS incomplete, count(*) FILTER (NOT found AND NOT lacking) AS hidden
FROM records GROUP BY feed, year"""
