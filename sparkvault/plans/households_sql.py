"""Reference SQL (DuckDB dialect) for the jobs that follow officials and households."""

from sparkvault.plans.declarations_sql import _AREA

_BLANK = "[ \\t\\r\\n\\x{00A0}]+"

_NAMES = f"""
all_records AS (
  SELECT state_agency, name, year FROM own_realty UNION ALL SELECT state_agency, name, year FROM use_realty
  UNION ALL SELECT state_agency, name, year FROM cars UNION ALL SELECT state_agency, name, year FROM incomes),
spelled AS (
  SELECT state_agency, name, trim(regexp_replace(lower(name), '{_BLANK}', ' ', 'g')) AS clean,
         count(*) AS records, min(year) AS first_year, max(year) AS last_year
  FROM all_records WHERE name IS NOT NULL GROUP BY state_agency, name),
full_names AS (SELECT DISTINCT state_agency, clean, string_split(clean, ' ') AS w FROM spelled
               WHERE regexp_full_match(clean, '[^ .]+ [^ .]+ [^ .]+')),
short_names AS (SELECT DISTINCT state_agency, clean, regexp_extract_all(clean, '(\\pL)\\.', 1) AS i,
                       string_split(clean, ' ')[1] AS surname
                FROM spelled WHERE regexp_full_match(clean, '[^ ]+ \\pL\\. ?\\pL\\.')),
fits AS (SELECT s.state_agency, s.clean, min(f.clean) AS official
         FROM short_names s JOIN full_names f ON s.state_agency IS NOT DISTINCT FROM f.state_agency
          AND f.w[1] = s.surname AND starts_with(f.w[2], s.i[-2]) AND starts_with(f.w[3], s.i[-1])
         GROUP BY s.state_agency, s.clean HAVING count(*) = 1),
officials AS (
  SELECT s.state_agency, s.name, coalesce(f.official, s.clean) AS official, s.records, s.first_year, s.last_year
  FROM spelled s LEFT JOIN fits f ON s.state_agency IS NOT DISTINCT FROM f.state_agency AND s.clean = f.clean)"""

RESOLVE_OFFICIALS_SQL = f"WITH {_NAMES} SELECT * FROM officials"

_ROLE = """CASE WHEN r = 'чиновник' THEN 'official' WHEN r IN ('супруг(a)', 'супруг(а)', 'супруга') THEN 'spouse'
           WHEN r IN ('ребенок', 'несовершеннолетний ребенок') THEN 'child' END"""


def _of_household(feed: str) -> str:
    return (f"(SELECT t.*, o.official FROM {feed} t JOIN officials o "
            "ON t.state_agency = o.state_agency AND t.name = o.name WHERE t.year IS NOT NULL)")


def _changes(held: str, kind: str) -> str:
    """Numbers of a kind of item held, acquired and given up, by comparing sets of two years."""
    own = f"(SELECT count(*) FROM {held} h WHERE (h.state_agency, h.official, h.year) = (y.state_agency, y.official, y.{{}})"
    missing = f" AND NOT EXISTS (FROM {held} g WHERE (g.state_agency, g.official, g.year) = (h.state_agency, h.official, y.{{}}) AND g.item = h.item)"
    return (f"{own.format('year')}) AS {kind}, "
            f"CASE WHEN prev_year IS NOT NULL THEN {own.format('year')}{missing.format('prev_year')}) END AS {kind}_acquired, "
            f"CASE WHEN prev_year IS NOT NULL THEN {own.format('prev_year')}{missing.format('year')}) END AS {kind}_given_up")


HOUSEHOLD_ASSET_CHANGES_SQL = f"""WITH {_NAMES},
years AS (
  SELECT *, lag(year) OVER (PARTITION BY state_agency, official ORDER BY year) AS prev_year
  FROM (SELECT DISTINCT r.state_agency, o.official, r.year FROM all_records r
        JOIN officials o ON r.state_agency = o.state_agency AND r.name = o.name WHERE r.year IS NOT NULL)),
realty AS (
  SELECT DISTINCT state_agency, official, year, meters,
         to_json([{_ROLE}, type, own_type, meters, country])::VARCHAR AS item
  FROM (SELECT *, regexp_replace(lower(family), '^\\s+|\\s+$', '', 'g') AS r FROM {_of_household('own_realty')})),
vehicles AS (
  SELECT DISTINCT state_agency, official, year, to_json([{_ROLE}, car])::VARCHAR AS item
  FROM (SELECT *, regexp_replace(lower(family), '^\\s+|\\s+$', '', 'g') AS r FROM {_of_household('cars')})),
latest AS (
  SELECT state_agency, official, year,
         CASE WHEN coalesce(total_income_official, total_income_spouse, total_income_child) IS NOT NULL
              THEN coalesce(total_income_official, 0) + coalesce(total_income_spouse, 0) + coalesce(total_income_child, 0) END AS income
  FROM {_of_household('incomes')}
  QUALIFY row_number() OVER (PARTITION BY state_agency, official, year ORDER BY published_at DESC NULLS LAST, income_id DESC) = 1),
counted AS (SELECT y.*, {_changes('realty', 'properties')}, {_changes('vehicles', 'cars')} FROM years y),
areas AS (SELECT state_agency, official, year, sum({_AREA.format(c='meters')}) AS m2 FROM realty GROUP BY ALL)
SELECT state_agency, official, year, prev_year, properties, coalesce(m2, 0) AS owned_m2, properties_acquired,
       properties_given_up, cars, cars_acquired, cars_given_up, income AS household_income
FROM counted LEFT JOIN areas USING (state_agency, official, year) LEFT JOIN latest USING (state_agency, official, year)"""
