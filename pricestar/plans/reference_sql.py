"""Reference SQL for DuckDB: what the ready-made jobs return, stated as plain SQL.

Each constant computes one job's result over the stored tables registered as
views under their own names (``price_reports``, ``dim_date``, ...).  The tests
run them in DuckDB and compare the rows with the Spark jobs.  They are written
for clarity, not speed: windows over whole tables are fine here.

DuckDB differences handled below: regular expressions need the ``'g'`` flag to
replace every match, ``\\s`` is ASCII-only so the whitespace class is spelled
out, and a double is cast to a decimal through its text so that ``1.005``
rounds to ``1.01`` as in Spark.
"""

from pricestar.model import FEED_COLUMNS, MISSING_TOKENS

# Python's whitespace (str.isspace), spelled out for RE2.
_WS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_FIELDS = ", ".join(FEED_COLUMNS)


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


_ANY_MISSING = " OR ".join(_missing(c) for c in FEED_COLUMNS)
_CLEAN_COMMODITY = (f"regexp_replace(regexp_replace(commodity, '{_WS}*Kenya{_WS}*', '', 'g'), "
                    f"'^{_WS}+|{_WS}+$', '', 'g')")
_DATE_RE = r"\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?"
_DAY = (f"CASE WHEN regexp_full_match(date, '{_DATE_RE}') "
        f"THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END")
_KES = "TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2))"
_USD = "TRY_CAST(CAST(usdprice AS VARCHAR) AS DECIMAL(10,4))"

# Feed rows after the tag line, complete rows, cleaned rows, and the staging
# table with each row's first appearance.
_STAGING = f"""
raw AS (SELECT * FROM price_reports WHERE line_no <> 2),
complete AS (SELECT * FROM raw WHERE NOT ({_ANY_MISSING})),
cleaned AS (
  SELECT source_file, line_no, date, admin1, admin2, market, market_id, latitude, longitude,
         category, {_CLEAN_COMMODITY} AS commodity, commodity_id, unit, priceflag, pricetype,
         currency, CAST(price AS DOUBLE) AS price, CAST(usdprice AS DOUBLE) AS usdprice
  FROM complete),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_FIELDS} ORDER BY source_file, line_no) AS _rn
  FROM cleaned),
staged AS (SELECT * EXCLUDE (_rn) FROM ranked WHERE _rn = 1),
keyed AS (
  SELECT *, {_DAY} AS date_value, commodity AS commodity_name, pricetype AS market_type
  FROM staged)"""

_VIEW = """
view AS (
  SELECT d.date_value, l.region, l.admin1, l.admin2, l.market, c.category, c.commodity_name,
         c.unit, mt.market_type, f.price_kes, f.price_usd
  FROM fact_food_prices f
  JOIN dim_date d ON f.date_id = d.date_id
  JOIN dim_location l ON f.location_id = l.location_id
  JOIN dim_commodity c ON f.commodity_id = c.commodity_id
  JOIN dim_market_type mt ON f.market_type_id = mt.market_type_id)"""

EXTRACT_AND_CLEAN_FEED_SQL = f"WITH {_STAGING} SELECT {_FIELDS} FROM staged"

INCOMPLETE_FEED_ROWS_SQL = f"""
SELECT source_file, line_no, missing_columns FROM (
  SELECT source_file, line_no,
         list_filter([{", ".join(f"CASE WHEN {_missing(c)} THEN '{c}' END" for c in FEED_COLUMNS)}],
                     lambda x: x IS NOT NULL) AS missing_columns
  FROM price_reports WHERE line_no <> 2)
WHERE len(missing_columns) > 0"""

DUPLICATE_FEED_ROWS_SQL = f"""
WITH {_STAGING},
kept AS (
  SELECT source_file, line_no,
         first_value(source_file) OVER w AS kept_source_file,
         first_value(line_no) OVER w AS kept_line_no
  FROM cleaned
  WINDOW w AS (PARTITION BY {_FIELDS} ORDER BY source_file, line_no))
SELECT * FROM kept WHERE source_file <> kept_source_file OR line_no <> kept_line_no"""

COMMODITY_NAME_CHANGES_SQL = f"""
WITH {_STAGING}
SELECT commodity AS raw_commodity,
       regexp_replace(regexp_replace(commodity, '{_WS}*Kenya{_WS}*', '', 'g'),
                      '^{_WS}+|{_WS}+$', '', 'g') AS clean_commodity,
       count(*) AS row_count
FROM complete GROUP BY commodity HAVING raw_commodity <> clean_commodity"""

FEED_FIELD_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IN ({_TOKENS})) AS token_count FROM price_reports WHERE line_no <> 2"
    for c in FEED_COLUMNS)

PREVIEW_ROWS_SQL = f"""
WITH {_STAGING}
SELECT CAST(row_number() OVER (ORDER BY {_FIELDS}) AS INTEGER) AS position, {_FIELDS}
FROM staged ORDER BY {_FIELDS} LIMIT 5"""

FEED_FILE_PROFILE_SQL = f"""
SELECT source_file, count(*) AS rows, count({_DAY}) AS dated_rows,
       min({_DAY}) AS earliest_date, max({_DAY}) AS latest_date,
       count(DISTINCT {_DAY}) AS distinct_dates
FROM price_reports WHERE line_no <> 2 GROUP BY source_file"""

CHECK_REQUIRED_COLUMNS_SQL = """
WITH required(column_name, ord) AS (VALUES ('date', 1), ('admin1', 2), ('admin2', 3), ('market', 4),
  ('category', 5), ('commodity', 6), ('unit', 7), ('pricetype', 8), ('price', 9), ('usdprice', 10)),
present AS (SELECT trim(column_name) AS column_name FROM (DESCRIBE price_reports))
SELECT column_name, column_name IN (SELECT column_name FROM present) AS present FROM required"""

INVALID_DATE_ROWS_SQL = f"WITH {_STAGING} SELECT {_FIELDS} FROM keyed WHERE date_value IS NULL"

INVALID_PRICE_ROWS_SQL = f"""
WITH {_STAGING} SELECT {_FIELDS} FROM staged WHERE {_KES} IS NULL OR {_USD} IS NULL"""

VALIDATE_FEED_BATCH_SQL = f"""
WITH {_STAGING},
counts AS (
  SELECT (SELECT count(*) FROM raw) AS rows_read, (SELECT count(*) FROM complete) AS rows_complete,
         (SELECT count(*) FROM staged) AS rows_staged,
         (SELECT count(*) FROM keyed WHERE date_value IS NULL) AS invalid_dates,
         (SELECT count(*) FROM staged WHERE {_KES} IS NULL OR {_USD} IS NULL) AS invalid_prices),
checks AS (
  SELECT 'required_columns' AS check_name, 0 AS failures, true AS blocks FROM counts
  UNION ALL SELECT 'invalid_dates', invalid_dates, true FROM counts
  UNION ALL SELECT 'invalid_prices', invalid_prices, true FROM counts
  UNION ALL SELECT 'incomplete_rows', rows_read - rows_complete, false FROM counts
  UNION ALL SELECT 'repeated_rows', rows_complete - rows_staged, false FROM counts)
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed, blocks FROM checks"""

# Distinct batch keys per dimension and the stored members that share them.
_COVERAGE = f"""
WITH {_STAGING}
SELECT 'date' AS dimension, count(*) AS batch_keys,
       count(*) FILTER (WHERE date_value IN (SELECT date_value FROM dim_date)) AS matched_keys
FROM (SELECT DISTINCT date_value FROM keyed)
UNION ALL
SELECT 'location', count(*), count(*) FILTER (WHERE EXISTS (
  SELECT 1 FROM dim_location l WHERE l.admin1 = k.admin1 AND l.admin2 = k.admin2 AND l.market = k.market))
FROM (SELECT DISTINCT admin1, admin2, market FROM keyed) k
UNION ALL
SELECT 'commodity', count(*), count(*) FILTER (WHERE EXISTS (
  SELECT 1 FROM dim_commodity c WHERE c.category = k.category AND c.commodity_name = k.commodity_name
  AND c.unit = k.unit))
FROM (SELECT DISTINCT category, commodity_name, unit FROM keyed) k
UNION ALL
SELECT 'market_type', count(*), count(*) FILTER (WHERE market_type IN (SELECT market_type FROM dim_market_type))
FROM (SELECT DISTINCT market_type FROM keyed)"""
CHECK_KEY_COVERAGE_SQL = _COVERAGE

# Staged rows joined to the stored dimensions with left joins, fan-out kept.
_LOOKED_UP = f"""
{_STAGING},
looked AS (
  SELECT k.*, d.date_id, l.location_id, c.commodity_id AS dim_commodity_id, mt.market_type_id
  FROM keyed k
  LEFT JOIN dim_date d ON k.date_value = d.date_value
  LEFT JOIN dim_location l ON k.admin1 = l.admin1 AND k.admin2 = l.admin2 AND k.market = l.market
  LEFT JOIN dim_commodity c ON k.category = c.category AND k.commodity_name = c.commodity_name
    AND k.unit = c.unit
  LEFT JOIN dim_market_type mt ON k.market_type = mt.market_type)"""

CHECK_JOIN_CARDINALITY_SQL = f"""
WITH {_STAGING},
s1 AS (SELECT k.* FROM keyed k LEFT JOIN dim_date d ON k.date_value = d.date_value),
s2 AS (SELECT s1.* FROM s1 LEFT JOIN dim_location l
       ON s1.admin1 = l.admin1 AND s1.admin2 = l.admin2 AND s1.market = l.market),
s3 AS (SELECT s2.* FROM s2 LEFT JOIN dim_commodity c
       ON s2.category = c.category AND s2.commodity_name = c.commodity_name AND s2.unit = c.unit),
s4 AS (SELECT s3.* FROM s3 LEFT JOIN dim_market_type mt ON s3.market_type = mt.market_type)
SELECT 'staged' AS stage, count(*) AS rows FROM staged
UNION ALL SELECT 'after_date', count(*) FROM s1
UNION ALL SELECT 'after_location', count(*) FROM s2
UNION ALL SELECT 'after_commodity', count(*) FROM s3
UNION ALL SELECT 'after_market_type', count(*) FROM s4"""

NULL_KEY_COUNTS_SQL = f"""
WITH {_LOOKED_UP}
SELECT 'date_id' AS key_column, count(*) FILTER (WHERE date_id IS NULL) AS null_count FROM looked
UNION ALL SELECT 'location_id', count(*) FILTER (WHERE location_id IS NULL) FROM looked
UNION ALL SELECT 'commodity_id', count(*) FILTER (WHERE dim_commodity_id IS NULL) FROM looked
UNION ALL SELECT 'market_type_id', count(*) FILTER (WHERE market_type_id IS NULL) FROM looked"""

MATCH_DIMENSION_KEYS_SQL = f"""
WITH {_STAGING}
SELECT DISTINCT k.category, k.commodity_name, k.unit FROM keyed k
WHERE EXISTS (SELECT 1 FROM dim_commodity c WHERE c.category = k.category
              AND c.commodity_name = k.commodity_name AND c.unit = k.unit)"""

UNRESOLVED_FEED_KEYS_SQL = f"""
WITH {_STAGING},
flags AS (
  SELECT {_FIELDS}, list_filter([
    CASE WHEN NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_value = k.date_value) THEN 'date' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM dim_location l WHERE l.admin1 = k.admin1 AND l.admin2 = k.admin2
                          AND l.market = k.market) THEN 'location' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM dim_commodity c WHERE c.category = k.category
                          AND c.commodity_name = k.commodity_name AND c.unit = k.unit) THEN 'commodity' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM dim_market_type m WHERE m.market_type = k.market_type)
         THEN 'market_type' END], lambda x: x IS NOT NULL) AS missing_keys
  FROM keyed k)
SELECT * FROM flags WHERE len(missing_keys) > 0"""

_GRAINS = "date_value, admin1, admin2, market, category, commodity_name, unit, market_type"

GRAIN_PRICE_CONFLICTS_SQL = f"""
WITH {_STAGING}
SELECT {_GRAINS}, count(*) AS staged_rows,
       list_sort(list_distinct(list({_KES}))) AS price_kes_values
FROM keyed GROUP BY {_GRAINS} HAVING count(*) >= 2"""

IGNORED_PRICE_REVISIONS_SQL = f"""
WITH {_STAGING}, {_VIEW.strip()},
batch AS (SELECT DISTINCT {_GRAINS}, {_KES} AS price_kes FROM keyed),
stored AS (SELECT {_GRAINS}, list_sort(list_distinct(list(price_kes))) AS stored_price_kes
           FROM view GROUP BY {_GRAINS})
SELECT b.*, s.stored_price_kes FROM batch b JOIN stored s USING ({_GRAINS})
WHERE NOT list_contains(s.stored_price_kes, b.price_kes)"""

APPROX_DISTINCT_BATCH_KEYS_SQL = f"""
WITH {_STAGING}
SELECT 'date' AS dimension, count(DISTINCT date_value) AS approx_keys FROM keyed
UNION ALL SELECT 'location', count(*) FROM (SELECT DISTINCT admin1, admin2, market FROM keyed)
UNION ALL SELECT 'commodity', count(*) FROM (SELECT DISTINCT category, commodity_name, unit FROM keyed)
UNION ALL SELECT 'market_type', count(DISTINCT market_type) FROM keyed"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'dim_date' AS table_name, [strftime(date_value, '%Y-%m-%d')] AS natural_key,
       list_sort(list(date_id)) AS ids, count(*) AS row_count
FROM dim_date GROUP BY date_value HAVING count(*) > 1
UNION ALL
SELECT 'dim_location', [admin1, admin2, market], list_sort(list(location_id)), count(*)
FROM dim_location GROUP BY admin1, admin2, market HAVING count(*) > 1
UNION ALL
SELECT 'dim_commodity', [category, commodity_name, unit], list_sort(list(commodity_id)), count(*)
FROM dim_commodity GROUP BY category, commodity_name, unit HAVING count(*) > 1
UNION ALL
SELECT 'dim_market_type', [market_type], list_sort(list(market_type_id)), count(*)
FROM dim_market_type GROUP BY market_type HAVING count(*) > 1"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT fact_id, 'date_id' AS column_name, date_id AS missing_id FROM fact_food_prices
WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date)
UNION ALL SELECT fact_id, 'location_id', location_id FROM fact_food_prices
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM dim_location)
UNION ALL SELECT fact_id, 'commodity_id', commodity_id FROM fact_food_prices
WHERE commodity_id IS NOT NULL AND commodity_id NOT IN (SELECT commodity_id FROM dim_commodity)
UNION ALL SELECT fact_id, 'market_type_id', market_type_id FROM fact_food_prices
WHERE market_type_id IS NOT NULL AND market_type_id NOT IN (SELECT market_type_id FROM dim_market_type)"""

STORED_GRAIN_REPEATS_SQL = """
SELECT date_id, location_id, commodity_id, market_type_id, count(*) AS facts,
       count(DISTINCT (price_kes, price_usd)) AS distinct_prices
FROM fact_food_prices GROUP BY date_id, location_id, commodity_id, market_type_id
HAVING count(*) >= 2"""

EXACT_DUPLICATE_FACTS_SQL = """
SELECT date_id, location_id, commodity_id, market_type_id, price_kes, price_usd,
       list_sort(list(fact_id)) AS fact_ids
FROM fact_food_prices GROUP BY date_id, location_id, commodity_id, market_type_id, price_kes, price_usd
HAVING count(*) >= 2"""

STAR_VIEW_SQL = f"WITH {_VIEW.strip()} SELECT * FROM view"
MATERIALIZE_STAR_VIEW_SQL = STAR_VIEW_SQL

FILTER_BY_REGION_SQL = f"""
WITH {_VIEW.strip()},
pick AS (SELECT region FROM dim_location WHERE region IS NOT NULL
         GROUP BY region ORDER BY count(*) DESC, region LIMIT 1)
SELECT * FROM view WHERE region = (SELECT region FROM pick)"""

FILTER_BY_REGION_FILLED_SQL = f"""
WITH {_VIEW.strip()}
SELECT date_value, coalesce(region, admin1) AS region, admin1, admin2, market, category,
       commodity_name, unit, market_type, price_kes, price_usd
FROM view WHERE coalesce(region, admin1) = (SELECT admin1 FROM dim_location WHERE location_id = 1)"""

AVG_PRICE_BY_COMMODITY_SQL = f"""
WITH {_VIEW.strip()}
SELECT commodity_name, CAST(round(avg(price_kes), 6) AS DECIMAL(14,6)) AS avg_price_kes
FROM view GROUP BY commodity_name"""

AVG_PRICE_BY_COMMODITY_UNIT_MARKET_TYPE_SQL = f"""
WITH {_VIEW.strip()}
SELECT commodity_name, unit, market_type,
       CAST(round(avg(price_kes), 6) AS DECIMAL(14,6)) AS avg_price_kes,
       CAST(round(avg(price_usd), 8) AS DECIMAL(14,8)) AS avg_price_usd, count(*) AS observations
FROM view GROUP BY commodity_name, unit, market_type"""

AVG_PRICE_BY_REGION_COMMODITY_SQL = f"""
WITH {_VIEW.strip()}
SELECT coalesce(region, admin1) AS region, commodity_name, unit,
       CAST(round(avg(price_kes), 6) AS DECIMAL(14,6)) AS avg_price_kes, count(*) AS observations
FROM view GROUP BY coalesce(region, admin1), commodity_name, unit"""

MONTHLY_AVG_PRICE_BY_COMMODITY_SQL = f"""
WITH {_VIEW.strip()}
SELECT CAST(year(date_value) AS INTEGER) AS year, CAST(month(date_value) AS INTEGER) AS month,
       commodity_name, unit, market_type,
       CAST(round(avg(price_kes), 6) AS DECIMAL(14,6)) AS avg_price_kes,
       CAST(round(avg(price_usd), 8) AS DECIMAL(14,8)) AS avg_price_usd, count(*) AS observations
FROM view GROUP BY ALL"""

COMMODITY_PRICE_YOY_CHANGE_SQL = f"""
WITH {_VIEW.strip()},
m AS (SELECT commodity_name, unit, market_type, CAST(year(date_value) AS INTEGER) AS year,
             CAST(month(date_value) AS INTEGER) AS month,
             sum(price_kes) AS s, count(*) AS n FROM view GROUP BY ALL)
SELECT cur.commodity_name, cur.unit, cur.market_type, cur.year, cur.month,
       CAST(round(cur.s / cur.n, 6) AS DECIMAL(14,6)) AS avg_price_kes,
       CAST(round(prev.s / prev.n, 6) AS DECIMAL(14,6)) AS prev_avg_price_kes,
       CASE WHEN prev.s <> 0 THEN 100.0 * CAST(cur.s * prev.n - prev.s * cur.n AS DOUBLE)
            / CAST(prev.s * cur.n AS DOUBLE) END AS pct_change
FROM m cur JOIN m prev ON cur.commodity_name = prev.commodity_name AND cur.unit = prev.unit
  AND cur.market_type = prev.market_type AND cur.month = prev.month AND cur.year = prev.year + 1"""

MARKET_MONTH_COVERAGE_SQL = f"""
WITH {_VIEW.strip()}
SELECT admin1, admin2, market, CAST(year(date_value) AS INTEGER) AS year,
       CAST(month(date_value) AS INTEGER) AS month, count(*) AS observations,
       count(DISTINCT (category, commodity_name, unit)) AS commodities
FROM view GROUP BY ALL"""

APPROX_MARKETS_PER_COMMODITY_SQL = f"""
WITH {_VIEW.strip()}
SELECT commodity_name, count(DISTINCT (admin1, admin2, market)) AS approx_markets
FROM view GROUP BY commodity_name"""


STALE_MARKETS_SQL = f"""
WITH {_VIEW.strip()},
per_market AS (SELECT admin1, admin2, market, max(date_value) AS last_day FROM view GROUP BY ALL),
newest AS (SELECT max(date_value) AS newest_day FROM view),
gaps AS (
  SELECT admin1, admin2, market, last_day, newest_day,
         (year(newest_day) * 12 + month(newest_day)) - (year(last_day) * 12 + month(last_day)) AS behind
  FROM per_market, newest)
SELECT admin1, admin2, market, CAST(date_trunc('month', last_day) AS DATE) AS last_month,
       CAST(date_trunc('month', newest_day) AS DATE) AS newest_month,
       CAST(behind AS INTEGER) AS months_behind
FROM gaps WHERE behind > 3"""

COMMODITY_UNIT_PRICE_PER_KG_SQL = f"""
WITH {_VIEW.strip()},
weighed AS (
  SELECT *, regexp_extract(upper(trim(unit)), '^([0-9]+(\\.[0-9]+)?)?\\s*(KG|G)$', 1) AS amount,
            regexp_extract(upper(trim(unit)), '^([0-9]+(\\.[0-9]+)?)?\\s*(KG|G)$', 3) AS symbol
  FROM view WHERE regexp_matches(upper(trim(unit)), '^([0-9]+(\\.[0-9]+)?)?\\s*(KG|G)$')),
kg AS (
  SELECT *, CASE WHEN amount = '' THEN 1.0 ELSE CAST(amount AS DOUBLE) END
            / CASE WHEN symbol = 'KG' THEN 1.0 ELSE 1000.0 END AS kg_per_unit
  FROM weighed),
means AS (
  SELECT commodity_name, unit, kg_per_unit, count(*) AS observations,
         CAST(sum(price_kes) / CAST(count(price_kes) AS DECIMAL(20,0)) AS DECIMAL(14,6)) AS avg_price_kes
  FROM kg GROUP BY ALL)
SELECT *, CAST(avg_price_kes AS DOUBLE) / kg_per_unit AS avg_price_kes_per_kg FROM means"""

def _new_members(keys: str, key_exprs: str, table: str, id_col: str, extra: str = "") -> str:
    """New dimension members numbered after the stored maximum in first-appearance order."""
    join = " AND ".join(f"s.{k.strip()} = m.{k.strip()}" for k in keys.split(","))
    return f"""
WITH {_STAGING},
firsts AS (
  SELECT {key_exprs}, source_file, line_no,
         row_number() OVER (PARTITION BY {keys} ORDER BY source_file, line_no) AS _rn
  FROM keyed),
members AS (SELECT * FROM firsts WHERE _rn = 1),
new AS (SELECT * FROM members m WHERE NOT EXISTS (SELECT 1 FROM {table} s WHERE {join}))
SELECT (SELECT coalesce(max({id_col}), 0) FROM {table})
       + row_number() OVER (ORDER BY source_file, line_no) AS {id_col}{extra}
FROM new"""


LOAD_DATE_DIMENSION_SQL = _new_members(
    "date_value", "date_value", "dim_date", "date_id",
    ", date_value, CAST(year(date_value) AS INTEGER) AS year, CAST(month(date_value) AS INTEGER) AS month,"
    " CAST(day(date_value) AS INTEGER) AS day")
LOAD_LOCATION_DIMENSION_SQL = _new_members(
    "admin1, admin2, market", "admin1, admin2, market", "dim_location", "location_id",
    ", CAST(NULL AS VARCHAR) AS region, admin1, admin2, market")
LOAD_LOCATION_DIMENSION_REGION_FILLED_SQL = _new_members(
    "admin1, admin2, market", "admin1, admin2, market", "dim_location", "location_id",
    ", admin1 AS region, admin1, admin2, market")
LOAD_COMMODITY_DIMENSION_SQL = _new_members(
    "category, commodity_name, unit", "category, commodity_name, unit", "dim_commodity", "commodity_id",
    ", category, commodity_name, unit")
LOAD_MARKET_TYPE_DIMENSION_SQL = _new_members(
    "market_type", "market_type", "dim_market_type", "market_type_id", ", market_type")


def _dims_after_load(stage: str) -> str:
    """The four dimensions after a load appends the batch's new members (``stage`` is a CTE list)."""
    parts = []
    for keys, table, id_col in (
            ("date_value", "dim_date", "date_id"),
            ("admin1, admin2, market", "dim_location", "location_id"),
            ("category, commodity_name, unit", "dim_commodity", "commodity_id"),
            ("market_type", "dim_market_type", "market_type_id")):
        join = " AND ".join(f"s.{k.strip()} = m.{k.strip()}" for k in keys.split(","))
        parts.append(f"""
{table}_firsts AS (
  SELECT {keys}, source_file, line_no,
         row_number() OVER (PARTITION BY {keys} ORDER BY source_file, line_no) AS _rn FROM keyed),
{table}_new AS (
  SELECT {keys}, (SELECT coalesce(max({id_col}), 0) FROM {table})
         + row_number() OVER (ORDER BY source_file, line_no) AS {id_col}
  FROM {table}_firsts m WHERE _rn = 1 AND NOT EXISTS (SELECT 1 FROM {table} s WHERE {join})),
{table}_after AS (SELECT {id_col}, {keys} FROM {table} UNION ALL SELECT {id_col}, {keys} FROM {table}_new)""")
    return stage + "," + ",".join(parts)


def _fact_load(check_stored: bool) -> str:
    stored_filter = """
  AND NOT EXISTS (SELECT 1 FROM fact_food_prices s WHERE s.date_id = r.date_id
                  AND s.location_id = r.location_id AND s.commodity_id = r.commodity_id
                  AND s.market_type_id = r.market_type_id)""" if check_stored else ""
    return f"""
WITH {_dims_after_load(_STAGING)},
resolved AS (
  SELECT k.source_file, k.line_no, d.date_id, l.location_id, c.commodity_id, mt.market_type_id,
         {_KES.replace("price", "k.price")} AS price_kes, {_USD.replace("usdprice", "k.usdprice")} AS price_usd
  FROM keyed k
  JOIN dim_date_after d ON k.date_value = d.date_value
  JOIN dim_location_after l ON k.admin1 = l.admin1 AND k.admin2 = l.admin2 AND k.market = l.market
  JOIN dim_commodity_after c ON k.category = c.category AND k.commodity_name = c.commodity_name
    AND k.unit = c.unit
  JOIN dim_market_type_after mt ON k.market_type = mt.market_type),
new AS (SELECT * FROM resolved r WHERE true{stored_filter})
SELECT (SELECT coalesce(max(fact_id), 0) FROM fact_food_prices)
       + row_number() OVER (ORDER BY source_file, line_no, location_id, date_id, commodity_id,
                            market_type_id) AS fact_id,
       date_id, location_id, commodity_id, market_type_id, price_kes, price_usd
FROM new"""


LOAD_FACT_TABLE_SQL = _fact_load(True)
LOAD_FACT_UNCHECKED_SQL = _fact_load(False)
RESUME_INTERRUPTED_LOAD_SQL = LOAD_FACT_TABLE_SQL

BACKFILL_LOCATION_REGION_SQL = """
SELECT location_id, coalesce(region, admin1) AS region, admin1, admin2, market FROM dim_location"""

# Per-file counts that the streaming quality job keeps: rows after the tag line,
# complete rows, and distinct cleaned rows within each file alone.
STREAM_FEED_QUALITY_COUNTS_SQL = f"""
WITH {_STAGING},
per_file AS (SELECT DISTINCT source_file, {_FIELDS} FROM cleaned)
SELECT r.source_file, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT ({_ANY_MISSING})) AS rows_complete,
       coalesce(max(s.n), 0) AS rows_staged
FROM raw r
LEFT JOIN (SELECT source_file, count(*) AS n FROM per_file GROUP BY source_file) s
  ON r.source_file = s.source_file
GROUP BY r.source_file"""

PRICE_OUTLIER_ROWS_SQL = """
WITH priced AS (
  SELECT f.fact_id, d.date_value, l.admin1, l.admin2, l.market, c.commodity_name, c.unit, mt.market_type, f.price_kes,
         date_trunc('month', d.date_value) AS month
  FROM fact_food_prices f JOIN dim_date d USING (date_id) JOIN dim_location l USING (location_id)
  JOIN dim_commodity c USING (commodity_id) JOIN dim_market_type mt USING (market_type_id)),
quartiles AS (
  SELECT commodity_name, unit, market_type, month, list_sort(list(price_kes)) AS prices,
         prices[(count(*) + 3) // 4] AS lower_quartile, prices[(3 * count(*) + 3) // 4] AS upper_quartile
  FROM priced GROUP BY ALL)
SELECT p.* EXCLUDE (month), lower_quartile, upper_quartile
FROM priced p JOIN quartiles q USING (commodity_name, unit, market_type, month)
WHERE price_kes < lower_quartile - 3 * (upper_quartile - lower_quartile)
   OR price_kes > upper_quartile + 3 * (upper_quartile - lower_quartile)"""

FOOD_PRICE_INDEX_SQL = f"""
WITH {_VIEW.strip()},
prices AS (
  SELECT commodity_name, unit, market_type, date_trunc('month', date_value) AS month,
         CAST(sum(price_kes) AS DOUBLE) / count(*) AS price
  FROM view GROUP BY ALL),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT month FROM prices)),
steps AS (
  SELECT m.month, count(b.price) AS items, coalesce(avg(ln(a.price / b.price)), 0) AS step
  FROM months m
  LEFT JOIN prices a ON a.month = m.month AND a.price > 0
  LEFT JOIN prices b ON b.month = m.before AND b.price > 0 AND a.commodity_name = b.commodity_name
    AND a.unit = b.unit AND a.market_type = b.market_type
  GROUP BY m.month),
indexed AS (SELECT month, items, 100 * exp(sum(step) OVER (ORDER BY month)) AS price_index FROM steps)
SELECT CAST(year(i.month) AS INTEGER), CAST(month(i.month) AS INTEGER), i.items, i.price_index,
       100 * (i.price_index / y.price_index - 1)
FROM indexed i LEFT JOIN indexed y ON y.month = i.month - INTERVAL 1 YEAR"""


def _violations(table: str, kind: str, columns: str, violates: str) -> str:
    names = ", ".join(f"'{c}'" for c in columns.split(", "))
    return f"SELECT '{table}', '{kind}', [{names}], count(*) FROM {table} t WHERE {violates}"


def _repeated(table: str, columns: str) -> str:
    return f"({columns}) IN (SELECT ({columns}) FROM {table} GROUP BY {columns} HAVING count(*) > 1)"


AUDIT_WAREHOUSE_CONSTRAINTS_SQL = " UNION ALL ".join(
    [_violations(t, "primary key", key, f"{key} IS NULL OR {_repeated(t, key)}") for t, key in (
        ("dim_date", "date_id"), ("dim_location", "location_id"), ("dim_commodity", "commodity_id"),
        ("dim_market_type", "market_type_id"), ("fact_food_prices", "fact_id"))]
    + [_violations(t, "unique", columns, " AND ".join(f"{c} IS NOT NULL" for c in columns.split(", "))
                   + f" AND {_repeated(t, columns)}") for t, columns in (
        ("dim_date", "date_value"), ("dim_location", "region, admin1, admin2, market"),
        ("dim_commodity", "category, commodity_name, unit"), ("dim_market_type", "market_type"))]
    + [_violations("fact_food_prices", "foreign key", key,
                   f"{key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = t.{key})") for dim, key in (
        ("dim_date", "date_id"), ("dim_location", "location_id"), ("dim_commodity", "commodity_id"),
        ("dim_market_type", "market_type_id"))])

NEAR_MISS_DIMENSION_KEYS_SQL = f"""
WITH {_STAGING},
stored AS (
  SELECT 'location' AS dimension, location_id AS id, [admin1, admin2, market] AS stored_key FROM dim_location
  UNION ALL SELECT 'commodity', commodity_id, [category, commodity_name, unit] FROM dim_commodity
  UNION ALL SELECT 'market_type', market_type_id, [market_type] FROM dim_market_type),
batch AS (
  SELECT dimension, batch_key, count(*) AS staged_rows FROM (
    SELECT 'location' AS dimension, [admin1, admin2, market] AS batch_key FROM staged
    UNION ALL SELECT 'commodity', [category, commodity, unit] FROM staged
    UNION ALL SELECT 'market_type', [pricetype] FROM staged) GROUP BY ALL)
SELECT b.dimension, batch_key, id, stored_key, staged_rows
FROM batch b JOIN stored s ON b.dimension = s.dimension
  AND list_transform(batch_key, lambda x: lower(regexp_replace(x, '{_WS}', '', 'g')))
    = list_transform(stored_key, lambda x: lower(regexp_replace(x, '{_WS}', '', 'g')))
WHERE NOT EXISTS (SELECT 1 FROM stored e WHERE e.dimension = b.dimension AND e.stored_key = b.batch_key)"""

REFERENCE_SQL: dict[str, str] = {
    "extract_and_clean_feed": EXTRACT_AND_CLEAN_FEED_SQL,
    "incomplete_feed_rows": INCOMPLETE_FEED_ROWS_SQL,
    "duplicate_feed_rows": DUPLICATE_FEED_ROWS_SQL,
    "commodity_name_changes": COMMODITY_NAME_CHANGES_SQL,
    "feed_field_null_profile": FEED_FIELD_NULL_PROFILE_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "feed_file_profile": FEED_FILE_PROFILE_SQL,
    "check_required_columns": CHECK_REQUIRED_COLUMNS_SQL,
    "invalid_date_rows": INVALID_DATE_ROWS_SQL,
    "invalid_price_rows": INVALID_PRICE_ROWS_SQL,
    "validate_feed_batch": VALIDATE_FEED_BATCH_SQL,
    "check_key_coverage": CHECK_KEY_COVERAGE_SQL,
    "check_join_cardinality": CHECK_JOIN_CARDINALITY_SQL,
    "null_key_counts": NULL_KEY_COUNTS_SQL,
    "match_dimension_keys": MATCH_DIMENSION_KEYS_SQL,
    "unresolved_feed_keys": UNRESOLVED_FEED_KEYS_SQL,
    "grain_price_conflicts": GRAIN_PRICE_CONFLICTS_SQL,
    "ignored_price_revisions": IGNORED_PRICE_REVISIONS_SQL,
    "approx_distinct_batch_keys": APPROX_DISTINCT_BATCH_KEYS_SQL,
    "check_unique_keys": CHECK_UNIQUE_KEYS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "stored_grain_repeats": STORED_GRAIN_REPEATS_SQL,
    "exact_duplicate_facts": EXACT_DUPLICATE_FACTS_SQL,
    "star_view": STAR_VIEW_SQL,
    "materialize_star_view": MATERIALIZE_STAR_VIEW_SQL,
    "filter_by_region": FILTER_BY_REGION_SQL,
    "filter_by_region_filled": FILTER_BY_REGION_FILLED_SQL,
    "avg_price_by_commodity": AVG_PRICE_BY_COMMODITY_SQL,
    "avg_price_by_commodity_unit_market_type": AVG_PRICE_BY_COMMODITY_UNIT_MARKET_TYPE_SQL,
    "avg_price_by_region_commodity": AVG_PRICE_BY_REGION_COMMODITY_SQL,
    "monthly_avg_price_by_commodity": MONTHLY_AVG_PRICE_BY_COMMODITY_SQL,
    "commodity_price_yoy_change": COMMODITY_PRICE_YOY_CHANGE_SQL,
    "market_month_coverage": MARKET_MONTH_COVERAGE_SQL,
    "approx_markets_per_commodity": APPROX_MARKETS_PER_COMMODITY_SQL,
    "stale_markets": STALE_MARKETS_SQL,
    "price_outlier_rows": PRICE_OUTLIER_ROWS_SQL,
    "food_price_index": FOOD_PRICE_INDEX_SQL,
    "audit_warehouse_constraints": AUDIT_WAREHOUSE_CONSTRAINTS_SQL,
    "near_miss_dimension_keys": NEAR_MISS_DIMENSION_KEYS_SQL,
    "commodity_unit_price_per_kg": COMMODITY_UNIT_PRICE_PER_KG_SQL,
    "load_date_dimension": LOAD_DATE_DIMENSION_SQL,
    "load_location_dimension": LOAD_LOCATION_DIMENSION_SQL,
    "load_location_dimension_region_filled": LOAD_LOCATION_DIMENSION_REGION_FILLED_SQL,
    "load_commodity_dimension": LOAD_COMMODITY_DIMENSION_SQL,
    "load_market_type_dimension": LOAD_MARKET_TYPE_DIMENSION_SQL,
    "load_fact_table": LOAD_FACT_TABLE_SQL,
    "load_fact_unchecked": LOAD_FACT_UNCHECKED_SQL,
    "resume_interrupted_load": RESUME_INTERRUPTED_LOAD_SQL,
}
