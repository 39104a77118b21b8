"""Attribute jobs over the network tables: key checks, lookups, cleaning and sets.

Each function takes a session and the folder holding the tables and returns
the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerforge.functions.geometry import GEOM_DDL
from layerforge.operators import attributes as A
from layerforge.operators import dedupe as D
from layerforge.operators import keys as K
from layerforge.session import read_table

MISSION_PLACEHOLDER = "RELEVE_A_FAIRE"

# Section-code recoding of chambers: source code -> normalised code.
TRONCON_CODES = {"LX3": "A_T7", "X9": "B_T12"}

# Chamber code prefixes by section-code pattern (LIKE), first match wins.
CHAMBER_CODE_RULES = [
    ("A_T7", "CH-", "CHA-"),
    ("T0_", "CH-", "CHT-"),
    ("R12", "CH-", "CHR-"),
]


def duplicate_address_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Address ids occurring more than once, with how many non-NULL occurrences."""
    return K.duplicate_keys(read_table(spark, tables, "addresses"), "addr_id")


def address_primary_key_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Address ids that would break a primary key: NULL or repeated."""
    return K.check_primary_key(read_table(spark, tables, "addresses"), "addr_id")


def high_building_share(spark: SparkSession, tables: str) -> DataFrame:
    """Per usage, the percentage of buildings standing at 200 m elevation or more."""
    b = read_table(spark, tables, "buildings")
    return K.conditional_share(b, ["usage"], F.col("elevation") >= 200).select("usage", "n_rows", "share")


def cable_codes_by_phase(spark: SparkSession, tables: str) -> DataFrame:
    """All cable codes of each phase in one sorted array, NULLs and repeats kept."""
    c = read_table(spark, tables, "cables")
    return K.collect_values(c, "cable_code", ["phase"], "codes")


def chambers_without_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Chambers minus those pointing to an opportunity that does not exist."""
    ch = read_table(spark, tables, "chambers").select("chamber_id", "id_coord")
    opp = read_table(spark, tables, "opportunities")
    return K.delete_orphans(ch, opp, "id_coord", "id_opp")


def chambers_not_in_opportunities(spark: SparkSession, tables: str) -> DataFrame:
    """Chambers whose opportunity id is NOT IN the opportunity ids (SQL semantics)."""
    ch = read_table(spark, tables, "chambers").select("chamber_id", "id_coord")
    opp = read_table(spark, tables, "opportunities")
    return K.missing_keys(ch, opp, "id_coord", "id_opp")


def chamber_urls_from_opportunities(spark: SparkSession, tables: str) -> DataFrame:
    """Each chamber's url refreshed from the latest row of its opportunity."""
    ch = read_table(spark, tables, "chambers").select("chamber_id", "id_coord", "url")
    opp = read_table(spark, tables, "opportunities")
    out = K.update_from_lookup(ch, opp, "id_coord", "id_opp", ["url"], order=["updated_at"])
    return out.select("chamber_id", "url", "matched")


def shared_commune_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct commune codes used by both addresses and parcels."""
    return K.common_values(read_table(spark, tables, "addresses"), read_table(spark, tables, "parcels"), ["insee_code"])


def unknown_opportunity_communes(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct commune codes of opportunities that no commune carries."""
    return K.exclusive_values(
        read_table(spark, tables, "opportunities"), read_table(spark, tables, "communes"), ["insee_code"]
    )


def cable_schema_change(spark: SparkSession, tables: str) -> DataFrame:
    """Cables with two new empty columns, label renamed, capacity and start year converted."""
    c = read_table(spark, tables, "cables")
    out = A.evolve_schema(
        c,
        add={"owner": "string", "planned_geom": GEOM_DDL},
        rename={"label": "street_label"},
        cast={"capacity": "bigint", "start_year": "string"},
    )
    return out.select("cable_id", "capacity", "start_year", "street_label", "owner", "planned_geom")


def building_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Buildings with missing height set to 0 and missing usage to 'inconnu'."""
    b = read_table(spark, tables, "buildings")
    return A.fill_nulls(b, {"height": 0.0, "usage": "inconnu"}).select("gid", "height", "usage")


def building_elevation_decimal(spark: SparkSession, tables: str) -> DataFrame:
    """Building elevation as decimal(10,0), halves away from zero, overflow failing."""
    b = read_table(spark, tables, "buildings")
    return A.round_decimal(b, "elevation", 10, 0).select("gid", "elevation")


def chamber_section_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Chamber section codes mapped to their normalised codes."""
    ch = read_table(spark, tables, "chambers")
    return A.recode_values(ch, "troncon", "troncon_norm", TRONCON_CODES).select("chamber_id", "troncon", "troncon_norm")


def chamber_code_spacing(spark: SparkSession, tables: str) -> DataFrame:
    """Chamber codes with 'CH ' written as 'CH-'."""
    ch = read_table(spark, tables, "chambers")
    return A.replace_text(ch, "chamber_code", "CH ", "CH-").select("chamber_id", "chamber_code")


def chamber_codes_by_section(spark: SparkSession, tables: str) -> DataFrame:
    """Chamber codes re-prefixed by the first matching section-code rule, NULL otherwise."""
    ch = read_table(spark, tables, "chambers")
    return A.replace_by_rule(ch, "troncon", "chamber_code", "code_new", CHAMBER_CODE_RULES).select(
        "chamber_id", "troncon", "code_new"
    )


def house_number_second_char(spark: SparkSession, tables: str) -> DataFrame:
    """Class of the second character of each house number."""
    a = read_table(spark, tables, "addresses")
    return A.classify_character(a, "st_num", 2).select("addr_id", "st_num", "char_class")


def cable_code_suffixes(spark: SparkSession, tables: str) -> DataFrame:
    """Last two characters and length of each cable code."""
    c = read_table(spark, tables, "cables")
    return A.extract_suffix(c, "cable_code", 2).select("cable_id", "cable_code", "suffix", "code_length")


def duct_diameter_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct duct compositions with the text before the first diameter mark."""
    c = read_table(spark, tables, "cables")
    return A.extract_at_marker(c, "composition", "Ø", 0)


def street_slugs(spark: SparkSession, tables: str) -> DataFrame:
    """URL slugs of street names."""
    a = read_table(spark, tables, "addresses")
    return A.slugify_column(a, "street", "slug").select("addr_id", "street", "slug")


def house_numbers_as_int(spark: SparkSession, tables: str) -> DataFrame:
    """House numbers read as integers where they are numbers."""
    a = read_table(spark, tables, "addresses")
    return A.clean_int_columns(a, {"st_num": "st_num_int"}).select("addr_id", "st_num", "st_num_int")


def house_numbers_as_decimal(spark: SparkSession, tables: str) -> DataFrame:
    """House numbers read as decimals with 15 significant digits."""
    a = read_table(spark, tables, "addresses")
    return A.clean_numeric_columns(a, {"st_num": "value"}).select("addr_id", "st_num", "value")


def address_row_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Addresses numbered 1..n by id, house number, street, city and node code."""
    a = read_table(spark, tables, "addresses")
    order = [F.col("addr_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in ("st_num", "street", "city", "sro_code")
    ]
    return D.assign_row_ids(a, order, "row_id").select("row_id", "addr_id", "st_num")


def repeated_chamber_missions(spark: SparkSession, tables: str) -> DataFrame:
    """Chambers after the first for each (opportunity, mission), with their rank."""
    ch = read_table(spark, tables, "chambers").select("chamber_id", "id_coord", "mission")
    return D.duplicate_rows(ch, ["id_coord", "mission"], [F.col("chamber_id").asc()], "row_rank")


def first_cable_per_chamber_pair(spark: SparkSession, tables: str) -> DataFrame:
    """One cable (the lowest id) per ordered pair of end chambers."""
    c = read_table(spark, tables, "cables").select("cable_id", "chamber_a", "chamber_b")
    return D.dedupe_keep_first(c, ["chamber_a", "chamber_b"], "cable_id")


def superseded_missions_dropped(spark: SparkSession, tables: str) -> DataFrame:
    """Chambers minus placeholder missions of opportunities that have a real mission."""
    ch = read_table(spark, tables, "chambers").select("chamber_id", "id_coord", "mission")
    return D.drop_superseded(ch, "id_coord", "mission", MISSION_PLACEHOLDER)


def redrawn_cables(spark: SparkSession, tables: str) -> DataFrame:
    """Cables drawn twice (either direction): ids to delete and the id kept."""
    return D.duplicate_lines(read_table(spark, tables, "cables"), "cable_id")


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each job above returns; the tests compare the jobs with them.

DUPLICATE_ADDRESS_IDS_SQL = """
SELECT addr_id, count(addr_id) AS n_key FROM addresses GROUP BY addr_id HAVING count(*) > 1
"""

ADDRESS_PRIMARY_KEY_BREAKS_SQL = """
SELECT addr_id, count(*) AS n_rows FROM addresses GROUP BY addr_id
HAVING addr_id IS NULL OR count(*) > 1
"""

HIGH_BUILDING_SHARE_SQL = """
SELECT usage, count(*) AS n_rows,
       100.0 * count(*) FILTER (WHERE elevation >= 200) / count(*) AS share
FROM buildings GROUP BY usage
"""

CABLE_CODES_BY_PHASE_SQL = """
SELECT phase, list(cable_code ORDER BY cable_code ASC NULLS LAST) AS codes, count(*) AS n
FROM cables GROUP BY phase
"""

CHAMBERS_WITHOUT_ORPHANS_SQL = """
SELECT chamber_id, id_coord FROM chambers c
WHERE id_coord IS NULL OR EXISTS (SELECT 1 FROM opportunities o WHERE o.id_opp = c.id_coord)
"""

CHAMBERS_NOT_IN_OPPORTUNITIES_SQL = """
SELECT chamber_id, id_coord FROM chambers WHERE id_coord NOT IN (SELECT id_opp FROM opportunities)
"""

CHAMBER_URLS_FROM_OPPORTUNITIES_SQL = """
WITH src AS (
  SELECT id_opp, url FROM (
    SELECT id_opp, url, row_number() OVER (PARTITION BY id_opp
           ORDER BY updated_at DESC, url DESC NULLS LAST) AS rn
    FROM opportunities) WHERE rn = 1)
SELECT c.chamber_id, CASE WHEN s.id_opp IS NOT NULL THEN s.url ELSE c.url END AS url,
       s.id_opp IS NOT NULL AS matched
FROM chambers c LEFT JOIN src s ON c.id_coord = s.id_opp
"""

SHARED_COMMUNE_CODES_SQL = """
SELECT insee_code FROM addresses INTERSECT SELECT insee_code FROM parcels
"""

UNKNOWN_OPPORTUNITY_COMMUNES_SQL = """
SELECT insee_code FROM opportunities EXCEPT SELECT insee_code FROM communes
"""

CABLE_SCHEMA_CHANGE_SQL = """
SELECT cable_id, CAST(capacity AS BIGINT) AS capacity, CAST(start_year AS VARCHAR) AS start_year,
       label AS street_label, CAST(NULL AS VARCHAR) AS owner, CAST(NULL AS VARCHAR) AS planned_geom
FROM cables
"""

BUILDING_DEFAULTS_SQL = """
SELECT gid, coalesce(height, 0.0) AS height, coalesce(usage, 'inconnu') AS usage FROM buildings
"""

BUILDING_ELEVATION_DECIMAL_SQL = """
SELECT gid, CAST(CAST(printf('%.14e', elevation) AS DECIMAL(38,12)) AS DECIMAL(10,0)) AS elevation
FROM buildings
"""

CHAMBER_SECTION_CODES_SQL = """
SELECT chamber_id, troncon,
       CASE troncon WHEN 'LX3' THEN 'A_T7' WHEN 'X9' THEN 'B_T12' ELSE troncon END AS troncon_norm
FROM chambers
"""

CHAMBER_CODE_SPACING_SQL = """
SELECT chamber_id, replace(chamber_code, 'CH ', 'CH-') AS chamber_code FROM chambers
"""

CHAMBER_CODES_BY_SECTION_SQL = """
SELECT chamber_id, troncon,
       CASE WHEN troncon LIKE 'A_T7' THEN replace(chamber_code, 'CH-', 'CHA-')
            WHEN troncon LIKE 'T0_' THEN replace(chamber_code, 'CH-', 'CHT-')
            WHEN troncon LIKE 'R12' THEN replace(chamber_code, 'CH-', 'CHR-') END AS code_new
FROM chambers
"""

HOUSE_NUMBER_SECOND_CHAR_SQL = """
SELECT addr_id, st_num,
       CASE WHEN regexp_full_match(substring(st_num, 2, 1), '[0-9]') THEN 'digit'
            WHEN regexp_full_match(substring(st_num, 2, 1), '[A-Za-z]') THEN 'letter'
            ELSE 'other' END AS char_class
FROM addresses
"""

CABLE_CODE_SUFFIXES_SQL = """
SELECT cable_id, cable_code, right(cable_code, 2) AS suffix, CAST(length(cable_code) AS INTEGER) AS code_length
FROM cables
"""

DUCT_DIAMETER_PREFIXES_SQL = """
SELECT DISTINCT composition,
       CASE WHEN composition IS NULL THEN NULL
            WHEN strpos(composition, 'Ø') = 0 THEN ''
            ELSE substring(composition, 1, strpos(composition, 'Ø') - 1) END AS extract
FROM cables
"""

STREET_SLUGS_SQL = f"""
SELECT addr_id, street,
       replace(trim(regexp_replace(
         translate(lower(street), '{"".join(A.SLUG_FOLD.values())}', '{"".join(k * len(v) for k, v in A.SLUG_FOLD.items())}'),
         '[^a-z0-9-]+', ' ', 'g'), ' '), ' ', '-') AS slug
FROM addresses
"""

HOUSE_NUMBERS_AS_INT_SQL = """
WITH v AS (
  SELECT addr_id, st_num,
         CASE WHEN regexp_full_match(st_num, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
              THEN TRY_CAST(trim(st_num, ' \t\n\r') AS DOUBLE) END AS d
  FROM addresses)
SELECT addr_id, st_num,
       CASE WHEN d IS NOT NULL AND isfinite(d) AND round_even(d, 0) BETWEEN -2147483648 AND 2147483647
            THEN CAST(round_even(d, 0) AS INTEGER) END AS st_num_int
FROM v
"""

ADDRESS_ROW_IDS_SQL = """
SELECT row_number() OVER (ORDER BY addr_id ASC NULLS FIRST, st_num ASC NULLS FIRST, street ASC NULLS FIRST,
                          city ASC NULLS FIRST, sro_code ASC NULLS FIRST) AS row_id, addr_id, st_num
FROM addresses
"""

REPEATED_CHAMBER_MISSIONS_SQL = """
SELECT chamber_id, id_coord, mission, CAST(rn AS INTEGER) AS row_rank FROM (
  SELECT chamber_id, id_coord, mission,
         row_number() OVER (PARTITION BY id_coord, mission ORDER BY chamber_id) AS rn FROM chambers)
WHERE rn > 1
"""

FIRST_CABLE_PER_CHAMBER_PAIR_SQL = """
SELECT min(cable_id) AS cable_id, chamber_a, chamber_b FROM cables GROUP BY chamber_a, chamber_b
"""

SUPERSEDED_MISSIONS_DROPPED_SQL = """
SELECT chamber_id, id_coord, mission FROM chambers c
WHERE NOT (coalesce(mission = 'RELEVE_A_FAIRE', false) AND id_coord IS NOT NULL AND EXISTS (
  SELECT 1 FROM chambers d WHERE d.id_coord = c.id_coord AND d.mission IS NOT NULL
         AND d.mission <> 'RELEVE_A_FAIRE'))
"""

REDRAWN_CABLES_SQL = """
WITH s AS (
  SELECT cable_id, geom.type AS t,
         list_transform(geom.parts, lambda p: flatten(p.rings)) AS fwd,
         list_reverse(list_transform(geom.parts, lambda p: list_reverse(flatten(p.rings)))) AS rev
  FROM cables WHERE geom IS NOT NULL),
k AS (SELECT cable_id, t, least(fwd, rev) AS sig FROM s),
g AS (SELECT cable_id, min(cable_id) OVER (PARTITION BY t, sig) AS keep_id FROM k)
SELECT cable_id, keep_id FROM g WHERE cable_id <> keep_id
"""
