"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from layerforge.plans import layers, records
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (records.duplicate_address_ids, records.DUPLICATE_ADDRESS_IDS_SQL),
    (records.address_primary_key_breaks, records.ADDRESS_PRIMARY_KEY_BREAKS_SQL),
    (records.high_building_share, records.HIGH_BUILDING_SHARE_SQL),
    (records.cable_codes_by_phase, records.CABLE_CODES_BY_PHASE_SQL),
    (records.chambers_without_orphans, records.CHAMBERS_WITHOUT_ORPHANS_SQL),
    (records.chambers_not_in_opportunities, records.CHAMBERS_NOT_IN_OPPORTUNITIES_SQL),
    (records.chamber_urls_from_opportunities, records.CHAMBER_URLS_FROM_OPPORTUNITIES_SQL),
    (records.shared_commune_codes, records.SHARED_COMMUNE_CODES_SQL),
    (records.unknown_opportunity_communes, records.UNKNOWN_OPPORTUNITY_COMMUNES_SQL),
    (records.building_defaults, records.BUILDING_DEFAULTS_SQL),
    (records.building_elevation_decimal, records.BUILDING_ELEVATION_DECIMAL_SQL),
    (records.chamber_section_codes, records.CHAMBER_SECTION_CODES_SQL),
    (records.chamber_code_spacing, records.CHAMBER_CODE_SPACING_SQL),
    (records.chamber_codes_by_section, records.CHAMBER_CODES_BY_SECTION_SQL),
    (records.house_number_second_char, records.HOUSE_NUMBER_SECOND_CHAR_SQL),
    (records.cable_code_suffixes, records.CABLE_CODE_SUFFIXES_SQL),
    (records.duct_diameter_prefixes, records.DUCT_DIAMETER_PREFIXES_SQL),
    (records.street_slugs, records.STREET_SLUGS_SQL),
    (records.house_numbers_as_int, records.HOUSE_NUMBERS_AS_INT_SQL),
    (records.address_row_ids, records.ADDRESS_ROW_IDS_SQL),
    (records.repeated_chamber_missions, records.REPEATED_CHAMBER_MISSIONS_SQL),
    (records.first_cable_per_chamber_pair, records.FIRST_CABLE_PER_CHAMBER_PAIR_SQL),
    (records.superseded_missions_dropped, records.SUPERSEDED_MISSIONS_DROPPED_SQL),
    (records.redrawn_cables, records.REDRAWN_CABLES_SQL),
    (layers.building_extent, layers.BUILDING_EXTENT_SQL),
    (layers.building_multipart_census, layers.BUILDING_MULTIPART_CENSUS_SQL),
    (layers.building_geometry_profile, layers.BUILDING_GEOMETRY_PROFILE_SQL),
    (layers.building_type_violations, layers.BUILDING_TYPE_VIOLATIONS_SQL),
    (layers.building_parts, layers.BUILDING_PARTS_SQL),
    (layers.cable_nodes, layers.CABLE_NODES_SQL),
    (layers.parcels_visible_at_zoom16, layers.PARCELS_VISIBLE_AT_ZOOM16_SQL),
    (layers.cables_labelable_at_zoom14, layers.CABLES_LABELABLE_AT_ZOOM14_SQL),
    (layers.place_labels, layers.PLACE_LABELS_SQL),
    (layers.place_label_ranks, layers.PLACE_LABEL_RANKS_SQL),
    (layers.place_labels_zoom10, layers.PLACE_LABELS_ZOOM10_SQL),
    (layers.place_tile_footprints, layers.PLACE_TILE_FOOTPRINTS_SQL),
    (layers.buildings_in_central_window, layers.BUILDINGS_IN_CENTRAL_WINDOW_SQL),
    (layers.places_by_display_scale, layers.PLACES_BY_DISPLAY_SCALE_SQL),
    (layers.buildings_as_multi, layers.BUILDINGS_AS_MULTI_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, scale):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = job(spark, tables).collect()
    assert_same_rows(got, duckdb_rows(tables, sql))
