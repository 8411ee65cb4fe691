"""Plain SQL statements of what several jobs return, used by the tests as an independent check.

They run on DuckDB over the raw tables registered as views under their own names. Each
statement spells out the NULL order and tie-breaks that the Spark jobs use, so both engines
give the same rows.
"""

from __future__ import annotations

LOAD_TIME = "TIMESTAMP '2026-01-01 00:00:00'"

# Staged models and the enriched occurrences as common table expressions.
STAGED_CTES = f"""
stg_occurrences AS (
  SELECT cid AS collection_id, oid AS occurrence_id, rid AS reference_id, idn AS identified_name,
         tid AS taxon_id, tna AS taxon_name, tdf AS taxonomic_difference_flag,
         rnk AS taxonomic_rank, eag AS early_age_ma, oei AS early_interval, iid AS interval_id,
         lag AS latest_age_ma, oli AS late_interval, lng AS longitude, lat AS latitude,
         pln AS paleo_longitude, pla AS paleo_latitude, pm1 AS paleo_model, gpl AS geoplate_id,
         flg AS record_flags, {LOAD_TIME} AS _dbt_loaded_at
  FROM occurrences),
stg_collections AS (
  SELECT oid AS collection_id, rid AS reference_id, nam AS collection_name,
         oei AS early_interval, oli AS late_interval, eag AS early_age_ma, lag AS latest_age_ma,
         lng AS longitude, lat AS latitude, pln AS paleo_longitude, pla AS paleo_latitude,
         pm1 AS paleo_model, gpl AS geoplate_id, cc2 AS country_code, stp AS state_province,
         cny AS county, sfm AS formation, sgr AS strat_group, smb AS strat_member,
         env AS environment, {LOAD_TIME} AS _dbt_loaded_at
  FROM collections),
taxa_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY oid ORDER BY
      noc DESC NULLS LAST, nam DESC NULLS LAST, rnk DESC NULLS LAST, par DESC NULLS LAST,
      rid DESC NULLS LAST, fea DESC NULLS LAST, fla DESC NULLS LAST, lea DESC NULLS LAST,
      lla DESC NULLS LAST, phl DESC NULLS LAST, cll DESC NULLS LAST, odl DESC NULLS LAST,
      fml DESC NULLS LAST, gnl DESC NULLS LAST, flg DESC NULLS LAST) AS rn
  FROM taxa),
stg_taxa AS (
  SELECT oid AS taxon_id, nam AS taxon_name, rnk AS taxon_rank_code, noc AS occurrence_count,
         par AS parent_taxon_id, rid AS reference_id, fea AS first_appearance_early_ma,
         fla AS first_appearance_late_ma, lea AS last_appearance_early_ma,
         lla AS last_appearance_late_ma, phl AS phylum, cll AS taxon_class, odl AS taxon_order,
         fml AS family, gnl AS genus, flg AS record_flags, {LOAD_TIME} AS _dbt_loaded_at
  FROM taxa_ranked WHERE rn = 1),
stg_taxonomic_opinions AS (
  SELECT oid AS opinion_id, otp AS opinion_type_code, rnk AS taxonomic_rank_code,
         nam AS taxon_name, tid AS taxon_id, vid AS name_variant_id, sta AS opinion_status,
         prl AS parent_taxon_name, par AS parent_taxon_id, spl AS spelling_reason,
         oat AS opinion_author, opy AS opinion_publication_year, rid AS reference_id,
         {LOAD_TIME} AS _dbt_loaded_at
  FROM taxonomic_opinions),
stg_occurrence_opinions AS (
  SELECT oid AS opinion_id, otp AS opinion_type_code, rnk AS taxonomic_rank_code,
         nam AS taxon_name, tid AS taxon_id, vid AS name_variant_id, sta AS opinion_status,
         prl AS parent_taxon_name, par AS parent_taxon_id, spl AS spelling_reason,
         oat AS opinion_author, opy AS opinion_publication_year, rid AS reference_id,
         {LOAD_TIME} AS _dbt_loaded_at
  FROM occurrence_opinions),
stg_references AS (
  SELECT oid AS reference_id, pty AS publication_type, tit AS reference_title,
         pby AS publication_year, ai1 AS author1_first_initial, al1 AS author1_last_name,
         pbt AS publication_name, vol AS volume, pgf AS page_first, pgl AS page_last,
         lan AS language, {LOAD_TIME} AS _dbt_loaded_at
  FROM refs),
intervals_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY oid ORDER BY tsc ASC NULLS FIRST) AS rn
  FROM intervals),
stg_intervals AS (
  SELECT oid AS interval_id, tsc AS timescale_id, nam AS interval_name, itp AS interval_type,
         pid AS parent_interval_id, abr AS abbreviation, col AS color_hex,
         lag AS latest_age_ma, eag AS early_age_ma, rid AS reference_id,
         {LOAD_TIME} AS _dbt_loaded_at
  FROM intervals_ranked WHERE rn = 1),
stg_timescales AS (
  SELECT oid AS timescale_id, nam AS timescale_name, lag AS latest_age_ma, eag AS early_age_ma,
         loc AS geographic_scope, rid AS reference_id, {LOAD_TIME} AS _dbt_loaded_at
  FROM timescales),
enriched AS (
  SELECT md5(o.occurrence_id) AS occurrence_surrogate_key, o.occurrence_id, o.collection_id,
         o.reference_id, o.identified_name, o.taxon_id, o.taxon_name,
         o.taxonomic_difference_flag, o.taxonomic_rank, t.phylum, t.taxon_class, t.taxon_order,
         t.family, t.genus, o.early_age_ma, o.early_interval, o.late_interval, o.latest_age_ma,
         o.interval_id,
         coalesce((o.early_age_ma + o.latest_age_ma) / 2.0, o.early_age_ma, o.latest_age_ma)
           AS midpoint_age_ma,
         CAST(floor(coalesce((o.early_age_ma + o.latest_age_ma) / 2.0, o.early_age_ma,
                             o.latest_age_ma) / 10.0) * 10 AS BIGINT) AS time_bin_start,
         t.first_appearance_early_ma, t.first_appearance_late_ma, t.last_appearance_early_ma,
         t.last_appearance_late_ma,
         coalesce(o.longitude, c.longitude) AS longitude,
         coalesce(o.latitude, c.latitude) AS latitude,
         coalesce(o.paleo_longitude, c.paleo_longitude) AS paleo_longitude,
         coalesce(o.paleo_latitude, c.paleo_latitude) AS paleo_latitude,
         coalesce(o.paleo_model, c.paleo_model) AS paleo_model,
         coalesce(CAST(o.geoplate_id AS VARCHAR), c.geoplate_id) AS geoplate_id,
         c.collection_name, c.country_code, c.state_province, c.county, c.formation,
         c.strat_group, c.strat_member, c.environment, o.record_flags, o._dbt_loaded_at
  FROM stg_occurrences o
  LEFT JOIN stg_collections c ON o.collection_id = c.collection_id
  LEFT JOIN stg_taxa t ON o.taxon_id = t.taxon_id),
geologic_ranked AS (
  SELECT i.interval_id, i.interval_name, i.interval_type, i.parent_interval_id, i.abbreviation,
         i.color_hex, i.early_age_ma, i.latest_age_ma, i.reference_id AS interval_reference_id,
         i.timescale_id, s.timescale_name, s.geographic_scope AS timescale_scope,
         s.early_age_ma AS timescale_early_age_ma, s.latest_age_ma AS timescale_latest_age_ma,
         s.reference_id AS timescale_reference_id, i._dbt_loaded_at,
         row_number() OVER (PARTITION BY i.interval_id ORDER BY i.timescale_id ASC NULLS FIRST) AS rn
  FROM stg_intervals i LEFT JOIN stg_timescales s ON i.timescale_id = s.timescale_id),
geologic_time AS (SELECT * EXCLUDE (rn) FROM geologic_ranked WHERE rn = 1)
"""


def with_models(select: str) -> str:
    """A statement over the staged and enriched models."""
    return f"WITH {STAGED_CTES}\n{select}"


STAGE_OCCURRENCES_SQL = with_models("SELECT * FROM stg_occurrences")
STAGE_COLLECTIONS_SQL = with_models("SELECT * FROM stg_collections")
STAGE_TAXA_SQL = with_models("SELECT * FROM stg_taxa")
STAGE_TAXONOMIC_OPINIONS_SQL = with_models("SELECT * FROM stg_taxonomic_opinions")
STAGE_OCCURRENCE_OPINIONS_SQL = with_models("SELECT * FROM stg_occurrence_opinions")
STAGE_REFERENCES_SQL = with_models("SELECT * FROM stg_references")
STAGE_INTERVALS_SQL = with_models("SELECT * FROM stg_intervals")
STAGE_TIMESCALES_SQL = with_models("SELECT * FROM stg_timescales")
OCCURRENCES_ENRICHED_SQL = with_models("SELECT * FROM enriched")
MART_OCCURRENCES_SQL = OCCURRENCES_ENRICHED_SQL
MART_REFERENCES_SQL = STAGE_REFERENCES_SQL
MART_GEOLOGIC_TIME_SQL = with_models("SELECT * FROM geologic_time")

MART_OCCURRENCES_EXTENDED_SQL = with_models("""
SELECT e.*, r.publication_type, r.reference_title, r.publication_year, r.author1_first_initial,
       r.author1_last_name, r.publication_name, r.volume AS reference_volume,
       r.page_first AS reference_page_first, r.page_last AS reference_page_last,
       r.language AS reference_language, g.interval_name, g.interval_type,
       g.abbreviation AS interval_abbreviation, g.early_age_ma AS interval_early_age_ma,
       g.latest_age_ma AS interval_latest_age_ma, g.timescale_name, g.timescale_scope
FROM enriched e
LEFT JOIN stg_references r ON e.reference_id = r.reference_id
LEFT JOIN geologic_time g ON e.interval_id = g.interval_id
""")

_OPINION_MART = """
SELECT o.opinion_id, o.opinion_type_code, o.taxonomic_rank_code AS opinion_subject_rank_code,
       o.taxon_name AS opinion_subject_name, o.taxon_id, o.name_variant_id, o.opinion_status,
       o.parent_taxon_name AS opinion_parent_name, o.parent_taxon_id, o.spelling_reason,
       o.opinion_author, o.opinion_publication_year, o.reference_id,
       s.taxon_rank_code AS accepted_subject_rank_code,
       s.occurrence_count AS subject_taxon_occurrence_count, s.phylum AS subject_phylum,
       s.taxon_class AS subject_class, s.taxon_order AS subject_order,
       s.family AS subject_family, s.genus AS subject_genus,
       p.taxon_name AS parent_accepted_name, p.taxon_rank_code AS parent_accepted_rank_code,
       o._dbt_loaded_at
FROM {source} o
LEFT JOIN stg_taxa s ON o.taxon_id = s.taxon_id
LEFT JOIN stg_taxa p ON o.parent_taxon_id = p.taxon_id
"""
MART_TAXONOMIC_OPINIONS_SQL = with_models(_OPINION_MART.format(source="stg_taxonomic_opinions"))
MART_OCCURRENCE_OPINIONS_SQL = with_models(_OPINION_MART.format(source="stg_occurrence_opinions"))

DIVERSITY_THROUGH_TIME_SQL = with_models("""
SELECT time_bin_start AS bin_start, time_bin_start + 10 AS bin_end,
       CAST(time_bin_start AS DOUBLE) + 5.0 AS bin_midpoint,
       CAST(count(*) AS BIGINT) AS total_occurrences,
       count(DISTINCT genus) AS genus_richness, count(DISTINCT family) AS family_richness,
       count(DISTINCT taxon_order) AS order_richness, count(DISTINCT taxon_class) AS class_richness,
       count(DISTINCT phylum) AS phylum_richness, count(DISTINCT taxon_name) AS species_name_count,
       count(DISTINCT CASE WHEN environment LIKE '%marine%' THEN genus END) AS marine_genus_richness,
       count(DISTINCT CASE WHEN environment IS NOT NULL AND environment NOT LIKE '%marine%'
                           THEN genus END) AS non_marine_genus_richness
FROM enriched WHERE time_bin_start IS NOT NULL
GROUP BY time_bin_start ORDER BY bin_start
""")

CHECK_UNIQUE_OCCURRENCE_ID_SQL = """
SELECT oid AS unique_field, count(*) AS n_records FROM occurrences
WHERE oid IS NOT NULL GROUP BY oid HAVING count(*) > 1
"""

CHECK_NOT_NULL_PARENT_SQL = with_models(
    "SELECT * FROM stg_taxonomic_opinions WHERE parent_taxon_id IS NULL")

CHECK_COLLECTION_LINKS_SQL = with_models("""
SELECT e.collection_id AS from_field FROM enriched e
WHERE e.collection_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_collections c WHERE c.collection_id = e.collection_id)
""")

CHECK_ACCEPTED_ENVIRONMENT_SQL = with_models("""
SELECT environment AS value_field, count(*) AS n_records FROM stg_collections
WHERE environment IS NOT NULL AND environment NOT IN (
  'marine indet.', 'shallow subtidal indet.', 'offshore shelf', 'deep subtidal',
  'reef, buildup', 'lagoonal', 'carbonate indet.', 'estuary', 'fluvial', 'lacustrine',
  'terrestrial indet.', 'non-marine indet.', 'deltaic')
GROUP BY environment
""")

CHECK_VALUE_RANGES_SQL = with_models("""
SELECT 'early_age_ma' AS column_name, occurrence_id, early_age_ma AS value FROM enriched WHERE early_age_ma < 0
UNION ALL SELECT 'latest_age_ma', occurrence_id, latest_age_ma FROM enriched WHERE latest_age_ma < 0
UNION ALL SELECT 'longitude', occurrence_id, longitude FROM enriched WHERE longitude < -180 OR longitude > 180
UNION ALL SELECT 'latitude', occurrence_id, latitude FROM enriched WHERE latitude < -90 OR latitude > 90
""")

CHECK_AGE_ORDER_SQL = with_models("""
SELECT 'age_order' AS test, occurrence_id, early_age_ma, latest_age_ma, midpoint_age_ma
FROM enriched WHERE early_age_ma < latest_age_ma
UNION ALL
SELECT 'midpoint_non_negative', occurrence_id, early_age_ma, latest_age_ma, midpoint_age_ma
FROM enriched WHERE midpoint_age_ma < 0
""")

CHECK_COORDINATE_COVERAGE_SQL = with_models("""
SELECT column_name, present, total,
       CASE WHEN total > 0 THEN present / total END AS proportion,
       total = 0 OR present / total >= 0.8 AS passed
FROM (SELECT 'longitude' AS column_name, count(longitude) AS present, count(*) AS total FROM enriched
      UNION ALL
      SELECT 'latitude', count(latitude), count(*) FROM enriched) t
""")

CHECK_NOT_NULL_MANY_SQL = with_models("""
SELECT 'county' AS column_name FROM stg_collections WHERE county IS NULL
UNION ALL SELECT 'formation' FROM stg_collections WHERE formation IS NULL
UNION ALL SELECT 'strat_group' FROM stg_collections WHERE strat_group IS NULL
UNION ALL SELECT 'strat_member' FROM stg_collections WHERE strat_member IS NULL
""")

CHECK_UNIQUE_MANY_SQL = with_models("""
SELECT 'collection_id' AS column_name, collection_id AS unique_field, count(*) AS n_records
FROM stg_collections WHERE collection_id IS NOT NULL GROUP BY collection_id HAVING count(*) > 1
UNION ALL
SELECT 'collection_name', collection_name, count(*)
FROM stg_collections WHERE collection_name IS NOT NULL GROUP BY collection_name HAVING count(*) > 1
""")

CHECK_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS failures, count(*) != 0 AS should_warn, count(*) != 0 AS should_error
FROM (SELECT oid FROM taxa WHERE oid IS NOT NULL GROUP BY oid HAVING count(*) > 1) t
"""

CHECK_SUMMARY_BY_COLUMN_SQL = with_models("""
SELECT column_name, count(*) AS failures FROM (
  SELECT 'county' AS column_name FROM stg_collections WHERE county IS NULL
  UNION ALL SELECT 'formation' FROM stg_collections WHERE formation IS NULL
  UNION ALL SELECT 'strat_group' FROM stg_collections WHERE strat_group IS NULL
  UNION ALL SELECT 'strat_member' FROM stg_collections WHERE strat_member IS NULL) v
GROUP BY column_name
""")

STORE_FAILURES_SQL = with_models("""
SELECT 'audit_collection_links' AS audit_table, CAST(count(*) AS BIGINT) AS failures,
       count(*) != 0 AS should_warn, count(*) != 0 AS should_error
FROM enriched e
WHERE e.collection_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_collections c WHERE c.collection_id = e.collection_id)
""")

TABLE_DIFF_SQL = """
SELECT CASE WHEN d > 0 THEN 'actual' ELSE 'expected' END AS side, oid, tid, par, sta,
       CAST(abs(d) AS BIGINT) AS n
FROM (SELECT oid, tid, par, sta, sum(s) AS d FROM (
        SELECT oid, tid, par, sta, 1 AS s FROM occurrence_opinions
        UNION ALL SELECT oid, tid, par, sta, -1 FROM taxonomic_opinions) u
      GROUP BY oid, tid, par, sta) g
WHERE d != 0
"""

SOURCE_FRESHNESS_SQL = """
SELECT max(fetched_at) AS max_loaded_at, TIMESTAMP '2026-01-01 00:00:00' AS snapshotted_at,
       CAST(trunc((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(max(fetched_at))) / 1000000.0) AS BIGINT)
         AS lag_seconds
FROM occurrence_revisions
"""

GENUS_RANGES_SQL = with_models("""
SELECT split_part(taxon_name, ' ', 1) AS genus, max(midpoint_age_ma) AS first_appearance_ma,
       min(midpoint_age_ma) AS last_appearance_ma, count(*) AS n_occurrences,
       count(DISTINCT collection_id) AS n_collections
FROM enriched WHERE taxon_name IS NOT NULL GROUP BY 1
""")

RANGE_THROUGH_RICHNESS_SQL = with_models("""
, g AS (SELECT max(midpoint_age_ma) AS fa, min(midpoint_age_ma) AS la
        FROM enriched WHERE taxon_name IS NOT NULL GROUP BY split_part(taxon_name, ' ', 1)),
d AS (SELECT * FROM g WHERE fa IS NOT NULL AND la IS NOT NULL),
bins AS (SELECT unnest(range(CAST(floor(min(la) / 10) * 10 AS BIGINT),
                             CAST(floor(max(fa) / 10) * 10 AS BIGINT) + 1, 10)) AS bin_start FROM d)
SELECT b.bin_start,
       (SELECT count(*) FROM d WHERE d.la < b.bin_start + 10 AND d.fa >= b.bin_start) AS range_through,
       (SELECT count(*) FROM d WHERE d.la >= b.bin_start AND d.la < b.bin_start + 10
                                 AND d.fa >= b.bin_start AND d.fa < b.bin_start + 10) AS singletons
FROM bins b
""")

DIVERSITY_BY_ENVIRONMENT_SQL = with_models("""
SELECT time_bin_start AS bin_start,
       CASE WHEN environment LIKE '%marine%' THEN 'marine'
            WHEN environment IS NOT NULL THEN 'non_marine' ELSE 'unknown' END AS env_class,
       count(*) AS occurrences, count(DISTINCT split_part(taxon_name, ' ', 1)) AS genera
FROM enriched WHERE time_bin_start IS NOT NULL GROUP BY 1, 2
""")

DIVERSITY_BY_COUNTRY_SQL = with_models("""
SELECT country_code, time_bin_start AS bin_start, count(*) AS occurrences,
       count(DISTINCT split_part(taxon_name, ' ', 1)) AS genera
FROM enriched WHERE time_bin_start IS NOT NULL GROUP BY 1, 2
""")

TAXON_COUNT_AUDIT_SQL = with_models("""
SELECT t.taxon_id, t.occurrence_count AS reported, coalesce(a.n, 0) AS actual,
       coalesce(a.n, 0) - t.occurrence_count AS difference
FROM stg_taxa t LEFT JOIN (SELECT taxon_id, count(*) AS n FROM stg_occurrences GROUP BY 1) a
  ON t.taxon_id = a.taxon_id
""")

COLLECTION_AGE_AUDIT_SQL = with_models("""
SELECT o.occurrence_id, o.collection_id, o.early_age_ma, o.latest_age_ma,
       c.early_age_ma AS collection_early_age_ma, c.latest_age_ma AS collection_latest_age_ma
FROM stg_occurrences o JOIN stg_collections c ON o.collection_id = c.collection_id
WHERE o.early_age_ma > c.early_age_ma OR o.latest_age_ma < c.latest_age_ma
""")

INTERVAL_AGE_AUDIT_SQL = with_models("""
SELECT e.occurrence_id, e.interval_id, e.midpoint_age_ma, g.early_age_ma AS interval_early_age_ma,
       g.latest_age_ma AS interval_latest_age_ma
FROM enriched e JOIN geologic_time g ON e.interval_id = g.interval_id
WHERE e.midpoint_age_ma IS NOT NULL
  AND (e.midpoint_age_ma < g.latest_age_ma OR e.midpoint_age_ma > g.early_age_ma)
""")

REFERENCE_CITATION_COUNTS_SQL = with_models("""
SELECT r.reference_id, r.publication_year,
       (SELECT count(*) FROM stg_occurrences o WHERE o.reference_id = r.reference_id) AS occurrences,
       (SELECT count(*) FROM stg_collections c WHERE c.reference_id = r.reference_id) AS collections,
       (SELECT count(*) FROM stg_taxonomic_opinions p WHERE p.reference_id = r.reference_id) AS opinions
FROM stg_references r
""")

COLLECTION_TAXON_LIST_SQL = with_models("""
, names AS (SELECT DISTINCT collection_id, taxon_name FROM enriched
            WHERE collection_id IS NOT NULL AND taxon_name IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY collection_id ORDER BY taxon_name) AS rn FROM names),
lists AS (SELECT collection_id, string_agg(taxon_name, ', ' ORDER BY taxon_name) AS names
          FROM ranked WHERE rn <= 20 GROUP BY 1),
counts AS (SELECT collection_id, count(*) AS n_names FROM names GROUP BY 1),
sites AS (SELECT DISTINCT collection_id FROM enriched WHERE collection_id IS NOT NULL)
SELECT s.collection_id, l.names, coalesce(c.n_names, 0) AS n_names
FROM sites s LEFT JOIN lists l USING (collection_id) LEFT JOIN counts c USING (collection_id)
""")

COUNTRY_MARINE_FLAG_SQL = with_models("""
SELECT country_code, bool_or(environment LIKE '%marine%') AS any_marine, count(*) AS n_sites
FROM stg_collections WHERE country_code IS NOT NULL GROUP BY 1
""")

TOP_COLLECTIONS_SQL = with_models("""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, collection_id) AS INTEGER) AS rank,
       collection_id, collection_name, occurrences
FROM (SELECT collection_id, max(collection_name) AS collection_name, count(*) AS occurrences
      FROM enriched WHERE collection_id IS NOT NULL GROUP BY 1) t
ORDER BY occurrences DESC, collection_id LIMIT 100
""")

RAREFIED_GENUS_RICHNESS_SQL = with_models("""
, pg AS (SELECT time_bin_start AS bin_start, split_part(taxon_name, ' ', 1) AS genus, count(*) AS n_g
         FROM enriched WHERE time_bin_start IS NOT NULL AND taxon_name IS NOT NULL GROUP BY 1, 2),
pb AS (SELECT bin_start, CAST(sum(n_g) AS BIGINT) AS n, count(*) AS genera FROM pg GROUP BY 1),
terms AS (SELECT pg.bin_start,
                 sum(CASE WHEN pb.n - pg.n_g >= 100
                          THEN 1 - exp(lgamma(pb.n - pg.n_g + 1) - lgamma(pb.n - pg.n_g - 100 + 1)
                                       - lgamma(pb.n + 1) + lgamma(pb.n - 100 + 1))
                          ELSE 1 END) AS e
          FROM pg JOIN pb USING (bin_start) WHERE pb.n >= 100 GROUP BY 1)
SELECT pb.bin_start, pb.n, pb.genera, terms.e AS expected_genera_100
FROM pb LEFT JOIN terms USING (bin_start)
""")

LATEST_OCCURRENCE_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY oid ORDER BY dmd DESC, fetched_at DESC) AS rn
  FROM occurrence_revisions) WHERE rn = 1
"""

DAILY_REVISION_COUNTS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT CAST(dmd AS DATE) AS day, count(*) AS edits, count(DISTINCT oid) AS occurrences,
             count(*) FILTER (WHERE fetched_at > dmd + INTERVAL 24 HOUR) AS late_rows
      FROM occurrence_revisions GROUP BY 1)
SELECT days.day, coalesce(edits, 0) AS edits, coalesce(occurrences, 0) AS occurrences,
       coalesce(late_rows, 0) AS late_rows
FROM days LEFT JOIN c USING (day)
"""

REVISION_CALENDAR_SQL = """
SELECT oid, dmd, CAST(dmd AS DATE) AS modified_date, date_trunc('month', dmd) AS month_start,
       CAST(CAST(dmd AS DATE) - CAST(dayofweek(dmd) AS INTEGER) AS DATE) AS week_start,
       last_day(CAST(dmd AS DATE)) AS month_end,
       CAST(CAST(fetched_at AS DATE) - CAST(dmd AS DATE) AS BIGINT) AS landing_days
FROM occurrence_revisions
"""

OCCURRENCE_EDIT_DAYS_SQL = """
SELECT DISTINCT oid, strftime(d, '%Y%m%d') AS day
FROM occurrence_revisions,
     LATERAL (SELECT unnest(range(CAST(dcr AS DATE), CAST(dmd AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d)
WHERE dcr IS NOT NULL
"""

UNION_OPINIONS_SQL = """
SELECT 'taxonomic' AS feed, * FROM taxonomic_opinions
UNION ALL SELECT 'occurrence', * FROM occurrence_opinions
"""

OPINIONS_IN_BOTH_SQL = "SELECT * FROM taxonomic_opinions INTERSECT SELECT * FROM occurrence_opinions"

OPINIONS_ONLY_IN_TAXONOMIC_FEED_SQL = "SELECT * FROM taxonomic_opinions EXCEPT SELECT * FROM occurrence_opinions"

PARSE_IDENTIFIED_NAMES_SQL = """
SELECT oid AS occurrence_id,
       CASE WHEN idn IS NOT NULL THEN string_split(idn, ' ')[1] END AS first_word,
       CASE WHEN len(string_split(idn, ' ')) >= 2 THEN string_split(idn, ' ')[2] END AS second_word,
       CASE WHEN idn IS NOT NULL THEN string_split(idn, ' ')[-1] END AS last_word,
       CAST(length(idn) AS BIGINT) AS name_length, CAST(strpos(idn, 'cf.') AS BIGINT) AS cf_position,
       md5(idn) AS name_md5
FROM occurrences
"""

OCCURRENCE_NAME_ARRAYS_SQL = """
SELECT oid AS occurrence_id, [idn, tna] AS names, [oei, oli] AS intervals,
       [idn, tna, oei, oli] AS all_labels
FROM occurrences
"""

APPLY_SQL_FUNCTION_SQL = with_models("""
SELECT occurrence_id, midpoint_age_ma, CAST(floor(midpoint_age_ma / 25) * 25 AS BIGINT) AS bin25
FROM enriched
""")

APPLY_AGGREGATE_FUNCTION_SQL = """
SELECT cid AS collection_id, max(eag) - min(lag) AS age_span, count(*) AS n_rows
FROM occurrences WHERE cid IS NOT NULL GROUP BY cid
"""

_OCC_CODES = "oid, cid, rid, idn, tid, tna, tdf, rnk, eag, oei, iid, lag, oli, lng, lat, pln, pla, pm1, gpl, flg"

INCREMENTAL_APPEND_SQL = f"""
SELECT {_OCC_CODES} FROM occurrences UNION ALL SELECT {_OCC_CODES} FROM occurrence_revisions
"""

INCREMENTAL_MERGE_SQL = f"""
WITH last AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY oid ORDER BY CAST(fetched_at AS DATE) DESC, dmd DESC,
                                 fetched_at DESC) AS rn
    FROM occurrence_revisions) WHERE rn = 1)
SELECT t.oid, {', '.join(f'CASE WHEN l.oid IS NOT NULL THEN l.{c} ELSE t.{c} END AS {c}' for c in _OCC_CODES.split(', ')[1:])}
FROM occurrences t LEFT JOIN last l ON t.oid = l.oid
UNION ALL
SELECT {_OCC_CODES} FROM last WHERE oid NOT IN (SELECT oid FROM occurrences)
"""

INCREMENTAL_DELETE_INSERT_SQL = f"""
WITH d AS (SELECT *, CAST(fetched_at AS DATE) AS land_date FROM occurrence_revisions),
last AS (SELECT oid, max(land_date) AS land_date FROM d GROUP BY oid)
SELECT {_OCC_CODES} FROM occurrences WHERE oid NOT IN (SELECT oid FROM last)
UNION ALL
SELECT {', '.join('d.' + c for c in _OCC_CODES.split(', '))} FROM d JOIN last USING (oid, land_date)
"""

_SLICE = "oid, dmd, fetched_at, cid, tid, tna, eag, lag, flg"

OVERWRITE_PARTITIONS_DYNAMIC_SQL = f"""
WITH d AS (SELECT {_SLICE}, CAST(dmd AS DATE) AS event_day, CAST(fetched_at AS DATE) AS land_date
           FROM occurrence_revisions),
last AS (SELECT event_day, max(land_date) AS land_date FROM d GROUP BY event_day)
SELECT {_SLICE}, event_day FROM d JOIN last USING (event_day, land_date)
"""

OVERWRITE_PARTITIONS_STATIC_SQL = f"""
WITH d AS (SELECT {_SLICE}, strftime(dmd, '%Y-%m') AS event_month FROM occurrence_revisions)
SELECT * FROM d WHERE fetched_at < TIMESTAMP '2025-07-01' AND event_month NOT IN ('2025-05', '2025-06')
UNION ALL
SELECT * FROM d WHERE fetched_at >= TIMESTAMP '2025-07-01'
"""

INCREMENTAL_HIGH_WATERMARK_SQL = f"""
SELECT {_SLICE} FROM occurrence_revisions
WHERE fetched_at >= (SELECT max(fetched_at) FROM occurrence_revisions
                     WHERE fetched_at < TIMESTAMP '2025-01-01')
"""

MICROBATCH_BACKFILL_SQL = f"""
WITH d AS (SELECT {_SLICE}, CAST(dmd AS DATE) AS event_day, fetched_at AS landed FROM occurrence_revisions)
SELECT {_SLICE}, event_day FROM d
WHERE landed < TIMESTAMP '2024-06-01' AND NOT (event_day >= DATE '2024-05-01' AND event_day < DATE '2024-06-01')
UNION ALL
SELECT {_SLICE}, event_day FROM d WHERE event_day >= DATE '2024-05-01' AND event_day < DATE '2024-06-01'
"""

PLATE_DIVERSITY_SQL = with_models("""
SELECT geoplate_id, time_bin_start AS bin_start, count(*) AS occurrences,
       count(DISTINCT split_part(taxon_name, ' ', 1)) AS genera, count(DISTINCT collection_id) AS sites
FROM enriched WHERE time_bin_start IS NOT NULL AND geoplate_id IS NOT NULL GROUP BY 1, 2
""")

PALEOLATITUDE_BANDS_SQL = with_models("""
SELECT CAST(floor(paleo_latitude / 10.0) * 10 AS BIGINT) AS band_start, time_bin_start AS bin_start,
       count(*) AS occurrences, count(DISTINCT split_part(taxon_name, ' ', 1)) AS genera
FROM enriched WHERE time_bin_start IS NOT NULL AND paleo_latitude IS NOT NULL GROUP BY 1, 2
""")

TAXON_RANGE_CHECK_SQL = with_models("""
SELECT t.taxon_id, t.taxon_name, t.first_appearance_early_ma AS stated_oldest_ma,
       t.last_appearance_late_ma AS stated_youngest_ma, o.observed_oldest_ma, o.observed_youngest_ma,
       o.n_dated,
       coalesce(o.observed_oldest_ma > t.first_appearance_early_ma, false)
         OR coalesce(o.observed_youngest_ma < t.last_appearance_late_ma, false) AS outside_range
FROM stg_taxa t JOIN (
  SELECT taxon_id, max(midpoint_age_ma) AS observed_oldest_ma, min(midpoint_age_ma) AS observed_youngest_ma,
         count(*) AS n_dated
  FROM enriched WHERE taxon_id IS NOT NULL AND midpoint_age_ma IS NOT NULL GROUP BY 1) o
  ON t.taxon_id = o.taxon_id
""")
