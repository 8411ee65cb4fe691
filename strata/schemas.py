"""Declared schemas of the raw tables and the renames applied when they are staged.

Every raw field is nullable: the paged API omits NULL fields, so a field missing from a page or
from a landed file must read as NULL rather than fail the load.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw occurrence fields, in the order the API and the raw table use.
OCCURRENCE_FIELDS: list[tuple[str, T.DataType]] = [
    ("oid", S), ("cid", S), ("rid", S), ("idn", S), ("tid", S), ("tna", S), ("tdf", S),
    ("rnk", L), ("eag", D), ("oei", S), ("iid", S), ("lag", D), ("oli", S), ("lng", D),
    ("lat", D), ("pln", D), ("pla", D), ("pm1", S), ("gpl", L), ("flg", S),
]

COLLECTION_FIELDS: list[tuple[str, T.DataType]] = [
    ("oid", S), ("rid", S), ("nam", S), ("oei", S), ("oli", S), ("eag", D), ("lag", D),
    ("lng", D), ("lat", D), ("pln", D), ("pla", D), ("pm1", S), ("gpl", S), ("cc2", S),
    ("stp", S), ("cny", S), ("sfm", S), ("sgr", S), ("smb", S), ("env", S),
]

TAXON_FIELDS: list[tuple[str, T.DataType]] = [
    ("oid", S), ("nam", S), ("rnk", L), ("noc", L), ("par", S), ("rid", S), ("fea", D),
    ("fla", D), ("lea", D), ("lla", D), ("phl", S), ("cll", S), ("odl", S), ("fml", S),
    ("gnl", S), ("flg", S),
]

OPINION_FIELDS: list[tuple[str, T.DataType]] = [
    ("oid", S), ("otp", S), ("rnk", L), ("nam", S), ("tid", S), ("vid", S), ("sta", S),
    ("prl", S), ("par", S), ("spl", S), ("oat", S), ("opy", L), ("rid", S),
]

REFERENCE_FIELDS: list[tuple[str, T.DataType]] = [
    ("oid", S), ("pty", S), ("tit", S), ("pby", L), ("ai1", S), ("al1", S), ("pbt", S),
    ("vol", S), ("pgf", S), ("pgl", S), ("lan", S),
]

INTERVAL_FIELDS: list[tuple[str, T.DataType]] = [
    ("oid", S), ("tsc", S), ("nam", S), ("itp", S), ("pid", S), ("abr", S), ("col", S),
    ("lag", D), ("eag", D), ("rid", S),
]

TIMESCALE_FIELDS: list[tuple[str, T.DataType]] = [
    ("oid", S), ("nam", S), ("lag", D), ("eag", D), ("loc", S), ("rid", S),
]

REVISION_FIELDS: list[tuple[str, T.DataType]] = [
    ("oid", S), ("dmd", TS), ("fetched_at", TS), ("dcr", TS),
] + [f for f in OCCURRENCE_FIELDS if f[0] != "oid"]

API_PAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("run_id", S), ("endpoint", S), ("offset", L), ("page_size", L),
    ("status", T.IntegerType()), ("body", S), ("fetched_at", TS),
]

RAW_SCHEMAS: dict[str, T.StructType] = {
    "occurrences": _struct(OCCURRENCE_FIELDS),
    "collections": _struct(COLLECTION_FIELDS),
    "taxa": _struct(TAXON_FIELDS),
    "taxonomic_opinions": _struct(OPINION_FIELDS),
    "occurrence_opinions": _struct(OPINION_FIELDS),
    "refs": _struct(REFERENCE_FIELDS),
    "intervals": _struct(INTERVAL_FIELDS),
    "timescales": _struct(TIMESCALE_FIELDS),
    "occurrence_revisions": _struct(REVISION_FIELDS),
    "api_pages": _struct(API_PAGE_FIELDS),
}

RAW_TABLES = (
    "occurrences", "collections", "taxa", "taxonomic_opinions", "occurrence_opinions",
    "refs", "intervals", "timescales",
)

# Staged name <- raw code, in staged column order.
STAGE_RENAMES: dict[str, list[tuple[str, str]]] = {
    "occurrences": [
        ("collection_id", "cid"), ("occurrence_id", "oid"), ("reference_id", "rid"),
        ("identified_name", "idn"), ("taxon_id", "tid"), ("taxon_name", "tna"),
        ("taxonomic_difference_flag", "tdf"), ("taxonomic_rank", "rnk"),
        ("early_age_ma", "eag"), ("early_interval", "oei"), ("interval_id", "iid"),
        ("latest_age_ma", "lag"), ("late_interval", "oli"), ("longitude", "lng"),
        ("latitude", "lat"), ("paleo_longitude", "pln"), ("paleo_latitude", "pla"),
        ("paleo_model", "pm1"), ("geoplate_id", "gpl"), ("record_flags", "flg"),
    ],
    "collections": [
        ("collection_id", "oid"), ("reference_id", "rid"), ("collection_name", "nam"),
        ("early_interval", "oei"), ("late_interval", "oli"), ("early_age_ma", "eag"),
        ("latest_age_ma", "lag"), ("longitude", "lng"), ("latitude", "lat"),
        ("paleo_longitude", "pln"), ("paleo_latitude", "pla"), ("paleo_model", "pm1"),
        ("geoplate_id", "gpl"), ("country_code", "cc2"), ("state_province", "stp"),
        ("county", "cny"), ("formation", "sfm"), ("strat_group", "sgr"),
        ("strat_member", "smb"), ("environment", "env"),
    ],
    "taxa": [
        ("taxon_id", "oid"), ("taxon_name", "nam"), ("taxon_rank_code", "rnk"),
        ("occurrence_count", "noc"), ("parent_taxon_id", "par"), ("reference_id", "rid"),
        ("first_appearance_early_ma", "fea"), ("first_appearance_late_ma", "fla"),
        ("last_appearance_early_ma", "lea"), ("last_appearance_late_ma", "lla"),
        ("phylum", "phl"), ("taxon_class", "cll"), ("taxon_order", "odl"),
        ("family", "fml"), ("genus", "gnl"), ("record_flags", "flg"),
    ],
    "taxonomic_opinions": [
        ("opinion_id", "oid"), ("opinion_type_code", "otp"), ("taxonomic_rank_code", "rnk"),
        ("taxon_name", "nam"), ("taxon_id", "tid"), ("name_variant_id", "vid"),
        ("opinion_status", "sta"), ("parent_taxon_name", "prl"), ("parent_taxon_id", "par"),
        ("spelling_reason", "spl"), ("opinion_author", "oat"),
        ("opinion_publication_year", "opy"), ("reference_id", "rid"),
    ],
    "refs": [
        ("reference_id", "oid"), ("publication_type", "pty"), ("reference_title", "tit"),
        ("publication_year", "pby"), ("author1_first_initial", "ai1"),
        ("author1_last_name", "al1"), ("publication_name", "pbt"), ("volume", "vol"),
        ("page_first", "pgf"), ("page_last", "pgl"), ("language", "lan"),
    ],
    "intervals": [
        ("interval_id", "oid"), ("timescale_id", "tsc"), ("interval_name", "nam"),
        ("interval_type", "itp"), ("parent_interval_id", "pid"), ("abbreviation", "abr"),
        ("color_hex", "col"), ("latest_age_ma", "lag"), ("early_age_ma", "eag"),
        ("reference_id", "rid"),
    ],
    "timescales": [
        ("timescale_id", "oid"), ("timescale_name", "nam"), ("latest_age_ma", "lag"),
        ("early_age_ma", "eag"), ("geographic_scope", "loc"), ("reference_id", "rid"),
    ],
}
STAGE_RENAMES["occurrence_opinions"] = STAGE_RENAMES["taxonomic_opinions"]

LOADED_AT = "_dbt_loaded_at"

# API endpoint -> raw table, in the order a full refresh loads them.
ENDPOINT_TABLES: list[tuple[str, str]] = [
    ("occs/list.json", "occurrences"),
    ("colls/list.json", "collections"),
    ("taxa/list.json", "taxa"),
    ("taxa/opinions.json", "taxonomic_opinions"),
    ("occs/opinions.json", "occurrence_opinions"),
    ("refs/list.json", "refs"),
    ("intervals/list.json", "intervals"),
    ("timescales/list.json", "timescales"),
]

# What each endpoint is asked for: which records, and the field blocks beyond its basic columns.
# Only classification opinions are fetched; pass op_type "all" for every kind.
ENDPOINT_PARAMS: dict[str, dict[str, str]] = {
    "occs/list.json": {"all_records": "True", "show": "coords,paleoloc"},
    "colls/list.json": {"all_records": "True", "show": "coords,paleoloc,loc,strat,geo"},
    "taxa/list.json": {"all_records": "True", "show": "app,classext"},
    "taxa/opinions.json": {"all_taxa": "True", "op_type": "class"},
    "occs/opinions.json": {"all_records": "True", "op_type": "class"},
    "refs/list.json": {"all_records": "True"},
    "intervals/list.json": {"all_records": "True"},
    "timescales/list.json": {"all_records": "True"},
}

# Endpoints read as one bounded window (the first thousand records) rather than to the end.
WINDOWED_ENDPOINTS: dict[str, int] = {
    "occs/list.json": 1000,
    "colls/list.json": 1000,
    "taxa/list.json": 1000,
}


def fields_of(table: str) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in RAW_SCHEMAS[table].fields]
