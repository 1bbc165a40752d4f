"""Column lists and types of the ticket record and its inputs."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "numero_ticket"

# The ticket table, in storage order, with its Spark types.
TICKET_COLUMNS: list[tuple[str, T.DataType]] = [
    ("numero_ticket", T.StringType()),
    ("etat", T.StringType()),
    ("date_debut_ticket", T.TimestampNTZType()),
    ("date_creation", T.TimestampNTZType()),
    ("date_retablissement", T.TimestampNTZType()),
    ("date_cloture", T.TimestampNTZType()),
    ("description", T.StringType()),
    ("id", T.StringType()),
    ("client", T.StringType()),
    ("site_client", T.StringType()),
    ("categ", T.StringType()),
    ("criticite", T.StringType()),
    ("week_creation", T.IntegerType()),
    ("year_creation", T.IntegerType()),
    ("week_cloture", T.IntegerType()),
    ("year_cloture", T.IntegerType()),
    ("service", T.StringType()),
    ("detail_service", T.StringType()),
    ("niveau_resolution", T.StringType()),
    ("duree_traitement_mn_oceane", T.IntegerType()),
    ("duree_traitement_mn_global", T.IntegerType()),
    ("duree_retablissement_mn", T.IntegerType()),
    ("duree_gel_mn", T.IntegerType()),
    ("gtr_respectee", T.IntegerType()),
    ("cause_retard_gtr", T.StringType()),
    ("action_resolution", T.StringType()),
    ("famille_probleme", T.StringType()),
    ("detail_probleme", T.StringType()),
    ("acces_last_mile", T.StringType()),
    ("rsp", T.StringType()),
    ("site_client_corresp_local_2", T.StringType()),
    ("dms", T.TimestampNTZType()),
    ("type_produit", T.StringType()),
    ("type_ticket", T.StringType()),
    ("engagement", T.StringType()),
    ("source_file", T.StringType()),
    ("ingestion_timestamp", T.TimestampNTZType()),
]

TICKET_NAMES: list[str] = [name for name, _ in TICKET_COLUMNS]
TICKET_TYPES: dict[str, T.DataType] = dict(TICKET_COLUMNS)
TICKET_SCHEMA = T.StructType([T.StructField(n, t, n != KEY) for n, t in TICKET_COLUMNS])

# Business columns (everything but the two lineage columns).
BUSINESS_NAMES: list[str] = TICKET_NAMES[:-2]

TIMESTAMP_COLUMNS = [n for n, t in TICKET_COLUMNS if isinstance(t, T.TimestampNTZType)]
BUSINESS_TIMESTAMPS = [n for n in TIMESTAMP_COLUMNS if n != "ingestion_timestamp"]
INT_COLUMNS = [n for n, t in TICKET_COLUMNS if isinstance(t, T.IntegerType)]
DURATION_COLUMNS = [
    "duree_traitement_mn_oceane",
    "duree_traitement_mn_global",
    "duree_retablissement_mn",
    "duree_gel_mn",
]
# Integer columns that are truncated rather than rounded when read from text.
TRUNCATED_INT_COLUMNS = [n for n in INT_COLUMNS if n not in DURATION_COLUMNS]

# Sheet titles of the exported workbooks, as written by the ticketing tool, and
# the ticket column each one fills (35 business columns).
SHEET_TITLES: list[tuple[str, str]] = [
    ("N° ticket", "numero_ticket"),
    ("Etat", "etat"),
    ("Date début ticket", "date_debut_ticket"),
    ("Date création", "date_creation"),
    ("Date rétablissement", "date_retablissement"),
    ("Date clôture", "date_cloture"),
    ("Description", "description"),
    ("ID", "id"),
    ("Client", "client"),
    ("Site Client", "site_client"),
    ("Catég", "categ"),
    ("Criticité", "criticite"),
    ("Week Creation", "week_creation"),
    ("Year Creation", "year_creation"),
    ("Week Cloture", "week_cloture"),
    ("Year Cloture", "year_cloture"),
    ("Service", "service"),
    ("Détail Service", "detail_service"),
    ("Niveau Résolution", "niveau_resolution"),
    ("Durée de traitement (mn) OCEANE", "duree_traitement_mn_oceane"),
    ("Durée de traitement (mn) GLOBAL", "duree_traitement_mn_global"),
    ("Durée de rétablissement (mn)", "duree_retablissement_mn"),
    ("Durée gel (mn)", "duree_gel_mn"),
    ("GTR respectée ?", "gtr_respectee"),
    ("Cause Retard GTR", "cause_retard_gtr"),
    ("Action de résolution", "action_resolution"),
    ("Famille de problème", "famille_probleme"),
    ("Détail problème", "detail_probleme"),
    ("Acces Last Mile", "acces_last_mile"),
    ("RSP", "rsp"),
    ("Site client corresp. local 2", "site_client_corresp_local_2"),
    ("DMS", "dms"),
    ("Type produit", "type_produit"),
    ("Type ticket", "type_ticket"),
    ("Engagement", "engagement"),
]

# Other inputs.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("kafka_partition", T.IntegerType(), False),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("msg_time", T.TimestampNTZType(), False),
    ]
)
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modification_time", T.TimestampNTZType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)
