"""Declared schemas of a site's tables.

Each table lists the columns the rules need, with their Spark types. Loading casts
the declared columns (so an unsigned-decimal id from a database source becomes a
bigint) and passes any other column through unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, TS = T.LongType(), T.StringType(), T.TimestampNTZType()

TABLE_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "posts": [("ID", L), ("post_author", L), ("post_date_gmt", TS), ("post_type", S),
              ("post_status", S), ("post_parent", L), ("post_title", S), ("post_name", S)],
    "postmeta": [("meta_id", L), ("post_id", L), ("meta_key", S), ("meta_value", S)],
    "comments": [("comment_ID", L), ("comment_post_ID", L), ("comment_author", S),
                 ("comment_date_gmt", TS), ("comment_content", S), ("comment_approved", S),
                 ("comment_type", S), ("comment_parent", L)],
    "commentmeta": [("meta_id", L), ("comment_id", L), ("meta_key", S), ("meta_value", S)],
    "termmeta": [("meta_id", L), ("term_id", L), ("meta_key", S), ("meta_value", S)],
    "terms": [("term_id", L), ("name", S), ("slug", S)],
    "term_taxonomy": [("term_taxonomy_id", L), ("term_id", L), ("taxonomy", S),
                      ("description", S), ("parent", L), ("count", L)],
    "term_relationships": [("object_id", L), ("term_taxonomy_id", L), ("term_order", L)],
    "users": [("ID", L), ("user_login", S), ("user_email", S), ("user_registered", TS)],
    "usermeta": [("umeta_id", L), ("user_id", L), ("meta_key", S), ("meta_value", S)],
    "site_options": [("option_id", L), ("option_name", S), ("option_value", S), ("autoload", S)],
    "scheduler_actions": [("action_id", L), ("hook", S), ("status", S),
                          ("scheduled_date_gmt", TS), ("args", S), ("attempts", L)],
    "scheduler_logs": [("log_id", L), ("action_id", L), ("message", S), ("log_date_gmt", TS)],
    "cleanup_log": [("file_name", S), ("line", S)],
}

# Tables every cleanup needs: if one is missing, an empty stand-in would make every
# child row look orphaned, so loading fails instead.
REQUIRED_TABLES = ("posts", "postmeta", "comments", "commentmeta", "term_taxonomy",
                   "term_relationships", "users", "usermeta", "site_options", "terms", "termmeta")
# Tables whose absence only disables the rules that read them.
OPTIONAL_TABLES = ("scheduler_actions", "scheduler_logs", "cleanup_log")
# The tables a site scan reports, in report order.
SCANNED_TABLES = REQUIRED_TABLES + ("scheduler_actions", "scheduler_logs")
# Names that a site's own database gives to tables, looked for where ours is absent.
DATABASE_NAMES = {"site_options": "options", "scheduler_actions": "actionscheduler_actions",
                  "scheduler_logs": "actionscheduler_logs"}

# Row key of each table, used to remove rows by key and to order capped batches.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "posts": ("ID",),
    "postmeta": ("meta_id",),
    "comments": ("comment_ID",),
    "commentmeta": ("meta_id",),
    "termmeta": ("meta_id",),
    "terms": ("term_id",),
    "term_taxonomy": ("term_taxonomy_id",),
    "term_relationships": ("object_id", "term_taxonomy_id"),
    "users": ("ID",),
    "usermeta": ("umeta_id",),
    "site_options": ("option_id",),
    "scheduler_actions": ("action_id",),
    "scheduler_logs": ("log_id",),
}


def struct_type(table: str) -> T.StructType:
    """The declared StructType of a table."""
    return T.StructType([T.StructField(n, t, True) for n, t in TABLE_SCHEMAS[table]])
