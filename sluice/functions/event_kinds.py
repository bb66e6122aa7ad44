"""Event kinds of a change-data-capture log.

An event's ``type`` header holds either a numeric kind code or a kind name in any
case; anything else is ``UNKNOWN``. The lookup tables are small fixed literals,
so classification is a map lookup inside the projection, with no join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.parsing import INTEGER_TEXT

UNKNOWN = "UNKNOWN"
UNKNOWN_CODE = -1

# Schema-change event kinds, codes 1 to 40 in this order.
SCHEMA_KINDS = [
    "CREATE_SCHEMA", "DROP_SCHEMA", "CREATE_TABLE", "DROP_TABLE", "ADD_COLUMN",
    "DROP_COLUMN", "ADD_INDEX", "DROP_INDEX", "ADD_FOREIGN_KEY", "DROP_FOREIGN_KEY",
    "TRUNCATE_TABLE", "MODIFY_COLUMN", "REBASE_AUTO_ID", "RENAME_TABLE", "SET_DEFAULT_VALUE",
    "SHARD_ROW_ID", "MODIFY_TABLE_COMMENT", "RENAME_INDEX", "ADD_TABLE_PARTITION",
    "DROP_TABLE_PARTITION", "CREATE_VIEW", "MODIFY_TABLE_CHARSET_AND_COLLATE",
    "TRUNCATE_TABLE_PARTITION", "DROP_VIEW", "RECOVER_TABLE", "MODIFY_SCHEMA_CHARSET_AND_COLLATE",
    "LOCK_TABLE", "UNLOCK_TABLE", "REPAIR_TABLE", "SET_TIFLASH_REPLICA",
    "UPDATE_TIFLASH_REPLICA_STATUS", "ADD_PRIMARY_KEY", "DROP_PRIMARY_KEY", "CREATE_SEQUENCE",
    "ALTER_SEQUENCE", "DROP_SEQUENCE", "ALTER_TABLE", "CREATE_INDEX", "CREATE_USER", "DROP_USER",
]
SCHEMA_KINDS_FIRST_CODE = 1

# Row, statement and log event kinds, codes 101 to 116 in this order.
LOG_KINDS = [
    "INSERT", "DELETE", "UPDATE", "QUERY", "ALTER", "TRUNCATE", "DROP", "RENAME",
    "CREATE", "ERASE", "CINDEX", "DINDEX", "GTID", "XACOMMIT", "XAROLLBACK", "MHEARTBEAT",
]
LOG_KINDS_FIRST_CODE = 101

# Kinds that change rows rather than schema.
DML_KINDS = ("INSERT", "DELETE", "UPDATE", "QUERY")

KIND_BY_CODE: dict[int, str] = {UNKNOWN_CODE: UNKNOWN}
KIND_BY_CODE.update({SCHEMA_KINDS_FIRST_CODE + i: k for i, k in enumerate(SCHEMA_KINDS)})
KIND_BY_CODE.update({LOG_KINDS_FIRST_CODE + i: k for i, k in enumerate(LOG_KINDS)})
CODE_BY_KIND: dict[str, int] = {k: c for c, k in KIND_BY_CODE.items()}


def _literal_map(mapping: dict) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def kind_code(type_text: Column) -> Column:
    """Numeric kind code of a ``type`` header value; -1 when unknown or null."""
    by_code = _literal_map(KIND_BY_CODE)
    by_name = _literal_map(CODE_BY_KIND)
    as_int = F.when(type_text.rlike(INTEGER_TEXT), type_text.try_cast("int"))
    from_code = F.when(by_code[as_int].isNotNull(), as_int)
    code = F.when(type_text.rlike(INTEGER_TEXT), from_code).otherwise(by_name[F.upper(type_text)])
    return F.coalesce(code, F.lit(UNKNOWN_CODE)).cast("int")


def kind_name(code: Column) -> Column:
    """Kind name of a code produced by :func:`kind_code`."""
    return _literal_map(KIND_BY_CODE)[code]
