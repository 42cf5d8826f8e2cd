"""Enum codes and table names for the monitoring data model."""

# Default time zone for partitions, backup folders and log timestamps. Jobs can override it.
LOCAL_ZONE = "Europe/Riga"

HOUR = 3_600
DAY = 86_400

# mon_hosts.status and mon_hosts.available
HOST_MONITORED = 0
HOST_PAUSED = 1
HOST_UNREACHABLE = 2

# mon_items.status
ITEM_ENABLED = 0
ITEM_DISABLED = 1

# mon_items.flags; the other two kinds, discovery rules and prototypes, store no data.
ITEM_PLAIN = 0
ITEM_DISCOVERED = 4

# mon_items.type
ITEM_TYPE_BY_SNMP_VERSION = {1: 1, 2: 4, 3: 6}
ITEM_TYPE_TRAP = 17

# mon_items.value_type
VALUE_FLOAT = 0
VALUE_STRING = 1
VALUE_LOG = 2
VALUE_UNSIGNED = 3
VALUE_TEXT = 4

# mon_items.delta
DELTA_AS_IS = 0
DELTA_PER_SECOND = 1
DELTA_CHANGE = 2

# mon_events.source, mon_events.object and mon_events.value
SOURCE_TRIGGER = 0
SOURCE_INTERNAL = 3
OBJECT_TRIGGER = 0
OBJECT_ITEM = 4
EVENT_PROBLEM = 1

# Maps each series to the value type of its items.
SERIES_VALUE_TYPES = {
    "history": VALUE_FLOAT,
    "history_uint": VALUE_UNSIGNED,
    "history_str": VALUE_STRING,
    "history_log": VALUE_LOG,
    "history_text": VALUE_TEXT,
    "trends": VALUE_FLOAT,
    "trends_uint": VALUE_UNSIGNED,
}
SERIES = tuple(SERIES_VALUE_TYPES)
RAW_NUMERIC_SERIES = ("history", "history_uint")
TREND_SERIES = ("trends", "trends_uint")
TEXT_AND_TREND_SERIES = tuple(name for name in SERIES if name not in RAW_NUMERIC_SERIES)

# Composite key of a time series. `itemid` comes first because it is the better sort key.
SERIES_KEY = ["itemid", "series"]

# All tables in a monitoring database except samples.
CONFIG_TABLES = (
    "mon_hosts",
    "mon_items",
    "mon_triggers",
    "mon_events",
    "bookkeeping",
    "global_macros",
)
DATABASE_TABLES = (*CONFIG_TABLES, "mon_samples")
