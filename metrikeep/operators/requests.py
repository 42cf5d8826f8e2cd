"""The administration request log: one row per call, with the request type in `action`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARGUMENTS = {
    "maintenance": ("host",),
    "close": ("triggerid", "time_till", "max_problems", "confirmed"),
    "macro": ("macro", "value"),
    "sla": ("from_s", "to_s"),
    "template": (
        "root_oid",
        "template_name",
        "snmp_version",
        "sec_level",
        "auth_protocol",
        "priv_protocol",
    ),
}


def filter_requests_by_action(requests: DataFrame, action: str) -> DataFrame:
    """Return the requests for `action`, selecting only the columns that apply to it."""
    return requests.where(F.col("action") == action).select(
        "requestid", "clock", *ARGUMENTS[action]
    )
