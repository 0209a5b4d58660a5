"""Attribute key normalisation of the collector's own diagnostic logs.

The controller client library logs camelCase attribute keys; a downstream
collector renames a fixed list of them to snake_case for one collector
service.  When a camelCase key has a non-null value it replaces any value
under the snake_case key and is removed; with a null value it is only
removed.  All other keys stay as they are.

The rename is pure map arithmetic (``map_filter``, ``transform_keys``,
``map_concat`` over disjoint key sets), so it runs inside generated code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SERVICE = "plant-collector"

# camelCase attribute keys that are renamed, in alphabetical order
RENAMED_KEYS = [
    "consecutiveFailures", "currentID", "cycleTime", "deviceInfo", "deviceState", "errorCode", "errorDesc",
    "fromDeviceState", "fromState", "indexGroup", "indexOffset", "invokeID", "isRaw", "localAMS", "localPort",
    "maxFailures", "netID", "pollerID", "previousRestartIndex", "readLength", "restartIndex", "routerAddr",
    "sendOnChange", "stampCount", "targetPort", "toDeviceState", "toState", "totalPacketLength", "writeLength",
]


def snake_case(key: str) -> str:
    """Each run of capitals after a lower-case letter or digit becomes '_' + the run in lower case."""
    return re.sub(r"([a-z0-9])([A-Z]+)", lambda m: m.group(1) + "_" + m.group(2).lower(), key)


def rename_map(keys: list[str] | None = None) -> dict[str, str]:
    return {k: snake_case(k) for k in (keys or RENAMED_KEYS)}


def _lit_map(d: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def normalise_keys(attrs: Column, keys: list[str] | None = None) -> Column:
    """Rename the listed camelCase keys of a map<string,string> to snake_case."""
    fwd = rename_map(keys)
    back = {v: k for k, v in fwd.items()}
    camel = F.array(*[F.lit(k) for k in fwd])
    to_snake = _lit_map(fwd)
    to_camel = _lit_map(back)
    moved = F.map_filter(attrs, lambda k, v: F.array_contains(camel, k) & v.isNotNull())
    def shadowed(k):
        # a snake key is shadowed when its camelCase source carries a non-null value
        src = F.element_at(to_camel, k)
        return F.coalesce(src.isNotNull() & F.element_at(attrs, F.coalesce(src, F.lit(""))).isNotNull(), F.lit(False))

    kept = F.map_filter(attrs, lambda k, v: ~F.array_contains(camel, k) & ~shadowed(k))
    return F.map_concat(kept, F.transform_keys(moved, lambda k, v: F.element_at(to_snake, k)))
