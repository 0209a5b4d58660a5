"""Message classifier for controller system-logger entries.

The catalogue below lists, in rule order, the known message shapes of the
controller runtime's system logger: a pattern id, its functional category and
either a regular expression with named groups (whole-body match) or an exact
text.  A message gets ``tclogger_matched``; the *last* matching rule sets
``tclogger_pattern`` and ``tclogger_category``; every matching rule contributes
its named groups as string attributes, the *first* rule keeping a name that
two rules share.

The expressions are written in RE2 syntax (``(?P<name>...)``, ``$`` only at the
very end of the text, ``.`` not matching a newline).  :func:`java_regex`
rewrites them for Spark's Java engine at plan time: named groups become
positional groups, the final ``$`` becomes ``\\z`` and the pattern runs in
UNIX_LINES mode, so the two engines accept exactly the same messages.  Each
regex is evaluated once per row as a literal, so Spark compiles it once per
task rather than per row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule catalogue, in rule order: (pattern, category, kind, expression or text).
RULES = [
    ("license_status", "licensing", "regex",
     r"^license validation status is (?P<tclogger_license_status>\w+)\((?P<tclogger_license_code>\d+)\)$"),
    ("no_license", "licensing", "equals",
     "No license found!"),
    ("server_lifecycle", "lifecycle", "regex",
     r"^(?P<tclogger_action>Shutting down|Initializing|Starting) TwinCAT Server (?P<tclogger_server>.+)\.$"),
    ("system_start", "lifecycle", "regex",
     r"^TwinCAT System Start: AdsState: (?P<tclogger_ads_state>\d+) NumProc: (?P<tclogger_num_proc>\d+)$"),
    ("system_start_completed", "lifecycle", "regex",
     r"^TwinCAT system start completed\. AdsState: >(?P<tclogger_ads_state>\d+)<$"),
    ("activate_configuration", "configuration", "regex",
     r"^Activate configuration performed from '(?P<tclogger_source_host>[^']+)' \((?P<tclogger_source_net_id>[^)]+)\) by '(?P<tclogger_user>[^']+)'$"),
    ("safety_group_no_errors", "safety", "regex",
     r"^'(?P<tclogger_source>Safety Controller \([^)]+\))': \(0x(?P<tclogger_code>[0-9A-Fa-f]+)\) The (?P<tclogger_group>\d+)\. group has no more errors$"),
    ("safety_fsoe_watchdog_expired", "safety", "regex",
     r"^'(?P<tclogger_source>Safety Controller \([^)]+\))': \(0x(?P<tclogger_code>[0-9A-Fa-f]+)\) The FSoE-Watchdog of the (?P<tclogger_connection>\d+)\. connection has been expired in state (?P<tclogger_state>\w+)$"),
    ("drive_safety_switch_off", "safety", "regex",
     r"^'(?P<tclogger_drive>[^']+)': 0x (?P<tclogger_code>[0-9A-Fa-f]+), Safety switch off while the axis was enabled\.$"),
    ("drive_safety_card_activated", "safety", "regex",
     r"^'(?P<tclogger_drive>[^']+)': 0x (?P<tclogger_code>[0-9A-Fa-f]+), Safety card: safety card activated - internal reaction$"),
    ("encoder_watchdog_error", "motion", "regex",
     r"^'(?P<tclogger_terminal>[^']+)': \(0x(?P<tclogger_code>[0-9A-Fa-f]+)\) Encoder Watchdog Error, channel: \{(?P<tclogger_channel>[^}]+)\}$"),
    ("distributed_clocks_sync_lost", "motion", "regex",
     r"^'(?P<tclogger_drive>[^']+)': 0x (?P<tclogger_code>[0-9A-Fa-f]+), Distributed clocks: Process data synchronization lost$"),
    ("drive_c1d_error", "motion", "regex",
     r"^'TCNC' \((?P<tclogger_tcnc_id>\d+)\): '(?P<tclogger_axis>[^']+)' \(Axis-ID: (?P<tclogger_axis_id>\d+), Drive-ID: (?P<tclogger_drive_id>\d+)\): The hardware drive device has a C1D error like '(?P<tclogger_fault>[^']+)' \(error: 0x(?P<tclogger_error_code>[0-9A-Fa-f]+), Status1\+2=0x(?P<tclogger_status12>[0-9A-Fa-f]+), Ctrl1=0x(?P<tclogger_ctrl1>[0-9A-Fa-f]+), SetVelo=(?P<tclogger_set_velo>-?\d+\.\d+), PosDiff=(?P<tclogger_pos_diff>-?\d+\.\d+)\)$"),
    ("axis_invalid_io_data", "motion", "regex",
     r"^'TCNC' \((?P<tclogger_tcnc_id>\d+)\): '(?P<tclogger_axis>[^']+)' \(Axis-ID: (?P<tclogger_axis_id>\d+), Drive-ID: (?P<tclogger_drive_id>\d+)\): Axis detects for more than (?P<tclogger_cycles>\d+) consecutive nc cycles invalid IO data \((?P<tclogger_io_detail>.+?)\) \(error-code: 0x(?P<tclogger_error_code>[0-9A-Fa-f]+)\) !$"),
    ("axis_drive_state_change", "motion", "regex",
     r"^'TCNC' \((?P<tclogger_tcnc_id>\d+)\): '(?P<tclogger_axis>[^']+)' \(Axis-ID: (?P<tclogger_axis_id>\d+), Drive-ID: (?P<tclogger_drive_id>\d+)\): Unexpected state change from '(?P<tclogger_from_state>[^']+)' or '(?P<tclogger_alt_from_state>[^']+)' to the DriveState 0x(?P<tclogger_drive_state>[0-9A-Fa-f]+) => DriveControl: '(?P<tclogger_drive_control>[^']+)' \(0x(?P<tclogger_drive_control_code>[0-9A-Fa-f]+)\), \(StatusByte(?P<tclogger_status_byte_num>\d+)=0x(?P<tclogger_status_byte_val>[0-9A-Fa-f]+)\)$"),
    ("fieldbus_communication_interrupted", "motion", "regex",
     r"^'(?P<tclogger_slave>[^']+)' Communication interrupted$"),
    ("uasv_axis_status", "motion", "regex",
     r"^UASv \(AxisID (?P<tclogger_axis_id>\d+), CmdNo=(?P<tclogger_cmd_no>\d+), (?P<tclogger_state_code>\d+) \((?P<tclogger_state_name>\w+)\), CurPos=(?P<tclogger_cur_pos>-?[\d.]+(?:e[+-]?\d+)?), CurVelo=(?P<tclogger_cur_velo>-?[\d.]+(?:e[+-]?\d+)?), CurAcc=(?P<tclogger_cur_acc>-?[\d.]+(?:e[+-]?\d+)?)\) StartPos=(?P<tclogger_start_pos>-?[\d.]+(?:e[+-]?\d+)?); EndPos=(?P<tclogger_end_pos>-?[\d.]+(?:e[+-]?\d+)?); Velo=(?P<tclogger_velo>-?[\d.]+(?:e[+-]?\d+)?); Acc=(?P<tclogger_acc>-?[\d.]+(?:e[+-]?\d+)?), Dec=(?P<tclogger_dec>-?[\d.]+(?:e[+-]?\d+)?), Jerk=(?P<tclogger_jerk>-?[\d.]+(?:e[+-]?\d+)?), Error=0x(?P<tclogger_error_code>[0-9A-Fa-f]+)$"),
    ("axis_generic_error", "motion", "regex",
     r"^'(?P<tclogger_axis>[^']+)' \(Axis-ID: (?P<tclogger_axis_id>\d+)\): (?P<tclogger_detail>.+?) \(error-code: 0x(?P<tclogger_error_code>[0-9A-Fa-f]+)\) !$"),
    ("plc_exception", "faults", "regex",
     r"^Exception \(Exception Code: (?P<tclogger_exception_code>0x[0-9a-fA-F]+), (?P<tclogger_exception_reason>[^)]+)\) in PLC Application (?P<tclogger_plc_application>\S+) Instance, Task (?P<tclogger_task>\S+) \(RBP: (?P<tclogger_rbp>0x[0-9a-fA-F]+), RIP: (?P<tclogger_rip>0x[0-9a-fA-F]+), RSP: (?P<tclogger_rsp>0x[0-9a-fA-F]+)\), Area (?P<tclogger_area>\d+), Offset (?P<tclogger_offset>0x[0-9a-fA-F]+)$"),
    ("iot_data_agent_file_not_found", "diagnostics", "regex",
     r"""^'TwinCAT IoT Data Agent': File "(?P<tclogger_file>[^"]+)" not found\.$"""),
    ("system_service_control_message", "diagnostics", "regex",
     r"^'TwinCAT System' \((?P<tclogger_id>\d+)\): TwinCAT System Service Control Message: (?P<tclogger_message>.+)\.$"),
    ("logger_throttled", "diagnostics", "equals",
     "The logging of messages has been temporarily halted because too many messages have been issued! This can lead to a loss of messages."),
]

ATTR_PREFIX = "tclogger_"

_NAMED_GROUP = re.compile(r"\(\?P<([A-Za-z0-9_]+)>")
_ESCAPE = re.compile(r"\\.", re.DOTALL)
_SPACES = {r"\S": r"[^\t\n\f\r ]", r"\s": r"[\t\n\f\r ]"}


@dataclass(frozen=True)
class Rule:
    pattern: str
    category: str
    kind: str
    text: str

    @property
    def groups(self) -> list[str]:
        return _NAMED_GROUP.findall(self.text) if self.kind == "regex" else []


def catalogue(rules=RULES) -> list[Rule]:
    return [Rule(*r) for r in rules]


def java_regex(rx: str) -> str:
    """RE2 expression -> equivalent Java expression for Spark's rlike/regexp_extract."""
    # whole escapes at a time: in an escaped backslash before an s, the s is literal
    out = _ESCAPE.sub(lambda e: _SPACES.get(e[0], e[0]), _NAMED_GROUP.sub("(", rx))
    if out.endswith("$") and not _ESCAPE.sub("", out[:-1]).endswith("\\"):
        out = out[:-1] + r"\z"
    return "(?d)" + out


def _matches(body: Column, rule: Rule) -> Column:
    if rule.kind == "equals":
        return body == F.lit(rule.text)
    return body.rlike(java_regex(rule.text))


def hits(body: Column, rules: list[Rule] | None = None) -> Column:
    """Ids (0-based, file order) of the rules whose test accepts the whole body, as array<int>.

    Each rule's regex is a literal, evaluated once per row; a null body gives
    an empty array.
    """
    rules = rules or catalogue()
    flags = [F.when(F.coalesce(_matches(body, r), F.lit(False)), F.lit(k)) for k, r in enumerate(rules)]
    return F.array_compact(F.array(*flags))


def with_hits(df: DataFrame, body: str = "message", rules: list[Rule] | None = None, out: str = "hits") -> DataFrame:
    """Add ``out``: the matching rule ids of each row."""
    return df.withColumn(out, hits(F.col(body), rules))


def classification(rules: list[Rule] | None = None, hits_col: str = "hits") -> list[Column]:
    """matched, pattern, category from the hit list; the last matching rule wins."""
    rules = rules or catalogue()
    h = F.col(hits_col)
    last = F.element_at(h, -1)
    patterns = F.array(*[F.lit(r.pattern) for r in rules])
    categories = F.array(*[F.lit(r.category) for r in rules])
    matched = F.size(h) > 0
    return [
        matched.alias("matched"),
        F.when(matched, F.element_at(patterns, last + 1)).alias("pattern"),
        F.when(matched, F.element_at(categories, last + 1)).alias("category"),
    ]


# separator of the capture list produced by one regexp_replace per matching rule
SEPARATOR = chr(1)


CAPTURE_TYPE = "array<struct<attribute:string,value:string>>"


def _rule_captures(body: Column, rule: Rule) -> Column:
    """array<struct<attribute, value>> of the named groups of ``rule`` (which must match ``body``).

    The anchored regex is replaced by a template of its group references, so
    one regex evaluation yields all groups; should a captured value itself
    contain the separator, the groups are extracted one by one instead.
    """
    jrx = java_regex(rule.text)
    n = len(rule.groups)
    template = SEPARATOR.join(f"${i + 1}" for i in range(n))
    parts = F.split(F.regexp_replace(body, jrx, template), SEPARATOR, -1)
    one_by_one = F.array(*[F.regexp_extract(body, jrx, i + 1) for i in range(n)])
    values = F.when(F.size(parts) == n, parts).otherwise(one_by_one)
    names = F.array(*[F.lit(g) for g in rule.groups])
    return F.arrays_zip(names.alias("attribute"), values.alias("value")).cast(CAPTURE_TYPE)


def _not_named_in(names: Column):
    return lambda p: ~F.array_contains(names, p["attribute"])


def captures(body: str = "message", rules: list[Rule] | None = None, hits_col: str = "hits") -> Column:
    """(attribute, value) captured by every matching rule of ``hits_col``, in rule order.

    Each rule's extraction is evaluated only for rows that rule matched.  When
    two matching rules share a group name, the first rule in file order keeps
    it: which names a rule can lose, and to which earlier rules, is known from
    the catalogue, so the check is a lookup in the hit list.  ``hits_col``
    should be a materialised column (computed below a shuffle or aggregate),
    so that the rule tests are not repeated for each reference.
    """
    rules = rules or catalogue()
    b = F.col(body)
    h = F.col(hits_col)
    empty = F.array().cast(CAPTURE_TYPE)
    no_names = F.array().cast("array<string>")
    per_rule = []
    for k, r in enumerate(rules):
        if not r.groups:
            continue
        caps = _rule_captures(b, r)
        shadows = []
        for j in range(k):
            shared = [g for g in rules[j].groups if g in r.groups]
            if shared:
                shadows.append(F.when(F.array_contains(h, j), F.array(*[F.lit(g) for g in shared])).otherwise(no_names))
        if shadows:
            shadow = F.concat(*shadows)
            caps = F.filter(caps, _not_named_in(shadow))
        per_rule.append(F.when(F.array_contains(h, k), caps).otherwise(empty))
    return F.concat(*per_rule) if per_rule else empty


def total_groups(rules: list[Rule] | None = None) -> int:
    return sum(len(r.groups) for r in (rules or catalogue()))


def message_shape(message: Column) -> Column:
    """Message with every maximal run of ASCII digits replaced by one '#'."""
    return F.regexp_replace(message, "[0-9]+", "#")
