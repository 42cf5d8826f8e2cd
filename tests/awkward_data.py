"""Small input tables that consist mostly of edge cases.

All data here, including the malformed files and unusual names, is synthetic. Values are
sampled from short lists, so that ties, duplicates and boundary values are common.
"""

from __future__ import annotations

import json
from random import Random

from metrikeep.codes import DAY, HOUR, SERIES, SERIES_VALUE_TYPES
from tests.building import NOW, epoch_to_datetime, node, scalar, make_table_nodes

DST_TRANSITION = 1_698_541_200
BOUNDARY_TIMESTAMPS = [
    NOW,
    1_699_308_000,
    1_675_202_400,
    1_705_881_600,
    1_706_529_600,
    DST_TRANSITION,
]
ADDRESSES = ["192.0.2.1", "192.0.2.2", "192.0.2.3", "2001:db8::1", "unknown"]
HOST_NAMES = [
    "web",
    "web",
    "Web",
    "web ",
    "",
    "..",
    "a/b",
    "_x",
    "100%",
    "стойка 7",
    "n" * 300,
]
TEXTS = ["a", "a", "A", "", None, "zero", "NULL", "\\N", 'say "x",\r\n\\', " é", " é"]
CSV_TEXTS = [
    "12",
    "9" * 20,
    "9" * 21,
    "1\n",
    '""',
    '"',
    "\r",
    "x\ry",
    " ",
    "#",
    "\0",
    "\\",
]
CODED_VALUES = ["INTEGER: 1", "a-b: 2", "I: -3", "I: 02", "I: 2\n", "2"]
FLOATS = [0.0, 1.0, 2.0, 2.5, -3.0, 1e19, 2.0**63, float("nan"), float("inf"), None]
UNSIGNED_VALUES = [0, 1, 2, 3, 1000, 2**63, 2**64 - 2, 2**64 - 1, None]
UNITS = [
    None,
    "",
    "seconds",
    "Seconds",
    "KB",
    "KB",
    "octets",
    "b",
    "s",
    "pkts/S",
    "percent",
]
DESCRIPTIONS = [
    None,
    b"",
    b" \n",
    b" a\nb\n   c\t",
    b"caf\xe9 \xe2\x82 <&>\x01\r\n  x\n",
    b"a\n ",
]
ENUMS = [None, None, {}, {"up": 1, "down": 2}, {"on": 1, "On": 1, "low": -3, "<é>": 2}]
ROOT_OID = ".1.3"


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    nodes = _generate_mib_nodes(rng)
    oids = [mib_node["oid"] for mib_node in nodes]
    items = _generate_items(rng, oids)
    return {
        "mib_nodes": nodes,
        "mon_hosts": _generate_hosts(rng),
        "mon_items": items,
        "mon_samples": _samples(rng, items),
        "mon_triggers": _draw(
            rng,
            12,
            hostid=[1, 2, 3, 4, 99],
            serviceid=[None, 1, 1, 2, 3, 4],
            priority=[0, 1, 5],
        ),
        "mon_events": _generate_events(rng),
        "admin_requests": _generate_requests(rng, oids),
        "global_macros": [{"macro": f"{{${name}}}", "value": "old"} for name in "ABC"],
        "bookkeeping": _draw(
            rng,
            60,
            tbl=[
                "sessions",
                "sessions",
                "auditlog",
                "auditlog_details",
                "auditlog_details",
                "x",
            ],
            auditid=[None, *range(15)],
            lastaccess=[None, 0, 1_704_455_999, 1_704_456_000, NOW],
            note=TEXTS,
        ),
        "fleet_rows": _generate_fleet_rows(rng),
        "snmp_traps": _generate_traps(rng, oids),
        "spool_files": _generate_walk_files(rng, oids)
        + _generate_trap_files(rng)
        + _generate_api_responses(),
    }


def _draw(rng: Random, n_rows: int, **choices: list) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(n_rows)
    ]


def _generate_timestamp(rng: Random) -> int:
    """Return a timestamp near the DST transition or New Year, often exactly a window from others."""
    offset_seconds = rng.choice([0, 1, 299, 300, 301]) + 300 * rng.randrange(40)
    return rng.choice([DST_TRANSITION - HOUR, 1_704_060_000]) + offset_seconds


def _generate_hosts(rng: Random) -> list[dict]:
    hosts = _draw(
        rng, 14, status=[0, 0, 0, 1, 3], available=[0, 1, 2], ip=[None, *ADDRESSES]
    )
    named = [
        host | {"host": name, "status": 0} for host, name in zip(hosts, HOST_NAMES)
    ]
    return [
        named[0] | {"ip": ADDRESSES[0], "available": 1},
        *named[1:],
        *hosts[len(named) :],
    ]


def _generate_items(rng: Random, oids: list[str]) -> list[dict]:
    hot_items = [
        {"value_type": 4, "applications": ["DR"]},
        {"value_type": 3, "delta": 1, "type": 4, "snmp_oid": f"{ROOT_OID}.7.1.2.5"},
        {"value_type": 0},
    ]
    tagged_items = [
        {"hostid": n, "applications": ["DR"], "value_type": 4} for n in range(2, 12)
    ]
    return (hot_items + tagged_items) + _draw(
        rng,
        110,
        hostid=[*range(1, 15), 1, 1, 99],
        name=["n", "é # \n"],
        item_key=["k1", "k2"],
        type=[0, 1, 4, 6, 17, 17],
        value_type=[0, 0, 1, 2, 3, 3, 4, 4, 9],
        status=[0, 0, 1],
        flags=[0, 0, 4, 4, 2],
        history=["0", "0d", "90d", "90d"],
        trends=["0", "365d"],
        delay=[0, 1, 60, 2**31 - 1],
        delta=[0, 0, 1, 2, 7],
        formula=[
            "1",
            ".001",
            "-1",
            "5.",
            "999999.999999",
            "1234567",
            "",
            "1,5",
            "-",
            ".",
            "1\n",
        ],
        snmp_oid=[
            None,
            "",
            "1.3.7.1.2.1",
            f"{ROOT_OID}.7.1.1.1",
            *oids[2:8],
            f"{oids[20]}.0",
        ],
        valuemap=[None, None, "M::state", "M::nothing"],
        applications=[
            None,
            [],
            ["DR"],
            ["DR", "DR"],
            ["dr", "DR ", None],
            [None, "DR"],
        ],
    )


def _samples(rng: Random, items: list[dict]) -> list[dict]:
    samples = []
    for seq in range(1, 1500):
        itemid = rng.choice(
            [1, 1, 2, 3, 999, *rng.choices(range(1, len(items) + 1), k=5)]
        )
        value_type = items[itemid - 1]["value_type"] if itemid <= len(items) else None
        matching_series = [
            name for name in SERIES if SERIES_VALUE_TYPES[name] == value_type
        ]
        regular_ts = NOW - 30 * DAY + seq // 8 * 4 * HOUR
        samples.append(
            {
                "itemid": itemid,
                "seq": seq,
                "series": rng.choice(
                    matching_series * 30 + ["history", "history_x", "trends=/*}", ""]
                ),
                "clock": rng.choice(
                    [regular_ts] * 9 + [rng.choice(BOUNDARY_TIMESTAMPS[1:]) - seq % 2]
                ),
                "value_float": rng.choice(FLOATS),
                "value_uint": rng.choice(UNSIGNED_VALUES),
                "value_text": rng.choice(TEXTS),
            }
        )
    samples += rng.choices(samples, k=60)
    samples += [
        samples[-1] | {"itemid": 1, "series": "history_text", "seq": 9999}
    ] * 400
    rng.shuffle(samples)
    return samples


def _generate_events(rng: Random) -> list[dict]:
    events = []
    for _ in range(500):
        source, object_type = rng.choice([(0, 0)] * 7 + [(3, 0), (3, 4), (0, 4)])
        clock = _generate_timestamp(rng)
        trigger_id = rng.choice([None, 1, 1, 1, 1, 1, 1, 60, 500, *range(1, 13)])
        duration = rng.choice(
            [-5, 0, 1, 300, HOUR, HOUR + 1, None] + [None] * 12 * (trigger_id == 1)
        )
        events.append(
            {
                "source": source,
                "object": object_type,
                "objectid": trigger_id,
                "clock": clock,
                "value": rng.choice([1, 1, 1, 1, 0]),
                "r_clock": None if duration is None else clock + duration,
            }
        )
    return events


def _generate_requests(rng: Random, oids: list[str]) -> list[dict]:
    timestamps = [_generate_timestamp(rng) for _ in range(12)]
    return _draw(
        rng,
        260,
        action=[
            "maintenance",
            "close",
            "close",
            "macro",
            "sla",
            "template",
            "template",
            "other",
        ],
        clock=timestamps,
        host=[None, "nobody", *HOST_NAMES[:5]],
        triggerid=[None, 1, 1, 1, 2, 500],
        time_till=[None, *timestamps],
        max_problems=[None, -1, 0, 1, 3, 3, 20, 64, 65],
        confirmed=[None, False, True],
        macro=[None, "{$A}", "{$a}", "{$B}", "{$B} "],
        value=TEXTS,
        from_s=[None, 0, *timestamps[:3]],
        to_s=[None, NOW, *timestamps[:3]],
        root_oid=[
            None,
            "",
            "1.3",
            ".1",
            ROOT_OID,
            ROOT_OID,
            ".9",
            f"{ROOT_OID}.7",
            *rng.sample(oids, 12),
        ],
        template_name=[None, "", ' <a> & "b"\r\n\t]]> é '],
        snmp_version=[None, 1, 2, 3, 3, 3, 4],
        sec_level=[None, None, "AUTHPRIV", "authNoPriv", "authPriv "],
        auth_protocol=[None, None, "SHA", "md5", ""],
        priv_protocol=[None, None, "aes", "DES", "3des"],
    )


def _generate_fleet_rows(rng: Random) -> list[dict]:
    rows = _draw(
        rng,
        700,
        server=["north", "south", "007", "a/b:5432", ""],
        db=["z40", "z40", "z40", "z50", "Z40", "z400", "z40\n"],
        tbl=[
            "items",
            "items",
            "items",
            "triggers",
            "events",
            "events",
            "other",
            *SERIES,
        ],
        itemid=[None, *range(12)],
        triggerid=[None, 1, 2, 3],
        objectid=[None, *range(12)],
        name=[None, "n", "n", "n", "N"],
        status=[None, 0, 0, 0],
        source=[None, 0, 3],
        object=[0, 4],
        clock=[None, NOW],
        ns=[None, 5],
        value=[*TEXTS, *CSV_TEXTS],
    )
    return rows + rows[:40]


def _generate_mib_nodes(rng: Random) -> list[dict]:
    nodes = [node(".1", "top"), node(ROOT_OID, "org.unit")]
    nodes += [
        scalar(f"{ROOT_OID}.{arc}", "state", enums=ENUMS[3 + (arc == 100)])
        for arc in (20, 100)
    ]
    nodes += [
        node(
            f"{ROOT_OID}.5",
            "alarm",
            type="NOTIF",
            varbinds=["state", None, "gone", "a", "b"],
        )
    ]
    nodes += [
        node(f"{ROOT_OID}.5.1", "detail"),
        node(f"{ROOT_OID}.50", "other", type="TRAP"),
    ]
    nodes += (
        make_table_nodes(f"{ROOT_OID}.7")
        + make_table_nodes(f"{ROOT_OID}.8")
        + make_table_nodes(f"{ROOT_OID}.9")
    )
    nodes += [
        scalar(f"{ROOT_OID}.7.1.1", "xDescr"),
        scalar(f"{ROOT_OID}.7.1.10", "yDescr"),
    ]
    nodes += [scalar(f"{ROOT_OID}.7.1.2", "octets", type="COUNTER64", units="octets")]
    nodes += [
        scalar(f"{ROOT_OID}.8.1.{n}", "éx" * rng.choice([1, 2, 20]))
        for n in range(1, 60)
    ]
    arcs = [0, 1, 2, 10, 11, 2**70]
    seen_oids = {mib_node["oid"] for mib_node in nodes}
    parents = [ROOT_OID]
    for _ in range(400):
        oid = f"{rng.choice(parents)}.{rng.choice(arcs)}"
        if oid in seen_oids:
            continue
        (columns,) = _draw(
            rng,
            1,
            label=["a", "b", "aDescr", "l" * 61, "l" * 62, "l" * 63],
            module=["M", "N"],
            type=[None, "", "INTEGER", "COUNTER", "TICKS", "NETADDDR", "WHAT", "NOTIF"],
            access=[None, "ReadOnly", "ReadWrite", "NoAccess"],
            status=[None, "Obsolete", "Current", "Deprecated"],
            units=UNITS,
            description=DESCRIPTIONS,
            enums=ENUMS,
            varbinds=[None, [], ["a", "b", "aDescr", "a"]],
        )
        kind = rng.choice(["node"] * 9 + ["table", "table", "missing", "cut off"])
        new_nodes = {
            "node": [node(oid, **columns)],
            "table": make_table_nodes(oid, rng.choice("tu")),
            "missing": [],
            "cut off": [node(oid, **columns) | {"parent_oid": None}],
        }[kind]
        nodes += new_nodes
        seen_oids |= {oid, *(mib_node["oid"] for mib_node in new_nodes)}
        parents += [f"{oid}.1"] * 3 if kind == "table" else [oid]
    return nodes


def _generate_traps(rng: Random, oids: list[str]) -> list[dict]:
    senders = [
        f"UDP: [{address}]:1->[192.0.2.250]:162".encode() for address in ADDRESSES
    ]
    senders += senders[:1] * 4 + [
        None,
        b"",
        b"UDP: []:1->[192.0.2.1]",
        b"[192.0.2.1",
        b"[a\nb]",
    ]
    instances = [f"{ROOT_OID}.20.0", f"{ROOT_OID}.100.1.2", f"{ROOT_OID}.20."]
    traps = []
    for trap_id in rng.sample(range(1000), 400):
        pdu = {
            "receivedfrom": rng.choice(senders),
            rng.choice(["k" * 35, "é", "Z"]): rng.choice(
                [
                    None,
                    b"",
                    b"ok\n",
                    b"ok\n\n",
                    b"\t",
                    b"\x80\x00A",
                    "é".encode(),
                    b"~ \x7f",
                ]
            ),
        }
        varbinds = _draw(
            rng,
            rng.randrange(4),
            oid=[None, "", "x", "1.3", *instances, *oids[2:8]],
            value=[
                None,
                "",
                *CODED_VALUES,
                'STRING: "x 1"',
                f"OID: {oids[4]}",
                f"x\v{oids[6]}\ny",
            ],
            type=[None, 2, 64, 128],
        )
        traps.append(
            {
                "trap_id": trap_id,
                "received_at": epoch_to_datetime(
                    _generate_timestamp(rng) + rng.choice([0, 0, 0.000001, 0.5])
                ),
                "pdu": rng.choice([pdu] * 8 + [None, {}]),
                "varbinds": rng.choice([varbinds] * 8 + [None, [None, *varbinds]]),
            }
        )
    for i, trap in enumerate(rng.sample(traps, 9 + 10 + 15)):
        # Three windows: one trap below the storm threshold, exactly at it, and above it.
        window = (i >= 9) + (i >= 19)
        trap["pdu"] = {"receivedfrom": senders[1]}
        trap["received_at"] = epoch_to_datetime(
            NOW + 300 * window + rng.choice([0, 299.5])
        )
    return traps + rng.choices(traps, k=30) + traps[:1] * 100


def _generate_walk_files(rng: Random, oids: list[str]) -> list[dict]:
    cell_oids = [
        f"{ROOT_OID}.7.1.{column}.{index}"
        for column in (1, 2, 10)
        for index in ("1", "2.5", "")
    ]
    responses = [
        'STRING: "$1 {#SNMPINDEX}"',
        "INTEGER: 5",
        "a = b: c",
        "",
        "T: ",
        "x:y",
        "NULL",
    ]
    responses += ["T: 1\r", "STRING: fe80:0000", "STRING: fe80:00"]
    file_names = [
        "192.0.2.1",
        "a 192.0.2.1.9",
        "192.0.2.2.txt",
        "192.0.2.3",
        "192.0.2.9/none",
    ]
    files = []
    for i in range(14):
        lines = [
            f"{rng.choice([*cell_oids, f'{rng.choice(oids)}.1', '.9.9', '.x', 'text'])}"
            f"{rng.choice([' = '] * 9 + ['='])}{rng.choice(responses)}"
            for _ in range(rng.choice([0, 1, 60, 60]))
        ]
        files.append(
            {
                "path": f"walk/{i}/{rng.choice(file_names)}",
                "kind": "walk",
                "modified_at": epoch_to_datetime(NOW - rng.randrange(2)),
                "content": "\n".join(lines),
            }
        )
    return files


def _generate_trap_files(rng: Random) -> list[dict]:
    timestamps = ["14:05:09 2024/01/31", "03:30:00 2023/10/29", "03:30:00 2024/03/31"]
    timestamps += ["24:00:00 2024/01/01", "10:00:60 2024/01/01", "10:00:00 2023/02/29"]
    lines = [
        f"{ts} ZBXTRAP {host}" for ts, host in zip(timestamps, ["h", "", "a b\r"] * 2)
    ]
    lines += ["ZBXTRAP 192.0.2.1", "ZBXTRAP", "x ZBXTRAP y", "x\rZBXTRAP y", "", "more"]
    lines += ["PDU INFO:", *["VARBINDS:"] * 6, "VARBINDS:\r"]
    lines += ["   .1 deep", "  .1", "  .1 ", "  .1.2   two  words "]
    lines += [
        "  .1.3 type=4  value=x",
        "  .1.3 type=128 value=",
        "  .1 type=1234 value=x",
    ] * 2
    lines += [
        "UDP: [::1]",
        "UDP: [999.0.2.1.5]->[192.0.2.9]",
        "udp 192.0.2.4",
        "x\rUDP 192.0.2.5",
    ]
    return [
        {
            "path": f"{kind}/{i}",
            "kind": kind,
            "content": "\n".join(rng.choices(lines, k=rng.choice([0, 1, 8, 60])))
            + "\n" * rng.randrange(3),
        }
        for kind in ("trap_full", "trap_varbind", "trap_shell", "trap_raw")
        for i in range(15)
    ]


def _generate_api_responses() -> list[dict]:
    entities = [
        {
            "hostid": "007",
            "host": 'a"é\n',
            "lastaccess": 5,
            "HostID": "1",
            "extra": [{}],
        },
        {
            "eventid": str(2**63),
            "globalmacroid": 2**63 - 1,
            "hostid": -1,
            "lastaccess": 1.0,
        },
        {
            "eventid": "1\n",
            "globalmacroid": " 1",
            "hostid": "١",
            "lastaccess": True,
            "host": None,
        },
        {"eventid": [1], "globalmacroid": {"a": 1}, "hostid": "", "lastaccess": 2**70},
        {},
    ]
    valid = json.dumps({"jsonrpc": "2.0", "result": entities, "id": 1}, indent=1)
    payloads = [
        valid,
        f"\n {valid}\n",
        valid[:-1],
        valid[:200],
        f"{valid} x",
        f"{valid}{valid}",
        f"[{valid}]",
    ]
    payloads += [
        f"{valid},{valid}",
        f"{valid}]",
        "",
        "<html>",
        "null",
        "{'result': [{}]}",
        "{}",
    ]
    payloads += ['{"result": []}', '{"result": {"hostid": "1"}}', '{"result": "[{}]"}']
    payloads += ['{"error": {"code": -32602}}', '{"Result": [{}]}']
    return [
        {"path": f"api/{n}", "kind": "api", "content": text}
        for n, text in enumerate(payloads)
    ]
