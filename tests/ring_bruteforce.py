"""Slot-by-slot Python model of the ring consumer, used to check the Spark drain.

It walks every ring key's snapshots in snap_seq order exactly as a single
consumer would, one slot at a time, with no closed forms.
"""

import struct

TWO_32 = 1 << 32
SLOT = {"metric": 672, "log": 1280}
FALLBACK = {"metric": 2048, "log": 128}


def u32(b, o):
    return struct.unpack_from("<I", b, o)[0]


def drain_all(rows):
    """rows: iterable of dicts with the ring_snapshots columns.  Returns (cursor_rows, slot_rows, loss_rows)."""
    snaps = {}
    for r in rows:
        snaps[(r["net_id"], r["symbol"], r["snap_seq"])] = r
    keys = {}
    for r in snaps.values():
        keys.setdefault((r["net_id"], r["symbol"], r["epoch"]), []).append(r)
    cursors, slots, losses = [], [], []
    for key, lst in keys.items():
        lst.sort(key=lambda r: r["snap_seq"])
        cursor = 0
        for r in lst:
            raw = bytes(r["raw"])
            valid = len(raw) >= 64
            head = r["head"]
            before = cursor
            if head == cursor:
                action = "noop"
            elif not valid:
                action = "invalid"
            else:
                action = "drain"
            pending = (head - before) % TWO_32 if action == "drain" else 0
            cursors.append(dict(net_id=key[0], symbol=key[1], epoch=key[2], snap_seq=r["snap_seq"], head=head,
                                cursor_before=before, cursor_after=before if action == "invalid" else head,
                                action=action, pending=pending))
            if action == "invalid":
                continue
            cursor = head
            if action != "drain":
                continue
            ring = r["ring"]
            ss = SLOT[ring]
            cap = u32(raw, 4) or FALLBACK[ring]
            if pending > cap:
                skipped = pending - cap // 2
                start = (before + skipped) % TWO_32
                to_read = cap // 2
            else:
                skipped, start, to_read = 0, before, pending
            torn = over = 0
            for i in range(to_read):
                a = (start + i) % TWO_32
                pos = a % cap
                off = 64 + pos * ss
                if off + ss > len(raw):
                    break
                seq = u32(raw, off + ss - 4)
                exp = ((a // cap) + 1) * 2 % TWO_32
                status = "committed" if seq == exp else ("torn" if seq % 2 == 1 else "overwritten")
                torn += status == "torn"
                over += status == "overwritten"
                slots.append(dict(net_id=key[0], symbol=key[1], epoch=key[2], snap_seq=r["snap_seq"], ring=ring,
                                  read_order=i, abs_index=a, sequence=seq, expected=exp, status=status,
                                  slot=raw[off:off + ss], observed_ts=r["observed_ts"]))
            if ring == "metric":
                lost, tr, capacity = skipped + over, torn, cap
            else:
                lost, tr, capacity = (pending - 64 if pending > 128 else 0), 0, 128
            if lost > 0:
                losses.append(dict(net_id=key[0], symbol=key[1], epoch=key[2], snap_seq=r["snap_seq"], ring=ring,
                                   lost_count=lost, torn_reads=tr, capacity=capacity,
                                   plc_overflow_total=u32(raw, 8)))
    return cursors, slots, losses


def cstr(b):
    return b.split(b"\x00", 1)[0].decode("latin-1")


def decode_metric(slot):
    ns = struct.unpack_from("<Q", slot, 0)[0]
    kind = u32(slot, 8)
    n = min(u32(slot, 12), 5)
    attrs = [(cstr(slot[184 + 96 * j:216 + 96 * j]), cstr(slot[216 + 96 * j:280 + 96 * j])) for j in range(n)]
    return dict(time_unix_nano=ns, kind=kind, attr_count=n, name=cstr(slot[16:144]), unit=cstr(slot[144:176]),
                value=struct.unpack_from("<d", slot, 176)[0], attrs=attrs)


def decode_log_attr(e):
    key = cstr(e[0:32])
    code = e[32]
    v = e[33:96]
    fmt = {0: "<B", 1: "<H", 2: "<I", 3: "<q", 4: "<b", 5: "<h", 6: "<i", 7: "<q"}
    if code in fmt:
        return (key, code, "int", None, None, struct.unpack_from(fmt[code], v, 0)[0], None)
    if code == 8:
        return (key, code, "bool", None, v[0] != 0, None, None)
    if code == 9:
        return (key, code, "double", None, None, None, struct.unpack_from("<f", v, 0)[0])
    if code == 10:
        return (key, code, "double", None, None, None, struct.unpack_from("<d", v, 0)[0])
    return (key, code, "string", cstr(v), None, None, None)


def decode_log(slot):
    n = min(u32(slot, 12), 10)
    return dict(time_unix_nano=struct.unpack_from("<Q", slot, 0)[0], severity=u32(slot, 8), attr_count=n,
                message=cstr(slot[16:208]), source=cstr(slot[208:272]),
                attrs=[decode_log_attr(slot[272 + 96 * j:368 + 96 * j]) for j in range(n)])
