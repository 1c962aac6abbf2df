"""A plain-Python model of the topic rules, used to check the Spark jobs on small tables.

It reads the Parquet file with pyarrow and applies each rule record by
record, the slow and obvious way.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq

MISSING = object()
TABLES = ("customers", "orders", "order_items")


def _reject(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_constant=_reject)


def parse(value):
    """The parse rule: one complete strict JSON value after leading white space; trailing text ignored."""
    if value is None:
        return MISSING
    s = value.lstrip(" \t\n\r")
    try:
        obj, _ = _DECODER.raw_decode(s)
    except ValueError:
        return MISSING
    return obj


def text(node):
    """The text rule for op and source.table."""
    if node is MISSING:
        return "unknown"
    if node is None:
        return "null"
    if isinstance(node, (dict, list)):
        return ""
    if isinstance(node, str):
        return node
    if isinstance(node, bool):
        return "true" if node else "false"
    return json.dumps(node)


def get(obj, *path):
    for key in path:
        if not isinstance(obj, dict) or key not in obj:
            return MISSING
        obj = obj[key]
    return obj


def load(base):
    table = pq.read_table(f"{base}/cdc_topic.parquet").to_pylist()
    return table


def compact(v):
    return json.dumps(v, sort_keys=True, ensure_ascii=False)


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def captured(rows):
    """Captured records with their envelope fields (copies kept)."""
    out = []
    for r in rows:
        e = parse(r["value"])
        if not isinstance(e, dict):
            continue
        src = e.get("source")
        if not isinstance(src, dict):
            continue
        if src.get("db") != "postgres" or src.get("schema") != "public" or src.get("table") not in TABLES:
            continue
        after, before = e.get("after", MISSING), e.get("before", MISSING)
        aid = _int(after.get("id")) if isinstance(after, dict) else None
        bid = _int(before.get("id")) if isinstance(before, dict) else None
        out.append(
            dict(
                r,
                event=e,
                table_name=src["table"],
                id=aid if aid is not None else bid,
                lsn=_int(src.get("lsn")),
                op=e.get("op") if isinstance(e.get("op"), str) else None,
                tx_id=_int(src.get("txId")),
                commit_ms=_int(src.get("ts_ms")),
                after=after,
                before=before,
            )
        )
    return out


def distinct(events, order=("kafka_partition", "kafka_offset")):
    best = {}
    for ev in events:
        k = (ev["table_name"], ev["id"], ev["lsn"], ev["op"])
        if k not in best or tuple(ev[c] for c in order) < tuple(best[k][c] for c in order):
            best[k] = ev
    return list(best.values())


def topic_event_counts(rows):
    c = Counter((e["table_name"], e["op"]) for e in distinct(captured(rows)))
    return Counter((t, o, n) for (t, o), n in c.items())


def event_operation(rows):
    return Counter((r["kafka_partition"], r["kafka_offset"], text(get(parse(r["value"]), "op"))) for r in rows)


def event_table(rows):
    return Counter(
        (r["kafka_partition"], r["kafka_offset"], text(get(parse(r["value"]), "source", "table"))) for r in rows
    )


def after_images(rows):
    out = []
    for r in rows:
        node = get(parse(r["value"]), "after")
        has = node is not MISSING
        out.append((r["kafka_partition"], r["kafka_offset"], has, compact(node) if has else None))
    return Counter(out)


def simplify_events(rows, clock):
    out = []
    for r in rows:
        e = parse(r["value"])
        if e is MISSING:
            out.append((r["kafka_partition"], r["kafka_offset"], None))
            continue
        s = {"operation": text(get(e, "op")), "table": text(get(e, "source", "table")), "timestamp": clock}
        for k in ("before", "after"):
            if isinstance(e, dict) and k in e:
                s[k] = e[k]
        out.append((r["kafka_partition"], r["kafka_offset"], compact(s)))
    return Counter(out)


def parse_events(rows):
    out = []
    for r in rows:
        e = parse(r["value"])
        ok = e is not MISSING
        out.append((r["kafka_partition"], r["kafka_offset"], r["value"], compact(e) if ok else None, ok))
    return Counter(out)


def quarantine(rows):
    out = []
    for r in rows:
        v = r["value"]
        e = parse(v)
        if v is None:
            reason = "null"
        elif v.strip(" \t\n\r") == "":
            reason = "empty"
        elif e is MISSING:
            reason = "malformed"
        else:
            src = get(e, "source")
            ok = (
                isinstance(e, dict)
                and isinstance(e.get("op", MISSING), str)
                and isinstance(src, dict)
                and all(isinstance(src.get(k, MISSING), str) for k in ("db", "schema", "table"))
            )
            reason = None if ok else "not_envelope"
        if reason:
            out.append((r["kafka_partition"], r["kafka_offset"], r["append_ts"], v, reason))
    return Counter(out)


def table_filter(rows, tables=("public.customers", "public.orders")):
    out = []
    for r in rows:
        e = parse(r["value"])
        src = get(e, "source")
        if not isinstance(src, dict):
            continue
        db, sc, tb = src.get("db"), src.get("schema"), src.get("table")
        if db == "postgres" and sc == "public" and isinstance(tb, str) and f"{sc}.{tb}" in tables:
            out.append((r["kafka_partition"], r["kafka_offset"], r["append_ts"], r["value"]))
    return Counter(out)


def exactly_once(rows):
    best = {}
    for r in rows:
        e = parse(r["value"])
        src = get(e, "source")
        if not isinstance(src, dict):
            continue
        after = e.get("after", MISSING)
        if after is MISSING or after is None:
            ident = get(e, "before", "id")
        else:
            ident = get(e, "after", "id")
        key = (src.get("db", MISSING), src.get("schema", MISSING), src.get("table", MISSING), ident,
               src.get("lsn", MISSING), e.get("op", MISSING))
        if any(k is MISSING or k is None for k in key) or not all(isinstance(k, str) for k in (key[0], key[1], key[2], key[5])):
            continue
        if _int(key[3]) is None or _int(key[4]) is None:
            continue
        order = (r["append_ts"], r["kafka_partition"], r["kafka_offset"])
        if key not in best or order < best[key][0]:
            best[key] = (order, r)
    return Counter(k + (r["kafka_partition"], r["kafka_offset"], r["append_ts"], r["value"]) for k, (_, r) in best.items())


def latest_per_key(events):
    best = {}
    for e in events:
        k = (e["table_name"], e["id"])
        if k not in best or (e["lsn"], e["op"]) > (best[k]["lsn"], best[k]["op"]):
            best[k] = e
    return {k: e for k, e in best.items() if e["op"] != "d"}


def current_tables(rows):
    cur = latest_per_key(distinct(captured(rows)))
    return Counter((t, i, e["lsn"], compact(e["after"]) if e["after"] is not MISSING else None) for (t, i), e in cur.items())


def topic_compaction(rows):
    cur = latest_per_key(distinct(captured(rows)))
    return Counter((t, i, e["kafka_partition"], e["kafka_offset"], e["value"]) for (t, i), e in cur.items())


def email_history(rows):
    by_id = defaultdict(list)
    for e in distinct(captured(rows)):
        if e["table_name"] == "customers" and isinstance(e["after"], dict):
            by_id[e["id"]].append(e)
    out = []
    for i, evs in by_id.items():
        evs.sort(key=lambda e: e["lsn"])
        prev, version = MISSING, 0
        for e in evs:
            email = e["after"].get("email")
            email = email if isinstance(email, str) else None
            if prev is MISSING or email != prev:
                version += 1
                ts = dt.datetime.fromtimestamp(e["commit_ms"] / 1000, dt.timezone.utc)
                out.append((i, e["lsn"], email, ts, version))
            prev = email
    return Counter(out)


def out_of_order(rows):
    by_key = defaultdict(list)
    for e in distinct(captured(rows), ("append_ts", "kafka_partition", "kafka_offset")):
        by_key[(e["table_name"], e["id"])].append(e)
    out = []
    for (t, i), evs in by_key.items():
        evs.sort(key=lambda e: (e["append_ts"], e["kafka_partition"], e["kafka_offset"]))
        best = None
        for e in evs:
            if best is not None and best > e["lsn"]:
                out.append((t, i, e["lsn"], e["op"], e["append_ts"], best))
            best = e["lsn"] if best is None else max(best, e["lsn"])
    return Counter(out)


def hot_keys(rows, top=20):
    evs = distinct(captured(rows))
    c = Counter((e["table_name"], e["id"]) for e in evs)
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:top]
    return Counter((n + 1, t, i, k, round(k / len(evs), 6)) for n, ((t, i), k) in enumerate(ranked))


def transactions(rows):
    groups = defaultdict(list)
    for e in distinct(captured(rows)):
        if e["op"] != "r":
            groups[e["tx_id"]].append(e)
    out = []
    for tx, evs in groups.items():
        ts = dt.datetime.fromtimestamp(min(e["commit_ms"] for e in evs) / 1000, dt.timezone.utc)
        ops = Counter(e["op"] for e in evs)
        out.append((tx, ts, len(evs), ops["c"], ops["u"], ops["d"], tuple(sorted({e["table_name"] for e in evs})),
                    min(e["lsn"] for e in evs), max(e["lsn"] for e in evs)))
    return Counter(out)


def late_records(rows, threshold=3_600_000):
    out = []
    for r in rows:
        e = parse(r["value"])
        ms = get(e, "source", "ts_ms")
        if not isinstance(ms, (int, float)) or isinstance(ms, bool):
            continue
        append_ms = int(r["append_ts"].timestamp() * 1000) if r["append_ts"].tzinfo else None
        lag = append_ms - int(ms)
        if lag > threshold:
            tb = get(e, "source", "table")
            op = get(e, "op")
            lsn = get(e, "source", "lsn")
            out.append((r["kafka_partition"], r["kafka_offset"], None if tb is MISSING else text(tb),
                        None if op is MISSING else text(op), lsn if _int(lsn) is not None else None,
                        dt.datetime.fromtimestamp(int(ms) / 1000, dt.timezone.utc), r["append_ts"], lag))
    return Counter(out)


def schema_drift(rows):
    groups = defaultdict(list)
    for e in distinct(captured(rows)):
        if isinstance(e["after"], dict):
            groups[(e["table_name"], tuple(sorted(e["after"])))].append(e)
    out = []
    for (t, cols), evs in groups.items():
        first = min(evs, key=lambda e: e["lsn"])
        out.append((t, cols, first["lsn"], max(e["lsn"] for e in evs),
                    dt.datetime.fromtimestamp(first["commit_ms"] / 1000, dt.timezone.utc), len(evs)))
    return Counter(out)


def signups_daily(rows):
    days = defaultdict(lambda: [0, 0, 0])
    for e in distinct(captured(rows)):
        if e["table_name"] != "customers" or e["op"] not in ("c", "u"):
            continue
        day = dt.datetime.fromtimestamp(e["commit_ms"] / 1000, dt.timezone.utc).date()
        if e["op"] == "c":
            days[day][0] += 1
        elif e["id"] == 1:
            days[day][2] += 1
        else:
            days[day][1] += 1
    return Counter((d, *v) for d, v in days.items())


def window_counts(rows):
    c = Counter()
    for e in distinct(captured(rows)):
        start = e["commit_ms"] - e["commit_ms"] % 3_600_000
        c[(dt.datetime.fromtimestamp(start / 1000, dt.timezone.utc), e["table_name"], e["op"])] += 1
    return Counter((w, t, o, n) for (w, t, o), n in c.items())


def _dec(text):
    import decimal

    try:
        d = decimal.Decimal(text)
    except (decimal.InvalidOperation, TypeError):
        return None
    q = d.quantize(decimal.Decimal("0.01"))
    return q if abs(q) < decimal.Decimal("1e8") else None


def item_versions(rows):
    evs = distinct(captured(rows))
    orders = defaultdict(list)
    for e in evs:
        if e["table_name"] == "orders":
            orders[e["id"]].append(e)
    for v in orders.values():
        v.sort(key=lambda e: e["lsn"])
    out = []
    for e in evs:
        if e["table_name"] != "order_items" or e["op"] not in ("r", "c", "u"):
            continue
        after = e["after"] if isinstance(e["after"], dict) else {}
        oid = _int(after.get("order_id"))
        version = None
        if oid is not None:
            for o in orders.get(oid, []):
                if o["lsn"] <= e["lsn"]:
                    version = o
        status = None
        if version is not None and version["op"] != "d" and isinstance(version["after"], dict):
            st = version["after"].get("status")
            status = st if isinstance(st, str) else None
        qty = after.get("quantity")
        out.append((e["id"], e["lsn"], e["op"], oid, qty if _int(qty) is not None else None,
                    _dec(after.get("price")) if isinstance(after.get("price"), str) else None,
                    version["lsn"] if version else None, status))
    return Counter(out)


def conflicts(rows):
    contents = defaultdict(set)
    for e in captured(rows):
        body = {k: v for k, v in e["event"].items() if k != "ts_ms"}
        contents[(e["table_name"], e["id"], e["lsn"], e["op"])].add(compact(body))
    return Counter(k + (len(v),) for k, v in contents.items() if len(v) >= 2)


def typed_orders(rows):
    out = []
    for e in distinct(captured(rows)):
        if e["table_name"] != "orders":
            continue
        a = e["after"] if isinstance(e["after"], dict) else {}
        b = e["before"] if isinstance(e["before"], dict) else {}

        def text(k):
            v = a.get(k)
            return v if isinstance(v, str) else None

        us = a.get("order_date")
        od = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us) if _int(us) is not None else None
        out.append((e["lsn"], e["tx_id"], e["op"],
                    dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=e["commit_ms"]),
                    _int(b.get("id")), _int(a.get("id")), _int(a.get("customer_id")), od,
                    _dec(a.get("total_amount")) if isinstance(a.get("total_amount"), str) else None,
                    text("status"), text("coupon_code")))
    return Counter(out)


def orphans(rows):
    cur = latest_per_key(distinct(captured(rows)))
    ids = defaultdict(set)
    for (t, i) in cur:
        ids[t].add(i)
    out = []
    for (t, i), e in cur.items():
        a = e["after"] if isinstance(e["after"], dict) else {}
        if t == "order_items" and _int(a.get("order_id")) is not None and a["order_id"] not in ids["orders"]:
            out.append((t, i, "foreign_key_order_id", a["order_id"]))
        if t == "orders" and _int(a.get("customer_id")) is not None and a["customer_id"] not in ids["customers"]:
            out.append((t, i, "foreign_key_customer_id", a["customer_id"]))
    return Counter(out)


def quality_classes(rows):
    out = Counter()
    for r in rows:
        v = r["value"]
        ts = r["append_ts"]
        hour = ts.replace(minute=0, second=0, microsecond=0)
        e = parse(v)
        if v is None or v.strip(" \t\n\r") == "":
            cls = "empty"
        elif e is MISSING:
            cls = "malformed"
        else:
            src = get(e, "source")
            envelope = (isinstance(e, dict) and "op" in e and isinstance(src, dict)
                        and all(k in src for k in ("db", "schema", "table")))
            if not envelope:
                cls = "not_envelope"
            elif src["db"] == "postgres" and src["schema"] == "public" and src["table"] in TABLES:
                cls = "captured"
            else:
                cls = "other_table"
        out[(hour, cls)] += 1
    return Counter((h, c, n) for (h, c), n in out.items())


def reconcile(rows, dump_rows):
    cur = latest_per_key(distinct(captured(rows)))
    rebuilt = {}
    for (t, i), e in cur.items():
        if t != "orders":
            continue
        a = e["after"] if isinstance(e["after"], dict) else {}
        us = a.get("order_date")
        rebuilt[i] = (
            _int(a.get("customer_id")),
            dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us) if _int(us) is not None else None,
            _dec(a.get("total_amount")) if isinstance(a.get("total_amount"), str) else None,
            a.get("status") if isinstance(a.get("status"), str) else None,
            a.get("coupon_code") if isinstance(a.get("coupon_code"), str) else None,
        )
    dump = {}
    for r in dump_rows:
        if r["dumped_at"] == dt.datetime(2026, 3, 30):
            dump[r["id"]] = (r["customer_id"], r["order_date"], r["total_amount"], r["status"], r["coupon_code"])
    out = []
    for i in rebuilt.keys() | dump.keys():
        if i not in dump:
            out.append((i, "missing_in_dump"))
        elif i not in rebuilt:
            out.append((i, "missing_in_topic"))
        elif rebuilt[i] != dump[i]:
            out.append((i, "different"))
    return Counter(out)


def before_images(rows):
    out = []
    for r in rows:
        node = get(parse(r["value"]), "before")
        has = node is not MISSING
        out.append((r["kafka_partition"], r["kafka_offset"], has, compact(node) if has else None))
    return Counter(out)


def _micros(us):
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us) if _int(us) is not None else None


def _str(value):
    return value if isinstance(value, str) else None


def order_shapes(rows):
    """Order events with an after object in one shape."""
    out = []
    for e in distinct(captured(rows)):
        a = e["after"]
        if e["table_name"] == "orders" and isinstance(a, dict):
            out.append((e["lsn"], e["op"], _int(a.get("id")), _int(a.get("customer_id")), _micros(a.get("order_date")),
                        _dec(_str(a.get("total_amount"))), _str(a.get("status")), _str(a.get("coupon_code")), "coupon_code" in a))
    return Counter(out)


def replay(rows, count=1000):
    """The first records by position, each position once."""
    first = {(r["kafka_partition"], r["kafka_offset"]): (r["append_ts"], r["value"]) for r in rows}
    return Counter((*at, *first[at]) for at in sorted(first)[:count])


def order_warehouse(rows):
    """Current orders with their customer's name and email and the totals of their items."""
    current = latest_per_key(distinct(captured(rows)))
    image = {k: e["after"] if isinstance(e["after"], dict) else {} for k, e in current.items()}
    items = defaultdict(list)
    for (table, _), a in image.items():
        if table == "order_items":
            items[_int(a.get("order_id"))].append((_int(a.get("quantity")), _dec(_str(a.get("price")))))
    for (table, key), a in image.items():
        if table == "orders":
            own = items[key] if key is not None else []
            customer = image.get(("customers", _int(a.get("customer_id"))), {})
            yield (key, _int(a.get("customer_id")), _micros(a.get("order_date")), _dec(_str(a.get("total_amount"))), _str(a.get("status")),
                   _str(a.get("coupon_code")), _str(customer.get("name")), _str(customer.get("email")), len(own),
                   sum(q for q, _ in own if q is not None), sum((q * p for q, p in own if q is not None and p is not None), _dec("0")))
