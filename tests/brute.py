"""Plain-Python model of the service rules, for checking the Spark jobs on small tables.

Written independently of the library: records are read with pyarrow, JSON with
the standard ``json`` module, and every rule is applied row by row.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
INT_TEXT = re.compile(r"^-?[0-9]+")
NUM_TEXT = re.compile(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}")

REQUEST = {"appSequence": "s", "participant": {"surname": "s", "name": "s", "patronymic": "s",
                                               "contact": {"typeCode": "s", "phoneNumber": "s", "email": "s"}}}
REPLY = {"reservedAppNumber": "i64"}
RATE = {"customerSegmentCode": "i32", "id": "s", "serviceCode": "i32", "rate": "f", "startDate": "d", "endDate": "d"}
SPECS = {"rcpc": REQUEST, "anr": REPLY, "irbcsc": RATE}


def records(path: str) -> list[dict]:
    """Distinct records of a log table, keyed by (topic, partition, offset)."""
    seen = {}
    for r in pq.read_table(path).to_pylist():
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def ms(ts: dt.datetime) -> int:
    return (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)


def parse(value):
    if value is None:
        return "null", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "bad", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad", None
    return "ok", obj


def wire_date(x):
    if isinstance(x, str) and ISO.fullmatch(x):
        try:
            return dt.date.fromisoformat(x)
        except ValueError:
            return None
    if isinstance(x, list) and len(x) == 3 and all(isinstance(p, int) and not isinstance(p, bool) for p in x):
        try:
            return dt.date(*x)
        except ValueError:
            return None
    return None


def kind_ok(x, kind) -> bool:
    if x is None:
        return True
    if isinstance(kind, dict):
        return isinstance(x, dict) and all(kind_ok(x.get(k), sub) for k, sub in kind.items())
    if kind == "s":
        return isinstance(x, str)
    if kind in ("i32", "i64"):
        lo, hi = (-2**31, 2**31 - 1) if kind == "i32" else (-2**63, 2**63 - 1)
        if isinstance(x, bool):
            return False
        if isinstance(x, int):
            return lo <= x <= hi
        return isinstance(x, str) and bool(INT_TEXT.fullmatch(x)) and lo <= int(x) <= hi
    if kind == "f":
        if isinstance(x, bool):
            return False
        return isinstance(x, (int, float)) or (isinstance(x, str) and bool(NUM_TEXT.fullmatch(x)))
    if kind == "d":
        return wire_date(x) is not None
    raise ValueError(kind)


def unknown(obj: dict, spec: dict, root: bool) -> list[str]:
    out = []
    for k, v in obj.items():
        if root and k == "_t":
            continue
        if k not in spec:
            out.append(k)
        elif isinstance(spec[k], dict) and isinstance(v, dict):
            out.extend(f"{k}.{p}" for p in unknown(v, spec[k], False))
    return out


def reason(rec: dict, tag: str):
    key, value = rec["key"], rec["value"]
    if tag == "irbcsc":
        if key is not None and len(key) != 4:
            return "bad_key"
    elif key is not None:
        try:
            ok = bool(UUID.fullmatch(key.decode("utf-8")))
        except UnicodeDecodeError:
            ok = False
        if not ok:
            return "bad_key"
    state, obj = parse(value)
    if value is None or (state == "ok" and obj is None):
        return "null_value" if tag == "rcpc" else None
    if state != "ok" or not isinstance(obj, dict):
        return "bad_json"
    t = obj.get("_t")
    if not isinstance(t, str):
        return "missing_tag"
    if t != tag:
        return "wrong_tag"
    spec = SPECS[tag]
    if unknown(obj, spec, True):
        return "unknown_field"
    if not all(kind_ok(obj.get(k), sub) for k, sub in spec.items()):
        return "bad_value"
    if tag == "rcpc" and obj.get("participant") is None:
        return "null_participant"
    return None


def valid_requests(path: str) -> list[dict]:
    out = []
    for r in records(path):
        if reason(r, "rcpc") is None:
            obj = json.loads(r["value"])
            p = obj["participant"]
            c = p.get("contact") or {}
            key = r["key"].decode().lower() if r["key"] is not None else None
            out.append({"partition": r["partition"], "offset": r["offset"], "ts": r["timestamp"], "key": key,
                        "app_sequence": obj.get("appSequence"), "surname": p.get("surname"),
                        "given_name": p.get("name"), "patronymic": p.get("patronymic"),
                        "type_code": c.get("typeCode"), "phone_number": c.get("phoneNumber"),
                        "email": c.get("email")})
    return out


def valid_replies(path: str) -> list[dict]:
    out = []
    for r in records(path):
        if reason(r, "anr") is None:
            state, obj = parse(r["value"])
            if obj is None:
                continue
            n = obj.get("reservedAppNumber")
            key = r["key"].decode().lower() if r["key"] is not None else None
            out.append({"partition": r["partition"], "offset": r["offset"], "ts": r["timestamp"], "key": key,
                        "app_number": int(n) if n is not None else None})
    return out


def current_rates(path: str) -> dict[int, dict]:
    best = {}
    for r in records(path):
        if r["key"] is None or reason(r, "irbcsc") is not None:
            continue
        seg = int.from_bytes(r["key"], "big", signed=True)
        order = (r["offset"], r["partition"])
        if seg not in best or order > best[seg][0]:
            best[seg] = (order, r)
    out = {}
    for seg, (_, r) in best.items():
        state, obj = parse(r["value"])
        if obj is None:
            continue
        rate = obj.get("rate")
        out[seg] = {"rate": float(rate) if rate is not None else None, "offset": r["offset"]}
    return out


def pairs(requests: list[dict], replies: list[dict], window_ms: int = 3000) -> list[dict]:
    by_key = defaultdict(list)
    for p in replies:
        if p["key"] is not None:
            by_key[p["key"]].append(p)
    out = []
    for q in requests:
        if q["key"] is None:
            continue
        hits = [p for p in by_key.get(q["key"], []) if abs(ms(p["ts"]) - ms(q["ts"])) <= window_ms]
        for p in hits:
            out.append({"request_partition": q["partition"], "request_offset": q["offset"],
                        "reply_partition": p["partition"], "reply_offset": p["offset"], "matched": True,
                        "app_number": p["app_number"], "delay_ms": ms(p["ts"]) - ms(q["ts"]),
                        "key": q["key"], "given_name": q["given_name"]})
        if not hits:
            out.append({"request_partition": q["partition"], "request_offset": q["offset"],
                        "reply_partition": None, "reply_offset": None, "matched": False, "app_number": None,
                        "delay_ms": None, "key": q["key"], "given_name": q["given_name"]})
    return out
