"""Plain-Python restatement of the usage-record rules, record by record, used
to check the Spark expressions on small tables."""

from __future__ import annotations

import datetime
import json
import re

import pyarrow.parquet as pq

KINDS = {"data", "voice", "sms", "topup"}


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63


def _iso(v):
    if not isinstance(v, str):
        return None
    try:
        t = datetime.datetime.fromisoformat(v.strip())
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=datetime.timezone.utc)
    return t.astimezone(datetime.timezone.utc)


def _ms(v):
    if _is_int(v):
        ms = v
    elif isinstance(v, str) and re.fullmatch(r"-?[0-9]{1,18}", v):
        ms = int(v)
    else:
        return None
    return datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(milliseconds=ms)


def _units(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str):
        try:
            x = float(v.strip())
        except ValueError:
            return None
    else:
        return None
    return None if x != x else x


def classify(value: bytes | None):
    """(reason, fields) for one record value; reason None when valid."""
    if value is None:
        return "bad_json", None
    try:
        d = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "bad_json", None
    if not isinstance(d, dict):
        return "bad_json", None
    if not _is_int(d.get("event_id")):
        return "no_event_id", None
    t = _iso(d.get("event_ts")) or _ms(d.get("ts"))
    if t is None:
        return "no_event_time", None
    if not _is_int(d.get("customer_id")):
        return "no_customer", None
    kind = d.get("kind")
    kind = kind.strip().lower() if isinstance(kind, str) else None
    if kind not in KINDS:
        return "bad_kind", None
    units = _units(d.get("units"))
    if units is None or units < 0:
        return "bad_units", None
    return None, {"event_id": d["event_id"], "customer_id": d["customer_id"], "event_ts": t,
                  "kind": kind, "units": units}


def distinct_records(path: str) -> list[dict]:
    rows = pq.read_table(path).to_pylist()
    seen, out = set(), []
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def clean_events(path: str) -> dict[int, dict]:
    best: dict[int, tuple] = {}
    for r in distinct_records(path):
        reason, f = classify(r["value"])
        if reason is None:
            order = (r["timestamp"], r["partition"], r["offset"])
            if f["event_id"] not in best or order < best[f["event_id"]][0]:
                best[f["event_id"]] = (order, {**f, "broker_ts": r["timestamp"]})
    return {k: v[1] for k, v in best.items()}
