"""Plain-Python versions of the loading rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata

INT_POS = {1, 2, 3, 4, 7, 8, 10}
COLS = ["store_no", "com_cd_y", "con_upc_no_y", "cas_upc_no", "cas_dsc_tx", "shf_alc_qy",
        "shf_no", "shf_min_qy", "ail_orn_cd", "ail_no", "ail_loc_cd"]


def java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def parse_int(s: str):
    if not s:
        return None
    body = s[1:] if s[0] in "+-" else s
    if not body or not all(unicodedata.category(c) == "Nd" for c in body):
        return None
    v = int(s[0] + "".join(str(unicodedata.decimal(c)) for c in body)) if s[0] in "+-" else int(
        "".join(str(unicodedata.decimal(c)) for c in body))
    if not -(2 ** 63) <= v < 2 ** 63:
        return None
    return v


def lenient(line: str):
    """(record dict or None, failing field or None)."""
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    rec = {}
    for i in range(1, 12):
        if i > len(parts):
            return None, i
        f = java_trim(parts[i - 1])
        if i in INT_POS:
            v = parse_int(f)
            if v is None:
                return None, i
            rec[COLS[i - 1]] = v
        else:
            rec[COLS[i - 1]] = f
    return rec, None


DATA = ["store_no", "com_cd_y", "con_upc_no_y", "cas_upc_no", "cas_dsc_tx", "shf_alc_qy",
        "shf_no", "shf_min_qy", "ail_orn_cd", "ail_no"]


def apply_log(base_rows, change_rows):
    """Sequential all-or-nothing apply: (table dict, {txn: accepted}, {txn: (cid, reason)})."""
    table = {r["ail_loc_cd"]: {c: r[c] for c in DATA + ["t"]} for r in base_rows}
    txns = {}
    for c in change_rows:
        txns.setdefault(c["txn_id"], []).append(c)
    order = sorted(txns, key=lambda t: (txns[t][0]["commit_ts"], t))
    decided, reasons = {}, {}
    for t in order:
        chs = sorted(txns[t], key=lambda c: c["change_id"])
        work = dict(table)
        fail = None
        for c in chs:
            k, op, sc = c["ail_loc_cd"], c["op"], c["set_cols"]
            if sc and any(x not in DATA for x in sc):
                fail = (c["change_id"], "unknown_column"); break
            if op == "insert" and k in work:
                fail = (c["change_id"], "key_exists"); break
            if op == "update" and k not in work:
                fail = (c["change_id"], "key_missing"); break
            if op == "delete":
                work.pop(k, None); continue
            if op in ("insert", "replace") or (op == "insert_or_update" and k not in work):
                row = {x: None for x in DATA}
            else:
                row = dict(work[k])
            for x in sc or []:
                row[x] = c[x]
            row["t"] = c["commit_ts"]
            work[k] = row
        decided[t] = fail is None
        if fail is None:
            table = work
        else:
            reasons[t] = fail
    return table, decided, reasons


def strict_int(s: str):
    """Python int() on the stripped text, within 64 bits (None when invalid)."""
    try:
        v = int(s)
    except ValueError:
        return None
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def strict(line: str):
    parts = line.split(",")
    if len(parts) < 11:
        return None
    rec = {}
    for i in range(1, 12):
        f = parts[i - 1]
        if i in INT_POS:
            v = strict_int(f)
            if v is None:
                return None
            rec[COLS[i - 1]] = v
        else:
            rec[COLS[i - 1]] = f
    return rec


def csv_cells(line: str):
    """Cells of the CSV import dialect, or None for a malformed line."""
    if line.endswith(","):
        line = line[:-1]
    cells, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                buf.append(line[j:k])
                if k + 1 < n and line[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            cells.append(("q", "".join(buf)))
            if i < n and line[i] != ",":
                return None
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            cells.append(("u", line[i:k]))
            i = k
        if i >= n:
            return cells
        i += 1
        if i == n:
            cells.append(("u", ""))
            return cells


# JSON event rules



def _bad(x):
    raise ValueError(x)


def values(p):
    try:
        return json.loads("[" + p + "]", parse_constant=_bad)
    except ValueError:
        return None


def one_object(p):
    v = values(p)
    if v is not None and len(v) == 1 and isinstance(v[0], dict):
        return v[0]
    return None


def distinct(rows):
    seen, out = set(), []
    for r in rows:
        if r["message_id"] not in seen:
            seen.add(r["message_id"])
            out.append(r)
    return out


def flatten(o):
    return {k: json.dumps(v) if isinstance(v, (dict, list)) else v for k, v in o.items()}


ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}:?\d{2})")


def iso_ms(s):
    if not isinstance(s, str) or not ISO.fullmatch(s):
        return None
    t = s.replace("z", "Z")
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    m = re.match(r"(.*T\d{2}:\d{2}(?::\d{2})?)(\.\d+)?([+-]\d{2}):?(\d{2})$", t)
    base, frac, hh, mm = m.groups()
    if len(base.split("T")[1]) == 5:
        base += ":00"
    d = dt.datetime.fromisoformat(base + hh + ":" + mm)
    us = int(((frac or ".0")[1:] + "000000")[:6])
    epoch = int(d.timestamp()) * 1_000_000 + us
    return epoch // 1000


def log_event(p):
    o = one_object(p)
    if o is None:
        return (p, None, None, None, None, None)
    meta = o.get("_metadata") if isinstance(o.get("_metadata"), dict) else None
    ev = {k: v for k, v in o.items() if k != "_metadata"}
    t = iso_ms(meta.get("time")) if meta else None
    if t is None:
        t = iso_ms(o.get("timestamp"))
    s = lambda k: meta.get(k) if meta and isinstance(meta.get(k), str) else None
    f = json.dumps(meta["fields"]) if meta and isinstance(meta.get("fields"), dict) else None
    return (ev, t, s("host"), s("source"), s("index"), f)


def event_row(p):
    """Typed values of an event, or None where it is no object or a value does not fit."""
    o = one_object(p)
    if o is None:
        return None
    row = {n: o.get(n) for n in ("event_id", "type", "store_no", "ail_loc_cd", "upc", "qty", "price")}
    for name, v in row.items():
        if name in ("store_no", "upc", "qty"):
            fits = type(v) is int and -2**63 <= v < 2**63
        elif name == "price":
            fits = type(v) in (int, float)
            row[name] = float(v) if fits else v
        else:
            fits = isinstance(v, str)
        if v is not None and not fits:
            return None
    return row


def timed_events(messages):
    """(message, its typed values, when it happened) of each distinct message that is an event."""
    for m in distinct(messages):
        row = event_row(m["payload"])
        if row is not None:
            ms, at = log_event(m["payload"])[1], m["publish_time"].replace(tzinfo=None)
            yield m, row, at if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
