"""Plain-Python versions of the line and report jobs, one character or line at a
time, used as independent answers for the Spark jobs."""

from __future__ import annotations

import re

INT = re.compile(r" *[+-]?[0-9]+ *")
DEC = re.compile(r" *[+-]?[0-9]+(\.[0-9]+)? *")
JAVA_WS = " \t\n\x0b\f\r"


def csv_split(line: str):
    """(fields, open_quote): split at commas outside quotes, unquote, empty as None."""
    fields, cur, inq = [], "", False
    for ch in line:
        if ch == '"':
            inq = not inq
            cur += ch
        elif ch == "," and not inq:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    return [unquote(f) for f in fields], inq


def unquote(f: str):
    if f.startswith('"'):
        closed = len(f) >= 2 and f.endswith('"') and f.count('"') % 2 == 0
        f = f[1:-1] if closed else f[1:]
        f = f.replace('""', '"')
    return f or None


def drop_cr(v: str) -> str:
    return v[:-1] if v.endswith("\r") else v


def parse_int(t, lo=-(2**63), hi=2**63 - 1):
    if t is None or not INT.fullmatch(t):
        return None
    v = int(t.strip())
    return v if lo <= v <= hi else None


def parse_dec(t):
    if t is None or not DEC.fullmatch(t):
        return None
    return float(t.strip())


def get(fields, i):
    return fields[i] if i < len(fields) else None


def classify(value: str):
    """('blank'|'header'|'accepted'|'rejected', reason, typed row or None)."""
    line = drop_cr(value)
    if line == "":
        return "blank", None, None
    fields, open_quote = csv_split(line)
    if get(fields, 1) == "finalWorth":
        return "header", None, None
    if open_quote:
        return "rejected", "unclosed_quote", None
    if len(fields) < 25:
        return "rejected", "short_line", None
    pid, worth, age, cpi = get(fields, 0), get(fields, 1), get(fields, 4), get(fields, 24)
    ok = all(t is None or parse_int(t) is not None for t in (pid, worth)) and \
        (age is None or parse_int(age, -(2**31), 2**31 - 1) is not None) and (cpi is None or parse_dec(cpi) is not None)
    if not ok:
        return "rejected", "bad_number", None
    row = (parse_int(pid), parse_int(worth), fields[2], fields[3], parse_int(age, -(2**31), 2**31 - 1), fields[5], parse_dec(cpi))
    return "accepted", None, row


def strip_quoted_commas(v: str) -> str:
    out, inq = [], False
    for ch in v:
        if ch == '"':
            inq = not inq
        if ch == "," and inq:
            continue
        out.append(ch)
    return "".join(out)


def java_split_ws(v: str):
    """Java's split on runs of white space: leading run gives an empty field, trailing dropped."""
    v = drop_cr(v).rstrip(JAVA_WS)
    if v == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]+", v)
    return parts


def encode(s: str) -> str:
    return re.sub(r"[ \t\n\x0b\f\r]", "_", s)


def trunc_div(t: int, n: int) -> float:
    q = abs(t) // abs(n)
    return float(q if (t >= 0) == (n > 0) else -q)


def band(a: int) -> str:
    if 15 <= a <= 104:
        lo = 15 + 10 * ((a - 15) // 10)
        return f"{lo}-{lo + 9}"
    return "Unknown"


def top_name(rows):
    best = None
    for w, name in rows:
        if w > 0 and (best is None or (-w, name) < best):
            best = (-w, name)
    return best[1] if best else None


def java_double(x: float) -> str:
    """A double as Java prints it: plain between 1e-3 and 1e7, else d.dddE[-]n."""
    from decimal import Decimal
    if x == 0 or 1e-3 <= abs(x) < 1e7:
        return repr(float(x))
    sign, digits, exp = Decimal(repr(float(x))).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    e = len(digits) + exp - 1
    return f"{'-' if sign else ''}{ds[0]}.{ds[1:] or '0'}E{e}"
