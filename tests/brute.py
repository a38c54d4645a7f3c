"""Brute-force implementations in plain Python.

They read the parquet files with pyarrow and evaluate every rule row by row,
independently of Spark, so the Spark jobs can be checked against them.
"""

import json
import re
from collections import Counter

import pyarrow.parquet as pq

FIELDS = ["tweetId", "createdAt", "userId", "tweetUserName", "countryName", "friendsCount"]
NUMERIC = {"tweetid", "createdat", "userid", "friendscount"}
TOPIC = "tweet_spark"


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def topic_rows(folder):
    return [r for r in rows(folder, "topic_messages") if r["topic"] == TOPIC]


def _reject_constant(token):
    raise ValueError(token)


def parse_pairs(text):
    """Strict JSON parse keeping object fields as ordered (name, value) pairs."""
    return json.loads(text, object_pairs_hook=lambda p: ("OBJ", p), parse_constant=_reject_constant)


def decode(value, extra_fields=False):
    """(tweetid, createdat, userid, tweetusername, countryname, friendscount, reason)."""
    nothing = (None,) * 6
    if value is None or len(value) == 0:
        return nothing + ("null_payload",)
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        tree = parse_pairs(text)
    except ValueError:
        return nothing + ("malformed",)
    if not (isinstance(tree, tuple) and tree[0] == "OBJ"):
        return nothing + ("malformed",)
    pairs = tree[1]
    names = [k.lower() for k, _ in pairs]
    if len(set(names)) < len(names):
        return nothing + ("duplicate_field",)
    if not extra_fields and any(n not in {f.lower() for f in FIELDS} for n in names):
        return nothing + ("unknown_field",)
    d = {k.lower(): v for k, v in pairs}
    if d.get("tweetid") is None or d.get("createdat") is None:
        return nothing + ("missing_key",)
    out = []
    for f in FIELDS:
        v = d.get(f.lower())
        if f.lower() in NUMERIC:
            if v is None:
                out.append(None)
            elif isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63:
                out.append(v)
            elif isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v) and -2**63 <= int(v) < 2**63:
                out.append(int(v))
            else:
                return nothing + ("bad_value",)
        elif v is None or isinstance(v, str):
            out.append(v.replace("''", "'") if (f == "tweetUserName" and v is not None) else v)
        else:
            return nothing + ("bad_value",)
    return tuple(out) + (None,)


def parse_report(value):
    """(parsed, fields) of a payload."""
    if value is None:
        return False, None
    try:
        tree = parse_pairs(bytes(value).decode("utf-8", errors="replace"))
    except ValueError:
        return False, None
    if isinstance(tree, tuple) and tree[0] == "OBJ":
        return True, [k for k, _ in tree[1]]
    return True, None


def field_or_empty(value, field):
    if value is None:
        return ""
    try:
        tree = parse_pairs(bytes(value).decode("utf-8", errors="replace"))
    except ValueError:
        return ""
    if not (isinstance(tree, tuple) and tree[0] == "OBJ"):
        return ""
    found = [v for k, v in tree[1] if k == field]
    if not found:
        return ""
    v = found[-1]
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def tokens(text):
    return [t for t in re.split(r"[^\w]+", text.lower()) if t]


def norm_term(term):
    if term is None:
        return None
    t = term.strip().lower()
    if t[:1] in ("#", "@"):
        t = t[1:]
    return t or None


def active_terms(folder):
    return sorted({norm_term(r["term"]) for r in rows(folder, "track_terms")
                   if r["active"] and norm_term(r["term"])})


def term_hits(text, terms):
    if text is None:
        return []
    toks = set(tokens(text))
    return sorted(t for t in terms if t in toks)


def _lon_in(x, w, e):
    return w <= x <= e if w <= e else (x >= w or x <= e)


def _segments(w, e):
    return [(w, e)] if w <= e else [(w, 180.0), (-180.0, e)]


def in_box(status, box):
    """'point', 'place' or None."""
    w, s, e, n = box["west"], box["south"], box["east"], box["north"]
    if s > n:
        return None
    geo, place = status["geo"], status["place"]
    if geo is not None:
        lon, lat = geo["lon"], geo["lat"]
        if lon is None or lat is None:
            return None
        return "point" if (s <= lat <= n and _lon_in(lon, w, e)) else None
    if place is not None and place["box"] is not None:
        b = place["box"]
        if None in (b["west"], b["south"], b["east"], b["north"]):
            return None
        if not (b["south"] <= n and b["north"] >= s):
            return None
        for lo1, hi1 in _segments(b["west"], b["east"]):
            for lo2, hi2 in _segments(w, e):
                if lo1 <= hi2 and lo2 <= hi1:
                    return "place"
    return None


def active_boxes(folder):
    return sorted((b for b in rows(folder, "geo_boxes") if b["active"]), key=lambda b: b["box_id"])


def epoch_ms(ts):
    import datetime
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    delta = ts - epoch
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return micros // 1000


def flatten(s):
    return (s["id"], epoch_ms(s["created_at"]), s["user"]["id"], s["user"]["name"],
            (s["place"] or {}).get("country"), s["user"]["friends_count"])


def matched(s, terms, boxes):
    return bool(term_hits(s["text"], terms)) or any(in_box(s, b) for b in boxes)


def published(folder):
    terms, boxes = active_terms(folder), active_boxes(folder)
    return [s for s in rows(folder, "statuses") if matched(s, terms, boxes) and s["place"] is not None]


def latest(writes):
    """writes: iterable of (key, order, row) -> {key: row} keeping the greatest order."""
    best = {}
    for key, order, row in writes:
        if key not in best or order > best[key][0]:
            best[key] = (order, row)
    return {k: v[1] for k, v in best.items()}


def master_writes(folder, extra_fields=False):
    """(key, order, row) of every write: material rows first, then valid topic messages."""
    writes = [((r["tweetid"], r["createdat"]), (0,), tuple(r[c] for c in
              ["tweetid", "createdat", "userid", "tweetusername", "countryname", "friendscount"]))
              for r in rows(folder, "material")]
    for m in topic_rows(folder):
        d = decode(m["value"], extra_fields)
        if d[-1] is None:
            writes.append(((d[0], d[1]), (1, m["timestamp"], m["partition"], m["offset"]), d[:6]))
    return writes


def master_after_archive(folder):
    """{(tweetid, createdat): row} after applying valid topic writes to material."""
    return latest(master_writes(folder))


def multiset(iterable=()):
    return Counter(iterable)
