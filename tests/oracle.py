"""Plain-Python versions of the decoding and scoring rules, used as test oracles.

They work row by row with the standard ``json`` module, independently of
Spark, on small inputs only.
"""

from __future__ import annotations

import json
import math

FEATURES = ("humidity", "speed", "temperature", "vibration", "viscosity", "weight")
PI_FIELDS = ("vibration-detected", "temperature", "Carbon_monoxide-detected", "humidity")
_SPECIAL = {"NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf, "-Infinity": -math.inf,
            "+INF": math.inf, "-INF": -math.inf, "INF": math.inf}


def first_value(text):
    """The first JSON value in ``text``; None when blank; raises when malformed."""
    s = text.lstrip(" \t\r\n")
    if not s:
        return None
    value, _ = json.JSONDecoder().raw_decode(s)
    return value


def as_double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and v in _SPECIAL:
        return _SPECIAL[v]
    return None


def as_long(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def messages(text):
    """Decoded messages of one payload as (msg_index, dict or None); None means no row.

    A malformed document gives one message with ``malformed`` set.
    """
    if text is None or not text.strip(" \t\r\n"):
        return []
    try:
        doc = first_value(text)
    except ValueError:
        return [(0, "malformed")]
    if isinstance(doc, list):
        if any(not (isinstance(e, dict) or e is None) for e in doc):
            return [(0, None)]
        return list(enumerate(doc))
    if isinstance(doc, dict):
        return [(0, doc)]
    return [(0, None)]


def plc_rows(text):
    """(msg_index, machine_id, six measurements, malformed) per decoded PLC message."""
    out = []
    for i, m in messages(text):
        if m == "malformed" or m is None:
            out.append((i, None, (None,) * 6, m == "malformed"))
            continue
        value = m.get("value")
        feats = tuple(as_double(value.get(f)) if isinstance(value, dict) else None for f in FEATURES)
        out.append((i, as_long(m.get("Machine Id")), feats, False))
    return out


def pi_rows(text):
    out = []
    for i, m in messages(text):
        if m == "malformed" or m is None:
            out.append((i, (None,) * 4))
        else:
            out.append((i, tuple(as_double(m.get(f)) for f in PI_FIELDS)))
    return out


def finite(v):
    return v is not None and math.isfinite(v)


def distance(x, c):
    total = None
    for a, b in zip(x, c):
        t = (a - b) * (a - b)
        total = t if total is None else total + t
    return math.sqrt(total)


def nearest(x, centers):
    """(distance, cluster) of the closest centre, lowest id on a tie."""
    return min((distance(x, c), k) for k, c in centers.items())
