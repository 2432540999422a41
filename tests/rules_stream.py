"""Plain-Python statement of the streaming rules, message by message.

A test oracle only.  Messages are read in offset order; a reading is late when
its window ended at or before the largest earlier event time minus the
watermark delay.  Windows holding a late reading (and, for look-back results,
the next two windows of that segment) are left out of comparisons.
"""

from __future__ import annotations

from decimal import Decimal

from tests import rules_decode as ref

WINDOW = 10_000
DELAY = 5_000
MAX_GAP = 10_000


def _window_start(ts):
    return ts - ts % WINDOW


def kept_readings(messages, decoder=ref.segment_reading, ts_index=5):
    """(kept, late_keys, final_max): messages = iterable of (offset, value) in any order."""
    seen_max = None
    kept, late = [], set()
    for _, value in sorted(messages, key=lambda m: m[0]):
        r = decoder(value)
        if r is None:
            continue
        ts = r[ts_index]
        end = _window_start(ts) + WINDOW
        if seen_max is not None and end <= seen_max - DELAY:
            late.add((r[0], _window_start(ts)))
        else:
            kept.append(r)
        seen_max = ts if seen_max is None else max(seen_max, ts)
    return kept, late, seen_max


def _dec(x):
    return Decimal(repr(float(x))).quantize(Decimal("0.000001"))


def segment_windows(kept, final_max):
    """Window stats with exact sums for windows closed by the final watermark."""
    wins = {}
    for seg_id, grade, q, v, k, ts in kept:
        key = (seg_id, _window_start(ts))
        w = wins.setdefault(key, {"n": 0, "s": Decimal(0), "f": Decimal(0), "first": None})
        w["n"] += 1
        w["s"] += _dec(v)
        w["f"] += _dec(q)
        if w["first"] is None or (ts, grade) < w["first"]:
            w["first"] = (ts, grade)
    limit = final_max - DELAY
    return {k: w for k, w in wins.items() if k[1] + WINDOW <= limit}


def graded(wins):
    """Level and predecessor of each window, as the batch rules define them."""
    out = {}
    by_seg = {}
    for seg_id, start in wins:
        by_seg.setdefault(seg_id, []).append(start)
    for seg_id, starts in by_seg.items():
        prev = None
        for start in sorted(starts):
            w = wins[(seg_id, start)]
            s, f, n = w["s"], w["f"], w["n"]
            p = None
            if prev is not None and start - (prev + WINDOW) <= MAX_GAP:
                p = wins[(seg_id, prev)]
            if s < 20 * n and f > 5 * 3600:
                level = "severe"
            elif s < 30 * n and f > 10 * 3600:
                level = "severe"
            elif s < 30 * n and f > 5 * 3600:
                level = "risky"
            elif p is not None and p["s"] > 30 * p["n"] and s * p["n"] * 10 < 7 * p["s"] * n and s > 20 * n and f > 5 * 3600:
                level = "risky"
            else:
                level = "normal"
            out[(seg_id, start)] = {
                "grade": w["first"][1],
                "avgSpeed": float(s) / n,
                "totalVehicles": float(f) / 3600,
                "readings": n,
                "prevWindowEnd": prev + WINDOW if prev is not None else None,
                "prevSpeed": float(p["s"]) / p["n"] if p is not None else None,
                "level": level,
            }
            prev = start
    return out


def excluded(late, follow=2):
    """Window keys not compared: windows with a late reading and the next ``follow`` windows."""
    out = set()
    for seg_id, start in late:
        for i in range(follow + 1):
            out.add((seg_id, start + i * WINDOW))
    return out
