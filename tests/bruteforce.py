"""A one-batch-at-a-time model of the incremental load, in plain Python.

It applies the load rules literally, batch by batch, to small tables held in
memory, so the distributed load can be checked against it.
"""

from __future__ import annotations

ALLOWED = {"confirmed", "cancelled", "completed"}
COLS = ["booking_id", "property_id", "customer_id", "booking_date", "check_in_date", "check_out_date",
        "status", "revenue"]


def ne(a, b):
    return None if a is None or b is None else a != b


def sql_or(x, y):
    if x is True or y is True:
        return True
    if x is False and y is False:
        return False
    return None


def too_long(v):
    return v is not None and len(v.rstrip(" ")) > 20


def judge(rows, stored, props, custs):
    """Flags, would-update count, inserts and updates of one batch against ``stored``."""
    flags = set()
    if any(too_long(r[c]) for r in rows for c in ("booking_id", "property_id", "customer_id", "status")):
        flags.add("too_long")
    by_key = {}
    null_rows = []
    for r in rows:
        if r["booking_id"] is None:
            null_rows.append(r)
        else:
            by_key.setdefault(r["booking_id"], []).append(r)
    inserts, updates, updated = list(null_rows), [], 0
    for key, krows in by_key.items():
        if key not in stored:
            inserts.extend(krows)
            if len(krows) >= 2:
                flags.add("duplicate_insert")
            continue
        variants = {(r["status"], r["revenue"]) for r in krows}
        if len(variants) > 1:
            flags.add("conflicting_repeat")
        for s, v in variants:
            for i, old in enumerate(stored[key]):
                if sql_or(ne(old["status"], s), ne(old["revenue"], v)) is True:
                    if s is None or v is None:
                        flags.add("null_write")
                    if s is not None and s not in ALLOWED:
                        flags.add("bad_status")
                    if v is not None and v < 0:
                        flags.add("negative_revenue")
                    if len(variants) == 1:
                        updated += 1
                        updates.append((key, i, s, v))
    for r in inserts:
        if any(r[c] is None for c in COLS):
            flags.add("null_write")
        if r["status"] is not None and r["status"] not in ALLOWED:
            flags.add("bad_status")
        if r["revenue"] is not None and r["revenue"] < 0:
            flags.add("negative_revenue")
        if r["check_in_date"] is not None and r["check_out_date"] is not None \
                and r["check_out_date"] <= r["check_in_date"]:
            flags.add("bad_stay")
        if r["property_id"] is not None and r["property_id"] not in props:
            flags.add("unknown_property")
        if r["customer_id"] is not None and r["customer_id"] not in custs:
            flags.add("unknown_customer")
    return flags, updated, inserts, updates


def outcome(flags):
    if flags & {"null_write", "duplicate_insert", "too_long"}:
        return "failed"
    return "rejected" if flags else "applied"


def load(stored_rows, batches, props, custs):
    """batches: list of (batch_id, rows) in load order.  Returns (results, final rows)."""
    stored = {}
    for r in stored_rows:
        stored.setdefault(r["booking_id"], []).append(dict(r, _changed=False, _new=False))
    results = []
    for batch_id, rows in batches:
        flags, updated, inserts, updates = judge(rows, stored, props, custs)
        out = outcome(flags)
        if out == "applied":
            for key, i, s, v in updates:
                row = stored[key][i]
                row["status"], row["revenue"], row["_changed"] = s, v, True
            for r in inserts:
                stored.setdefault(r["booking_id"], []).append(
                    dict({c: r[c] for c in COLS}, _changed=True, _new=True))
            results.append((batch_id, out, len(rows), updated, len(inserts)))
        else:
            results.append((batch_id, out, len(rows), 0, 0))
    final = [r for rows in stored.values() for r in rows]
    return results, final


def validate(stored_rows, batches, props, custs):
    """Each batch against the stored rows alone: (batch_id, outcome, sorted reasons)."""
    stored = {}
    for r in stored_rows:
        stored.setdefault(r["booking_id"], []).append(dict(r))
    out = []
    for batch_id, rows in batches:
        flags, _, _, _ = judge(rows, stored, props, custs)
        o = outcome(flags)
        out.append((batch_id, "accepted" if o == "applied" else o, sorted(flags)))
    return out
