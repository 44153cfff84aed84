"""Plain-Python, one-request-at-a-time versions of the batch change jobs.

They follow the written rules literally, request by request, so the Spark
jobs (which decide whole batches with joins and aggregates) can be checked
against them on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

from wardline import schemas

NOW = dt.datetime(2024, 1, 15, 12, 0, 0)
TODAY = NOW.date()
STATUSES = ("scheduled", "completed", "cancelled")

COLUMNS = {name: schema.names for name, schema in schemas.REGISTRY.items()}

_INT = re.compile(r"^\s*-?[0-9]+\s*$")
_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
_TIME = re.compile(r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$")
_FEE = re.compile(r"^\s*-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$")

ID_FIELDS = ("patient_id", "doctor_id", "appointment_id", "department_id")
TEXT_FIELDS = ("first_name", "last_name", "gender", "phone", "email", "address", "specialization",
               "status", "reason_for_visit", "medication_name", "dosage", "payment_method", "term")
FEES = ("consultation_fee", "medicine_charges", "lab_charges")
DEFAULTS = {"consultation_fee": "50.00", "medicine_charges": "20.00", "lab_charges": "0.00",
            "payment_method": "Cash"}


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def parse(kind, body):
    """The typed fields of one request body and its reject reason."""
    try:
        obj = json.loads(body)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {}, "malformed"
    if kind == "complete_checkout":
        for k, v in DEFAULTS.items():
            if k not in obj:
                obj[k] = v
    out, bad = {}, False
    for f in ID_FIELDS:
        raw = _text(obj.get(f))
        if raw is None:
            out[f] = None
        elif _INT.match(raw):
            out[f] = int(raw.strip())
        else:
            out[f], bad = None, True
    for f in ("date_of_birth", "appointment_date"):
        raw = _text(obj.get(f))
        out[f] = None
        if raw is not None:
            try:
                if not _DATE.match(raw):
                    raise ValueError
                out[f] = dt.date.fromisoformat(raw)
            except ValueError:
                bad = True
    raw = _text(obj.get("appointment_time"))
    out["appointment_time"] = None
    if raw is not None:
        if _TIME.match(raw):
            out["appointment_time"] = raw + ":00" if len(raw) == 5 else raw
        else:
            bad = True
    for f in FEES:
        raw = _text(obj.get(f))
        out[f] = None
        if raw is not None:
            ok = bool(_FEE.match(raw))
            if ok:
                v = Decimal(raw.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
                ok = abs(v) < Decimal("100000000")
                out[f] = v if ok else None
            bad = bad or not ok
    for f in TEXT_FIELDS:
        out[f] = _text(obj.get(f))
    if out["phone"] is None:
        out["phone"] = _text(obj.get("phone_number"))
    for f in ("reason_for_visit", "status"):
        if out[f] == "":
            out[f] = None
    return out, ("bad_value" if bad else None)


def secs(t):
    if t is None:
        return None
    h, m, s = (t.split(":") + ["0"])[:3]
    return int(h) * 3600 + int(m) * 60 + int(s)


def norm_status(s):
    return "scheduled" if s is None or s.strip(" ") == "" else s.lower()


def not_future(date, t):
    if date is None or t is None:
        return False
    return dt.datetime.combine(date, dt.time()) + dt.timedelta(seconds=secs(t)) <= NOW


def outside(t):
    return t is not None and not (9 * 3600 <= secs(t) < 17 * 3600)


def conflicts(visits, doctor, date, t, skip=None):
    if doctor is None or date is None or t is None:
        return False
    s = secs(t)
    for v in visits:
        if v is skip or v["doctor_id"] != doctor or v["appointment_date"] != date:
            continue
        if v["appointment_time"] is not None and abs(secs(v["appointment_time"]) - s) < 1800:
            return True
    return False


def identity(p):
    if p["first_name"] is None or p["last_name"] is None:
        return None
    return (p["first_name"].strip(" ").lower(), p["last_name"].strip(" ").lower(),
            (p["phone"] or "").strip(" "), p["date_of_birth"])


def register_patients(patients, requests):
    ids = {identity(p) for p in patients} - {None}
    top = max([p["patient_id"] for p in patients], default=0)
    out = {}
    limits = {"first_name": 50, "last_name": 50, "gender": 10, "phone": 15, "email": 100}
    for r in sorted(requests, key=lambda r: r["request_seq"]):
        f, reason = parse("add_patient", r["body"])
        if reason or any(f.get(c) is not None and len(f[c]) > n for c, n in limits.items()):
            out[r["request_seq"]] = (None, "bad_value")
            continue
        key = identity(f)
        if key is not None and key in ids:
            out[r["request_seq"]] = (None, "duplicate_patient")
        elif f["date_of_birth"] is not None and f["date_of_birth"] > TODAY:
            out[r["request_seq"]] = (None, "future_birth_date")
        elif f["gender"] is not None and f["gender"].lower() not in ("male", "female"):
            out[r["request_seq"]] = (None, "bad_gender")
        else:
            top += 1
            ids.add(key)
            out[r["request_seq"]] = (top, None)
    return out


def book_appointments(appointments, patients, doctors, requests):
    visits = [dict(a) for a in appointments]
    pids = {p["patient_id"] for p in patients}
    dids = {d["doctor_id"] for d in doctors}
    top = max([a["appointment_id"] for a in appointments], default=0)
    out = {}
    for r in sorted(requests, key=lambda r: r["request_seq"]):
        f, reason = parse("add_appointment", r["body"])
        if reason or (f["status"] is not None and len(f["status"]) > 20):
            out[r["request_seq"]] = (None, None, "bad_value")
            continue
        st = norm_status(f["status"])
        d, day, t = f["doctor_id"], f["appointment_date"], f["appointment_time"]
        if f["patient_id"] is not None and f["patient_id"] not in pids:
            reason = "unknown_patient"
        elif d is not None and d not in dids:
            reason = "unknown_doctor"
        elif not_future(day, t):
            reason = "not_future"
        elif outside(t):
            reason = "outside_hours"
        elif conflicts(visits, d, day, t):
            reason = "slot_conflict"
        elif st not in STATUSES:
            reason = "bad_status"
        if reason:
            out[r["request_seq"]] = (None, None, reason)
            continue
        top += 1
        visits.append({"appointment_id": top, "doctor_id": d, "appointment_date": day,
                       "appointment_time": t, "status": st})
        out[r["request_seq"]] = (top, st, None)
    return out


def _visit_rules(visit, visits):
    if not_future(visit["appointment_date"], visit["appointment_time"]):
        return "not_future"
    if outside(visit["appointment_time"]):
        return "outside_hours"
    if conflicts(visits, visit["doctor_id"], visit["appointment_date"], visit["appointment_time"],
                 skip=visit):
        return "slot_conflict"
    return None


def update_appointment_status(appointments, requests):
    visits = [dict(a) for a in appointments]
    by_id = {v["appointment_id"]: v for v in visits}
    out = {}
    for r in sorted(requests, key=lambda r: r["request_seq"]):
        f, reason = parse("update_appointment", r["body"])
        v = by_id.get(f.get("appointment_id"))
        if reason:
            out[r["request_seq"]] = (v["status"] if v else None, "bad_value")
            continue
        if v is None:
            out[r["request_seq"]] = (None, "not_found")
            continue
        new = norm_status(f["status"])
        cur = (v["status"] or "").lower()
        if new == "cancelled" and cur == "completed":
            reason = "already_completed"
        elif new == "cancelled" and cur == "cancelled":
            reason = "already_cancelled"
        else:
            reason = _visit_rules(v, visits)
            if reason is None and new not in STATUSES:
                reason = "bad_status"
        if reason is None:
            v["status"] = new
        out[r["request_seq"]] = (v["status"], reason)
    return out, by_id


def cancel_appointments(appointments, requests):
    visits = [dict(a) for a in appointments]
    by_id = {v["appointment_id"]: v for v in visits}
    out = {}
    for r in sorted(requests, key=lambda r: r["request_seq"]):
        f, reason = parse("cancel_appointment", r["body"])
        v = by_id.get(f.get("appointment_id"))
        if reason:
            out[r["request_seq"]] = "bad_value"
            continue
        if v is None:
            out[r["request_seq"]] = "not_found"
            continue
        cur = (v["status"] or "").lower()
        if cur == "completed":
            reason = "already_completed"
        elif cur == "cancelled":
            reason = "already_cancelled"
        else:
            reason = _visit_rules(v, visits)
        if reason is None:
            v["status"] = "cancelled"
        out[r["request_seq"]] = reason
    return out


def _r2(x):
    return x.quantize(Decimal("0.01"), ROUND_HALF_UP)


def checkout(appointments, prescriptions, billing, requests):
    visits = [dict(a) for a in appointments]
    by_id = {v["appointment_id"]: v for v in visits}
    has_rx = {p["appointment_id"] for p in prescriptions} - {None}
    has_bill = {b["appointment_id"] for b in billing} - {None}
    rx_top = max([p["prescription_id"] for p in prescriptions], default=0)
    bill_top = max([b["bill_id"] for b in billing], default=0)
    out = {}
    limits = {"medication_name": 100, "dosage": 50, "payment_method": 20}
    for r in sorted(requests, key=lambda r: r["request_seq"]):
        f, reason = parse("complete_checkout", r["body"])
        if reason or any(f.get(c) is not None and len(f[c]) > n for c, n in limits.items()):
            out[r["request_seq"]] = (None, None, None, "bad_value")
            continue
        v = by_id.get(f["appointment_id"])
        if v is None:
            out[r["request_seq"]] = (None, None, None, "not_found")
            continue
        fees = [f[c] if f[c] is not None else Decimal("0.00") for c in FEES]
        cur = (v["status"] or "").lower()
        if cur == "cancelled":
            reason = "already_cancelled"
        elif cur == "completed":
            reason = "already_completed"
        else:
            reason = _visit_rules(v, visits)
        if reason is None and v["appointment_id"] in has_rx:
            reason = "duplicate_prescription"
        if reason is None and any(x < 0 for x in fees):
            reason = "bad_bill"
        if reason is None and v["appointment_id"] in has_bill:
            reason = "duplicate_bill"
        if reason:
            out[r["request_seq"]] = (None, None, None, reason)
            continue
        sub = sum((_r2(x) for x in fees if x > 0), Decimal("0.00"))
        total = sub + _r2(sub * Decimal("0.05"))
        rx_top += 1
        bill_top += 1
        v["status"] = "completed"
        has_rx.add(v["appointment_id"])
        has_bill.add(v["appointment_id"])
        out[r["request_seq"]] = (rx_top, bill_top, total, None)
    return out


def delete_cascade(kind, parents, key, requests):
    """Reasons of delete requests: bad_value, not_found (also after an earlier removal), else None."""
    alive = {p[key] for p in parents}
    out = {}
    for r in sorted(requests, key=lambda r: r["request_seq"]):
        f, reason = parse(kind, r["body"])
        if reason:
            out[r["request_seq"]] = "bad_value"
        elif f.get(key) not in alive:
            out[r["request_seq"]] = "not_found"
        else:
            alive.discard(f[key])
            out[r["request_seq"]] = None
    return out


def apply_all(tables, requests):
    """All requests of every kind, one at a time: ({request_seq: (kind, entity_id, reason)}, tables after them)."""
    t = {name: [dict(r) for r in rows] for name, rows in tables.items()}
    key = {"patients": "patient_id", "doctors": "doctor_id", "doctor_specializations": "id",
           "prescriptions": "prescription_id", "billing": "bill_id"}
    top = {name: max([r[k] for r in t[name]], default=0) for name, k in key.items()}
    departments = {d["department_id"] for d in t["departments"]}
    out = {}

    def add(name, **values):
        top[name] += 1
        columns = dict.fromkeys(COLUMNS[name])
        t[name].append(columns | {key[name]: top[name]} | values)
        return top[name]

    def remove(name, column, values):
        gone = [r for r in t[name] if r[column] is not None and r[column] in values]
        t[name] = [r for r in t[name] if r[column] is None or r[column] not in values]
        return gone

    def remove_visits(column, value):
        ids = {v["appointment_id"] for v in remove("appointments", column, {value})}
        remove("prescriptions", "appointment_id", ids)
        remove("billing", "appointment_id", ids)

    def too_long(f, **limits):
        return any(f.get(c) is not None and len(f[c]) > n for c, n in limits.items())

    def decide(kind, f, bad):
        if kind == "add_patient":
            if bad or too_long(f, first_name=50, last_name=50, gender=10, phone=15, email=100):
                return None, "bad_value"
            if identity(f) is not None and identity(f) in map(identity, t["patients"]):
                return None, "duplicate_patient"
            if f["date_of_birth"] is not None and f["date_of_birth"] > TODAY:
                return None, "future_birth_date"
            if f["gender"] is not None and f["gender"].lower() not in ("male", "female"):
                return None, "bad_gender"
            names = ("first_name", "last_name", "date_of_birth", "gender", "phone", "email", "address")
            return add("patients", **{c: f[c] for c in names}), None
        if kind == "add_doctor":
            if bad or too_long(f, first_name=50, last_name=50, phone=15, email=100, specialization=100):
                return None, "bad_value"
            if f["department_id"] is not None and f["department_id"] not in departments:
                return None, "unknown_department"
            new = add("doctors", **{c: f[c] for c in ("first_name", "last_name", "phone", "email", "department_id")})
            if f["specialization"] is not None:
                add("doctor_specializations", doctor_id=new, specialization=f["specialization"])
            return new, None
        if kind == "add_appointment":
            day, time = f.get("appointment_date"), f.get("appointment_time")
            if bad or too_long(f, status=20):
                return None, "bad_value"
            if f["patient_id"] is not None and f["patient_id"] not in {p["patient_id"] for p in t["patients"]}:
                return None, "unknown_patient"
            if f["doctor_id"] is not None and f["doctor_id"] not in {d["doctor_id"] for d in t["doctors"]}:
                return None, "unknown_doctor"
            if not_future(day, time):
                return None, "not_future"
            if outside(time):
                return None, "outside_hours"
            if conflicts(t["appointments"], f["doctor_id"], day, time):
                return None, "slot_conflict"
            if norm_status(f["status"]) not in STATUSES:
                return None, "bad_status"
            new = max([v["appointment_id"] for v in t["appointments"]], default=0) + 1
            names = ("patient_id", "doctor_id", "appointment_date", "appointment_time", "reason_for_visit")
            t["appointments"].append({"appointment_id": new, "status": norm_status(f["status"]), "created_at": NOW}
                                     | {c: f[c] for c in names})
            return new, None
        if kind in ("check_availability", "search"):
            return None, "bad_value" if bad else None
        column = {"delete_patient": "patient_id", "delete_doctor": "doctor_id"}.get(kind, "appointment_id")
        id_ = f.get(column)
        if bad or kind == "complete_checkout" and too_long(f, medication_name=100, dosage=50, payment_method=20):
            return id_, "bad_value"
        name = {"patient_id": "patients", "doctor_id": "doctors"}.get(column, "appointments")
        row = next((r for r in t[name] if r[column] == id_), None)
        if id_ is None or row is None:
            return id_, "not_found"
        if kind.startswith("delete"):
            if name != "appointments":
                remove(name, column, {id_})
            if name == "doctors":
                remove("doctor_specializations", column, {id_})
            remove_visits(column, id_)
            return id_, None
        was = (row["status"] or "").lower()
        new = {"cancel_appointment": "cancelled", "complete_checkout": "completed"}.get(kind) or norm_status(f["status"])
        if was in ("completed", "cancelled") and (kind != "update_appointment" or new == "cancelled"):
            return id_, "already_" + was
        if reason := _visit_rules(row, t["appointments"]):
            return id_, reason
        if kind == "complete_checkout":
            fees = {c: f[c] if f[c] is not None else Decimal("0.00") for c in FEES}
            if any(r["appointment_id"] == id_ for r in t["prescriptions"]):
                return id_, "duplicate_prescription"
            if any(x < 0 for x in fees.values()):
                return id_, "bad_bill"
            if any(r["appointment_id"] == id_ for r in t["billing"]):
                return id_, "duplicate_bill"
            sub = sum((_r2(x) for x in fees.values() if x > 0), Decimal("0.00"))
            add("prescriptions", appointment_id=id_, medication_name=f["medication_name"], dosage=f["dosage"], issued_date=TODAY)
            add("billing", appointment_id=id_, **fees, total_amount=sub + _r2(sub * Decimal("0.05")), payment_status="Paid",
                payment_method=f["payment_method"] or "Cash", bill_date=NOW)
        elif new not in STATUSES:
            return id_, "bad_status"
        row["status"] = new
        return id_, None

    for r in sorted(requests, key=lambda r: r["request_seq"]):
        f, bad = parse(r["kind"], r["body"])
        out[r["request_seq"]] = (r["kind"], *decide(r["kind"], f, bad))
    return out, t
