"""Streams equal their batch forms, across micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from wardline import schemas
from wardline.operators import latency, visits
from wardline.sources.requests import parse_requests
from wardline.sources.tables import load_table
from wardline.streaming.booking import read_decisions, run_booking_decisions
from wardline.streaming.latency import read_totals, run_latency_histogram


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def _split(src: str, folder: str, parts: int, order: str | None) -> list[str]:
    """Write the table as ``parts`` files in the given or its stored order; return their paths."""
    table = pq.read_table(src)
    table = table.sort_by(order) if order else table
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _staged(src: str, parts: int, order: str | None):
    """Split into a staging folder; return (stream folder, files to move in one at a time)."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging, live = os.path.join(base, "staging"), os.path.join(base, "live")
    os.makedirs(staging)
    os.makedirs(live)
    return base, live, _split(src, staging, parts, order)


def test_booking_stream_equals_batch_with_restart(spark, root):
    base, live, files = _staged(os.path.join(root, "api_requests.parquet"), 3, "request_seq")
    table, checkpoint = os.path.join(base, "decisions"), os.path.join(base, "checkpoint")
    for step, f in enumerate(files):
        os.link(f, os.path.join(live, os.path.basename(f)))
        if step == 1:
            continue
        q = run_booking_decisions(spark, live, root, table, checkpoint, max_files_per_trigger=1)
        q.awaitTermination()
    got = read_decisions(spark, table).collect()
    assert len(got) == len({r.request_seq for r in got})
    requests = parse_requests(load_table(spark, root, "api_requests"), "add_appointment")
    batch = visits.book_appointments(load_table(spark, root, "appointments"), load_table(spark, root, "patients"),
                                     load_table(spark, root, "doctors"), requests, now_col="requested_at")
    want = {r.request_seq: (r._status if r._reason is None else None, r._reason)
            for r in batch.select("request_seq", "_status", "_reason").collect()}
    assert {r.request_seq: (r.status, r.reject_reason) for r in got} == want


def test_every_booking_request_in_stored_order_is_decided_once(spark, root):
    base, live, files = _staged(os.path.join(root, "api_requests.parquet"), 3, None)
    table, checkpoint = os.path.join(base, "decisions"), os.path.join(base, "checkpoint")
    for f in files:
        os.link(f, os.path.join(live, os.path.basename(f)))
        run_booking_decisions(spark, live, root, table, checkpoint).awaitTermination()
    wanted = load_table(spark, root, "api_requests").where("kind = 'add_appointment'").select("request_seq").collect()
    assert sorted(r.request_seq for r in read_decisions(spark, table).collect()) == sorted(r.request_seq for r in wanted)


def test_late_request_does_not_get_a_taken_slot(spark, sf0001):
    """Made-up requests, one per micro-batch: a visit, a request weeks later, then late ones for the first day."""
    patient, doctor = (load_table(spark, sf0001, name).first()[0] for name in ("patients", "doctors"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    live, table, checkpoint = (os.path.join(base, name) for name in ("live", "decisions", "checkpoint"))
    asked = [("2030-03-01", "10:00", 1, None), ("2030-05-01", "10:00", 40, None), ("2030-03-01", "10:10", 2, "slot_conflict"),
             ("2030-03-01", "11:00", 2, None), ("2030-03-01", "11:20", 1, "slot_conflict"), ("2030-05-01", "09:40", 1, "slot_conflict")]
    for seq, (day, time, at, _) in enumerate(asked):
        body = json.dumps({"patient_id": patient, "doctor_id": doctor, "appointment_date": day, "appointment_time": time})
        row = (seq, "add_appointment", body, dt.datetime(2030, 1, 1) + dt.timedelta(days=at))
        spark.createDataFrame([row], schemas.API_REQUESTS).coalesce(1).write.mode("append").parquet(live)
        if seq > 2:
            run_booking_decisions(spark, live, sf0001, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = {r.request_seq: r.reject_reason for r in read_decisions(spark, table).collect()}
    assert got == {seq: reason for seq, (*_, reason) in enumerate(asked)}
    # One version of each day is left of those that one run replaced.
    assert sum(name.startswith("appointment_date=2030-05") for _, names, _ in os.walk(checkpoint + "-accepted") for name in names) == 1


def test_latency_stream_equals_batch_with_restart(spark, root):
    base, live, files = _staged(os.path.join(root, "request_log.parquet"), 3, None)
    table, checkpoint = os.path.join(base, "totals"), os.path.join(base, "checkpoint")
    for step, f in enumerate(files):
        os.link(f, os.path.join(live, os.path.basename(f)))
        if step == 1:
            continue
        q = run_latency_histogram(spark, live, table, checkpoint, refresh=None, max_files_per_trigger=1)
        q.awaitTermination()

    def key(r):
        return tuple((v is None, v if v is not None else 0) for v in r[:3])

    got = sorted((tuple(r) for r in read_totals(spark, table).collect()), key=key)
    want = sorted((tuple(r) for r in latency.latency_histogram(load_table(spark, root, "request_log")).collect()),
                  key=key)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:3] == b[:3] and a[3:10] == b[3:10] and a[11] == b[11]
        assert abs(a[10] - b[10]) < 1e-6 * max(1.0, abs(b[10]))
