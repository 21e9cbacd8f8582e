"""Payload jobs against plain-Python versions computed straight from the stored tables."""

import datetime as dt
import json
import os
import re

import pandas as pd
import pytest

from skyledger import jobs

TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?$")


def parse_time(text):
    if text is None:
        return None
    t = text.strip()
    if not TIME.match(t):
        return None
    try:
        return dt.datetime.fromisoformat(t.replace("T", " "))
    except ValueError:
        return None


def verdict(payload):
    try:
        d = json.loads(payload) if payload is not None else None
    except ValueError:
        d = None
    if not isinstance(d, dict):
        return "unparseable", None, None
    h, dd = d.get("hourly"), d.get("daily")
    hn = len(h["time"]) if isinstance(h, dict) and isinstance(h.get("time"), list) else None
    dn = len(dd["time"]) if isinstance(dd, dict) and isinstance(dd.get("time"), list) else None
    if not isinstance(h, dict) or not isinstance(dd, dict) or hn is None or dn is None:
        return "missing_section", hn, dn
    for sec, n in ((h, hn), (dd, dn)):
        if any(isinstance(v, list) and len(v) != n for v in sec.values()):
            return "ragged", hn, dn
    if hn == 0:
        return "empty", hn, dn
    return "valid", hn, dn


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_validate_payloads(spark, folder):
    fr = pd.read_parquet(os.path.join(folder, "fetch_results.parquet"))
    want = {r.fetch_id: verdict(r.payload) for r in fr[fr.status == "ok"].itertuples()}
    got = {r["fetch_id"]: (r["verdict"], r["hours"], r["days"]) for r in jobs.validate_payloads(spark, folder).collect()}
    assert got == want


def test_payload_coverage(spark, folder):
    fr = pd.read_parquet(os.path.join(folder, "fetch_results.parquet"))
    want = {}
    for r in fr[fr.status == "ok"].itertuples():
        if verdict(r.payload)[0] != "valid":
            continue
        d = json.loads(r.payload)
        times = [t for t in (parse_time(x) for x in d["hourly"]["time"]) if t is not None]
        inside = {t for t in times if r.block_start <= t.date() <= r.block_end}
        outside = sum(1 for t in times if not (r.block_start <= t.date() <= r.block_end))
        days = {x for x in d["daily"]["time"] if x}
        n_days = (r.block_end - r.block_start).days + 1
        missing = sum(1 for k in range(n_days) if (r.block_start + dt.timedelta(days=k)).isoformat() not in days)
        exp = 24 * n_days
        if len(inside) < exp or outside > 0 or missing > 0:
            want[r.fetch_id] = (exp, len(inside), outside, missing)
    got = {r["fetch_id"]: (r["expected_hours"], r["hours"], r["outside"], r["missing_days"])
           for r in jobs.payload_coverage(spark, folder).collect()}
    assert got == want


def test_skipped_blocks(spark, folder):
    fr = pd.read_parquet(os.path.join(folder, "fetch_results.parquet")).sort_values(["requested_at", "fetch_id"])
    stopped, want = set(), {}
    for r in fr.itertuples():
        key = (r.run_id, r.province_name)
        committed = r.status == "ok" and key not in stopped
        if r.status == "exhausted":
            stopped.add(key)
        v = verdict(r.payload)[0] if r.status == "ok" else None
        if r.status in ("skipped", "exhausted"):
            want[r.fetch_id] = r.status
        elif r.status == "ok" and not committed:
            want[r.fetch_id] = "after_exhausted"
        elif committed and v not in ("valid", "empty"):
            want[r.fetch_id] = "rejected"
        elif committed and v == "empty":
            want[r.fetch_id] = "empty"
    got = {r["fetch_id"]: r["reason"] for r in jobs.skipped_blocks(spark, folder).collect()}
    assert got == want


def test_merge_increment(spark, folder):
    obs = pd.read_parquet(os.path.join(folder, "observations.parquet"), columns=["ingest_seq", "province_name", "obs_time"])
    fr = pd.read_parquet(os.path.join(folder, "fetch_results.parquet"))
    best = {}
    for r in obs.itertuples():
        t = parse_time(r.obs_time)
        if t is None:
            continue
        k = (r.province_name, t)
        cand = ((0, r.ingest_seq), ("stored", r.ingest_seq))
        if k not in best or cand[0] < best[k][0]:
            best[k] = cand
    for r in fr[fr.status == "ok"].itertuples():
        if verdict(r.payload)[0] not in ("valid", "empty"):
            continue
        for pos, text in enumerate(json.loads(r.payload)["hourly"]["time"]):
            t = parse_time(text)
            if t is None:
                continue
            k = (r.province_name, t)
            cand = ((1, r.requested_at, r.fetch_id, pos), ("fetched", r.fetch_id))
            if k not in best or (best[k][0][0] == 1 and cand[0] < best[k][0]):
                best[k] = cand
    want = {k: v[1] for k, v in best.items()}
    got = {(r["province_name"], r["ts"]): (r["origin"], r["source_id"]) for r in jobs.merge_increment(spark, folder).collect()}
    assert got == want
