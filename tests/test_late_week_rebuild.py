"""The late-week rebuild against a plain-Python run of the same rules."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq

from tiffin import jobs
from tiffin.schemas import DELIVERY_FACT_COLUMNS, EXTRACT_NAMES, ORDER_FACT_COLUMNS, STAGING_KEY


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def simulate(folder):
    feed = sorted(rows(folder, "order_feed"), key=lambda r: (r["source_file"], r["file_row"]))
    first = {}
    for r in feed:
        first.setdefault((r["source_file"],) + tuple(r[k] for k in STAGING_KEY), r)
    master = {
        (tuple(r[c] for c in EXTRACT_NAMES), int(re.search(r"-w(\d\d)", r["source_file"]).group(1)))
        for r in first.values()
    }
    late = [(dict(zip(EXTRACT_NAMES, v)), fw) for v, fw in master if v[0] is not None and v[0] != fw]
    distinct_rows = {v for v, _ in master}
    facts = {
        "o": ({r["order_id"]: tuple(r[c] for c in ORDER_FACT_COLUMNS) for r in rows(folder, "order_fact")}, ORDER_FACT_COLUMNS),
        "d": ({r["delivery_id"]: tuple(r[c] for c in DELIVERY_FACT_COLUMNS) for r in rows(folder, "delivery_fact")}, DELIVERY_FACT_COLUMNS),
    }
    for week in sorted({r["week_number"] for r, _ in late}):
        for stored, cols in facts.values():
            cands = {}
            for v in distinct_rows:
                r = dict(zip(EXTRACT_NAMES, v))
                if r["week_number"] == week:
                    cands.setdefault(r[cols[0]], set()).add(tuple(r[c] for c in cols))
            for key, vs in cands.items():
                if key not in stored and len(vs) == 1:
                    stored[key] = next(iter(vs))
    out = {}
    for r, fw in late:
        held = all(
            stored.get(r[cols[0]]) == tuple(r[c] for c in cols) for stored, cols in facts.values()
        )
        k = (r["order_id"], r["delivery_id"], r["week_number"], fw)
        out[k] = out.get(k, True) and held
    return sorted((*k, held) for k, held in out.items())


def test_late_week_rebuild_matches_plain_run(spark, sf001):
    got = sorted(tuple(r) for r in jobs.late_week_rebuild(spark, sf001).collect())
    expected = simulate(sf001)
    assert got == expected
    assert any(r[4] for r in got) and len(got) > 10
