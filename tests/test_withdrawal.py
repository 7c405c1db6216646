"""Withdrawn extract files against plain warehouses loaded with and without them."""

from __future__ import annotations

from tests.plain_warehouse import COLUMNS, PlainWarehouse, files_of, load_order, rows
from tiffin import jobs
from tiffin.schemas import STAGING_KEY
from tiffin.withdrawal import changed_rows, load_without


def plain_load(folder, weeks, withdrawn):
    plain, files = PlainWarehouse(folder), files_of(rows(folder, "order_feed"))
    for week in weeks:
        plain.load([files[f] for f in sorted(files, key=load_order) if load_order(f)[0] == week and not withdrawn(f)], week)
    return plain


def plain_changes(before, after):
    found = set()
    for table in ("master", *COLUMNS):
        key = STAGING_KEY if table == "master" else COLUMNS[table][:1]
        old, new = ((w.master if table == "master" else w.tables[table]).items() for w in (before, after))
        for change, stored in (("removed", old - new), ("added", new - old)):
            for ids, _ in stored:
                own = dict(zip(key, ids if table == "master" else [ids]))
                found.add((table, change, *[own.get(c) for c in ("order_id", "restaurant_id", "delivery_id", "customer_id")]))
    return found


def test_withdrawn_supplement(spark, sf001):
    weeks = (4, 5, 6, 7, 8)
    before = plain_load(sf001, weeks, lambda f: False)
    after = plain_load(sf001, weeks, lambda f: "-w07" in f and f.endswith("-supplement.csv"))
    found = jobs.extract_file_withdrawal(spark, sf001)
    assert found.columns == ["table_name", "change", "order_id", "restaurant_id", "delivery_id", "customer_id"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) > 0 and set(found) == plain_changes(before, after)
