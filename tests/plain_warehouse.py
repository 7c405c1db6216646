"""The load rules in plain Python, to compare loaded warehouses with."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq

from tiffin.schemas import (
    CUSTOMER_COLUMNS,
    DELIVERY_FACT_COLUMNS,
    EXTRACT_NAMES,
    ORDER_FACT_COLUMNS,
    RESTAURANT_COLUMNS,
    STAGING_KEY,
)

COLUMNS = {
    "customer_dim": CUSTOMER_COLUMNS,
    "restaurant_dim": RESTAURANT_COLUMNS,
    "order_fact": ORDER_FACT_COLUMNS,
    "delivery_fact": DELIVERY_FACT_COLUMNS,
}


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def load_order(name):
    week = int(re.search(r"-w(\d\d)", name).group(1))
    return (week, name.replace("-supplement", ""), "-supplement" in name, name)


def files_of(feed, name="source_file", row="file_row"):
    """Each file's rows in order, by file name."""
    files = defaultdict(list)
    for r in sorted(feed, key=lambda r: r[row]):
        files[r[name]].append(r)
    return files


def revenue(cost, discount, status):
    if status == 4:
        return 0
    return cost - discount if status in (1, 2, 3) and None not in (cost, discount) else None


class PlainWarehouse:
    """Starts from a folder's dimensions and facts and an empty master."""

    def __init__(self, folder):
        self.master, self.quarantine = {}, set()
        self.tables = {t: {r[c[0]]: tuple(r[x] for x in c) for r in rows(folder, t)} for t, c in COLUMNS.items()}

    def load(self, files, week):
        """Append files to master in order, then grow the dimensions and load one week's facts."""
        for staged_rows in files:
            staged = {}
            for r in staged_rows:
                staged.setdefault(tuple(r[k] for k in STAGING_KEY), tuple(r[c] for c in EXTRACT_NAMES))
            for key, value in staged.items():
                if self.master.setdefault(key, value) != value:
                    self.quarantine.add(("master", key))
        master = [dict(zip(EXTRACT_NAMES, v)) for v in self.master.values()]
        for table, columns in COLUMNS.items():
            stored, found = self.tables[table], defaultdict(set)
            for r in master:
                if table.endswith("_dim") or r["week_number"] == week:
                    found[r[columns[0]]].add(tuple(r[c] for c in columns))
            for key, variants in found.items():
                if key in stored:
                    if table.endswith("_fact") and variants != {stored[key]}:
                        self.quarantine.add((table, key))
                elif len(variants) == 1:
                    stored[key] = next(iter(variants))
                else:
                    self.quarantine.add((table, key))

    def counts(self):
        return {"master": len(self.master), "quarantine": len(self.quarantine)} | {t: len(s) for t, s in self.tables.items()}

    def weekly(self):
        """Per week: orders of known customers, revenue of the order rows, revenue of master."""
        orders, weekly, of_master = defaultdict(int), defaultdict(list), defaultdict(list)
        delivered = defaultdict(list)
        for r in self.tables["delivery_fact"].values():
            delivered[r[2]].append(r[3])
        for order_id, _, customer, _, cost, _, discount, week in self.tables["order_fact"].values():
            orders[week] += customer in self.tables["customer_dim"]
            weekly[week] += [revenue(cost, discount, status) for status in delivered[order_id]]
        for r in (dict(zip(EXTRACT_NAMES, v)) for v in self.master.values()):
            of_master[r["week_number"]].append(revenue(r["order_cost"], r["discount"], r["delivery_status"]))

        def total(values):
            return sum(v for v in values if v is not None) if any(v is not None for v in values) else None

        weeks = {w for w, n in orders.items() if n} | {w for w, v in weekly.items() if v} | set(of_master)
        return {(w, orders.get(w, 0), total(weekly.get(w, [])), total(of_master.get(w, []))) for w in weeks}


def loaded(folder, weeks):
    """A plain warehouse after the weekly loads of the feed's files."""
    plain, files = PlainWarehouse(folder), files_of(rows(folder, "order_feed"))
    for week in weeks:
        plain.load([files[f] for f in sorted(files, key=load_order) if load_order(f)[0] == week], week)
    return plain
