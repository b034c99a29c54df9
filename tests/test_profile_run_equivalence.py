"""A recorded run stores exactly what the standalone profiles and checks return."""

from __future__ import annotations

import datetime as dt
import os

from lakeaudit import jobs, presets
from lakeaudit.plans.history import AuditStore
from lakeaudit.plans.profile_run import profile_run
from lakeaudit.sources.tables import read_tables


def rows(df, drop=("run_id",)):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_stores_equal_standalone_jobs(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    store = AuditStore(spark, f"{scratch}/audit")
    t = dt.datetime(2018, 10, 3, 3, 0, tzinfo=dt.timezone.utc)
    raw = read_tables(spark, folder, presets.RAW_TABLES)
    profile_run(raw, store, "r", iter([t, t + dt.timedelta(minutes=10)]).__next__).collect()
    pairs = {
        "table_profiles": jobs.table_profile,
        "column_profiles": jobs.column_profile,
        "type_profiles": jobs.type_compatibility,
        "value_profiles": jobs.value_frequencies,
        "check_results": jobs.check_suite,
    }
    for store_name, job in pairs.items():
        stored = store.read(store_name, "r")
        expected = job(spark, folder)
        assert rows(stored.select(*expected.columns)) == rows(expected), store_name
