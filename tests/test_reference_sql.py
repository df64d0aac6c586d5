"""Jobs whose result DuckDB can state from the tables, compared with that SQL."""

import os

import pytest

from multiset import duck_rows, same_multiset
from storefeed.plans import apps, arrivals, lines
from storefeed.plans import sql as reference_sql

JOBS = {
    "mean_rating_per_category": apps.mean_rating_per_category,
    "format_date_iso": apps.format_date_iso,
    "detect_new_files": arrivals.detect_new_files_job,
    "filter_header_lines": lines.filter_header_lines,
    "enforce_table_contract": apps.enforce_table_contract,
    "category_daily_rating_trend": apps.category_daily_rating_trend,
}


def test_every_sql_file_has_a_job():
    assert set(reference_sql.names()) == set(JOBS)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    tables = os.path.join(data_dir, scale)
    df = JOBS[name](spark, tables)
    cols, want = duck_rows(tables, reference_sql.load(name))
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert same_multiset(got, want)


def test_message_delivery_report_matches_brute_force(spark, data_dir):
    from collections import defaultdict

    from storefeed.plans import messages

    tables = os.path.join(data_dir, "odd")
    got = {r.message_id: r for r in messages.message_delivery_report(spark, tables).collect()}
    rows = spark.read.parquet(os.path.join(tables, "feed_messages.parquet")).collect()
    by_id = defaultdict(list)
    for r in rows:
        by_id[r.message_id].append(r)
    assert set(got) == set(by_id)
    for mid, rs in by_id.items():
        g = got[mid]
        assert g.deliveries == len(rs)
        assert g.texts == len({r.value for r in rs})
        assert g.max_attempt == max(r.delivery_attempt for r in rs)
        worst = max((r.received_at - r.publish_time).total_seconds() for r in rs)
        assert abs(g.max_delay_s - worst) < 1e-6
