"""Physical plans: no Python evaluation, no shuffle in cleaning, filters at the scan."""

import os
import re

import pytest

from storefeed.plans import apps, lines, messages


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [lines.clean_lenient, lines.rejected_rows, lines.clean_strict,
                                 messages.stream_event_time, lines.clean_rating])
def test_cleaning_is_narrow_and_jvm_only(spark, data_dir, job):
    text = plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text
    assert "WholeStageCodegen" in text or "*(" in text


def test_split_runs_once_per_line(spark, data_dir):
    text = plan(lines.clean_lenient(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("regexp_extract_all") == 1


def test_window_mean_aggregates_before_shuffle(spark, data_dir):
    text = plan(messages.batch_window_mean_30s(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("HashAggregate") >= 2
    assert "partial_" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = apps.mean_rating_per_category(spark, os.path.join(data_dir, "sf0.001"))
    text = plan(df)
    assert "ReadSchema: struct<category:string,rating:double>" in text
    assert "PushedFilters: [IsNotNull(category), IsNotNull(rating)]" in text


def test_profile_comparison_is_compiled(spark, data_dir, capsys):
    """The JVM leaves methods over 8000 bytes to its interpreter, which is several times slower."""
    lines.profile_outcome_comparison(spark, os.path.join(data_dir, "sf0.001")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
