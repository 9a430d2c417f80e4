"""The shared folder that jobs write below."""

from __future__ import annotations

from linetally.session import RECOMMENDED_CONF, new_run_dir, read_text, shared_dir, write_text


def test_run_folders_live_below_the_shared_folder(spark):
    base = shared_dir(spark)
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first.startswith(base + "/linetally/job-") and second.startswith(base + "/linetally/job-")
    assert first != second


def test_small_text_files_round_trip(spark, tmp_path):
    path = str(tmp_path / "marker")
    assert read_text(spark, path) is None
    write_text(spark, path, "128")
    write_text(spark, path, "256")
    assert read_text(spark, path) == "256"


def test_recommended_settings_keep_the_web_page_off():
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
