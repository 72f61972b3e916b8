"""The command line runs the scheduled jobs with explicit dates."""

from __future__ import annotations

from lakelens.__main__ import main
from lakelens.plans import feed
from lakelens.sources.tables import read_table


def test_daily_publish_and_refusal(spark, data_root, tmp_path, capsys):
    tables = f"{data_root}/sf0.01"
    report = feed.feed_page_cutoff_report(read_table(spark, tables, "feed_pages")).collect()
    kept = max(r.run_date for r in report if r.pages_kept > 0)
    assert main(["daily-publish", "--tables", tables, "--lake", str(tmp_path), "--run-date", str(kept)]) == 0
    assert (tmp_path / "usage" / "movies_per_year" / f"snapshot_date={kept}").is_dir()
    empty = [r.run_date for r in report if r.pages_kept == 0]
    if empty:
        assert main(["daily-publish", "--tables", tables, "--lake", str(tmp_path / "other"),
                     "--run-date", str(empty[0])]) == 2
        assert "nothing published" in capsys.readouterr().err
