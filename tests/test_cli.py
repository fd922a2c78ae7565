"""The command line runs jobs against a lake that persists between invocations."""

import os

from eavflow.__main__ import main


def test_run_then_rerun_reports_nothing_new(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lake = str(tmp_path / "lake")
    first = main(["run", "--sources", folder, "--lake", lake, "--target", folder])
    assert first["fact"] > 0 and first["attribute_registry"] > 0
    assert main(["run", "--sources", folder, "--lake", lake]) == {"attribute_registry": 0, "stock_dim": 0, "fact": 0}
    counts = main(["reload", "--sources", folder, "--lake", lake, "--start", "2023-03-01", "--end", "2023-03-31"])
    assert set(counts) == {"attribute_registry", "stock_dim_purged", "stock_dim", "fact_purged", "fact"}
    assert main(["compact", "--sources", folder, "--lake", lake])["fact"] > 0
