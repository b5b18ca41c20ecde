"""The command line runs jobs and writes tables."""

import os

import pytest

from ridewash.__main__ import main


def test_show_and_clean(spark, tmp_path, capsys):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["show", "top_start_stations", small, "3"])
    out = capsys.readouterr().out
    assert "start_station_name_3" in out and "count_station" in out
    target = str(tmp_path / "cleaned")
    main(["clean", small, target])
    assert spark.read.parquet(target).count() > 0
    with pytest.raises(FileExistsError):
        main(["clean", small, target])


def test_unknown_job_is_an_error(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    with pytest.raises(SystemExit):
        main(["show", "no_such_job", small])
