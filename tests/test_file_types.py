"""Files of the trips table with a column of another type stop the jobs that take them in."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import scale_dir
from ridewash.plans.cleaning import clean_trips_into_work_folder
from ridewash.plans.files import load_trip_files_into_work_folder


def changed(trips, column, make):
    return trips.set_column(trips.schema.get_field_index(column), column, make(trips[column]))


CHANGES = {
    "zoned time": ("started_at", lambda c: c.cast(pa.timestamp("us", "UTC"))),
    "binary text": ("member_casual", lambda c: c.cast(pa.binary())),
    "short number": ("file_id", lambda c: c.cast(pa.int32(), safe=False)),
    "unsigned number": ("file_id", lambda c: c.cast(pa.uint64())),
    "date for time": ("ended_at", lambda c: c.cast(pa.date32(), safe=False)),
    "text for number": ("start_lat", lambda c: pc.cast(c, pa.string())),
}


@pytest.mark.parametrize("job", [load_trip_files_into_work_folder, clean_trips_into_work_folder])
@pytest.mark.parametrize("change", [None, *CHANGES])
def test_every_file_must_have_the_declared_types(spark, tmp_path, job, change):
    source = scale_dir("odd")
    trips = pq.read_table(f"{source}/trips.parquet")
    for name in ("trip_files", "name_rules"):
        (tmp_path / f"{name}.parquet").write_bytes(open(f"{source}/{name}.parquet", "rb").read())
    (tmp_path / "trips.parquet").mkdir()
    pq.write_table(trips, tmp_path / "trips.parquet" / "part-1.parquet")
    pq.write_table(changed(trips, *CHANGES[change]) if change else trips, tmp_path / "trips.parquet" / "part-2.parquet")
    if change is None:
        assert job(spark, str(tmp_path)).count() > 0
        return
    with pytest.raises(ValueError, match=CHANGES[change][0]):
        job(spark, str(tmp_path))
