"""CSV members of zip archives as a Spark source."""

from __future__ import annotations

import zipfile

from ridegrid.sources import zipped
from ridegrid.sources.zipped import read_zipped_csv


def _rows(df):
    return sorted((r.airline, r.carrier_type) for r in df.select("airline", "carrier_type").collect())


def test_each_member_is_read_by_a_task_of_its_own(spark, tmp_path):
    header, other = "Airline, carrier_type \n", "carrier_type,airline,note\n"
    (tmp_path / "later").mkdir()
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:
        z.writestr("one.csv", header + 'X,"New\nLand"\nY,\n')
        z.writestr("two.CSV", other + "Here,Ünal,none\n")
        z.writestr("empty.csv", "")
        z.writestr("readme.txt", "no rows")
    with zipfile.ZipFile(tmp_path / "later" / "b.zip", "w") as z:
        z.writestr("many.csv", header + "".join(f"c{i},d\n" for i in range(zipped.CHUNK_ROWS + 1)))
    got = read_zipped_csv(spark, str(tmp_path), "carriers")
    assert got.rdd.getNumPartitions() == 4
    assert got.count() == zipped.CHUNK_ROWS + 4
    want = [("X", "New\nLand"), ("Y", None), ("Ünal", "Here")]
    assert sorted(_rows(got.where("carrier_type IS NULL OR carrier_type <> 'd'")), key=str) == sorted(want, key=str)
    assert read_zipped_csv(spark, f"file://{tmp_path}/later/b.zip", "carriers").count() == zipped.CHUNK_ROWS + 1


def test_folder_without_archives(spark, tmp_path):
    assert read_zipped_csv(spark, str(tmp_path), "carriers").count() == 0
