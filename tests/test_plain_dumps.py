"""Plain files read in byte ranges, however small, against a split of the whole text."""

import pytest

from shelfwise.sources import dumps

# Made-up lines: both line ends, an empty line, a lone carriage return, quotes and a letter beyond ASCII.
LINES = ['"User-ID";"ISBN";"Book-Rating"\r', '"1";"a;""b""";"5"', "", "\r", '"2";"x\ry";"7"\r', '"3";"é";"8"', "no line end"] * 40


@pytest.mark.parametrize("size", ["1", "7", "64", "128m"])
def test_rows_and_numbers_do_not_depend_on_the_ranges(spark, tmp_path, size):
    for name, lines in (("a.csv", LINES), ("b.csv", LINES[::-1] + [""])):
        (tmp_path / name).write_bytes("\n".join(lines).encode("iso-8859-1"))
    settings = {"spark.sql.files.maxPartitionBytes": size, "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = [tuple(r)[1:] for r in dumps.read_csv_lines(spark, str(tmp_path)).collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    wanted = [("a.csv", n, line.removesuffix("\r")) for n, line in enumerate(LINES, 1)]
    wanted += [("b.csv", n, line.removesuffix("\r")) for n, line in enumerate(LINES[::-1], 1)]
    assert sorted(found) == sorted(wanted)
