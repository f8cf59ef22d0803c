"""Comma-separated files against Python's csv module. All fields are made up."""

import csv
import io
import random

import pytest

from kerbside.config import BUSINESS_COLUMNS
from kerbside.sources.csv_files import MISSING, read_listings_csv

PIECES = ['"', '""', ",", "\n", "\r\n", "\r", "\\", "\\n", " ", "a", "Ü", "漢", "'", "#", "NA", "  x ", '\\"']


def written(rows, columns, end="\n"):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=end)
    writer.writerow(["", *columns])
    writer.writerows(rows)
    return out.getvalue()


@pytest.mark.parametrize("share_bytes, end", [(128 << 20, "\n"), (300, "\n"), (40, "\n"), (300, "\r\n")])
def test_records_are_whole_wherever_a_file_is_cut(spark, tmp_path, share_bytes, end):
    rng = random.Random(11)
    texts = [*MISSING, "", None, "a\n" * 60, '"' * 7, *("".join(rng.choices(PIECES, k=rng.randint(1, 9))) for _ in range(400))]
    rows = [[i, *(rng.choice(texts) for _ in BUSINESS_COLUMNS)] for i in range(150)]
    for part, own in (("a", rows[:90]), ("b", rows[90:])):
        (tmp_path / f"{part}.csv").write_bytes(written(own, BUSINESS_COLUMNS, end).encode())
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(share_bytes))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        found = {r["row_id"]: list(r)[1:] for r in read_listings_csv(spark, str(tmp_path)).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == len(rows)
    for i, *fields in rows:
        assert found[i] == [None if f in ("", None, *MISSING) else f for f in fields], i


def test_missing_columns_are_null_and_others_are_ignored(spark, tmp_path):
    (tmp_path / "x.csv").write_text(written([[7, "extra", "2019"]], ["shop", "year"]))
    row = read_listings_csv(spark, str(tmp_path)).first()
    assert (row["row_id"], row["year"], row["model"]) == (7, "2019", None)
