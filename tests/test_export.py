"""CSV export: an exact round trip of awkward text, dates, integers and decimals."""

import datetime as dt
import glob
from decimal import Decimal

from admart.plans import export
from admart.session import new_work_dir


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up rows with text that needs quoting.
    rows = [
        ("plain", dt.date(2026, 3, 1), 7, Decimal("0.000001")),
        ('has, comma and "quotes"', dt.date(2026, 3, 2), None, Decimal("-2.500000")),
        ("line\nbreak", None, 0, Decimal("123456789.123456")),
        ("  spaced  ", dt.date(2026, 3, 3), 12345678901, None),
        ("Ñapa Ünïcode", dt.date(2026, 3, 4), -1, Decimal("0")),
        (None, dt.date(2026, 3, 5), 1, Decimal("1.100000")),
        ("", dt.date(2026, 3, 6), 2, Decimal("1.100000")),
    ]
    df = spark.createDataFrame(rows, "name string, day date, n bigint, money decimal(38,6)")
    target = new_work_dir(spark, "test-export") + "/out"
    back = export.export_and_verify(df, target)
    got = sorted(map(tuple, back.collect()), key=str)
    expected = sorted(
        [
            (
                r[0],
                r[1].isoformat() if r[1] else None,
                str(r[2]) if r[2] is not None else None,
                format(r[3].quantize(Decimal("0.000001")), "f") if r[3] is not None else None,
            )
            for r in rows
        ],
        key=str,
    )
    assert got == expected
    files = glob.glob(f"{target.removeprefix('file:')}/*.csv")
    assert files and all(open(f, encoding="utf-8").readline().startswith("name,day,n,money") for f in files)
