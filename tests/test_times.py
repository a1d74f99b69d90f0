"""Time text doesn't depend on the session's time zone."""

import pytest
from pyspark.sql import functions as F

from runledger.functions.times import iso_text, minute_text


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "time, minute, iso",
    [
        ("2025-03-09 02:30:00", "2025-03-09 02:30", "2025-03-09T02:30:00"),  # skipped by summer time there
        ("2025-03-09 02:30:59.5", "2025-03-09 02:30", "2025-03-09T02:30:59.500000"),
    ],
)
def test_time_text(new_york, time, minute, iso):
    at = F.lit(time).cast("timestamp_ntz")
    assert tuple(new_york.range(1).select(minute_text(at), iso_text(at)).first()) == (minute, iso)
