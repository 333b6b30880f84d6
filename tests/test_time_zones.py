"""Jobs over zone-less times give the same rows whatever the session zone."""

import pytest


def test_second_sixty_is_no_time(spark):
    from pyspark.sql import functions as F

    from tessera.functions.times import packed_text_timestamp, packed_timestamp

    row = spark.range(1).select(
        packed_timestamp(F.lit(20160101000060)), packed_text_timestamp(F.lit("20160101000060")),
        packed_text_timestamp(F.lit("20160101000060000"), millis=True), packed_timestamp(F.lit(20160101000059)),
    ).first()
    assert row[0] is None and row[1] is None and row[2] is None and row[3].second == 59
