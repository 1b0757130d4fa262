"""The watch for overdue files, on made-up deliveries."""

from datetime import datetime

import pytest

from lakeload.streaming.landing import NOTICE_SCHEMA, StreamLoad
from lakeload.streaming.overdue import start_overdue_watch
from lakeload.streaming.snapshots import latest

FEEDS = "feed_id long, entity string, sender string, path_template string, delimiter string, has_header boolean, compressed boolean, target_table string"


def test_reports_are_raised_and_withdrawn_across_restarts(spark, tmp_path):
    feeds = spark.createDataFrame([(i, "people", "a", f"/{i}/YYYYMMDD.txt", "|", False, False, "people") for i in (1, 2)], FEEDS)
    load = StreamLoad(*(f"{tmp_path}/{d}" for d in ("arrivals", "checkpoint", "ledger")))
    out = f"{tmp_path}/reports"

    def after(*notices):
        for n in notices:
            spark.createDataFrame([n], NOTICE_SCHEMA).coalesce(1).write.mode("append").parquet(load.arrivals_dir)
        start_overdue_watch(spark, load, feeds, out, "20240101", "20240102", max_files_per_trigger=1).awaitTermination()
        return sorted(((r.feed_id, r.process_date, r.arrived_at) for r in latest(spark, out).collect()), key=str)

    with pytest.raises(FileNotFoundError):
        latest(spark, out)
    assert after((1, 1, "/1/20240101.txt", datetime(2024, 1, 2, 23, 59, 59))) == []
    # An impossible date brings no file, but at the deadline it moves the clock.
    assert after((2, 1, "/1/20240231.txt", datetime(2024, 1, 3))) == [(2, "20240101", None)]
    late = datetime(2024, 1, 4)
    want = [(1, "20240102", None), (2, "20240101", late), (2, "20240102", late)]
    assert after((3, 2, "/2/20240101.txt", late), (4, 2, "/2/20240102.txt", late), (5, 2, "/2/20240101.txt", datetime(2024, 1, 5))) == want
    assert after() == want
