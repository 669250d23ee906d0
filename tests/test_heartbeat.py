import os
import tempfile
import time

from pyspark.sql import functions as F

from wordtide.streaming.heartbeat import live_window_counts
from wordtide.streaming.sources import text_line_stream


def test_quiet_stream_still_closes_its_window(spark):
    """Lines stamped on arrival are counted once their 3-second window ends, with no later data."""
    root = tempfile.mkdtemp(prefix="hb-")
    landing = os.path.join(root, "in")
    os.makedirs(landing)
    with open(os.path.join(landing, "lines.txt"), "w") as fh:
        fh.write("a b a\nsimple\nsimple a\n")
    lines = text_line_stream(spark, landing).withColumn("ts", F.current_timestamp())
    counts = live_window_counts(spark, lines)
    q = (
        counts.writeStream.format("memory")
        .queryName("live_counts")
        .outputMode("append")
        .trigger(processingTime="1 second")
        .option("checkpointLocation", os.path.join(root, "ck"))
        .start()
    )
    try:
        deadline = time.time() + 120
        got = {}
        while time.time() < deadline and not got:
            time.sleep(2)
            got = {r.word: r.frequency for r in spark.table("live_counts").collect()}
    finally:
        q.stop()
    assert got == {"a": 3, "b": 1, "simple": 1}
