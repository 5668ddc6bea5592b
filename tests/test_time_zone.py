"""Load bounds mean the same on machines in any time zone."""

import json
import os
import subprocess
import sys

SCRIPT = """
import datetime as dt, json, sys, tempfile
from ledgerloom.jobs import loads, quality
from ledgerloom.session import build_session
spark = build_session("local[4]", "zone", 4, {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="zone-")})
folder, now = sys.argv[1], dt.datetime(2024, 3, 20, 1, 2, 3)
lo, hi = dt.datetime(2024, 3, 10, 1), dt.datetime(2024, 3, 12, 4)
text = lambda df: sorted(map(str, df.selectExpr("concat_ws('|', *) t").toPandas()["t"]))
print("RESULT", json.dumps([
    loads.versions_in_commit_range(spark, folder).count(), loads.versions_in_commit_range(spark, folder, lo, hi).count(),
    text(loads.affected_hour_partitions(spark, folder)), text(loads.load_ledger_record(spark, folder, now)),
    quality.future_commit_stamps(spark, folder, now).count()]))
"""


def test_bounds_are_utc_in_any_zone():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    results = []
    for zone in ("UTC", "America/New_York"):
        env = os.environ | {"TZ": zone, "PYTHONPATH": root}
        out = subprocess.run([sys.executable, "-c", SCRIPT, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")],
                             env=env, capture_output=True, text=True, check=True).stdout
        results.append(json.loads(out.split("RESULT", 1)[1]))
    assert results[0] == results[1]
    assert results[0][0] > 0 and any("2024-03-20 01:02:03" in row for row in results[0][3])
