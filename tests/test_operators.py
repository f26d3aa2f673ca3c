"""Scanner, identities, sketches, ranking, model and plan-shape checks on rows built by the tests."""

from __future__ import annotations

import datetime as dt
import plistlib
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spinlog.operators import  ranking, sketches
from spinlog.operators.propensity import FEATURES, propensity_model
from spinlog.sources import library_files as L

# A made-up library file: two tracks, an entity, a date and booleans; then two broken files.
GOOD_XML = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE plist PUBLIC "-//Apple//DTD PLIST 1.0//EN" "http://www.apple.com/DTDs/PropertyList-1.0.dtd">
<plist version="1.0">
<dict>
\t<key>Major Version</key><integer>1</integer>
\t<key>Tracks</key>
\t<dict>
\t\t<key>10</key>
\t\t<dict>
\t\t\t<key>Track ID</key><integer>10</integer>
\t\t\t<key>Name</key><string>Salt &amp; Pepper</string>
\t\t\t<key>Play Date UTC</key><date>2019-07-13T12:29:43Z</date>
\t\t\t<key>Podcast</key><false/>
\t\t</dict>
\t\t<key>11</key>
\t\t<dict>
\t\t\t<key>Track ID</key><integer>11</integer>
\t\t\t<key>Loved</key><true/>
\t\t</dict>
\t</dict>
\t<key>Playlists</key><array><dict><key>Name</key><string>Library</string></dict></array>
</dict>
</plist>
"""


def test_library_scan_and_quarantine(spark):
    t0 = dt.datetime(2019, 7, 28)
    files = spark.createDataFrame([
        ("a.xml", "LIBA", t0, 1, GOOD_XML),
        ("a.xml", "LIBA", t0 - dt.timedelta(days=1), 1, GOOD_XML.replace("Pepper", "Old")),
        ("b.xml", "LIBB", t0, 1, GOOD_XML[: len(GOOD_XML) // 2]),
        ("c.xml", "LIBC", t0, 1, GOOD_XML.replace("Pepper", "Pep\u0001per")),
    ], "file_path string, library_id string, landed_at timestamp_ntz, byte_size bigint, body string")
    parsed = L.parse_files(files)
    tags = [(r.track_key, r.position, r.tag, r.value) for r in
            L.scanned_tags(parsed).orderBy("track_key", "position").collect()]
    assert tags == [(10, 1, "Track ID", "10"), (10, 2, "Name", "Salt & Pepper"),
                    (10, 3, "Play Date UTC", "2019-07-13 12:29:43"), (10, 4, "Podcast", "false"),
                    (11, 1, "Track ID", "11"), (11, 2, "Loved", "true")]
    bad = sorted(r.file_path for r in L.quarantined(parsed).collect())
    assert bad == ["b.xml", "c.xml"]


def test_a_library_is_read_in_parts():
    tracks = "".join(f"<key>{i % 7}</key><dict><key>Name</key><string>é{i}</string></dict>" for i in range(10))
    xml = GOOD_XML.replace("\t\t<key>10</key>", tracks + "<key>10</key>")
    whole = {int(k): [{"tag": t, "value": L.render_value(v)} for t, v in entry.items()]
             for k, entry in plistlib.loads(xml.encode())["Tracks"].items()}
    for size in (1, 3, 100):
        parts = [*L.parse_library(xml, size)[1]]
        assert max(map(len, parts)) <= size and sorted(x for part in parts for x in part) == sorted(whole.items())
    for broken in (xml[:-20], xml.replace("<key>11</key>", ""), xml.replace("<key>11</key>", "<key>x</key>"), "", "<plist><dict/></plist>"):
        with pytest.raises(ValueError):
            L.parse_library(broken, 3)
    assert [*L.parse_library("<plist><dict><key>Tracks</key><dict/></dict></plist>")[1]] == []
    assert [*L.parse_library("<dict><key>Tracks</key><dict><key>1</key><dict/></dict></dict>")[1]] == [[(1, [])]]


def test_heavy_hitters_match_brute_force(spark):
    rng = random.Random(3)
    items = [("hot", "a")] * 4000 + [("warm", "b")] * 1500 + [(f"x{rng.randrange(3000)}", "c") for _ in range(9000)]
    df = spark.createDataFrame(pd.DataFrame(items, columns=["artist_name", "track_name"]).assign(plays=1)) \
        .repartition(6)
    total = len(items)
    hitters = {(r.artist_name, r.track_name): r.estimate
               for r in sketches.heavy_hitters(df, ["artist_name", "track_name"], "plays", 100).collect()}
    truth = pd.DataFrame(items, columns=["a", "t"]).value_counts()
    for (a, t), true in truth.items():
        if true > total / 50:
            assert (a, t) in hitters
        if (a, t) in hitters:
            assert true - total / 101 <= hitters[(a, t)] <= true


def test_salted_top_k_equals_plain_window(spark):
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "3")
    try:
        df = spark.range(0, 2000).select((F.col("id") % 3).alias("g"), F.col("id"), (F.col("id") * 7 % 101).alias("v"))
        order = [F.col("v").desc(), F.col("id").asc()]
        salted = {tuple(r) for r in ranking.top_k(df, ["g"], order, 10, "rk").collect()}
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    plain = {tuple(r) for r in ranking.top_k(df, ["g"], order, 10, "rk").collect()}
    assert salted == plain and len(plain) == 30


def test_propensity_learns_a_known_signal(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        x = [rng.gauss(0, 1) for _ in FEATURES]
        loved = 1.0 if x[0] + 0.5 * x[1] + rng.gauss(0, 0.5) > 0.8 else 0.0
        rows.append((i, *x, loved))
    df = spark.createDataFrame(rows, ["track_id", *FEATURES, "label"])
    train, test = df.randomSplit([0.7, 0.3], seed=1)
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(propensity_model(train).transform(test))
    assert auc > 0.9


def test_period_filter_reaches_the_scan(spark, sf001):
    from spinlog.plans import listening

    plan = listening.plays_in_period(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(played_at), GreaterThanOrEqual(played_at," in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from spinlog.plans import charts as chart_jobs
    from spinlog.plans import listening

    def run():
        return (sorted(map(tuple, chart_jobs.monthly_charts_all(spark, sf001).collect()), key=repr),
                sorted(map(tuple, listening.listening_streaks(spark, sf001).collect()), key=repr))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = run()
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
