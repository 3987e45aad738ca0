from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skylark.operators import text as text_ops
from skylark.sources import message_log
from skylark.sources.tables import SCHEMAS, read_table
from skylark.streaming import preview
from skylark.streaming import tfidf as tfidf_stream
from skylark.streaming.replay import AT_ONCE
from tests.compare import assert_same_rows


def test_streaming_tfidf_across_batches_restart_and_replay(spark, sf_small, scratch_dir):
    feed = spark.read.schema(SCHEMAS["text_feed"]).parquet(f"{sf_small}/text_feed.parquet")
    # Small micro-batches, so that documents straddle them.
    message_log.append(spark, feed.where("offset < 1500"), scratch_dir + "/log")
    store = tfidf_stream.PostingsStore(scratch_dir + "/store")
    ck = scratch_dir + "/ck"
    run = lambda: message_log.run_to_end(
        tfidf_stream.start(spark, message_log.stream(spark, scratch_dir + "/log", 400), store, ck, every=AT_ONCE))
    run()
    # Replay batch 1 by hand: it rewrites the same partitions.
    batches = sorted(r.batch_id for r in store.read(spark, "documents").select("batch_id").distinct().collect())
    assert len(batches) >= 3
    chunk1 = message_log.read(spark, scratch_dir + "/log").where("position >= 400 AND position < 800")
    tfidf_stream.process_batch(spark, chunk1, batches[1], store)
    # Restart from the checkpoint: nothing new to do.
    run()
    expected = text_ops.tfidf(feed.where("offset < 1500"))
    got = tfidf_stream.current_tfidf(spark, store)
    diff = got.select("doc_id", "token", F.round("tfidf", 9).alias("w")).exceptAll(
        expected.select("doc_id", "token", F.round("tfidf", 9).alias("w")))
    assert got.count() == expected.count() and diff.count() == 0


def _split_table(src: str, dst: str, name: str, key: str, parts: int) -> list[str]:
    import os

    import pyarrow.parquet as pq
    table = pq.read_table(src).sort_by(key)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"{name}_{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def test_activity_model_quality_on_feature_table(spark, sf_small):
    from skylark.operators import activity, ml
    feats = ml.usable_rows(spark.read.parquet(f"{sf_small}/motion_features.parquet"))
    model = activity.fit_activity_model(feats)
    scored = model.transform(feats).select((F.col("prediction") == F.col("label")).cast("int").alias("ok"))
    assert scored.agg(F.avg("ok")).first()[0] >= 0.9


def test_text_store_takes_lines_in_any_order(spark, sf_tiny, scratch_dir):
    feed = spark.read.schema(SCHEMAS["text_feed"]).parquet(f"{sf_tiny}/text_feed.parquet")
    store = tfidf_stream.PostingsStore(scratch_dir + "/store")
    parts = [feed.where(F.pmod(F.hash("offset"), F.lit(3)) == n) for n in range(3)]
    for number, part in enumerate([parts[2], parts[0].union(parts[2].limit(50)), parts[1], parts[1]]):
        tfidf_stream.process_batch(spark, part, number, store)
        if number == 1:
            store.compact(spark)
    tfidf_stream.process_batch(spark, parts[1], 2, store)
    for idf in ("last_seen", "corpus"):
        rounded = ["doc_id", "token", F.round("tf", 9), F.round("idf", 9)]
        got, expected = tfidf_stream.current_tfidf(spark, store, idf).select(rounded), text_ops.tfidf(feed, idf=idf).select(rounded)
        assert got.count() == expected.count() and not got.exceptAll(expected).count()


def _batches(spark, folder, name, rows):
    """Write rows as one file per micro-batch, in order."""
    import os

    import pyarrow.parquet as pq
    os.makedirs(folder, exist_ok=True)
    for number, batch in enumerate(rows):
        pq.write_table(spark.createDataFrame(batch, SCHEMAS[name]).toArrow(), path := f"{folder}/{name}_{number}.parquet")
        os.utime(path, (1_000_000 + number, 1_000_000 + number))


def test_a_fast_device_clock_leaves_other_devices_alone(spark, scratch_dir):
    import datetime as dt

    from skylark.operators import sensors
    from skylark.sources.tables import stream_table
    from skylark.streaming import windows as ws
    noon = dt.datetime(2024, 3, 1, 12)
    batches, offset = [], 0
    for batch in range(4):
        rows = []
        for second in range(0, 60, 2):
            now = noon + dt.timedelta(minutes=5 * batch, seconds=second)
            for device, ahead in (("right", 0), ("fast", 24)):
                stamp = now + dt.timedelta(hours=7 + ahead)
                rows.append((offset := offset + 1, device, f"{stamp:%Y-%m-%d %H:%M:%S},{second}.5,1.0,{batch}.25", now + dt.timedelta(seconds=1)))
        batches.append(rows)
    _batches(spark, scratch_dir + "/in", "sensor_feed", batches)
    ws.start_windows(stream_table(spark, scratch_dir + "/in", "sensor_feed", 1), scratch_dir + "/log", scratch_dir + "/ck").awaitTermination()
    feed = spark.read.schema(SCHEMAS["sensor_feed"]).parquet(scratch_dir + "/in")
    assert_same_rows(ws.read_windows(spark, scratch_dir + "/log"), sensors.window_features(sensors.good_readings(feed)).toPandas())


def test_a_retry_hours_later_counts_once_whatever_the_clock(spark, scratch_dir):
    """One device is a day ahead; its message comes again after three hours, while another device keeps time going."""
    import datetime as dt

    from skylark.operators import sensors
    from skylark.sources.tables import stream_table
    from skylark.streaming import windows as ws
    noon = dt.datetime(2024, 3, 1, 12)
    payload = lambda at, n: f"{at + dt.timedelta(hours=7):%Y-%m-%d %H:%M:%S},{n}.5,1.0,2.0"
    fast = payload(noon + dt.timedelta(days=1), 1)
    batches = [[(0, "fast", fast, noon), (1, "right", payload(noon, 1), noon)]]
    batches += [[(10 * n, "right", payload(noon + dt.timedelta(minutes=30 * n), n), noon + dt.timedelta(minutes=30 * n))] for n in range(1, 7)]
    batches += [[(99, "fast", fast, noon + dt.timedelta(hours=3))], [(100, "right", payload(noon, 1), noon + dt.timedelta(minutes=50))]]
    _batches(spark, scratch_dir + "/in", "sensor_feed", batches)
    ws.start_windows(stream_table(spark, scratch_dir + "/in", "sensor_feed", 1), scratch_dir + "/log", scratch_dir + "/ck").awaitTermination()
    feed = spark.read.schema(SCHEMAS["sensor_feed"]).parquet(scratch_dir + "/in")
    expected = sensors.window_features(sensors.good_readings(feed)).toPandas()
    assert set(expected.n) == {1}
    assert_same_rows(ws.read_windows(spark, scratch_dir + "/log"), expected)


def _game(player, first, start, received, ahead=0):
    """Rows of a short game: start, shot, kill, death, one second apart."""
    import datetime as dt
    return [(first + n, player, first + 10 * n, start + dt.timedelta(seconds=n, hours=ahead), kind, 1.0, 2.0, 3 if kind == "kill" else None, 1, received)
            for n, kind in enumerate(["start", "shot", "kill", "death"])]


def test_late_kills_are_published_once(spark, scratch_dir):
    import datetime as dt

    from skylark.operators import telemetry
    from skylark.streaming import score_messages
    noon = dt.datetime(2024, 3, 1, 12)
    game = _game("ana", 10, noon, noon)
    late = [(20 + n, "ana", 32 + n, noon, "kill", 1.0, 2.0, 5, 1, noon + delay)
            for n, delay in enumerate([dt.timedelta(hours=4), dt.timedelta(days=8)])]
    frames = [spark.createDataFrame(rows, SCHEMAS["game_events"]) for rows in (game[:3], late[:1], game[3:] + late[1:])]
    for number, frame in [(0, frames[0]), (1, frames[1]), (1, frames[1]), (2, frames[2]), (3, frames[0])]:
        score_messages.publish_batch(spark, frame, number, scratch_dir)
    events = frames[0].union(frames[1]).union(frames[2])
    updates = telemetry.score_updates(telemetry.running_score(telemetry.assign_games(events)))
    expected = sorted((r.client_seq, f"ana: {r.score}") for r in updates.collect())
    got = sorted((r.client_seq, r.value) for r in score_messages.current_messages(spark, scratch_dir).collect())
    assert got == expected
    topic = score_messages.read_topic(spark, scratch_dir)
    assert topic.count() == topic.select("player", "client_seq", "value").distinct().count()


def _numbered_lines(spark, scratch_dir, per_batch):
    """Sixty lines as a stream, with the number of their chunk of ten."""
    lines = spark.range(60).selectExpr("id AS offset", "timestamp_seconds(id) AS arrival_ts", "concat('line ', id) AS value")
    message_log.append(spark, lines, scratch_dir + "/log")
    return message_log.stream(spark, scratch_dir + "/log", per_batch).withColumn("chunk", F.floor(F.col("position") / 10))


def test_one_micro_batch_brings_many_documents(spark, scratch_dir):
    store = tfidf_stream.PostingsStore(scratch_dir + "/store")
    lines = _numbered_lines(spark, scratch_dir, 30).withColumnRenamed("chunk", "doc_key")
    message_log.run_to_end(tfidf_stream.start(spark, lines, store, scratch_dir + "/ck", documents="given", every=AT_ONCE))
    written = sorted((r.batch_id, r.doc_key, r.n_lines) for r in store.read(spark, "documents").collect())
    assert written == [(chunk // 3, chunk, 10) for chunk in range(6)]


def test_preview_of_many_chunks_at_once(spark, scratch_dir):
    lines = _numbered_lines(spark, scratch_dir, 30).select("offset", "chunk")
    message_log.run_to_end(preview.start_preview(lines, scratch_dir + "/preview", scratch_dir + "/ck", [F.col("offset")], 2, every=AT_ONCE, chunk="chunk"))
    rows = sorted((r.batch_id, r.row, r.offset) for r in preview.read_preview(spark, scratch_dir + "/preview").collect())
    assert rows == [(chunk, row, 10 * chunk + row - 1) for chunk in range(6) for row in (1, 2)]
