import datetime as dt
import os
import tempfile

from fieldkit.streaming.upsert import read_target, upsert_stream

SCHEMA = "imp_id bigint, v string, loaded_at timestamp_ntz"


def _t(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


# Made-up log rows: copies, a correction, a late arrival and an older correction
# that arrives after the newer one.
BATCHES = [
    [(1, "a", _t(1)), (2, "b", _t(1)), (2, "b", _t(1))],
    [(1, "a2", _t(2)), (3, "c", _t(2))],
    [(2, "b-late", _t(1, 5)), (4, "d", _t(3))],
    [(1, "a-old", _t(1, 12)), (3, "c", _t(2)), (5, None, _t(4))],
]


def _land(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def _expected():
    best = {}
    for rows in BATCHES:
        for k, v, t in rows:
            if k not in best or t > best[k][2]:
                best[k] = (k, v, t)
    return sorted(best.values())


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_keeps_newest_and_survives_restart(spark):
    run = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    src, tgt, ckpt = f"{run}/src", f"{run}/target", f"{run}/ckpt"
    os.makedirs(src)
    _land(spark, src, BATCHES[:2])
    upsert_stream(spark, src, SCHEMA, tgt, ckpt, "imp_id", "loaded_at", files_per_batch=1, buckets=4).awaitTermination()
    # Restart with the same checkpoint after more files have landed.
    for i, rows in enumerate(BATCHES[2:], start=2):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{src}/part{i:03d}")
    upsert_stream(spark, src, SCHEMA, tgt, ckpt, "imp_id", "loaded_at", files_per_batch=1, buckets=4).awaitTermination()
    assert _rows(read_target(spark, tgt, SCHEMA)) == _expected()
    # Running again with nothing new changes nothing.
    upsert_stream(spark, src, SCHEMA, tgt, ckpt, "imp_id", "loaded_at", files_per_batch=1, buckets=4).awaitTermination()
    assert _rows(read_target(spark, tgt, SCHEMA)) == _expected()


def test_result_does_not_depend_on_batch_size(spark):
    run = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    _land(spark, f"{run}/src", BATCHES)
    upsert_stream(spark, f"{run}/src", SCHEMA, f"{run}/t", f"{run}/c", "imp_id", "loaded_at",
                  files_per_batch=10).awaitTermination()
    assert _rows(read_target(spark, f"{run}/t", SCHEMA)) == _expected()


def test_replayed_batch_gives_same_table(spark):
    from fieldkit.streaming.upsert import merge_batch
    run = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    tgt = f"{run}/t"
    for i, rows in enumerate(BATCHES):
        merge_batch(spark.createDataFrame(rows, SCHEMA), i, tgt, "imp_id", "loaded_at", SCHEMA, 4)
    # The last batch runs again, as after a failure before its commit.
    merge_batch(spark.createDataFrame(BATCHES[-1], SCHEMA), len(BATCHES) - 1, tgt, "imp_id", "loaded_at", SCHEMA, 4)
    assert _rows(read_target(spark, tgt, SCHEMA)) == _expected()


def test_rows_are_not_written_again_with_every_batch(spark):
    from fieldkit.streaming.upsert import merge_batch
    tgt = tempfile.mkdtemp(prefix="upsert-", dir="/tmp") + "/t"
    batches, keys = 12, 40
    for i in range(batches):
        rows = [(i * keys + k, "new", _t(1 + i)) for k in range(keys)] + [(i, f"fixed {i}", _t(28))]
        merge_batch(spark.createDataFrame(rows, SCHEMA), i, tgt, "imp_id", "loaded_at", SCHEMA, 1)
    assert spark.read.parquet(f"{tgt}/data").count() < 4 * batches * keys
    found = {k: v for k, v, _ in _rows(read_target(spark, tgt, SCHEMA))}
    assert found == {k: f"fixed {k}" if k < batches else "new" for k in range(batches * keys)}
    assert read_target(spark, tgt, SCHEMA).count() == batches * keys


def test_table_with_one_run_per_bucket_and_no_sizes_goes_on(spark):
    from fieldkit.streaming.upsert import merge_batch
    tgt = tempfile.mkdtemp(prefix="upsert-", dir="/tmp") + "/t"
    spark.createDataFrame(BATCHES[1], SCHEMA).write.parquet(f"{tgt}/data/v=0/bucket=0")
    spark.createDataFrame([(0, 0)], "bucket int, v long").write.parquet(f"{tgt}/manifest/batch=0")
    assert _rows(read_target(spark, tgt, SCHEMA)) == sorted(BATCHES[1])
    merge_batch(spark.createDataFrame(BATCHES[3], SCHEMA), 1, tgt, "imp_id", "loaded_at", SCHEMA, 1)
    assert _rows(read_target(spark, tgt, SCHEMA)) == sorted([*BATCHES[1], BATCHES[3][2]])
