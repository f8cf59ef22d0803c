"""Streaming jobs give the same final tables whatever the arrival order,
the batch sizes, or a restart in the middle."""

import os
import tempfile

import pandas as pd
import pytest

from oracle import run_sql
from kerbside.plans.stream_jobs import STREAM_INGEST_LISTINGS_SQL, STREAM_VALUATION_METRICS_SQL
from kerbside.sources.tables import read_listings, read_valuations
from kerbside.streaming.ingest import ListingIngest
from kerbside.streaming.valuations import ValuationMetricsStream


def _write_chunks(df, folder, n, seed):
    """Split a table into n files written in a shuffled order; the rows of
    later files often carry smaller row_ids (late arrivals)."""
    pdf = df.toPandas().sample(frac=1.0, random_state=seed)
    paths = []
    for i, part in enumerate(range(n)):
        chunk = pdf.iloc[part::n]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, chunk))
    return paths


def _land(spark, schema, chunks, folder, which):
    for path, chunk in (chunks[i] for i in which):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(path)


def _sorted(pdf):
    return pdf.sort_values(list(pdf.columns)).reset_index(drop=True)


@pytest.mark.parametrize("seed", [1, 2])
def test_ingest_is_order_and_restart_independent(spark, small_dir, seed):
    raw = read_listings(spark, small_dir)
    base = tempfile.mkdtemp(prefix="ingest-test-")
    src = os.path.join(base, "landing")
    os.makedirs(src)
    chunks = _write_chunks(raw, src, 5, seed)
    job = ListingIngest(
        source=os.path.join(src, "*.parquet", "*.parquet"),
        table=os.path.join(base, "clean"),
        quarantine=os.path.join(base, "quarantine"),
        checkpoint_location=os.path.join(base, "checkpoint"),
        max_files_per_trigger=1,
    )
    _land(spark, raw.schema, chunks, src, [0, 1, 2])
    job.start(spark).awaitTermination()
    _land(spark, raw.schema, chunks, src, [3, 4])
    job.start(spark).awaitTermination()
    got = job.clean_table(spark).toPandas()
    want = run_sql(STREAM_INGEST_LISTINGS_SQL, small_dir)
    assert len(got) == len(want) and got.row_id.is_unique
    pd.testing.assert_frame_equal(_sorted(got[want.columns]), _sorted(want), check_dtype=False)
    from kerbside.operators.filters import fuel_ok, year_ok

    quarantined = spark.read.parquet(job.quarantine).count()
    assert quarantined == raw.filter(~(year_ok() & fuel_ok())).count() and quarantined > 0


def test_valuation_metrics_survive_restart_and_copies(spark, small_dir):
    vals = read_valuations(spark, small_dir)
    base = tempfile.mkdtemp(prefix="valuations-test-")
    src = os.path.join(base, "landing")
    os.makedirs(src)
    chunks = _write_chunks(vals, src, 4, 7)
    job = ValuationMetricsStream(
        source=os.path.join(src, "*.parquet", "*.parquet"),
        sums_table=os.path.join(base, "sums"),
        checkpoint_location=os.path.join(base, "checkpoint"),
        max_files_per_trigger=1,
    )
    listings = read_listings(spark, small_dir)
    _land(spark, vals.schema, chunks, src, [0, 1])
    job.start(spark, listings).awaitTermination()
    _land(spark, vals.schema, chunks, src, [2, 3])
    job.start(spark, listings).awaitTermination()
    got = job.metrics(spark).toPandas()
    want = run_sql(STREAM_VALUATION_METRICS_SQL, small_dir)
    got, want = _sorted(got[want.columns]), _sorted(want)
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=1e-9)


def test_a_batch_writes_only_its_own_rows(spark, small_dir, tmp_path):
    raw = read_listings(spark, small_dir)
    job = ListingIngest("", *(str(tmp_path / name) for name in ("clean", "quarantine", "checkpoint")))
    first, second = (raw.filter(raw.row_id % 2 == k) for k in (0, 1))
    job.process_batch(first, 0)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "clean" / "batch_id=0").iterdir()}
    job.process_batch(second, 1)
    assert before == {p: p.stat().st_mtime_ns for p in (tmp_path / "clean" / "batch_id=0").iterdir()}
    once = _sorted(job.clean_table(spark).toPandas())
    job.process_batch(second, 1)  # a replay, as after a crash before the stream noted the batch
    pd.testing.assert_frame_equal(_sorted(job.clean_table(spark).toPandas()), once)
    want = run_sql(STREAM_INGEST_LISTINGS_SQL, small_dir)
    pd.testing.assert_frame_equal(once[want.columns].sort_values("row_id", ignore_index=True), want.sort_values("row_id", ignore_index=True), check_dtype=False)
