"""Streams over feed files arriving in a folder: restarts, an injected
failure and a rejected file must still give the batch answer."""

import os
import time

import pyarrow.parquet as pq
import pytest

from oracle import compare, run_sql
from povlens.plans import revisions as rv
from povlens.plans.surveys import SURVEYS_CLEAN_SQL
from povlens.streaming import revisions as srev
from povlens.streaming import surveys as ssur


def split_into_files(src: str, folder: str, parts: int, prefix: str) -> list[str]:
    """Cuts a Parquet table into `parts` files in row order, oldest first."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def arrive(paths, folder):
    """Moves staged files into the watched folder with increasing modification times."""
    now = time.time()
    for i, p in enumerate(paths):
        dst = os.path.join(folder, os.path.basename(p))
        os.replace(p, dst)
        os.utime(dst, (now + i, now + i))


@pytest.fixture()
def feed(tmp_path, data_dir):
    src = os.path.join(data_dir, "sf0.01", "indicator_revisions.parquet")
    staged, watched = tmp_path / "staged", tmp_path / "watched"
    staged.mkdir()
    watched.mkdir()
    return src, split_into_files(src, str(staged), 6, "revisions"), str(watched), str(tmp_path / "state")


def test_latest_table_survives_restart_and_failure(spark, feed, monkeypatch):
    src, files, watched, base = feed
    arrive(files[:2], watched)
    srev.maintain_latest_revisions(spark, watched, "*.parquet", base, max_files_per_trigger=1, compact_every=2)

    real = srev._upsert_latest
    failed = []

    def flaky(b, every):
        inner = real(b, every)

        def run(df, batch_id):
            inner(df, batch_id)
            if batch_id == 3 and not failed:
                failed.append(batch_id)
                raise RuntimeError("simulated executor loss after the write")

        return run

    monkeypatch.setattr(srev, "_upsert_latest", flaky)
    arrive(files[2:], watched)
    with pytest.raises(Exception):
        srev.maintain_latest_revisions(spark, watched, "*.parquet", base, max_files_per_trigger=1, compact_every=2)
    monkeypatch.setattr(srev, "_upsert_latest", real)
    table = srev.maintain_latest_revisions(spark, watched, "*.parquet", base, max_files_per_trigger=1, compact_every=2)

    got = [tuple(r) for r in table.collect()]
    want = run_sql(os.path.dirname(src), rv.LATEST_REVISIONS_SQL)
    assert failed == [3]
    assert compare(got, want) is None
    assert os.path.isdir(os.path.join(base, "snapshot", "upto=4"))


def test_revisions_per_day_matches_batch_after_restart(spark, feed):
    src, files, watched, base = feed
    arrive(files[:3], watched)
    srev.revisions_per_day(spark, watched, "*.parquet", base, max_files_per_trigger=2)
    arrive(files[3:], watched)
    days = srev.revisions_per_day(spark, watched, "*.parquet", base, max_files_per_trigger=2)
    got = [tuple(r) for r in days.collect()]
    want = run_sql(os.path.dirname(src), rv.REVISIONS_PER_DAY_SQL)
    assert compare(got, want) is None


def test_survey_ingest_rejects_incomplete_file_and_resumes(spark, tmp_path, data_dir):
    src = os.path.join(data_dir, "sf0.001", "poverty_estimates.parquet")
    staged, watched, base = tmp_path / "staged", tmp_path / "watched", str(tmp_path / "state")
    staged.mkdir()
    watched.mkdir()
    files = split_into_files(src, str(staged), 4, "surveys")
    # Made-up broken deliveries: one file whose export lost the gini column, one that holds it as text.
    rows = pq.read_table(files[0])
    broken_path, text_path = str(staged / "surveys-broken.parquet"), str(staged / "surveys-text.parquet")
    pq.write_table(rows.drop(["gini"]), broken_path)
    at = rows.column_names.index("gini")
    pq.write_table(rows.set_column(at, "gini", rows["gini"].cast("string")), text_path)

    arrive(files[:2] + [broken_path, text_path], watched)
    ssur.ingest_survey_files(spark, str(watched), "*.parquet", base, max_files_per_trigger=1)
    arrive(files[2:], watched)
    table = ssur.ingest_survey_files(spark, str(watched), "*.parquet", base, max_files_per_trigger=1)

    got = [tuple(r) for r in table.select(*sorted(table.columns)).collect()]
    rejected = sorted(os.path.basename(r.file_path) for r in ssur.read_rejected(spark, base).collect())
    assert rejected == ["surveys-broken.parquet", "surveys-text.parquet"]
    clean_cols = sorted(table.columns)
    want = run_sql(os.path.dirname(src), f"SELECT {', '.join(clean_cols)} FROM ({SURVEYS_CLEAN_SQL})")
    assert compare(got, want) is None


def test_streams_read_folder_tables_and_files_that_arrive_later(spark, data_dir, tmp_path):
    """A table may be a folder of part files, and a second one may arrive between two runs."""
    from povlens import jobs

    feed = spark.read.parquet(f"{data_dir}/sf0.001/indicator_revisions.parquet")
    root = str(tmp_path / "exports")
    feed.where("revision_id % 2 = 0").repartition(3).write.parquet(f"{root}/indicator_revisions.parquet")
    first = jobs.revisions_per_day_stream(spark, root).groupBy().sum("revisions").first()[0]
    assert first == feed.where("revision_id % 2 = 0").select("revision_id").distinct().count()
    assert jobs.revision_stream_latest(spark, root).count() > 0
    feed.where("revision_id % 2 = 1").write.parquet(f"{root}/indicator_revisions_2.parquet")
    found = jobs.revision_stream_latest(spark, root)
    expected = jobs.latest_revisions(spark, f"{data_dir}/sf0.001")
    cell = ["country_code", "indicator_code", "year"]
    assert found.select(cell).exceptAll(expected.select(cell)).isEmpty()
    assert found.count() == expected.count()


def test_views_of_ad_hoc_sql_do_not_stay(spark, data_dir):
    from povlens import jobs

    jobs.adhoc_sql_over_warehouse(spark, f"{data_dir}/sf0.001").count()
    assert not [t for t in spark.catalog.listTables() if t.isTemporary and t.name == "country_indicators"]
