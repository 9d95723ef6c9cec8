"""The end-to-end jobs agree with their operators applied to the stored raw table."""

import glob
import os

import pytest

from clickgem.operators import explore, geo, normalize
from clickgem.plans import ingest
from clickgem.sources.raw_events import restore_raw_events


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def restored(spark, odd):
    return restore_raw_events(spark.read.parquet(f"{odd}/event_docs.parquet")).events.cache()


@pytest.mark.parametrize("job,op", [
    (ingest.normalize_events, normalize.normalize_events),
    (ingest.normalize_options, normalize.normalize_options),
    (ingest.normalize_cart, normalize.normalize_cart),
    (ingest.stringify_values, normalize.stringify_values),
    (ingest.sample_document, explore.sample_document),
    (ingest.count_documents, explore.count_documents),
    (ingest.time_range, explore.time_range),
    (ingest.event_distribution, explore.event_distribution),
    (ingest.option_shape_distribution, explore.option_shape_distribution),
    (ingest.option_label_distribution, explore.option_label_distribution),
    (ingest.unique_ips, geo.unique_ips),
])
def test_fused_job_equals_operator_on_restored_table(spark, odd, restored, job, op):
    _same(job(spark, odd), op(restored))


def test_field_profile_equals_operator(spark, odd, restored):
    a = sorted(tuple(r) for r in ingest.field_profile(spark, odd).collect())
    b = sorted(tuple(r) for r in explore.field_profile(restored).collect())
    assert a == b


def test_restore_job_counts_match_the_law(spark, odd):
    from clickgem.session import local_path, work_root
    from clickgem.sources.raw_events import restore_counts

    events = ingest.restore_raw_events(spark, odd)
    runs = glob.glob(local_path(work_root(spark)) + "/restore_raw_events/*/restore_counts")
    run = max(runs, key=os.path.getmtime)
    stored = spark.read.parquet(run).first()
    direct = restore_counts(spark.read.parquet(f"{odd}/event_docs.parquet")).first()
    assert stored.asDict() == direct.asDict()
    assert stored.restored == events.count()
