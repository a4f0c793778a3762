"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from quarry.operators import crawl, text
from tests.conftest import rows_of


def _both(spark, path, n):
    df = spark.read.parquet(path)
    return df.repartition(1), df.repartition(n)


@pytest.mark.parametrize("n", [5, 17])
def test_crawl_jobs(spark, odd, n):
    dim = spark.read.parquet(f"{odd}/tld_countries.parquet")
    one, many = _both(spark, f"{odd}/crawl_records.parquet", n)
    for job in (lambda r: crawl.framework_adoption(r, dim, min_sites=2),
                lambda r: crawl.adoption_ratio(r),
                lambda r: crawl.warc_digest_audit(r),
                lambda r: crawl.with_html_head(r),
                lambda r: crawl.page_word_count(r, dim)):
        assert rows_of(job(one).collect()) == rows_of(job(many).collect())
