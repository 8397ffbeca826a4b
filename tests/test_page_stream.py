"""The page stream writes every page's rows once, across stops."""

import glob
import os

from flightmart.sources.api_json import flight_json_flatten
from flightmart.sources.landed import Landed
from flightmart.storage import new_run_dir
from flightmart.streaming.page_stream import run_page_ingest
from tests.compare import assert_same_rows


def test_pages_are_ingested_once_across_stops(spark, sf0001):
    pages, root = Landed(spark, sf0001).flight_pages, new_run_dir(spark, "pages")
    ingest = lambda: run_page_ingest(spark, f"{root}/landing", f"{root}/out", f"{root}/state")
    for odd in (0, 1, None):
        if odd is not None:
            pages.where(f"page_id % 2 = {odd}").write.mode("append").parquet(f"{root}/landing")
        rows = ingest()
    assert len(glob.glob(os.path.join(root.removeprefix("file:"), "landing", "*.parquet"))) == 2
    assert_same_rows([tuple(r) for r in rows.collect()], [tuple(r) for r in flight_json_flatten(pages).collect()])
