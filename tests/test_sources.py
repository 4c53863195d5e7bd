"""Readers of stored catalog pages and of file listings taken from storage."""

from __future__ import annotations

import json
import os
import tempfile

from polarframe.operators import catalog as cat
from polarframe.sources import files
from polarframe.sources.catalog import read_catalog_json


def test_catalog_json_feed_pages(spark):
    # Two made-up catalog pages in the search-service layout (feed.entry[]).
    work = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    entry = {
        "producer_granule_id": "ATL06_20190525202604_08790310_006_01.h5", "id": "G1",
        "time_start": "2019-05-25T20:26:04.000Z", "updated": "2019-06-01T00:00:00Z", "granule_size": "50.3300800323",
        "polygons": [["66.0 -50.0 66.0 -49.0 67.0 -49.0 67.0 -50.0 66.0 -50.0"]],
        "links": [{"rel": "http://x/data#", "type": "application/x-hdf5", "href": "https://x/a.h5"}],
    }
    second = dict(entry, producer_granule_id="ATL06_20190526202604_08800310_006_01.h5", id="G2",
                  granule_size="42.656709671")
    for i, e in enumerate([entry, second]):
        with open(os.path.join(work, f"page{i}.json"), "w") as fh:
            json.dump({"feed": {"entry": [e]}}, fh)
    records = read_catalog_json(spark, work)
    assert records.count() == 2
    r = cat.granule_summary(records).collect()[0]
    assert (r.product, r.n_granules, round(r.total_mb, 10)) == ("ATL06", 2, 92.9867897033)
    assert [x.kind for x in cat.granule_links(records).collect()] == ["data", "data"]


def test_listing_from_storage_feeds_the_manifest(spark):
    root = tempfile.mkdtemp(prefix="orders-", dir="/tmp")
    names = {"o1": ["processed_ATL06_20200101000000_00010101_006_01.h5", "README.txt"],
             "o2": ["ATL08_20200101000000_00010101_006_01.h5", "ATL03_20200101000000_00010101_006_01.h5"]}
    for order, fs in names.items():
        os.makedirs(f"{root}/{order}")
        for n in fs:
            with open(f"{root}/{order}/{n}", "wb") as fh:
                fh.write(b"x" * 10)
    listing = files.list_files(spark, root)
    got = {r.file_path.split("/")[-1]: (r.order_id, r.bytes, r.product, r.error) for r in files.file_manifest(listing).collect()}
    assert got == {
        "processed_ATL06_20200101000000_00010101_006_01.h5": ("o1", 10, "ATL06", None),
        "README.txt": ("o1", 10, None, "not a granule"),
        "ATL08_20200101000000_00010101_006_01.h5": ("o2", 10, "ATL08", "mixed products"),
        "ATL03_20200101000000_00010101_006_01.h5": ("o2", 10, "ATL03", "mixed products"),
    }
