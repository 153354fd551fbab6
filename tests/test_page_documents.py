"""Page documents read from JSON files flatten exactly like the page table."""

import json
import os
import tempfile

from clearwell.operators import ocr
from clearwell.sources.pages import read_page_documents

from conftest import normalise


def test_json_pages_round_trip(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "ocr_pages.parquet")).orderBy("file_path").limit(40)
    root = tempfile.mkdtemp(prefix="pages-")
    for r in pages.toJSON().collect():
        doc = json.loads(r)
        path = os.path.join(root, doc.pop("file_path"))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            json.dump(doc, f)
    # A deliberately broken file, made up for the test.
    os.makedirs(os.path.join(root, "remit", "broken"), exist_ok=True)
    with open(os.path.join(root, "remit", "broken", "x.json"), "w") as f:
        f.write("{ not json")
    got, unreadable = read_page_documents(spark, root)
    assert [r.file_path for r in unreadable.collect()] == ["remit/broken/x.json"]
    a = ocr.flatten_ocr_pages(got).toPandas()
    b = ocr.flatten_ocr_pages(pages).toPandas()
    assert normalise(a) == normalise(b)
