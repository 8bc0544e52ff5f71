"""Round trips through the file sources and sinks."""

from __future__ import annotations

import json
import os
import tempfile
from pyspark.sql.types import StructType


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_publish_manifest_counts_rows_per_file(spark):
    from forecastle.plans import models

    root = tempfile.mkdtemp(prefix="published-")
    good = "item_id,step,mean\nA,1,1.5\nA,2,1.75\n"
    # The second file holds one row whose step is not a number.
    mixed = "item_id,step,mean\nB,1,2.0\nB,two,2.5\nB,3,3.0\n"
    _write(f"{root}/part-0.csv", good)
    _write(f"{root}/part-1.csv", mixed)
    out = models.publish_dataset(spark, root, StructType.fromDDL("item_id string, step int, mean double"))
    rows = {os.path.basename(r.file_path): r for r in out.collect()}
    assert set(rows) == {"part-0.csv", "part-1.csv"}
    assert (rows["part-0.csv"].rows_loaded, rows["part-0.csv"].rows_dropped) == (2, 0)
    assert (rows["part-1.csv"].rows_loaded, rows["part-1.csv"].rows_dropped) == (2, 1)
    assert rows["part-0.csv"].bytes == len(good) and rows["part-1.csv"].bytes == len(mixed)
    manifest = {r.manifest for r in rows.values()}
    assert len(manifest) == 1
    listed = json.loads(manifest.pop())["fileLocations"][0]["URIPrefixes"]
    assert listed == [f"{root}/"] and all(r.file_path.endswith(name) for name, r in rows.items())
