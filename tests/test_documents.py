"""Documents in many small files, on made-up texts."""

import json
import os

from quarry.session import work_dir
from quarry.sources.documents import read_json_documents, write_text_partitions


def test_reports_are_one_ordered_file_per_key(spark):
    path = work_dir(spark, "reports-test")
    rows = [(1, 2, "secondé"), (2, 1, "other"), (1, 1, "first"), (3, 1, "gone later")]
    write_text_partitions(spark.createDataFrame(rows, "doc_id long, place int, value string"), "doc_id", ["place"], path)
    write_text_partitions(spark.createDataFrame(rows[:3], "doc_id long, place int, value string"), "doc_id", ["place"], path)
    assert sorted(n for n in os.listdir(path) if n[0] not in "._") == ["doc_id=1", "doc_id=2"]
    assert os.listdir(f"{path}/doc_id=1") == ["part-00000.txt"]
    assert [r.value for r in spark.read.text(f"{path}/doc_id=1").collect()] == ["first", "secondé"]
    assert {(r.doc_id, r.value) for r in spark.read.text(path).collect()} == {(k, v) for k, _, v in rows[:3]}


def test_json_bodies_are_opened_where_their_metadata_is(spark):
    root = work_dir(spark, "json-test")
    os.makedirs(root)
    for name, texts in (("a", ["one", "two"]), ("b", [])):
        with open(f"{root}/{name}.json", "w") as file:
            json.dump({"paper_id": name, "body_text": [{"section": "body", "text": t} for t in texts]}, file, indent=1)
    metadata = spark.createDataFrame([(n, f"file:{root}/{n}.json") for n in "abc"] + [("d", None)], "name string, json_path string")
    found = read_json_documents(spark, metadata, root)
    assert {tuple(r) for r in found.collect()} == {("a", 2, "one\ntwo"), ("b", 0, ""), ("c", 0, None), ("d", 0, None)}
    assert "FileScan json" not in found._jdf.queryExecution().executedPlan().toString()
