import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support.compare import values
from tillbook.sources.folders import read_files

FILES = {
    "day=1/a b+%20é.json": b"one",
    "day=1/empty +.json": b"",
    "day=1/.hidden.json": b"no",
    "day=1/notes.txt": b"no",
    "day=2/c.json": b"two",
    "other/d.json": b"no",
}


@pytest.fixture
def folder(tmp_path):
    for name, content in FILES.items():
        (tmp_path / "in box" / name).parent.mkdir(exist_ok=True, parents=True)
        (tmp_path / "in box" / name).write_bytes(content)
    return tmp_path / "in box"


@pytest.mark.parametrize("by_executors", [True, False])
def test_reads_same_files_across_file_systems_including_empty_files(
    spark, folder, by_executors
):
    location = str(folder)
    if not by_executors:
        hadoop_conf = spark._jsc.hadoopConfiguration()
        hadoop_conf.set("fs.viewfs.mounttable.mounts.link./in", folder.parent.as_uri())
        location = "viewfs://mounts/in/in box"
    files_df = read_files(spark, location, "*.json", ["day=*"])
    actual = values(
        files_df.select(F.substring_index("path", "/", -2).alias("name"), "content")
    )
    assert actual == [
        (name, content) for name, content in FILES.items() if content != b"no"
    ]
    assert any(path.endswith(".json") for path in files_df.inputFiles()) != by_executors
    plan = files_df._jdf.queryExecution().optimizedPlan().toString()
    assert ("LocalRelation" in plan) != by_executors
    remaining_df = read_files(
        spark, location, "*.json", ["day=*"], but=files_df.filter("size > 0")
    )
    assert values(remaining_df, "entry") == ["day=1/empty +.json"]


def test_file_content_is_read_lazily(spark, folder):
    files_df = read_files(spark, str(folder), "*.json", ["day=*"])
    (folder / "day=2" / "c.json").unlink()
    (folder / "day=1" / "later.json").write_text("{}")
    assert values(files_df, "size") == [0, 3, 3]
    assert values(files_df.filter("path like '%day=1%'"), "content") == [b"", b"one"]


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert read_files(spark, str(tmp_path), "*").isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_files(spark, str(tmp_path / "absent"), "*")
