import csv
import io
import random
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit, regexp_extract

from tests.support import assert_same_rows, session_settings, to_tuples, write_files
from tillstone.errors import ConcurrentPublishError, JobError
from tillstone.execution import run_in_parallel
from tillstone.session import WHOLE_FILE_BYTES
from tillstone.sources import csv_files, published, scratch, split_files
from tillstone.sources.export import export_tables
from tillstone.sources.landing import land_files
from tillstone.sources.published import (
    Transaction,
    load_current_snapshot,
    publish,
    read_table,
)
from tillstone.sources.tables import create_literal_df


def ids(spark, folder, table):
    return sorted(row.id for row in read_table(spark, str(folder), table).collect())


def test_tables_become_visible_atomically_on_publish(spark, tmp_path):
    first_snapshot = publish(
        spark, str(tmp_path), a=spark.range(1), b=spark.range(2), c=spark.range(3)
    )
    txn = Transaction(spark, str(tmp_path))
    txn.replace(a=spark.range(5, 6))
    txn.append(b=spark.range(5, 6))
    assert [ids(spark, tmp_path, table) for table in "ab"] == [[0], [0, 1]]
    txn.publish()
    assert [ids(spark, tmp_path, table) for table in "abc"] == [
        [5],
        [0, 1, 5],
        [0, 1, 2],
    ]
    assert to_tuples(first_snapshot.table("a")) == [(0,)]


def test_only_replaced_tables_are_listed_as_unused(spark, tmp_path):
    first_snapshot = publish(spark, str(tmp_path), a=spark.range(1), b=spark.range(1))
    assert published.unused_folders(spark, str(tmp_path)) == []
    publish(spark, str(tmp_path), a=spark.range(2))
    assert published.unused_folders(spark, str(tmp_path)) == first_snapshot.paths("a")
    with pytest.raises(FileNotFoundError):
        published.unused_folders(spark, str(tmp_path.parent))


def test_failed_write_publishes_no_tables(spark, tmp_path):
    failing_df = spark.range(9).filter(
        assert_true(col("id") < 8, "made to fail").isNull()
    )
    with pytest.raises(Exception, match="made to fail"):
        publish(spark, str(tmp_path), good=spark.range(1), bad=failing_df)
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "good")


def test_stale_transaction_fails_after_concurrent_publish(spark, tmp_path):
    stale_txn = Transaction(spark, str(tmp_path))
    stale_txn.replace(a=spark.range(1))
    publish(spark, str(tmp_path), a=spark.range(2))
    with pytest.raises(ConcurrentPublishError):
        stale_txn.publish()
    assert ids(spark, tmp_path, "a") == [0, 1]


def test_publish_increments_latest_version(spark, tmp_path):
    for version in range(1, 20):
        assert Transaction(spark, str(tmp_path)).publish().number == version


def test_append_rejects_column_type_mismatch(spark, tmp_path):
    publish(spark, str(tmp_path), a=spark.range(1))
    with pytest.raises(TypeError, match="id:bigint"):
        Transaction(spark, str(tmp_path)).append(a=spark.sql("SELECT 'one' AS id"))


def test_compaction_limits_part_count_and_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(published, "MAX_PARTS", 3)
    txn = Transaction(spark, str(tmp_path))
    for start in range(7):
        txn.append(a=spark.range(start, start + 1))
        txn.compact("a")
    assert len(txn.publish().paths("a")) <= 3
    assert ids(spark, tmp_path, "a") == list(range(7))


def test_read_after_upsert_returns_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(published, "MAX_PARTS", 3)
    for start in range(6):
        txn = Transaction(spark, str(tmp_path))
        txn.upsert("a", spark.range(start, 7).withColumn("value", lit(start)), key="id")
        txn.compact("a")
        txn.publish()
    assert_same_rows(
        read_table(spark, str(tmp_path), "a"), [(i, min(i, 5)) for i in range(7)]
    )


def test_output_folder_is_relocatable(spark, tmp_path):
    publish(spark, str(tmp_path / "here"), a=spark.range(2))
    shutil.copytree(tmp_path / "here", tmp_path / "over there")
    assert (
        "over there"
        in load_current_snapshot(spark, f"{tmp_path}/over there").paths("a")[0]
    )
    assert ids(spark, tmp_path / "over there", "a") == [0, 1]


def test_scratch_tables_are_removed_from_checkpoint_dir_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialize(spark.range(3))
    paths_before = set(checkpoint_dir.glob("*/*"))
    with scratch.scratch_scope(spark):
        run_in_parallel(spark, *[lambda: scratch.materialize(spark.range(3))] * 2)
        assert len(set(checkpoint_dir.glob("*/*")) - paths_before) == 2
    assert set(checkpoint_dir.glob("*/*")) == paths_before
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_files_are_landed_byte_for_byte(spark, tmp_path):
    contents = {"a.csv": "x,y\r\n1,é", "b.csv": "x\n\n"}
    files_df = create_literal_df(spark, contents.items(), "name string, content string")
    assert land_files(files_df, col("name"), f"{tmp_path}/landing zone") == 2
    assert {
        f.name: f.read_bytes().decode() for f in (tmp_path / "landing zone").iterdir()
    } == contents


def read_whole_and_split(spark, monkeypatch, folder, multiline):
    """Return a folder's records, asserting that reads at two split sizes match a whole-file read."""

    def collect_records():
        records_df = csv_files.read_records(
            spark, folder, lambda header: header, multiline
        )
        file_stem = regexp_extract("source_file", r"(\w+)\.csv", 1)
        return to_tuples(
            records_df.select(file_stem, "layout", "record_id", "fields", "record")
        )

    whole_file_records = collect_records()
    for split_bytes, lines_per_chunk in [(700, 7), (97, 1000)]:
        monkeypatch.setattr(split_files, "LINES_PER_CHUNK", lines_per_chunk)
        split_conf = {
            WHOLE_FILE_BYTES: 0,
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 1,
            "spark.sql.files.maxPartitionNum": 6,
        }
        with session_settings(spark, split_conf):
            assert_same_rows(collect_records(), whole_file_records)
    return whole_file_records


@pytest.mark.parametrize("multiline", [False, True])
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, monkeypatch, multiline
):
    # Synthetic records with stray quotes, blank lines and fields longer than a chunk or a split.
    rng = random.Random(5)
    fields = ["plain", "", '5" disk', '"a,b"', '"say ""hi"""', "é\\"]
    fields += ['"one\ntwo"', '"\n\n""\r\n"', '"' + "long,\n" * 150 + '"'] * multiline

    def generate_record():
        line_ending = rng.choice(["\n", "\r\n", "\n\n"])
        return ",".join(rng.choices(fields, k=rng.randint(2, 4))) + line_ending

    contents = {
        name: f"\n{name},other\r\n"
        + "".join(generate_record() for _ in range(60))
        + f"{name},other"
        for name in "ab"
    }
    contents["late"] = "\r\n" * 500 + f"{fields[-1]},x\n1,2\n"
    expected = [
        ("header_only", ["x"], None, None),
        ("blank", *[None] * 3),
        ("zero", *[None] * 3),
    ]
    for name, text in contents.items():
        header, *rows = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [
            (name, header, record_id, row) for record_id, row in enumerate(rows, 1)
        ]
    header_with_bom = "\N{ZERO WIDTH NO-BREAK SPACE}\nx\n"
    write_files(
        tmp_path / "sub folder", header_only=header_with_bom, blank="\n\r\n", zero=""
    )
    records = read_whole_and_split(
        spark, monkeypatch, write_files(tmp_path, **contents), multiline
    )
    assert_same_rows([row[:4] for row in records], expected)


def test_unterminated_quote_falls_back_to_individual_lines(
    spark, tmp_path, monkeypatch
):
    # Synthetic files whose closing quote is missing or beyond the record size limit.
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 200)
    lines = [f"line {i}" for i in range(150)]
    body = "\n".join(lines)
    contents = {
        "never": f'x\n1\n"{body}',
        "late": f'x\n"{body}"\n2\n',
        "header": '"x\n1\n',
    }
    records = read_whole_and_split(
        spark, monkeypatch, write_files(tmp_path, **contents), True
    )
    expected = [("never", 1, ["1"], "1"), ("late", 2, ["2"], "2")]
    expected += [("header", 0, None, line) for line in "x1"]
    expected += [
        (*record_key, None, line)
        for record_key in [("never", 2), ("late", 1)]
        for line in lines
    ]
    actual = [
        (name, record_id, fields, text.strip('"'))
        for name, _, record_id, fields, text in records
    ]
    assert_same_rows(actual, expected)


def test_export_writes_deduplicated_snapshot_as_plain_parquet(spark, tmp_path):
    source_dir = f"{tmp_path}/published"
    export_dir = f"{tmp_path}/export"
    for value in range(2):
        txn = Transaction(spark, source_dir)
        txn.replace(replaced=spark.range(3 + value), empty=spark.range(0))
        txn.upsert(
            "upserted", spark.range(2 - value).withColumn("value", lit(value)), key="id"
        )
        txn.publish()
    counts = to_tuples(
        export_tables(spark, source_dir, export_dir), "table_name", "row_count"
    )
    assert counts == [("empty", 0), ("replaced", 4), ("upserted", 2)]
    assert_same_rows(pq.read_table(f"{export_dir}/upserted"), [(0, 1), (1, 0)])
    assert spark.read.parquet(f"{export_dir}/empty").columns == ["id"]
    assert load_current_snapshot(spark, source_dir).number == 2
    with pytest.raises(JobError, match="not empty"):
        export_tables(spark, source_dir, export_dir)
