import gzip
import os

import pytest

from tallyhouse.operators.dedupe import empty_text_as_null
from tallyhouse.sources import datasets, storage
from tallyhouse.sources.tables import load_table
from tests.support.frames import dataframes_equal, collect_sorted


@pytest.mark.parametrize("suffix", datasets.FORMAT_BY_SUFFIX)
def test_edge_case_values_round_trip_in_every_format(
    spark, awkward_dir, tmp_path, suffix
):
    entries_df = load_table(spark, awkward_dir, "ledger_entries")
    path = f"{tmp_path}/entries{suffix}"
    assert datasets.write_dataset(entries_df, path) == {"rows": entries_df.count()}
    assert dataframes_equal(
        datasets.read_dataset(spark, path),
        empty_text_as_null(entries_df) if suffix == ".csv" else entries_df,
    )


@pytest.mark.parametrize("suffix", [".json.gz", ".json.bz2", ".csv.gz"])
def test_infers_compression_codec_from_suffix(spark, tmp_path, suffix):
    df = spark.range(0, 1000, 1, 1).selectExpr("id", "repeat('x', 100) AS remark")
    path = tmp_path / f"rows{suffix}"
    assert dataframes_equal(datasets.materialize(df, str(path)), df)
    (part_file,) = path.glob("part-*")
    assert part_file.name.endswith(suffix) and part_file.stat().st_size < 10_000


def test_rejects_unsupported_suffix(spark):
    with pytest.raises(ValueError, match="must end in one of .csv"):
        datasets.read_dataset(spark, "orders.xlsx")


@pytest.mark.parametrize(
    "content", ['{"a": 1}\n{"a": 2}\n', '\n [\n {"a": 1},\n {"a":\n 2}\n]']
)
def test_reads_compressed_json_lines_and_arrays(spark, tmp_path, content):
    (tmp_path / "rows.json.gz").write_bytes(gzip.compress(content.encode()))
    assert collect_sorted(datasets.read_dataset(spark, f"{tmp_path}/rows.json.gz")) == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    "remark, is_split", [('say ""hi"", twice', True), ("two\nlines", False)]
)
def test_csv_file_is_split_into_partitions_unless_multiline(
    spark, set_conf, tmp_path, remark, is_split
):
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "rows.csv").write_text(
        "no,remark\n" + "1,plain\n" * 999 + f'2,"{remark}"\n'
    )
    df = datasets.read_dataset(
        spark, f"{tmp_path}/rows.csv", infer_types=True, multi_line=not is_split
    )
    assert collect_sorted(df) == [(1, "plain")] * 999 + [(2, remark.replace('""', '"'))]
    assert (df.rdd.getNumPartitions() > 1) == is_split


def test_rerun_overwrites_all_existing_partitions(spark, frame, set_conf, tmp_path):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    path = f"{tmp_path}/rows.parquet"
    datasets.write_dataset(frame("x int, part string", [(1, "old")]), path, ["part"])
    datasets.write_dataset(
        frame("x int, part string", [(2, "007"), (3, None)]), path, ["part"]
    )
    assert collect_sorted(datasets.read_dataset(spark, path)) == [(2, "007"), (3, None)]


def test_refuses_to_overwrite_files_other_than_previous_output(spark, tmp_path):
    source_file = tmp_path / "prices.csv"
    source_file.write_text("close\n1\n")
    with pytest.raises(FileExistsError):
        datasets.convert_dataset(spark, str(source_file), str(source_file))
    assert source_file.read_text() == "close\n1\n"


def test_refuses_to_overwrite_input_dataset(spark, tmp_path):
    path = f"{tmp_path}/old prices.parquet"
    datasets.write_dataset(spark.range(3), path)
    with pytest.raises(FileExistsError, match="also the input"):
        datasets.convert_dataset(spark, path, path)
    assert datasets.read_dataset(spark, path).count() == 3


def test_same_size_file_edit_changes_directory_fingerprint(spark, tmp_path):
    source_file = tmp_path / "prices.csv"
    source_file.write_text("close\n1\n")
    os.utime(source_file, (1, 1))
    original_fingerprint = storage.fingerprint(spark, str(tmp_path))
    assert storage.fingerprint(spark, str(tmp_path)) == original_fingerprint
    source_file.write_text("close\n2\n")
    assert storage.fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_partially_written_document_is_treated_as_missing(spark, tmp_path):
    storage.write_document(spark, f"{tmp_path}/whole.json", {"name": "é"})
    (tmp_path / "half.json").write_text('{"name"')
    documents = [
        storage.find_document(spark, f"{tmp_path}/{name}.json")
        for name in ("whole", "half", "none")
    ]
    assert documents == [{"name": "é"}, None, None]


def test_reads_manually_edited_document(spark, tmp_path):
    storage.write_document(spark, f"{tmp_path}/report.json", {"piiColumns": ["side"]})
    (tmp_path / "report.json").write_text('{"piiColumns": []}')
    assert storage.read_document(spark, f"{tmp_path}/report.json") == {"piiColumns": []}


def test_run_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (storage.new_run_folder(spark, "job") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))
