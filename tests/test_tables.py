"""Tests for CSV and Parquet I/O, the table store and the shared directory. The edge-case strings are synthetic."""

from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shelfcast.session import cached, new_work_folder, run_together, shared_folder
from shelfcast.sources.store import Table, TableStore
from shelfcast.sources.tables import (
    read_csv,
    read_export,
    read_table,
    write_csv,
    write_parquet,
)
from tests import plain
from tests.support import assert_rows_equal, collect_sorted_rows

TEXTS = [
    None,
    "",
    " ",
    " pad\t",
    "NA",
    "#x",
    'a,"b"',
    '"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\r",
    "back\\",
    '\\"',
    "\x00",
    "\ufeffx",
    "\U0001f600",
    "y" * 50_000,
]
STOCK_TABLE = Table("stock", "id string, units bigint", ("id",), null_keys=True)
EVENTS_TABLE = Table("events", "id string")


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    df = spark.createDataFrame(
        [(left, right) for left in TEXTS for right in TEXTS],
        "` left` string, `r,ight` string",
    )
    assert_rows_equal(write_csv(df, tmp_path, "texts"), collect_sorted_rows(df))
    assert read_table(spark, tmp_path / "texts.csv").columns == df.columns
    assert_rows_equal(
        read_export(spark, tmp_path / "texts.csv"),
        [(left or None, right or None) for left, right in collect_sorted_rows(df)],
    )


def test_write_overwrites_table_and_preserves_columns_when_empty(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    df = spark.range(5).withColumn("twice", F.col("id") * 2)
    for write, name in ((write_csv, "t.csv"), (write_parquet, "t.parquet")):
        write(df, tmp_path, "t")
        write(df.filter("id < 0"), tmp_path, "t")
        reloaded_df = read_table(spark, tmp_path / name)
        assert (reloaded_df.columns, reloaded_df.count()) == (["id", "twice"], 0)
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    ("write", "name"), [(write_csv, "t.csv"), (write_parquet, "t.parquet")]
)
def test_previous_version_is_intact_on_write_failure_and_archived_on_success(
    spark, tmp_path, write, name
):
    def read_part_files(directory):
        return {
            part_file.name: part_file.read_bytes()
            for part_file in directory.glob("part-*")
        }

    original_df = write(spark.range(3), tmp_path, "t")
    original_files = read_part_files(tmp_path / name)
    with pytest.raises(Exception, match="power cut"):
        write(
            spark.range(3).select(F.raise_error("power cut").cast("long").alias("id")),
            tmp_path,
            "t",
        )
    assert read_part_files(tmp_path / name) == original_files

    assert_rows_equal(
        write(original_df.selectExpr("id + 10 AS id"), tmp_path, "t"),
        [(10,), (11,), (12,)],
    )
    assert [
        read_part_files(archive_dir)
        for archive_dir in tmp_path.glob(f"_superseded-*-{name}")
    ] == [original_files]


@pytest.mark.parametrize("existing", ["t.csv", "t.csv/prices.csv"])
def test_write_does_not_overwrite_user_files(spark, tmp_path, existing):
    (tmp_path / existing).parent.mkdir(exist_ok=True)
    (tmp_path / existing).write_text("typed by hand")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), tmp_path, "t")
    assert (tmp_path / existing).read_text() == "typed by hand"


def test_read_csv_handles_bom_and_crlf(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes("\ufeffid,name\r\n1,a\r\n\r\n2\r\n".encode())
    assert_rows_equal(
        read_csv(spark, tmp_path).select("id", "name"), [("1", "a"), ("2", None)]
    )


@pytest.fixture
def split_bytes(spark):
    """Yield a function that sets the maximum input split size in bytes."""
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


CSV_TEXTS = [
    "a,b\r\n" + "1,x\r\n" * 10 + "2,y\n" * 30,
    "a,b\n1,x\r\n2,y\r\n",
    "a,b\n1,x\ry\n   \n,\n1,2,3\n",
    'a,b\r\n1,"x\r\ny"\r\n2,8" pie\r\n"3"4,"\n"\n',
    '\r\n\n"a",b\na,b\n""\n"' + "\n" * 200 + '","x""\n""y"',
]


@pytest.mark.parametrize("size", [64, 1 << 20])
@pytest.mark.parametrize(
    "texts",
    [CSV_TEXTS[:3], CSV_TEXTS],
    ids=["a record per line", "records across lines"],
)
def test_read_csv_matches_reference_parser_for_any_split_size(
    spark, split_bytes, tmp_path, texts, size
):
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    split_bytes(size)
    records = [
        [*record, ""][:2]
        for text in texts
        for record in plain.parse_csv_records(text)[1:]
    ]
    assert_rows_equal(
        read_csv(spark, tmp_path, keep_empty_text=False),
        [(a or None, b or None) for a, b in records],
    )


def test_unclosed_quote_raises_error_with_file_name(spark, split_bytes, tmp_path):
    (tmp_path / "good.csv").write_text("id,name\n1,a\n")
    (tmp_path / "cut off.csv").write_text(
        "id,name\n" + "1,a\n" * 10 + '2,"b\n' + "3,c\n" * 989
    )
    split_bytes(1000)
    with pytest.raises(ValueError, match="cut off.csv ends inside quotes"):
        read_csv(spark, tmp_path)


@pytest.mark.parametrize(
    "last_field, last_name",
    [('"b"', "b"), ('"b\n2,c"', "b\n2,c"), ('"b\n2,c",8" pie', "b\n2,c")],
    ids=["whole lines", "a value spans lines", "a stray quote too"],
)
def test_large_file_is_split_into_multiple_partitions(
    spark, many_partitions, split_bytes, tmp_path, last_field, last_name
):
    (tmp_path / "t.csv").write_text(
        "id,name\n" + f'1,"a,""{"x" * 90}"\n' * 100_000 + f"1,{last_field}\n"
    )
    split_bytes(1 << 20)
    df = read_csv(spark, tmp_path / "t.csv")
    assert_rows_equal(
        df.groupBy("name").count(), [(f'a,"{"x" * 90}', 100_000), (last_name, 1)]
    )
    assert df.select(F.spark_partition_id()).distinct().count() > 4


@pytest.mark.parametrize("ending, keep_empty_text", [("\n", True), ("\r\n", False)])
def test_read_csv_reassembles_values_across_split_boundaries(
    spark, many_partitions, split_bytes, tmp_path, ending, keep_empty_text
):
    def quote_field(text):
        return "" if text is None else '"' + text.replace('"', '""') + '"'

    texts = [*TEXTS, "line\n" * 20_000, '"\n"\n\n', "a.b", "c d"]
    records = [(left, right) for left in texts for right in texts]
    lines = [
        ",".join(map(quote_field, record)) for record in [("a.b", "c d"), *records]
    ]
    (tmp_path / "t.csv").write_bytes((ending * 2).join(lines).encode("utf-8-sig"))
    split_bytes(1 << 19)
    df = read_csv(spark, tmp_path / "t.csv", keep_empty_text)
    assert df.columns == ["a.b", "c d"]
    assert_rows_equal(
        df,
        (
            records
            if keep_empty_text
            else [(left or None, right or None) for left, right in records]
        ),
    )


def test_read_csv_allows_unnamed_and_duplicate_extra_columns(spark, tmp_path):
    (tmp_path / "t.csv").write_text(",id,note,note,\n0,a,x,y,\n")
    df = read_csv(spark, tmp_path / "t.csv")
    assert "id" in df.columns and collect_sorted_rows(df) == [
        ("0", "a", "x", "y", None)
    ]


def test_read_csv_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("id,name\n1,a\n")
    (tmp_path / "2.csv").write_text("name,id\nb,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, tmp_path).collect()


def test_missing_input_raises_error_with_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_table(spark, tmp_path / "absent.csv")


def create_stock_df(spark, *records):
    return spark.createDataFrame(list(records), STOCK_TABLE.schema)


@pytest.mark.parametrize("merge_after", [2, 32])
def test_load_upserts_rows_and_is_idempotent_per_label(spark, tmp_path, merge_after):
    store = TableStore(spark, tmp_path, merge_after)
    assert not store.has_table(STOCK_TABLE) and store.read(STOCK_TABLE).columns == [
        "id",
        "units",
    ]
    loads = [
        ("one", [("a", 1), ("b", 1), (None, 1)]),
        ("two", [("a", 2), ("c", 2)]),
        ("three", [("c", None), (None, 3)]),
        ("four", [("d", 4)]),
        ("one", [("a", 9)]),
    ]
    for label, records in loads:
        store.load(
            label,
            {
                STOCK_TABLE: create_stock_df(spark, *records),
                EVENTS_TABLE: create_stock_df(spark, *records),
            },
        )
    reopened_store = TableStore(spark, tmp_path)
    assert_rows_equal(
        reopened_store.read(STOCK_TABLE),
        [("a", 2), ("b", 1), ("c", None), ("d", 4), (None, 3)],
    )
    assert_rows_equal(
        reopened_store.lookup(
            STOCK_TABLE,
            create_stock_df(spark, ("a", 0), (None, 0), ("z", 0)).select("id"),
        ),
        [("a", 2), (None, 3)],
    )
    assert reopened_store.read(EVENTS_TABLE).count() == 8
    for table in (STOCK_TABLE, EVENTS_TABLE):
        rows_before_compaction = collect_sorted_rows(store.read(table))
        store.compact(table)
        assert collect_sorted_rows(store.read(table)) == rows_before_compaction
        assert (
            len({path.rsplit("/", 1)[0] for path in store.read(table).inputFiles()})
            == 1
        )


def test_auto_compaction_limits_directory_count(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    totals_table = Table("totals", STOCK_TABLE.schema, ("id",), summed=True)
    batch_df = spark.range(1, numPartitions=1).withColumn("units", F.lit(2))
    dir_counts = []
    for index in range(100):
        store.load(f"load-{index}", {totals_table: batch_df, EVENTS_TABLE: batch_df})
        dir_counts += [
            len(store._parts(table)) for table in (totals_table, EVENTS_TABLE)
        ]
    reopened_store = TableStore(spark, tmp_path)
    assert (
        max(dir_counts) <= 14
        and len(
            {
                path.rsplit("/", 1)[0]
                for path in reopened_store.read(EVENTS_TABLE).inputFiles()
            }
        )
        == 9
    )
    assert (
        collect_sorted_rows(reopened_store.read(totals_table)),
        reopened_store.read(EVENTS_TABLE).count(),
    ) == ([("0", 200)], 100)
    assert [reopened_store.has_load(f"load-{index}") for index in (0, 63, 99, 100)] == [
        True,
        True,
        True,
        False,
    ]


def test_failed_load_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.load("one", {STOCK_TABLE: create_stock_df(spark, ("a", 1))})
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("executor lost")).cast("string").alias("id")
    )
    with pytest.raises(Exception, match="executor lost"):
        store.load(
            "two",
            {STOCK_TABLE: create_stock_df(spark, ("a", 2)), EVENTS_TABLE: failing_df},
        )
    assert_rows_equal(store.read(STOCK_TABLE), [("a", 1)])
    store.load("two", {STOCK_TABLE: create_stock_df(spark, ("a", 2))})
    assert_rows_equal(store.read(STOCK_TABLE), [("a", 2)])
    with pytest.raises(ValueError, match="label"):
        store.load("../three", {STOCK_TABLE: create_stock_df(spark)})


def test_load_fails_on_concurrent_write(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    concurrent_store = TableStore(spark, tmp_path)

    def write_with_concurrent_commit(*args):
        run_together(*args)
        patcher.stop()
        concurrent_store.load("theirs", {STOCK_TABLE: create_stock_df(spark, ("a", 2))})

    patcher = mock.patch(
        "shelfcast.sources.store.run_together", write_with_concurrent_commit
    )
    patcher.start()
    with pytest.raises(RuntimeError, match="Another job wrote"):
        store.load("ours", {STOCK_TABLE: create_stock_df(spark, ("a", 1))})
    assert_rows_equal(store.read(STOCK_TABLE), [("a", 2)])


def test_cached_unpersists_on_exit_unless_already_persisted(spark):
    df = spark.range(11)
    persisted_df = spark.range(12).persist()
    with cached(df), cached(persisted_df):
        assert df.is_cached
    assert (df.is_cached, persisted_df.is_cached) == (False, True)
    persisted_df.unpersist()


def test_work_folder_uses_cluster_checkpoint_dir():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    checkpoint_dirs = []
    assert new_work_folder(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}), "x"
    ).startswith("hdfs:///shared/x-")
    assert checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))
