"""Test CSV column parsing and file I/O against Python's csv writer. Malformed files are synthetic."""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform, udf

from munipanel import Lake
from munipanel.cli import main
from munipanel.definitions import load_sql_definition
from munipanel.plans.bronze.ingest import bronze_table, ingest_export, ingest_files
from munipanel.plans.bronze.landing import (
    check_files,
    inspect_landing,
    preview_datasets,
)
from munipanel.sources import csv_files, csv_records
from munipanel.sources.csv_files import preview_files, read_csv, write_csv
from munipanel.sources.csv_text import (
    DIALECT,
    explode_records,
    header_fields,
    parse_records,
    split_fields,
    split_records,
)
from munipanel.sources.raw import ACCESS_COLUMNS, read_raw
from munipanel.sources.verification import VerificationError
from tests.support import assert_rows, get_physical_plan, make_raw_table, run_sql, table

CHARACTERS = 'ab ,"\n\t\0\\#ñ😀'
COLUMNS = ["a", "b", "c"]


def to_csv(records, line_end="\n", quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(records)
    return buffer.getvalue()


def generate_records(seed, n_records):
    rng = random.Random(seed)
    records = [
        ["".join(rng.choices(CHARACTERS, k=rng.randrange(8))) for _ in COLUMNS]
        for _ in range(n_records)
    ]
    return [
        *records,
        [
            "NULL",
            " 007 ",
            "a field that spans blocks\n" + "looks,like,a record\n" * 200,
        ],
    ]


def empty_fields_to_null(records):
    return [[field or None for field in record] for record in records]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.lists(st.text(CHARACTERS + "\r"), min_size=1, max_size=4), max_size=4
        ),
        min_size=20,
    )
)
def test_split_records_and_fields_round_trip(spark, files):
    dialects = [
        ("\n", csv.QUOTE_MINIMAL),
        ("\r\n", csv.QUOTE_MINIMAL),
        ("\n", csv.QUOTE_ALL),
    ]
    contents = [
        (i, to_csv(records, *dialects[i % 3])) for i, records in enumerate(files)
    ]
    content = col("content")
    result_df = table(spark, "number int, content string", contents).select(
        "number",
        transform(split_records(content), split_fields).alias("records"),
        header_fields(content),
    )
    assert_rows(
        result_df,
        [
            (i, records, records[0] if records else [])
            for i, records in enumerate(files)
        ],
    )


def test_parse_records_preserves_all_characters(spark):
    rng = random.Random(7)
    characters = CHARACTERS + "\r\ufeff\uffff\u2028"
    records = [
        [
            "".join(rng.choices(characters, k=rng.randrange(4)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(3000)
    ]
    files_df = table(spark, "content string", [(to_csv([COLUMNS, *records]),)])
    assert_rows(
        parse_records(explode_records(files_df), COLUMNS),
        empty_fields_to_null([*record, "", ""][:3] for record in records),
    )


def test_check_files_handles_long_fields_and_malformed_quotes(spark):
    contents = [
        "a,b\n" + to_csv([['"\n,' * 300_000, "x\r" * 300_000]]),
        'a,b\n"open,1\n2,3',
        'a,b\n5" x,1\n6" y,2',
    ]
    files_df = make_raw_table(
        spark,
        "csv_files",
        [{"file_id": n, "content": text} for n, text in enumerate(contents)],
    )
    assert_rows(
        check_files(files_df).select("n_records", "n_short", "n_long"),
        [(1, 0, 0), (2, 0, 0), (2, 0, 0)],
    )
    assert len(parse_records(explode_records(files_df), COLUMNS).collect()) == 5


def test_preview_skips_files_without_records(spark, lake):
    contents = ["", "a,b\n", "a,b\n1,2\n3,4\n5,6\n"]
    files_df = make_raw_table(
        spark, "csv_files", [{"dataset": "exams", "content": text} for text in contents]
    )
    previews = preview_datasets(files_df, n_records=2)
    assert previews["exams"] == [["a", "b"], ["1", "2"], ["3", "4"]]
    assert previews["accesses"] == []
    inspect_landing(lake, files_df)
    (report,) = lake.read_report("landing_preview")
    assert report == {
        "dataset": "exams",
        "header": ["a", "b"],
        "records": [["1", "2"], ["3", "4"], ["5", "6"]],
    }


def test_csv_export_round_trip(spark, tmp_path):
    records = generate_records(1, 400)
    write_csv(
        table(spark, "a string, b string, c string", records).repartition(3),
        str(tmp_path / "export"),
    )
    assert_rows(
        read_csv(spark, str(tmp_path / "export")), empty_fields_to_null(records)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_preserves_records_across_input_splits(
    spark, tmp_path, setting, line_end
):
    files = {
        "large": generate_records(2, 600),
        "also large": generate_records(3, 300),
        "small": [["x", "y\nz", ""]],
    }
    for name, records in files.items():
        header = ["a", "b", "two\nlines"] if name == "large" else COLUMNS
        (tmp_path / f"{name}.csv").write_bytes(
            to_csv([header, *records], line_end).encode()
        )
    setting("spark.sql.files.maxPartitionBytes", "1000")
    setting("spark.sql.files.openCostInBytes", "0")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    result_df = read_csv(spark, str(tmp_path), COLUMNS)
    assert_rows(
        result_df,
        empty_fields_to_null(
            record for records in files.values() for record in records
        ),
    )


@pytest.mark.parametrize("split_bytes", [30, 10**8])
def test_unescaped_quotes_and_blank_lines_match_spark_multiline_reader(
    spark, tmp_path, setting, split_bytes
):
    files = {
        "two inch marks": 'a,b,c\n5" pipe,2,3\n'
        + "1,2,3\n" * 20
        + '6" pipe,"x\n\ny",3\n',
        "one inch mark": 'a,b,c\n5" pipe,2,3\n1,2,3',
        "late header": "\n" * 40 + "a,b,c\n\n1,2,3\n",
        "quotes at line starts": "a,b,c\n" + '"\n","\n""\n",",\n"\n' * 7,
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_text(content)
    expected = (
        spark.read.options(**DIALECT, header=True, multiLine=True)
        .csv(str(tmp_path))
        .collect()
    )
    setting("spark.sql.files.maxPartitionBytes", str(split_bytes))
    export = csv_files.open_csv(spark, str(tmp_path))
    assert export.n_records == len(expected) == 32
    plan = get_physical_plan(export.rows)
    assert (
        plan.count("FileScan"),
        plan.count("MapInArrow"),
        plan.count(" Exchange"),
    ) == (1, 1, 0)
    assert_rows(export.rows, expected)


@pytest.mark.parametrize(
    ("content", "fault"),
    [('a,b\n"open,2\n3,4\n', "never closed"), ("a,b\r1,2\r", "end in CR")],
)
def test_read_csv_rejects_files_that_would_lose_records(
    spark, tmp_path, content, fault
):
    (tmp_path / "broken.csv").write_bytes(content.encode())
    with pytest.raises(ValueError, match=f"broken.csv.*{fault}"):
        read_csv(spark, str(tmp_path))


def test_read_csv_aligns_columns_by_name_and_rejects_header_mismatch(spark, tmp_path):
    (tmp_path / "first.csv").write_text("a,b\na1,b1\n")
    (tmp_path / "second.csv").write_text("B,A\nb2,a2\n")
    assert_rows(
        read_csv(spark, str(tmp_path)).select("a", "b"), [("a1", "b1"), ("a2", "b2")]
    )
    (tmp_path / "third.csv").write_text("a,c\na3,c3\n")
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, str(tmp_path))


def test_ingest_fails_on_row_count_mismatch(lake, tmp_path, monkeypatch):
    (tmp_path / "towns.csv").write_text("a,b\n1,2\n3,4\n")
    with pytest.raises(VerificationError, match="2 records, but 3 were expected"):
        ingest_export(lake, str(tmp_path / "towns.csv"), "towns", expected_rows=3)
    monkeypatch.setattr(
        csv_files, "parse_records", lambda *args: parse_records(*args).limit(1)
    )
    with pytest.raises(VerificationError, match="holds 1 rows, but 2"):
        ingest_export(lake, str(tmp_path / "towns.csv"), "towns")


@pytest.mark.parametrize(
    "records",
    [[], [["1", "x\ny", ""], ["1", "x\ny", ""], ["", "", ""], ["", "NULL", " 0 "]]],
)
def test_ingest_scans_written_table_only_once(spark, tmp_path, records):
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = udf(lambda: rows_read.add(1), "int").asNondeterministic()

    class CountingLake(Lake):
        def read(self, table_spec):
            df = super().read(table_spec)
            return (
                df.filter(count_row_udf().isNull())
                if table_spec.layer == "bronze"
                else df
            )

    lake = CountingLake(spark, str(tmp_path / "lake"))
    (tmp_path / "towns.csv").write_text(to_csv([COLUMNS, *records]))
    bronze_df = ingest_export(lake, str(tmp_path / "towns.csv"), "towns")
    (report,) = lake.read_report(f"{bronze_table('towns').full_name}_ingest")
    assert rows_read.value == report["n_rows"] == len(records)
    assert_rows(bronze_df, empty_fields_to_null(records))


def test_body_does_not_trigger_job_to_rescan_blocks(spark, tmp_path):
    (tmp_path / "towns.csv").write_text("a,b\n1,2\n")
    records = csv_records.CsvRecords(spark, str(tmp_path))
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    n_jobs = scheduler.numTotalJobs()
    body_df = records.body()
    assert scheduler.numTotalJobs() == n_jobs
    assert_rows(body_df.select("record"), [("1,2",)])


@pytest.mark.parametrize("split_bytes", [500, 2500])
def test_block_carryover_counts_towards_plan_size_limit(
    spark, tmp_path, setting, monkeypatch, split_bytes
):
    (tmp_path / "long.csv").write_text(to_csv([["a"], ["a line of a field\n" * 200]]))
    setting("spark.sql.files.maxPartitionBytes", str(split_bytes))
    monkeypatch.setattr(csv_records, "MAX_PLAN_BYTES", 2000)
    with pytest.raises(ValueError, match="too many blocks"):
        read_csv(spark, str(tmp_path))


def test_preview_files_returns_header_and_first_records(spark, tmp_path, capsys):
    content = (
        '\ufeff\r\na,a\r\n"x\n""y",\n\n5" pipe\n1,2,3\n'.encode()
        + b"never,read\n" * 10_000
    )
    (tmp_path / "a b.csv").write_bytes(content)
    (tmp_path / "empty.csv").write_bytes(b"")
    records = [["a", "a"], ['x\n"y', None], ['5" pipe', None], ["1", "2"]]
    expected = [
        (0, 0, []),
        *((i, len(content), fields) for i, fields in enumerate(records)),
    ]
    assert_rows(preview_files(spark, str(tmp_path), n_records=3).drop("file"), expected)
    main(["--lake", str(tmp_path / "lake"), "preview", str(tmp_path)])
    assert "a b.csv" in capsys.readouterr().out


def test_read_csv_without_multiline_splits_file_into_partitions(
    spark, tmp_path, setting
):
    records = [[str(n), "x,y", 'say "hi"'] for n in range(200)]
    (tmp_path / "plain.csv").write_text(to_csv([COLUMNS, *records]))
    setting("spark.sql.files.maxPartitionBytes", "1000")
    result_df = read_csv(spark, str(tmp_path), multiline=False)
    assert result_df.rdd.getNumPartitions() > 1
    assert_rows(result_df, records)


def test_unknown_export_derives_column_names_from_header(lake, tmp_path):
    (tmp_path / "towns.csv").write_text(
        "Código municipio,Población 5-16\n05001,12\n", encoding="utf-8"
    )
    bronze_df = ingest_export(lake, str(tmp_path / "towns.csv"), "towns")
    assert bronze_df.columns == ["CODIGO_MUNICIPIO", "POBLACION_5_16"]
    assert_rows(bronze_df, [("05001", "12")])


def test_known_export_maps_columns_by_name_with_positional_fallback(lake, tmp_path):
    def ingest(filename, header, record):
        (tmp_path / filename).write_text(to_csv([header, record]), encoding="utf-8-sig")
        return (
            ingest_export(lake, str(tmp_path / filename), "accesses").first().asDict()
        )

    values = {name: f"the {name}" for name in ACCESS_COLUMNS}
    header = ["Otra", "No DE ACCESOS", *reversed(ACCESS_COLUMNS[1:-1]), "AÑO"]
    actual = ingest("wider.csv", header, ["more", *reversed(values.values())])
    assert list(actual.items()) == [*values.items(), ("OTRA", "more")]
    assert ingest("renamed.csv", list("abcdefghijkl"), values.values()) == values
    with pytest.raises(ValueError, match="no_de_accesos"):
        ingest("narrow.csv", ACCESS_COLUMNS[:-1], values.values())


def test_ingest_counts_all_records_and_is_idempotent(spark, lake, messy_dir):
    expected = run_sql(
        "SELECT dataset, count(*), max(n_columns), sum(n_records)::BIGINT, sum(n_bytes)::BIGINT "
        f"FROM ({load_sql_definition('landing_check')}) GROUP BY dataset",
        messy_dir,
    )
    files_df = read_raw(spark, messy_dir, "csv_files")
    for _ in range(2):
        report_df = ingest_files(lake, files_df)
        assert_rows(
            expected,
            report_df.select(
                "dataset", "n_files", "n_columns", "n_rows", "csv_bytes"
            ).collect(),
        )
    assert (
        report_df.filter(
            "parquet_bytes > 0 AND ratio = csv_bytes / parquet_bytes"
        ).count()
        == expected.num_rows
    )

    accesses_df = lake.read(bronze_table("accesses"))
    assert tuple(accesses_df.columns) == ACCESS_COLUMNS
    assert_rows(
        accesses_df.filter("ano = '1'").select("trimestre", "proveedor"), [("2", None)]
    )
    assert ".." not in lake.folder(bronze_table("../other"))
    assert_rows(lake.read(bronze_table("../other")), [("1", "2")])
