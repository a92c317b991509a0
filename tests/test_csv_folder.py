"""Tests for CSV folder loading, schema inference and auditing. All file contents are synthetic."""

import random
from unittest.mock import patch

import pytest

from tableloupe import limits
from tableloupe.functions.columns import ColumnError
from tableloupe.session import settings
from tableloupe.sources import csv_audit, csv_blocks
from tableloupe.sources.csv_checked import validate_and_load
from tableloupe.sources.csv_folder import CsvFolder
from tableloupe.sources.folders import list_files
from tests import plain_csv
from tests.plain_csv import write_folder
from tests.support import INF, assert_ordered_rows, assert_rows, get_executed_plan

EXPORTS = {
    "a.csv": 'id,x,y\r\n1,NA,"two\r\nlines"\r\n\r\n2,2.5\r\n',
    "b.csv": '\N{BOM}\n"id","y","x"\n3,"a ""b"", c",7\n  \n3,,"N/A"',
    "c.csv": "id,only here\n",
    "d.csv": "",
    "e.csv": "id,x,y\n4,null,None\n",
}


@pytest.fixture
def exports(spark, tmp_path):
    return CsvFolder(spark, write_folder(tmp_path, EXPORTS))


def random_csv_texts(n_files: int, seed: int) -> dict[str, str]:
    """Generate fuzzed CSV files dense in quotes, delimiters, line endings and other special tokens."""
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        '",',
        "\n",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        " ",
        "a",
        "é🏡",
        "7",
        "NA",
        "\\",
    ]
    headers = [
        "Id,a,b,c,d,e,f,g,h\n",
        '\N{BOM} \r\n"Id","a\nb",c,d,e,f,g\r\n',
        "a,Id\n",
        "\N{BOM}Id,a,c\n",
        "",
    ]
    rng = random.Random(seed)
    contents = (
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(60)))
        for _ in range(n_files)
    )
    return {f"{i}.csv": text for i, text in enumerate(contents)}


def test_list_files_returns_only_data_files(spark, tmp_path):
    included = ["Západ (1) [a] {b} 100%.csv", "_under.csv", "a:b.csv", "empty.csv"]
    ignored = [".hidden.csv", "upper.CSV", "old.csv.bak", "inner.csv/nested.csv"]
    write_folder(
        tmp_path,
        {name: "" if name == "empty.csv" else "é\n1" for name in included + ignored},
    )
    assert list_files(spark, tmp_path) == [
        (name, 0 if name == "empty.csv" else 4) for name in included
    ]
    assert_rows(
        CsvFolder(spark, tmp_path).scan(), [(name, 1, ["1"]) for name in included[:-1]]
    )


def test_folder_without_matching_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=r"matches '\*\.csv'"):
        CsvFolder(spark, write_folder(tmp_path, {"notes.txt": "a\n1"}))


def test_columns_match_by_name(exports, either_plan):
    loaded_df = exports.load(with_origin=True)
    assert loaded_df.dtypes[2:] == [
        ("id", "bigint"),
        ("x", "double"),
        ("y", "string"),
        ("only here", "double"),
    ]
    assert exports.profile.n_rows == 5
    assert_rows(
        loaded_df,
        [
            ("a.csv", 1, 1, None, "two\r\nlines", None),
            ("a.csv", 2, 2, 2.5, None, None),
            ("b.csv", 1, 3, 7.0, 'a "b", c', None),
            ("b.csv", 2, 3, None, None, None),
            ("e.csv", 1, 4, None, "None", None),
        ],
    )


def test_filter_skips_header_rows_and_does_not_duplicate_parsing(exports):
    loaded_df = exports.load()
    filtered_df = loaded_df.filter("id > 1 AND x IS NOT NULL AND y IS NOT NULL")
    assert (
        get_executed_plan(filtered_df).count("split(")
        == get_executed_plan(loaded_df).count("split(")
        == 2
    )
    assert_rows(filtered_df.select("id", "x"), [(3, 7)])


def test_only_selected_columns_are_cast(exports):
    assert get_executed_plan(exports.load()).count("INSET") == 4
    assert get_executed_plan(exports.load().select("x")).count("INSET") == 1


def test_schema_inference_uses_all_values(spark, tmp_path):
    columns = {
        "spaced": ([" +7 ", "-007"], "bigint", [7, -7]),
        "widest": (
            ["9223372036854775807", "-9223372036854775808"],
            "bigint",
            [2**63 - 1, -(2**63)],
        ),
        "padded": (["0" * 30 + "1", "NA"], "bigint", [1, None]),
        "too wide": (["9223372036854775808", "1"], "double", [2.0**63, 1.0]),
        "a.b": (["7.", ".5e1"], "double", [7.0, 5.0]),
        "`infinite` €": ([" -INF", "+Infinity "], "double", [-INF, INF]),
        "flag": (["TRUE", "false"], "boolean", [True, False]),
        "": (["nan", ""], "double", [None, None]),
    }
    for text in [
        "Y",
        "5D",
        "2020-01-01",
        "None",
        " NA",
        " true",
        "1e",
        ".",
        "1_0",
        "٣",
        "0x1F",
        "1\t",
        '"1\n"',
    ]:
        columns[f"text {len(columns)}"] = (
            [text, "1"],
            "string",
            [text.strip('"'), "1"],
        )
    lines = [
        ",".join(columns),
        *(
            ",".join(raw_values[i] for raw_values, _, _ in columns.values())
            for i in range(2)
        ),
    ]
    loaded_df = CsvFolder(
        spark, write_folder(tmp_path, {"a.csv": "\n".join(lines)})
    ).load()
    assert loaded_df.dtypes == [
        (name, data_type) for name, (_, data_type, _) in columns.items()
    ]
    assert_rows(loaded_df, zip(*(values for _, _, values in columns.values())))


def test_explicit_schema_and_custom_missing_tokens(spark, tmp_path):
    folder = CsvFolder(
        spark,
        write_folder(tmp_path, {"a.csv": "n,t\n1.0,NA\n2,it's\\"}),
        missing_tokens=["it's\\"],
    )
    assert_rows(
        folder.load({"n": "bigint", "absent": "boolean"}),
        [(None, "NA", None), (2, None, None)],
    )


def test_column_names_are_case_sensitive(spark, tmp_path):
    loaded_df = CsvFolder(
        spark, write_folder(tmp_path, {"a.csv": "Id,id\n1,x", "b.csv": "id\ny"})
    ).load()
    assert_rows(loaded_df.select("id", "Id"), [("x", 1), ("y", None)])
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_origin_column_name_collision_raises(spark, tmp_path):
    folder = CsvFolder(spark, write_folder(tmp_path, {"a.csv": "row_no\n7"}))
    assert_rows(folder.load(), [(7,)])
    with pytest.raises(ColumnError, match="row_no"):
        folder.load(with_origin=True)


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (b'a,b\n1,2\n3,4\n5,6\n7,8\n9,10\n1,"open\n2,3\n', "ends inside quotes"),
        (b'a,"a"\n', "repeats a name"),
        (b"a,b\n1,2\n3,4\n5,6\n7,8\n9,10\n1,2,\n", "record 6 has more fields"),
        (b"a,b\n1,2\n3,4\n5,6\n7,8\n9,10\n1,\xe9\n", "not UTF-8"),
    ],
)
def test_malformed_file_error_includes_file_name(
    spark, tmp_path, either_plan, content, reason
):
    write_folder(tmp_path, {"good.csv": "a,b\n1,2"}).joinpath("broken.csv").write_bytes(
        content
    )
    with pytest.raises(Exception, match=f"'broken.csv' is malformed: .*{reason}"):
        CsvFolder(spark, tmp_path).load()


def test_very_long_fields_are_not_truncated(spark, tmp_path):
    field = 'say "hi",\n' * 50_000
    text = 'a,b\n"' + field.replace('"', '""') + '",1\nx,2'
    with settings(spark, {limits.CSV_BLOCK_BYTES.key: 100_000}):
        assert_rows(
            CsvFolder(spark, write_folder(tmp_path, {"a.csv": text})).load(),
            [(field, 1), ("x", 2)],
        )


@pytest.mark.parametrize("block_bytes", [1, 7, 40, 10_000])
def test_fuzzed_files_match_reference_parser_at_any_block_size(
    spark, tmp_path, block_bytes
):
    contents = random_csv_texts(600, seed=block_bytes)
    well_formed = {
        name: text
        for name, text in contents.items()
        if not plain_csv.parse(text).is_malformed
    }
    types = {"Id": "string", "a": "bigint", "c": "string"}
    with settings(spark, {limits.CSV_BLOCK_BYTES.key: block_bytes}):
        scanned_df = CsvFolder(
            spark, write_folder(tmp_path / "sound", well_formed)
        ).scan()
        assert_rows(
            scanned_df, plain_csv.scanned_rows(plain_csv.parse_folder(well_formed))
        )
        result = validate_and_load(
            CsvFolder(spark, write_folder(tmp_path / "all", contents)),
            types,
            "Id",
            tmp_path / "out",
        )
        assert_rows(
            result.outcomes(),
            plain_csv.validated_rows(plain_csv.parse_folder(contents), types, "Id"),
        )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    text = "n,t\n" + "".join(f'{i},"line\nbreak"\n' for i in range(1, 2001))
    with settings(spark, {limits.CSV_BLOCK_BYTES.key: 1000}):
        loaded_df = CsvFolder(spark, write_folder(tmp_path, {"big.csv": text})).load(
            with_origin=True
        )
        rows = loaded_df.selectExpr("row_no", "n", "spark_partition_id()").collect()
    assert sorted(row[:2] for row in rows) == [(i, i) for i in range(1, 2001)]
    assert len({row[2] for row in rows}) > 4


def test_quarantine_records_location_raw_content_and_reason(spark, tmp_path):
    contents = {
        "a.csv": "Id,Price\n1,5\n2,$5\n,6\n3,1,500\n",
        "b.csv": "Id;Price\n1;5\n",
        "c.csv": " \n",
    }
    folder = CsvFolder(spark, write_folder(tmp_path / "in", contents))
    for _ in range(2):
        result = validate_and_load(
            folder, {"Id": "bigint", "Price": "double"}, "Id", tmp_path / "out"
        )
    assert_rows(result.accepted, [("a.csv", 1, 1, 5.0)])
    assert_rows(
        result.quarantine,
        [
            ("a.csv", 2, None, "bad_number", "Price is not a double", "2,$5"),
            ("a.csv", 3, None, "no_id", "Id is missing", ",6"),
            ("a.csv", 4, None, "too_long", "1 more fields than the header", "3,1,500"),
            ("b.csv", 0, 0, "bad_file", "its header lacks Id", "Id;Price\n1;5\n"),
        ],
    )


def test_missing_counts_include_absent_columns(exports):
    assert_rows(
        csv_audit.missing_counts(exports),
        [("id", 0, 5), ("x", 3, 5), ("y", 2, 5), ("only here", 5, 5)],
    )
    expected = [("only here", 5, 100.0, 1), ("x", 3, 60.0, 2), ("y", 2, 40.0, 3)]
    assert_ordered_rows(csv_audit.missing_report(exports), expected)


def test_missing_values_are_counted_by_token(exports):
    expected = [
        ("x", "NA", 1, 1),
        ("x", "N/A", 1, 1),
        ("x", "null", 1, 1),
        ("y", "(empty)", 2, 2),
    ]
    assert_rows(
        csv_audit.gap_spellings(exports), [*expected, ("only here", "(absent)", 5, 3)]
    )


def test_header_layouts(exports):
    assert_rows(
        csv_audit.header_layouts(exports),
        [
            ("a.csv", ["id", "x", "y"], 2, 3, ["only here"]),
            ("b.csv", ["id", "y", "x"], 1, 2, ["only here"]),
            ("c.csv", ["id", "only here"], 1, 0, ["x", "y"]),
        ],
    )


def test_type_conflicts(exports):
    assert_rows(
        csv_audit.type_conflicts(exports),
        [("x", "double", 1, "a.csv"), ("x", "bigint", 1, "b.csv")],
    )


def test_detects_duplicate_files_regardless_of_line_endings(
    spark, tmp_path, either_plan
):
    text = "a,b\n" + "".join(f"{i},{i}\n" for i in range(20))
    contents = {
        "1.csv": text,
        "2.csv": "\N{BOM}" + text.replace("\n", "\r\n\n"),
        "3.csv": text + "0,0\n0,0\n",
    }
    contents |= {"4.csv": "a\n1\n2", "5.csv": "a\n2\n1", "6.csv": "a\n", "7.csv": "a\n"}
    assert_rows(
        csv_audit.copied_files(CsvFolder(spark, write_folder(tmp_path, contents))),
        [("2.csv", "1.csv", 20)],
    )


def test_preview_skips_files_without_records(spark, tmp_path, either_plan):
    contents = {f"{i:02}.csv": "a\n" for i in range(20)}
    contents |= {"B.csv": "a\n1", "a.csv": "a\nNA\n" + "3\n" * 20, "é.csv": "b\n"}
    first_records = [("B.csv", 1, "1"), ("a.csv", 1, None), ("a.csv", 2, "3")]
    assert_rows(
        csv_audit.preview(CsvFolder(spark, write_folder(tmp_path, contents)), 3),
        [
            (position, name, path, row_no, field if name == "a" else None)
            for position, (path, row_no, field) in enumerate(first_records, 1)
            for name in "ab"
        ],
    )


def test_preview_reads_long_records_in_full_and_stops_at_limit(spark, tmp_path):
    field = "line\n" * 20_000
    text = f'a\n"{field}"\n' + "1\n" * 500_000 + '"a quote that is never reached'
    preview_df = csv_audit.preview(
        CsvFolder(spark, write_folder(tmp_path, {"a.csv": text})), 2
    )
    assert_rows(preview_df.select("field"), [(field,), ("1",)])


def test_preview_rereads_only_file_with_long_record(spark, tmp_path):
    contents = {
        "a.csv": "a\n" + "1\n" * 400_000,
        "z.csv": 'a\n"' + "line\n" * 120_000 + '"\n2\n',
    }
    with patch.object(
        csv_blocks, "_with_bytes", wraps=csv_blocks._with_bytes
    ) as read_spy:
        CsvFolder(spark, write_folder(tmp_path, contents)).opening(2)
    paths_per_read = [
        sorted(row.file_path for row in call.args[0].collect())
        for call in read_spy.call_args_list
    ]
    assert paths_per_read == [["a.csv", "z.csv"], ["z.csv"], ["z.csv"]]


@pytest.mark.parametrize("text", ["", "a,b\n"])
def test_folder_without_records(spark, tmp_path, text):
    folder = CsvFolder(spark, write_folder(tmp_path, {"a.csv": text}))
    assert folder.load().count() == folder.scan().count() == 0
    assert_rows(
        csv_audit.inferred_types(folder),
        [("a", "double", 0), ("b", "double", 0)] if text else [],
    )
    assert_rows(
        csv_audit.header_layouts(folder),
        [("a.csv", ["a", "b"], 1, 0, [])] if text else [],
    )
    for audit in (
        csv_audit.missing_report,
        csv_audit.gap_spellings,
        csv_audit.type_conflicts,
        csv_audit.preview,
    ):
        assert_rows(audit(folder), [])
