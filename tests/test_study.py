"""End-to-end study tests on two small exports of synthetic housing data, with hand-computed expected values."""

from dataclasses import replace

import pytest

from tableloupe.cli import main
from tableloupe.functions.columns import ColumnError
from tableloupe.reports.housing import EXPORT_STUDY
from tableloupe.study import Study, StudyPlan, study_folder
from tests.plain_csv import write_folder
from tests.support import assert_ordered_rows, assert_rows, with_scan_counter, table

EXPORTS = {
    "houses_a.csv": """\
Id,MSZoning,LotFrontage,LotArea,Alley,CentralAir,Floors,SalePrice
1,RL,60,8000,NA,Y,1,100000
2,RL,70,9000,NA,Y,1,150000
3,RM,NA,7000,Grvl,Y,1,160000
4,RL,65,9500,NA,Y,1,180000
5,FV,NA,8500,Pave,Y,1,200000
6,RL,75,10000,NA,Y,1,220000
7,RL,80,11000,NA,Y,1,250000
8,RL,95,16000,NA,Y,1,600000
9,RL,100,20000,NA,Y,1,700000
10,RM,50,5000,Pave,N,1,100000
11,NA,,6000,NA,N,1,120000
12,RM,55,6500,NA,N,1,140000
13,RL,90,15000,NA,NA,1,650000
""",
    "houses_b.csv": """\
Id,CentralAir,MSZoning,LotArea,LotFrontage,Alley,Floors
14,Y,RH,9500,N/A,NA,1
15,N,RL,8500,62.5,NA,1
16,Y,RL,10000,75,NA,1
""",
    "notes.txt": "not a data file",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("exports"), EXPORTS)


@pytest.fixture(scope="module")
def study(spark, folder):
    return study_folder(spark, folder, EXPORT_STUDY)


def test_files_and_preview(study):
    assert [row.file_path for row in study.files.collect()] == [
        "houses_a.csv",
        "houses_b.csv",
    ]
    assert [row.Id for row in study.preview.collect()] == [1, 2, 3, 4, 5]


def test_missing_value_report_covers_all_rows(study):
    assert_rows(study.sizes, [(3, 16, 8, 13, 8)])
    assert study.missing_counts.count() == 8
    assert_ordered_rows(
        study.missing_report,
        [
            ("Alley", 13, 81.25, 1),
            ("LotFrontage", 4, 25.0, 2),
            ("SalePrice", 3, 18.75, 3),
            ("CentralAir", 1, 6.25, 4),
            ("MSZoning", 1, 6.25, 5),
        ],
    )


def test_histogram(study):
    bin_counts = {0: 2} | dict.fromkeys([2, 4, 5, 6, 8, 10, 12, 15, 50, 55, 59], 1)
    expected = [
        (i, 100_000.0 + 10_000 * i, 110_000.0 + 10_000 * i, bin_counts.get(i, 0))
        for i in range(60)
    ]
    assert_ordered_rows(study.histogram, expected)


def test_correlations(study):
    expected = [
        ("Id", 0.412591, 13, 1),
        ("LotFrontage", 0.921390, 10, 2),
        ("LotArea", 0.951009, 13, 3),
        ("SalePrice", 1.0, 13, 4),
        ("Floors", None, 13, 5),
    ]
    assert_ordered_rows(study.correlations, expected, tolerance=1e-6)


def test_box_plot_and_filter(study):
    expected = [
        ("N", 3, 110e3, 120e3, 130e3, 100e3, 140e3, 0),
        ("Y", 9, 160e3, 200e3, 250e3, 100e3, 250e3, 2),
    ]
    assert_ordered_rows(study.box_stats, expected)
    assert_rows(study.box_outliers.select("Id", "side"), [(8, "high"), (9, "high")])
    assert_rows(study.selected_rows, [(9, "RL", 100.0, 20000, None, "Y", 1, 700000)])


def test_group_means_exclude_rows_with_missing_target(study):
    expected = [
        ("FV", 5.0, None, 8500.0, 1.0, 200000.0),
        ("RL", 6.25, 79.375, 12312.5, 1.0, 356250.0),
        ("RM", 25 / 3, 52.5, 18500 / 3, 1.0, 400000 / 3),
    ]
    assert_ordered_rows(study.group_means, expected)


def test_metrics_match_with_and_without_columnar_copy(study):
    csv_study = Study(study.source.load(), EXPORT_STUDY)
    assert_rows(csv_study.figures(), Study(study.table, EXPORT_STUDY).figures())


def test_metrics_include_all_sections(study):
    metrics = {row[:3]: row.value for row in study.figures().collect()}
    assert len(metrics) == 5 + 60 + 5 + 2 * 7 + 1 + 3 * 5 + 2 * 5
    assert metrics["loaded", "", "unpriced"] == 3
    assert metrics["missing_pct", "", "Alley"] == 81.25
    assert metrics["box", "Y", "n_outliers"] == 2
    assert metrics["mean", "FV", "LotFrontage"] is None


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"target": "saleprice"}, "no column 'saleprice'"),
        ({"target": "Alley"}, "'Alley' must be numeric"),
        ({"mean_by": "Zone"}, "no column 'Zone'"),
        ({"matching": {"Air": "Y"}}, "no column 'Air'"),
    ],
)
def test_invalid_plan_raises_descriptive_column_error(study, change, message):
    with pytest.raises(ColumnError, match=message):
        Study(study.table, replace(EXPORT_STUDY, **change))


def test_handles_edge_case_column_names(spark, tmp_path):
    csv_text = 'value,Value,key,a.b,"x, `y`",n,,column_no,category\n1,2,k,1,2,3,4,5,6\n3,1,k,2,2,5,3,6,7\n'
    study = study_folder(
        spark,
        write_folder(tmp_path, {"a.csv": csv_text}),
        StudyPlan("value", "x, `y`", "key", 1),
    )
    metrics = {row[:3]: row.value for row in study.figures().collect()}
    assert (metrics["corr", "", "Value"], metrics["corr", "", "a.b"]) == pytest.approx(
        (-1, 1)
    )
    assert (metrics["mean", "k", ""], metrics["box", "2", "median"]) == (3.5, 2)
    assert [result_df.count() for result_df in study.results().values()] == [
        1,
        2,
        9,
        0,
        1,
        60,
        8,
        1,
        0,
        1,
        1,
    ]


@pytest.mark.parametrize("key", ["n", "Median"])
def test_write_handles_input_and_result_column_name_collisions(spark, tmp_path, key):
    rows = [(price, "k", "east") for price in (1, 2, 3, 4, 99)]
    sales_df = table(spark, f"price double, {key} string, Side string", rows)
    Study(sales_df, StudyPlan("price", key, "Side", 0)).write(tmp_path)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/box_outliers").select("Side", "side_"),
        [("east", "high")],
    )
    assert spark.read.parquet(f"{tmp_path}/box_stats").select(
        key, f"{key}_"
    ).first() == ("k", 5 if key == "n" else 3)


def test_all_metrics_are_computed_in_five_scans(study):
    sales_df, get_scan_count = with_scan_counter(study.table)
    Study(sales_df, EXPORT_STUDY).figures().collect()
    assert get_scan_count() == 5


def test_handles_empty_table(spark):
    study = Study(
        table(spark, "price double, code string"), StudyPlan("price", "code", "code", 0)
    )
    nonzero_metrics = {
        row[:3]: row.value for row in study.figures().collect() if row.value != 0
    }
    assert nonzero_metrics == {
        ("loaded", "", "columns"): 2,
        ("priced", "", "columns"): 2,
        ("corr", "", "price"): None,
    }


def test_cli_prints_and_writes_study_results(spark, folder, tmp_path, capsys):
    plan_args = "--target SalePrice --box-by CentralAir --mean-by MSZoning"
    plan_args += " --above 600000 --where CentralAir=Y --where Floors=1"
    assert main(["study", str(folder), *plan_args.split()]) == 0
    assert "700000" in capsys.readouterr().out
    assert main(["load", str(folder), str(tmp_path / "typed")]) == 0
    assert "16 rows and 8 columns" in capsys.readouterr().out
    assert (
        main(
            [
                "study",
                str(tmp_path / "typed"),
                "--parquet",
                *plan_args.split(),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert [
        row.Id
        for row in spark.read.parquet(str(tmp_path / "out" / "selected_rows")).collect()
    ] == [9]


def test_cli_audits_folder_and_reports_errors(spark, folder, tmp_path, capsys):
    assert main(["audit", str(folder)]) == 0
    assert "(absent)" in capsys.readouterr().out
    assert main(["audit", str(tmp_path)]) == 1
    assert "No file" in capsys.readouterr().err
