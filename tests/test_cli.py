import pytest

from fleetscope.__main__ import available_jobs, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "airline_top_aircraft\t" in out
    assert len(out.strip().splitlines()) == len(available_jobs())


def test_run_job_to_a_new_folder(spark, small_dir, scratch):
    assert main(["busiest_routes", small_dir, "--out", f"{scratch}/routes"]) == 0
    assert spark.read.parquet(f"{scratch}/routes").count() > 0


def test_rankings_of_prefixed_csv_files_with_parameters(spark, scratch):
    # Made-up tables with padded headers, and remarks that hold a line break.
    files = {
        "ops_flights_small": 'carrier_code ,remarks\t, tail_number\nAA,"late\nagain",N1\nAA,,N1\nAA,"a\r\nb",N2\nBB,,N3\n',
        "ops_airlines": "carrier_code, name,country \nAA,Aster Air,Norway\nBB,Birch Air,Sweden\n",
        "ops_aircrafts": "tailnum , manufacturer, model\nN1,PIPER,PA-281\nN2,PIPER,PA-344\nN3,CESSNA,172N\n",
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    layout = [scratch, "--format", "csv", "--prefix", "ops", "--size", "small", "-k", "1", "--out"]
    assert main(["airline_top_aircraft", *layout, f"{scratch}/types", "--country", "Norway"]) == 0
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/types").collect()] == [("Aster Air", ["PIPER PA28"])]
    assert main(["top_models_by_flights", *layout, f"{scratch}/models", "--manufacturer", "PIPER"]) == 0
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/models").collect()] == [("281", 2)]


def test_parameters_that_a_job_does_not_take_are_errors(small_dir):
    with pytest.raises(SystemExit):
        main(["busiest_routes", small_dir, "--country", "Norway"])


def test_both_rankings_of_a_csv_dataset_keep_odd_values(spark, scratch):
    # Made-up tables: '' apart from NULL, outer spaces, quotes and line breaks.
    files = {
        "ops_flights_big": ' carrier_code\t,tail_number ,remarks\nAA,N1,"a ""b""\r\nc"\nAA,"",\nAA,N2,\n"",N2,\n',
        "ops_airlines": 'carrier_code,name,country\nAA," Aster ""Air""",Norway\n"",Blank,Norway\n,None,Norway\n',
        "ops_aircrafts": 'tailnum,manufacturer,model\nN1,PIPER,PA-281\nN2,PIPER,\nN3,PIPER,""\n"", ,999\n',
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    arguments = ["csv_dataset_reports", scratch, "--prefix", "ops", "--size", "big", "--country", "Norway", "-k", "1"]
    assert main([*arguments, "--manufacturer", "PIPER", "--models-k", "2", "--out", f"{scratch}/out"]) == 0
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()) == [
        ("airlines", 1, ' Aster "Air" \t[  999, PIPER PA28]'),
        ("models", 1, "Piper None\t2"),
        ("models", 2, "Piper \t1"),
    ]


def test_exact_csv_keeps_every_text(spark, scratch):
    from fleetscope.sources.tables import EXACT_CSV

    texts = [None, "", " a ", "x\r\ny", "\r", "a\\", '"', '\\"', "a,b", "\n\nq", "NULL", "\\N", '""', "'", "é "]
    rows = [(a, b, i) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    table = spark.createDataFrame(rows, "a string, b string, i int")
    outer = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    table.write.options(header="true", escape='"', **outer).csv(f"{scratch}/t.csv")
    read = spark.read.options(header="true", **EXACT_CSV).csv(f"{scratch}/t.csv")
    assert sorted(((r.a, r.b, int(r.i)) for r in read.collect()), key=lambda r: r[2]) == rows
