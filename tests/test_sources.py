"""Readers of the delivered formats: label text, comma and semicolon CSV by header name."""

import csv

from arrivals_warehouse import schemas
from arrivals_warehouse.plans.model import Warehouse
from arrivals_warehouse.sources import read_csv_typed, read_table, read_text_lines

from compare import as_bag


def bag(df):
    return as_bag([tuple(r) for r in df.collect()])


def write_delivered_files(spark, tables, folder):
    """Writes the Parquet inputs out as the label text file and CSV files they are delivered as."""
    lines = read_table(spark, tables, "label_lines").orderBy("line_no").toPandas()
    label = folder / "labels.sas"
    label.write_text("\r\n".join(lines["line"]) + "\r\n", encoding="utf-8")

    airports = read_table(spark, tables, "airport_codes").toPandas()
    airports.to_csv(folder / "airports.csv", index=False, quoting=csv.QUOTE_MINIMAL)

    demo = read_table(spark, tables, "city_demographics").toPandas()
    demo = demo.rename(columns={v: k for k, v in schemas.DEMOGRAPHICS_CSV_HEADERS.items()})
    demo["Total Population"] = demo["Total Population"].astype("Int64")
    for c in ["Male Population", "Female Population", "Number of Veterans", "Foreign-born", "Count"]:
        demo[c] = demo[c].astype("Int64")
    demo.to_csv(folder / "demographics.csv", index=False, sep=";")

    temps = read_table(spark, tables, "city_temperatures").toPandas()
    temps = temps.rename(columns={v: k for k, v in schemas.TEMPERATURE_CSV_HEADERS.items()})
    temps.to_csv(folder / "temperatures.csv", index=False)
    return label


def test_text_lines_are_numbered_from_one(spark, tmp_path):
    path = tmp_path / "codes.txt"
    path.write_text("first\r\n\tsecond 'x'\n\nlast\n", encoding="utf-8")
    rows = read_text_lines(spark, str(path)).select("line_no", "line").orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [(1, "first"), (2, "\tsecond 'x'"), (3, ""), (4, "last")]


def test_text_lines_in_latin_1(spark, tmp_path):
    path = tmp_path / "codes.sas"
    path.write_bytes("   101 =  'CURA\u00c7AO'\n".encode("latin-1"))
    row = read_text_lines(spark, str(path), encoding="ISO-8859-1").first()
    assert (row.line_no, row.line) == (1, "   101 =  'CURA\u00c7AO'")


def test_semicolon_csv_by_header_name_with_types(spark, tmp_path):
    path = tmp_path / "d.csv"
    path.write_text(
        "State Code;City;Count;Race;Average Household Size;Foreign-born;State;Total Population;"
        "Median Age;Male Population;Female Population;Number of Veterans\n"
        "OR;Alder;12.0;White;2.5;;Oregon;1001;;;;\n"
        "OR;\"Hazel; East\";x;Asian;NA;7;Oregon;499;;;;\n",
        encoding="utf-8",
    )
    df = read_csv_typed(
        spark, str(path), schemas.CITY_DEMOGRAPHICS, schemas.DEMOGRAPHICS_CSV_HEADERS, sep=";", null_tokens=("NA",)
    )
    rows = {r.city: r for r in df.collect()}
    assert rows["Alder"]["count"] == 12 and rows["Alder"]["foreign_born"] is None
    assert rows["Alder"]["average_household_size"] == 2.5 and rows["Alder"]["median_age"] is None
    assert rows["Hazel; East"]["count"] is None and rows["Hazel; East"]["average_household_size"] is None
    assert df.columns == schemas.CITY_DEMOGRAPHICS.fieldNames()


def test_warehouse_from_delivered_files_equals_parquet_inputs(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    label = write_delivered_files(spark, tables, tmp_path)
    raw = Warehouse.from_raw_files(
        spark,
        f"{tables}/arrival_records.parquet",
        str(label),
        str(tmp_path / "airports.csv"),
        str(tmp_path / "demographics.csv"),
        str(tmp_path / "temperatures.csv"),
    )
    base = Warehouse.from_tables(spark, tables)
    assert bag(raw.label_lines) == bag(base.label_lines)
    for name in ["ports", "countries", "state_codes", "staged_airports", "staged_states", "staged_cities"]:
        assert bag(getattr(raw, name)) == bag(getattr(base, name)), name
    assert bag(raw.staged_temperature) == bag(base.staged_temperature)
    assert bag(raw.immigrations) == bag(base.immigrations)
