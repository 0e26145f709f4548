"""Label-file parsing on hand-written lines, including malformed ones."""

from arrivals_warehouse.plans import codes


def lines(spark, rows):
    return spark.createDataFrame(rows, "line_no int, line string")


def test_countries(spark):
    df = lines(
        spark,
        [
            (1, "   901 =  'NORTH EXAMPLIA'"),
            (2, "   902 =  'PADLAND '"),
            (3, "   903 =  'AB''CD'"),
            (4, "   904 =  'NO CLOSING QUOTE"),
            (5, "/* a comment */"),
            (6, ""),
            (7, "   901 =  'LATER DUPLICATE'"),
            (99, "   905 =  'OUTSIDE RANGE'"),
        ],
    )
    got = {tuple(r) for r in codes.stage_countries(df, (1, 10)).collect()}
    assert got == {(901, "North examplia"), (902, "Padland "), (903, "Ab''cd")}


def test_ports(spark):
    df = lines(
        spark,
        [
            (1, "   'AAA'\t=\t'ALDER, OR     '"),
            (2, "   'AAB'\t=\t'ALDER,ME'"),
            (3, "   'BBB'\t=\t'BIRCH, EAST DOCK, TX (BPS)'"),
            (4, "   'CCC'\t=\t'O''CEDAR, WASHINGTON #INTL'"),
            (5, "   'DDD'\t=\t'DOGWOOD, NY (BPS)'"),
            (6, "   'EEE'\t=\t'ELM DC'"),
            (7, "   'FFF'\t=\t'FIR, MX'"),
            (8, "   'GGG'\t=\t'GUM, CANADA'"),
            (9, "   'HHH' \t=\t'HAZEL, vt (I-91)'"),
            (10, "   'AAA'\t=\t'LATER, TX'"),
        ],
    )
    got = {tuple(r) for r in codes.stage_ports(df, (1, 10)).collect()}
    assert got == {
        ("AAA", "ALDER", "OR"),
        ("AAB", "ALDER", "ME"),
        ("BBB", "BIRCH, EAST DOCK", "TX"),
        ("CCC", "O''CEDAR", "WA"),
    }


def test_state_codes(spark):
    df = lines(spark, [(1, "\t'ZZ'='N. EXAMPLE' ;"), (2, "\t'99'='ALL OTHER CODES' ;"), (3, "junk")])
    got = {tuple(r) for r in codes.stage_state_codes(df, (1, 3)).collect()}
    assert got == {("ZZ", "N. EXAMPLE"), ("99", "ALL OTHER CODES")}


def test_listed_codes_include_retired_and_malformed(spark):
    df = lines(spark, [(1, "   'XUV' \t=\t'No PORT Code (XUV)'"), (2, "   875 =  'BROKEN")])
    assert [r.code for r in codes.listed_port_codes(df, (1, 2)).collect()] == ["XUV"]
    assert [r.code for r in codes.listed_country_codes(df, (1, 2)).collect()] == [875]
