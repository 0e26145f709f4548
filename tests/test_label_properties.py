"""Port-label parsing on generated lines against a plain-Python statement of the rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from arrivals_warehouse.plans import codes

SUFFIXED = [
    "AR (BPS)", "CA (BPS)", "LA (BPS)", "ME (BPS)", "MT (BPS)", "NM (BPS)", "TX (BPS)", "WA (BPS)",
    "CO #ARPT", "FL #ARPT", "SC #ARPT", "VA #ARPT", "VT (I-91)", "VT (RT. 5)", "VT (BP - SECTOR HQ)",
    "WASHINGTON #INTL",
]

city = st.text(alphabet="ABCDE FG'.,-", min_size=0, max_size=12)
state = st.one_of(
    st.sampled_from(["OR", "ME", "TX", "MX", "or", "NY (BPS)", "CANADA", "", "X"] + SUFFIXED),
    st.text(alphabet="AB ", min_size=0, max_size=3),
)
space = st.sampled_from(["", " ", "\t", " \t ", "   "])
code = st.sampled_from(["AAA", "AAB", "BBB", "C1C", "DDD"])


@st.composite
def port_line(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.sampled_from(["", ";", "/* note */", "  'ZZZ' = 'NO CLOSING QUOTE", "value $i94prtl"]))
    label = draw(city)
    if draw(st.booleans()):
        label = label + "," + draw(space) + draw(state) + draw(space)
    return f"{draw(space)}'{draw(code)}'{draw(space)}={draw(space)}'{label}'{draw(space)}"


def expected_ports(lines):
    """The port rules written out plainly, one line at a time."""
    out = {}
    for line in lines:
        m = re.fullmatch(r"\s*'([^']*)'\s*=\s*'(.*)'\s*", line)
        if not m:
            continue
        code_, label = m.group(1), m.group(2)
        if "," not in label:
            continue
        city_, part = label.rsplit(",", 1)
        part = part.strip()
        if part in SUFFIXED:
            state_ = part[:2]
        elif len(part) == 2 and part != "MX":
            state_ = part
        else:
            continue
        out.setdefault(code_, (city_, state_))
    return {(k, v[0], v[1]) for k, v in out.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(port_line(), min_size=1, max_size=30))
def test_ports_follow_the_rules(spark, lines):
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no int, line string")
    got = {tuple(r) for r in codes.stage_ports(df, (1, len(lines))).collect()}
    assert got == expected_ports(lines)


name = st.text(alphabet="ABCDe f'", min_size=0, max_size=10)


@st.composite
def country_line(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.sampled_from(["", ";", "/* retired */", "   875 =  'BROKEN", "12 = NAME"]))
    number = draw(st.sampled_from(["101", "102", "+103", "104", "0", "-5"]))
    return f"{draw(space)}{number}{draw(space)}={draw(space)}'{draw(name)}'{draw(space)}"


def expected_countries(lines):
    out = {}
    for line in lines:
        m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*=\s*'(.*)'\s*", line)
        if not m:
            continue
        text = m.group(2)
        out.setdefault(int(m.group(1)), text[:1].upper() + text[1:].lower())
    return set(out.items())


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(country_line(), min_size=1, max_size=30))
def test_countries_follow_the_rules(spark, lines):
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no int, line string")
    got = {tuple(r) for r in codes.stage_countries(df, (1, len(lines))).collect()}
    assert got == expected_countries(lines)
