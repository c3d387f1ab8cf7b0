"""Test parsing XML text into typed records. The malformed documents are synthetic."""

import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridbook.errors import IntegrityError
from gridbook.functions.conversion import PLAIN_TYPES, FlagReading, build_cast_sql
from gridbook.jobs.validation import get_valid_rows
from gridbook.operators.rows import create_small_df
from gridbook.sources import xml_text
from gridbook.sources.files import scan_files
from gridbook.sources.records import ParseOptions, RecordLayout
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.documents import (
    MOVES,
    OWNERS,
    PLANTS,
    SPECS,
    document,
    make_files_df,
)

OWNER_SHAPE = RecordLayout(SPECS).shapes(ParseOptions())[0]
CONVERSION_CASES = {
    "string": {" a ": " a ", None: None},
    "boolean": {"0": False, "false": False, "1": True, "False": True, None: None},
    "byte": {
        " +127\n": 127,
        "-128": -128,
        "128": None,
        "1.0": None,
        "1e1": None,
        " ": None,
        "５": None,
    },
    "nonNegativeInteger": {
        str(2**64 - 1): Decimal(2**64 - 1),
        str(2**64): None,
        "-1": None,
        "-0": Decimal(0),
    },
    "float": {".5": 0.5, "-2.E1": -20.0, "1,5": None, "1f": None, "NaN": None},
    "date": {
        "2020-02-29": date(2020, 2, 29),
        "2021-02-29": None,
        "2020": None,
        "2020-01-01 x": None,
    },
    "dateTime": {
        "2020-01-02T03:04:05.9999999": datetime(2020, 1, 2, 3, 4, 5, 999999),
        "2020-01-02T24:00:00": None,
        "2020-01-02T03:04:05Z": None,
    },
}


@pytest.mark.parametrize("xsd_type", CONVERSION_CASES)
def test_conversion(spark, xsd_type):
    df = create_small_df(spark, zip(CONVERSION_CASES[xsd_type]), "text string")
    assert (
        dict(collect_rows(df.selectExpr("text", build_cast_sql("text", xsd_type))))
        == CONVERSION_CASES[xsd_type]
    )


@pytest.mark.parametrize(
    ("xsd_type", "text", "plain"),
    [
        ("nonNegativeInteger", str(2**63 - 1), 2**63 - 1),
        ("nonNegativeInteger", str(2**64 - 1), -1),
        ("dateTime", "0999-01-02T03:04:05.0000009", "0999-01-02 03:04:05"),
        ("dateTime", "2020-01-02T03:04:05.5", "2020-01-02 03:04:05.500000"),
    ],
)
def test_plain_types(spark, xsd_type, text, plain):
    value_expr = PLAIN_TYPES[xsd_type].template.format(
        build_cast_sql(f"'{text}'", xsd_type)
    )
    assert spark.sql(f"SELECT {value_expr}").first()[0] == plain


def test_most_severe_fault_is_reported(spark):
    record_faults = {
        "<Owner><name>a</name><id>1</id><name/><name>b</name><id/></Owner>": None,
        "<owner> <x/></owner>": "wrong_tag",
        "<Owner><x/> </Owner>": "stray_text",
        "<Owner><name><b/></name><x/></Owner>": "unknown_field",
        "<Owner><id>1</id><id>2</id><name><b/></name></Owner>": "nested",
        "<Owner><id>x</id><id>2</id></Owner>": "repeated",
        "<Owner><id>40000</id></Owner>": "bad_value",
        "<Owner/>": "null_key",
    }
    file_faults = {
        ("owners.txt", "<"): "no_spec",
        ("Owners.XML", "<"): "not_xml",
        ("Owners.xml", "<Other> <Owner/>"): "malformed",
        ("Owners.xml", "<Other> </Other>"): "wrong_root",
        ("Owners.xml", "<Owners><Owner/>\n</Owners>"): "stray_text",
        ("Owners.xml", f"<Owners>{''.join(record_faults)}</Owners>"): None,
    }
    result_df = scan_files(make_files_df(spark, file_faults), SPECS).frame.orderBy(
        "file_id", "record_no"
    )
    assert [row.fault for row in result_df.collect()] == [
        *file_faults.values(),
        *record_faults.values(),
    ]


def test_options_allow_indentation_and_set_boolean_parse_mode(spark):
    files_df = make_files_df(
        spark,
        [
            (
                "Plants.xml",
                "<Plants>\n <Plant>\n  <no> a </no>\n  <on>0</on>\n </Plant>\n</Plants>",
            )
        ],
    )
    for mode, expected in ((FlagReading.MEANING, False), (FlagReading.PRESENCE, True)):
        records = scan_files(files_df, SPECS, options=ParseOptions(mode, indented=True))
        assert_rows_equal(
            records.sound().table("Plant"), [(" a ", None, None, expected)]
        )


def test_drop_offsets_option_strips_timezone_offsets(spark):
    timestamps = [
        "2020-01-02T03:04:05Z",
        "2020-01-02T03:04:05-07:30",
        "2020-01-02T03:04:05",
        "2020-01-02T03:04:05 CET",
    ]
    files_df = make_files_df(
        spark, [("Moves.xml", document(MOVES, *({"at": ts} for ts in timestamps)))]
    )
    records = scan_files(files_df, SPECS, options=ParseOptions(drop_offsets=True))
    assert_rows_equal(
        records.sound().table("Move", ["at"]), [(datetime(2020, 1, 2, 3, 4, 5),)] * 3
    )


def test_strict_mode_error_includes_file_name(spark):
    files_df = make_files_df(
        spark, [("Plants_7.xml", document(PLANTS, {"no": "a", "kw": "1,5"}))]
    )
    with pytest.raises(
        IntegrityError, match="Plants_7.xml.*kw is not a valid float: 1,5"
    ):
        get_valid_rows(
            scan_files(files_df, SPECS, carry=["file_name"]), "Plant", strict=True
        )


def parse_owner_rows(content: bytes, lift: bool = True) -> list[tuple]:
    """Parse a document into rows, omitting the tags because only fully parsed records have them."""
    rows = xml_text.parse_document(lambda: io.BytesIO(content), OWNER_SHAPE, lift=lift)
    return [(*row[:4], row[5]) for row in rows]


def test_documents_larger_than_buffers_parse_identically(monkeypatch):
    names = ["𝟚", "<![CDATA[</Owner><Owner>]]>&amp;", "ö"] * 17
    content = document(
        OWNERS, *({"id": i, "name": name} for i, name in enumerate(names))
    ).encode("utf-16")
    expected = parse_owner_rows(content)
    monkeypatch.setattr(xml_text, "READ_BYTES", 201)
    monkeypatch.setattr(xml_text, "HELD_RECORDS", 10)
    assert len(expected) == 52 and parse_owner_rows(content) == expected
    assert [row[:3] for row in parse_owner_rows(content[:-2])] == [(0, 0, "malformed")]


XML_FRAGMENTS = st.sampled_from(
    ["<Owner><id>1</id></Owner>", "<Owner></Owner>", "<Owner/>", " ", "<", "&e;"]
    + [
        f"<Owner><id>2</id><name>{name}</name></Owner>"
        for name in ("ä𝟚", "--", "]]>", "\r\n", "\x01", "\uffff", "?")
    ]
)
XML_WRAPPERS = st.sampled_from(
    ["{}"] * 4
    + ["<!--{}-->", "<![CDATA[{}]]>", "<?pi {}?>", "<Owner>{}</Owner>", "<a b='{}'/>"]
)
XML_CONTENT = st.recursive(
    XML_FRAGMENTS,
    lambda inner: st.builds(
        str.format, XML_WRAPPERS, st.lists(inner, max_size=4).map("".join)
    ),
)
DOCUMENT_TEMPLATES = [
    "<Owners>{0}</Owners>",
    "<Owners>{0}</Owners>{1}",
    "<?xml version='1.0' encoding='ISO-8859-1'?><Owners>{0}</Owners>",
    "<?xml version='1.0' encoding='UTF-16'?><Owners>{0}{1}</Owners>",
    '<!DOCTYPE Owners [<!ENTITY e "{1}">]><Owners>{0}&e;</Owners>',
    "{0}",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from(DOCUMENT_TEMPLATES),
    XML_CONTENT,
    XML_CONTENT,
    st.sampled_from(["utf-8", "utf-16", "utf-16-be"]),
    st.booleans(),
)
def test_fast_path_matches_full_parse(
    template, body, extra_content, encoding, truncated
):
    content = (
        template.format(body, extra_content).encode(encoding) + b"\xc3" * truncated
    )
    assert parse_owner_rows(content) == parse_owner_rows(content, lift=False)
