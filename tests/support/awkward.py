"""Generate a small registry of edge cases allowed by the schemas. All data, including corruption, is synthetic.

Values are drawn from small pools to produce duplicate keys, tied timestamps, one hot key and nulls in every column.
"""

import random
import zipfile
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.documents import make_xsd, make_zip

TYPED_TABLES = (
    "solar_units",
    "wind_units",
    "market_actors",
    "grid_locations",
    "deleted_units",
    "grid_changes",
)
TABLES = (
    *TYPED_TABLES,
    "catalog_values",
    "census_lines",
    "export_files",
    "export_archives",
    "xsd_files",
    "pages",
)

UNITS = ["U0", "u0", "U0 ", "", "Ü5", "𝟚", "ｚ", *(f"U{n}" for n in range(1, 90))]
ACTORS = [f"A{n}" for n in range(90)]
LOCATIONS = [f"L{n}" for n in range(30)]
EXPORT_DATES = [date(2025, month, 1) for month in (1, 2, 4, 7)]
TIMESTAMPS = [
    datetime(2021, 3, 28, 2, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 2, 1, 0, 0, 0, 10),
]
DATES = [
    date(2020, 2, 29),
    date(2020, 3, 31),
    date(2021, 2, 28),
    date(2022, 2, 28),
    date(2022, 3, 1),
    date(2024, 1, 1),
]
NAMES = [
    "",
    " ",
    "NULL",
    'a "b", c',
    "a\r\nb\r",
    "\\",
    "\\N",
    " padded\t",
    "#1",
    "屋根 𝟚",
    "é",
    "x" * 5000,
]

VALUE_POOLS = {
    "unit_no": UNITS[:60] + ["U0"] * 30,
    "operator_no": ACTORS[:14] + ["A0"] * 12 + ["nobody"],
    "old_grid_operator_no": ACTORS[:3],
    "new_grid_operator_no": [*ACTORS[:3], "nobody"],
    "location_no": [*LOCATIONS[:8], "nowhere"],
    "unit_nos": ["", " , ,", "U0", "U1, U2,U1 ", "u0,U0 ,\tU3", "U4,unknown,"],
    "point_nos": ["", ",", *(f"P{n}, P{n + 1},P{n}" for n in range(40))],
    "municipality_key": [
        "01001001",
        "01001002",
        "01002001",
        "02001001",
        "1001001",
        "01001001\n",
        "０1001001",
    ],
    "postcode": ["00100", "00100", "100"],
    "land_types": ["", "2,1", " 10 , 2,2", "01,+1", "3", "7,99"],
    "longitude": [
        8.0,
        8.0,
        8.003,
        8.006,
        7.997,
        8.05,
        180.0,
        -180.0,
        179.998,
        -0.1,
        200.0,
    ],
    "latitude": [50.0, 50.0, 50.0, 50.004, 49.996, 90.0, -33.1, 91.0],
    "gross_kw": [0.0, -4.0, 0.0625, 0.0005, 2.0, 2.0, 2.0, 14.99, 15.0, 100.0, 8.0e6],
    "company_name": [
        "Müller GmbH",
        "MUELLER G.m.b.H.",
        "müller gmbh",
        "MÜLLER GMBH",
        "Miller AG",
        ". .",
        "𝟚a",
        "b",
        "ab",
    ],
    "email": ["agent@example.org"] * 30
    + ["AGENT@example.org ", " ", *(f"m{n}@example.org" for n in range(40))],
    "phone": ["", *(f"0 {n}" for n in range(150))],
    "vat_no": [" ", *(f"0{n}" for n in range(150))],
    "model_name": ["AB-82", "ab 82/2300", "AB82", "-", "prototype", "7"],
    "string": NAMES,
    "timestamp[us]": TIMESTAMPS,
    "date32[day]": DATES,
    "float": [0.0, 0.01, 2.0, 2.03, 99.5],
    "bool": [True, False],
    **dict.fromkeys(["int8", "int16", "int32"], [0, 1, 1, 2, 3, -5]),
}

# Raw field values for each type, as (valid, invalid) lists.
INTEGER_TEXTS = (
    ["1", "01", "+1", " 2\n", "0", "-0", "3", "127"],
    ["1.0", "1e1", " ", "+", "1 2", "５", "9" * 45, "-2147483649"],
)
FLOAT_TEXTS = (
    ["1.5", " -2e1 ", ".5", "3.", "+4E-1", "100", "-0", "0"],
    ["1,5", "1f", "1d", "0x1p3", "e", ".", "1e", " "],
)
TEXTS_BY_XSD_TYPE = {
    **dict.fromkeys(["byte", "short", "int"], INTEGER_TEXTS),
    **dict.fromkeys(["float", "double", "decimal"], FLOAT_TEXTS),
    "nonNegativeInteger": (
        ["0", "-0", str(2**64 - 1), "0" * 50 + "7", " +8 "],
        ["-1", str(2**64), "1.0", "1e3"],
    ),
    "date": (
        ["2020-02-29", "0001-01-01", "9999-12-31"],
        ["2021-02-29", "2020", "2020-1-1", "0000-01-01", "2020-01-01\n"],
    ),
    "dateTime": (
        [
            "2021-03-28T02:30:00",
            "2020-01-01T00:00:00.9999999",
            "1500-01-01T10:00:00.5",
            "2020-01-01T00:00:00.0000001",
        ],
        [
            "2020-01-01T25:00:00",
            "2020-01-01T10:00:60",
            "2020-02-30T00:00:00",
            "2020-01-01T00:00:00.",
        ],
    ),
    "boolean": (["0", "1", "false", "true", "False", " 0"], ["?"]),
    "string": (
        [
            "0",
            "1",
            "2",
            "3",
            "1,2",
            " 1",
            "&#49;",
            "<![CDATA[</x>&]]>&amp;lt;",
            "a<!-- b -->&#13;\n𝟚",
        ],
        [" "],
    ),
}
FIELD_CORRUPTION_TEMPLATES = [
    "{0}{0}",
    "{0} ",
    "{0}<extra/><Extra>1</Extra>",
    "<{1}>a<b/></{1}>",
    "<{1}/>{0}",
    "<{1}><![CDATA[]]></{1}>",
]
FILE_CORRUPTION_TEMPLATES = [
    "",
    "{0}<more/>",
    "{0}&",
    "<Other> </Other>",
    "<{1}>\n</{1}>",
    "<{1}><x/> </{1}>",
    "<{1}> <x></{1}>",
]
CENSUS_LINES = [
    'value;"1_variable_attribute_label";time;1_variable_attribute_code',
    "9;All;x;00",
    '+120;" Au; ""Ost"" ";x;010010000001',
    "0;Empty;x;010010000002",
    "5;Twice;x;010020000001",
    "5;Twice;x;010029999001",
    "4294967295;Back\\slash ;x;020010000001",
    "4294967296;;x;020010000002",
    '99999999999999999999;"";x;',
    " 7;Blank;x;020010000003",
    "-1;Short;x;0200",
    "",
]


class _DataGenerator:
    def __init__(self, sample_dir: Path, seed: int):
        self.random = random.Random(seed)
        self.schemas = {
            name: pq.read_schema(sample_dir / f"{name}.parquet") for name in TABLES
        }
        self.specs = pq.read_table(sample_dir / "table_specs.parquet").to_pylist()

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def row(self, table: str, **overrides) -> dict:
        pools = {
            f.name: VALUE_POOLS.get(f.name) or VALUE_POOLS[str(f.type)]
            for f in self.schemas[table]
            if f.name not in overrides
        }
        return {
            name: None if self.chance(0.12) else self.random.choice(pool)
            for name, pool in pools.items()
        } | overrides

    def solar_rows(self) -> list[dict]:
        rows = []
        for row_id in self.random.sample(range(-50, 500), 240):
            row = (
                self.random.choice(rows)
                if rows and self.chance(0.4)
                else self.row("solar_units", row_id=0)
            )
            rows.append(
                row
                | {"row_id": row_id, "export_date": self.random.choice(EXPORT_DATES)}
            )
        return rows

    def record(self, spec: dict, damage: float) -> str:
        fields = []
        for field in self.random.sample(spec["field_list"], len(spec["field_list"])):
            name = field["field_name"]
            field_error_rate = damage / len(spec["field_list"])
            if self.chance(damage / 2 if name == spec["key_field"] else 0.3):
                continue
            text = self.random.choice(
                TEXTS_BY_XSD_TYPE[field["xsd_type"] or "string"][
                    self.chance(2 * field_error_rate)
                ]
            )
            element = f"<{name} x:y='1'>{text}</{name} >"
            fields.append(
                self.random.choice(FIELD_CORRUPTION_TEMPLATES).format(element, name)
                if self.chance(2 * field_error_rate)
                else element
            )
        tag = spec["row_tag"].lower() if self.chance(damage / 4) else spec["row_tag"]
        return f"<{tag}>{''.join(fields)}</{tag}><?note?>"

    def document(self, spec: dict, damage: float) -> tuple[str, str]:
        root = spec["root_tag"]
        records = "".join(
            self.record(spec, damage) for _ in range(self.random.choice([0, 2, 5]))
        )
        text = f"<{root} xmlns='urn:example'>{records}</{root}>\n"
        name = f"{root}_1.xml"
        if self.chance(damage / 2):
            name = self.random.choice(
                [f"{root}.XML", f"old/{root}.xml", f"{root.lower()}.xml", ""]
            )
        if self.chance(damage):
            text = self.random.choice(FILE_CORRUPTION_TEMPLATES).format(text, root)
        return name, text

    def files(self) -> list[dict]:
        files = []
        for file_id, spec in zip(
            self.random.sample(range(-9, 2**40), 75), self.specs * 5
        ):
            name, text = self.document(spec, damage=0.12)
            text = (
                self.random.choice(
                    ["", "\ufeff", "<?xml version='1.0' encoding='UTF-16'?>"]
                )
                + text
            )
            dates = {
                "export_date": self.random.choice(EXPORT_DATES),
                "received_at": self.random.choice(TIMESTAMPS),
            }
            files.append(
                {"file_id": file_id, "file_name": name, "xml_text": text, **dates}
            )
        return files

    def archive(self, damage: float = 0, skipped: int = 0, extra: tuple = ()) -> bytes:
        specs = self.specs[skipped:] + self.random.sample(self.specs[skipped:], 3)
        documents = [
            self.document(spec, damage)
            for spec in self.random.sample(specs, len(specs))
        ]
        encodings = ["utf-8", "utf-8-sig", "utf-16", "utf-16-le", "utf-16-be"]
        return make_zip(
            [
                *(
                    (name, text.encode(self.random.choice(encodings)))
                    for name, text in documents
                ),
                *extra,
            ],
            zipfile.ZIP_STORED,
        )

    def archives(self) -> list[dict]:
        valid_zip = self.archive()
        contents = [
            valid_zip,
            valid_zip,
            valid_zip[:-30],
            b"",
            b"PK",
            make_zip([]),
            self.archive(skipped=1),
            self.archive(),
        ]
        contents += [
            self.archive(extra=[("Grids.txt", ""), ("notes/", "")]),
            self.archive(extra=[("notes.xml", "")]),
        ]
        contents.append(
            self.archive(extra=[("Grids_2.xml", "<Grids><!--ok--></Grids>")]).replace(
                b"--ok--", b"--ko--"
            )
        )
        contents.append(
            self.archive(
                extra=[
                    (
                        "WindUnits.xml",
                        "<?xml version='1.0' encoding='none'?><WindUnits/>",
                    )
                ]
            )
        )
        contents += [self.archive(damage=0.015) for _ in range(5)]
        return [
            {
                "archive_id": archive_id,
                "archive_name": "../same.zip",
                "received_at": self.random.choice(TIMESTAMPS),
                "zip_bytes": content,
            }
            for archive_id, content in zip(
                self.random.sample(range(-9, 200), len(contents)), contents
            )
        ]

    def schema(self, spec: dict, damage: float) -> str:
        def make_restricted_element(name: str, base: str, *values: str) -> str:
            enums = "".join(f"<xs:enumeration value='{value}'/>" for value in values)
            simple_type = f"<xs:simpleType><xs:restriction base='xs:{base}'>{enums}</xs:restriction></xs:simpleType>"
            return f"<xs:element name='{name}'>{simple_type}</xs:element>"

        fields = []
        for field in spec["field_list"]:
            name, xsd_type = field["field_name"], field["xsd_type"] or "string"
            element = f"<xs:element type='xs:{xsd_type}' name='{name}'/>"
            valid_variants = [
                make_restricted_element(name, xsd_type, *values)
                for values in (["1", "0", "1"], ["1", "02"], [])
            ]
            valid_variants += [
                f"<!-- {element} -->{element}",
                f"{element}<xs:element name='new' type='int'/>{make_restricted_element(name, 'date')}",
            ]
            invalid_variants = [
                f"<xs:element name='{name}'/>",
                "<xs:element type='xs:int'/>",
                element.replace(f"xs:{xsd_type}", "xs:long"),
                "<",
            ]
            fields.append(
                self.random.choice(
                    invalid_variants
                    if self.chance(damage)
                    else valid_variants if self.chance(0.1) else [element]
                )
            )
        return make_xsd(
            spec["root_tag"],
            spec["row_tag"],
            fields,
            self.random.choice(["sequence", "choice"]),
        )

    def documentation(self) -> list[dict]:
        first_spec, *other_specs = self.specs
        keyless_spec = first_spec | {
            "field_list": [
                f
                for f in first_spec["field_list"]
                if f["field_name"] != first_spec["key_field"]
            ]
        }
        bundles = [
            (1, "b_xsd.zip", [*self.specs, *other_specs[-4:]], 0),
            (1, "a_xsd.zip", other_specs, 1),
            (
                2,
                "xsd.zip",
                [
                    keyless_spec,
                    first_spec,
                    first_spec | {"root_tag": "New"},
                    *other_specs[:-1],
                ],
                0,
            ),
            (3, "xsd.zip", self.specs, 0.05),
            (4, "XSD.zip", self.specs, 0),
            (5, "xsd.zip", [*self.specs, first_spec | {"field_list": []}], 0),
        ]
        files = [
            (release, bundle, "any.xsd", self.schema(spec, damage))
            for release, bundle, specs, damage in bundles
            for spec in specs
        ]
        files += [
            (1, "b_xsd.zip", "draft.XSD", ""),
            (6, "xsd.zip", "readme.txt", ""),
            (7, "xsd.zip", "bare.xsd", "<a/>"),
        ]
        return [
            dict(zip(self.schemas["xsd_files"].names, (xsd_id, *file)))
            for xsd_id, file in enumerate(files)
        ]

    def tables(self) -> dict[str, list[dict]]:
        pages = [
            None,
            "",
            'HREF="a" href="" href="b&amp;\n" href="c"',
            '<!-- href="d" -->',
            'href="open',
        ]
        catalog = [
            (1, "one", 1),
            (2, "two", 55),
            (3, None, 1),
            (10, "one", None),
            (2**40, "far", 2),
        ]
        return {
            "solar_units": self.solar_rows(),
            "wind_units": [
                self.row("wind_units", unit_no=unit_no)
                for unit_no in self.random.sample(UNITS, 80)
            ],
            "deleted_units": [
                self.row("deleted_units", unit_no=unit_no)
                for unit_no in ["U0", *self.random.sample(UNITS[1:], 20)]
            ],
            "market_actors": [
                self.row("market_actors", actor_no=actor_no) for actor_no in ACTORS
            ],
            "grid_locations": [
                self.row("grid_locations", location_no=location_no)
                for location_no in LOCATIONS
            ],
            "grid_changes": self.random.choices(
                [self.row("grid_changes") for _ in range(150)], k=200
            )
            + [{}, {}],
            "catalog_values": [
                dict(zip(("code", "label", "category_code"), row)) for row in catalog
            ],
            "census_lines": [
                {"line_no": 3 * i - 4, "line_text": text}
                for i, text in enumerate(CENSUS_LINES)
            ],
            "pages": [
                {"page_id": page_id, "html": html} for page_id, html in enumerate(pages)
            ],
            "export_files": self.files(),
            "export_archives": self.archives(),
            "xsd_files": self.documentation(),
        }


def _write(
    folder: Path,
    sample_dir: Path,
    generator: _DataGenerator,
    tables: dict[str, list[dict]],
) -> None:
    specs = pq.read_table(sample_dir / "table_specs.parquet")
    pq.write_table(specs.sort_by("root_tag"), folder / "table_specs.parquet")
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            generator.random.sample(rows, len(rows)), generator.schemas[name]
        )
        pq.write_table(table, folder / f"{name}.parquet")


def write_tables(folder: Path, sample_dir: Path, seed: int) -> None:
    """Write the edge-case tables using the sample dataset's schemas and specs."""
    generator = _DataGenerator(sample_dir, seed)
    _write(folder, sample_dir, generator, generator.tables())


def write_empty_tables(folder: Path, sample_dir: Path, seed: int) -> None:
    """Write empty tables using the sample dataset's schemas and specs."""
    _write(
        folder, sample_dir, _DataGenerator(sample_dir, seed), dict.fromkeys(TABLES, [])
    )
