"""Small input tables in which nearly every row is an edge case. All data, including the corrupt files, is synthetic."""

import codecs
import math
from datetime import datetime, timedelta
from random import Random

from aforo.sources import tables
from tests.support import at, make_feed_xml, make_zip

SITE = "https://datos.example"
HISTORY_HEADER = (
    "id;fecha;tipo_elem;intensidad;ocupacion;carga;vmed;error;periodo_integracion\n"
)

_EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "hi", then; go',
    "two\nlines",
    "carriage\r\nreturn",
    "back\\slash",
    "null",
    "ñ🚗",
]
_TIMESTAMP_FORMATS = [
    "%Y-%m-%d %H:%M:%S",
    "%d/%m/%Y %H:%M:%S",
    " %Y/%m/%d %H:%M:%S ",
    "%Y-%m-%dT%H:%M:%S",
]
_FIRST_HARVEST = datetime(2025, 7, 1)
_SECOND_HARVEST = datetime(2025, 7, 8)


def readings():
    choice, rows = Random(1).choice, []
    for snapshot_id in range(60):
        fetched_at = at(5 * snapshot_id)
        for _ in range(8):
            delay = choice(
                [
                    0,
                    0,
                    0,
                    300,
                    59.999999,
                    1800,
                    1800.000001,
                    7200,
                    7200.000001,
                    -0.000001,
                    -90_000,
                    None,
                ]
            )
            rows.append(
                {
                    "snapshot_id": snapshot_id,
                    "fetched_at": fetched_at,
                    "fecha_hora": (
                        None if delay is None else fetched_at - timedelta(seconds=delay)
                    ),
                    "idelem": choice([1, 1, 1, 2, 3, 4, -5, 2**62, None]),
                    "descripcion": choice(_EDGE_CASE_STRINGS),
                    "subarea": choice(["", "01", "1"]),
                    "intensidad": choice(
                        [0.0, 120.0, 120.0, 100.5, 650.0, 5000.0, -1.0, None]
                    ),
                    "ocupacion": choice([0.0, 12.5, 100.0, 100.5, -1.0, None]),
                    "carga": choice([0.0, 40.0, None]),
                    "nivel_servicio": choice(
                        [0.0, 1.5, 2.0, 3.0, 3.0, 3.5, -1.0, None]
                    ),
                    "st_x": choice([-0.5, 0.0, 300.0, 600.0, 600.5, None]),
                    "st_y": choice([0.0, 0.0, -500.0, None]),
                }
            )
    stuck_sensor_rows = [
        {
            "idelem": 7,
            "fecha_hora": at(minute),
            "fetched_at": at(minute),
            "nivel_servicio": 2.0,
            "intensidad": value,
        }
        for minute, value in zip(
            [*range(0, 100, 5), 110, 126], [0.0, -0.0, None, -1.0] + [0.0] * 18
        )
    ]
    pre_epoch_row = {
        "idelem": 1,
        "fecha_hora": datetime(1969, 12, 31, 23, 59, 30),
        "intensidad": 60.0,
    }
    return [*rows, *rows[::7], *stuck_sensor_rows, pre_epoch_row]


def points():
    rows = [
        (1, "Calle Uno", "007", "01", "Norte"),
        (1, "Calle Uno", "007", "01", "Norte"),
        (2, None, None, None, "Álamo"),
        (2, "Dos ", "8", "1", None),
        (2, "dos", "8", "1", "Sur"),
        (3, "", "", None, None),
        (9, "never reports", "9", "09", "Este"),
        (None, "no id", "0", "00", "Oeste"),
    ]
    return [dict(zip(tables.POINTS.columns, row)) for row in rows]


def history():
    choice, rows = Random(2).choice, []
    for _ in range(500):
        day = choice([0, 0, 0, 1, 2, 5])
        slot = choice([0, 32, 33, 34, 35, 47, 48, 95])
        timestamp = datetime(2025, 5, 30) + timedelta(days=day, minutes=15 * slot)
        rows.append(
            {
                "id": choice([1, 1, 1, 2, 3, None]),
                "fecha": timestamp.strftime(choice(_TIMESTAMP_FORMATS)),
                "intensidad": choice(
                    [
                        100.0,
                        100.0,
                        100.0,
                        200.0,
                        201.0,
                        50.0,
                        49.0,
                        0.0,
                        -1.0,
                        math.nan,
                        None,
                    ]
                ),
                "ocupacion": choice([5.0, 7.5, math.nan, None]),
                "vmed": choice([0.0, 80.0, math.nan]),
                "error": choice(["N", "S", None]),
            }
        )
    edge_case_timestamps = [
        None,
        "",
        " ",
        "1/6/2025",
        "2025-06-01",
        "31/04/2025 10:00:00",
        "2025-06-01 24:15:00",
        "soon",
    ]
    return rows + [
        {"id": 4, "fecha": text, "intensidad": 0.0} for text in edge_case_timestamps
    ]


def snapshots():
    valid = {
        "fecha_hora": "2025-07-08 12:00:00",
        "idelem": 1,
        "intensidad": 120,
        "ocupacion": 5,
        "nivelServicio": 0,
    }
    malformed = {
        "fecha_hora": "2025-07-08",
        "idelem": "1.5",
        "intensidad": "1.0d",
        "ocupacion": "nan",
        "st_x": "1,2,3",
    }
    unnormalized = {
        "fecha_hora": "\n8/7/2025 12:5:0\xa0",
        "idelem": "002.0",
        "descripcion": "<![CDATA[<b>]]>&amp;&#241;",
    }
    nested_xml = "<pms><a><pm><idelem>3</idelem><idelem>4</idelem><pm><idelem>9</idelem></pm></pm></a></pms>"
    rows = [
        (1, 300, 200, make_feed_xml(valid, valid, malformed, {})),
        (
            1,
            305,
            0,
            make_feed_xml(
                unnormalized | {"st_x": "440,5", "ocupacion": 101},
                valid | {"intensidad": ""},
            ),
        ),
        (1, 310, 200, make_feed_xml(valid)[:-3]),
        (1, 315, 503, make_feed_xml(valid)),
        (2, 295, 200, nested_xml),
        (2, 300, 200, nested_xml),
        (
            2,
            300,
            200,
            '<?xml version="1.0" encoding="ISO-8859-1"?>'
            + make_feed_xml(malformed | {"descripcion": "Peña"}),
        ),
        (
            3,
            300,
            200,
            "<pms><!-- <pm/> --><fecha_hora>2025-07-08 12:00:00</fecha_hora></pms>",
        ),
        (3, 305, 200, ""),
        (3, 310, 200, None),
    ]
    return [
        {
            "zone_id": zone,
            "fetched_at": at(minute),
            "http_status": status,
            "payload": payload,
        }
        for zone, minute, status, payload in rows
    ]


def point_files():
    rows = [
        (
            1,
            "2025-03",
            'id;descripcion;distrito\n1;"a;""b""\nc";01\n2;two\n2;again;2\n3;x;3;surplus\n',
        ),
        (
            1,
            "2025-05",
            "\ufeffdistrito,idelem,descripcion\r\n\r\n02, 1 ,moved\r\n,-4,negative\r\n3,3,new",
        ),
        (1, "2025-06", "id;distrito\n1;superseded\n"),
        (1, "2025-06", "id;distrito;descripcion\n1;;first\n1;;second\n"),
        (1, "2025-06", "id;distrito\n"),
        (2, "2025-04", "id;barrio\n9;Sur\n"),
        (2, "2025-05", "id;barrio\nx9;Sur\n99999999999999999999;Sur\n"),
        (2, "2025-06", "code;barrio\n9;Sur\n"),
        (3, "2025-13", "id\n3\n"),
        (3, "2025-06", None),
        (3, "2025-06", ""),
    ]
    return [
        {"zone_id": zone, "file_name": f"puntos_{month}.csv", "payload": text}
        for zone, month, text in rows
    ]


def archives():
    records = (
        "1;2024-11-01 00:15:00;CAL;120;5;7,5;0;N;15\n"
        '"1";" 31/10/2024 ";;NaN;1e2;.5;;;2147483648\r\n\n'
        "x;never\n"
        "1;2024-11-01 00:30:00;CAL;1;1;1;1;N;15;surplus\n"
    )
    valid_zip = make_zip(
        ("notes.txt", "hello"),
        ("data/first.CSV", HISTORY_HEADER + records),
        ("second.csv", "fecha\n"),
    )
    two_time_cols_zip = make_zip(
        ("a.csv", "\ufefffecha;fecha_hora;id\n01/11/2024;02/11/2024 3:4:5;2\n")
    )
    rows = [
        (1, "11-2024.zip", 1, valid_zip),
        (1, "11-2024.zip", 20, two_time_cols_zip),
        (2, "11-2024.zip", 1, valid_zip),
        (2, "11-2024.zip", 20, valid_zip[:-30]),
        (1, "12-2024.zip", 1, valid_zip),
        (1, "12-2024.zip", 15, make_zip(("a.csv", HISTORY_HEADER))),
        (2, "12-2024.zip", 1, make_zip(("a.csv", "id;hora\n1;2\n"))),
        (2, "12-2024.zip", 20, valid_zip),
        (3, "12-2024.zip", 1, make_zip(("a.txt", ""))),
        (3, "01-2025.zip", 1, make_zip(("a.csv", ""))),
        (3, "02-2025.zip", 1, None),
        (3, "latest.zip", 1, two_time_cols_zip),
    ]
    return [
        {
            "zone_id": zone,
            "file_name": name,
            "fetched_at": datetime(2025, 2, day),
            "payload": payload,
        }
        for zone, name, day, payload in rows
    ]


def portals():
    rows = [
        (1, f"{SITE}/", ["datos.example"]),
        (2, f"{SITE}/b/#top", ["datos.example"]),
        (3, None, ["datos.example:8080"]),
        (4, f"{SITE}/missing", []),
    ]
    return [dict(zip(tables.PORTALS.columns, row)) for row in rows]


def catalog_lines():
    rows = [
        (
            1,
            f'"{SITE}/plain.csv",{SITE}/a;; <{SITE}/plain.csv> HTTPS://datos.example/x.ZIP?v=1. http://',
        ),
        (1, ""),
        (2, f"{SITE}/a#files, '{SITE}/b/' {SITE}/a"),
        (3, f"{SITE}/a {SITE}:8080/"),
        (4, f"{SITE}/a"),
        (5, f"{SITE}/plain.csv"),
    ]
    return [{"portal_id": portal_id, "line_text": text} for portal_id, text in rows]


def pages():
    def make_links(*hrefs):
        return "".join(f'<a href="{href}">to {href}</a>' for href in hrefs)

    seed_html = (
        make_links(
            "a",
            "a#files",
            "",
            "mailto:info@example.org",
            "//other.example/far.csv",
            "guide.PDF",
            "gone",
            "dead",
        )
        + '<!-- <a href="hidden.csv">x</a> --><script>"<a href=\'hidden.zip\'>x</a>"</script><a name="top">x</a>'
    )
    edge_case_links = "<A class='x>y' HREF=/plain.csv>\xa0<b>A&ntilde;o</b> 2025 </A><a href=' /q.csv?a=1&amp;b=2 '></a>"
    return [
        {"url": f"{SITE}/", "html": seed_html},
        {
            "url": f"{SITE}/a",
            "html": make_links("/b/", "/", "plain.csv", "many.zip", "año 1.csv")
            + edge_case_links,
        },
        {
            "url": f"{SITE}/b/",
            "html": make_links(
                "../a", "../failed.csv", "/empty.csv", "/lost.csv", "./c", "/cut.zip"
            ),
        },
        {
            "url": f"{SITE}/b/c",
            "html": "",
            "content_type": "text/html; charset=utf-8",
            "http_status": 0,
        },
        {"url": f"{SITE}/orphan", "html": make_links("/", "unlisted.csv")},
        {"url": f"{SITE}/gone", "html": make_links("old.csv")},
        {"url": f"{SITE}/gone", "html": make_links("error.csv"), "http_status": 404},
        {"url": f"{SITE}/feed", "html": make_links("feed.csv"), "content_type": None},
        {"url": f"{SITE}/nothing", "html": None},
        {"url": f"{SITE}:8080/", "html": make_links("port.csv", f"{SITE}/a")},
    ]


def downloads():
    csv_text = 'code;n;x;ok;note\n007;1;1e3;TRUE;"a;""b""\r\nc"\n\n08;+2;.5;false;NA\n;;;;\n9;3\n1;2;3;4;5;\n'
    multi_file_zip = make_zip(
        ("docs/", ""),
        ("a/t.csv", csv_text),
        ("b/t.CSV", "code|n|x|ok|note\n1|1.5||no|Peña €\n".encode("cp1252")),
        ("blank.csv", "\n\r\n"),
        ("inner.zip", make_zip(("deep.csv", csv_text))),
    )
    first_batch = [
        ("plain.csv", 200, b"code;n;gone\n1;x;1\n"),
        ("plain.csv", 200, b""),
        ("same.csv", 200, csv_text.encode()),
        ("failed.csv", 200, csv_text.encode()),
        ("año 1.csv", 500, None),
        ("cut.zip", 200, multi_file_zip[:-40]),
    ]
    second_batch = [
        ("plain.csv", 200, csv_text.encode()),
        ("same.csv", 0, csv_text.encode()),
        ("failed.csv", 404, b"<html>not found</html>"),
        ("año 1.csv", 200, csv_text.replace(";", "\t").encode("utf-16")),
        (
            "other/plain.csv",
            200,
            codecs.BOM_UTF8
            + b'a,,a,"x;y;z;w;v"\n1/2/2025,"1,5",99999999999999999999,a"b\n,2,z',
        ),
        ("q.csv?a=1&b=2", 200, b"only,header"),
        (
            "?f=x.csv",
            200,
            codecs.BOM_UTF16_BE + 'one\n""\n"open\nto the end'.encode("utf-16-be"),
        ),
        ("ñ" * 300 + ".csv", 200, b"a\n1\n"),
        ("many.zip", 200, multi_file_zip),
        ("blank.zip", 200, make_zip(("blank.csv", ""))),
        ("none.zip", 200, make_zip()),
        ("empty.csv", 200, b""),
        ("lost.csv", 200, None),
        ("guide.pdf", 200, csv_text.encode()),
    ]
    return [
        {
            "url": f"{SITE}/{name}",
            "fetched_at": fetched_at,
            "http_status": status,
            "payload": payload,
        }
        for fetched_at, batch in (
            (_FIRST_HARVEST, first_batch),
            (_SECOND_HARVEST, second_batch),
        )
        for name, status, payload in batch
    ]


def build_all_tables():
    return {
        tables.READINGS: readings(),
        tables.POINTS: points(),
        tables.HISTORY: history(),
        tables.SNAPSHOTS: snapshots(),
        tables.POINT_FILES: point_files(),
        tables.ARCHIVES: archives(),
        tables.PORTALS: portals(),
        tables.CATALOG_LINES: catalog_lines(),
        tables.PAGES: pages(),
        tables.DOWNLOADS: downloads(),
    }
