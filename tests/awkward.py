"""Small input tables of edge cases. All data, including the corrupt records, is synthetic."""

from __future__ import annotations

import json
import zipfile
from datetime import datetime

from tests.builders import (
    HOUR,
    T0,
    WATER_HEADER,
    air_payload,
    make_archive_row,
    make_batch,
    card,
    to_datetime,
    make_page,
    pollution_payload,
    make_response,
    sample,
    make_sample_archive,
    weather_payload,
    make_zip,
)

DAY = 24 * HOUR
# 02:30 UTC on a day when New York skips that local hour for DST.
DST_GAP_TIME = 1_741_487_400
# 02:00 on a day when Paris repeats that local hour as DST ends.
DST_OVERLAP_TIME = 1_761_444_000

CITIES = [
    (3, "Toul", 48.5, 2.5),
    (0, "Avrone", 48.0, 2.0),
    (1, "Toulavrone", -0.0005, 179.99),
    (2, "Saint-Éloi (l'Île) *~", 89.99, 10.0),
    (4, "Le Hâvre", 1e-7, -12.0),
]
ALIASES = [
    ("HAVRE (LE)", "Le Hâvre"),
    ("TOUL-VILLE", "Toul"),
    ("AILLEURS", "Nulle part"),
]


def weather_raw() -> list[tuple]:
    first_batch = make_batch(
        1,
        weather_payload(),
        weather_payload(temp=11.0),
        weather_payload(
            dt=T0 - 600, temp="-0.5", cod="200", visibility=2.5, rain={"1h": 1e-05}
        ),
        weather_payload(dt=T0 + 5 * HOUR, weather=[], name="", visibility=-2.5),
        weather_payload(dt=T0 + 11 * HOUR, temp=None, coord=None),
        weather_payload(dt=T0 + 12 * HOUR + 1, weather=[7, {"id": "x"}], main="gone"),
        weather_payload(2, 1_761_438_600, name='  "Quai"\\\r\n#2 ', lat=48.001),
        weather_payload(2, 1_761_442_200, lat=48.001),
        weather_payload(3, DST_GAP_TIME, name="Ailleurs", lat=48.001),
        weather_payload(4, name=None, lat=0.0, lon=-179.99),
        weather_payload(None),
        weather_payload(dt=None),
        {"cod": "404", "message": "nothing here"},
        None,
        "text",
        [weather_payload(9)],
    )
    non_numeric_values = [
        "warm",
        "",
        " 7",
        "7\n",
        "1e3",
        "NaN",
        "+1",
        True,
        [1],
        {"low": 1},
        {},
    ]
    duplicate_key_json = '[{"id": 5, "dt": %d, "note": 1, "note": 2}]' % T0
    return [
        first_batch,
        first_batch,
        make_batch(
            3, weather_payload(temp=12.0), weather_payload(None), landed=T0 + DAY
        ),
        make_batch(
            2,
            weather_payload(temp=13.0),
            weather_payload(6, T0 - DAY),
            landed=T0 + 3 * DAY,
        ),
        make_batch(4, *(weather_payload(temp=value) for value in non_numeric_values)),
        make_batch(5, weather_payload(dt="soon", cod=False)),
        make_batch(6),
        (7, to_datetime(T0), json.dumps(weather_payload(8))),
        (8, to_datetime(T0), json.dumps([weather_payload(8)]) + " trailing"),
        (9, to_datetime(T0), json.dumps([weather_payload(8)])[:-9]),
        (10, to_datetime(DST_GAP_TIME + 0.000001), " \r\n" + duplicate_key_json + "\n"),
    ]


def air_raw() -> list[tuple]:
    forecast = {
        "o3": [],
        "pm25": [
            {"day": "2025-10-23", "avg": "10.5", "max": -2.5, "min": "-"},
            {"day": "2025-10-24", "avg": 12},
            {"day": "2025-02-30", "avg": 1},
            3,
        ],
        "uv.i": [{"day": "2025-10-22", "avg": 1}],
        "odd": "text",
    }
    providers = [
        {"name": "A", "url": "u"},
        {"name": "A", "url": "u"},
        {"name": "B", "logo": ""},
        1,
    ]
    indicators = {
        "pm25": {"v": "7.5"},
        "a.b": 2,
        "c": {},
        "pm10": {"v": True},
        "PM25": None,
    }
    aqi_series = [101, 150, 151, "-", 120, 100, 130, 131, 132, 50, 51]
    first_batch = make_batch(
        1,
        *(
            air_payload(dt=T0 + (hour - 2) * HOUR, aqi=aqi)
            for hour, aqi in enumerate(aqi_series)
        ),
        air_payload(
            dt=T0 + 23 * HOUR, forecast={"daily": forecast}, attributions=providers
        ),
        air_payload(dt=T0 + DAY + 1, iaqi=indicators, forecast={"daily": forecast}),
        air_payload(
            "8",
            aqi="160.5",
            geo=["48.0", "2.0"],
            attributions=providers,
            dominentpol="",
        ),
        air_payload(
            9, aqi=170, geo=(0.0, -179.99), iaqi=[], forecast={"daily": {"o3": []}}
        ),
        air_payload(
            10, T0 + HOUR, aqi=170, geo=(0.0, 179.95), attributions={"name": "A"}
        ),
        air_payload(
            11, aqi=170, geo=(89.99, -170.0), time={"v": T0, "iso": "yesterday"}
        ),
        air_payload(12, aqi=170, geo=None),
        air_payload(13, DST_GAP_TIME + HOUR, geo=(48.001, 2.0)),
        air_payload(14, None),
        air_payload(None),
        {"status": "error", "data": "over quota"},
        {"status": "error", "data": None, "message": "down"},
        {"data": {"a": 1}},
        7,
    )
    boundary_series = [20] * 17 + [19, 21]
    outlier_series = [20, 21] * 15 + [40, 900]
    hourly_payloads = [
        air_payload(station, T0 + hour * HOUR, aqi)
        for station, values in ((20, boundary_series), (21, outlier_series))
        for hour, aqi in enumerate(values)
    ]
    dst_overlap_payloads = [
        air_payload(
            15, time={"v": DST_OVERLAP_TIME, "iso": f"2025-10-26T02:00:00{offset}"}
        )
        for offset in ("+01:00", "+02:00", "")
    ]
    return [
        first_batch,
        first_batch,
        make_batch(
            3,
            air_payload(aqi=152),
            {"status": "error", "data": "over quota"},
            landed=T0 + DAY,
        ),
        make_batch(
            2, air_payload(aqi=153), *hourly_payloads, landed=T0 + 3 * DAY + 0.5
        ),
        (4, to_datetime(T0), "null"),
        make_batch(5),
        make_batch(6, *dst_overlap_payloads, landed=T0 + 3 * DAY),
    ]


def api_responses() -> list[dict]:
    rows = []
    for batch_id, aqi in enumerate([40, 50.5, "-", "160", 100, 40, 0.3], start=1):
        start = T0 - 1900 + batch_id * 1800
        wind = {"speed": batch_id % 3}
        rows += [
            make_response(
                batch_id,
                "air",
                "Avrone",
                air_payload(aqi=aqi),
                start=start,
                took=batch_id / 7,
            ),
            make_response(
                batch_id,
                "weather",
                "Avrone",
                weather_payload(batch_id % 2, temp=batch_id, wind=wind),
                start=start + 100 * batch_id,
            ),
            make_response(
                batch_id,
                "pollution",
                "Avrone",
                pollution_payload(batch_id % 2, no2=20 * batch_id - 41),
                start=start + 0.5,
            ),
        ]
    indicators = {
        "pm25": {"v": "1"},
        "PM25": {"v": 2},
        "a.`b": {},
        "bare": 3,
        "nil": None,
    }
    edge_case_payload = air_payload(
        "8", geo=(1e-5, "12345678.9", "x"), iaqi=indicators, attributions=[{}]
    )
    rows += [
        make_response(
            1,
            "air",
            "Unlisted",
            edge_case_payload,
            ord=9,
            start=DST_GAP_TIME,
            status=203,
        ),
        make_response(
            1,
            "weather",
            "Unlisted",
            " null\n",
            ord=9,
            start=DST_GAP_TIME + 600,
            took=-1,
        ),
        make_response(
            1,
            "pollution",
            "Unlisted",
            pollution_payload("2.5", pollen="4", co=None),
            ord=9,
        ),
        make_response(
            1, "air", "Toul", {"status": "error", "data": "unknown station"}, ord=3
        ),
        make_response(
            1, "weather", "Toul", weather_payload("5", temp="n/d"), ord=3, took=None
        ),
        make_response(1, "pollution", "Toul", {"list": []}, ord=3),
        make_response(
            2, "air", "Toul", {"status": "ok", "data": {}}, ord=3, start=T0 + 60
        ),
        make_response(
            2, "weather", "Toul", '{"id": 1, "x": 1, "x": 2}', ord=3, start=T0 - 60
        ),
        make_response(3, "air", "Toul", {"status": "ok", "data": "text"}, ord=3),
        make_response(9, "pollen", "Toul", "{}", ord=3),
    ]
    failures = [
        {"body": "{}", "error": "reset"},
        {"body": "{}", "status": None},
        {"body": "{}", "status": 429},
        {"body": None},
        {"body": ""},
        {"body": "{} {}"},
        {"body": "1,2"},
        {"body": "{}]"},
        {"body": "{'id': 1}"},
        {"body": '{"id": 1'},
    ]
    start_offsets = [
        -2700,
        0,
        2700,
        5400.000001,
        5401,
        5401,
        20_000,
        40_000,
        42_000,
        44_000,
    ]
    for batch_id, (failure, start) in enumerate(zip(failures, start_offsets), start=1):
        for feed in ("weather", "air"):
            rows.append(
                make_response(
                    batch_id, feed, "Le Hâvre", ord=4, start=T0 + start, **failure
                )
            )
    return rows + rows[::4]


POLL_RUNS = [
    (1, "air", to_datetime(T0), to_datetime(T0 + 1.5), None),
    (1, "air", to_datetime(T0), to_datetime(T0 + 1.5), None),
    (8, "air", to_datetime(DST_GAP_TIME - HOUR), to_datetime(DST_GAP_TIME), None),
    (2, "weather", to_datetime(T0), None, None),
    (
        99,
        "weather",
        to_datetime(T0),
        to_datetime(T0 + 1),
        "made-up failure\nof two lines",
    ),
]
LOAD_LOG = [
    (1, "water_clean", None, datetime(2025, 4, 15), 3),
    (2, "water_clean", None, datetime(2025, 4, 15), None),
    (3, "WATER_CLEAN", None, datetime(2026, 1, 1), None),
    (4, "weather_raw", 1, to_datetime(T0), 1),
    (5, "weather_raw", 2, to_datetime(T0), 1),
    (6, "weather_raw", 2, to_datetime(T0), 1),
    (7, "air_raw", 77, to_datetime(T0), 1),
    (8, "air_raw", None, to_datetime(T0), 1),
]


def water_archives() -> list[tuple]:
    edge_case_csv = (
        "\ufeff\r\nnomcommuneprinc,pourcentdebit,conclusionprel,referenceprel,cdreseau\r\n"
        '\r\nAVRONE,"NA"," a, ""b""\r\nc\\",0001,001\r\nHAVRE (LE),N/A,NULL,0003,\r\n,,,,\r\n'
    )
    valid_line = "0001,001,TOUL,2025-01-01,ok,C,C,C,C"
    uncompressed_zip = make_zip(
        {"PLV.csv": WATER_HEADER + valid_line, "b.txt": "intact"}, zipfile.ZIP_STORED
    )
    return [
        make_archive_row(
            1,
            make_zip(
                {
                    "z/PLV.csv": edge_case_csv,
                    "PLV.csv": WATER_HEADER + valid_line,
                    "plv.csv": "x",
                }
            ),
        ),
        make_archive_row(
            2,
            make_sample_archive(
                valid_line, valid_line, "0002,001,AVRONE 15,01/02/2025, x ,c,N,S,D"
            ),
        ),
        make_archive_row(
            3,
            make_sample_archive(valid_line.replace("ok", "corrigé" * 30_000)),
            "dis-2.zip",
            day=15,
        ),
        make_archive_row(4, make_zip({"PLV.csv": WATER_HEADER.strip()})),
        make_archive_row(5, make_zip({"COM.csv": "a\n1"})),
        make_archive_row(6, None),
        make_archive_row(7, make_sample_archive(valid_line)[:-30]),
        make_archive_row(8, uncompressed_zip.replace(b"intact", b"broken")),
        make_archive_row(
            9, make_zip({"1PLV": WATER_HEADER + valid_line, "2PLV": b"a,b\n\xff,1"})
        ),
        make_archive_row(10, make_sample_archive(valid_line, valid_line + ",extra")),
        make_archive_row(11, make_sample_archive(valid_line[:-1] + '"C')),
        make_archive_row(12, make_sample_archive(valid_line), "dis-12.zip.crdownload"),
        make_archive_row(13, make_sample_archive(valid_line), "DIS-13.zip"),
        make_archive_row(14, make_sample_archive(valid_line), "dis-14+é x.zip"),
    ]


def catalog_pages() -> list[tuple]:
    nested_card = (
        "<div data-x='>' class='overflow-auto p-4 border border-gray-default'>loose"
        "<div><h4> <b>dis-5</b>.zip </h4></div><p>Fichier revu\n ici le <span>05 AOÛT 2025</span>"
        "<p></p><p>A &amp; B<br> &lt; 9</p><a class='matomo_download_x' href='no'>Voir</a>"
        "<a href='https://eau.example/dis-5.zip?a=1&amp;b=2' class='x matomo_download'></a></div>"
    )
    card_missing_class = card("dis-4.zip").replace("border ", "")
    return [
        make_page(
            1,
            card("dis-1.zip"),
            card("dis-2.zip", "15 avril 2025"),
            card_missing_class,
            nested_card,
        ),
        make_page(
            2, card("dis-2.zip", "1 mars 2021"), card("dis-6.zip"), card("dis-7.zip")
        ),
        make_page(
            3,
            card("dis-14+é x.zip", "1 septembre 2020"),
            card("dis-13.zip", "16 avril 2025"),
        ),
        make_page(
            4, card("dis-4.zip", "1er août 2025"), card("dis-4.zip", "31 février 2025")
        ),
        make_page(
            5,
            card("dis-4.zip", "2 aout 2025"),
            card("dis-4.zip", note="voir notice.pdf"),
        ),
        make_page(
            6,
            card("dis-dept.zip"),
            '<div class="border border-gray-default overflow-auto">',
        ),
        (7, "https://eau.example/", datetime(2025, 10, 1), None),
    ]


def water_samples() -> list[dict]:
    commune_names = [
        "AVRONE",
        "TOUL",
        "TOUL-VILLE",
        "AILLEURS",
        "HAVRE (LE)",
        "havre (le)",
        "",
        None,
        ".*",
        "_",
        " AVRONE",
        "AVRONE 15",
        "AVRONES",
        "AVRNE",
        "AXRONE",
        "AVORNE",
        "LE HA\u0302VRE",
        "TOULE",
        "SAINT ELOI L ILE",
        "ÉLOI",
        "*",
        "X" * 5000,
    ]
    compliance_codes = [
        ("N", "C"),
        ("S", "S"),
        ("C", "N"),
        ("c", None),
        ("C", "D"),
        ("C", "C"),
        ("N", None),
    ]
    invalid_dates = [
        "2024-02-30",
        "2024-3-01",
        "2024-03-01 ",
        "2024-03-01\n",
        "0000-01-01",
        None,
    ]
    return [
        *(sample(name) for name in commune_names * 2),
        *(
            sample(
                "AVRONE", f"2025-01-{day:02}", *codes, plvconformitereferencechim="N"
            )
            for day, codes in enumerate(compliance_codes, start=1)
        ),
        sample("AVRONE", "2025-01-03"),
        sample("TOUL", "2025-01-03", "N", network=None),
        *(sample("AVRONE", date, "N") for date in invalid_dates),
        {},
    ]


def tables() -> dict[str, list]:
    return {
        "cities": CITIES,
        "city_aliases": ALIASES,
        "api_responses": api_responses(),
        "poll_runs": POLL_RUNS,
        "weather_raw": weather_raw(),
        "air_raw": air_raw(),
        "load_log": LOAD_LOG,
        "catalog_pages": catalog_pages(),
        "water_archives": water_archives(),
        "water_samples": water_samples(),
    }
