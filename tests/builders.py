"""Builders for synthetic test payloads, responses, archives and pages."""

from __future__ import annotations

import io
import json
import zipfile
from datetime import datetime, timedelta, timezone

# Midnight UTC on 2025-10-23, a Thursday, which is when epoch-aligned weeks start.
T0 = 1_761_177_600
HOUR = 3600
WATER_HEADER = (
    "referenceprel,cdreseau,nomcommuneprinc,dateprel,conclusionprel,plvconformitebacterio,"
    "plvconformitechimique,plvconformitereferencebact,plvconformitereferencechim\n"
)


def to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def weather_payload(
    place=1, dt=T0, temp=10.5, name="Avrone", lat=48.0, lon=2.0, **more
) -> dict:
    return {
        "coord": {"lat": lat, "lon": lon},
        "weather": [
            {"id": 500, "main": "Rain", "description": "légère pluie", "icon": "10d"}
        ],
        "main": {"temp": temp, "pressure": 1015, "humidity": 81},
        "wind": {"speed": 3.5, "deg": 220},
        "dt": dt,
        "sys": {"country": "FR", "sunrise": T0 + 6 * HOUR},
        "timezone": 3600,
        "id": place,
        "name": name,
        "cod": 200,
        **more,
    }


def air_payload(station=7, dt=T0, aqi=42, geo=(48.0, 2.0), **more) -> dict:
    iso = to_datetime(dt or 0).replace(tzinfo=timezone(timedelta(hours=1))).isoformat()
    data = {
        "idx": station,
        "aqi": aqi,
        "dominentpol": "pm25",
        "city": {"name": "Avrone Gare", "url": "https://air.example/7", "geo": geo},
        "iaqi": {"pm25": {"v": aqi}, "no2": {"v": 12.5}, "t": {"v": -0.5}},
        "time": {"v": dt, "s": str(to_datetime(dt or 0)), "tz": "+01:00", "iso": iso},
        **more,
    }
    return {"status": "ok", "data": data}


def make_batch(batch_id: int, *payloads, landed: float = T0) -> tuple:
    return batch_id, to_datetime(landed), json.dumps(payloads)


def make_response(
    batch_id, feed, city, body, *, ord=0, status=200, error=None, start=T0, took=0.25
):
    return {
        "batch_id": batch_id,
        "feed": feed,
        "ord": ord,
        "city": city,
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        "error_text": error,
        "started_at": to_datetime(start),
        "finished_at": None if took is None else to_datetime(start + took),
    }


def pollution_payload(rating=2, **components) -> dict:
    return {
        "list": [{"main": {"aqi": rating}, "components": {"pm2_5": 5.0, **components}}]
    }


def make_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_sample_archive(*lines: str) -> bytes:
    return make_zip({"DIS_PLV.txt": WATER_HEADER + "\n".join(lines)})


def make_archive_row(
    archive_id: int, content: bytes | None, name: str | None = None, day: int = 1
) -> tuple:
    name = name or f"dis-{archive_id}.zip"
    return (
        archive_id,
        f"https://eau.example/{name}",
        name,
        datetime(2025, 10, day),
        content,
    )


def card(name: str, date: str = "2 août 2025", note: str = "") -> str:
    return (
        f'<div class="border border-gray-default overflow-auto"><h4>{name}</h4>'
        f"<p>Fichier revu ici le {date}</p><p>{note}</p>"
        f'<a class="matomo_download" href="https://eau.example/{name}">Obtenir</a></div>'
    )


def make_page(page_id: int, *cards: str) -> tuple:
    return (
        page_id,
        "https://eau.example/",
        datetime(2025, 10, 1),
        f"<body>{''.join(cards)}</body>",
    )


def sample(
    commune, date="2024-03-01", bact="C", chem="C", network="001", **more
) -> dict:
    return {
        "referenceprel": "0001",
        "cdreseau": network,
        "nomcommuneprinc": commune,
        "dateprel": date,
        "conclusionprel": "Eau conforme.",
        "plvconformitebacterio": bact,
        "plvconformitechimique": chem,
        **more,
    }
